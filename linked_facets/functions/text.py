"""Text analysis: tokenize free text into search terms using only built-in expressions.

An analyzer maps a text column to an array of *slots*: one entry per word, in order, containing the
word's term, or null if the word was filtered out. A slot's index is the word's position.
"""

import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linked_facets.functions.values import literal
from linked_facets.schema import FieldType

Analyzer = Callable[[str], Column]

# A word is a run of letters, digits and underscores, but not underscores alone. It may also
# contain one of '’.: between letters or one of '’.,; between digits. The quantifiers are
# possessive because backtracking would overflow the JVM stack on very long words.
_LETTERS = r"\p{L}++(?:['’.:]\p{L}++)*+"
_DIGITS = r"\p{Nd}++(?:['’.,;]\p{Nd}++)*+"
_ANY_WORD = rf"(?<!_)_*+(?:(?:{_LETTERS}|{_DIGITS})_*+)++"
# The first branch is a fast path for the common case: a plain ASCII word followed by a space.
WORD_PATTERN = rf"\p{{Alnum}}++(?=[.,]? )|(?! ){_ANY_WORD}"
POSSESSIVE_PATTERN = r"['’][sS]\z"

# Common English words that are never indexed.
STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)

# Character foldings not covered by Unicode decomposition.
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}
CHAR_REPLACEMENTS = {"ø": "o", "ł": "l", "’": "'"}

ANALYZER_SETTINGS = {
    "standard": {"word_pattern": WORD_PATTERN, "steps": ["lowercase"]},
    "english": {
        "word_pattern": WORD_PATTERN,
        "steps": [
            "strip_possessive",
            "lowercase",
            "fold_latin_accents",
            "drop_stop_words",
        ],
        "possessive_pattern": POSSESSIVE_PATTERN,
        "further_foldings": LIGATURES | CHAR_REPLACEMENTS,
        "stop_words": list(STOP_WORDS),
    },
}


def standard(field: str) -> Column:
    """Apply the default analyzer: tokenize and lowercase."""
    return F.expr(f"transform({_words(field)}, word -> lower(word))")


def english(field: str) -> Column:
    """Apply the English analyzer.

    Strips possessives, lowercases, folds Latin accents and removes stop words. Does not stem.
    """
    normalized = f"transform({_words(field)}, word -> {_normalize_word_sql('word')})"
    return F.expr(
        f"transform({normalized}, term -> if(term IN {STOP_WORDS}, NULL, term))"
    )


ANALYZERS = {FieldType.STANDARD: standard, FieldType.ENGLISH: english}


def terms(field: str, analyzer: Analyzer = english) -> Column:
    """Return the terms of a text in order, including duplicates."""
    return F.array_compact(analyzer(field))


def distinct_terms(field: str, analyzer: Analyzer = english) -> Column:
    """Return the distinct terms of a text."""
    return F.array_distinct(terms(field, analyzer))


def term_positions(slots: Column | str) -> Column:
    """Return the positions of the non-null slots."""
    positions = F.transform(
        slots, lambda term, position: F.when(F.isnotnull(term), position)
    )
    return F.array_compact(positions).cast("array<bigint>")


def analyze_query(
    spark: SparkSession, query: str, analyzer: Analyzer
) -> list[str | None]:
    """Return a query's slots, computed with the same expressions used to analyze documents."""
    query_df = spark.sql("VALUES (0)").select(F.lit(query).alias("query"))
    return query_df.select(analyzer("query")).first()[0]


def get_query_terms(spark: SparkSession, query: str, analyzer: Analyzer) -> list[str]:
    """Return the distinct terms of a query in ascending order."""
    return sorted(
        {term for term in analyze_query(spark, query, analyzer) if term is not None}
    )


def may_contain_term(field: str, term: str) -> Column:
    """Return a cheap prefilter that matches every text containing the term, with few false positives.

    Analysis only changes the case of ASCII characters, so it is enough to match the term with
    non-ASCII characters treated as wildcards. This lets a search skip analyzing most texts.
    """
    pattern = "(?i)"
    for index, char in enumerate(term):
        # One character in the text can expand to two in the term, as 'ß' does.
        is_optional = (
            not char.isascii() or term[index - 1 : index + 1] in LIGATURES.values()
        )
        pattern += rf"[{char}\P{{ASCII}}]" + ("?" if is_optional else "")
    return F.expr(f"`{field}` RLIKE {literal(pattern)}")


def _words(field: str) -> str:
    return f"regexp_extract_all(`{field}`, {literal(WORD_PATTERN)}, 0)"


def _normalize_word_sql(word: str) -> str:
    """Return SQL to strip possessives, lowercase and fold accents. Most words only need lowercasing."""
    accented, unaccented = _build_accent_folding_table()
    # Lowercasing 'İ' leaves a combining dot, which `translate` drops as it has no replacement.
    accented += "\N{COMBINING DOT ABOVE}"
    folded = f"lower(regexp_replace({word}, {literal(POSSESSIVE_PATTERN)}, ''))"
    folded = f"translate({folded}, {literal(accented)}, {literal(unaccented)})"
    for ligature, letters in LIGATURES.items():
        folded = f"replace({folded}, '{ligature}', '{letters}')"
    needs_normalization = (
        rf"octet_length({word}) > length({word}) OR contains({word}, '\'')"
    )
    return f"if({needs_normalization}, {folded}, lower({word}))"


@cache
def _build_accent_folding_table() -> tuple[str, str]:
    """Return aligned strings of all accented lowercase Latin letters and their folded forms."""
    table = dict(CHAR_REPLACEMENTS)
    for char in filter(str.islower, map(chr, range(0x80, 0x2000))):
        base = unicodedata.normalize("NFD", char)[0]
        if base != char and unicodedata.name(char).startswith("LATIN"):
            table[char] = CHAR_REPLACEMENTS.get(base, base)
    return "".join(table), "".join(table.values())
