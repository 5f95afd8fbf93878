"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.operators.frames import create_small_dataframe

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """doc version found found_ row start size key rank place at label kind value content
    sequence anchor phrase shard piece layout node many one _salt""".split()
# Null, empty and blank texts, a null ID, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (
        None,
        "a row\nwithout an id, which is long enough to hold a window of fifty bytes",
    ),
    (None, None),
    (9004, "twice the\nsame row, which is long enough to hold a window of fifty bytes"),
    (9004, "twice the\nsame row, which is long enough to hold a window of fifty bytes"),
    (9005, "one id 😀 with\x00 a text"),
    (9005, "and with ÄNOTHER İ 文本"),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def random_words(rng: Random, count: int, vocab_size: int = 5_000) -> list[str]:
    """Sample words uniformly from a synthetic vocabulary."""
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(count))
    syllables = "ba ce di fo gu ha ke li mo nu".split()
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def random_text(rng: Random, count: int, vocab_size: int = 5_000) -> str:
    return " ".join(random_words(rng, count, vocab_size))
