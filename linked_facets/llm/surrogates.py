"""Consistent corpus-wide pseudonymization of PII with realistic surrogates.

An entity's surrogate is derived from its keyed hash, so every mention in every document gets the
same surrogate without a lookup. Collisions are then resolved over the distinct entities: an entity
retries if its surrogate is already taken or is itself a value in the corpus. Only these overrides
are joined back to the documents.

Person names are resolved across the corpus. A full name confirmed in any document is replaced
everywhere, and each given name is assigned one gender by majority vote across documents.

While the job runs, the scratch tables contain the original values. Protect them like the corpus.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.llm.arrays import iter_matching_texts
from linked_facets.llm.documents import unique_column_name
from linked_facets.llm.names import FEMALE, MALE, UNGENDERED
from linked_facets.llm.personal_data import (
    MENTION_PREFILTER_PATTERN,
    NAME_PREFILTER_PATTERN,
    Mention,
    find_mentions,
    find_confirmed_names,
    find_candidate_names,
)
from linked_facets.llm.surrogate_values import (
    PERMUTED_KINDS,
    propose_surrogate,
    render_surrogate,
)
from linked_facets.operators.bloom import filter_by_keys
from linked_facets.operators.frames import union_all
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import materialize, materialize_observed, release

# This many collisions for one entity means that its format's value space is nearly exhausted.
MAX_ATTEMPTS = 100

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_GIVEN_NAME_KINDS = (FEMALE, MALE, UNGENDERED)
_FULL_NAME = "full_name"
_ENTITIES = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


def pseudonymize_pii(
    docs: DataFrame, key: bytes | str, *, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace the PII that `find_mentions` detects in `text`, and add a `replacements` column.

    A surrogate preserves the original's kind, format, check digit validity, script and, for names,
    gender. Mentions of one entity get the same surrogate regardless of spelling, and distinct
    entities get distinct surrogates. A surrogate never equals another entity in the corpus, except
    that common given names are permuted among themselves, as are birth dates within a year.

    Each replacement has the `kind`, `start` and exclusive `end` of the surrogate, in code points of
    the new text. Null, empty or PII-free text is left unchanged, with an empty list. Rows with a
    null or duplicate ID are processed normally. If two entities collide on a surrogate, the first
    in alphabetical order keeps it. The job fails if a format's value space is exhausted.

    Args:
        key: Secret key. The same key and corpus produce the same result, and anyone with the key
            can verify a guess at an original value.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    key = key.encode() if isinstance(key, str) else key

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def extract_entities(texts: pa.Array) -> pa.Array:
        entities_by_row: list = [None] * len(texts)
        for i, original in iter_matching_texts(texts, MENTION_PREFILTER_PATTERN):
            entities = {
                (mention.kind, mention.value) for mention in find_mentions(original)
            }
            if any(kind in _GIVEN_NAME_KINDS for kind, _ in entities):
                entities |= {
                    (_FULL_NAME, full_name)
                    for full_name in find_confirmed_names(original)
                }
            entities_by_row[i] = sorted(entities)
        return pa.array(entities_by_row, _ENTITIES)

    @F.arrow_udf("text string, spans array<struct<start: int, end: int, kind: string>>")
    def replace_mentions(texts: pa.Array, row_overrides: pa.Array) -> pa.Array:
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for i, original in iter_matching_texts(texts, MENTION_PREFILTER_PATTERN):
            attempts = {
                (e["kind"], e["value"]): e["attempt"]
                for e in row_overrides[i].as_py() or ()
            }
            name_kinds = {
                value: kind for kind, value in sorted(attempts) if kind.endswith("name")
            }
            if mentions := find_mentions(original, name_kinds):
                new_texts[i], spans[i] = _replace(key, original, mentions, attempts)
        fields = [pa.array(new_texts, pa.string()), pa.array(spans, _SPANS)]
        return pa.StructArray.from_arrays(fields, ["text", "spans"])

    # A hash collision is harmless: the two rows would only receive each other's overrides.
    row_hash = F.xxhash64(id, text)
    valid_text = F.make_valid_utf8(text)
    extracted = docs.select(
        row_hash.alias("row"),
        F.inline(extract_entities.asNondeterministic()(valid_text)),
    )
    raw_entities, metrics = materialize_observed(
        extracted, people=F.count_if(F.col("kind") == _FULL_NAME)
    )
    doc_entities = raw_entities.withColumn("is_news", F.lit(False))
    if metrics["people"]:
        texts = docs.select(row_hash.alias("row"), valid_text.alias("text"))
        doc_entities = materialize(_resolve_person_entities(doc_entities, texts))
    overrides = _entity_overrides(doc_entities, key)
    release(raw_entities, doc_entities)

    temp_col = unique_column_name(docs)
    overrides = overrides.select(F.struct("*").alias(temp_col))
    joined = docs.join(overrides, row_hash == F.col(temp_col)["row"], "left")
    rewritten = joined.withColumn(
        temp_col, replace_mentions(valid_text, F.col(temp_col)["redrawn"])
    )
    output_cols = {
        text: F.coalesce(F.col(temp_col)["text"], text),
        "replacements": F.col(temp_col)["spans"],
    }
    return rewritten.withColumns(output_cols).drop(temp_col)


def _resolve_person_entities(doc_entities: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the parts of full names confirmed in other rows, and assign each given name one kind.

    `is_news` flags entities that cannot be derived from the text of that `row` alone.
    """

    @F.arrow_udf("array<string>")
    def extract_candidate_names(contents: pa.Array) -> pa.Array:
        names_by_row: list = [None] * len(contents)
        for i, text in iter_matching_texts(contents, NAME_PREFILTER_PATTERN):
            names_by_row[i] = sorted(find_candidate_names(text))
        return pa.array(names_by_row, pa.list_(pa.string()))

    is_full_name = F.col("kind") == _FULL_NAME
    candidate_names = extract_candidate_names.asNondeterministic()("text")
    candidates = texts.select("row", F.explode(candidate_names).alias("value"))
    matched_names = filter_by_keys(
        candidates, doc_entities.where(is_full_name).select("value").distinct(), "value"
    )
    stack_args = f"'{UNGENDERED}', split_part(value, ' ', 1), 'surname', split_part(value, ' ', 2)"
    name_parts = matched_names.selectExpr(
        "row", f"stack(2, {stack_args}) AS (kind, value)", "true AS is_news"
    )

    gendered_names = doc_entities.where(F.col("kind").isin(FEMALE, MALE)).groupBy(
        "value"
    )
    genders = gendered_names.agg(F.mode("kind", deterministic=True).alias("gender"))
    with_gender = lookup_join(
        doc_entities.where(~is_full_name).unionByName(name_parts),
        genders,
        "value",
        "left",
    )
    resolved_kind = f"if(kind IN {_GIVEN_NAME_KINDS}, nvl(gender, kind), kind)"
    needs_override = f"is_news OR kind <> {resolved_kind} AS is_news"
    return with_gender.selectExpr(
        "row", f"{resolved_kind} AS kind", "value", needs_override
    )


def _entity_overrides(doc_entities: DataFrame, key: bytes) -> DataFrame:
    """Resolve surrogate collisions and return the overrides for each `row` that has any.

    `redrawn` lists the entities that were retried or are flagged `is_news`, with their `attempt`.
    """
    entities = materialize(doc_entities.select(*_ENTITY_KEY_COLUMNS).distinct())
    originals = entities.where(~F.col("kind").isin(*PERMUTED_KINDS))
    reserved = originals.selectExpr("value AS surrogate")
    pending = entities
    rounds = []
    while True:
        candidates = materialize(
            pending.withColumn("surrogate", _candidate_surrogate(key, len(rounds)))
        )
        collisions = reserved.join(candidates, "surrogate", "left_semi").distinct()
        flagged = candidates.join(
            collisions.withColumn("is_blocked", F.lit(True)), "surrogate", "left"
        )
        is_first = (
            F.row_number().over(
                Window.partitionBy("surrogate").orderBy(*_ENTITY_KEY_COLUMNS)
            )
            == 1
        )
        round_result, metrics = materialize_observed(
            flagged.withColumn("is_kept", is_first & F.col("is_blocked").isNull()),
            lost=F.count_if(~F.col("is_kept")),
        )
        release(candidates)
        rounds.append(round_result)
        if not metrics["lost"]:
            break
        if len(rounds) == MAX_ATTEMPTS:
            kind = round_result.where("NOT is_kept").first()["kind"]
            raise ValueError(
                f"there is no room for distinct surrogates of the kind {kind}"
            )
        reserved = reserved.unionByName(
            round_result.where("is_kept").select("surrogate")
        )
        pending = round_result.where("NOT is_kept").select(*_ENTITY_KEY_COLUMNS)

    all_attempts = union_all(
        df.withColumn("attempt", F.lit(n)) for n, df in enumerate(rounds)
    )
    retried = all_attempts.where("is_kept AND attempt > 0").select(
        *_ENTITY_KEY_COLUMNS, "attempt"
    )
    with_attempt = lookup_join(
        doc_entities, retried, _ENTITY_KEY_COLUMNS, "left", Salting(doc_entities, "row")
    )
    affected = with_attempt.where("is_news OR attempt > 0").fillna(0, ["attempt"])
    override_set = F.collect_set(F.struct(*_ENTITY_KEY_COLUMNS, "attempt")).alias(
        "redrawn"
    )
    overrides = materialize(affected.groupBy("row").agg(override_set))
    release(entities, *rounds)
    return overrides


def _candidate_surrogate(key: bytes, attempt: int) -> Column:
    @F.arrow_udf("string")
    def propose_surrogates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            (propose_surrogate(key, *entity, attempt) for entity in entities),
            pa.string(),
        )

    return propose_surrogates(*_ENTITY_KEY_COLUMNS)


def _replace(
    key: bytes, text: str, mentions: list[Mention], attempts: dict[tuple[str, str], int]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = propose_surrogate(key, kind, value, attempts.get((kind, value), 0))
        parts += [
            text[read_pos:start],
            render_surrogate(surrogate, kind, text[start:end]),
        ]
        read_pos = end
        write_pos = write_pos + len(parts[-2]) + len(parts[-1])
        spans.append((write_pos - len(parts[-1]), write_pos, kind))
    return "".join(parts) + text[read_pos:], spans
