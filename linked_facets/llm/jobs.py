"""Jobs that run each operator on a corpus directory with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.llm.corpus import (
    get_packing_source_column,
    read_documents,
    read_table,
)
from linked_facets.llm.decontamination import find_leaks
from linked_facets.llm.language import identify_languages, train_language_model
from linked_facets.llm.line_runs import remove_repeated_line_runs
from linked_facets.llm.packing import (
    DEFAULT_CAPACITY,
    pack_documents,
    build_packed_sequences,
)
from linked_facets.llm.repeated_spans import remove_repeated_spans
from linked_facets.llm.secret_scan import SECRET_PATTERNS, find_secrets
from linked_facets.llm.simhash import group_near_duplicates
from linked_facets.llm.spelling import group_spellings, explode_words
from linked_facets.llm.style_tree import extract_main_text
from linked_facets.llm.surrogates import pseudonymize_pii
from linked_facets.llm.token_alignment import align_tokens, score_links
from linked_facets.llm.toxicity import score_toxicity, train_toxicity_model
from linked_facets.operators.frames import repartition_for_parallelism

# Spark redacts config values from its logs when the key contains 'secret'.
SURROGATE_KEY_SETTING = "spark.linked_facets.surrogates.secret"
# For demo runs only: surrogates generated with this public key are open to dictionary attacks.
PUBLIC_DEMO_KEY = "public trial key"


def documents_with_surrogates(spark: SparkSession, corpus: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key set in `SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_DEMO_KEY)
    if key == PUBLIC_DEMO_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set: using a public key", SURROGATE_KEY_SETTING
        )
    pseudonymized = pseudonymize_pii(read_documents(spark, corpus), key)
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(replacements) AS n_replaced", "replacements"
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, corpus), max_distance=2, shingle_words=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(
    spark: SparkSession, corpus: str, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity model on 75% of the labels and score all documents."""
    train_labels = read_table(spark, corpus, "labels").where(
        ~_is_held_out(folds=4, fold=2)
    )
    model = train_toxicity_model(read_table(spark, corpus, "documents"), train_labels)
    return score_toxicity(read_documents(spark, corpus), model).select(
        "doc_id",
        _is_held_out(folds=4, fold=2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and run it on all of them."""
    held_out = _is_held_out(folds=5, fold=0)
    model = train_language_model(
        read_table(spark, corpus, "documents").where(~held_out)
    )
    predictions = identify_languages(read_documents(spark, corpus), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packing_plan(
    spark: SparkSession, corpus: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Pack all tokens into sequences, keeping apart chunks of one source or of identical texts."""
    return pack_documents(
        read_documents(spark, corpus), capacity, source=get_packing_source_column(spark)
    )


def training_sequences(
    spark: SparkSession, corpus: str, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Apply the packing plan and return each sequence's token ids and chunk sizes."""
    return build_packed_sequences(
        read_documents(spark, corpus), packing_plan(spark, corpus, capacity)
    )


def page_main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        repartition_for_parallelism(read_table(spark, corpus, "pages"), "page_id")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def documents_without_repeated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Deduplicate lines and runs of lines across the corpus, keeping the first occurrence."""
    deduped = remove_repeated_line_runs(
        read_table(spark, corpus, "documents"), min_lines=1
    )
    return deduped.selectExpr(
        "doc_id", "text", "size(removed_runs) AS n_runs", "removed_runs"
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the full and partial benchmark matches in each document, with their positions."""
    leaks = find_leaks(
        read_documents(spark, corpus), read_table(spark, corpus, "benchmark")
    )
    return leaks.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def repeated_span_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    deduped = remove_repeated_spans(read_documents(spark, corpus), length=50)
    n_bytes = "bigint(nvl(octet_length(text), 0))"
    return deduped.selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the positions of secrets in each document and the match count per pattern."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_matches(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    pattern_spans = format_spans(
        f"filter(secrets, s -> s.kind IN {tuple(SECRET_PATTERNS)})"
    )
    return find_secrets(read_documents(spark, corpus), whole_matches=True).selectExpr(
        "doc_id",
        *map(count_matches, SECRET_PATTERNS),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_matches("literal"),
    )


def token_alignment_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by frequency."""
    aligned = align_tokens(
        read_documents(spark, corpus).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "n_groups",
        "bigint(size(linked_a)) AS n_links",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
        "linked_a",
        "linked_b",
    )
    return score_links(aligned).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def spelling_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each long word to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(explode_words(read_documents(spark, corpus).select("text")))


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
