"""Deduplicate runs of consecutive lines, such as licences, menus and copied passages.

Text is split on line feeds and lines are matched exactly. Whitespace-only lines are ignored: they
neither count towards a run nor break it. A run is a duplicate if it also starts in a document with
a smaller id, or earlier in the same document.

Each distinct line gets an id. Unique lines can't be part of a duplicate run, so they split
documents into the segments that are indexed in a suffix array (`suffix_array.py`). Within an
interval of suffixes that share a prefix of `min_lines` lines, every suffix but the earliest starts
a duplicate, whose length is its longest common prefix with any earlier suffix. Only built-in Spark
functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linked_facets.functions.values import bind
from linked_facets.llm.documents import (
    DOC_KEY_COLUMNS,
    attach_results,
    select_keyed_texts,
)
from linked_facets.llm.suffix_array import SuffixArray, with_sparse_rank
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import materialize, release

_RUN_COLUMNS = ("first_line", "last_line", "source_id", "source_line")


def remove_repeated_line_runs(
    docs: DataFrame,
    min_lines: int = 2,
    *,
    id: str = "doc_id",
    text: str = "text",
    runs: str = "removed_runs",
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines from `text`, keeping the first copy.

    Adds the `runs` column, which lists each maximal removed run: its `first_line` and `last_line`
    (0-based, in the input text) and the start of an earlier copy (`source_id`, `source_line`). Runs
    from different sources may overlap. Blank lines inside a run are removed with it.

    All rows are returned, with an empty text if every line was removed. Null and empty texts are
    unchanged. Duplicate rows are treated as one document and get the same result. Rows with a null
    id are left unchanged and excluded from matching.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    segments = _find_repeated_segments(select_keyed_texts(docs, id, text), min_lines)
    runs_agg = F.sort_array(F.collect_list(F.struct(*_RUN_COLUMNS))).alias("runs")
    runs_by_doc = materialize(
        _find_duplicate_runs(segments, min_lines)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(runs_agg)
    )

    joined, result_col = attach_results(docs, runs_by_doc, id, text)
    doc_runs = F.col(result_col)["runs"]
    deduped_text = F.when(doc_runs.isNull(), F.col(text)).otherwise(
        _remove_runs(F.split(text, "\n"), doc_runs)
    )
    return joined.withColumns(
        {text: deduped_text, runs: F.coalesce(doc_runs, F.array())}
    ).drop(result_col)


def _find_repeated_segments(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return the maximal segments of consecutive lines that each occur more than once.

    Each segment has a `sequence` id in corpus order, line ids in `symbols`, and line `numbers`.
    """
    # Two hashes give a 96-bit key, so collisions are unlikely even with a trillion lines.
    hash_expr = "struct(number, xxhash64(line) AS h1, hash(line) AS h2)"
    line_expr = rf"if(line RLIKE r'\S', {hash_expr}, NULL)"
    lines_expr = (
        rf"array_compact(transform(split(text, '\n'), (line, number) -> {line_expr}))"
    )
    exploded = texts.selectExpr(
        *DOC_KEY_COLUMNS, f"posexplode({lines_expr}) AS (place, line)"
    )
    lines = materialize(exploded.select(*DOC_KEY_COLUMNS, "place", "line.*"))
    repeated_hashes = lines.groupBy("h1", "h2").count().where("count > 1").drop("count")
    line_ids = materialize(with_sparse_rank(repeated_hashes, ["h1", "h2"], "symbol"))
    repeated_lines = lookup_join(
        lines, line_ids, ["h1", "h2"], salting=Salting(lines, "doc")
    )

    # Gaps and islands: the number of preceding unique lines is constant within a segment.
    segment_key = F.col("place") - F.dense_rank().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("place")
    )
    sorted_lines = F.expr("sort_array(collect_set(struct(number, symbol))) AS lines")
    grouped = (
        repeated_lines.withColumn("skipped", segment_key)
        .groupBy(*DOC_KEY_COLUMNS, "skipped")
        .agg(sorted_lines)
    )
    ranked = with_sparse_rank(
        grouped.where(f"size(lines) >= {min_lines:d}"),
        [*DOC_KEY_COLUMNS, "skipped"],
        "sequence",
    )
    segments = materialize(
        ranked.selectExpr(
            *DOC_KEY_COLUMNS,
            "sequence",
            "lines.symbol AS symbols",
            "lines.number AS numbers",
        )
    )
    release(lines, line_ids)
    return segments


def _find_duplicate_runs(segments: DataFrame, min_lines: int) -> DataFrame:
    factors = SuffixArray(segments).previous_factors(min_lines)
    runs = factors.selectExpr("suffix.*", "suffix.at + size - 1 AS last", "source")

    preceding_window = (
        Window.partitionBy("sequence")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contained = F.max("last").over(preceding_window) >= F.col("last")
    maximal_runs = runs.withColumn("is_inside", is_contained).where(
        "is_inside IS NOT TRUE"
    )
    line_ranges = materialize(
        maximal_runs.join(segments.drop("symbols"), "sequence").selectExpr(
            *DOC_KEY_COLUMNS,
            "numbers[at] AS first_line",
            "numbers[last] AS last_line",
            "source.*",
        )
    )
    sources = segments.selectExpr("sequence", "doc AS source_id", "numbers")
    joined = lookup_join(
        line_ranges, sources, "sequence", salting=Salting(line_ranges, "doc")
    )
    return joined.withColumn("source_line", F.expr("numbers[at]"))


def _remove_runs(lines: Column, runs: Column) -> Column:
    """Concatenate the lines outside `runs`, whose first and last lines must both be ascending."""

    def slice_gaps(bound_lines: Column) -> Column:
        def slice_gap(i: Column) -> Column:
            start = F.nvl(F.get(runs, i - 1)["last_line"] + 1, F.lit(0))
            end = F.nvl(F.get(runs, i)["first_line"], F.size(bound_lines))
            return F.slice(bound_lines, start + 1, F.greatest(end - start, F.lit(0)))

        return F.transform(F.sequence(F.lit(0), F.size(runs)), slice_gap)

    return F.array_join(F.flatten(bind(lines, slice_gaps)), "\n")
