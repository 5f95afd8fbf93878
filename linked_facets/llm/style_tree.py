"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The DOM trees (`dom.py`) of all pages on a host are merged into one. Template boilerplate repeats
with the same style and text, whereas article content varies between pages. Importance is therefore
based on entropy, using the node's page count as the logarithm base:

- An element's presentation importance is the entropy of its styles (its child sequences).
- A text node's content importance is 1 minus the mean entropy of its blocks across pages.
- A subtree's importance combines its presentation importance with that of its children.

Subtrees that score well below the site's main text are pruned from each page. Entropy is unreliable
for small sites, and reader comments vary as much as articles do, so importance is also weighted by
markup signals: tags, class names, link density and the article boundary. Class names and links can
only lower a score, and class names are ignored on the ancestors of the main text.

The merged tree is stored as a node table and pre-aggregated in each task before the shuffle, so
host skew is not a problem. Pruning runs once per layout (the set of nodes a page uses). If there
are too many layouts to broadcast, the join is salted for the most frequent ones.
"""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh64_intdigest

from linked_facets.llm.arrays import iter_row_chunks
from linked_facets.llm.documents import unique_column_name
from linked_facets.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADING,
    HINTED,
    LAYOUT,
    MAIN,
    NAMED,
    PROSE,
    TEXT,
    TITLE,
    UNMARKED,
    Page,
)
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.scratch import materialize, materialized

# For an element with l styles, its own entropy is weighted by 1 - ATTENUATION^l.
ATTENUATION = 0.9
OUTSIDE_ARTICLE_WEIGHT = 0.5
# Importance multipliers for each boilerplate mark, and for nodes that contain only link text.
MARK_WEIGHTS = {UNMARKED: 1.0, HINTED: 0.85, NAMED: 0.05, FURNITURE: 0.0}
LINK_TEXT_WEIGHT = 0.05
CHUNK_BYTES = 4 << 20

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_NUMBER = re.compile(r"[0-9]+")
_NODES_TYPE = pa.list_(
    pa.struct(
        {"node": pa.int64(), **dict.fromkeys(["parent", "role", "mark"], pa.int32())}
    )
)
_COUNT_COLUMNS = ("pages", "uses", "chars", "link_chars")
_PAGE_STATS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["node", "feature", *_COUNT_COLUMNS, "layout"], pa.int64()),
        "nodes": _NODES_TYPE,
    }
)
_PARSED_PAGE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "nodes": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
    }
)


class SiteNode(NamedTuple):
    """A node in a page layout, with its site-wide statistics.

    Attributes:
        importance: Presentation importance for an element, content importance for a text node.
        variants: Number of distinct styles or blocks.
        uses: Mean number of occurrences per page that contains the node.
        distinct_chars: Total length of the distinct blocks.
    """

    parent: int
    role: int
    mark: int
    importance: float
    variants: int
    uses: float
    distinct_chars: float
    link_share: float


def extract_main_text(
    pages: DataFrame,
    margin: float = 0.35,
    *,
    trust_markup: bool = True,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's article blocks, in order, joined by two newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML, or a page with no article, yields an empty string. A page without a host is
    treated as its own site. Duplicate rows get the same result, and a site made up entirely of
    duplicates is scored on markup alone. Ties for the main text go to the earlier candidate.

    Args:
        margin: How far a subtree's importance may fall below that of the site's main text.
        trust_markup: Pass False to ignore the tags and classes that usually mark menus or articles.
    """
    valid_html = F.make_valid_utf8(F.coalesce(html, F.lit("")))
    site_key = _site_key(F.col(url), valid_html)
    page_stats = pages.select(
        site_key.alias("site"), valid_html.alias("html")
    ).mapInArrow(
        lambda batches: map(
            _aggregate_page_stats, iter_row_chunks(batches, "html", CHUNK_BYTES)
        ),
        from_arrow_schema(_PAGE_STATS_SCHEMA),
    )

    @F.arrow_udf("array<boolean>")
    def compute_masks(layouts: pa.Array) -> pa.Array:
        trees = ([SiteNode(**node) for node in nodes.as_py()] for nodes in layouts)
        masks = (select_content_nodes(tree, margin, trust_markup) for tree in trees)
        return pa.array(masks, pa.list_(pa.bool_()))

    @F.arrow_udf(from_arrow_type(_PARSED_PAGE_TYPE))
    def parse_pages(sites: pa.Array, sources: pa.Array) -> pa.Array:
        parsed = (
            Page(source.as_py(), site.as_py()) for site, source in zip(sites, sources)
        )
        records = (
            (
                _hash_layout(page),
                [b.node for b in page.blocks],
                [b.text for b in page.blocks],
            )
            for page in parsed
        )
        return pa.array(records, _PARSED_PAGE_TYPE)

    parsed_pages = pages.select(
        F.struct("*"), F.xxhash64(url, html), parse_pages(site_key, valid_html)
    )
    parsed_pages = parsed_pages.toDF("row", "digest", "page").select(
        "row", "digest", "page.*"
    )
    with materialized(page_stats) as stats:
        layout_masks = materialize(
            _build_layout_trees(stats).select(
                "layout", compute_masks("tree").alias("is_kept")
            )
        )
        layouts = stats.where("layout IS NOT NULL")
        page_layouts = layouts.selectExpr("layout", "explode(sequence(1, pages))")
        joined = lookup_join(
            parsed_pages,
            layout_masks,
            "layout",
            "left",
            Salting(page_layouts, "digest"),
        )

    content_blocks = F.filter("texts", lambda _, i: F.col("is_kept")[F.col("nodes")[i]])
    temp_col = unique_column_name(pages)
    extracted = joined.select(
        "row.*", F.array_join(content_blocks, "\n\n").alias(temp_col)
    )
    return extracted.withColumn("text", F.col(temp_col)).drop(temp_col)


def select_content_nodes(
    tree: list[SiteNode], margin: float, trust_markup: bool = True
) -> list[bool]:
    """Return a mask of the nodes that contain main text. Parents must precede their children."""
    if not trust_markup:
        role_overrides = {MAIN: LAYOUT, ARTICLE: LAYOUT}
        tree = [
            node._replace(role=role_overrides.get(node.role, node.role), mark=UNMARKED)
            for node in tree
        ]
    if (main_node := _find_main_text_node(tree)) is None:
        return [False] * len(tree)
    ancestors = [main_node]
    while ancestors[-1]:
        ancestors.append(tree[ancestors[-1]].parent)
    weights = _compute_node_weights(tree, trusted=set(ancestors))
    text_nodes = [n for n, node in enumerate(tree) if node.role == TEXT and weights[n]]

    # Duplicate pages lower importances site-wide, so shift them until the main text scores 1.
    offset = 1 - tree[main_node].importance
    subtree_importances = _compute_subtree_importances(tree, weights)
    containers = [0]
    for n, node in enumerate(tree[1:], 1):
        is_prose = node.role in (PROSE, HEADING, TITLE, TEXT)
        containers.append(containers[node.parent] if is_prose else n)
    # Prose scores at least as high as its container, so a heading shared by all articles is kept.
    importances = {
        n: max(tree[n].importance, subtree_importances[containers[n]])
        for n in text_nodes
    }
    scores = {n: min(importances[n] + offset, 1) * weights[n] for n in text_nodes}

    titles = {
        n
        for n in text_nodes
        if tree[tree[n].parent].role == TITLE and scores[n] >= 1 - margin
    }
    in_article = _find_article_nodes(tree, ancestors, titles)
    return [
        scores.get(n, 0) * (1 if in_article[n] else OUTSIDE_ARTICLE_WEIGHT)
        >= 1 - margin
        for n in range(len(tree))
    ]


def _compute_node_weights(tree: list[SiteNode], trusted: set[int]) -> list[float]:
    """Weight each node by its mark and link density. Links in headings are not penalized."""
    weights = [1.0]
    for n, node in enumerate(tree[1:], 1):
        link_penalty = (
            0 if tree[node.parent].role in (HEADING, TITLE) else node.link_share**2
        )
        mark_weight = 1 if n in trusted else MARK_WEIGHTS[node.mark]
        weights.append(
            weights[node.parent]
            * mark_weight
            * (1 - (1 - LINK_TEXT_WEIGHT) * link_penalty)
        )
    return weights


def _find_main_text_node(tree: list[SiteNode]) -> int | None:
    """Return the text node with the most distinct text, preferring nodes in a marked article."""
    weights = _compute_node_weights(tree, trusted=set())
    landmark_priorities = [0]
    for node in tree[1:]:
        landmark_priorities.append(
            max(
                landmark_priorities[node.parent],
                {MAIN: 1, ARTICLE: 2}.get(node.role, 0),
            )
        )

    def sort_key(n: int) -> tuple[int, float]:
        return (
            landmark_priorities[n] * (weights[n] > 0.5),
            tree[n].distinct_chars * weights[n],
        )

    text_nodes = (n for n, node in enumerate(tree) if node.role == TEXT and weights[n])
    return max(text_nodes, key=sort_key, default=None)


def _compute_subtree_importances(
    tree: list[SiteNode], weights: list[float]
) -> list[float]:
    """Combine each node's importance with that of its descendants, bottom-up."""
    importances = [0.0] * len(tree)
    child_sums = [0.0] * len(tree)
    child_uses = [0.0] * len(tree)
    for n, node in reversed(list(enumerate(tree))):
        if node.role == TEXT:
            importances[n] = node.importance * weights[n]
        elif child_uses[n]:
            own_importance = (1 - ATTENUATION**node.variants) * node.importance
            importances[n] = (
                own_importance + (1 - own_importance) * child_sums[n] / child_uses[n]
            )
        else:
            continue
        if n and weights[n] > MARK_WEIGHTS[NAMED] * weights[node.parent]:
            child_sums[node.parent] += node.uses * importances[n]
            child_uses[node.parent] += node.uses
    return importances


def _find_article_nodes(
    tree: list[SiteNode], ancestors: list[int], titles: set[int]
) -> list[bool]:
    """Return a mask of the smallest subtree around the main text that is marked or has a title."""
    has_title = [n in titles for n in range(len(tree))]
    for n in reversed(range(1, len(tree))):
        has_title[tree[n].parent] |= has_title[n]
    landmarks = [n for n in ancestors if tree[n].role in (MAIN, ARTICLE)]
    article_root = next(iter(landmarks or filter(has_title.__getitem__, ancestors)), 0)

    in_article = [article_root == 0]
    for n, node in enumerate(tree[1:], 1):
        in_article.append(
            n == article_root
            or in_article[node.parent]
            or n in titles
            and not has_title[article_root]
        )
    return in_article


def _site_key(url: Column, html: Column) -> Column:
    host = F.regexp_extract(F.lower(F.trim(F.make_valid_utf8(url))), _HOST_PATTERN, 1)
    return F.when(host != "", host).otherwise(
        F.concat(F.lit("/"), F.hex(F.xxhash64(html)))
    )


def _hash_layout(page: Page) -> int:
    return (
        xxh64_intdigest(repr([(node.id, node.mark) for node in page.nodes]).encode())
        >> 1
    )


def _aggregate_page_stats(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate a batch of pages into counts per node, per node feature and per layout.

    A feature is a style or a text block. Numbers are normalized because dates and counters are
    also part of a template.
    """
    counts: dict[tuple[int, int | None], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    layouts, layout_page_counts = {}, Counter()
    for site, html in zip(pages["site"].to_pylist(), pages["html"].to_pylist()):
        page = Page(html, site)
        layout = _hash_layout(page)
        layouts.setdefault(layout, page.nodes)
        layout_page_counts[layout] += 1
        occurrences = [
            (node.id, style, 0, 0) for node in page.nodes for style in node.styles
        ]
        for block in page.blocks:
            text = _NUMBER.sub("0", block.text)
            occurrences.append(
                (page.nodes[block.node].id, text, len(block.text), block.link_chars)
            )
        seen = set()
        for node, feature, chars, link_chars in occurrences:
            for key in (node, None), (node, xxh64_intdigest(feature.encode()) >> 1):
                count = counts[key]
                count[0] += key not in seen
                count[1] += 1
                count[2] += chars
                count[3] += link_chars
                seen.add(key)

    rows = [(*key, *count, None, None) for key, count in counts.items()]
    for layout, nodes in layouts.items():
        node_records = [(node.id, node.parent, node.role, node.mark) for node in nodes]
        rows.append(
            (
                None,
                None,
                layout_page_counts[layout],
                None,
                None,
                None,
                layout,
                node_records,
            )
        )
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PAGE_STATS_SCHEMA))
    )


def _build_layout_trees(page_stats: DataFrame) -> DataFrame:
    """Return one row per `layout` with its `tree`, an array of `SiteNode` structs."""
    grouped = page_stats.where("node IS NOT NULL").groupBy("node", "feature")
    feature_stats = grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    totals = (
        F.expr(f"sum({name}) FILTER (WHERE feature IS NULL) AS {name}")
        for name in _COUNT_COLUMNS
    )
    feature_aggs = {
        "variants": "count(*)",
        "distinct_chars": "sum(chars / uses)",
        "mean_log_pages": "avg(ln(pages))",
        "uses_log_uses": "sum(uses * ln(uses))",
    }
    node_stats = feature_stats.groupBy("node").agg(
        *totals,
        *(
            F.expr(f"{sql} FILTER (WHERE feature >= 0) AS {n}")
            for n, sql in feature_aggs.items()
        ),
    )
    presentation_importance = "if(uses = 1, 0, 1 - uses_log_uses / uses / ln(uses))"
    content_importance = "if(pages = 1, 1, 1 - mean_log_pages / ln(pages))"
    site_tree = node_stats.selectExpr(
        "node",
        f"round(if(chars = 0, {presentation_importance}, {content_importance}), 9) AS importance",
        "variants",
        "uses / pages AS uses",
        "round(distinct_chars) AS distinct_chars",
        "link_chars / greatest(chars, 1) AS link_share",
    )

    layouts = (
        page_stats.where("layout IS NOT NULL").select("layout", "nodes").distinct()
    )
    layout_nodes = layouts.selectExpr("layout", "posexplode(nodes)").select(
        "layout", "pos", "col.*"
    )
    enriched = lookup_join(
        layout_nodes, site_tree, "node", salting=Salting(layout_nodes, "layout")
    )
    node = F.struct("pos", F.struct(*SiteNode._fields).alias("node"))
    return enriched.groupBy("layout").agg(
        F.sort_array(F.collect_list(node))["node"].alias("tree")
    )
