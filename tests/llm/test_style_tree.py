"""Tests for style-tree main text extraction. All pages in this file are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from linked_facets.llm import jobs, style_tree
from linked_facets.llm.dom import Page
from linked_facets.llm.style_tree import extract_main_text
from linked_facets.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_kept,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, physical_plan

# No tag or class name in this markup distinguishes the template from the article.
NON_SEMANTIC_HTML = """<html><body><div class=k1><h1>The Daily Example</h1></div>
<div class=k2>Home | World | Sport</div><p>Visitor number {number}</p>
<div class=k3><h1>{title}</h1>{paragraphs}<h2>Further reading</h2><p>{last}</p>
<div class=k4>Tell your friends about this page</div><div class=k5>{rotating}</div></div>
<div><p>{disclaimer}</p></div></body></html>"""

SEMANTIC_HTML = """<!DOCTYPE html><head><title>Not this</title><script>x = "</p><p>"</script></head>
<form id=all><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookieNotice">We bake.</div><div class="layout with-sidebar"><main><article>
<header class=entry-header><h1>A &amp; B</h1></header>
<p>First <a href=x>linked</a> para<b>graph</b>.
<div class="ad">Buy now</div><p hidden>Unseen</p>
<p>Second,<br>\n  longer &#x41;<!-- no --> paragraph.
<ul><li>One<li>Two</ul><footer>Tags</footer></article>
<section id=comments><article><p>A reader writes</p></article></section></main>
<aside>More</aside></div><div><a href=1>Other story</a> <a href=2>And another</a></div></form>"""


def make_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def generate_non_semantic_page(rng: Random) -> tuple[str, str]:
    title, *paragraphs, last = (random_text(rng, 12) for _ in range(rng.randint(4, 9)))
    source = NON_SEMANTIC_HTML.format(
        number=rng.randrange(10**6),
        title=title,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        last=last,
        rotating=rng.choice(["Try our soap", "Try our soup"]),
        disclaimer="Nothing here is advice. " * 60,
    )
    return source, "\n\n".join([title, *paragraphs, "Further reading", last])


@pytest.mark.parametrize("trust_markup", [True, False])
def test_detects_template_from_entropy_alone(spark, as_if_large, trust_markup):
    rng = Random(0)
    pages = [generate_non_semantic_page(rng) for _ in range(60)]
    rows = [
        (n, f"https://SITE{n % 2}.example:80/{n}", source)
        for n, (source, _) in enumerate(pages)
    ]
    result_df = extract_main_text(make_pages_df(spark, rows), trust_markup=trust_markup)
    assert_rows(
        result_df.select("page_id", "text"),
        [(n, text) for n, (_, text) in enumerate(pages)],
    )


def test_keeps_article_and_drops_comments_despite_misleading_markup(spark):
    templates = [
        '<article class="post tag-social"><h2>{0}</h2><p>{1}<p>{2}</article>',
        '<article><h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}</div></article>',
        '<h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}</div>',
        '<article><h1>{0}</h1><p>{1}<section id="related-work"><p>{2}</section></article>',
        '<article><h1><a href="/">{0}</a></h1><p>{1}<p>{2}</article>',
        '<main><article><h1>{0}</h1><p>{1}<p>{2}</article><div class="responses"><p>{3}</main>',
        "<article><h1>{0}</h1><p>{1}<p>{2}</p><article><p>{3}</article></article>",
        '<div class="widget"><h1>{0}</h1><p>{1}<p>{2}</p><div class="comment-list">{3}</div></div>',
        "<article><h1>{0}</h1><p>{4}<x-tip>{5}</x-tip>{6}<p>{2}</article>",
    ]
    rng, rows, expected = Random(1), [], []
    for page_id in range(20 * len(templates)):
        host = page_id % len(templates)
        blocks = [random_text(rng, size) for size in (5, 60, 40, 300)]
        body = templates[host].format(
            *blocks, blocks[1][:50], blocks[1][50:60], blocks[1][60:]
        )
        source = f"<nav><a href=/>Home</a></nav>{body}<div>All rights reserved</div>"
        rows.append((page_id, f"//site{host}.example/{page_id}", source))
        expected.append((page_id, "\n\n".join(blocks[:3])))
    assert_rows(
        extract_main_text(make_pages_df(spark, rows)).select("page_id", "text"),
        expected,
    )


def test_node_importance_matches_reference_style_tree(spark):
    sources = [
        generate_non_semantic_page(Random(page_id % 9))[0] for page_id in range(12)
    ]
    style_counts = defaultdict(Counter)
    pages_by_node_text = defaultdict(lambda: defaultdict(set))
    for page_id, page in enumerate(
        parsed := [Page(source, "site") for source in sources]
    ):
        for node in page.nodes:
            style_counts[node.id].update(node.styles)
        for block in page.blocks:
            pages_by_node_text[page.nodes[block.node].id][
                re.sub(r"\d+", "0", block.text)
            ].add(page_id)

    def compute_importance(node_id: int) -> float:
        if node_id in pages_by_node_text:
            entropies = [
                math.log(len(ids), len(sources))
                for ids in pages_by_node_text[node_id].values()
            ]
            return 1 - sum(entropies) / len(entropies)
        total = style_counts[node_id].total()
        return -sum(
            n / total * math.log(n / total, total)
            for n in style_counts[node_id].values()
        )

    batches = (
        pa.record_batch({"site": ["site"] * 6, "html": sources[offset::2]})
        for offset in (0, 1)
    )
    stats_df = spark.createDataFrame(
        pa.Table.from_batches(map(style_tree._aggregate_page_stats, batches))
    )
    (layout,) = style_tree._build_layout_trees(stats_df).collect()
    expected = [compute_importance(node.id) for node in parsed[0].nodes]
    assert [node.importance for node in layout.tree] == pytest.approx(
        expected, abs=1e-8
    )


def test_skewed_layout_is_salted_across_partitions_without_shuffling_html(
    spark, as_if_large
):
    texts = [random_text(Random(n), 12) for n in range(600)]
    rows = [(n, f"//one.example/{n}", f"<p>{text}") for n, text in enumerate(texts)]
    result_df = extract_main_text(make_pages_df(spark, rows))
    with_partition_df = result_df.selectExpr(
        "page_id", "text", "spark_partition_id() AS task"
    )

    _, extracted, partition_ids = zip(*sorted(with_partition_df.collect()))

    assert list(extracted) == texts
    assert max(Counter(partition_ids).values()) < 0.6 * len(rows)
    shuffle_input = re.search(
        r"Exchange .*_salt.*\n(.*)", physical_plan(with_partition_df)
    )[1]
    assert "texts#" in shuffle_input and not re.search(r"html#|row#\d+,", shuffle_input)


def test_learns_template_per_host(spark):
    rows = [
        (n, f"//one.example/{n}", f"<div>Motto</div><div>{'abc'[n] * 9}</div>")
        for n in range(3)
    ]
    rows.append((3, "two.example/3", "<div>Motto</div><div>ddd</div>"))
    text_by_page = dict(
        extract_main_text(make_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )
    assert text_by_page == {0: "a" * 9, 1: "b" * 9, 2: "c" * 9, 3: "Motto\n\nddd"}


def test_single_and_duplicate_pages_fall_back_to_markup(spark):
    urls = ["http://a.example", "http://b.example/1", "http://b.example/2", None]
    result_df = extract_main_text(
        make_pages_df(spark, [(n, url, SEMANTIC_HTML) for n, url in enumerate(urls)])
    )
    expected = (
        "A & B\n\nFirst linked paragraph.\n\nSecond, longer A paragraph.\n\nOne\n\nTwo"
    )
    assert [row.text for row in result_df.collect()] == [expected] * 4


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("1 < 2 &lt;p&gt; &amp;lt;", ["1 < 2 <p> &lt;"]),
        ("<P title='a>b'>one</b></div><hr>two<p", ["one", "two"]),
        ("a<script>never closed <p>b", ["a"]),
        (
            "a<svg/> b<span style='display: none'>c<span>d</span>e</span> f<!-- g",
            ["a b f"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html(source, blocks):
    assert [block.text for block in Page(source, "site").blocks] == blocks


def test_handles_edge_case_rows(spark):
    paragraphs = [random_text(Random(n), 20) for n in range(5_000)]
    rows = [
        (1, "http://a.example", None),
        (2, None, ""),
        (None, "", "<nav>only a menu</nav>"),
        (3, "not a url", "<div>" * 5_000 + "deep"),
        (4, "http://b.example", "<p>" + "<p>".join(paragraphs)),
        *[(5, "http://c.example", "twice")] * 2,
    ]
    result_df = extract_main_text(with_clashing_columns(make_pages_df(spark, rows)))
    texts = ["", "", "", "deep", "\n\n".join(paragraphs), "twice", "twice"]
    assert_rows(
        result_df.select("page_id", "text"),
        [(row[0], text) for row, text in zip(rows, texts)],
    )
    assert_clashing_columns_kept(result_df.collect())
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, medium_release):
    expected = []
    for page_id, url, source in spark.read.parquet(
        f"{medium_release}/pages.parquet"
    ).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_main_texts(spark, medium_release), expected)
