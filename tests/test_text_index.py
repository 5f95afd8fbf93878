"""Tests for searching and incrementally updating stored text indexes. All texts are synthetic."""

from itertools import product
from random import Random

import pytest

from linked_facets.catalog import PAPERS
from linked_facets.operators import text_index
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.postings import ranked_search, term_postings
from linked_facets.operators.text_index import TextIndex
from linked_facets.plans import publishing, text_search
from linked_facets.sources import store
from linked_facets.sources.store import StoredTable
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, physical_plan, write_release

SCHEMA = "id bigint, body string"
WORD_WEIGHTS = {
    "common": 30,
    "usual": 12,
    "of": 10,
    "filler": 60,
    "rare": 1,
    "scarce": 1,
}
_RNG = Random(6)
TEXTS = [
    " ".join(
        _RNG.choices(
            list(WORD_WEIGHTS), list(WORD_WEIGHTS.values()), k=_RNG.randrange(5, 16)
        )
    )
    for _ in range(1500)
] + [None, "", "of of"]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> TextIndex:
    body_index = TextIndex(spark, tmp_path_factory.mktemp("index"), "id", "body")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "ROWS_PER_RANGE", 2_000)
        body_index.build(create_small_dataframe(spark, enumerate(TEXTS), SCHEMA))
    assert len(body_index.table.ranges()) > 1
    return body_index


def reference_phrase_starts(text: str | None, phrase: str, slop: int) -> set[int]:
    term_offsets = [
        (offset, term)
        for offset, term in enumerate(phrase.lower().split())
        if term != "of"
    ]
    tokens = (text or "").split()
    candidate_positions = (
        [pos for pos, token in enumerate(tokens) if token == term]
        for _, term in term_offsets
    )
    starts = set()
    for positions in product(*candidate_positions) if term_offsets else ():
        shifts = [pos - offset for pos, (offset, _) in zip(positions, term_offsets)]
        if max(shifts) - min(shifts) <= slop:
            starts.add(positions[0])
    return starts


@pytest.mark.parametrize(
    ("phrase", "slop"),
    [
        ("Common of RARE", 0),
        ("usual rare", 1),
        ("usual rare", 2),
        ("of common scarce usual", 4),
        ("usual usual", 0),
        ("rare", 3),
        ("rare unknown", 5),
        ("of", 0),
    ],
)
def test_phrase_search_matches_brute_force(index, written_plans, phrase, slop):
    expected_starts = (
        (key, reference_phrase_starts(text, phrase, slop))
        for key, text in enumerate(TEXTS)
    )
    matches_df = index.phrase(phrase, slop)
    assert_rows(
        matches_df,
        [(key, len(starts), min(starts)) for key, starts in expected_starts if starts],
    )
    assert "body" not in "".join([*written_plans, physical_plan(matches_df)])


@pytest.mark.parametrize(
    ("query", "size"),
    [
        ("rare scarce usual common", 30),
        ("common usual", 5),
        ("rare unknown", 900),
        ("of", 3),
    ],
)
def test_pruned_search_matches_exhaustive_search(spark, index, query, size):
    documents_df = create_small_dataframe(spark, enumerate(TEXTS), SCHEMA)
    assert_rows(
        index.search(query, size),
        ranked_search(documents_df, "id", "body", query, size),
    )


def test_top_k_search_skips_most_postings_of_common_term(spark, index):
    documents_df = create_small_dataframe(spark, enumerate(TEXTS), SCHEMA)
    query = "rare scarce common"
    ranking = index.rank(query, 100)
    assert_rows(ranking.hits, ranked_search(documents_df, "id", "body", query, 100))
    *rare_stats, common_stats = ranking.efforts
    assert all(
        stats.is_essential and stats.n_scored == stats.doc_freq for stats in rare_stats
    )
    assert (
        not common_stats.is_essential
        and 0 < common_stats.n_scored < common_stats.doc_freq / 5
    )


def test_index_sync_analyzes_only_changed_texts(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, tmp_path / "table", ["id"])
    index = TextIndex(spark, tmp_path / "index", "id", "body")
    analyzed_ids = []
    table.replace(
        create_small_dataframe(
            spark, enumerate(["red fox", "red hen", "old fox"]), SCHEMA
        )
    )
    index.follow(table)

    def spy_term_postings(documents_df, *args):
        analyzed_ids.extend(row.id for row in documents_df.collect())
        return term_postings(documents_df, *args)

    monkeypatch.setattr(text_index, "term_postings", spy_term_postings)
    # Simulate a crash after writing the postings but before writing the term statistics.
    monkeypatch.setattr(index, "_store_terms", lambda counts: None)
    table.upsert(
        create_small_dataframe(
            spark, [(0, None), (1, "red hen"), (7, "new red fox")], SCHEMA
        )
    )
    for _ in range(2):
        index.follow(table)
    assert sorted(analyzed_ids) == [0, 7]
    assert_rows(index.postings(), term_postings(table.read(), "id", "body"))
    assert_rows(index.phrase("new red fox"), [(7, 1, 0)])

    table.replace(create_small_dataframe(spark, [(8, "red fox")], SCHEMA))
    index.follow(table)
    assert_rows(index.phrase("red fox"), [(8, 1, 0)])


def test_index_sync_removes_deleted_documents(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table", ["id"])
    index = TextIndex(spark, tmp_path / "index", "id", "body")
    table.replace(
        create_small_dataframe(
            spark, enumerate(["red fox", "red hen", "old fox", None]), SCHEMA
        )
    )
    index.follow(table)

    deleted_df = table.read().where("id IN (0, 3)")
    table.overwrite(create_small_dataframe(spark, [(2, "old hen")], SCHEMA), deleted_df)
    table.upsert(create_small_dataframe(spark, [(9, "red hen")], SCHEMA))
    index.follow(table)
    assert_rows(index.postings(), term_postings(table.read(), "id", "body"))
    doc_freq_df = index.term_table().select("term", "doc_freq")
    assert_rows(doc_freq_df, [(None, 3), ("hen", 3), ("old", 1), ("red", 2)])
    assert not table.has_removed_since(index.origin())


def test_warehouse_abstract_index_reflects_upserts(spark, tmp_path):
    release_dir = write_release(
        tmp_path / "in", docs=[{"doc_id": 1, "title": "Old", "abstract": "fox"}]
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    publishing.build_papers(spark, release_dir, warehouse.location)
    text_search.build_term_postings(spark, warehouse, warehouse.location)
    changed_rows = [(1, "Old", "hen", 1), (2, "New", "fox", 2)]
    schema = "doc_id bigint, title string, abstract string, line_no bigint"
    changes_df = create_small_dataframe(spark, changed_rows, schema)
    papers_table = warehouse.mergeable(PAPERS)
    papers_table.upsert(papers_table.padded(changes_df))
    hits_df = text_search.indexed_search_papers(
        spark, warehouse, warehouse.location, "fox"
    )
    assert_rows(hits_df.select("doc_id", "title"), [(2, "New")])
