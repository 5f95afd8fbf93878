"""Graph jobs: connected components, shortest-path distances and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linked_facets.operators.components import find_linked_groups
from linked_facets.operators.filters import term_filter
from linked_facets.operators.graph import bfs_distances, page_rank
from linked_facets.operators.joins import Salting, lookup_join
from linked_facets.sources.release import Release, Source, open_release

# Placeholders for a missing name, which must not be used to link molecules.
PLACEHOLDER_NAMES = ("", "unnamed")

# Maps each node kind to its source table and key column.
NODE_KINDS = {
    "molecule": ("molecule_dictionary", "molregno"),
    "paper": ("docs", "doc_id"),
    "target": ("target_dictionary", "tid"),
}


def target_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group targets that share protein components, directly or transitively."""
    release = open_release(spark, source)
    groups = find_linked_groups(
        release["target_dictionary"],
        release["target_components"],
        "tid",
        "component_id",
    )
    return groups.toDF("tid", "family_id", "family_size")


def molecule_name_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group molecules that share names, so that a search finds salts and other forms together.

    Names are trimmed and compared case-insensitively.
    """
    release = open_release(spark, source)
    molecules = release["molecule_dictionary"]
    names = molecules.selectExpr(
        "molregno", "lower(trim(pref_name)) AS name"
    ).unionByName(
        release["entity_synonyms"].selectExpr(
            "molregno", "lower(trim(synonym)) AS name"
        )
    )
    valid_names = names.where(~F.col("name").isin(*PLACEHOLDER_NAMES))
    return find_linked_groups(molecules, valid_names, "molregno", "name")


def link_distance(
    spark: SparkSession, source: Source, indication: str = "velmoric fever"
) -> DataFrame:
    """Run a BFS over the molecule-paper graph from the molecules indicated for a disease.

    Returns every reachable molecule and paper with its hop count from the nearest start node.
    """
    release = open_release(spark, source)
    indications = term_filter(release["drug_indication"], "efo_term", [indication])
    molecules = _filter_known_nodes(
        release, indications.select("molregno").distinct(), "molecule"
    )
    start_nodes = molecules.selectExpr(f"{_node('molecule')} AS node")
    distances = bfs_distances(
        _build_edges(release, "compound_records", "molecule", "paper"), start_nodes
    )
    return distances.select("node.*", "distance")


def rank_linked_entities(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank molecules, papers and targets by PageRank over their link graph.

    A paper is linked to the molecules that it reports and to the targets of its assays.
    """
    release = open_release(spark, source)
    edges = _build_edges(release, "compound_records", "molecule", "paper").unionByName(
        _build_edges(release, "assays", "paper", "target")
    )
    return page_rank(edges, iterations, damping).select("node.*", "degree", "score")


def _node(kind: str) -> str:
    return f"struct('{kind}' AS kind, {NODE_KINDS[kind][1]} AS node_id)"


def _filter_known_nodes(
    release: Release, rows: DataFrame, kind: str, salting: Salting | None = None
) -> DataFrame:
    table, key = NODE_KINDS[kind]
    return lookup_join(rows, release[table].select(key), key, "left_semi", salting)


def _build_edges(release: Release, table: str, kind_a: str, kind_b: str) -> DataFrame:
    """Build an edge list from the rows of a table where both endpoints are existing nodes."""
    rows = release[table]
    for kind, other_kind in [(kind_a, kind_b), (kind_b, kind_a)]:
        rows = _filter_known_nodes(
            release, rows, kind, Salting(release[table], NODE_KINDS[other_kind][1])
        )
    return rows.selectExpr(f"{_node(kind_a)} AS a", f"{_node(kind_b)} AS b")
