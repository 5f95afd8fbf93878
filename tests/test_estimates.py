"""Tests for the error bounds of approximate queries and for model quality on held-out data."""

import itertools
import math
import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from linked_facets.models import metrics
from linked_facets.models.clustering import cluster_points
from linked_facets.models.regression import predict_number, predict_probability
from linked_facets.models.text_classifier import classify_text
from linked_facets.models.topics import find_topics
from linked_facets.operators import sketches
from linked_facets.operators.frames import create_small_dataframe
from linked_facets.operators.scaling import standardize
from linked_facets.operators.sketches import frequent_terms
from linked_facets.plans import charts, predictions
from linked_facets.plans.sql import StatementRegistry
from linked_facets.sources.warehouse import Warehouse
from tests.support import assert_rows, rows, run_sql, write_release


@pytest.fixture(params=["medium_release", "odd_release"])
def release(request) -> str:
    return request.getfixturevalue(request.param)


def reference_property_vectors(release: str) -> tuple[list[int], np.ndarray]:
    all_finite = " AND ".join(
        f"isfinite({column}::DOUBLE)" for column in predictions.PROPERTY_COLUMNS
    )
    table = run_sql(release, f"SELECT * FROM compound_properties WHERE {all_finite}")
    points = np.column_stack(
        [table[column].to_numpy() for column in predictions.PROPERTY_COLUMNS]
    )
    return table["molregno"].to_pylist(), (points - points.mean(axis=0)) / points.std(
        axis=0
    )


def copy_release_with_table(
    release: str, output_dir, table: str, replacement: str
) -> str:
    output_dir.mkdir()
    for name in {"activities", "assays", "code_lists", "compound_properties"} - {table}:
        shutil.copy(f"{release}/{name}.parquet", output_dir)
    modified = run_sql(release, f"SELECT * REPLACE ({replacement}) FROM {table} t")
    pq.write_table(modified, output_dir / f"{table}.parquet")
    return str(output_dir)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, release):
    groups = run_sql(
        release,
        """SELECT standard_type, standard_units, list(standard_value) FROM activities
        WHERE isfinite(standard_value) AND standard_type NOT NULL AND standard_units NOT NULL
        GROUP BY ALL""",
    )
    boxes = {
        box[:2]: box
        for box in charts.approx_activity_box_plot(spark, release).collect()
    }
    assert len(boxes) == groups.num_rows
    for *group, values in rows(groups):
        box, n = boxes[tuple(group)], len(values)
        assert (box.n, box.min_value, box.max_value) == (n, min(values), max(values))
        for p, estimate in [(0.25, box.q1), (0.5, box.median), (0.75, box.q3)]:
            assert sum(value < estimate for value in values) <= (p + 0.01) * n + 1
            assert sum(value <= estimate for value in values) >= (p - 0.01) * n - 1


def test_approx_distinct_counts_are_within_five_percent(spark, release):
    exact = run_sql(
        release,
        """SELECT facet, value, count(*), count(DISTINCT molregno), count(DISTINCT a.doc_id)
        FROM activities a JOIN assays USING (assay_id) JOIN target_dictionary USING (tid),
            (VALUES ('all', ''), ('organism', organism), ('target_type', target_type))
                AS buckets(facet, value)
        WHERE value IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:] for row in rows(charts.approx_related_counts(spark, release))
    }
    assert estimates.keys() == {row[:3] for row in rows(exact)}
    for row in rows(exact):
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_approx_word_cloud_includes_all_frequent_terms(spark, release):
    postings = run_sql(release, StatementRegistry()["build_term_postings"]).to_pydict()
    counts = dict(zip(postings["term"], postings["doc_freq"]))
    n = len(set(postings["doc_id"]))
    cloud = charts.approx_word_cloud(spark, release).collect()
    assert {row.term for row in cloud} >= {
        term for term in counts if 20 * counts[term] >= n
    }
    for row in cloud:
        assert row.n_papers == n and counts[row.term] >= 0.04 * n
        assert abs(row.approx_n - counts[row.term]) <= max(0.01 * n, 1)


def test_frequent_terms_handles_long_tail_of_rare_terms(spark):
    texts = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "concat('all u', id, ' v', id, "
        "if(id % 20 = 0, ' edge', ''), if(id % 26 = 0, ' rare', '')) AS t"
    )
    result = frequent_terms(texts, "t", 0.05, 0.01).collect()
    counts = {row.term: row.approx_n for row in result}
    assert counts == pytest.approx({"all": 20_000, "edge": 1000}, abs=200)


def test_rare_terms_in_long_texts_are_not_shuffled(spark, monkeypatch):
    materialized = []
    original_materialize = sketches.materialize_observed

    def materialize_spy(*args, **kwargs):
        materialized.append(original_materialize(*args, **kwargs))
        return materialized[0]

    monkeypatch.setattr(sketches, "materialize_observed", materialize_spy)
    unique_terms = (
        "array_join(transform(sequence(1, 700), n -> concat('t', id, 'x', n)), ' ')"
    )
    texts = spark.range(0, 400, numPartitions=2).selectExpr(
        f"'all ' || {unique_terms} AS t"
    )
    assert_rows(frequent_terms(texts, "t", 0.05, 0.01), [("all", 400, 400)])
    assert materialized[0][0].count() == 2


def test_similar_molecules_match_exact_nearest_neighbours(spark, medium_release):
    ids, points = reference_property_vectors(medium_release)
    result = predictions.approx_similar_molecules(spark, medium_release).sort(
        "molregno", "rank"
    )
    neighbours_by_id = {
        key: list(group)
        for key, group in itertools.groupby(result.collect(), lambda r: r[0])
    }
    therapeutic_sql = (
        "SELECT molregno FROM molecule_dictionary WHERE therapeutic_flag = 1"
    )
    assert neighbours_by_id.keys() == set(ids) & set(
        run_sql(medium_release, therapeutic_sql)[0].to_pylist()
    )
    for key, neighbours in neighbours_by_id.items():
        distances = np.linalg.norm(points - points[ids.index(key)], axis=1)
        actual = [row.distance for row in neighbours]
        assert actual == pytest.approx(np.sort(distances)[1:6])
        assert actual == pytest.approx(
            [distances[ids.index(row.neighbour_molregno)] for row in neighbours]
        )


def test_molecules_are_assigned_to_nearest_centroid_of_eight_compact_clusters(
    spark, release
):
    ids, points = reference_property_vectors(release)
    assignments = {
        row.molregno: row
        for row in predictions.cluster_molecules(spark, release).collect()
    }
    centroids = {(row.cluster, tuple(row.centre)) for row in assignments.values()}
    assert sorted(cluster_id for cluster_id, _ in centroids) == list(
        range(8)
    ) and assignments.keys() == set(ids)
    for key, point in zip(ids, points):
        assert assignments[key].distance == pytest.approx(
            math.dist(point, assignments[key].centre)
        )
        assert assignments[key].distance == pytest.approx(
            min(math.dist(point, c) for _, c in centroids)
        )
    assert np.mean([row.distance**2 for row in assignments.values()]) <= 2.4


def test_cluster_count_is_capped_by_distinct_points(spark):
    points = standardize(
        spark.range(9).selectExpr("id", "id % 3 AS x", "0.1D AS y"), "xy"
    )
    result = cluster_points(points, "id", "xy", 8, seed=1).collect()
    assert {(row.id % 3, row.cluster, row.centre[1]) for row in result} == {
        (n, n, 0.0) for n in range(3)
    }
    assert [row.distance for row in result] == pytest.approx([0] * 9)


def test_extreme_outliers_do_not_reduce_cluster_count(spark):
    points = spark.range(200).selectExpr(
        "id", "if(id < 4, pow(1000, id + 1), id % 7) AS x"
    )
    assert (
        cluster_points(points, "id", "x", 8, seed=1)
        .select("cluster")
        .distinct()
        .count()
        == 8
    )


def test_inactivity_model_meets_held_out_auc_threshold(spark, medium_release, tmp_path):
    scored = predictions.predict_inactive(spark, medium_release, tmp_path).toPandas()
    test_set = scored[scored.held_out & scored.inactive.notna()]
    ranks = test_set.p_inactive.rank()
    is_positive = test_set.inactive.astype(bool)
    auc = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert len(test_set) >= 1000 and auc >= 0.62
    metadata = Warehouse(spark, tmp_path).table("inactivity_predictions").notes()
    assert metadata["held_out_area_under_roc"] == pytest.approx(auc)


def test_assay_type_classifier_meets_held_out_accuracy_threshold(
    spark, medium_release, tmp_path
):
    scored = predictions.classify_assay_type(spark, medium_release, tmp_path).toPandas()
    test_set = scored[scored.held_out & scored.known_type.notna()]
    accuracy = (test_set.known_type == test_set.predicted_type).mean()
    assert len(test_set) >= 300 and accuracy >= 0.65
    metadata = Warehouse(spark, tmp_path).table("assay_type_predictions").notes()
    assert metadata["held_out_accuracy"] == pytest.approx(accuracy)


def test_potency_model_beats_mean_baseline(spark, medium_release):
    scored = predictions.predict_potency(spark, medium_release).toPandas()
    test_set = scored[scored.held_out]
    train_mean = scored[~scored.held_out].potency.mean()
    model_error, baseline_error = (
        np.linalg.norm(test_set.potency - p) for p in (test_set.predicted, train_mean)
    )
    assert len(test_set) >= 1000 and model_error <= 0.85 * baseline_error


@pytest.mark.parametrize(
    ("job", "table", "replacement"),
    [
        (
            predictions.predict_inactive,
            "activities",
            "if(molregno % 5 = 0, 'inactive', activity_comment) AS activity_comment",
        ),
        (
            predictions.classify_assay_type,
            "assays",
            "if(assay_id % 5 = 0, 'P', assay_type) AS assay_type",
        ),
        (
            predictions.predict_potency,
            "activities",
            """standard_value * if((molregno + (
                SELECT tid FROM assays WHERE assay_id = t.assay_id
            )) % 5 = 0, 1000, 1) AS standard_value""",
        ),
    ],
    ids=["inactivity", "assay type", "potency"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_release, tmp_path, job, table, replacement
):
    original = job(spark, small_release)
    relabelled = job(
        spark,
        copy_release_with_table(
            small_release, tmp_path / "changed", table, replacement
        ),
    )
    label_col = original.columns[-3]
    assert rows(original.select(label_col)) != rows(relabelled.select(label_col))
    assert_rows(original.drop(label_col), relabelled.drop(label_col))


def test_every_edge_case_row_gets_a_prediction(spark, odd_release):
    inactive = predictions.predict_inactive(spark, odd_release)
    labels_sql = f"""SELECT activity_id, inactive, molregno % 5 = 0 AS held_out
        FROM ({StatementRegistry()["build_activities"]}) JOIN compound_properties USING (molregno)"""
    assert_rows(
        inactive.where("p_inactive BETWEEN 0 AND 1").drop("p_inactive"),
        run_sql(odd_release, labels_sql),
    )

    potency = predictions.predict_potency(spark, odd_release)
    pairs_sql = f"""SELECT molregno, tid, median_potency AS potency,
        (molregno::HUGEINT + tid) % 5 = 0 AS held_out
        FROM ({StatementRegistry()["molecule_target_potency"]})"""
    assert_rows(
        potency.where("abs(predicted) < 99").drop("predicted"),
        run_sql(odd_release, pairs_sql),
    )

    assay_types = predictions.classify_assay_type(spark, odd_release)
    known_types_sql = """SELECT assay_id, code AS known_type, assay_id % 5 = 0 AS held_out
        FROM assays LEFT JOIN code_lists ON code_set = 'assay_type' AND code = assay_type"""
    assert_rows(
        assay_types.where("predicted_type IN ('B', 'F', 'U')").drop("predicted_type"),
        run_sql(odd_release, known_types_sql),
    )


@pytest.mark.parametrize("label", ["NULL", "if(id = 0, 1, NULL)", "id % 2"])
def test_models_handle_degenerate_training_data(spark, label):
    df = spark.range(4).selectExpr("id", "0D AS x", f"boolean({label}) AS y")
    for predict in (predict_number, predict_probability):
        assert predict(df, "y", ["x"], {}, "p").where("p BETWEEN 0 AND 1").count() == 4


def test_text_without_known_terms_falls_back_to_majority_class(spark):
    labelled = [("binding", "B"), ("binding site", "B"), ("growth", "F")] * 10
    unlabelled = [(text, None) for text in ["Growth's", "unheard of", "", None]]
    data = [(n, *pair) for n, pair in enumerate(labelled + unlabelled)]
    df = create_small_dataframe(spark, data, "id bigint, text string, kind string")
    predicted = classify_text(df, "id", "text", "kind", "guess")
    assert_rows(predicted, enumerate("BBF" * 10 + "FBBB"))


def test_text_classifier_supports_many_classes(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "concat('assay w', id % 150) AS text",
        "if(id < 150, NULL, id % 150) AS kind",
    )
    predicted = classify_text(
        df.union(df.selectExpr("-id - 1", "text", "kind")),
        "id",
        "text",
        "kind",
        "guess",
    )
    assert_rows(predicted.where("id BETWEEN 0 AND 149"), [(n, n) for n in range(150)])


def test_area_under_roc_distinguishes_tiny_probabilities(spark, as_if_large):
    df = spark.range(1000).selectExpr("id % 2 = 1 AS y", "id * 1e-9 AS p")
    assert metrics.area_under_roc(df, "y", "p") == 0.501


def test_area_under_roc_gives_ties_half_credit(spark):
    scores = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 0.7)]
    df = create_small_dataframe(spark, scores, "y boolean, p double")
    assert metrics.area_under_roc(df, "y", "p") == 3.5 / 4
    assert metrics.area_under_roc(df.where("y"), "y", "p") is None


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(7)
    vocabularies = [
        [f"{stem}{n}" for n in range(15)] for stem in ("kinase", "malaria", "solvent")
    ]
    abstracts = [
        " ".join(["study", *rng.choices(vocabularies[n % 3], k=30)]) for n in range(150)
    ]
    docs = [
        {"doc_id": n, "abstract": a}
        for n, a in enumerate([*abstracts, None, "the", "unique"])
    ]

    result = predictions.paper_topics(
        spark, write_release(tmp_path, docs=docs), 6, 10
    ).collect()

    assert len(result) == len(docs)
    for paper in result:
        if paper.doc_id < len(abstracts):
            assert set(paper.topic_terms) <= set(vocabularies[paper.doc_id % 3])
        elif paper.doc_id < len(docs) - 1:
            assert paper[1:] == (None, None, None)
        else:
            assert None not in paper


def test_every_text_gets_a_topic_with_large_vocabulary(spark):
    terms = "array_join(transform(sequence(1, 500), n -> concat('t', id div 2, 'x', n)), ' ')"
    result = find_topics(
        spark.range(300).selectExpr("id", f"{terms} AS text"), "id", "text", 4, 5, 1
    )
    assert result.where("size(topic_terms) = 5").count() == 300
    assert result.selectExpr("id div 2", "topic").distinct().count() == 150
