"""Indexing, encoding and the classifier, checked against exact values."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.ml import category_index, one_hot, rank_auc, string_index
from tarmac.ml.classify import fit_logistic
from tarmac.plans import classifier
from tests.conftest import data_dir, duck


def test_string_index_frequency_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "zzzbbaac"], "c string")
    got = {r.c: r.c_index for r in string_index(df, "c").collect()}
    assert got == {"z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0}
    ours = {r.value: r.value_index for r in category_index(df, ["c"]).collect()}
    assert ours == got


def test_string_index_raises_on_null(spark):
    df = spark.createDataFrame([("a",), (None,)], "c string")
    with pytest.raises(Exception):
        string_index(df, "c").collect()


def test_one_hot_drops_last_category(spark):
    df = spark.createDataFrame([(float(i),) for i in (0, 1, 2, 3)], "c_index double")
    rows = one_hot(df, ["c_index"]).select(vector_to_array("c_index_encoded").alias("v")).collect()
    assert [r.v for r in rows] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_rank_auc_matches_pair_count(spark):
    scores = [0.1, 0.4, 0.4, 0.8, 0.8, 0.3, 0.9]
    labels = [0.0, 1.0, 0.0, 1.0, 1.0, 0.0, 0.0]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label double")
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in product(pos, neg)) / (len(pos) * len(neg))
    assert rank_auc(df, "score", "label") == pytest.approx(brute, abs=1e-12)
    flat = spark.createDataFrame([(0.3, y) for y in labels], "score double, label double")
    assert rank_auc(flat, "score", "label") == 0.5


def test_training_frame_layout_matches_positions(spark):
    folder = data_dir("sf0.001")
    frame = classifier.build_sex_training_frame(spark, folder)
    layout = {r.position: (r.source_column, r.category) for r in classifier.feature_vector_layout(spark, folder).collect()}
    width = len(layout)
    kept = classifier.training_rows(classifier.baby_names(spark, folder)).collect()
    rows = frame.select("label", vector_to_array("features").alias("v")).collect()
    assert len(rows) == len(kept)
    for r in rows[:200]:
        assert len(r.v) == width
        hot = [layout[i] for i, x in enumerate(r.v[:-1]) if x != 0.0]
        assert len([h for h in hot if h[0] == "name"]) <= 1
        assert len([h for h in hot if h[0] == "state"]) <= 1
        assert layout[width - 1] == ("year", None)


def test_default_model_is_constant_and_intercept_is_log_odds(spark):
    folder = data_dir("sf0.01")
    m = classifier.train_sex_classifier(spark, folder).first()
    counts = duck(folder).sql(
        "SELECT upper(trim(sex)), count(*) FROM baby_names WHERE upper(trim(sex)) IN ('F','M') AND name IS NOT NULL "
        "AND state IS NOT NULL AND year IS NOT NULL GROUP BY 1"
    ).fetchall()
    n = dict(counts)
    positive = "M" if n["M"] < n["F"] else "F"
    p = n[positive] / (n["F"] + n["M"])
    assert m.positive_class == positive
    assert m.training_rows == n["F"] + n["M"]
    assert m.nonzero_coefficients == 0
    assert m.area_under_roc == 0.5
    assert m.intercept == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_a_lightly_penalised_model_learns(spark):
    folder = data_dir("sf0.01")
    kept = classifier.training_rows(classifier.baby_names(spark, folder))
    stages_df = kept
    from tarmac.ml.features import feature_pipeline, feature_stages

    _, transformed = feature_pipeline(stages_df, feature_stages(["name", "state"], ["year"], "sex"))
    frame = transformed.select("label", "features").cache()
    model = fit_logistic(frame, max_iter=100, reg=0.01, elastic_net=0.0)
    from tarmac.ml.classify import area_under_roc

    assert area_under_roc(model, frame) > 0.8
    frame.unpersist()


def test_initial_closed_form_equals_fitted_model(spark):
    folder = data_dir("sf0.001")
    closed = classifier.name_initial_classifier_auc(spark, folder).first()
    kept = classifier.training_rows(classifier.baby_names(spark, folder)).withColumn(
        "initial", F.substring("name", 1, 1)
    )
    positive = "M" if closed.positive_rows == kept.where(F.col("sex") == "M").count() else "F"
    data = kept.withColumn("label", (F.col("sex") == positive).cast("double"))
    idx = StringIndexer(inputCol="initial", outputCol="i").fit(data).transform(data)
    enc = OneHotEncoder(inputCols=["i"], outputCols=["oh"], dropLast=False).fit(idx).transform(idx)
    frame = VectorAssembler(inputCols=["oh"], outputCol="features").transform(enc)
    model = LogisticRegression(regParam=0.0, maxIter=200, tol=1e-12).fit(frame)
    scored = model.transform(frame).select(vector_to_array("probability")[1].alias("score"), "label")
    assert rank_auc(scored) == pytest.approx(closed.area_under_roc, abs=1e-3)


def _brute_vocab(values):
    """Categories by descending count, ties by code-point order."""
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def test_declared_stage_frame_equals_brute_force(spark):
    folder = data_dir("sf0.001")
    kept = [
        r for r in classifier.training_rows(classifier.baby_names(spark, folder)).collect() if r["count"] is not None
    ]
    names, states = _brute_vocab([r["name"] for r in kept]), _brute_vocab([r["state"] for r in kept])
    sexes = _brute_vocab([r["sex"] for r in kept])
    wn, ws = len(names) - 1, len(states) - 1
    expected = []
    for r in kept:
        v = [0.0] * (wn + ws + 2)
        i, j = names.index(r["name"]), states.index(r["state"])
        if i < wn:
            v[i] = 1.0
        if j < ws:
            v[wn + j] = 1.0
        v[wn + ws], v[wn + ws + 1] = float(r["year"]), float(r["count"])
        expected.append((float(sexes.index(r["sex"])), tuple(v)))
    frame = classifier.declared_stage_training_frame(spark, folder)
    got = [(r.label, tuple(r.v)) for r in frame.select("label", vector_to_array("features").alias("v")).collect()]
    assert sorted(got) == sorted(expected)


def test_fit_coefficients_follow_the_layout(spark):
    folder = data_dir("sf0.001")
    table = classifier.fit_sex_logistic(spark, folder)
    assert table.columns == ["position", "source_column", "category", "coefficient"]
    rows = table.collect()
    layout = classifier.feature_vector_layout(spark, folder).collect()
    per_position = {r.position: r for r in rows if r.position is not None}
    assert sorted(per_position) == list(range(len(layout)))
    for r in layout:
        assert (per_position[r.position].source_column, per_position[r.position].category) == (r.source_column, r.category)
    intercepts = [r for r in rows if r.position is None]
    assert len(intercepts) == 1 and intercepts[0].source_column == "intercept"
    frame = classifier.build_sex_training_frame(spark, folder)
    model = fit_logistic(frame)
    assert [per_position[i].coefficient for i in range(len(layout))] == pytest.approx(
        model.coefficients.toArray().tolist(), abs=1e-9
    )
    assert intercepts[0].coefficient == pytest.approx(model.intercept, abs=1e-9)


def test_training_auc_equals_pair_count(spark):
    folder = data_dir("sf0.001")
    got = classifier.training_auc_exact(spark, folder).first()
    frame = classifier.build_sex_training_frame(spark, folder)
    model = fit_logistic(frame)
    scored = model.transform(frame).select(vector_to_array("probability")[1].alias("s"), "label").collect()
    pos = [r.s for r in scored if r.label == 1.0]
    neg = sorted(r.s for r in scored if r.label == 0.0)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert got.positive_rows == len(pos) and got.negative_rows == len(neg)
    assert got.area_under_roc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_classifier_on_built_rows_with_odd_values(spark):
    from tarmac.ml.classify import fit_classifier, train_classifier

    # Made-up rows: a null sex, a lower-case sex, a blank-padded sex and a
    # missing state, next to rows a model can separate by name.
    rows = [
        ("CA", "F", 2000, "Ann", 5), ("CA", "f", 2001, "Ann", 7), ("NY", " F ", 2000, "Ann", 9),
        ("NY", "M", 2000, "Bob", 5), ("CA", "M", 2001, "Bob", 6), ("NY", "M", 2002, "Bob", 8),
        ("CA", None, 2000, "Ann", 5), ("NY", "x", 2000, "Bob", 5), (None, "F", 2000, "Ann", 5),
    ]
    b = spark.createDataFrame(rows, "state string, sex string, year int, name string, count int")
    kept = classifier.training_rows(b)
    assert kept.count() == 6
    _, m = fit_classifier(kept, ["name", "state"], ["year"], "sex", reg=0.0, max_iter=100)
    assert m["training_rows"] == 6 and m["positive_rows"] == 3
    assert m["feature_width"] == 1 + 1 + 1
    assert m["area_under_roc"] == 1.0
    model, metrics = train_classifier(kept, ["name", "state"], ["year"], "sex", reg=0.0, max_iter=100)
    row = metrics.first()
    assert (row.positive_class, row.training_rows, row.feature_width, row.area_under_roc) == ("M", 6, 3, 1.0)
    assert "probability" in model.transform(kept).columns


def test_index_all_except_assemble_and_training_frame(spark):
    from tarmac.ml import assemble_features, index_all_except, training_frame

    # Made-up rows with one repeated category per column.
    df = spark.createDataFrame(
        [("x", "p", 1.0, 0), ("y", "p", 2.0, 1), ("x", "q", 3.0, 1)], "c1 string, c2 string, n double, y int"
    )
    indexed = index_all_except(df, ["n", "y"])
    assert indexed.columns == ["c1", "c2", "n", "y", "c1_index", "c2_index"]
    ours = {(r.column_name, r.value): r.value_index for r in category_index(df, ["c1", "c2"]).collect()}
    for r in indexed.collect():
        assert r.c1_index == ours[("c1", r.c1)] and r.c2_index == ours[("c2", r.c2)]
    encoded = one_hot(indexed, ["c1_index", "c2_index"])
    assembled = assemble_features(encoded, ["c1_index_encoded", "c2_index_encoded", "n"])
    frame = training_frame(assembled, "y")
    assert frame.columns == ["label", "features"]
    got = sorted((r.label, tuple(r.v)) for r in frame.select("label", vector_to_array("features").alias("v")).collect())
    assert got == [(0.0, (1.0, 1.0, 1.0)), (1.0, (0.0, 1.0, 2.0)), (1.0, (1.0, 0.0, 3.0))]


def test_auc_of_one_class_is_null(spark):
    from tarmac.ml.classify import rank_auc_grouped

    groups = spark.createDataFrame([(0.5, 3, 0), (0.7, 2, 0)], "s double, p long, n long")
    assert tuple(rank_auc_grouped(groups, "s", "p", "n").first()) == (None, 5, 0)
