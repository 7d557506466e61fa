"""Relational operators on small rows built here, odd rows included."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tarmac.operators import (
    drop_columns,
    enrich,
    exact_dedup,
    filter_contains,
    first_failed_check,
    global_row_number,
    group_count,
    group_mean,
    group_sum,
    join_audit,
    join_left_on,
    keep_columns,
    quality,
    rename_columns,
    select_columns,
    top_k,
    top_k_detail,
)
from tarmac.operators.ranking import row_number_within


def test_column_lists(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, `c d` int")
    assert drop_columns(df, ["zz", "a"]).columns == ["b", "c d"]
    assert keep_columns(df, ["c d", "zz", "a"]).columns == ["a", "c d"]
    assert select_columns(df, ["c d", "a"]).columns == ["c d", "a"]
    with pytest.raises(AnalysisException):
        select_columns(df, ["zz"]).collect()


def test_rename_is_simultaneous_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "c"}).columns == ["b", "c"]
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})


def test_filter_contains_matches_substrings(spark):
    df = spark.createDataFrame([(1996,), (19960,), (1997,), (None,)], "y long")
    assert sorted(r.y for r in filter_contains(df, "y", "1996").collect()) == [1996, 19960]


def test_left_join_multiplies_and_keeps_unmatched(spark):
    fact = spark.createDataFrame([("X",), ("Y",), ("Z",), (None,)], "k string")
    dim = spark.createDataFrame([("X", 1), ("Y", 2), ("Y", 3), (None, 4)], "code string, v int")
    out = join_left_on(fact, dim, "k", "code")
    rows = out.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r.code is None) == 2
    audit = join_audit(fact, dim, {"k": "role"}, "code").first()
    assert (audit.rows_in, audit.rows_out, audit.unmatched_rows, audit.null_key_rows, audit.multiplied_rows) == (
        4, 5, 2, 1, 1,
    )


def test_enrich_prefixes_and_drops(spark):
    fact = spark.createDataFrame([("A", 1), ("B", 2)], "code string, idx int")
    dim = spark.createDataFrame([("A", "x1", "n1")], "iata string, ident string, name string")
    out = enrich(fact, dim, "code", "iata", "p_", drop=["idx", "ident"], rename={"name": "label"})
    assert out.columns == ["code", "p_label"]
    assert sorted(tuple(r) for r in out.collect()) == [("A", "n1"), ("B", None)]


def test_group_measures_skip_nulls(spark):
    df = spark.createDataFrame([("g", 2), ("g", None), ("g", 4), ("h", None)], "k string, v long")
    s = {r.k: r[1] for r in group_sum(df, ["k"], "v").collect()}
    c = {r.k: r[1] for r in group_count(df, ["k"]).collect()}
    m = {r.k: r[1] for r in group_mean(df, ["k"], "v").collect()}
    assert (s, c, m) == ({"g": 6, "h": None}, {"g": 3, "h": 1}, {"g": 3.0, "h": None})


def test_top_k_ties_go_to_lower_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1)], "k string, t long")
    order = [F.col("t").desc_nulls_last(), F.col("k").asc_nulls_last()]
    assert [r.k for r in top_k(df, order, 2).collect()] == ["a", "b"]
    assert [r.k for r in top_k(df, order, 10).collect()] == ["a", "b", "c"]


def test_global_row_number_matches_a_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), F.col("id"))
    order = [F.col("g").desc(), F.col("id").asc()]
    ours = {(r.id, r.position) for r in global_row_number(df, order, partitions=7).collect()}
    window = Window.orderBy(*order)
    expected = {(r.id, r.p) for r in df.select("id", F.row_number().over(window).alias("p")).collect()}
    assert ours == expected


def test_row_number_within_hot_group(spark):
    # One group holds most rows; another key is null.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, "hot").when(F.col("id") < 2900, "warm").otherwise(None).alias("g"), "id"
    )
    order = [F.col("id").desc()]
    ours = {(r.id, r.rank) for r in row_number_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    expected = {(r.id, r.p) for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert ours == expected


def test_top_k_detail_keeps_null_key_rows(spark):
    df = spark.createDataFrame(
        [(None, 50, 1), (None, 1, 2), ("a", 20, 3), ("b", 10, 4), ("b", None, 5), ("c", 1, 6)],
        "k string, v long, i int",
    )
    out = top_k_detail(df, "k", "v", 2, "total")
    assert out.columns == ["k", "v", "i", "total"]
    assert sorted((r.i, r.total) for r in out.collect()) == [(1, 51), (2, 51), (3, 20)]


def test_exact_dedup_counts_copies_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (None, None)], "a int, b int")
    got = sorted(((r.a, r.b, r.copies) for r in exact_dedup(df).collect()), key=str)
    assert got == sorted([(1, None, 2), (1, 2, 1), (None, None, 1)], key=str)


def test_exact_dedup_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 10)
    df = spark.range(105).selectExpr("id % 100 AS a", "id % 100 + 1 AS b")
    found = exact_dedup(df)
    assert found.rdd.getNumPartitions() == 11
    assert sorted((r.a, r.copies) for r in found.collect()) == [(i, 2 if i < 5 else 1) for i in range(100)]


def test_first_failed_check_order(spark):
    df = spark.createDataFrame([(None, -1), (5, -1), (5, 1)], "a int, b int")
    checks = [("missing_a", F.col("a").isNull()), ("negative_b", F.col("b") < 0)]
    assert [r[0] for r in df.select(first_failed_check(checks)).collect()] == ["missing_a", "negative_b", None]


def test_broadcast_bound_counts_rows_and_bytes(spark):
    from tarmac.operators.joins import fits_broadcast, measure

    df = spark.createDataFrame([("abcd", 1.0), (None, 2.0)], "s string, x double")
    rows, size = measure(df)
    assert rows == 2
    assert size == (4 + 8 + 8) + (0 + 8 + 8)
    assert fits_broadcast(df, max_rows=2, max_bytes=36)
    assert not fits_broadcast(df, max_rows=1)
    assert not fits_broadcast(df, max_rows=2, max_bytes=35)


def test_numbering_does_not_depend_on_partition_count(spark):
    # Made-up rows: one group holds most of them, some values repeat and
    # one group key is null.
    rows = [(i, "hot" if i % 5 else ("cold" if i % 2 else None), (i * 37) % 11) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    order = [F.col("v").desc(), F.col("id")]
    expected = {
        (r.id, r.rank)
        for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    }
    for n in (1, 3, 17):
        got = {(r.id, r.rank) for r in row_number_within(df, ["g"], order, partitions=n).collect()}
        assert got == expected
        numbered = global_row_number(df, [*order], partitions=n).collect()
        assert sorted(r.position for r in numbered) == list(range(1, 401))


def test_enrichment_above_the_broadcast_bound_gives_the_same_rows(spark):
    from tarmac.operators import enrich_roles
    from tarmac.plans.tables import ENRICH_DROP, ENRICH_RENAME, ROLES, airport_codes, flights
    from tests.conftest import as_multiset, data_dir

    folder = data_dir("odd")
    f, a = flights(spark, folder), airport_codes(spark, folder)
    small = enrich_roles(f, a, ROLES, "iata_code", ENRICH_DROP, ENRICH_RENAME)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrich_roles(f, a, ROLES, "iata_code", ENRICH_DROP, ENRICH_RENAME, max_broadcast_rows=0)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            large.explain()
        assert "SortMergeJoin" in plan.getvalue()
        got = as_multiset(large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert large.columns == small.columns
    assert got == as_multiset(small.collect())


def test_join_using_derive_and_sort(spark):
    from tarmac.operators import derive_columns, join_left_using, sort_desc

    left = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "k string, x int")
    right = spark.createDataFrame([("A", 10), ("A", 11), (None, 12)], "k string, y int")
    joined = join_left_using(left, right, "k")
    assert joined.columns == ["k", "x", "y"]
    assert sorted(joined.collect(), key=lambda r: (r.x, r.y or 0)) == [
        ("A", 1, 10), ("A", 1, 11), ("B", 2, None), (None, 3, None),
    ]
    derived = derive_columns(left, {"x2": F.col("x") * 2, "k_low": F.lower("k")})
    assert derived.columns == ["k", "x", "x2", "k_low"]
    scores = spark.createDataFrame([("a", 2), ("b", None), ("c", 5), ("d", 2)], "k string, v int")
    ordered = sort_desc(scores, "v", [F.col("k").desc()]).collect()
    assert [r.k for r in ordered] == ["c", "d", "a", "b"]


def test_numbering_is_exact_when_range_samples_could_differ(spark):
    # Enough rows that each range sample sees only a fraction of them, and an
    # extra column kept, so the counting and numbering branches differ.
    n = 1_500_000
    df = spark.range(n, numPartitions=8).select(
        ((F.col("id") * 2654435761) % 1_000_003).alias("v"), "id", (F.col("id") % 7).alias("g")
    )
    out = global_row_number(df, [F.col("v"), F.col("id")], partitions=16)
    r = out.agg(F.countDistinct("position").alias("d"), F.max("position").alias("m"), F.sum("g").alias("s")).first()
    assert (r.d, r.m) == (n, n)
    ranked = row_number_within(df, ["g"], [F.col("v"), F.col("id")], partitions=16)
    per_group = ranked.groupBy("g").agg(
        F.count(F.lit(1)).alias("c"), F.countDistinct("rank").alias("d"), F.max("rank").alias("m")
    )
    assert all(row.c == row.d == row.m for row in per_group.collect())


def test_renaming_rejects_names_that_differ_only_in_case(spark):
    from tarmac.operators import rename_columns

    with pytest.raises(ValueError):
        rename_columns(spark.createDataFrame([(1, 2)], "a int, b int"), {"a": "B"})


def test_join_audit_of_an_empty_fact_has_every_role(spark):
    from tarmac.operators.joins import join_audit

    fact = spark.createDataFrame([], "o string, d string")
    dim = spark.createDataFrame([("A",)], "code string")
    rows = join_audit(fact, dim, {"o": "origin", "d": "destination"}, "code").collect()
    assert sorted(tuple(r) for r in rows) == [("destination", 0, 0, 0, 0, 0), ("origin", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("values", [[(1,), (-1,), (None,)], []])
def test_checked_rows_are_two_tables(spark, scratch, values):
    from tarmac.operators.quality import write_checked

    df = spark.createDataFrame(values, "a int")
    clean, quarantine = write_checked(df, [("missing", F.col("a").isNull()), ("negative", F.col("a") < 0)], f"{scratch}/out")
    assert clean.columns == ["a"] and quarantine.columns == ["a", "reason"]
    assert sorted(map(tuple, quarantine.collect()), key=str) == ([(-1, "negative"), (None, "missing")] if values else [])
    assert clean.count() + quarantine.count() == len(values)


def test_numbering_within_groups_does_not_shuffle_the_rows_again(spark):
    from tarmac.operators.ranking import row_number_within
    from tests.test_plans import plan_of

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        df = spark.range(5000).select((F.col("id") % 7).alias("g"), "id")
        assert "SortMergeJoin" not in plan_of(row_number_within(df, ["g"], [F.col("id")]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
