"""Sketch-based estimates against exact counts from DuckDB."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans.estimates import (
    approx_distinct_names_per_state,
    approx_distinct_routes_per_year,
    approx_passenger_quantiles,
)
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_routes_within_five_percent(spark, folder):
    got = {r.flight_year: (r.routes_estimate, r.rows) for r in approx_distinct_routes_per_year(spark, data_dir(folder)).collect()}
    exact = duck(data_dir(folder)).sql(
        "SELECT flight_year, count(DISTINCT (origin_airport_code, destination_airport_code)) FILTER "
        "(WHERE origin_airport_code IS NOT NULL AND destination_airport_code IS NOT NULL), count(*) "
        "FROM flights WHERE flight_year IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {y for y, _, _ in exact}
    for year, routes, rows in exact:
        estimate, n = got[year]
        assert n == rows
        assert abs(estimate - routes) <= 0.05 * routes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_names_within_five_percent(spark, folder):
    got = {r.state: (r.names_estimate, r.births) for r in approx_distinct_names_per_state(spark, data_dir(folder)).collect()}
    exact = duck(data_dir(folder)).sql(
        "SELECT state, count(DISTINCT name), sum(count) FROM baby_names WHERE state IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {s for s, _, _ in exact}
    for state, names, births in exact:
        estimate, b = got[state]
        assert b == births
        assert abs(estimate - names) <= 0.05 * names


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.destination_airport_code: r for r in approx_passenger_quantiles(spark, folder).collect()}
    values = duck(folder).sql(
        "SELECT destination_airport_code, list(passengers ORDER BY passengers) FROM flights "
        "WHERE passengers IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(values)
    for code, ordered in values:
        row = got[code]
        n = len(ordered)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_quantiles_of_a_hot_group_within_rank_error(spark):
    from tarmac.plans.estimates import group_quantiles

    # Made-up values: one key holds 300,000 of them, others a handful,
    # and some values are null.
    hot = spark.range(300_000).select(F.lit("hub").alias("k"), ((F.col("id") * 7919) % 100_003).alias("v"))
    few = spark.createDataFrame([("a", 5), ("a", None), ("b", 1), ("b", 2), ("b", 3)], "k string, v long")
    got = {r.k: r for r in group_quantiles(hot.unionByName(few), "k", "v").collect()}
    ordered = sorted(((i * 7919) % 100_003) for i in range(300_000))
    n = len(ordered)
    assert got["hub"].n == n
    for q, value in ((0.5, got["hub"].p50), (0.9, got["hub"].p90)):
        lo, hi = bisect.bisect_left(ordered, value) + 1, bisect.bisect_right(ordered, value)
        target = math.ceil(q * n)
        assert lo <= hi
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n
    assert (got["a"].n, got["a"].p50, got["a"].p90) == (1, 5, 5)
    assert (got["b"].n, got["b"].p50, got["b"].p90) == (3, 2, 3)
