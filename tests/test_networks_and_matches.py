"""Networks, near points and texts, forecasts, filings and predictions against
brute force. Rows that are not read from the data folder are made up here."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.scalars import EARTH_RADIUS_MILES
from tarmac.ml.backoff import backoff_share
from tarmac.operators import graphs
from tarmac.operators.graphs import importance, two_leg_paths
from tarmac.operators.matching import SHORT_TEXT, pairs_within_edits, pairs_within_radius, shared_hashes
from tarmac.plans import classifier, filings, forecasts, network
from tarmac.plans.tables import baby_names
from tarmac.streaming.filing_jobs import stream_filing_gaps
from tests.conftest import as_multiset, data_dir, duck


def solved(links, damping=0.85):
    """Importance from one system of linear equations."""
    names = sorted({x for a, b, _ in links for x in (a, b)})
    at = {name: i for i, name in enumerate(names)}
    n = len(names)
    passed = np.zeros((n, n))
    for a, b, w in links:
        passed[at[b], at[a]] += w
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n)), strict=True))


def test_importance_solves_its_equations(spark):
    links = [("a", "b", 5), ("b", "a", 1), ("b", "c", 9), ("c", "c", 2), ("c", "a", 1), ("a", "end", 3), ("x", "end", 1)]
    got = dict(importance(spark.createDataFrame(links, "s string, t string, w long"), "s", "t", "w").collect())
    for name, score in solved(links).items():
        assert got[name] == pytest.approx(score, rel=1e-4)
    assert sum(got.values()) == pytest.approx(1)
    assert importance(spark.createDataFrame([], "s string, t string, w long"), "s", "t", "w").count() == 0


def test_network_score_of_a_year(spark):
    folder = data_dir("odd")
    rows = duck(folder).sql(
        "SELECT origin_airport_code, destination_airport_code, sum(passengers)::BIGINT FROM flights WHERE flight_year = 2008 "
        "AND passengers > 0 AND origin_airport_code IS NOT NULL AND destination_airport_code IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    expected, inbound = solved(rows), Counter()
    for _, code, passengers in rows:
        inbound[code] += passengers
    got = network.airport_network_score(spark, folder).collect()
    assert {r.airport_code for r in got} == set(expected)
    for r in got:
        assert r.inbound_passengers == inbound[r.airport_code]
        assert r.score == pytest.approx(expected[r.airport_code], rel=1e-4)


def test_two_leg_paths_by_parts_of_hubs(spark, monkeypatch):
    r = np.random.default_rng(1)
    links = {(f"n{a}", "hub"): 1.0 for a in range(30)} | {("hub", f"n{a}"): 2.0 for a in range(30)}
    links |= {(f"n{a}", f"n{b}"): float(r.integers(1, 9)) for a, b in r.integers(0, 30, (120, 2))}
    df = spark.createDataFrame([(*k, v) for k, v in links.items()], "s string, t string, d double")
    whole = as_multiset(two_leg_paths(df, "s", "t", "d").collect())
    monkeypatch.setattr(graphs, "fits_broadcast", lambda df: False)
    assert as_multiset(two_leg_paths(df, "s", "t", "d").collect()) == whole
    ways = defaultdict(list)
    for (a, b), first in links.items():
        for (c, d), second in links.items():
            if b == c and a != b and c != d and a != d and (a, d) not in links:
                ways[a, d].append((first + second, b))
    assert whole == as_multiset([(*k, min(v)[1], min(v)[0], len(v)) for k, v in ways.items()])


@pytest.mark.parametrize("miles", [0, 80, 3000, 13000])
def test_near_points_at_poles_and_date_line(spark, miles):
    r = np.random.default_rng(2)
    points = [(90.0, 10.0), (89.8, -170.0), (89.9, 30.0), (-90.0, 0.0), (-89.7, 99.0), (10.0, 180.0), (10.0, -180.0), (10.2, -179.6), (0.0, 0.0), (0.0, 0.0)]
    points += [(float(a), float(b)) for a, b in zip(r.uniform(-90, 90, 60), r.uniform(-180, 180, 60), strict=True)]
    rows = [(f"p{i}", *p) for i, p in enumerate(points)] + [("q", None, 1.0), ("r", 91.0, 0.0), ("s", 5.0, 181.0), ("t", float("nan"), 0.0)]
    got = pairs_within_radius(spark.createDataFrame(rows, "id string, lat double, lon double"), "id", "lat", "lon", miles)
    expected = {}
    for a, p, x in rows[: len(points)]:
        for b, q, y in rows[: len(points)]:
            if a < b:
                u, v = math.radians(p), math.radians(q)
                h = math.sin((v - u) / 2) ** 2 + math.cos(u) * math.cos(v) * math.sin(math.radians(y - x) / 2) ** 2
                d = 2 * EARTH_RADIUS_MILES * math.asin(min(1, math.sqrt(h)))
                if d <= miles + 1e-6:
                    expected[a, b] = d
    found = {(r.id, r.other_id): r.miles for r in got.collect()}
    # The two ends of the date line are one place, up to rounding.
    assert set(expected) - set(found) <= {("p5", "p6")} and set(found) <= set(expected)
    assert all(found[k] == pytest.approx(expected[k], abs=1e-6) for k in found)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_near_texts(spark, edits):
    r = np.random.default_rng(3)
    texts = ["", "a", "ab", "é", "éa", "abc", "cab", "🛫 field", "🛬 field", "field 🛫", "x" * 150, "x" * 149 + "y", None, "ab"]
    texts += ["".join(r.choice(list("abcd"), 6)) for _ in range(60)]
    rows = [(f"i{i:03}", t) for i, t in enumerate(texts)]
    got = pairs_within_edits(spark.createDataFrame(rows, "id string, name string"), "id", "name", edits)
    expected = []
    for a, s in rows:
        for b, t in rows:
            if a < b and s is not None and t is not None and (d := distance(s, t)) <= edits:
                expected.append((a, b, d))
    assert sorted(tuple(x) for x in got.collect()) == expected


def test_deletion_hashes_are_never_broadcast(spark):
    rows = spark.range(30).selectExpr("CAST(id AS STRING) AS id", "concat('field ', id) AS name")
    pairs = pairs_within_edits(rows, "id", "name", 1)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_hash" in plan and "BroadcastHashJoin [_hash" not in plan


def test_deletion_hashes_are_shuffled_once(spark):
    rows = spark.range(30).selectExpr("CAST(id AS STRING) AS id", "concat('field ', id) AS name")
    pairs = pairs_within_edits(rows, "id", "name", 2)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(_hash") == 2 and "_hash" in plan.partition("ReusedExchange [")[2].partition("]")[0]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_near_texts_of_any_length_share_a_hash(edits):
    r = np.random.default_rng(edits)
    letters = list("abcdefghijklmnopqrstuvwxyz éñ🛫")
    for length in [*range(SHORT_TEXT - 4, SHORT_TEXT + 5), 25, 60] * 20:
        text = list(r.choice(letters, length))
        near = text.copy()
        for at, how, new in zip(r.integers(0, length - edits, edits), r.integers(0, 3, edits), r.choice(letters, edits), strict=True):
            near[at : at + (how > 0)] = [new] if how < 2 else []
        assert np.intersect1d(shared_hashes("".join(text), edits), shared_hashes("".join(near), edits)).size


def test_hashes_do_not_grow_with_the_length_of_a_text():
    assert len(shared_hashes("north field " * 40, 2)) <= len(shared_hashes("north field north", 2)) == 31


def test_rows_without_a_key_or_with_a_repeated_one(spark):
    rows = [("a", "one"), ("a", "ones"), ("a", "one"), ("b", "north field one"), ("c", "north field one"), ("c", "north field ones")]
    rows += [(None, "north field two"), ("d", "north field twos"), (None, "south"), ("e", "south"), ("f", "south")]
    got = pairs_within_edits(spark.createDataFrame(rows, "id string, name string"), "id", "name", 1)
    assert sorted(tuple(x) for x in got.collect()) == [("b", "c", 0), ("b", "c", 1), ("c", "c", 1), ("e", "f", 0)]


@pytest.mark.parametrize("year", [2009, 2005])
def test_forecast_beats_last_year(spark, year):
    for folder in ("sf0.001", "odd"):
        got = forecasts.forecast_destination_passengers(spark, data_dir(folder), year).collect()
        usable = "destination_airport_code IS NOT NULL AND passengers IS NOT NULL AND flight_month BETWEEN 1 AND 12"
        sums = {
            tuple(x[:3]): x[3]
            for x in duck(data_dir(folder)).sql(
                "SELECT destination_airport_code, flight_year, flight_month, sum(passengers)::BIGINT FROM flights "
                f"WHERE {usable} GROUP BY 1, 2, 3"
            ).fetchall()
        }
        codes = {code for code, y, _ in sums if y < year}
        assert {(r.destination_airport_code, r.flight_month) for r in got} == {(c, m) for c in codes for m in range(1, 13)}
        error = before = 0
        for r in got:
            actual = sums.get((r.destination_airport_code, year, r.flight_month), 0)
            assert r.actual_passengers == actual and 0 <= r.forecast_passengers < math.inf
            error += abs(r.forecast_passengers - actual)
            before += abs(sums.get((r.destination_airport_code, year - 1, r.flight_month), 0) - actual)
        assert error < 0.95 * before


def test_a_report_ignores_later_filings(spark):
    date = dt.datetime(2000, 6, 1)
    got = filings.filings_known_at(spark, data_dir("odd"), date)
    expected = duck(data_dir("odd")).sql(
        "SELECT destination_airport_code, flight_year, flight_month, sum(passengers)::BIGINT, count(*) FROM traffic_filings "
        "WHERE filed_at <= TIMESTAMP '2000-06-01' GROUP BY 1, 2, 3"
    ).fetchall()
    assert as_multiset(got.drop("known_from", "known_until").collect()) == as_multiset(expected)


def test_silences_survive_small_batches_and_restarts(spark, scratch):
    day = dt.datetime(2001, 1, 1)
    days = {"AAA": [0, 60, 121, 122], " aaa": [180], "BBB": [0, 300], "CCC": [5], None: [400, 401], "  ": [410], "DDD": [405, 410]}
    rows = sorted((day + dt.timedelta(days=d), code) for code, own in days.items() for d in own if code)
    rows = sorted(rows + [(day + dt.timedelta(days=d), None) for d in days[None]], key=lambda x: x[0])
    folder = f"{scratch}/traffic_filings.parquet"

    def arrive(part, number):
        table = [(number * 100 + i, t, c, 2001, 1, None) for i, (t, c) in enumerate(part)]
        shape = "filing_id long, filed_at timestamp_ntz, destination_airport_code string, flight_year long, flight_month long, passengers long"
        spark.createDataFrame(table, shape).coalesce(1).write.mode("append").parquet(folder)

    def silences():
        found = stream_filing_gaps(spark, scratch, f"{scratch}/out", max_files_per_trigger=1).collect()
        return {(r.airport_code, (r.last_filed_at - day).days, r.resumed_at and (r.resumed_at - day).days) for r in found}

    for number, at in enumerate(range(0, 6, 2)):
        arrive(rows[at : at + 2], number)
    assert silences() == {("AAA", 60, 121), ("CCC", 5, None), ("BBB", 0, None)}
    for number, at in enumerate(range(6, len(rows), 3)):
        arrive(rows[at : at + 3], 10 + number)
    assert silences() == {("AAA", 60, 121), ("AAA", 180, None), ("BBB", 0, 300), ("BBB", 300, None), ("CCC", 5, None)}
    assert len(silences()) == 5


def test_shares_fall_back_on_coarser_groups(spark):
    train = spark.createDataFrame([("a", "x", 1)] * 3 + [("a", "y", 0), ("b", "x", 0), ("b", "x", 0)], "g string, h string, v int")
    rows = spark.createDataFrame([("a", "x"), ("a", "new"), ("new", None), (None, "x")], "g string, h string")
    levels = [{"g": F.col("g")}, {"g": F.col("g"), "h": F.col("h")}]
    got = {(r.g, r.h): r.share for r in backoff_share(train, rows, F.col("v") == 1, levels, strength=2).collect()}
    a = (3 + 2 * 0.5) / (4 + 2)
    assert got == pytest.approx({("a", "x"): (3 + 2 * a) / (3 + 2), ("a", "new"): a, ("new", None): 0.5, (None, "x"): 0.5})


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clear_names_get_their_usual_sex(spark, folder):
    b = baby_names(spark, data_dir(folder)).toPandas()
    sex = b.sex.str.strip().str.upper()
    known = b[sex.isin(["F", "M"]) & b.state.notna() & b.name.notna()].assign(male=sex == "M")
    names = known.groupby("name").male.agg(["size", "mean"])
    got = classifier.predict_missing_sex(spark, data_dir(folder)).toPandas()
    missing = b[~sex.isin(["F", "M"])]
    columns = ["state", "year", "name", "count"]
    assert Counter(map(str, missing[columns].itertuples(index=False))) == Counter(map(str, got[columns].itertuples(index=False)))
    assert got.male_probability.between(0, 1).all()
    met = got.join(names, on="name")
    clear = met[(met["size"] >= 20) & ((met["mean"] >= 0.95) | (met["mean"] <= 0.05))]
    assert ((clear["mean"] > 0.5) == (clear.predicted_sex == "M")).mean() >= 0.95


def test_tuning_judges_on_later_years(spark):
    rows = sorted(classifier.tune_sex_classifier(spark, data_dir("odd")).collect(), key=lambda r: -r.regularisation)
    assert [r.regularisation for r in rows] == [0.3, 0.03, 0.003, 0.0003]
    assert sum(r.chosen for r in rows) == 1
    best = next(r for r in rows if r.chosen)
    assert best.area_under_roc == max(r.area_under_roc for r in rows)
    kept = classifier.training_rows(baby_names(spark, data_dir("odd"))).toPandas()
    old, new = kept[kept.year <= 2004], kept[kept.year > 2004]
    assert {(r.training_rows, r.validation_rows) for r in rows} == {(len(old), len(new))}
    rare = old.sex.value_counts().idxmin()
    share = (old.sex == rare).groupby(old.name).mean()
    score = new.name.map(share).fillna((old.sex == rare).mean())
    one, other = score[new.sex == rare].to_numpy(), score[new.sex != rare].to_numpy()
    area = ((one[:, None] > other).mean() + (one[:, None] >= other).mean()) / 2
    assert best.area_under_roc >= area - 0.03
    assert all(r.area_under_roc == 0.5 for r in rows if r.nonzero_coefficients == 0)


def test_expected_passengers_are_a_least_squares_fit(spark):
    folder = data_dir("odd")
    got = forecasts.route_demand_gap(spark, folder).toPandas().sort_values(["origin_city", "destination_city"])
    pairs = duck(folder).sql(f"{forecasts.ROUTE_DEMAND_PAIRS_SQL} ORDER BY ALL").df()
    assert len(got) == len(pairs) > 100
    logs = np.log(pairs[["origin_population", "destination_population", "distance"]].to_numpy(float))
    logs = np.column_stack([np.ones(len(logs)), logs])
    fitted = logs @ np.linalg.lstsq(logs, np.log(pairs.passengers.to_numpy(float)), rcond=None)[0]
    expected = dict(zip(zip(pairs.origin_city, pairs.destination_city, strict=True), np.exp(fitted), strict=True))
    for r in got.itertuples():
        assert r.expected_passengers == pytest.approx(expected[r.origin_city, r.destination_city], rel=1e-6)
        assert r.demand_ratio == pytest.approx(r.passengers / r.expected_passengers)
    assert np.log(got.demand_ratio).sum() == pytest.approx(0, abs=1e-6)
    assert forecasts.route_demand_gap(spark, folder, year=1900).count() == 0
