"""Scalar functions on rows built here, including malformed ones."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.functions import scalars
from tarmac.functions import daily_rate, haversine_miles, latitude, longitude, normalized_sex, parse_double, ratio


def _coords(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", latitude("t").alias("lat"), longitude("t").alias("lon")).orderBy("i").collect()
    return [(r.lat, r.lon) for r in rows]


def test_coordinates_edge_cases(spark):
    # Made-up coordinates texts, most of them malformed on purpose.
    texts = ["1.5, -2.5", "12.5", "1,2,", "", None, "n/a, 4.5", "1d, 2", "  43.201 ,  -120.5 ", "45,1798, -106,7320",
             "nan, inf", "0x1p3, 1", "1e3, -2E-2", "+.5, 5.", "47.9 -109.0", "1.5, 2.5E"]
    assert _coords(spark, texts) == [
        (1.5, -2.5), (None, None), (None, None), (None, None), (None, None), (None, 4.5), (None, 2.0),
        (43.201, -120.5), (None, None), (None, None), (None, 1.0), (1000.0, -0.02), (0.5, 5.0), (None, None),
        (1.5, None),
    ]


finite = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=20))
def test_formatted_coordinates_parse_back(spark, pairs):
    texts = [f"{a!r}, {b!r}" for a, b in pairs]
    assert _coords(spark, texts) == [(a + 0.0, b + 0.0) for a, b in pairs]


def test_parse_double_rejects_non_decimal(spark):
    df = spark.createDataFrame([(" 7 ",), ("1_0",), ("Infinity",), ("-0.0",), ("1e",)], "t string")
    assert [r[0] for r in df.select(parse_double("t")).collect()] == [7.0, None, None, -0.0, None]


def test_daily_rate_ratio_and_sex(spark):
    df = spark.createDataFrame([(365, 0, " f"), (None, 4, "M "), (730, 2, None)], "t long, s long, x string")
    rows = df.select(daily_rate("t").alias("d"), ratio("t", "s").alias("r"), normalized_sex("x").alias("x")).collect()
    assert [tuple(r) for r in rows] == [(1.0, None, "F"), (None, None, "M"), (2.0, 365.0, None)]


def test_haversine_quarter_meridian(spark):
    df = spark.createDataFrame([(0.0, 0.0, 90.0, 0.0)], "a double, b double, c double, d double")
    miles = df.select(haversine_miles("a", "b", "c", "d")).first()[0]
    assert math.isclose(miles, math.pi / 2 * 3958.8, rel_tol=1e-12)


def test_coordinates_parsed_before_the_join_equal_parsed_after(spark):
    from tarmac.plans.coordinates import add_coordinates, enrich_with_coordinates
    from tarmac.plans.enrichment import enrich_flights
    from tarmac.plans.tables import airport_codes, flights
    from tests.conftest import as_multiset, data_dir

    folder = data_dir("odd")
    f, a = flights(spark, folder), airport_codes(spark, folder)
    before = enrich_with_coordinates(f, a)
    after = add_coordinates(enrich_flights(f, a))
    assert before.columns == after.columns
    assert as_multiset(before.collect()) == as_multiset(after.collect())


def test_split_field_needs_the_exact_piece_count(spark):
    from tarmac.functions import split_field

    # Made-up pipe-separated texts, some with too few or too many pieces.
    df = spark.createDataFrame([("a|b|c",), ("a|b",), ("a||c",), (None,)], "t string")
    got = [r.m for r in df.select(split_field("t", 1, parts=3, sep="|").alias("m")).collect()]
    assert got == ["b", None, "", None]


def test_number_followed_by_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("1.5\n",), ("\n1.5",), (" 1.5 ",)], "t string")
    assert [r[0] for r in df.select(scalars.parse_double("t")).collect()] == [None, None, 1.5]


def test_distance_of_opposite_points_is_half_the_circumference(spark):
    points = [(float(a), float(b), float(-a), float(b - 180)) for a in range(-80, 81, 7) for b in range(0, 180, 7)]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    for (miles,) in df.select(scalars.haversine_miles("a", "b", "c", "d")).collect():
        assert abs(miles - 3.141592653589793 * scalars.EARTH_RADIUS_MILES) < 1e-3
