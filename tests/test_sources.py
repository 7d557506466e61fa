"""Readers and profiles on files and rows this test writes."""

from __future__ import annotations

import os

from tarmac.sources import scan_csv, schema_profile, write_csv


def test_csv_inference_and_quoting(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    # A made-up file with quoted separators, doubled quotes and empty fields.
    with open(path, "w") as out:
        out.write('a,b,c,d\n"1.5, 2.5",NA,007,\n"x ""q""",NA,12,\n')
    df = scan_csv(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("a", "string"), ("b", "string"), ("c", "int"), ("d", "string"),
    ]
    assert [tuple(r) for r in df.collect()] == [("1.5, 2.5", "NA", 7, None), ('x "q"', "NA", 12, None)]


def test_csv_round_trip_keeps_blanks_and_nulls(spark, scratch):
    rows = [("Anna ", 3, "a,b"), (" Bo", None, None), ("", 5, "")]
    df = spark.createDataFrame(rows, "name string, n int, t string")
    back = scan_csv(spark, write_csv(df, os.path.join(scratch, "out")))
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "string"]
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert got == sorted([("Anna ", 3, "a,b"), (" Bo", None, None), (None, 5, None)], key=str)


def test_schema_profile_counts(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "")], "a long, b string")
    rows = [tuple(r) for r in schema_profile(df, "t").orderBy("position").collect()]
    assert rows == [("t", 1, "a", "bigint", True, 3, 2, 1), ("t", 2, "b", "string", True, 3, 2, 1)]


def test_csv_round_trip_of_quotes(spark, scratch):
    df = spark.createDataFrame([('say "hi", then go',), ('\\"',)], "t string")
    back = scan_csv(spark, write_csv(df, os.path.join(scratch, "q")))
    assert sorted(r.t for r in back.collect()) == sorted(['say "hi", then go', '\\"'])


def test_a_table_given_as_csv_is_read_with_header_names(spark, scratch):
    import shutil

    from tarmac.plans.reports import top_destination_airports_report
    from tarmac.sources import read_table
    from tests.conftest import as_multiset, data_dir

    source = data_dir("odd")
    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    shutil.copy(os.path.join(source, "flights.parquet"), folder)
    airports = read_table(spark, source, "airport_codes")
    write_csv(airports, os.path.join(folder, "airport_codes.csv"))
    as_text = read_table(spark, folder, "airport_codes")
    assert as_text.columns == airports.columns
    assert dict(as_text.dtypes)["elevation_ft"] == "double"
    expected = top_destination_airports_report(spark, source).collect()
    assert as_multiset(top_destination_airports_report(spark, folder).collect()) == as_multiset(expected)


def test_command_line_runs_a_job_into_a_new_folder(spark, scratch, capsys):
    from tarmac.__main__ import jobs, main
    from tests.conftest import data_dir

    assert "top_destination_airports_report" in jobs()
    assert main(["--list"]) == 0
    assert "enrich_flights_with_airports" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "report")
    assert main(["top_destination_airports_report", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    # A code held by two airport rows gives two rows of the same rank.
    assert sorted({r["rank"] for r in written.collect()}) == list(range(1, 11))


def test_output_folders_are_new_and_under_the_checkpoint_folder(spark):
    from tarmac.sources import output_folder
    from tarmac.sources.storage import checkpoint_root

    root = checkpoint_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = output_folder(spark, "job"), output_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/tarmac/job-") and second.startswith(f"{root}/tarmac/job-")


def test_csv_keeps_line_breaks_and_outer_blanks(spark, scratch):
    from tarmac.sources.tables import scan_csv, write_csv

    # Made-up values that are hard to write as delimited text.
    rows = [(" a ", 1), ("two\nlines", 2), ('quote " and, comma', 3), (None, 4)]
    path = write_csv(spark.createDataFrame(rows, "t string, n int"), f"{scratch}/csv")
    assert sorted(map(tuple, scan_csv(spark, path, multi_line=True).collect()), key=lambda r: r[1]) == rows
