"""The sales contract on hand-made rows, including malformed ones.

All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marqlake.operators import gate
from marqlake.sources import tables

HEADER = "Year,Month,Make,Quantity,Pct"
LANDED = dt.datetime(2025, 3, 4, 5, 6, 7)

# (Year, Month, Make, Quantity, Pct, expected errors, expected typed values)
CASES = [
    ("2016", "1", "Toyota", "100", "5.0", [], (2016, 1, "Toyota", 100, 5.0)),
    ("2016", "1", " Tesla ", "0", "0.0", [], (2016, 1, "Tesla", 0, 0.0)),
    ("2016", "1", "", "500", "5.0", ["Make:not_string"], None),
    ("2016", "1", "GhostBrand", "-150", "-1.5", ["Quantity:negative"], None),
    ("2016", "1", "  ", "5", "1.0", ["Make:blank"], None),
    ("2016", "1", "Kia", "abc", "1.0", ["Quantity:not_int"], None),
    ("2016", "1", "Kia", "12.0", "1.0", [], (2016, 1, "Kia", 12, 1.0)),
    ("2016", "1", "Kia", "12.5", "1.0", ["Quantity:fractional"], None),
    ("2016", "13", "Kia", "5", "-3.0", [], (2016, 13, "Kia", 5, -3.0)),
    ("2016", "1", "Kia", "5", None, [], (2016, 1, "Kia", 5, None)),
    ("2016", "1", "Kia", "5", "x", ["Pct:not_float"], None),
    ("x", None, "NA", "-1", "1.0", ["Year:not_int", "Month:not_finite", "Make:not_string", "Quantity:negative"], None),
    # odd cells
    ("2016.0", "03", "\tVolvo ", " 12 ", "1e1", [], (2016, 3, "Volvo", 12, 10.0)),
    ("2016", "1", "　", "1,234", "3%", ["Make:blank", "Quantity:not_int", "Pct:not_float"], None),
    ("2016", "1", "Kia", "1e3", "1.5d", ["Quantity:not_int", "Pct:not_float"], None),
    ("99999999999999999999", "1", "Kia", "5", "1", ["Year:not_int"], None),
    ("2016", "n/a", "Kia", "+7", "-.5", ["Month:not_finite"], None),
    ("2016", "1", "Kia", "-0", "<NA>", [], (2016, 1, "Kia", 0, None)),
    ("2016", "1", "Kórsa", "7", "2.5E-1", [], (2016, 1, "Kórsa", 7, 0.25)),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(1, i + 2, *c[:5], None) for i, c in enumerate(CASES)]
    rows.append((1, 99, None, None, None, None, None, "2016,1,Kia, Ltd,5"))
    files = spark.createDataFrame([(1, "f1.csv", "hourly", LANDED, HEADER)], tables.FEED_FILES)
    feed = spark.createDataFrame(rows, tables.FEED_ROWS)
    return feed, files, gate.validate_feed_rows(feed, files)


def test_each_case_gets_its_errors_and_types(validated):
    _, _, v = validated
    got = {r["line_no"]: r for r in v.collect()}
    for i, case in enumerate(CASES):
        row = got[i + 2]
        assert row["errors"] == case[5], case
        assert row["valid"] == (not case[5])
        if case[6] is not None:
            assert (row["Year"], row["Month"], row["Make"], row["Quantity"], row["Pct"]) == case[6]
    assert got[99]["errors"] == ["Row:malformed"]
    assert got[99]["Year"] is None


def test_quarantine_keeps_text_and_readable_reasons(validated):
    feed, files, _ = validated
    rejects = {r["line_no"]: r for r in gate.rejected_rows(gate.annotated_rows(feed, files)).collect()}
    assert rejects[4]["Make"] == "" and rejects[4]["validation_errors"] == "Make: Input should be a valid string"
    assert rejects[13]["validation_errors"] == (
        "Year: Input should be a valid integer, unable to parse string as an integer; "
        "Month: Input should be a finite number; Make: Input should be a valid string; "
        "Quantity: Input should be greater than or equal to 0"
    )
    assert rejects[99]["validation_errors"] == "Row: malformed"


def test_header_binds_by_exact_name(spark):
    files = spark.createDataFrame(
        [
            (1, "a.csv", "hourly", LANDED, "Make,Year,Month,Pct,Quantity,Region"),
            (2, "b.csv", "hourly", LANDED, "year,month,make,quantity,pct"),
            (3, "c.csv", "hourly", LANDED, "Year,Month,Make,Quantity"),
        ],
        tables.FEED_FILES,
    )
    feed = spark.createDataFrame(
        [(1, 2, "2020", "1", "Kia", "5", "1.0", None), (2, 2, "2020", "1", "Kia", "5", "1.0", None), (3, 2, "2020", "1", "Kia", "5", None, None)],
        tables.FEED_ROWS,
    )
    got = {r["file_id"]: r["errors"] for r in gate.validate_feed_rows(feed, files).collect()}
    assert got[1] == []
    assert got[2] == ["Year:missing", "Month:missing", "Make:missing", "Quantity:missing", "Pct:missing"]
    assert got[3] == ["Pct:missing"]


def test_gating_valid_rows_again_rejects_nothing(spark, small_dir):
    files = tables.feed_files(spark, small_dir)
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), files))
    again = valid.select(
        "file_id",
        "line_no",
        *[F.col(c).cast("string").alias(c) for c in ("Year", "Month", "Make", "Quantity", "Pct")],
        F.lit(None).cast("string").alias("bad_line"),
    )
    plain = files.withColumn("header", F.lit(HEADER))
    assert gate.validate_feed_rows(again, plain).where(~F.col("valid")).count() == 0


def test_every_row_lands_on_one_side(spark, small_dir):
    summary = gate.gate_run_summary(tables.feed_rows(spark, small_dir), tables.feed_files(spark, small_dir))
    bad = summary.where(F.col("processed") != F.col("valid") + F.col("quarantined")).count()
    assert bad == 0
    total = summary.agg(F.sum("processed")).first()[0]
    assert total == tables.feed_rows(spark, small_dir).count()
