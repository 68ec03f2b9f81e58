"""Reading delivered CSV files: header binding, quotes, short and long
lines, blank lines.  The files are made up for the test."""

from __future__ import annotations

import os
import random
from itertools import groupby

import pytest

from marqlake import session
from marqlake.functions import contract
from marqlake.operators import gate
from marqlake.plans import feed, ingest
from marqlake.sources import csv_feed, tables

FILES = {
    "hourly_sales_20250101_010203_1.csv": "Year,Month,Make,Quantity,Pct\n2016,1,Toyota,100,5.0\n\n2016,2,\"Kia, Ltd\",7,\n",
    "backfill_sales_20250101_010203_2.csv": "Make,Year,Month,Pct,Quantity,Region\nVolvo,2015,3,1.5,12,North\n2015,3,Volvo\n",
    "hourly_lower_sales_20250101_010203_3.csv": "year,month,make,quantity,pct\n2016,1,Kia,5,1.0\n",
}


def _land(spark) -> str:
    folder = session.run_dir(spark, "test-csv")
    path = folder.removeprefix("file:")
    os.makedirs(path)
    for name, text in FILES.items():
        with open(os.path.join(path, name), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_a_file_with_a_header_only_is_reported(spark):
    folder = _land(spark)
    with open(os.path.join(folder.removeprefix("file:"), "hourly_sales_20250102_010203_1.csv"), "w", encoding="utf-8") as f:
        f.write("Year,Month,Make,Quantity,Pct\n")
    rows, files = csv_feed.feed_tables(csv_feed.read_landed_csv(spark, folder))
    assert rows.count() == 5 and files.count() == 4
    counts = gate.gate_run_summary(rows, files).select("processed", "valid", "quarantined").collect()
    assert sum(tuple(r) == (0, 0, 0) for r in counts) == 1


def test_cells_bind_by_header_name(spark):
    landed = csv_feed.read_landed_csv(spark, _land(spark))
    got = {(r["file_name"].rsplit("/", 1)[-1][:8], r["line_no"]): r for r in landed.collect()}
    assert landed.count() == 5
    assert {r["source"] for r in landed.collect()} == {"hourly", "backfill", ""}
    toyota = got[("hourly_s", 2)]
    assert (toyota["Year"], toyota["Month"], toyota["Make"], toyota["Quantity"], toyota["Pct"]) == ("2016", "1", "Toyota", "100", "5.0")
    quoted = got[("hourly_s", 4)]
    assert quoted["Make"] == "Kia, Ltd" and quoted["Pct"] is None and quoted["bad_line"] is None
    volvo = got[("backfill", 2)]
    assert (volvo["Year"], volvo["Month"], volvo["Make"], volvo["Quantity"], volvo["Pct"]) == ("2015", "3", "Volvo", "12", "1.5")
    short = got[("backfill", 3)]
    assert short["bad_line"] == "2015,3,Volvo" and short["Year"] is None


def test_landed_csv_goes_through_the_gate(spark):
    rows, files = csv_feed.feed_tables(csv_feed.read_landed_csv(spark, _land(spark)))
    verdicts = {(r["file_id"], r["line_no"]): r["errors"] for r in gate.validate_feed_rows(rows, files).collect()}
    names = {r["file_id"]: r["file_name"].rsplit("/", 1)[-1] for r in files.collect()}
    by_name = {(names[f], n): e for (f, n), e in verdicts.items()}
    assert by_name[("hourly_sales_20250101_010203_1.csv", 2)] == []
    assert by_name[("hourly_sales_20250101_010203_1.csv", 4)] == []
    assert by_name[("backfill_sales_20250101_010203_2.csv", 2)] == []
    assert by_name[("backfill_sales_20250101_010203_2.csv", 3)] == ["Row:malformed"]
    assert by_name[("hourly_lower_sales_20250101_010203_3.csv", 2)] == [
        "Year:missing",
        "Month:missing",
        "Make:missing",
        "Quantity:missing",
        "Pct:missing",
    ]


def test_csv_files_gated_as_they_land_equal_batch(spark):
    from same_rows import canon
    from marqlake.streaming import feed as feed_stream

    landing = _land(spark)
    run = session.run_dir(spark, "test-csv-stream")
    query = feed_stream.start_ingest(
        csv_feed.read_landed_csv_stream(spark, landing), f"{run}/bronze", f"{run}/quarantine", f"{run}/ckpt"
    )
    query.awaitTermination()
    rows, files = csv_feed.feed_tables(csv_feed.read_landed_csv(spark, landing))
    annotated = gate.annotated_rows(rows, files)
    assert canon(feed_stream.read_lake_bronze(spark, f"{run}/bronze").collect()) == canon(gate.valid_rows(annotated).collect())
    assert canon(feed_stream.read_lake_quarantine(spark, f"{run}/quarantine").collect()) == canon(
        gate.rejected_rows(annotated).collect()
    )


def _split(line: str) -> tuple[list[str], bool]:
    """Cells of a line, read character by character, and whether a quote stays open."""
    cells, at, still_open = [], 0, False
    while True:
        cell = ""
        if line[at : at + 1] == '"':
            at, still_open = at + 1, True
            while at < len(line):
                if line[at] != '"':
                    cell, at = cell + line[at], at + 1
                elif line[at + 1 : at + 2] == '"':
                    cell, at = cell + '"', at + 2
                else:
                    at, still_open = at + 1, False
                    break
        while at < len(line) and line[at] != ",":
            cell, at = cell + line[at], at + 1
        cells.append(cell)
        if at == len(line):
            return cells, still_open
        at += 1


def _plain_rows(lines) -> list[tuple]:
    found = []
    for file_id, own in groupby(sorted(lines), lambda row: row[0]):
        names = None
        for _, n, line in own:
            line = line.removeprefix("\ufeff" if n == 1 else "").removesuffix("\r")
            if not line.strip(" \t"):
                continue
            cells, still_open = _split(line)
            if names is None:
                names = cells
            elif still_open or len(cells) != len(names):
                found.append((file_id, n, *[None] * 5, line))
            else:
                at = [names.index(f) if f in names else names.index(f.lower()) if f.lower() in names else None for f in contract.FIELDS]
                found.append((file_id, n, *[None if k is None else cells[k] or None for k in at], None))
    return found


# made-up lines with quotes in odd places
LINES = [
    (1, 1, "\ufeff \t"), (1, 2, '"Year",Month,"Ma""ke",Make,make,Quantity,Pct\r'), (1, 3, '1,2,"a,""b""" c"d,x"y,,3,\r'),
    (1, 4, '1,2,3,"open,5,6,7'), (1, 5, '1,2,3,"open"",5,6,7'), (1, 6, "1,2"), (1, 7, ",,,,,,"), (1, 8, '1,2,3,"' + "long " * 50_000 + '",5,6,7'),
    (2, 1, ",".join([*(f"c{k}" for k in range(70)), "Make"])), (2, 2, "," * 70 + "far"), (3, 1, "Year"), (4, 1, ""),
]


def test_odd_lines_equal_a_plain_parser(spark):
    lines = spark.createDataFrame(LINES, "file_id long, line_no long, line string")
    assert sorted(map(tuple, csv_feed.feed_rows_of(lines).collect()), key=repr) == sorted(_plain_rows(LINES), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivered_lines_equal_a_plain_parser(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = [tuple(row) for row in tables.csv_lines(spark, tables_dir).collect()]
    assert sorted(map(tuple, feed.csv_feed_rows(spark, tables_dir).collect()), key=repr) == sorted(_plain_rows(lines), key=repr)


def _plain_records(lines) -> list[tuple]:
    """Records read character by character: a line goes on while its last cell is open."""
    found = []
    for file_id, own in groupby(sorted(lines), lambda row: row[0]):
        records, text, start = [], None, 0
        for _, n, line in own:
            line = line.removeprefix("\ufeff" if n == 1 else "")
            if text is None and not line.removesuffix("\r").strip(" \t"):
                continue
            text, start = (line, n) if text is None else (text + "\n" + line, start)
            if not _split(text)[1]:
                records.append((start, n - start + 1, text))
                text = None
        if text is not None:
            records.append((start, n - start + 1, text))
        names = None
        for start, covered, text in records:
            text = text.removesuffix("\r")
            cells, still_open = _split(text)
            if names is None:
                names = cells
            elif still_open or len(cells) != len(names):
                found.append((file_id, start, covered, *[None] * 5, text))
            else:
                at = [names.index(f) if f in names else names.index(f.lower()) if f.lower() in names else None for f in contract.FIELDS]
                found.append((file_id, start, covered, *[None if k is None else cells[k] or None for k in at], None))
    return found


def _random_lines(files: int) -> list[tuple]:
    """Made-up lines with many quotes, blank lines and carriage returns."""
    rng = random.Random(5)
    text = lambda: "".join(rng.choices(['"', '""', ",", "a", " ", "\r"], [3, 1, 4, 6, 1, 1], k=rng.randrange(9)))
    return [(f, n, "Year,Make" if n == 1 and f % 3 else text()) for f in range(files) for n in range(1, rng.randrange(2, 40))]


@pytest.mark.parametrize("block_lines", [1, 3, csv_feed.BLOCK_LINES])
def test_records_across_lines_equal_a_plain_parser(spark, monkeypatch, block_lines):
    lines = LINES + [(f + 10, n, line) for f, n, line in _random_lines(150)]
    frame = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    monkeypatch.setattr(csv_feed.records_of, "__defaults__", (block_lines,))
    got = sorted(map(tuple, csv_feed.feed_records_of(frame).collect()), key=repr)
    assert got == sorted(_plain_records(lines), key=repr)
    assert any(row[2] > 3 and row[8] is None for row in got)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivered_records_equal_a_plain_parser(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = [tuple(row) for row in tables.csv_lines(spark, tables_dir).collect()]
    assert sorted(map(tuple, feed.csv_records(spark, tables_dir).collect()), key=repr) == sorted(_plain_records(lines), key=repr)


def test_only_new_files_are_gated(spark, small_dir):
    files, lines = tables.csv_files(spark, small_dir), tables.csv_lines(spark, small_dir)
    lake = session.run_dir(spark, "test-new-files")
    some = files.where("file_id % 2 = 0")
    first = ingest.ingest_new(spark, some, lines, lake).collect()
    rest = ingest.ingest_new(spark, files, lines, lake).collect()
    new = {row.file_id for row in files.where("gated_at is null").collect()}
    assert first and rest and sorted(r.file_id for r in first + rest) == sorted(new)
    rows = csv_feed.feed_rows_of(lines).groupBy("file_id").count().collect()
    assert {r.file_id: r.processed for r in first + rest if r.processed} == {r.file_id: r["count"] for r in rows if r.file_id in new}
    before = ingest.read_bronze(spark, f"{lake}/bronze").count(), ingest.read_quarantine(spark, f"{lake}/quarantine").count()
    assert before == (sum(r.valid for r in first + rest), sum(r.quarantined for r in first + rest))
    assert ingest.ingest_new(spark, files, lines, lake).count() == 0
    assert before == (ingest.read_bronze(spark, f"{lake}/bronze").count(), ingest.read_quarantine(spark, f"{lake}/quarantine").count())


def test_an_interrupted_ingest_goes_on_line_by_line(spark, small_dir):
    files, lines = tables.csv_files(spark, small_dir), tables.csv_lines(spark, small_dir)
    whole, broken = (session.run_dir(spark, label) for label in ("whole", "broken"))
    counts = sorted(map(tuple, ingest.ingest_new(spark, files, lines, whole).collect()))
    part = spark.read.parquet(f"{whole}/bronze").where("line_no % 3 = 0")  # all that a broken append left behind
    part.write.partitionBy("ingestion_date").parquet(f"{broken}/bronze")
    assert sorted(map(tuple, ingest.ingest_new(spark, files, lines, broken).collect())) == counts
    assert ingest.read_bronze(spark, f"{broken}/bronze").count() == sum(row[2] for row in counts)
