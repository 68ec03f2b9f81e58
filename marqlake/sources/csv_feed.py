"""Delivered CSV text -> feed rows.

A file's first line that is not blank is its header, and the cells of the later
lines are bound to it by name, so a reordered header changes nothing and extra
columns are ignored.  A file can have any number of columns.  A cell that opens
with a quote runs to the next quote that is not doubled; other quotes are plain
text.  A line with an open quote, or with more or fewer cells than its header,
keeps its raw text as ``bad_line``.

``feed_rows_of`` takes every line as a record of its own.  ``feed_records_of``
lets a quoted cell hold line breaks, so that a record can cross lines.  Both take
lines, so one large file is spread over many tasks.  The folder readers take each file whole (``wholetext``), which suits bounded
deliveries and lets a stream find the header of every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marqlake.functions import contract

# possessive, so that a long cell needs no deep stack
_QUOTED = r'"((?:[^"]++|"")*+)"'
_CELL = rf',({_QUOTED}[^,]*+|"[\s\S]*+|[^,]*+)'


def _clean(line: Column, first: Column) -> Column:
    """The line without a byte order mark (a file's first line) and without a
    carriage return at its end."""
    return F.regexp_replace(F.when(first, F.regexp_replace(line, "^\ufeff", "")).otherwise(line), r"\r\z", "")


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t")) == ""


def _cells(line: Column) -> Column:
    """The raw cells of a line, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1))


def _is_open(cell: Column) -> Column:
    return cell.startswith('"') & ~cell.rlike("^" + _QUOTED)


def _value(cell: Column) -> Column:
    """A cell's text with its quotes resolved."""
    parts = rf"^{_QUOTED}([\s\S]*)"
    quoted = F.concat(F.replace(F.regexp_extract(cell, parts, 1), F.lit('""'), F.lit('"')), F.regexp_extract(cell, parts, 2))
    return F.when(cell.rlike("^" + _QUOTED), quoted).otherwise(cell)


def _layout(names: Column) -> Column:
    """Where a header has each field: under its exact name, else in lower case; 0 is nowhere."""
    places = [F.coalesce(F.nullif(F.array_position(names, f), F.lit(0)), F.array_position(names, f.lower())) for f in contract.FIELDS]
    return F.struct(F.size(names).alias("size"), *(p.cast("int").alias(f) for p, f in zip(places, contract.FIELDS)))


def _bound(rows: DataFrame) -> DataFrame:
    """Replace ``line`` and ``layout`` by the five fields and ``bad_line``."""
    rows = rows.withColumn("cells", _cells(F.col("line")))
    rows = rows.withColumn("malformed", (F.size("cells") != F.col("layout.size")) | F.exists("cells", _is_open))
    fields = {f: F.nullif(_value(F.get("cells", F.col("layout")[f] - 1)), F.lit("")) for f in contract.FIELDS}
    fields = {f: F.when(~F.col("malformed"), value) for f, value in fields.items()}
    rows = rows.withColumns({**fields, "bad_line": F.when(F.col("malformed"), F.col("line"))})
    return rows.drop("line", "layout", "cells", "malformed")


def _text_lines(lines: DataFrame) -> DataFrame:
    """Lines (file_id, line_no, line) without blank ones."""
    return lines.withColumn("line", _clean(F.col("line"), F.col("line_no") == 1)).where(~_is_blank(F.col("line")))


def headers_of(lines: DataFrame) -> DataFrame:
    """One row per file with a line that is not blank: ``header_line`` (its
    number) and ``names``."""
    first = _text_lines(lines).groupBy("file_id").agg(F.min(F.struct("line_no", "line")).alias("first"))
    return first.select("file_id", F.col("first.line_no").alias("header_line"), F.transform(_cells(F.col("first.line")), _value).alias("names"))


def _below_headers(lines: DataFrame) -> DataFrame:
    headers = headers_of(lines).select("file_id", "header_line", _layout(F.col("names")).alias("layout"))
    return _bound(_text_lines(lines).join(headers, "file_id").where("line_no > header_line").drop("header_line"))


def feed_rows_of(lines: DataFrame) -> DataFrame:
    """Feed rows of delivered lines (file_id, line_no, line)."""
    return _below_headers(lines).select("file_id", "line_no", *contract.FIELDS, "bad_line")


def feed_records_of(lines: DataFrame) -> DataFrame:
    """Feed rows of delivered lines whose quoted cells can hold line breaks.

    ``line_no`` is the line where a record starts, ``lines`` how many it covers.  A
    quote that is never closed makes the rest of its file one malformed record."""
    return _below_headers(records_of(lines)).select("file_id", "line_no", "lines", *contract.FIELDS, "bad_line")


BLOCK_LINES = 50_000


def records_of(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Join the lines of each record: (file_id, line_no, line, lines).

    Whether a line starts a record depends on all quotes before it.  Blocks of a
    file's lines are scanned side by side for both cases, a quote open before the
    block or none; a second scan over one row per block tells which case holds."""
    block, file = ["file_id", "block"], Window.partitionBy("file_id").orderBy("block")
    in_block = Window.partitionBy(*block).orderBy("line_no")
    text = _clean(F.col("line"), F.col("line_no") == 1)
    quoted = text.contains('"')
    rows = lines.select(
        "file_id",
        "line_no",
        "line",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        _is_blank(text).alias("blank"),
        (quoted & F.exists(_cells(text), _is_open)).alias("if_closed"),
        (~quoted | F.exists(_cells(F.concat(F.lit('"'), text)), _is_open)).alias("if_open"),
    )
    rows = _scan_quotes(rows, block, "line_no").withColumns(
        {"inside_if_closed": F.lag("if_closed", 1, False).over(in_block), "inside_if_open": F.lag("if_open", 1, True).over(in_block)}
    )
    starts = {case: F.when(~F.col(f"inside_{case}") & ~F.col("blank"), F.col("line_no")) for case in ("if_closed", "if_open")}
    blocks = rows.groupBy(*block).agg(
        *(F.max_by(case, "line_no").alias(case) for case in starts), *(F.max(start).alias(f"start_{case}") for case, start in starts.items())
    )
    blocks = _scan_quotes(blocks, ["file_id"], "block").withColumn("inside", F.lag("if_closed", 1, False).over(file))
    last_start = F.when(F.col("inside"), F.col("start_if_open")).otherwise(F.col("start_if_closed"))
    blocks = blocks.select(*block, "inside", F.max(last_start).over(file.rowsBetween(Window.unboundedPreceding, -1)).alias("open_record"))

    start = F.when(F.col("inside"), starts["if_open"]).otherwise(starts["if_closed"])
    within = F.when(F.col("inside"), F.col("inside_if_open")).otherwise(F.col("inside_if_closed"))
    rows = rows.join(blocks, block).withColumn("record", F.coalesce(F.last(start, ignorenulls=True).over(in_block), "open_record"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    records = rows.where(within | ~F.col("blank")).groupBy("file_id", "record").agg(parts.alias("parts"))
    return records.select(
        "file_id", F.col("record").alias("line_no"), F.array_join("parts.line", "\n").alias("line"), F.size("parts").cast("long").alias("lines")
    )


def _scan_quotes(rows: DataFrame, key: list[str], at: str) -> DataFrame:
    """Turn what each row does to an open or closed quote into what all rows of
    its ``key`` up to it do.

    ``if_closed`` and ``if_open`` say whether a quote is open afterwards if none, or
    one, was open before.  A row fixes the state, flips it or keeps it, so the state
    is that of the last fixing row, flipped as often as the rows since have done."""
    upto = Window.partitionBy(*key).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed, opened = F.col("if_closed"), F.col("if_open")
    rows = rows.withColumn("flips", F.sum((closed & ~opened).cast("long")).over(upto))
    fixed = F.when(closed == opened, closed.cast("long") + F.col("flips"))
    rows = rows.withColumn("fixed", F.last(fixed, ignorenulls=True).over(upto))
    state = lambda before: (F.coalesce("fixed", F.lit(before)) + F.col("flips")) % 2 == 1
    return rows.withColumns({"if_closed": state(0), "if_open": state(1)}).drop("flips", "fixed")


def header_text(names: Column) -> Column:
    """Parsed header names as a plain comma-separated header; a comma inside a
    name becomes a space."""
    return F.array_join(F.transform(names, lambda name: F.replace(name, F.lit(","), F.lit(" "))), ",")


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landing records for every CSV file under ``path``.

    ``file_id`` is a hash of the file's path, ``landed_at`` its modification
    time and ``source`` the name's prefix before ``_sales_``."""
    return parse_landed_csv(spark.read.text(path, wholetext=True))


def read_landed_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 50) -> DataFrame:
    """The same landing records as a stream: each CSV file that lands under
    ``path`` is read once, oldest first."""
    raw = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .text(path, wholetext=True)
    )
    return parse_landed_csv(raw).where("line_no is not null")


def parse_landed_csv(raw: DataFrame) -> DataFrame:
    """Parse whole-file text rows (``value`` plus the file's ``_metadata``)
    into landing records.  A file without data lines gives one record that has
    the file's facts only."""
    lines = F.transform(F.split("value", "\n", -1), lambda line, k: F.struct((k + 1).cast("long").alias("line_no"), _clean(line, k == 0).alias("line")))
    files = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.filter(lines, lambda x: ~_is_blank(x["line"])).alias("lines"),
    )
    files = files.withColumn("names", F.transform(_cells(F.get("lines", F.lit(0))["line"]), _value))
    files = files.withColumn("layout", _layout(F.col("names")))
    rows = files.select(
        F.xxhash64("file_name").alias("file_id"),
        "file_name",
        "landed_at",
        F.regexp_extract(F.regexp_extract("file_name", r"([^/]*)$", 1), r"^([A-Za-z]+)_sales_", 1).alias("source"),
        header_text(F.col("names")).alias("header"),
        "layout",
        F.inline_outer(F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0)))),
    )
    return _bound(rows).select("file_id", "line_no", *contract.FIELDS, "bad_line", "landed_at", "header", "source", "file_name")


def feed_tables(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landing records into the feed row table and the file table."""
    rows = landed.where("line_no is not null").select("file_id", "line_no", *contract.FIELDS, "bad_line")
    files = landed.select("file_id", "file_name", "source", "landed_at", "header").distinct()
    return rows, files
