"""The quality gate: feed rows -> typed valid rows and a quarantine.

Every feed row is annotated once (``functions.contract.annotate``) and lands
on exactly one side; a bad row never stops the run.  Per-file facts (header,
run date, batch number) are computed on the file table, which has one row per
file, and joined to the rows on ``file_id``.  Adaptive execution broadcasts
that side when its measured size allows and otherwise splits a skewed,
very large file across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marqlake.functions import contract
from marqlake.functions.keys import batch_id, utc_date_key

VALID_COLUMNS = ["file_id", "line_no", "Year", "Month", "Make", "Quantity", "Pct", "ingestion_date", "batch_id"]
QUARANTINE_COLUMNS = [
    "file_id",
    "line_no",
    "Year",
    "Month",
    "Make",
    "Quantity",
    "Pct",
    "validation_errors",
    "ingestion_date",
]


def file_facts(files: DataFrame) -> DataFrame:
    """One row per delivered file with its run date and batch number."""
    return files.select(
        "file_id",
        "header",
        "source",
        "landed_at",
        utc_date_key("landed_at").alias("ingestion_date"),
        batch_id("landed_at", "file_id").alias("batch_id"),
    )


def annotated_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows with their file's facts, typed values and errors."""
    joined = rows.join(file_facts(files), "file_id", "left")
    return contract.annotate(joined)


def validate_feed_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Every feed row with its typed values, error list and verdict."""
    a = annotated_rows(rows, files)
    return a.select(
        "file_id",
        "line_no",
        *[F.col(f"t_{f}").alias(f) for f in contract.FIELDS],
        "errors",
        "valid",
    )


def gated_columns(annotated: DataFrame, *also: str) -> DataFrame:
    """The columns both sides of the gate need: lineage, raw cells, typed
    values, readable errors, run date, batch number and verdict, and ``also``
    further columns."""
    return annotated.select(
        "file_id",
        "line_no",
        *contract.FIELDS,
        *[f"t_{f}" for f in contract.FIELDS],
        "validation_errors",
        "ingestion_date",
        "batch_id",
        "valid",
        *also,
    )


def valid_rows(annotated: DataFrame, *also: str) -> DataFrame:
    """The typed rows that pass the contract, in bronze layout plus lineage, and
    ``also`` further columns of theirs."""
    return contract.fence(annotated).where("valid").select(
        "file_id",
        "line_no",
        *[F.col(f"t_{f}").alias(f) for f in contract.FIELDS],
        "ingestion_date",
        "batch_id",
        *also,
    )


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """The rejected rows with their original text and readable reasons."""
    return contract.fence(annotated).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def gate_run_summary(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Processed, valid and quarantined counts per delivered file."""
    a = contract.annotate(rows.join(files.select("file_id", "header"), "file_id", "left"))
    per_file = a.groupBy("file_id").agg(
        F.count("*").alias("processed"),
        F.count_if("valid").alias("valid"),
    )
    return (
        file_facts(files)
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "ingestion_date",
            F.coalesce("processed", F.lit(0)).alias("processed"),
            F.coalesce("valid", F.lit(0)).alias("valid"),
            F.coalesce(F.col("processed") - F.col("valid"), F.lit(0)).alias("quarantined"),
        )
    )


def error_code_counts(validated: DataFrame) -> DataFrame:
    """How many rows carry each (field, code) error."""
    parts = F.split(F.col("e"), ":", 2)
    return (
        validated.select(F.explode("errors").alias("e"))
        .select(parts.alias("p"))
        .groupBy(F.col("p")[0].alias("field"), F.col("p")[1].alias("code"))
        .agg(F.count("*").alias("rows"))
    )


def missing_columns_by_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose header lacks a required column, with their row counts."""
    names = F.split("header", ",", -1)
    missing = F.filter(
        F.array(*[F.lit(f) for f in contract.FIELDS]), lambda f: ~F.array_contains(names, f)
    )
    lacking = files.select("file_id", "header", missing.alias("missing")).where(F.size("missing") > 0)
    counts = rows.groupBy("file_id").agg(F.count("*").alias("rows"))
    return lacking.join(counts, "file_id", "left").select(
        "file_id", "header", "missing", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def late_rows_by_lag(valid: DataFrame) -> DataFrame:
    """Valid rows counted by months between their sales period and landing.
    Rows of files without a landing time are left out."""
    landed = F.to_date("ingestion_date", "yyyyMMdd")
    return (
        valid.where(F.col("Month").between(1, 12) & F.col("ingestion_date").isNotNull())
        .withColumn("months_late", (F.year(landed) * 12 + F.month(landed) - (F.col("Year") * 12 + F.col("Month"))).cast("long"))
        .groupBy("months_late")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("file_id").alias("files"),
            F.sum("Quantity").alias("units"),
        )
    )


def feed_duplicates(rows: DataFrame) -> DataFrame:
    """(file_id, line_no) pairs landed more than once."""
    return rows.groupBy("file_id", "line_no").agg(F.count("*").alias("copies")).where("copies >= 2")


CONTENT = ["line_no", "Year", "Month", "Make", "Quantity", "Pct", "bad_line"]


BLOCK_LINES = 50_000


def _distinct_lines(rows: DataFrame) -> DataFrame:
    """Each file's distinct lines, dealt out by blocks of a file's lines, so that a
    small file meets in one task and a huge one is spread over many."""
    block = F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(0)).alias("block")
    return rows.where("file_id is not null").select("file_id", block, *CONTENT).repartition("file_id", "block").distinct()


def content_prints(rows: DataFrame) -> DataFrame:
    """A fingerprint of each file's content, the set of its distinct lines: their
    number and two independent 64-bit hash sums over them (``lines``, ``s1``, ``s2``).
    ``blocks`` lists the file's blocks of lines.

    No file is collected: its lines are added up block by block."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in CONTENT])
    hashed = _distinct_lines(rows).withColumn("h1", F.xxhash64(nulls, *CONTENT)).withColumn(
        "h2", F.xxhash64(F.lit("second"), nulls, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CONTENT])
    )
    blocks = hashed.groupBy("file_id", "block").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
    )
    sums = [F.sum(c).alias(c) for c in ("lines", "s1", "s2")]
    return blocks.groupBy("file_id").agg(*sums, F.collect_list("block").alias("blocks"))


def resent_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier delivery exactly.

    Fingerprints group candidate copies.  Each candidate is then compared line by line
    with the first file of its group, so a hash collision cannot report a false copy.
    Both steps read the same shuffle of the lines, and only lines of candidates and
    their first files are shuffled again.
    """
    ordered = content_prints(rows).join(files.select("file_id", "landed_at"), "file_id")
    first = ordered.groupBy("lines", "s1", "s2").agg(
        F.min(F.struct("landed_at", "file_id"))["file_id"].alias("original_file_id"),
        F.count("*").alias("group_size"),
    )
    group = ordered.join(first.where("group_size > 1"), ["lines", "s1", "s2"])
    group = group.select("file_id", "original_file_id", "lines", F.explode("blocks").alias("block"))
    lines = _distinct_lines(rows).join(group.hint("shuffle_hash"), ["file_id", "block"])
    # exact check: every distinct line of the copy occurs in the original
    copy_lines = lines.where("file_id != original_file_id").select("file_id", "original_file_id", "lines", *CONTENT)
    orig_lines = lines.where("file_id = original_file_id").select(F.col("file_id").alias("_original"), *(F.col(c).alias(f"_{c}") for c in CONTENT))
    same = [F.col("original_file_id") == F.col("_original"), *(F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTENT)]
    matched = copy_lines.join(orig_lines, same, "left_semi").groupBy("file_id", "original_file_id", "lines").agg(F.count("*").alias("matched"))
    return matched.where("matched = lines").select("file_id", "original_file_id", "lines")


def _gate_cte(rows: str = "feed_rows", gate: str = "gate", relaxed: bool = False) -> str:
    """DuckDB common table expression ``gate``: every feed row with its raw
    cells, typed values (v*), error codes (c*), errors, verdict, run date and
    batch number.  ``relaxed`` applies the lenient contract."""
    ws = contract.WHITESPACE
    tokens = ", ".join("'" + t + "'" for t in contract.MISSING_TOKENS)

    def strip(c: str) -> str:
        return f"regexp_replace({c}, '^{ws}+|{ws}+\\z', '', 'g')"

    def integer(c: str, has: str, negative: bool) -> tuple[str, str]:
        s = strip(c)
        v = f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
        neg = f"CASE WHEN ({v}) < 0 THEN 'negative' END" if negative else "NULL"
        code = (
            f"CASE WHEN NOT {has} THEN 'missing' WHEN {c} IS NULL OR {c} IN ({tokens}) THEN 'not_finite' "
            f"WHEN ({v}) IS NOT NULL THEN {neg} "
            f"WHEN regexp_full_match({s}, '[+-]?[0-9]+\\.[0-9]+') THEN 'fractional' ELSE 'not_int' END"
        )
        return v, code

    vy, cy = integer("Year", "hy", False)
    vmo, cmo = integer("Month", "hmo", False)
    vq, cq = integer("Quantity", "hq", True)
    sm = strip("Make")
    cm = (
        f"CASE WHEN NOT hm THEN 'missing' WHEN Make IS NULL OR Make IN ({tokens}) THEN 'not_string' "
        f"WHEN {sm} = '' THEN 'blank' END"
    )
    sp = f"regexp_replace({strip('Pct')}, '%\\z', '')" if relaxed else strip("Pct")
    vp = f"CASE WHEN regexp_full_match({sp}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({sp} AS DOUBLE) END"
    cp = (
        f"CASE WHEN NOT hp THEN 'missing' WHEN Pct IS NULL OR Pct IN ({tokens}) THEN NULL "
        f"WHEN ({vp}) IS NULL THEN 'not_float' END"
    )
    has = ", ".join(
        f"COALESCE(list_contains(string_split({'lower(f.header)' if relaxed else 'f.header'}, ','), '{name.lower() if relaxed else name}'), false) AS {alias}"
        for name, alias in [("Year", "hy"), ("Month", "hmo"), ("Make", "hm"), ("Quantity", "hq"), ("Pct", "hp")]
    )
    msg = "CASE {c} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in contract.MESSAGES.items()) + " END"
    readable = ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN '{f}: ' || " + msg.format(c=c) + " END"
        for f, c in [("Year", "cy"), ("Month", "cmo"), ("Make", "cm"), ("Quantity", "cq"), ("Pct", "cp")]
    )
    return f"""
{gate}_0 AS (SELECT r.*, f.landed_at, f.source, {has} FROM {rows} r LEFT JOIN feed_files f USING (file_id)),
{gate}_1 AS (SELECT {gate}_0.*, {vy} AS vy, {cy} AS cy, {vmo} AS vmo, {cmo} AS cmo, {sm} AS vm, {cm} AS cm,
              {vq} AS vq, {cq} AS cq, {vp} AS vp, {cp} AS cp FROM {gate}_0),
{gate} AS (SELECT {gate}_1.*,
       CASE WHEN bad_line IS NOT NULL THEN ['Row:malformed'] ELSE list_filter([
         CASE WHEN cy IS NOT NULL THEN 'Year:' || cy END, CASE WHEN cmo IS NOT NULL THEN 'Month:' || cmo END,
         CASE WHEN cm IS NOT NULL THEN 'Make:' || cm END, CASE WHEN cq IS NOT NULL THEN 'Quantity:' || cq END,
         CASE WHEN cp IS NOT NULL THEN 'Pct:' || cp END], lambda x: x IS NOT NULL) END AS errors,
       CASE WHEN bad_line IS NOT NULL THEN 'Row: malformed' ELSE concat_ws('; ', {readable}) END AS validation_errors,
       strftime(timezone('UTC', landed_at), '%Y%m%d') AS ingestion_date,
       CAST(strftime(timezone('UTC', landed_at), '%Y%m%d%H%M%S') AS BIGINT) * 100 + file_id % 100 AS batch_id
FROM {gate}_1)
"""


GATE_CTE = _gate_cte()

_TYPED = """file_id, line_no,
       CASE WHEN bad_line IS NULL AND cy IS NULL THEN vy END AS Year,
       CASE WHEN bad_line IS NULL AND cmo IS NULL THEN vmo END AS Month,
       CASE WHEN bad_line IS NULL AND cm IS NULL THEN vm END AS Make,
       CASE WHEN bad_line IS NULL AND cq IS NULL THEN vq END AS Quantity,
       CASE WHEN bad_line IS NULL AND cp IS NULL THEN vp END AS Pct"""

# DuckDB statements over feed_rows and feed_files.
VALIDATE_FEED_ROWS_SQL = f"WITH {GATE_CTE} SELECT {_TYPED}, errors, len(errors) = 0 AS valid FROM gate"

INGEST_FEED_BATCH_SQL = (
    f"WITH {GATE_CTE} SELECT {_TYPED}, ingestion_date, batch_id FROM gate WHERE len(errors) = 0"
)

BACKFILL_HISTORY_SQL = INGEST_FEED_BATCH_SQL + " AND source = 'backfill'"

QUARANTINE_FEED_ROWS_SQL = f"""WITH {GATE_CTE}
SELECT file_id, line_no, Year, Month, Make, Quantity, Pct, validation_errors, ingestion_date
FROM gate WHERE len(errors) > 0"""

_REJECTED = "(SELECT file_id, line_no, Year, Month, Make, Quantity, Pct, bad_line FROM gate WHERE len(errors) > 0)"
REPLAY_QUARANTINE_SQL = f"""WITH {GATE_CTE}, {_gate_cte(_REJECTED, "again", relaxed=True)}
SELECT {_TYPED}, ingestion_date, batch_id FROM again WHERE len(errors) = 0"""

GATE_RUN_SUMMARY_SQL = f"""WITH {GATE_CTE},
c AS (SELECT file_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE len(errors) = 0) AS v FROM gate GROUP BY 1)
SELECT f.file_id, strftime(timezone('UTC', f.landed_at), '%Y%m%d') AS ingestion_date,
       CAST(COALESCE(n, 0) AS BIGINT) AS processed, CAST(COALESCE(v, 0) AS BIGINT) AS valid,
       CAST(COALESCE(n - v, 0) AS BIGINT) AS quarantined
FROM feed_files f LEFT JOIN c USING (file_id)"""

ERROR_CODE_COUNTS_SQL = f"""WITH {GATE_CTE},
e AS (SELECT UNNEST(errors) AS e FROM gate)
SELECT split_part(e, ':', 1) AS field, split_part(e, ':', 2) AS code, CAST(COUNT(*) AS BIGINT) AS rows
FROM e GROUP BY 1, 2"""

FEED_QUALITY_METRICS_SQL = f"""WITH {GATE_CTE}
SELECT ingestion_date, CAST(COUNT(*) AS BIGINT) AS rejected_count,
       CAST(COUNT(*) FILTER (WHERE validation_errors LIKE '%Quantity%') AS BIGINT) AS quantity_errors,
       CAST(COUNT(*) FILTER (WHERE validation_errors LIKE '%Make%') AS BIGINT) AS make_errors,
       CAST(COUNT(*) FILTER (WHERE validation_errors LIKE '%Year%') AS BIGINT) AS year_errors,
       CAST(COUNT(*) FILTER (WHERE validation_errors LIKE '%Month%') AS BIGINT) AS month_errors
FROM gate WHERE len(errors) > 0 GROUP BY 1"""

LATE_ROWS_BY_LAG_SQL = f"""WITH {GATE_CTE},
v AS (SELECT file_id, vy AS y, vmo AS m, vq AS q,
             year(timezone('UTC', landed_at)) * 12 + month(timezone('UTC', landed_at)) AS li
      FROM gate WHERE len(errors) = 0 AND vmo BETWEEN 1 AND 12)
SELECT CAST(li - (y * 12 + m) AS BIGINT) AS months_late, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT file_id) AS BIGINT) AS files, CAST(SUM(q) AS BIGINT) AS units
FROM v GROUP BY 1"""

MISSING_COLUMNS_BY_FILE_SQL = """
WITH m AS (SELECT file_id, header,
                  list_filter(['Year', 'Month', 'Make', 'Quantity', 'Pct'],
                              lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
           FROM feed_files),
c AS (SELECT file_id, COUNT(*) AS n FROM feed_rows GROUP BY 1)
SELECT m.file_id, m.header, m.missing, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM m LEFT JOIN c USING (file_id) WHERE len(m.missing) > 0
"""

FEED_DUPLICATES_SQL = """
SELECT file_id, line_no, CAST(COUNT(*) AS BIGINT) AS copies FROM feed_rows GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

RESENT_FILES_SQL = """
WITH t AS (SELECT DISTINCT file_id, line_no, Year, Month, Make, Quantity, Pct, bad_line FROM feed_rows),
c AS (SELECT file_id, list({'l': line_no, 'y': Year, 'm': Month, 'k': Make, 'q': Quantity, 'p': Pct, 'b': bad_line}
                          ORDER BY line_no, Year, Month, Make, Quantity, Pct, bad_line) AS content,
             COUNT(*) AS lines FROM t GROUP BY 1),
o AS (SELECT c.*, f.landed_at,
             first_value(c.file_id) OVER (PARTITION BY content ORDER BY f.landed_at, c.file_id) AS original_file_id
      FROM c JOIN feed_files f USING (file_id))
SELECT file_id, original_file_id, CAST(lines AS BIGINT) AS lines FROM o WHERE file_id <> original_file_id
"""
