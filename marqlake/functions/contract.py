"""The sales contract as Spark column expressions.

A raw feed row holds five text cells, bound to the file's header by name.
Each field is checked independently, at most one error per field, and every
error of a row is reported.  All checks are built-in expressions, so the gate
runs inside whole-stage code generation with no Python in the hot path.

Field rules (no range checks):
  Year, Month, Quantity  integers.  A missing cell -> ``not_finite``.  After
                         trimming outer white space: an optional sign, digits
                         and optionally a point followed only by zeros give the
                         integer; a non-zero fraction -> ``fractional``;
                         anything else, or a value beyond 64 bits -> ``not_int``.
                         Quantity below zero -> ``negative``.
  Make                   text.  A missing cell -> ``not_string``; Unicode white
                         space is stripped from both ends, and an empty result
                         -> ``blank``.
  Pct                    a decimal numeral (sign, fraction, exponent).  A missing
                         cell is valid and typed NULL; anything else that does
                         not parse -> ``not_float``.
A field absent from the header (exact, case-sensitive name) -> ``missing``.
A line whose cell count differed from its header's -> only ``Row:malformed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("Year", "Month", "Make", "Quantity", "Pct")
INTEGER_FIELDS = ("Year", "Month", "Quantity")

# Cell texts read as a missing value (the pandas CSV reader's NA tokens).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# The Unicode White_Space code points, stripped from both ends of a cell.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)
# The same set as a regular-expression class that Java and RE2 both accept.
WHITESPACE = "[" + "".join(f"\\x{{{c:X}}}" for c in WHITESPACE_CODE_POINTS) + "]"
STRIP_PATTERN = rf"^{WHITESPACE}+|{WHITESPACE}+\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
FRACTION_PATTERN = r"^[+-]?[0-9]+\.[0-9]+\z"
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Readable message for each error code, as written into the quarantine.
MESSAGES = {
    "missing": "Field required",
    "not_finite": "Input should be a finite number",
    "not_int": "Input should be a valid integer, unable to parse string as an integer",
    "fractional": "Input should be a valid integer, got a number with a fractional part",
    "negative": "Input should be greater than or equal to 0",
    "not_string": "Input should be a valid string",
    "blank": "Value error, Manufacturer name cannot be empty.",
    "not_float": "Input should be a valid number, unable to parse string as a number",
}


@dataclass(frozen=True)
class Leniency:
    """Deviations that the contract puts up with; none by default."""

    header_case: bool = False  # a header may name the fields in any letter case
    percent_sign: bool = False  # one '%' may directly follow the numeral of Pct


STRICT, RELAXED = Leniency(), Leniency(header_case=True, percent_sign=True)

MALFORMED_ERROR = "Row:malformed"
MALFORMED_MESSAGE = "Row: malformed"


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode white space from both ends.  ``btrim`` with a character
    set does this without a regular expression (plain ``trim`` only removes
    spaces)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_missing(c: Column) -> Column:
    return c.isNull() | c.isin(MISSING_TOKENS)


def annotate(rows: DataFrame, header: str = "header", bad_line: str = "bad_line", leniency: Leniency = STRICT) -> DataFrame:
    """Add typed values, per-field error codes and the verdict to raw rows.

    ``rows`` carries the five text cells, the file's header line and the
    ``bad_line`` text of malformed lines.  Adds ``t_<field>`` typed values,
    ``c_<field>`` error codes, ``errors`` (``Field:code`` in field order),
    ``validation_errors`` (readable, for the quarantine) and ``valid``.

    The work is staged in three projections (strip and flag, parse, decide)
    so every regular expression runs once per cell and the whole gate stays
    inside generated code.
    """
    base = rows.columns
    spelled = F.lower if leniency.header_case else lambda name: name
    names = F.split(spelled(F.col(header)), ",", -1)
    stripped = rows.select(
        *base,
        *[F.coalesce(F.array_contains(names, spelled(F.lit(f))), F.lit(False)).alias(f"h_{f}") for f in FIELDS],
        *[is_missing(F.col(f)).alias(f"m_{f}") for f in FIELDS],
        *[strip_whitespace(F.col(f)).alias(f"s_{f}") for f in FIELDS],
    )
    def whole(field: str) -> Column:
        # a plain signed integer casts directly; only other texts (such as
        # "12.000") reach the regular expression.  The cast itself trims
        # control characters, so it is used only on text that starts with a
        # sign or digit and ends with a digit.
        text = F.col(f"s_{field}")
        plain = F.substring(text, 1, 1).isin(list("+-0123456789")) & F.substring(text, -1, 1).isin(list("0123456789"))
        slow = F.when(text.rlike(INTEGER_PATTERN), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("long"))
        return F.coalesce(F.when(plain, text.try_cast("long")), slow)

    share = F.regexp_replace("s_Pct", r"%\z", "") if leniency.percent_sign else F.col("s_Pct")
    parsed = stripped.select(
        "*",
        *[whole(f).alias(f"v_{f}") for f in INTEGER_FIELDS],
        F.when(share.rlike(FLOAT_PATTERN), share.try_cast("double")).alias("v_Pct"),
    )

    malformed = F.col(bad_line).isNotNull()

    def code(field: str) -> F.Column:
        present, missing = F.col(f"h_{field}"), F.col(f"m_{field}")
        chain = F.when(malformed, F.lit(None)).when(~present, F.lit("missing"))
        if field in INTEGER_FIELDS:
            value = F.col(f"v_{field}")
            ok = F.when(value < 0, F.lit("negative")) if field == "Quantity" else F.lit(None)
            return (
                chain.when(missing, F.lit("not_finite"))
                .when(value.isNotNull(), ok)
                .when(F.col(f"s_{field}").rlike(FRACTION_PATTERN), F.lit("fractional"))
                .otherwise(F.lit("not_int"))
            )
        if field == "Make":
            return chain.when(missing, F.lit("not_string")).when(F.col("s_Make") == "", F.lit("blank"))
        return chain.when(missing, F.lit(None)).when(F.col("v_Pct").isNull(), F.lit("not_float"))

    coded = parsed.select("*", *[code(f).alias(f"c_{f}") for f in FIELDS])

    def typed(field: str) -> F.Column:
        value = F.col("s_Make") if field == "Make" else F.col(f"v_{field}")
        ok = ~malformed & F.col(f"c_{field}").isNull()
        if field == "Pct":
            ok = ok & ~F.col("m_Pct")
        return F.when(ok, value)

    tagged = [F.when(F.col(f"c_{f}").isNotNull(), F.concat(F.lit(f + ":"), F.col(f"c_{f}"))) for f in FIELDS]
    message_of = F.create_map(*[F.lit(x) for kv in MESSAGES.items() for x in kv])
    readable = [
        F.when(F.col(f"c_{f}").isNotNull(), F.concat(F.lit(f + ": "), message_of[F.col(f"c_{f}")]))
        for f in FIELDS
    ]
    no_errors = ~malformed
    for f in FIELDS:
        no_errors = no_errors & F.col(f"c_{f}").isNull()
    return coded.select(
        *base,
        *[F.col(f"c_{f}") for f in FIELDS],
        *[typed(f).alias(f"t_{f}") for f in FIELDS],
        F.when(no_errors, F.array().cast("array<string>"))
        .when(malformed, F.array(F.lit(MALFORMED_ERROR)))
        .otherwise(F.array_compact(F.array(*tagged)))
        .alias("errors"),
        no_errors.alias("valid"),
        F.when(no_errors, F.lit(""))
        .when(malformed, F.lit(MALFORMED_MESSAGE))
        .otherwise(F.concat_ws("; ", *readable))
        .alias("validation_errors"),
    )


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element ``inline`` (a generator).

    Catalyst pushes a filter beneath projections by copying their
    expressions into it; for the gate that would run every parsing
    expression twice.  A filter cannot be pushed beneath a generator, so
    filtering a fenced frame on its verdict evaluates the parse once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
