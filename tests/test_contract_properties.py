"""The gate against a plain-Python statement of the same rules, on random
cells.  The cells are generated for the test."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marqlake.functions import contract
from marqlake.operators import gate
from marqlake.sources import tables

WS = "".join(contract.WHITESPACE_CHARS)
HEADER = "Year,Month,Make,Quantity,Pct"


def strip(text: str) -> str:
    return text.strip(WS)


def missing(text):
    return text is None or text in contract.MISSING_TOKENS


def integer(text, non_negative):
    if missing(text):
        return "not_finite", None
    t = strip(text)
    if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        value = int(re.match(r"[+-]?[0-9]+", t).group())
        if not -(2**63) <= value < 2**63:
            return "not_int", None
        if non_negative and value < 0:
            return "negative", None
        return None, value
    if re.fullmatch(r"[+-]?[0-9]+\.[0-9]+", t):
        return "fractional", None
    return "not_int", None


def make(text):
    if missing(text):
        return "not_string", None
    t = strip(text)
    return ("blank", None) if t == "" else (None, t)


def pct(text):
    if missing(text):
        return None, None
    t = strip(text)
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None, float(t)
    return "not_float", None


def expected(row):
    checks = [
        ("Year", integer(row[0], False)),
        ("Month", integer(row[1], False)),
        ("Make", make(row[2])),
        ("Quantity", integer(row[3], True)),
        ("Pct", pct(row[4])),
    ]
    errors = [f"{f}:{code}" for f, (code, _) in checks if code]
    typed = tuple(None if code else value for _, (code, value) in checks)
    return errors, typed


ALPHABET = list("0123456789+-.eE ,xa") + ["\t", "\xa0", "　", "\x1c", "\x00", "١", "é"]
cell = st.one_of(
    st.none(),
    st.sampled_from(contract.MISSING_TOKENS + ["12.0", " 7 ", "-0", "1e3", "12.5", "99999999999999999999", "\x1c12"]),
    st.text(alphabet=ALPHABET, max_size=8),
)
row = st.tuples(cell, cell, cell, cell, cell)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=40, max_size=120))
def test_gate_agrees_with_plain_rules(spark, rows):
    feed = spark.createDataFrame([(1, i, *r, None) for i, r in enumerate(rows)], tables.FEED_ROWS)
    files = spark.createDataFrame([(1, "f.csv", "hourly", dt.datetime(2025, 1, 1), HEADER)], tables.FEED_FILES)
    got = {r["line_no"]: r for r in gate.validate_feed_rows(feed, files).collect()}
    for i, r in enumerate(rows):
        errors, typed = expected(r)
        g = got[i]
        assert g["errors"] == errors, r
        assert (g["Year"], g["Month"], g["Make"], g["Quantity"], g["Pct"]) == typed, r
