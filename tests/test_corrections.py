"""Jobs that correct, refresh and remember: each against its statement, and the
laws that it promises."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from marqlake import session
from marqlake.functions import contract
from marqlake.operators import gate, keyed, sketches
from marqlake.plans import corrections, history, lakehouse, stored_gold
from marqlake.sources import tables
from same_rows import assert_same_rows, canon, close, duck

JOBS = {
    "withdraw_load": (corrections.withdraw_load, corrections.WITHDRAW_LOAD_SQL),
    "replay_quarantine": (corrections.replay_quarantine, gate.REPLAY_QUARANTINE_SQL),
    "refresh_gold_tables": (partial(stored_gold.refresh_gold_tables, since="20240301"), stored_gold.REFRESH_GOLD_TABLES_SQL.format(since="20240301")),
    "lookup_history": (history.lookup_history, history.LOOKUP_HISTORY_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_equal_their_statements(spark, small_dir, odd_dir, name):
    job, sql = JOBS[name]
    assert assert_same_rows(job(spark, small_dir), duck(small_dir), sql)
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql.replace("FROM operational_items", "FROM (SELECT DISTINCT * FROM operational_items)"))


def test_withdrawn_batches_leave_all_tables(spark):
    rows = [(2024, 1, "A", 5, None, "20240101", 1), (2024, 1, "A", 7, 1.0, "20240102", 2), (2024, 2, "B", 9, None, "20240102", 2), (2024, 1, "A", 6, None, "20240102", 3)]
    run = session.run_dir(spark, "test-withdraw")
    corrections.load_bronze(spark, spark.createDataFrame(rows, tables.BRONZE), run)
    items = spark.createDataFrame([("A", "2024-01", 4, None, 2), ("C", "2023-01", 1, None, 0)], tables.OPERATIONAL)
    found = []
    for _ in range(3):
        batches = corrections.latest_batches(spark.table(corrections.BRONZE_TABLE))
        result = corrections.withdraw(spark, batches, items, session.new_folder(run))
        items = lakehouse.read_lookup(spark, result.lookup_path)
        assert spark.table(lakehouse.SILVER_TABLE).count() == spark.table(corrections.BRONZE_TABLE).count()
        found.append((spark.table(corrections.BRONZE_TABLE).count(), sorted((r[0], r[2]) for r in items.collect())))
    assert found == [(1, [("A", 5), ("C", 1)]), (0, [("C", 1)]), (0, [("C", 1)])]


def test_replay_moves_rows_once(spark, small_dir):
    files = tables.feed_files(spark, small_dir)
    rejected = gate.rejected_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), files))
    letters = corrections.DeadLetters(spark, session.run_dir(spark, "test-replay"))
    letters.add(rejected, "gate")
    before = canon(letters.rows().collect())
    first = letters.replay(files)
    moved, left = first.count(), canon(letters.rows().collect())
    assert moved and len(left) + moved == len(before) and set(map(repr, left)) <= set(map(repr, before))
    assert letters.replay(files).count() == 0
    assert canon(letters.recovered().collect()) == canon(first.collect())
    assert canon(letters.rows().collect()) == left


def test_a_replay_that_broke_off_moves_nothing(spark, small_dir, monkeypatch):
    files = tables.feed_files(spark, small_dir)
    rejected = gate.rejected_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), files))
    letters = corrections.DeadLetters(spark, session.run_dir(spark, "test-broken"))
    letters.add(rejected, "gate")
    n = letters.rows().count()
    with monkeypatch.context() as broken:
        broken.setattr(letters.quarantine, "update", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            letters.replay(files)
    assert letters.recovered().count() == 0 and letters.rows().count() == n
    letters.add(rejected.limit(5), "more")
    moved = letters.replay(files).count()
    assert letters.recovered().count() == moved and letters.rows().count() == n + 5 - moved


def test_the_relaxed_contract(spark):
    cells = [("year,MONTH,Make,quantity,pct", p) for p in ("3%", " 3.5% ", "3 %", "3%%", "%", "NA", "4")] + [("Year,Month,Make,Quantity", "1")]
    rows = spark.createDataFrame([(h, "2024", "1", "A", "5", p, None) for h, p in cells], "header string, Year string, Month string, Make string, Quantity string, Pct string, bad_line string")
    judged = contract.annotate(rows, leniency=contract.RELAXED).select("valid", "t_Pct").collect()
    assert [tuple(r) for r in judged] == [(True, 3.0), (True, 3.5), (False, None), (False, None), (False, None), (True, None), (True, 4.0), (False, None)]
    assert not any(r.valid for r in contract.annotate(rows).collect())


def test_conformed_silver(spark, small_dir):
    bronze = tables.bronze_history(spark, small_dir)
    names = corrections.conform_makes(spark, small_dir)
    silver = spark.table(lakehouse.SILVER_TABLE)
    totals = lambda df: df.agg(F.count("*"), F.sum("Quantity")).first()
    assert totals(silver) == totals(bronze)
    makes = {r.make: (r.conformed_make, r.rows) for r in names.collect()}
    assert {c for c, _ in makes.values()} <= set(makes) and sum(n for _, n in makes.values()) == bronze.count()
    assert corrections.conformed_makes(silver).where("make != conformed_make").count() == 0
    rows = [(2024, 1, m, 1, None, "20240101", 1) for m in ("AB", "ab", "ab", "\u00c1b", "X", "x")]
    small = corrections.conformed_makes(spark.createDataFrame(rows, tables.BRONZE))
    assert {r.make: r.conformed_make for r in small.collect()} == {"AB": "ab", "ab": "ab", "\u00c1b": "ab", "X": "X", "x": "X"}


def test_history_answers_for_any_load(spark, small_dir):
    bronze = tables.bronze_history(spark, small_dir)
    found = history.lookup_history(spark, small_dir).persist()
    batches = sorted(r[0] for r in bronze.select("batch_id").distinct().collect())
    for batch in batches[:: len(batches) // 3]:
        want = keyed.operational_keys(bronze.where(F.col("batch_id") <= batch)).drop("batch_id")
        assert canon(history.as_of(found, batch).collect()) == canon(want.collect())


def test_trailing_makes_stay_near_the_exact_counts(spark, small_dir):
    bronze = tables.bronze_history(spark, small_dir)
    day = F.to_date("ingestion_date", "yyyyMMdd")
    found = {(r[0], r[1]): r[2:] for r in history.active_makes_trailing(spark, small_dir).collect()}
    dates = bronze.select("ingestion_date", day.alias("d")).distinct()
    assert len(found) == 3 * dates.count()
    rows = bronze.select("Make", day.alias("on"))
    for days in (7, 30, 365):
        exact = dates.join(rows, F.col("on").between(F.date_sub("d", days - 1), F.col("d")))
        for date, n, makes in exact.groupBy("ingestion_date").agg(F.count("*"), F.count_distinct("Make")).collect():
            assert found[date, days][0] == n and abs(found[date, days][1] - makes) <= max(1, 0.05 * makes)
    assert sketches.trailing_makes(sketches.daily_makes(bronze.limit(0))).count() == 0
