"""Stock-out jobs against their SQL statements, plus hand-written ledger cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pharmaflow.plans import stockouts as jobs
from pharmaflow.plans._sql import load_sql, sql_names
from pharmaflow.sources.schemas import DISPENSE_LOG, FORMULARY
from tests.conftest import assert_matches_sql

PKG = "pharmaflow.plans.stockouts"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_job_matches_sql(spark, sf01, name, tmp_path):
    fn = getattr(jobs, name)
    df = fn(spark, sf01, quarantine_path=str(tmp_path / "q")) if name == "ledger_anomalies" else fn(spark, sf01)
    assert_matches_sql(df, load_sql(PKG, name), sf01)


def _log(spark, rows):
    return spark.createDataFrame(rows, DISPENSE_LOG)


def test_example_drawer(spark):
    d = dt.date(2020, 3, 1)
    # Balances 3, 0, refill, 5, refill: two refills, one zero balance, one early refill.
    rows = [("T1", 1, d, " Aspirin  10 mg ", "Withdrawal", 3, 1), ("T2", 1, d, "ASPIRIN 10 MG", "withdrawal ", 0, 2),
            ("T3", 1, d, "aspirin 10 mg", "Refill", 6, 3), ("T4", 1, d, "aspirin 10 mg", "Withdrawal", 5, 4),
            ("T5", 1, d, "aspirin 10 mg", "REFILL", 6, 5), ("T5", 1, d, "aspirin 10 mg", "REFILL", 6, 5)]
    form = spark.createDataFrame([("Aspirin 10 mg", "pain", "No")], FORMULARY)
    t = jobs.normalize_log(_log(spark, rows), form)
    c = jobs.count_stockouts(t).collect()
    assert [(r.medication, r.n_transactions, r.refills, r.zero_balances) for r in c] == [("Aspirin 10 mg", 5, 2, 1)]
    p = {r.transaction_id: r.previous_amt_remaining for r in jobs.with_previous_balance(t).collect()}
    assert p == {"T1": None, "T2": 3, "T3": 0, "T4": 6, "T5": 5}


def test_previous_across_days_in_a_hot_drawer(spark):
    import random
    rng = random.Random(5)
    rows = []
    for i in range(600):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
        med = "hot" if i % 3 else f"m{i % 7}"
        rows.append((f"T{i}", 1, day, med, "Withdrawal", rng.randint(0, 50), i))
    form = spark.createDataFrame([], FORMULARY)
    t = jobs.normalize_log(_log(spark, rows), form)
    got = {r.transaction_id: r.previous_amt_remaining for r in jobs.with_previous_balance(t).collect()}
    expect = {}
    for med in {r[3] for r in rows}:
        prev = None
        for r in sorted((r for r in rows if r[3] == med), key=lambda r: (r[2], r[6])):
            expect[r[0]] = prev
            prev = r[5]
    assert got == expect


def test_withdrawal_quantiles_within_rank_bound(spark, sf01):
    got = {r.medication: r for r in jobs.approx_withdrawal_quantiles(spark, sf01).collect()}
    t = jobs.transactions(spark, sf01).where(jobs.in_period(F.col("day")) & F.col("medication").isNotNull()
                                             & (F.col("kind") == "withdrawal"))
    daily = t.groupBy("medication", "machine", "day").agg(F.count("*").alias("n")).collect()
    values = {}
    for r in daily:
        values.setdefault(r.medication, []).append(r.n)
    assert set(values) == set(got)
    for med, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[med].n_days == n
        for q, est in ((0.5, got[med].p50), (0.9, got[med].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def _drawer(spark, rows, form=(("Gauze", "", "No"),)):
    log = [(f"T{k}", 1, dt.date(*day), "gauze", kind, balance, k) for k, (day, kind, balance) in enumerate(rows)]
    return jobs.normalize_log(_log(spark, log), spark.createDataFrame(list(form), FORMULARY))


def test_empty_periods_by_hand(spark):
    t = _drawer(spark, [((2020, 5, 1), "Withdrawal", 1), ((2020, 5, 2), "Withdrawal", 0), ((2020, 5, 3), "Withdrawal", 0),
                        ((2020, 5, 4), "Refill", None), ((2020, 5, 6), "Refill", 5), ((2020, 5, 6), "Withdrawal", 0),
                        ((2020, 5, 6), "Withdrawal", 3), ((2020, 12, 30), "Withdrawal", 0), ((2021, 1, 4), "Refill", 9),
                        ((2021, 1, 5), "Withdrawal", 0)])
    rows = sorted(tuple(r)[3:] for r in jobs.drawer_empty_periods(t).collect())
    assert rows == [(dt.date(2020, 5, 2), dt.date(2020, 5, 6), 4), (dt.date(2020, 5, 6), dt.date(2020, 5, 6), 0),
                    (dt.date(2020, 12, 30), dt.date(2021, 1, 4), 5), (dt.date(2021, 1, 5), None, None)]


def test_a_drawer_first_seen_empty_counts(spark):
    t = _drawer(spark, [((2020, 2, 1), "Withdrawal", 0), ((2020, 2, 3), "Refill", 2)])
    assert [r.days_empty for r in jobs.drawer_empty_periods(t).collect()] == [2]


@pytest.mark.parametrize("second, peak", [(7, 13), (8, 7)])
def test_peak_demand_covers_seven_days(spark, second, peak):
    rows = [((2019, 12, 30), "Refill", 10), ((2019, 12, 31), "Withdrawal", 9)]
    rows += [((2020, 3, 1), "Withdrawal", 1)] * 6 + [((2020, 3, second), "withdrawal", 1)] * 7
    row = jobs.peak_demand(_drawer(spark, rows)).first()
    assert tuple(row) == (1, "Gauze", 10, peak, peak - 10, False)


def test_peak_demand_without_refill_or_formulary(spark):
    row = jobs.peak_demand(_drawer(spark, [((2020, 3, 1), "Count", 4)], [("Other", "", "Yes")])).first()
    assert tuple(row) == (1, "gauze", None, 0, None, None)


def test_seasonal_rates_average_one(spark):
    t = _drawer(spark, [((2020, 2, 3), "Refill", 5), ((2020, 2, 10), "Refill", 5), ((2020, 7, 5), "Refill", 5)])
    rows = {(r.cycle, r.position): r for r in jobs.seasonal_rates(t).collect()}
    assert len(rows) == 19 and rows["weekday", 1].stockouts == 2 and rows["weekday", 7].stockouts == 1
    assert rows["month", 2].relative_rate == pytest.approx((2 / 29) / (3 / 366)) and rows["month", 1].stockouts == 0
    for cycle in ("month", "weekday"):
        assert sum(r.relative_rate * r.n_days for r in rows.values() if r.cycle == cycle) == pytest.approx(366)
