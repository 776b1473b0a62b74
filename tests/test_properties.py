"""Laws the jobs must keep: nesting, totals, rule order, partition independence, scan exactness."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pharmaflow.operators.prefix import previous_in_group, running_sum
from pharmaflow.plans import bmi, prescriptions, stockouts, survey


def test_cohorts_nest(spark, sf01):
    rows = bmi.cohorts_for_snapshot(spark, sf01, bmi.FIRST_SNAPSHOT).collect()
    sets = {c: {(r.person_id, r.phone_no, r.address) for r in rows if r.cohort == c} for c in bmi.COHORT_NAMES}
    assert sets["Criteria_4"] <= sets["Criteria_2"] & sets["Criteria_3"]
    assert sets["Criteria_2"] <= sets["Criteria_1"] and sets["Criteria_3"] <= sets["Criteria_1"]


def test_histograms_add_up(spark, sf01):
    n = bmi.body_measures(bmi.read_table(spark, sf01, "measurements"), bmi.LATEST_SNAPSHOT).where(
        F.col("bmi").isNotNull()).count()
    assert sum(r.n for r in bmi.bmi_histogram(spark, sf01).collect()) == n
    patients = prescriptions.linked_patients(spark, sf01).count()
    assert sum(r.n for r in prescriptions.mme_histogram(spark, sf01).collect()) == patients


def test_strict_rule_never_adds_a_positive(spark, sf01):
    s = survey.ptsd_scoring(spark, sf01)
    assert s.where(F.col("ptsd_pos_strict") > F.col("ptsd_pos")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf01):
    key = lambda t: tuple((x is None, str(x)) for x in t)
    before = sorted(map(tuple, stockouts.stockout_counts(spark, sf01).collect()), key=key)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, stockouts.stockout_counts(spark, sf01).collect()), key=key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(0, 3)),
                         min_size=1, max_size=40, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=8, deadline=None)
@given(rows_strategy)
def test_scans_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = {(r.g, r.k): (r.v_cum, r.prev_v) for r in
           previous_in_group(running_sum(df, "k", ["v"], buckets=3, partition_by=["g"]), ["g"], "k", [], ["v"])
           .collect()}
    for g in {r[0] for r in rows}:
        total, prev = 0, None
        for _, k, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            total += v
            assert got[(g, k)] == (total, prev)
            prev = v
