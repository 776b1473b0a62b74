"""Diagnosis jobs against their SQL statements, plus the hand-written code-matching cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pharmaflow.operators.prefix import position_in_group
from pharmaflow.plans import diagnoses as jobs
from pharmaflow.plans._sql import load_sql, sql_names
from tests.conftest import assert_matches_sql

PKG = "pharmaflow.plans.diagnoses"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_job_matches_sql(spark, sf01, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), load_sql(PKG, name), sf01)


def test_code_matching_rules(spark):
    rows = spark.createDataFrame(
        [(1, 7, "F43.10", 18), (2, 7, "F43.10", 18), (3, 8, "F43.10", 17), (4, 9, "F43110", 30),
         (5, 10, "f43.10 ", 40), (6, 11, "F4310", 40), (7, 12, None, 40), (8, 13, "F43.11", None)],
        "row_index long, patient_id long, icd_code string, age int")
    exact = jobs.cohort_counts(rows, jobs.code_matches(F.col("icd_code")) & (F.col("age") >= 18)).first()
    assert (exact.n_rows, exact.n_patients) == (3, 2)
    loose = jobs.cohort_counts(rows, F.col("icd_code").rlike(jobs.PTSD_PATTERN) & (F.col("age") >= 18)).first()
    assert (loose.n_rows, loose.n_patients) == (3, 2)


def test_positions_with_a_hot_group(spark):
    # One patient holds a third of the rows; positions must still be exact.
    data = [(i, 0 if i % 3 == 0 else i % 17) for i in range(3000)]
    df = spark.createDataFrame(data, "row_index long, patient_id long")
    got = {r.row_index: (r.position, r.group_rows) for r in position_in_group(df, ["patient_id"], "row_index", buckets=16).collect()}
    expect = {}
    seen = {}
    totals = {}
    for ri, p in data:
        totals[p] = totals.get(p, 0) + 1
    for ri, p in sorted(data):
        seen[p] = seen.get(p, 0) + 1
        expect[ri] = (seen[p], totals[p])
    assert got == expect
