"""BMI screening jobs against their SQL statements, plus hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pharmaflow.functions.measures import bmi
from pharmaflow.plans import bmi as jobs

SQL_JOBS = ["bmi_values", "bmi_risk_cohorts", "bmi_cohort_refresh", "bmi_cohort_check", "contact_gaps",
            "measurement_checks", "snapshot_changes", "bmi_histogram", "bmi_age_band_stats", "bmi_cohort_extract_files"]


def test_bmi_rounding_edges(spark):
    rows = [(200.0, 119.984), (200.0, 119.96), (200.0, 120.5), (0.0, 80.0), (None, 80.0), (180.0, None)]
    df = spark.createDataFrame(rows, "h double, w double")
    got = [r[0] for r in df.select(bmi(F.col("w"), F.col("h"))).collect()]
    assert got == [30.0, 29.99, 30.12, None, None, None]


def test_cohorts_nest_and_inclusive_cutoffs(spark):
    people = spark.createDataFrame([(1, 60, 35.0), (2, 59, 30.0), (3, None, 40.0), (4, 70, 29.99), (5, 80, None)],
                                   "person_id long, age int, bmi double")
    contacts = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", None), (2, None, None), (3, "c", "z")],
                                     "person_id long, phone_no string, address string")
    got = sorted(tuple(r) for r in jobs.risk_cohorts(people, contacts).collect())
    assert ("Criteria_4", 1, "a", "x") in got and ("Criteria_4", 1, "b", None) in got
    assert [r for r in got if r[1] == 2] == [("Criteria_1", 2, None, None)]
    assert {r[0] for r in got if r[1] == 3} == {"Criteria_1", "Criteria_2"}
    assert len([r for r in got if r[1] == 1]) == 8
    assert not [r for r in got if r[1] in (4, 5)]


def test_refresh_rerun_is_identical(spark, sf001, tmp_path):
    out = str(tmp_path / "cohorts")
    first = sorted(map(tuple, jobs.bmi_cohort_refresh(spark, sf001, out).collect()))
    second = sorted(map(tuple, jobs.bmi_cohort_refresh(spark, sf001, out).collect()))
    assert first == second and first
    parts = {p.name for p in (tmp_path / "cohorts").iterdir() if p.name.startswith("cohort=")}
    assert parts <= {f"cohort=Criteria_{i}" for i in range(1, 5)}


def test_sample_is_seeded_and_partition_independent(spark, sf01):
    a = jobs.sample_contacts(spark, sf01, n=50, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    pop = spark.read.parquet(f"{sf01}/contact_info.parquet").where(F.col("snapshot") == dt.date(2021, 6, 1))
    from pharmaflow.operators.sampling import sample_exact
    rows_b = sorted(map(tuple, sample_exact(pop.distinct().repartition(7), 50, 7).collect()))
    assert rows_a == rows_b and len(rows_a) == 50
    assert len(set(rows_a)) == 50
    assert sorted(map(tuple, sample_exact(pop.distinct(), 10 ** 9, 1).collect())) == sorted(map(tuple, pop.distinct().collect()))


def test_cohorts_as_delimited_files(spark, sf001, tmp_path):
    cohorts = jobs.cohorts_for_snapshot(spark, sf001, jobs.FIRST_SNAPSHOT)
    back = jobs.write_cohort_files(cohorts, str(tmp_path / "csv"))
    back = back.withColumn("cohort", F.replace("file_name", F.lit(".csv"), F.lit(""))).select(*cohorts.columns)
    assert cohorts.exceptAll(back).isEmpty() and back.exceptAll(cohorts).isEmpty()


def _visible(folder):
    return sorted(p.name for p in folder.iterdir() if not p.name.startswith("."))


def test_cohort_files_hold_any_text_in_order(spark, tmp_path):
    # Made-up contact texts.
    texts = [None, "", " ", " a  b ", 'say "hi", then', "\\", "a\rb", "a\nb", "\r\n", "É", '""', "\t", "NULL"]
    rows = [("Criteria_2", 900 - k, v, v) for k, v in enumerate(texts)] + [("Criteria_1", 5, "x", None)] * 2
    lists = spark.createDataFrame(rows, "cohort string, person_id long, phone_no string, address string").repartition(4)
    back = jobs.write_cohort_files(lists, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((f"{c}.csv", *r) for c, *r in rows), key=str)
    assert _visible(tmp_path / "out") == [f"Criteria_{k}.csv" for k in range(1, 5)]
    assert (tmp_path / "out" / "Criteria_1.csv").read_text() == 'person_id,phone_no,address\n5,"x",\n5,"x",\n'
    assert (tmp_path / "out" / "Criteria_4.csv").read_text() == "person_id,phone_no,address\n"
    assert [r.person_id for r in back if r.file_name == "Criteria_2.csv"] == sorted(900 - k for k in range(len(texts)))

    again = jobs.write_cohort_files(lists.where("cohort = 'Criteria_1'"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in again] == [("Criteria_1.csv", 5, "x", None)] * 2
    assert _visible(tmp_path / "out") == [f"Criteria_{k}.csv" for k in range(1, 5)]


def test_a_failed_run_leaves_the_earlier_files(spark, tmp_path):
    lists = spark.createDataFrame([("Criteria_1", 5, "x", "y")], "cohort string, person_id long, phone_no string, address string")
    jobs.write_cohort_files(lists, str(tmp_path / "out"))
    broken = lists.withColumn("address", F.when(F.col("cohort") == "Criteria_1", F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        jobs.write_cohort_files(broken, str(tmp_path / "out"))
    assert (tmp_path / "out" / "Criteria_1.csv").read_text() == 'person_id,phone_no,address\n5,"x","y"\n'
