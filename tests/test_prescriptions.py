"""Prescription harmonization and linkage against their SQL statements, plus hand-written edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pharmaflow.plans import prescriptions as jobs
from pharmaflow.plans._sql import load_sql, sql_names
from pharmaflow.sources.schemas import CMS_RX, VA_RX
from tests.conftest import assert_matches_sql

PKG = "pharmaflow.plans.prescriptions"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_job_matches_sql(spark, sf01, name, tmp_path):
    fn = getattr(jobs, name)
    df = fn(spark, sf01, str(tmp_path / name)) if name == "dual_enrollment_link" else fn(spark, sf01)
    assert_matches_sql(df, load_sql(PKG, name), sf01, places=6, rel=1e-7)


def _feeds(spark, va_rows, cms_rows):
    va = spark.createDataFrame(va_rows, "patient_id long, visit_date date, age double, height_cm double, "
                               "weight_kg double, medication string, dose double, dose_unit string, duration int, "
                               "duration_unit string")
    cms = spark.createDataFrame(cms_rows, "patient_id string, medication string, dose_unit string, dose double, "
                                "duration int, duration_unit string, visit_date date")
    return jobs.harmonize_va(va).unionByName(jobs.harmonize_cms(cms))


def test_units_spellings_and_linkage(spark):
    import datetime as dt
    d = dt.date(2019, 1, 1)
    va = [(100000001, d, 50.0, 170.0, 80.0, "tramadol HCL", 1200000.0, "mcg", 5, "Week"),
          (100000001, d, 50.0, 170.0, 80.0, "tramadol HCL", 1200000.0, "mcg", 5, "Week"),
          (100000002, d, 50.0, 170.0, 80.0, "bupernorphine", 1.0, "g", 1, "Month"),
          (100000003, d, 50.0, 170.0, 80.0, "aspirin", 100.0, "mg", 2, "Year")]
    cms = [("100-00-0003", "BUPERNORPHINE", "mg", 1.0, 1, "Day"),
           (" 100000004 ", "IBUPROFEN", "mg", 800.0, 3, "Day"),
           ("12-34", "TRAMADOL", "mg", 50.0, 3, "Day")]
    cms = [(a, b, c, e, f, g, d) for a, b, c, e, f, g in cms]
    h = _feeds(spark, va, cms)
    rows = {(r.feed, r.patient_id, r.medication): r for r in h.collect()}
    t = rows[("va", 100000001, "tramadol HCL")]
    assert (t.ingredient, t.opioid, t.dose_mg, t.duration_days, t.mme) == ("tramadol", 1, 1200.0, 35, 120.0)
    b = rows[("va", 100000002, "bupernorphine")]
    assert (b.ingredient, b.dose_mg, b.mme, b.duration_days) == ("buprenorphine", None, None, 30)
    a = rows[("va", 100000003, "aspirin")]
    assert (a.ingredient, a.opioid, a.mme, a.duration_days) == ("aspirin", 0, 0.0, None)
    assert rows[("cms", None, "TRAMADOL")].patient_id is None
    link = {r.patient_id: r for r in jobs.link_patients(h).collect()}
    assert link[100000001].enrollment == "va_only" and link[100000001].at_risk
    assert link[100000003].enrollment == "both" and link[100000003].total_mme == 30.0
    assert link[100000004].enrollment == "cms_only" and link[100000004].va_mme is None
    assert link[100000002].va_mme == 0.0 and link[100000002].total_mme == 0.0
    assert None not in link


def test_approx_patients_within_bound(spark, sf01):
    approx = {(r.feed, r.year, r.quarter): r.approx_patients for r in jobs.approx_patients_by_quarter(spark, sf01).collect()}
    exact = (jobs.rx_harmonized(spark, sf01).where(F.col("patient_id").isNotNull())
             .groupBy("feed", F.year("visit_date").alias("year"), F.quarter("visit_date").alias("quarter"))
             .agg(F.count_distinct("patient_id").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.feed, r.year, r.quarter)] - r.n) <= 0.05 * r.n


def test_overlap_day_boundaries(spark):
    import datetime as dt
    d = dt.date(2019, 3, 1)
    rows = [("va", 1, d, "tramadol", "tramadol", 1, 100.0, 3, 10.0),
            ("cms", 1, d + dt.timedelta(days=2), "TRAMADOL", "tramadol", 1, 100.0, 1, 10.0),
            ("cms", 1, d + dt.timedelta(days=3), "TRAMADOL", "tramadol", 1, 100.0, 5, 10.0),
            ("va", 1, d, "ibuprofen", "ibuprofen", 0, 100.0, 30, 0.0),
            ("va", 2, d, "tramadol", "tramadol", 1, 100.0, None, 10.0)]
    h = spark.createDataFrame(rows, "feed string, patient_id long, visit_date date, medication string, "
                                    "ingredient string, opioid int, dose_mg double, duration_days int, mme double")
    got = [tuple(r) for r in jobs.overlap_days(h).collect()]
    assert got == [(1, 3, 6, 1)]


def _harmonized(spark, rows):
    return spark.createDataFrame(rows, "feed string, patient_id long, visit_date date, duration_days int, mme double, opioid int")


def test_threshold_days_of_both_feeds(spark):
    import datetime as dt
    d = dt.date(2019, 3, 1)
    rows = [("va", 1, d, 30, 60.0, 1), ("cms", 1, d, 30, 60.0, 1),  # the feeds reach 120 together only
            ("va", 2, d, 2, 119.9999996, 1), ("va", 2, d + dt.timedelta(days=5), 1, 0.1, 1), ("va", 2, d, 9, 500.0, 0),
            ("va", 3, d, 10, 0.0, 1), ("cms", 3, d + dt.timedelta(days=3), 4, 130.0, 1), ("cms", 3, d, 0, 999.0, 1),
            ("va", 4, d, None, 500.0, 1), ("va", 4, d, 5, None, 1), ("cms", None, d, 5, 500.0, 1), ("va", 4, d, -3, 9.0, 1)]
    got = {r[0]: tuple(r)[1:] for r in jobs.days_over_threshold(_harmonized(spark, rows)).collect()}
    assert got == {1: (30, 30, 30, 120.0, d), 2: (3, 2, 0, 120.0, d), 3: (10, 4, 0, 130.0, d + dt.timedelta(days=3))}


def test_threshold_days_equal_a_day_by_day_count(spark):
    import datetime as dt
    import random
    draw = random.Random(2)
    rows = [(draw.choice(["va", "cms"]), draw.randrange(4), dt.date(2019, 1, 1) + dt.timedelta(days=draw.randrange(60)),
             draw.randrange(1, 25), draw.choice([0.1, 7.3, 30.0, 59.95]), 1) for _ in range(120)]
    sums = {}
    for feed, patient, start, days, mme, _ in rows:
        for k in range(days):
            day = sums.setdefault((patient, start + dt.timedelta(days=k)), {"va": 0.0, "cms": 0.0})
            day[feed] += mme
    got = {r.patient_id: r for r in jobs.days_over_threshold(_harmonized(spark, rows)).collect()}
    for patient in range(4):
        days = [v for (p, _), v in sums.items() if p == patient]
        over = [v for v in days if round(v["va"] + v["cms"], 6) >= 120]
        assert (got[patient].covered_days, got[patient].over_days) == (len(days), len(over))
        assert got[patient].combined_only_days == sum(round(max(v.values()), 6) < 120 for v in over)
        assert got[patient].peak_mme == pytest.approx(max(sum(v.values()) for v in days))


def test_distributions_by_population(spark, sf01):
    link = jobs.linked_patients(spark, sf01)
    sizes = {r.enrollment: r["count"] for r in link.groupBy("enrollment").count().collect()}
    rows = jobs.mme_distributions(spark, sf01).collect()
    bars = {p: sum(r.value for r in rows if (r.population, r.kind) == (p, "histogram")) for p in {r.population for r in rows}}
    assert bars == {**sizes, "va_feed": sizes["va_only"] + sizes["both"], "cms_feed": sizes["cms_only"] + sizes["both"]}
    curve = sorted((r.point_no, r.lower, r.value) for r in rows if (r.population, r.kind) == ("both", "density"))
    alone = jobs.gaussian_kde(link.where("enrollment = 'both'"), "total_mme").orderBy("point_no").collect()
    assert [x for point in curve for x in point] == pytest.approx([x for r in alone for x in r])


def test_the_same_opioid_under_different_spellings(spark):
    va = [(1, "tramadol HCL"), (1, "Butorphanol"), (1, " tramadol"), (2, "tramadol"), (3, "ibuprofen")]
    cms = [("000-00-0001", "TRAMADOL"), ("000-00-0002", "BUTORPHANOL"), ("000-00-0003", "IBUPROFEN"), ("x", "TRAMADOL")]
    h = jobs.harmonize_va(spark.createDataFrame([(p, None, None, None, None, m, None, None, 1, "Day") for p, m in va], VA_RX)).unionByName(
        jobs.harmonize_cms(spark.createDataFrame([(p, m, None, None, 1, "Day", None) for p, m in cms], CMS_RX)))
    assert [tuple(r) for r in jobs.shared_opioids(h).collect()] == [(1, "tramadol", 2, 1)]
