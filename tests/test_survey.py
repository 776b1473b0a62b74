"""Questionnaire scoring and profiles against their SQL statements, plus hand-written cases."""

from __future__ import annotations

import math

import pytest

from pharmaflow.operators.evaluation import concordance_auc, roc_points
from pharmaflow.operators.distributions import equal_width_histogram, gaussian_kde
from pharmaflow.plans import survey as jobs
from pharmaflow.plans._sql import load_sql, sql_names
from pharmaflow.sources.schemas import SURVEY_RESPONSES
from tests.conftest import assert_matches_sql

PKG = "pharmaflow.plans.survey"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_job_matches_sql(spark, sf01, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf01), load_sql(PKG, name), sf01, places=6, rel=1e-7)


def _respondent(uid, items, phq):
    return (uid, *items, phq, 40.0, 12.0, 0.0, 10.0, "<125% FPL", 20.0, "sertraline")


def test_scoring_rules(spark):
    a = [0] * 20
    for i in (1, 6, 8, 15):
        a[i - 1] = 2
    b = [None] * 20
    rows = [_respondent("U1", a, 0.0), _respondent("U2", a, 1.0), _respondent("U3", b, None)]
    got = {r.uid: r for r in jobs.score(spark.createDataFrame(rows, SURVEY_RESPONSES)).collect()}
    assert (got["U1"].ptsd_pos, got["U1"].ptsd_pos_strict, got["U1"].srb) == (1, 0, 0)
    assert got["U2"].srb == 1 and got["U2"].stratum == "PTSD+/SRB+"
    assert (got["U3"].ptsd_pos, got["U3"].srb, got["U3"].cluster_b) == (0, 0, 0)


def test_auc_and_roc_small(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert concordance_auc(df, "s", "y").first().auc == pytest.approx(0.875)
    pts = sorted((r.fpr, r.tpr) for r in roc_points(df, "s", "y").collect())
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(0.875)
    one = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    assert concordance_auc(one, "s", "y").first().auc is None
    assert roc_points(one, "s", "y").count() == 0


def test_auc_matches_all_pairs(spark):
    import random
    rng = random.Random(3)
    data = [(float(rng.randint(0, 30)), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(data, "s double, y int")
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    w = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert concordance_auc(df, "s", "y").first().auc == pytest.approx(w / (len(pos) * len(neg)))


def test_histogram_and_density_edges(spark):
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    h = equal_width_histogram(const, "x").collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in h] == [(1, 5.0, 5.0, 2)]
    assert gaussian_kde(const, "x").count() == 0
    edge = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "x double")
    h = {r.bin: r.n for r in equal_width_histogram(edge, "x").collect()}
    assert len(h) == 10 and h[1] == 1 and h[2] == 1 and h[10] == 1 and sum(h.values()) == 3
    assert equal_width_histogram(spark.createDataFrame([], "x double"), "x").count() == 0


def test_density_prebinning_is_close(spark):
    import random
    rng = random.Random(11)
    df = spark.createDataFrame([(rng.gauss(50, 10),) for _ in range(2000)], "x double")
    exact = {r.point_no: r.density for r in gaussian_kde(df, "x").collect()}
    binned = {r.point_no: r.density for r in gaussian_kde(df, "x", bin_width=0.05).collect()}
    assert exact.keys() == binned.keys() and len(exact) == 200
    peak = max(exact.values())
    assert all(abs(exact[k] - binned[k]) <= 1e-3 * peak for k in exact)
    assert sum(exact.values()) * (max(r.x for r in gaussian_kde(df, "x").collect()) - min(r.x for r in gaussian_kde(df, "x").collect())) / 199 == pytest.approx(1.0, abs=0.05)


def test_baseline_table_by_hand(spark):
    # Made-up respondents: one stratum without any age, one category level that only the other stratum has.
    rows = [("PTSD+/SRB-", float(k), 12.0, 1.0, 5.0, "400%+ FPL", None, "sertraline") for k in (20, 21, 22, 23, 90)]
    rows += [("PTSD-/SRB-", None, 12.5, None, 5.0, None, 3.0, "paroxetine"), ("PTSD-/SRB-", None, None, 0.5, None, None, 4.0, None)]
    scored = spark.createDataFrame(rows, "stratum string, age double, months_since_dx double, alc_abuse double, "
                                         "beck_anxiety double, income_cat string, social_support double, ptsd_rx string")
    found = {(r.stratum[:5], r.variable, r.level): r for r in jobs.describe_strata(scored).collect()}
    assert len(found) == 2 * 4 + 2 * (2 + 1 + 2)
    age = found["PTSD+", "age", None]
    assert tuple(age)[3:6] == (5, 0, None) and tuple(age)[8:] == (21.0, 22.0, 23.0, 20.0, 23.0, 1)
    assert tuple(found["PTSD-", "age", None])[3:] == (0, 2) + (None,) * 8 + (0,)
    assert found["PTSD-", "months_since_dx", None].sd is None and found["PTSD-", "months_since_dx", None].mean == 12.5
    assert found["PTSD-", "alc_abuse", "0.5"].percent == 100.0 and found["PTSD-", "alc_abuse", "1"].n == 0
    assert tuple(found["PTSD-", "income_cat", "400%+ FPL"])[3:6] == (0, 2, None)
    assert tuple(found["PTSD-", "ptsd_rx", "paroxetine"])[3:6] == (1, 1, 100.0)


def test_density_with_a_given_bandwidth(spark):
    df = spark.createDataFrame([(0.0,), (4.0,)], "x double")
    rows = gaussian_kde(df, "x", points=3, bandwidth_factor=1 / math.sqrt(8)).orderBy("point_no").collect()
    peak = 1 / math.sqrt(2 * math.pi)
    assert [r.density for r in rows] == pytest.approx([peak * (1 + math.exp(-8)) / 2, peak * math.exp(-2), peak * (1 + math.exp(-8)) / 2])
