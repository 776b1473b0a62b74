"""Operator edge cases: reconciliation verdicts, set comparison, fiscal periods, crosswalk counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pharmaflow.functions.dates import fiscal_quarter, fiscal_year, fiscal_year_quarters
from pharmaflow.functions.measures import clip, portable_hash
from pharmaflow.functions.prescriptions import format_identifier, normalize_claims_id
from pharmaflow.operators.reconcile import check_columns, check_keys, compare_sets, reconcile_tables, tables_equal


def test_four_reconcile_verdicts(spark):
    cols = "cohort string, person_id long, phone_no string"
    a = spark.createDataFrame([("A", 1, "x"), ("B", 1, "x"), ("B", 2, None), ("C", 1, "x"), ("D", 1, None),
                               ("D", None, "dropped")], cols)
    b = spark.createDataFrame([("A", 1, "x"), ("B", 1, "x"), ("C", 1, "y"), ("D", 1, None)], cols)
    got = {r.cohort: r for r in reconcile_tables(spark, a, b, "cohort", ["A", "B", "C", "D", "E"], "person_id").collect()}
    assert got["A"].verdict == "match" and got["D"].verdict == "match" and got["E"].verdict == "match"
    assert (got["B"].verdict, got["B"].only_a, got["B"].only_b) == ("row_count", 1, 0)
    assert (got["C"].verdict, got["C"].only_a, got["C"].only_b) == ("values", 1, 1)
    wider = b.withColumn("extra", F.lit(1))
    got = {r.cohort: r.verdict for r in reconcile_tables(spark, a, wider, "cohort", ["C"], "person_id").collect()}
    assert got["C"] == "column_count"


def test_set_verdicts(spark):
    def s(*xs):
        return spark.createDataFrame([(x,) for x in xs], "v string")
    verdict = lambda a, b: compare_sets(a, b, "v").first().verdict
    assert verdict(s("a", "b"), s("b", "a", "a")) == "equal"
    assert verdict(s("a", "b"), s("a")) == "larger"
    assert verdict(s("a"), s("a", "b")) == "smaller"
    assert verdict(s("a", "c"), s("a", "b")) == "different"


def test_tables_equal_and_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(1, "x")], "k long, v string")
    assert not tables_equal(a, b) and tables_equal(a, a.orderBy("k"))
    assert check_columns([a, b]) and not check_columns([a, b.select("v", "k")])
    keys = {r.column_name: r for r in check_keys(a.unionByName(spark.createDataFrame([(2, None)], "k long, v string")), "k").collect()}
    assert (keys["v"].n_null, keys["k"].n_keys, keys["k"].n_repeated_keys, keys["k"].n_rows) == (1, 2, 1, 3)


def test_fiscal_periods(spark):
    df = spark.createDataFrame([(dt.date(2018, 9, 30),), (dt.date(2018, 10, 1),), (dt.date(2019, 1, 1),)], "d date")
    got = [(r.y, r.q) for r in df.select(fiscal_year(F.col("d")).alias("y"), fiscal_quarter(F.col("d")).alias("q")).collect()]
    assert got == [(2018, 4), (2019, 1), (2019, 2)]
    assert fiscal_year_quarters(2020) == ["2019Q4", "2020Q1", "2020Q2", "2020Q3"]


def test_ids_and_hash(spark):
    df = spark.createDataFrame([("646-97-9801",), (" 646979801 ",), ("64-697",), (None,)], "p string")
    assert [r[0] for r in df.select(normalize_claims_id(F.col("p"))).collect()] == [646979801, 646979801, None, None]
    ids = spark.createDataFrame([(646979801,), (1234,)], "p long")
    assert [r[0] for r in ids.select(format_identifier(F.col("p"))).collect()] == ["646-97-9801", "000-00-1234"]
    assert spark.range(1).select(portable_hash(F.lit(1), "age")).first()[0] == 1647181141
    v = spark.createDataFrame([(-1.0,), (5.0,), (None,)], "x double")
    assert [r[0] for r in v.select(clip(F.col("x"), 0.0, 4.0)).collect()] == [0.0, 4.0, None]
