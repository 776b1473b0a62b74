"""Adverse-event parsing jobs against their SQL statements, plus hand-written archive cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pharmaflow.plans import adverse_events as jobs
from pharmaflow.plans._sql import load_sql, sql_names
from pharmaflow.sources.schemas import AE_ARCHIVE_LINES
from tests.conftest import assert_matches_sql

PKG = "pharmaflow.plans.adverse_events"


@pytest.mark.parametrize("name", sql_names(PKG))
def test_job_matches_sql(spark, sf01, name, tmp_path):
    fn = getattr(jobs, name)
    if name == "ingredient_events":
        df = fn(spark, sf01, out_path=str(tmp_path / "x"), quarantine_path=str(tmp_path / "q"))
    else:
        df = fn(spark, sf01)
    assert_matches_sql(df, load_sql(PKG, name), sf01)


HEADER = "primaryid$caseid$drug_seq$role_cod$drugname$prod_ai"


def _lines(spark, rows):
    return spark.createDataFrame(rows, AE_ARCHIVE_LINES)


def test_parse_match_and_quarantine(spark):
    a = "q_2020q3.zip"
    rows = [(a, "ASCII/DRUG20Q3.txt", 1, HEADER + "\r"),
            (a, "ASCII/DRUG20Q3.txt", 2, "1$10$1$PS$X$Phenytoin\r"),
            (a, "ASCII/DRUG20Q3.txt", 3, "2$20$1$SS$Y$FOSPHENYTOIN"),
            (a, "ASCII/DRUG20Q3.txt", 4, "3$30$2$C$Z$PHENOBARBITAL\\PHENYTOIN SODIUM"),
            (a, "ASCII/DRUG20Q3.txt", 5, "4$40$1$PS$W$"),
            (a, "ASCII/DRUG20Q3.txt", 6, ""),
            (a, "ASCII/DRUG20Q3.txt", 7, "5$50$1$PS"),
            (a, "ASCII/DEMO20Q3.txt", 1, "x$y"),
            (a, "drug20q3.pdf", 1, "%PDF")]
    lines = _lines(spark, rows)
    jobs.check_archives(lines)
    parsed = jobs.parse_rows(lines, jobs.common_header(lines))
    got = parsed.where(jobs.matches_term(F.col("prod_ai"), "phenytoin")).orderBy("line_no").collect()
    assert [r.prod_ai for r in got] == ["Phenytoin", "FOSPHENYTOIN", "PHENOBARBITAL\\PHENYTOIN SODIUM"]
    assert got[0].quarter == "2020Q3" and got[0].primaryid == 1
    assert parsed.where(F.col("line_no") == 5).first().prod_ai is None
    bad = {r.line_no: r.reason for r in jobs.classified_lines(lines).where(F.col("reason").isNotNull()).collect()}
    assert bad == {6: "blank", 7: "malformed"}


def test_archive_without_drug_member_fails(spark):
    lines = _lines(spark, [("a.zip", "ASCII/DEMO20Q3.txt", 1, "x"), ("b.zip", "ASCII/DRUG20Q3.txt", 1, HEADER)])
    with pytest.raises(jobs.ArchiveError):
        jobs.check_archives(lines)


def test_extract_round_trip_keeps_backslashes(spark, sf01, tmp_path):
    df = jobs.ingredient_events(spark, sf01, out_path=str(tmp_path / "x"), quarantine_path=str(tmp_path / "q"))
    direct = jobs.ingredient_rows(spark, sf01)
    assert df.exceptAll(direct).isEmpty() and direct.exceptAll(df).isEmpty()
    assert spark.read.parquet(str(tmp_path / "q")).count() == jobs.malformed_drug_lines(spark, sf01).count()


def test_fiscal_year_requires_all_quarters(spark, sf01):
    with pytest.raises(jobs.ArchiveError):
        jobs.ingredient_events_fiscal_year(spark, sf01, fiscal_year=2022).count()


def test_latest_case_version_kept(spark, tmp_path):
    rows = [("a_2020q1.zip", "ASCII/DRUG20Q1.txt", 1, HEADER),
            ("a_2020q1.zip", "ASCII/DRUG20Q1.txt", 2, "11$1$1$PS$X$PHENYTOIN"),
            ("a_2020q1.zip", "ASCII/DRUG20Q1.txt", 3, "21$2$1$PS$Y$PHENYTOIN"),
            ("b_2020q2.zip", "ASCII/DRUG20Q2.txt", 1, HEADER),
            ("b_2020q2.zip", "ASCII/DRUG20Q2.txt", 2, "12$1$1$PS$X$PHENYTOIN"),
            ("b_2020q2.zip", "ASCII/DRUG20Q2.txt", 3, "22$2$1$PS$Y$ASPIRIN")]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, AE_ARCHIVE_LINES).write.parquet(str(folder / "ae_archive_lines"))
    got = sorted((r.caseid, r.primaryid) for r in jobs.ingredient_latest_cases(spark, str(folder)).collect())
    # Case 1 keeps its follow-up; case 2's latest report has no matching ingredient, so it drops out.
    assert got == [(1, 12)]


def test_members_may_order_their_columns_differently(spark):
    # Made-up lines. The second member has its columns in another order and one line too short.
    lines = spark.createDataFrame(
        [("a.zip", "DRUG20Q1.txt", 1, "primaryid$caseid$prod_ai"), ("a.zip", "DRUG20Q1.txt", 2, "11$1$A\\B\r"),
         ("b.zip", "drug20q2.txt", 1, "prod_ai$x$caseid$primaryid\r"), ("b.zip", "drug20q2.txt", 2, "É$$2$"),
         ("b.zip", "drug20q2.txt", 3, "C$2$2"), ("b.zip", "drug20q2.txt", 4, "\r"), ("b.zip", "DEMO20Q2.txt", 1, "x")],
        AE_ARCHIVE_LINES)
    columns = ["primaryid", "caseid", "prod_ai"]
    named = jobs.named_lines(lines, "drug", columns)
    assert sorted(map(tuple, jobs.named_rows(named, columns).collect()), key=str) == [
        (11, 1, "A\\B", "2020Q1", "a.zip", 2), (None, 2, "É", "2020Q2", "b.zip", 2)]
    assert {r.line_no: r.reason for r in named.where("reason IS NOT NULL").collect()} == {3: "malformed", 4: "blank"}
    with pytest.raises(jobs.ArchiveError):
        jobs.named_lines(lines, "drug", ["primaryid", "pt"])


def test_signals_count_cases_by_their_latest_report(spark):
    drugs = spark.createDataFrame(
        [(10, 1, "PHENYTOIN"), (11, 1, "ASPIRIN"),  # the follow-up no longer names the ingredient
         (20, 2, "aspirin"), (21, 2, None), (21, 2, "Phenytoin Sodium\\X"), (30, 3, "phenytoin"), (40, 4, "ASPIRIN"),
         (50, 5, "phenytoin"), (None, 6, "phenytoin"), (60, None, "phenytoin")], "primaryid long, caseid long, prod_ai string")
    reactions = spark.createDataFrame(
        [(10, 1, "Rash"), (11, 1, " nausea "), (21, 2, "Rash"), (21, 2, "RASH"), (30, 3, "Nausea"), (40, 4, "Fall"),
         (40, 4, "nausea"), (50, 5, None), (99, 9, "Rash")], "primaryid long, caseid long, pt string")
    rows = {r.reaction: tuple(r)[1:] for r in jobs.disproportionality(drugs, reactions).collect()}
    assert rows == {"RASH": (1, 0, 1, 2, None, None), "NAUSEA": (1, 2, 1, 0, 0.5, 0.0), "FALL": (0, 1, 2, 1, 0.0, 0.0)}


def test_extract_keeps_line_breaks(spark, tmp_path):
    values = ["a\rb", "a\nb", "\r\n", 'say "x"', "", None, " , ", "\\"]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    back = jobs.write_extract(df, str(tmp_path / "x")).orderBy("k").collect()
    assert [r.v for r in back] == values
