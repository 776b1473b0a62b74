"""Streaming jobs on small made-up batches: restart, re-sent rows, late rows and rejected archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pharmaflow.plans import stockouts
from pharmaflow.sources.schemas import AE_ARCHIVE_LINES, CMS_RX, DISPENSE_LOG, FORMULARY, VA_RX
from pharmaflow.streaming import archive_ingest, dual_enrollment
from pharmaflow.streaming import stockouts as stock_stream


def test_stockout_stream_restart_and_resend(spark, tmp_path):
    land, state = str(tmp_path / "land"), str(tmp_path / "state")
    form = spark.createDataFrame([("Drug A", "x", "No")], FORMULARY)
    d = dt.date(2020, 5, 1)
    first = [("T1", 1, d, "drug a", "Withdrawal", 0, 1), ("T2", 1, d, "Drug  A", "Refill", 9, 2),
             ("T0", 1, dt.date(2019, 12, 31), "Drug A", "Refill", 9, 0)]
    later = [("T3", 1, d, "DRUG A", "Withdrawal", 8, 3), ("T1", 1, d, "drug a", "Withdrawal", 0, 1),
             ("T9", 2, dt.date(2021, 1, 2), "Drug A", "Refill", 9, 1)]
    spark.createDataFrame(first, DISPENSE_LOG).write.mode("append").parquet(land)
    stock_stream.run_stockout_stream(spark, land, form, state)
    spark.createDataFrame(later, DISPENSE_LOG).write.mode("append").parquet(land)
    changes = stock_stream.run_stockout_stream(spark, land, form, state)
    got = [tuple(r) for r in stock_stream.current_stockouts(spark, changes).collect()]
    assert got == [(1, "Drug A", 3, 1, 1)]
    batch = stockouts.count_stockouts(stockouts.normalize_log(
        spark.createDataFrame(first + later, DISPENSE_LOG).where(stockouts.in_period(F.col("day"))), form))
    assert [tuple(r) for r in batch.collect()] == got


def test_link_stream_counts_repeats_once(spark, tmp_path):
    va_dir, cms_dir, state = str(tmp_path / "va"), str(tmp_path / "cms"), str(tmp_path / "state")
    d = dt.date(2019, 1, 1)
    va = [(100000001, d, 40.0, 170.0, 70.0, "tramadol", 1000.0, "mg", 5, "Day")]
    cms = [("100-00-0001", "TRAMADOL", "mg", 300.0, 5, "Day", d), ("100-00-0002", "IBUPROFEN", "mg", 1.0, 1, "Day", d)]
    spark.createDataFrame(va, VA_RX).write.mode("append").parquet(va_dir)
    spark.createDataFrame(cms[:1], CMS_RX).write.mode("append").parquet(cms_dir)
    dual_enrollment.run_link_stream(spark, va_dir, cms_dir, state)
    spark.createDataFrame(va, VA_RX).write.mode("append").parquet(va_dir)
    spark.createDataFrame(cms, CMS_RX).write.mode("append").parquet(cms_dir)
    changes = dual_enrollment.run_link_stream(spark, va_dir, cms_dir, state)
    got = {r.patient_id: r for r in dual_enrollment.current_links(spark, changes).collect()}
    assert got[100000001].enrollment == "both" and got[100000001].total_mme == 130.0 and got[100000001].at_risk
    assert got[100000002].enrollment == "cms_only" and got[100000002].total_mme == 0.0


def test_archive_stream_loads_once_and_rejects(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    header = "primaryid$caseid$drug_seq$role_cod$drugname$prod_ai"
    good = [("a_2020q1.zip", "ASCII/DRUG20Q1.txt", 1, header), ("a_2020q1.zip", "ASCII/DRUG20Q1.txt", 2, "1$1$1$PS$X$PHENYTOIN"),
            ("a_2020q1.zip", "ASCII/DEMO20Q1.txt", 1, "x")]
    bad = [("b_2020q2.zip", "ASCII/DEMO20Q2.txt", 1, "x")]
    cols = header.split("$")
    spark.createDataFrame(good, AE_ARCHIVE_LINES).coalesce(1).write.mode("append").parquet(land)
    archive_ingest.run_archive_stream(spark, land, out, header=cols)
    spark.createDataFrame(good, AE_ARCHIVE_LINES).coalesce(1).write.mode("append").parquet(land)
    spark.createDataFrame(bad, AE_ARCHIVE_LINES).coalesce(1).write.mode("append").parquet(land)
    archive_ingest.run_archive_stream(spark, land, out, header=cols)
    rows = archive_ingest.current_extract(spark, out).collect()
    assert [(r.primaryid, r.quarter, r.archive) for r in rows] == [(1, "2020Q1", "a_2020q1.zip")]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert [(r.archive, r.problem) for r in rejected] == [("b_2020q2.zip", "drug_member_count")]


def test_archive_in_several_files_loads_whole(spark, sf001, tmp_path):
    from pharmaflow.plans import adverse_events
    from pharmaflow.streaming import archive_ingest

    lines = adverse_events.read_table(spark, sf001, "ae_archive_lines")
    name = sorted(r.archive for r in lines.select("archive").distinct().collect())[0]
    one, landing, out = lines.where(lines.archive == name), str(tmp_path / "in"), str(tmp_path / "out")
    for part in ("line_no <= 50", "line_no > 50", "line_no > 20"):  # the last one repeats lines
        one.where(part).coalesce(1).write.mode("append").parquet(landing)
        archive_ingest.run_archive_stream(spark, landing, out, term="a")
    want = adverse_events.parse_rows(one.where(archive_ingest.is_drug_member(one.member)), archive_ingest.DRUG_FILE_COLUMNS)
    want = want.where(adverse_events.matches_term(want.prod_ai, "a"))
    assert archive_ingest.current_extract(spark, out).count() == want.count() > 0


def test_changes_survive_a_write_that_stops_halfway(spark, tmp_path):
    from pharmaflow.streaming.changelog import read_current, write_changes

    table, want = str(tmp_path / "table"), {}
    for batch_id in range(8):
        rows = {key: batch_id for key in (None, batch_id, batch_id // 2)}
        batch = spark.createDataFrame([*rows.items()], "id int, value int")
        before = dict(want)
        want |= rows
        # The first attempt leaves a part of its rows behind, as a run that was stopped does.
        batch.where("id IS NULL").write.parquet(f"{table}/batch_id={batch_id}")
        seen = dict(read_current(spark, table, ["id"], full_every=3).collect())
        assert seen == before | {None: batch_id}
        write_changes(batch, batch_id, table, ["id"], full_every=3)
        assert dict(read_current(spark, table, ["id"], full_every=3).collect()) == want


def test_loaded_lines_are_kept_as_ranges(spark):
    place = "archive string, member string, line_no bigint"
    numbers = [*range(1, 6), 8, 9, 99_999, 100_000, 100_001]
    ranges = archive_ingest.line_ranges(spark.createDataFrame([("a", "m", n) for n in numbers], place))
    assert sorted((r["first"], r["last"]) for r in ranges.collect()) == [
        (1, 5), (8, 9), (99_999, 99_999), (100_000, 100_001)]
    lines = spark.createDataFrame([("a", "m", n) for n in (5, 6, 7, 8, 100_001, 100_002)] + [("b", "m", 5)], place)
    left = archive_ingest.not_loaded(lines, ranges).collect()
    assert sorted(map(tuple, left)) == [("a", "m", 6), ("a", "m", 7), ("a", "m", 100_002), ("b", "m", 5)]
