"""Dispensing-machine stock-outs: counts, early refills, refill cycles, ledger checks, restocking.

Each machine logs withdrawals (one unit each) and refills (back to the drawer's par level) per
medication, with the balance after each transaction. Transactions are normalized once: re-sent
copies collapse (equal transaction ids are copies), medication names are trimmed, blank runs
collapsed and matched to the formulary ignoring case, and types are compared ignoring case and
blanks. A drawer is a (machine, medication); its order is (day, seq).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.operators.prefix import previous_in_group, running_sum
from pharmaflow.session import output_dir
from pharmaflow.sources.tables import read_table

PERIOD_START = dt.date(2020, 1, 1)
PERIOD_END = dt.date(2020, 12, 31)
DRAWER = ["machine", "medication"]
TOP_K = 5


def normalize_name(name: F.Column) -> F.Column:
    """Trim and collapse runs of blanks to one space; NULL stays NULL."""
    return F.regexp_replace(F.trim(name), " +", " ")


def txn_kind(txn_type: F.Column) -> F.Column:
    """'withdrawal', 'refill' or the trimmed lower-case text of anything else."""
    return F.lower(F.trim(txn_type))


def normalize_log(log: DataFrame, formulary: DataFrame) -> DataFrame:
    """Collapse re-sent transactions and normalize medication names and types.

    Names are matched to the formulary on their lower-case form; the formulary is a small
    dimension table, so Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles it otherwise.
    """
    names = formulary.select(F.lower(F.col("med_name")).alias("_key"), F.col("med_name").alias("_formulary_name"),
                             "emergency_status")
    rows = log.dropDuplicates(["transaction_id"]).withColumn("_norm", normalize_name(F.col("medication")))
    joined = rows.join(names, F.lower(rows["_norm"]) == names["_key"], "left")
    return joined.select(
        "transaction_id", "machine", "day", F.coalesce(F.col("_formulary_name"), F.col("_norm")).alias("medication"),
        "txn_type", txn_kind(F.col("txn_type")).alias("kind"), "amt_remaining", "seq",
        F.col("_formulary_name").isNotNull().alias("in_formulary"), "emergency_status")


def in_period(day: F.Column) -> F.Column:
    return (day >= F.lit(PERIOD_START)) & (day <= F.lit(PERIOD_END))


def transactions(spark: SparkSession, base_dir: str, period_only: bool = False) -> DataFrame:
    """Normalized transactions; with ``period_only`` the 2020 filter is applied at the scan.

    Copies share every column, so filtering by day before collapsing them is the same as after,
    and the filter reaches the Parquet reader.
    """
    log = read_table(spark, base_dir, "dispense_log")
    if period_only:
        log = log.where(in_period(F.col("day")))
    return normalize_log(log, read_table(spark, base_dir, "formulary"))


def with_previous_balance(t: DataFrame) -> DataFrame:
    """Each transaction with the balance of the drawer's previous transaction (by day, then seq)."""
    return previous_in_group(t, DRAWER, "day", ["seq"], ["amt_remaining"], prefix="previous_")


def stockout_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine and medication in 2020: transactions, refills and withdrawals that empty the drawer."""
    t = transactions(spark, base_dir, period_only=True)
    return count_stockouts(t)


def count_stockouts(t: DataFrame) -> DataFrame:
    return t.groupBy(*DRAWER).agg(
        F.count("*").cast("bigint").alias("n_transactions"),
        F.count_if(F.col("kind") == "refill").cast("bigint").alias("refills"),
        F.count_if((F.col("kind") == "withdrawal") & (F.col("amt_remaining") == 0)).cast("bigint").alias("zero_balances"))


def early_refills(spark: SparkSession, base_dir: str) -> DataFrame:
    """2020 refills made while the drawer still held stock, with the balance they replaced."""
    t = with_previous_balance(transactions(spark, base_dir))
    return (t.where((F.col("kind") == "refill") & in_period(F.col("day")) & (F.col("previous_amt_remaining") > 0))
            .select("transaction_id", "machine", "medication", "day",
                    F.col("previous_amt_remaining").alias("previous_balance"), "amt_remaining"))


def previous_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with the drawer's prior balance and the amount it moved."""
    t = with_previous_balance(transactions(spark, base_dir))
    return t.select("transaction_id", "machine", "medication", "day", "seq", "txn_type", "amt_remaining",
                    F.col("previous_amt_remaining").alias("previous_balance"),
                    (F.col("amt_remaining") - F.col("previous_amt_remaining")).alias("moved"))


def refills_per_medication(t: DataFrame) -> DataFrame:
    return t.where(F.col("kind") == "refill").groupBy("medication").agg(F.count("*").alias("refills"))


def stockout_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many formulary medications had each 2020 refill count, zero included."""
    t = transactions(spark, base_dir, period_only=True)
    meds = read_table(spark, base_dir, "formulary").select(F.col("med_name").alias("medication"))
    per = meds.join(refills_per_medication(t), "medication", "left").select(
        F.coalesce(F.col("refills"), F.lit(0)).cast("bigint").alias("stockouts"))
    return per.groupBy("stockouts").agg(F.count("*").cast("bigint").alias("n_medications"))


def restock_candidates(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Per machine: the k most stocked-out drugs to expand and the k least dispensed to remove.

    Removal candidates are formulary drugs with a 2020 transaction at the machine whose
    emergency status is not 'Yes'. Ties break by name in code-point order. Rankings run over
    one row per (machine, medication).
    """
    t = transactions(spark, base_dir, period_only=True)
    per = t.groupBy(*DRAWER).agg(
        F.count_if(F.col("kind") == "refill").alias("refills"),
        F.count_if(F.col("kind") == "withdrawal").alias("withdrawals"),
        F.max("in_formulary").alias("in_formulary"), F.max("emergency_status").alias("emergency_status"))
    expand = per.where((F.col("refills") > 0) & F.col("medication").isNotNull()).select(
        "machine", F.lit("expand").alias("action"), "medication", F.col("refills").alias("n"),
        F.row_number().over(Window.partitionBy("machine").orderBy(F.desc("refills"), "medication")).alias("rank"))
    remove = per.where(F.col("in_formulary") & F.coalesce(F.col("emergency_status") != "Yes", F.lit(True))).select(
        "machine", F.lit("remove").alias("action"), "medication", F.col("withdrawals").alias("n"),
        F.row_number().over(Window.partitionBy("machine").orderBy(F.asc("withdrawals"), "medication")).alias("rank"))
    return (expand.unionByName(remove).where(F.col("rank") <= k)
            .select("machine", "action", F.col("rank").cast("int"), "medication", F.col("n").cast("bigint")))


def department_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """2020 refills per department through the crosswalk, each machine counted once per department.

    Refills are aggregated per machine before the crosswalk join, so a machine listed twice or
    serving two departments never multiplies transaction rows.
    """
    t = transactions(spark, base_dir, period_only=True).where(F.col("kind") == "refill")
    per_machine = t.groupBy("machine").agg(F.count("*").alias("refills"))
    cross = (read_table(spark, base_dir, "machine_departments").where(F.col("department").isNotNull())
             .select(F.col("machine_id").alias("machine"), "department").distinct())
    return (cross.join(per_machine, "machine", "left").groupBy("department")
            .agg(F.count_distinct("machine").cast("bigint").alias("n_machines"),
                 F.coalesce(F.sum("refills"), F.lit(0)).cast("bigint").alias("refills")))


def type_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled transaction types by machine and medication for 2020."""
    t = transactions(spark, base_dir, period_only=True)
    return t.groupBy(*DRAWER).agg(
        F.count_if(F.col("kind") == "withdrawal").cast("bigint").alias("withdrawals"),
        F.count_if(F.col("kind") == "refill").cast("bigint").alias("refills"),
        F.count_if(~F.col("kind").isin("withdrawal", "refill")).cast("bigint").alias("other"))


def drawer_empty_periods(t: DataFrame) -> DataFrame:
    """Periods in which a drawer holds nothing, from normalized transactions.

    A period starts with the transaction that leaves a zero balance where there was another one, or
    none on record, and ends with the drawer's next positive balance. Only the transactions at
    which a drawer turns empty or filled matter: in their order, each turn to empty is followed by
    the one that ends it, in whatever later year that is.
    """
    known = (t.where(F.col("medication").isNotNull() & (F.col("amt_remaining") >= 0))
             .select("transaction_id", *DRAWER, "day", "seq", (F.col("amt_remaining") == 0).alias("empty")))
    before = previous_in_group(known, DRAWER, "day", ["seq"], ["empty"])
    turns = before.where(~F.col("empty").eqNullSafe(F.col("prev_empty")) & (F.col("empty") | F.col("prev_empty")))
    after = previous_in_group(turns.withColumn("end_day", F.col("day")), DRAWER, "day", ["seq"], ["end_day"],
                              prefix="next_", backwards=True)
    return after.where("empty").select(
        "transaction_id", *DRAWER, F.col("day").alias("start_day"), F.col("next_end_day").alias("end_day"),
        F.datediff("next_end_day", "day").alias("days_empty"))


def empty_drawer_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period that starts in 2020 in which a drawer stood empty, and the days until it was filled again."""
    return drawer_empty_periods(transactions(spark, base_dir)).where(in_period(F.col("start_day")))


def peak_demand(t: DataFrame, n_days: int = 7) -> DataFrame:
    """Each drawer's par level beside the most withdrawals on any ``n_days`` consecutive days of the period.

    The log is reduced to one row per drawer and day first, so the window over calendar days sees a
    year of rows at most. Refills outside the period still tell the par level.
    """
    inside = in_period(F.col("day"))
    days = t.where(F.col("medication").isNotNull()).groupBy(*DRAWER, "day").agg(
        F.count_if(inside & (F.col("kind") == "withdrawal")).alias("withdrawals"),
        F.max(F.when(F.col("kind") == "refill", F.col("amt_remaining"))).alias("par"),
        F.max("emergency_status").alias("emergency_status"))
    span = (Window.partitionBy(*DRAWER).orderBy(F.unix_date("day"))
            .rangeBetween(1 - n_days, Window.currentRow))
    demand = days.withColumn("demand", F.sum("withdrawals").over(span)).groupBy(*DRAWER).agg(
        F.max("par").alias("current_par"), F.max("demand").cast("bigint").alias("peak_demand"),
        F.max("emergency_status").alias("emergency_status"), F.max(inside).alias("used"))
    return demand.where("used").select(
        *DRAWER, "current_par", "peak_demand", (F.col("peak_demand") - F.col("current_par")).alias("change"),
        F.when(F.col("emergency_status") == "Yes", True).when(F.col("emergency_status") == "No", False).alias("emergency"))


def par_level_sizing(spark: SparkSession, base_dir: str, restock_days: int = 7) -> DataFrame:
    """Drawers that can't last ``restock_days`` days at their peak (positive change), and those with space to spare."""
    return peak_demand(transactions(spark, base_dir), restock_days)


def seasonal_rates(t: DataFrame) -> DataFrame:
    """Stock-outs of each medication per calendar month and weekday, relative to its yearly average.

    A stock-out is a refill. The calendar is generated, so days without transactions count, and every
    medication with a stock-out has all 19 rows. Counts are kept per month and weekday in one
    grouping and then read out for both cycles.
    """
    days = [PERIOD_START + dt.timedelta(days=k) for k in range((PERIOD_END - PERIOD_START).days + 1)]
    month, weekday = F.month("day"), F.weekday("day") + 1
    cycles = [("month", month, k, sum(d.month == k for d in days)) for k in range(1, 13)]
    cycles += [("weekday", weekday, k, sum(d.isoweekday() == k for d in days)) for k in range(1, 8)]
    refills = t.where((F.col("kind") == "refill") & F.col("medication").isNotNull() & in_period(F.col("day")))
    counts = refills.groupBy("medication").agg(F.count("*").alias("total"), F.array(*[
        F.struct(F.lit(cycle).alias("cycle"), F.lit(k).alias("position"), F.count_if(part == k).alias("stockouts"),
                 F.lit(n).alias("n_days")) for cycle, part, k, n in cycles]).alias("rows"))
    return counts.select("medication", "total", F.explode("rows").alias("r")).select(
        "medication", "r.cycle", "r.position", "r.stockouts", "r.n_days",
        ((F.col("r.stockouts") / F.col("r.n_days")) / (F.col("total") / len(days))).alias("relative_rate"))


def stockout_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """In which months and on which weekdays of 2020 each medication ran out more often than on average."""
    return seasonal_rates(transactions(spark, base_dir, period_only=True))


def refill_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each drawer's history cut into refill cycles: a refill closes its cycle.

    The cycle number is 1 plus the refills before a row, a running count per drawer computed
    with the two-level scan bucketed by day, so a very busy drawer is not sorted in one task.
    """
    t = transactions(spark, base_dir).where(F.col("medication").isNotNull()).withColumn(
        "_refill", (F.col("kind") == "refill").cast("int"))
    c = running_sum(t, "day", ["_refill"], partition_by=DRAWER, tiebreak=["seq"], inclusive=False,
                    suffix="_before", bucket_col="day")
    return (c.groupBy(*DRAWER, (F.col("_refill_before") + 1).cast("int").alias("cycle_no"))
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count_if(F.col("kind") == "withdrawal").cast("bigint").alias("n_withdrawals"),
                 (F.max("_refill") == 1).alias("ended_by_refill")))


def ledger_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "dispense_log")
    dup = raw.groupBy("transaction_id").agg(F.count("*").alias("n")).where(F.col("n") > 1).select(
        "transaction_id", F.lit(True).alias("_dup"))
    t = with_previous_balance(transactions(spark, base_dir)).join(dup, "transaction_id", "left")
    prev, amt, kind = F.col("previous_amt_remaining"), F.col("amt_remaining"), F.col("kind")
    both = prev.isNotNull() & amt.isNotNull()
    reasons = F.array(
        F.when(~kind.isin("withdrawal", "refill"), F.lit("unknown_type")),
        F.when(amt.isNull(), F.lit("null_balance")),
        F.when(~F.col("in_formulary"), F.lit("unknown_medication")),
        F.when(both & (((kind == "withdrawal") & (amt != prev - 1)) | ((kind == "refill") & (amt <= prev))),
               F.lit("balance_jump")),
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate")))
    return (t.select("transaction_id", "machine", "seq", F.explode(F.array_compact(reasons)).alias("reason")))


def ledger_anomalies(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Transactions that break the ledger rules, one row per reason, also written to a quarantine output."""
    path = quarantine_path or output_dir(spark, "ledger_quarantine")
    (ledger_violations(spark, base_dir).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("reason").parquet(path))
    return spark.read.schema("transaction_id string, machine int, seq bigint, reason string").parquet(path)


def refill_interval_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between consecutive refills of each drawer, for reviewing par levels.

    Refills are ordered by (day, seq) over the whole log; an interval belongs to the period of
    its later refill. One row per machine and medication with a 2020 refill: n_refills, and over
    the intervals ending in 2020, n_intervals, mean_days, min_days and max_days.
    """
    refills = (transactions(spark, base_dir).where((F.col("kind") == "refill") & F.col("medication").isNotNull())
               .select(*DRAWER, "day", "seq"))
    prev = previous_in_group(refills.withColumn("refill_day", F.col("day")), DRAWER, "day", ["seq"],
                             ["refill_day"], prefix="previous_")
    gap = F.datediff(F.col("day"), F.col("previous_refill_day"))
    return (prev.where(in_period(F.col("day"))).groupBy(*DRAWER)
            .agg(F.count("*").cast("bigint").alias("n_refills"), F.count(gap).cast("bigint").alias("n_intervals"),
                 F.avg(gap).alias("mean_days"), F.min(gap).alias("min_days"), F.max(gap).alias("max_days")))


def dispensed_medications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalized medications over all days with their spread over machines and time."""
    t = transactions(spark, base_dir)
    return t.groupBy("medication").agg(
        F.count_distinct("machine").cast("bigint").alias("n_machines"),
        F.count("*").cast("bigint").alias("n_transactions"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.max("in_formulary").alias("in_formulary"))


def approx_withdrawal_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily withdrawals per medication in 2020.

    The daily counts per (machine, day) are exact; the quantiles use ``percentile_approx``,
    whose sketch keeps memory per medication bounded whatever the number of days.
    """
    t = transactions(spark, base_dir, period_only=True).where(F.col("medication").isNotNull()
                                                              & (F.col("kind") == "withdrawal"))
    daily = t.groupBy("medication", "machine", "day").agg(F.count("*").alias("n"))
    q = daily.groupBy("medication").agg(F.count("*").cast("bigint").alias("n_days"),
                                        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("q"))
    return q.select("medication", "n_days", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"))
