"""Body-mass-index risk screening over the body-measure and contact extracts.

Each extract (``snapshot``) is a full replacement of the previous one. People are screened into
four overlapping cohorts (BMI >= 30, BMI >= 35, and each of those with age >= 60), their contact
rows are attached, and the cohort lists are written partitioned by cohort. Companion jobs check
the extracts, compare snapshots, and summarize the BMI distribution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.functions.measures import bmi as bmi_expr
from pharmaflow.operators.distributions import equal_width_histogram
from pharmaflow.operators.reconcile import reconcile_tables
from pharmaflow.operators.sampling import sample_exact
from pharmaflow.session import output_dir
from pharmaflow.sources.delimited import read_delimited, write_files
from pharmaflow.sources.schemas import CONTACT_INFO, MEASUREMENTS
from pharmaflow.sources.tables import read_table
from pharmaflow.sources.workbooks import check_sheets, read_sheet

FIRST_SNAPSHOT = dt.date(2021, 3, 1)
LATEST_SNAPSHOT = dt.date(2021, 6, 1)
COHORT_NAMES = ["Criteria_1", "Criteria_2", "Criteria_3", "Criteria_4"]
COHORT_COLUMNS = ["cohort", "person_id", "phone_no", "address"]
# Sheets of the delivered workbooks: header and column of each value.
WORKBOOK_SHEETS = {
    "HeightWeight": {"ID": MEASUREMENTS["person_id"], "Age": MEASUREMENTS["age"],
                     "Height (cm)": MEASUREMENTS["height_cm"], "Weight (kg)": MEASUREMENTS["weight_kg"]},
    "Contact Info": {"ID": CONTACT_INFO["person_id"], "PhoneNo": CONTACT_INFO["phone_no"], "Address": CONTACT_INFO["address"]},
}
WORKBOOK_COLUMNS = ["sheet", "snapshot", "person_id", "age", "height_cm", "weight_kg", "phone_no", "address"]


def body_measures(measurements: DataFrame, snapshot: dt.date | Column | None = None) -> DataFrame:
    """One row per (person_id, snapshot) with BMI; exact repeats collapse (equal keys are copies)."""
    m = measurements if snapshot is None else measurements.where(F.col("snapshot") == snapshot)
    return (m.dropDuplicates(["person_id", "snapshot"])
            .select("person_id", "snapshot", "age", "height_cm", "weight_kg",
                    bmi_expr(F.col("weight_kg"), F.col("height_cm")).alias("bmi")))


def cohort_array(bmi: Column, age: Column, bmi_cutoff1: float = 30.0, bmi_cutoff2: float = 35.0,
                 age_cutoff: int = 60) -> Column:
    """Sorted names of the cohorts a person qualifies for; all cutoffs are inclusive, NULL fails."""
    old = age >= F.lit(age_cutoff)
    tests = [bmi >= F.lit(bmi_cutoff1), bmi >= F.lit(bmi_cutoff2),
             (bmi >= F.lit(bmi_cutoff1)) & old, (bmi >= F.lit(bmi_cutoff2)) & old]
    return F.array_compact(F.array(*[F.when(t, F.lit(name)) for t, name in zip(tests, COHORT_NAMES)]))


def risk_cohorts(measures: DataFrame, contacts: DataFrame, bmi_cutoff1: float = 30.0, bmi_cutoff2: float = 35.0,
                 age_cutoff: int = 60) -> DataFrame:
    """Four overlapping risk cohorts with contacts: one row per cohort, person and distinct contact row.

    ``measures`` has person_id, age and bmi (one row per person); ``contacts`` has person_id,
    phone_no and address. Only people in some cohort are joined, once, and then expanded to
    one row per cohort they belong to, so the four cohorts cost a single join.
    """
    low = min(bmi_cutoff1, bmi_cutoff2)
    people = (measures.where(F.col("bmi") >= F.lit(low))
              .select("person_id", cohort_array(F.col("bmi"), F.col("age"), bmi_cutoff1, bmi_cutoff2, age_cutoff)
                      .alias("cohorts")))
    contact_rows = contacts.select("person_id", "phone_no", "address").distinct()
    return (people.join(contact_rows, "person_id", "inner")
            .select(F.explode("cohorts").alias("cohort"), "person_id", "phone_no", "address"))


def _snapshot_inputs(spark: SparkSession, base_dir: str, snapshot) -> tuple[DataFrame, DataFrame]:
    measures = body_measures(read_table(spark, base_dir, "measurements"), snapshot)
    contacts = read_table(spark, base_dir, "contact_info").where(F.col("snapshot") == snapshot)
    return measures, contacts


def latest_snapshot(measurements: DataFrame) -> Column:
    """The latest snapshot present, as a scalar subquery evaluated inside the plan."""
    return measurements.select(F.max("snapshot")).scalar()


def cohorts_for_snapshot(spark: SparkSession, base_dir: str, snapshot) -> DataFrame:
    measures, contacts = _snapshot_inputs(spark, base_dir, snapshot)
    return risk_cohorts(measures, contacts)


def write_cohorts(df: DataFrame, path: str) -> DataFrame:
    """Replace the cohort output at ``path`` in full, one partition folder per cohort; return it read back.

    The overwrite removes every cohort folder of an earlier run first. See ``write_cohort_files`` for
    text files to hand over.
    """
    schema = "person_id bigint, phone_no string, address string, cohort string"
    spark = df.sparkSession
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("cohort").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*COHORT_COLUMNS)


def bmi_risk_cohorts(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Risk cohorts of the first extract, written partitioned by cohort and returned from the written copy."""
    result = cohorts_for_snapshot(spark, base_dir, FIRST_SNAPSHOT)
    return write_cohorts(result, out_path or output_dir(spark, "bmi_risk_cohorts"))


def bmi_cohort_refresh(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Recompute the cohorts on the latest full replacement extract and overwrite the output in full.

    Rerunning gives the same output: the overwrite replaces every cohort folder, so nothing of
    an earlier run survives.
    """
    latest = latest_snapshot(read_table(spark, base_dir, "measurements"))
    result = cohorts_for_snapshot(spark, base_dir, latest)
    return write_cohorts(result, out_path or output_dir(spark, "bmi_cohort_refresh"))


def write_cohort_files(lists: DataFrame, folder: str) -> DataFrame:
    """Write one comma-delimited file per cohort, ``Criteria_1.csv`` and so on, and return them read back.

    Each file holds its cohort whole, by increasing person_id, under a header; a cohort without
    people gets the header alone. Files of an earlier run are replaced once all are complete.
    """
    columns = [c for c in COHORT_COLUMNS if c != "cohort"]
    write_files({f"{name}.csv": lists.where(F.col("cohort") == name).select(*columns) for name in COHORT_NAMES},
                folder, "person_id")
    back = read_delimited(lists.sparkSession, folder, lists.select(*columns).schema)
    return back.select(F.col("_metadata.file_name").alias("file_name"), *columns)


def bmi_cohort_extract_files(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The latest extract's cohort lists as one file per cohort, ready for hand-off."""
    return write_cohort_files(bmi_cohort_refresh(spark, base_dir), out_path or output_dir(spark, "bmi_cohort_files"))


def bmi_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """BMI for every person in every extract."""
    return body_measures(read_table(spark, base_dir, "measurements"))


def bmi_cohort_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile the first extract's cohort lists against the latest extract's, one verdict per cohort."""
    a = cohorts_for_snapshot(spark, base_dir, FIRST_SNAPSHOT)
    b = cohorts_for_snapshot(spark, base_dir, LATEST_SNAPSHOT)
    return reconcile_tables(spark, a, b, group_col="cohort", groups=COHORT_NAMES, id_col="person_id")


def contact_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """People in a risk cohort of the latest extract who have no contact row in it."""
    measures, contacts = _snapshot_inputs(spark, base_dir, LATEST_SNAPSHOT)
    people = (measures.select("person_id", "bmi", "age", cohort_array(F.col("bmi"), F.col("age")).alias("cohorts"))
              .where(F.size("cohorts") > 0))
    return people.join(contacts.select("person_id"), "person_id", "left_anti")


def measurement_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values and repeated person ids per table, snapshot and column of both sheets.

    Each table is aggregated in two levels: first per (snapshot, person_id) with partial
    aggregation, then per snapshot over that much smaller table.
    """
    out = None
    for table, cols in (("measurements", ["person_id", "age", "height_cm", "weight_kg"]),
                        ("contact_info", ["person_id", "phone_no", "address"])):
        df = read_table(spark, base_dir, table)
        per_key = df.groupBy("snapshot", "person_id").agg(
            F.count("*").alias("c"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])
        per_snap = per_key.groupBy("snapshot").agg(
            F.sum("c").alias("n_rows"), F.count("person_id").alias("n_keys"),
            F.count_if(F.col("c") > 1).alias("n_repeated_keys"),
            *[F.sum(f"null_{c}").alias(f"null_{c}") for c in cols])
        long = per_snap.select(
            F.lit(table).alias("table_name"), "snapshot", "n_rows", "n_keys", "n_repeated_keys",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("n_null"))
                                for c in cols])).alias("kv"))
        long = long.select("table_name", "snapshot", "kv.column_name", "n_rows", F.col("kv.n_null").alias("n_null"),
                           "n_keys", "n_repeated_keys")
        out = long if out is None else out.unionByName(long)
    return out.select("table_name", "snapshot", "column_name", *[F.col(c).cast("bigint").alias(c) for c in
                                                                 ["n_rows", "n_null", "n_keys", "n_repeated_keys"]])


def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every person as new, dropped, changed or unchanged between the two extracts."""
    m = read_table(spark, base_dir, "measurements")
    cols = ["age", "height_cm", "weight_kg"]

    def side(snap, tag):
        return (m.where(F.col("snapshot") == snap).dropDuplicates(["person_id"])
                .select("person_id", *[F.col(c).alias(f"{c}_{tag}") for c in cols], F.lit(True).alias(f"in_{tag}")))

    j = side(FIRST_SNAPSHOT, "old").join(side(LATEST_SNAPSHOT, "new"), "person_id", "full")
    diff = F.array_compact(F.array(*[F.when(~F.col(f"{c}_old").eqNullSafe(F.col(f"{c}_new")), F.lit(c))
                                     for c in cols]))
    both = F.col("in_old").isNotNull() & F.col("in_new").isNotNull()
    return j.select(
        "person_id",
        F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "dropped")
        .when(F.size(diff) > 0, "changed").otherwise("unchanged").alias("status"),
        F.when(both, diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def bmi_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of BMI in the latest extract."""
    measures = body_measures(read_table(spark, base_dir, "measurements"), LATEST_SNAPSHOT)
    return equal_width_histogram(measures, "bmi", bins)


def age_band(age: Column) -> Column:
    """'under 40', '40-49', '50-59' or '60 and over'; NULL age gives NULL."""
    return (F.when(age < 40, "under 40").when(age < 50, "40-49").when(age < 60, "50-59")
            .when(age >= 60, "60 and over"))


def bmi_age_band_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """BMI moments by age band in the latest extract; the NULL-age group is kept."""
    measures = body_measures(read_table(spark, base_dir, "measurements"), LATEST_SNAPSHOT)
    return (measures.groupBy(age_band(F.col("age")).alias("age_band"))
            .agg(F.count("*").alias("n_people"), F.count("bmi").alias("n_bmi"), F.avg("bmi").alias("mean_bmi"),
                 F.when(F.count("bmi") >= 2, F.stddev_samp("bmi")).alias("sd_bmi"),
                 F.min("bmi").alias("min_bmi"), F.max("bmi").alias("max_bmi")))


def sample_contacts(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 20210601) -> DataFrame:
    """A seeded sample of exactly ``min(n, population)`` distinct contact rows of the latest extract."""
    population = (read_table(spark, base_dir, "contact_info").where(F.col("snapshot") == LATEST_SNAPSHOT)
                  .distinct())
    return sample_exact(population, n, seed)


def load_workbooks(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Load the body-measure and contact sheets of every workbook under ``path`` into one typed table.

    Each workbook holds one extract, or a part of one, and has the extract's date (yyyy-mm-dd) in its
    file name. Fails when a workbook lacks a date, a sheet or a header. The table is written
    partitioned by sheet and snapshot; columns that a sheet lacks are NULL.
    """
    check_sheets(spark, path, {sheet: list(columns) for sheet, columns in WORKBOOK_SHEETS.items()})
    date = F.regexp_extract("workbook", r"\d{4}-\d{2}-\d{2}", 0).try_cast("date")
    rows = None
    for sheet, columns in WORKBOOK_SHEETS.items():
        part = read_sheet(spark, path, sheet, columns).withColumns({
            "sheet": F.lit(sheet), "snapshot": F.coalesce(date, F.raise_error(F.concat(F.lit("no date in the name of "), "workbook")))})
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    target = out_path or output_dir(spark, "body_measure_workbooks")
    rows = rows.select(*WORKBOOK_COLUMNS)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("sheet", "snapshot")
     .parquet(target))
    return spark.read.schema(rows.schema).parquet(target).select(*WORKBOOK_COLUMNS)
