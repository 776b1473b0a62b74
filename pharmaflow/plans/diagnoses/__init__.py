"""Diagnosis extract: a PTSD cohort by ICD code, code search, and per-patient row bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.operators.prefix import position_in_group
from pharmaflow.sources.tables import read_table

# ICD-9 and ICD-10 codes of post-traumatic stress disorder used by the cohort definition.
PTSD_CODES = ("309.81", "F43.10", "F43.11", "F43.12")
# A looser, unanchored pattern search for the same codes; each dot is a wildcard, so near misses match too.
PTSD_PATTERN = "309.81|F43.10|F43.11|F43.12"
MIN_AGE = 18

# The export numbers its rows, so a block of them holds at most so many rows of one patient.
BLOCK_ROWS = 1_000_000


def code_matches(code: F.Column, codes: tuple[str, ...] = PTSD_CODES) -> F.Column:
    """Exact code match after trimming blanks, case ignored; NULL never matches."""
    return F.upper(F.trim(code)).isin(*[c.upper() for c in codes]) & code.isNotNull()


def diagnosis_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "icd_diagnoses")


def cohort_counts(rows: DataFrame, qualifies: F.Column) -> DataFrame:
    q = rows.where(qualifies)
    return q.agg(F.count("*").cast("bigint").alias("n_rows"),
                 F.count_distinct("patient_id").cast("bigint").alias("n_patients"))


def diagnosis_cohort(spark: SparkSession, base_dir: str, codes: tuple[str, ...] = PTSD_CODES,
                     min_age: int = MIN_AGE) -> DataFrame:
    """Adult rows (each row_index once) and distinct patients carrying one of the codes."""
    qualifies = code_matches(F.col("icd_code"), codes) & (F.col("age") >= min_age)
    return cohort_counts(diagnosis_rows(spark, base_dir).where(qualifies).dropDuplicates(["row_index"]), F.lit(True))


def diagnosis_regex_matches(spark: SparkSession, base_dir: str, pattern: str = PTSD_PATTERN,
                            min_age: int = MIN_AGE) -> DataFrame:
    """Adult rows and patients whose stored code contains a match of the unanchored pattern."""
    rows = diagnosis_rows(spark, base_dir)
    return cohort_counts(rows, F.col("icd_code").rlike(pattern) & (F.col("age") >= min_age))


def repeated_cohort_patients(spark: SparkSession, base_dir: str, min_age: int = MIN_AGE) -> DataFrame:
    """Adult PTSD-coded rows of patients with more than one PTSD-coded row at any age.

    Repeats are found by an aggregate per patient (partial aggregation absorbs a hot patient)
    and applied with a semi join, rather than a window that would put one patient in one task.
    """
    coded = diagnosis_rows(spark, base_dir).where(code_matches(F.col("icd_code")))
    repeaters = coded.groupBy("patient_id").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("patient_id")
    return (coded.where(F.col("age") >= min_age).join(repeaters, "patient_id", "left_semi")
            .select("row_index", "patient_id", "icd_code", "age"))


def code_search(spark: SparkSession, base_dir: str, term: str = "mental") -> DataFrame:
    """Codes whose description contains ``term`` (case kept): ICD-10 long, ICD-9 short descriptions."""
    codes = read_table(spark, base_dir, "icd_codes")
    text = F.when(F.col("version") == 10, F.col("long_descr")).when(F.col("version") == 9, F.col("short_descr"))
    return (codes.select("code", "version", text.alias("description"))
            .where(F.col("description").contains(term)))


def diagnosis_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct patients per code exactly as recorded, NULL kept as a group."""
    return (diagnosis_rows(spark, base_dir).groupBy("icd_code")
            .agg(F.count("*").cast("bigint").alias("n_rows"),
                 F.count_distinct("patient_id").cast("bigint").alias("n_patients")))


def diagnosis_row_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's 1-based position among its patient's rows by row_index, and the patient's row count."""
    rows = diagnosis_rows(spark, base_dir).select(
        "row_index", "patient_id", F.floor(F.col("row_index") / BLOCK_ROWS).alias("block"))
    out = position_in_group(rows, ["patient_id"], "row_index", bucket_col="block")
    return out.select("row_index", "patient_id", F.col("position").cast("int"),
                      F.col("group_rows").cast("bigint").alias("n_patient_rows"))
