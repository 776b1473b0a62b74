"""Dual enrollment: two prescription feeds harmonized, linked per patient, and compared.

The primary feed (``va_rx``) and the claims feed (``cms_rx``) spell drugs, units and patient ids
differently. Both are harmonized to one row per prescription with ingredient, opioid flag, mg
dose, days and morphine milligram equivalents (MME); patients are linked across the feeds into
one row each, with enrollment class, opioid flags, summed MME and the 120 MME at-risk flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.functions.dates import fiscal_quarter, fiscal_year
from pharmaflow.functions.prescriptions import (DRUG_DICTIONARY, dose_mg, duration_days, format_identifier,
                                                ingredient, mme, normalize_claims_id, opioid_flag)
from pharmaflow.operators.distributions import equal_width_histogram, gaussian_kde
from pharmaflow.operators.intervals import open_stretches
from pharmaflow.session import output_dir
from pharmaflow.sources.tables import read_table

AT_RISK_MME = 120.0
HARMONIZED_COLUMNS = ["feed", "patient_id", "visit_date", "medication", "ingredient", "opioid", "dose_mg",
                      "duration_days", "mme"]
LINK_COLUMNS = ["patient_id", "enrollment", "va_opioid", "cms_opioid", "va_mme", "cms_mme", "total_mme", "at_risk"]


def harmonize(rx: DataFrame, feed: str, patient_id: F.Column) -> DataFrame:
    """One harmonized row per distinct source row of one feed."""
    ing = ingredient(F.col("medication"))
    dmg = dose_mg(F.col("dose"), F.col("dose_unit"))
    return (rx.distinct()
            .select(F.lit(feed).alias("feed"), patient_id.alias("patient_id"), "visit_date", "medication",
                    ing.alias("ingredient"), "dose", "dose_unit", "duration", "duration_unit")
            .select("feed", "patient_id", "visit_date", "medication", "ingredient",
                    opioid_flag(F.col("ingredient")).alias("opioid"), dmg.alias("dose_mg"),
                    duration_days(F.col("duration"), F.col("duration_unit")).alias("duration_days"))
            .withColumn("mme", mme(F.col("ingredient"), F.col("dose_mg"))))


def harmonize_va(va: DataFrame) -> DataFrame:
    return harmonize(va, "va", F.col("patient_id"))


def harmonize_cms(cms: DataFrame) -> DataFrame:
    return harmonize(cms, "cms", normalize_claims_id(F.col("patient_id")))


def rx_harmonized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds stacked, one row per distinct prescription of each feed."""
    va = harmonize_va(read_table(spark, base_dir, "va_rx"))
    cms = harmonize_cms(read_table(spark, base_dir, "cms_rx"))
    return va.unionByName(cms).select(*HARMONIZED_COLUMNS)


def link_patients(harmonized: DataFrame) -> DataFrame:
    """One row per patient across both feeds.

    Rows are aggregated per patient in a single grouping over both feeds (partial aggregation
    before the shuffle), instead of aggregating each feed and full-joining the two.
    """
    is_va, is_cms = F.col("feed") == "va", F.col("feed") == "cms"
    per = (harmonized.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
           .agg(F.count_if(is_va).alias("n_va"), F.count_if(is_cms).alias("n_cms"),
                F.max(F.when(is_va, F.col("opioid"))).alias("va_opioid"),
                F.max(F.when(is_cms, F.col("opioid"))).alias("cms_opioid"),
                F.sum(F.when(is_va, F.col("mme"))).alias("va_sum"),
                F.sum(F.when(is_cms, F.col("mme"))).alias("cms_sum")))
    va_mme = F.when(F.col("n_va") > 0, F.coalesce(F.col("va_sum"), F.lit(0.0)))
    cms_mme = F.when(F.col("n_cms") > 0, F.coalesce(F.col("cms_sum"), F.lit(0.0)))
    out = per.select(
        "patient_id",
        F.when((F.col("n_va") > 0) & (F.col("n_cms") > 0), "both").when(F.col("n_va") > 0, "va_only")
        .otherwise("cms_only").alias("enrollment"),
        F.col("va_opioid").cast("int").alias("va_opioid"), F.col("cms_opioid").cast("int").alias("cms_opioid"),
        va_mme.alias("va_mme"), cms_mme.alias("cms_mme"))
    total = F.coalesce(F.col("va_mme"), F.lit(0.0)) + F.coalesce(F.col("cms_mme"), F.lit(0.0))
    return out.withColumn("total_mme", total).withColumn("at_risk", F.col("total_mme") >= F.lit(AT_RISK_MME))


def linked_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_patients(rx_harmonized(spark, base_dir))


def dual_enrollment_link(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The linked patient table, written as Parquet and returned from the written copy."""
    path = out_path or output_dir(spark, "dual_enrollment_link")
    linked_patients(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*LINK_COLUMNS)


def _rate(name: str, num: F.Column, den: F.Column) -> F.Column:
    return F.struct(F.lit(name).alias("rate"), F.count_if(num).alias("numerator"), F.count_if(den).alias("denominator"))


def opioid_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four opioid prescribing rates, all from one aggregation over the linked table."""
    link = linked_patients(spark, base_dir)
    va_only, both = F.col("enrollment") == "va_only", F.col("enrollment") == "both"
    rates = link.agg(F.array(
        _rate("va_only", va_only & (F.col("va_opioid") == 1), va_only),
        _rate("cms", both & (F.col("cms_opioid") == 1), both),
        _rate("dual_either", both & ((F.col("va_opioid") == 1) | (F.col("cms_opioid") == 1)), both),
        _rate("dual_both", both & (F.col("va_opioid") == 1) & (F.col("cms_opioid") == 1), both)).alias("r"))
    r = rates.select(F.explode("r").alias("r")).select("r.*")
    pct = F.when(F.col("denominator") > 0,
                 F.round(F.lit(100.0) * F.col("numerator") / F.col("denominator"), 2))
    return r.select("rate", F.col("numerator").cast("bigint"), F.col("denominator").cast("bigint"),
                    pct.alias("percent")).withColumn(
        "label", F.when(F.col("percent").isNotNull(),
                        F.format_string("%d (%.2f%%)", F.col("numerator"), F.col("percent"))))


def at_risk_by_enrollment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients at or above 120 total MME per enrollment class."""
    link = linked_patients(spark, base_dir)
    return (link.groupBy("enrollment").agg(F.count("*").alias("n_patients"), F.count_if("at_risk").alias("n_at_risk"))
            .select("enrollment", F.col("n_patients").cast("bigint"), F.col("n_at_risk").cast("bigint"),
                    (F.lit(100.0) * F.col("n_at_risk") / F.col("n_patients")).alias("percent")))


def mme_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of total MME over all linked patients."""
    return equal_width_histogram(linked_patients(spark, base_dir), "total_mme", bins)


def mme_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of total MME on an even grid from min to max."""
    return gaussian_kde(linked_patients(spark, base_dir), "total_mme", points)


def mme_density_tail(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """The MME density, estimated from all patients, on a grid from 120 MME to the maximum."""
    return gaussian_kde(linked_patients(spark, base_dir), "total_mme", points, grid_from=AT_RISK_MME)


def mme_by_population(link: DataFrame, bins: int = 10, points: int = 200,
                      bandwidth_factor: float | None = None) -> DataFrame:
    """Histogram and density of MME for each feed and each enrollment class, from linked patients.

    A patient counts in its enrollment class with its total, and in each feed that lists it with
    that feed's sum. Histogram rows hold the bin's limits and count; density rows the grid point and
    the density there.
    """
    populations = F.array_compact(F.array(
        F.struct(F.col("enrollment").alias("population"), F.col("total_mme").alias("mme")),
        *[F.when(F.col(f"{feed}_mme").isNotNull(), F.struct(F.lit(f"{feed}_feed").alias("population"), F.col(f"{feed}_mme").alias("mme")))
          for feed in ("va", "cms")]))
    values = link.select(F.explode(populations).alias("p")).select("p.*")
    bars = equal_width_histogram(values, "mme", bins, by=["population"]).select(
        "population", F.lit("histogram").alias("kind"), F.col("bin").alias("point_no"), "lower", "upper", F.col("n").cast("double").alias("value"))
    curve = gaussian_kde(values, "mme", points, by=["population"], bandwidth_factor=bandwidth_factor).select(
        "population", F.lit("density").alias("kind"), "point_no", F.col("x").alias("lower"), F.col("x").alias("upper"), F.col("density").alias("value"))
    return bars.unionByName(curve)


def mme_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """MME distributions of the feeds and enrollment classes, for side-by-side comparison."""
    return mme_by_population(linked_patients(spark, base_dir))


def drug_spelling_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct medication spelling per feed with its ingredient, to spot unmapped names."""
    out = None
    for feed, table in (("va", "va_rx"), ("cms", "cms_rx")):
        rows = read_table(spark, base_dir, table).distinct()
        per = rows.groupBy("medication").agg(F.count("*").alias("n_rows")).select(
            F.lit(feed).alias("feed"), "medication", F.col("n_rows").cast("bigint"))
        out = per if out is None else out.unionByName(per)
    ing = ingredient(F.col("medication"))
    return out.select("feed", "medication", "n_rows", ing.alias("ingredient"),
                      opioid_flag(ing).alias("opioid"),
                      F.lower(F.trim(F.col("medication"))).isin(*DRUG_DICTIONARY).alias("mapped"))


def ingredient_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prescriptions per feed and ingredient with shares of the feed and of both feeds.

    Feed totals (one row per feed) are joined back by broadcast; the grand total is a scalar
    subquery, so no step gathers the per-ingredient counts into a single task.
    """
    counts = rx_harmonized(spark, base_dir).groupBy("feed", "ingredient").agg(F.count("*").alias("n_rows"))
    feed_totals = counts.groupBy("feed").agg(F.sum("n_rows").alias("feed_rows"))
    grand = counts.select(F.sum("n_rows")).scalar()
    return counts.join(F.broadcast(feed_totals), "feed").select(
        "feed", "ingredient", F.col("n_rows").cast("bigint"),
        (F.col("n_rows") / F.col("feed_rows")).alias("share_of_feed"), (F.col("n_rows") / grand).alias("share_of_total"))


def rx_fiscal_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prescription volume per feed, federal fiscal year and quarter of the visit."""
    rx = rx_harmonized(spark, base_dir)
    return (rx.groupBy("feed", fiscal_year(F.col("visit_date")).alias("fiscal_year"),
                       fiscal_quarter(F.col("visit_date")).alias("fiscal_quarter"))
            .agg(F.count("*").alias("n_rows"), F.count_distinct("patient_id").alias("n_patients"),
                 F.count_if(F.col("opioid") == 1).alias("n_opioid_rows"))
            .select("feed", "fiscal_year", "fiscal_quarter",
                    *[F.col(c).cast("bigint").alias(c) for c in ["n_rows", "n_patients", "n_opioid_rows"]]))


def cms_id_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims ids that do not normalize, or normalize to an id absent from the primary feed."""
    cms = read_table(spark, base_dir, "cms_rx").distinct()
    per_id = cms.groupBy("patient_id").agg(F.count("*").alias("n_rows")).withColumn(
        "norm", normalize_claims_id(F.col("patient_id")))
    va_ids = read_table(spark, base_dir, "va_rx").select(F.col("patient_id").alias("norm")).distinct() \
        .withColumn("in_va", F.lit(True))
    j = per_id.join(va_ids, "norm", "left")
    problem = F.when(F.col("norm").isNull(), "malformed").when(F.col("in_va").isNull(), "not_in_va")
    return (j.select("patient_id", problem.alias("problem"), F.col("n_rows").cast("bigint"))
            .where(F.col("problem").isNotNull()))


def va_id_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-feed ids written in the claims style, flagged when the claims feed has them."""
    va_ids = read_table(spark, base_dir, "va_rx").select("patient_id").distinct()
    cms_ids = (read_table(spark, base_dir, "cms_rx")
               .select(normalize_claims_id(F.col("patient_id")).alias("patient_id"))
               .where(F.col("patient_id").isNotNull()).distinct().withColumn("in_cms", F.lit(True)))
    return va_ids.join(cms_ids, "patient_id", "left").select(
        "patient_id", format_identifier(F.col("patient_id")).alias("formatted_id"),
        F.coalesce(F.col("in_cms"), F.lit(False)).alias("in_cms"))


def opioid_overlap_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a patient holds opioid prescriptions from both feeds at once.

    Each opioid prescription with a known duration covers the days from its visit date through
    ``duration_days - 1`` days later. One row per patient with at least one covered opioid day.
    """
    return overlap_days(rx_harmonized(spark, base_dir))


def _per_feed(value: F.Column) -> list[F.Column]:
    """``value`` in the column of the row's feed, 0 in the other's."""
    return [F.when(F.col("feed") == feed, value).otherwise(F.lit(0)).alias(feed) for feed in ("va", "cms")]


def overlap_days(harmonized: DataFrame) -> DataFrame:
    """Per patient: opioid days covered by the primary feed, by the claims feed, and by both."""
    rx = harmonized.where((F.col("opioid") == 1) & F.col("patient_id").isNotNull())
    held = open_stretches(rx.select("patient_id", "visit_date", "duration_days", *_per_feed(F.lit(1))),
                          ["patient_id"], "visit_date", "duration_days", ["va", "cms"])

    def days(covered: F.Column) -> F.Column:
        return F.sum(F.when(covered, F.col("n_days")).otherwise(0)).cast("bigint")

    va, cms = F.col("va") > 0, F.col("cms") > 0
    return held.groupBy("patient_id").agg(days(va).alias("va_days"), days(cms).alias("cms_days"),
                                          days(va & cms).alias("overlap_days"))


def days_over_threshold(harmonized: DataFrame, threshold: float = AT_RISK_MME) -> DataFrame:
    """Per patient: the days on which the daily MME of all open opioid prescriptions reaches ``threshold``.

    A prescription adds its daily MME on each of its days; one without a patient, MME or duration
    is left out. ``combined_only_days`` are those that neither feed reaches by itself: nobody who
    sees one feed only can notice them. Daily sums count to 6 decimals.
    """
    # Exact decimals, so that a day's sum doesn't depend on what was open before.
    exact = F.col("mme").try_cast("decimal(38,12)")
    rx = harmonized.where((F.col("opioid") == 1) & F.col("patient_id").isNotNull() & exact.isNotNull())
    held = open_stretches(rx.select("patient_id", "visit_date", "duration_days", *_per_feed(exact)),
                          ["patient_id"], "visit_date", "duration_days", ["va", "cms"])
    va, cms, both = [F.round(c, 6).cast("double") for c in (F.col("va"), F.col("cms"), F.col("va") + F.col("cms"))]
    days = held.select("patient_id", "first_day", "n_days", both.alias("mme"), (both >= threshold).alias("over"),
                       ((va < threshold) & (cms < threshold)).alias("unseen"))

    def count(which: F.Column) -> F.Column:
        return F.sum(F.when(which, F.col("n_days")).otherwise(0)).cast("bigint")

    return days.groupBy("patient_id").agg(
        F.sum("n_days").cast("bigint").alias("covered_days"), count(F.col("over")).alias("over_days"),
        count(F.col("over") & F.col("unseen")).alias("combined_only_days"), F.max("mme").alias("peak_mme"),
        F.min(F.when(F.col("over"), F.col("first_day"))).alias("first_over_day"))


def overprescription_days(spark: SparkSession, base_dir: str, threshold: float = AT_RISK_MME) -> DataFrame:
    """Days on which each patient's opioid prescriptions of both feeds together reach the risk threshold."""
    return days_over_threshold(rx_harmonized(spark, base_dir), threshold)


def shared_opioids(harmonized: DataFrame) -> DataFrame:
    """Patients with prescriptions of one opioid in both feeds: their rows of it in each, whatever the dates."""
    va, cms = [F.count_if(F.col("feed") == feed).cast("bigint").alias(f"{feed}_rows") for feed in ("va", "cms")]
    return (harmonized.where((F.col("opioid") == 1) & F.col("patient_id").isNotNull())
            .groupBy("patient_id", "ingredient").agg(va, cms).where("va_rows > 0 AND cms_rows > 0"))


def same_opioid_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dual-enrolled patients to whom both feeds prescribed the same opioid."""
    return shared_opioids(rx_harmonized(spark, base_dir))


def approx_patients_by_quarter(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per feed and calendar quarter (HyperLogLog++, ~1% error)."""
    rx = rx_harmonized(spark, base_dir).where(F.col("patient_id").isNotNull())
    return (rx.groupBy("feed", F.year("visit_date").alias("year"), F.quarter("visit_date").alias("quarter"))
            .agg(F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("approx_patients")))
