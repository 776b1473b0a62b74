"""PTSD and suicide-related behavior (SRB): questionnaire scoring and cohort profiles.

The 20 PTSD checklist items (0-4) form four symptom clusters: B items 1-5, C 6-7, D 8-14 and
E 15-20. An item is endorsed when rated 2 or more. The outcome is positive when each cluster
has at least ``min_counts`` endorsed items; the default (1,1,1,1) is the loose rule, and
(1,1,2,2) is the published rule, reported beside it. These are teaching rules, not a
diagnostic instrument. SRB is a positive answer to PHQ item 9.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.operators.distributions import box_stats, counted_box_stats, gaussian_kde, melt, moments
from pharmaflow.operators.evaluation import concordance_auc, roc_points
from pharmaflow.functions.measures import round_half_away, unit_interval_hash
from pharmaflow.session import ensure_checkpoint_dir
from pharmaflow.sources.tables import read_table

CLUSTERS = {"cluster_b": range(1, 6), "cluster_c": range(6, 8), "cluster_d": range(8, 15), "cluster_e": range(15, 21)}
LOOSE_RULE = (1, 1, 1, 1)
PUBLISHED_RULE = (1, 1, 2, 2)
ENDORSED_AT = 2

# Category levels of the cohort's data dictionary.
INCOME_LEVELS = ["<125% FPL", "125%-200% FPL", "200%-400% FPL", "400%+ FPL"]
RX_LEVELS = ["clonazepam", "midazolam", "nefazodone", "paroxetine", "phenelzine", "sertraline"]
NUMERIC_FEATURES = ["age", "months_since_dx", "alc_abuse", "beck_anxiety", "social_support"]
PROFILE_VARIABLES = ["age", "months_since_dx", "beck_anxiety", "social_support"]
GROUPED_VARIABLES = ["age", "months_since_dx", "alc_abuse", "beck_anxiety", "social_support", "phq_q9"]


def respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per uid; rows equal in uid are copies."""
    return read_table(spark, base_dir, "survey_responses").dropDuplicates(["uid"])


def score(df: DataFrame, min_counts: tuple[int, int, int, int] = LOOSE_RULE,
          strict_counts: tuple[int, int, int, int] = PUBLISHED_RULE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cluster counts, both outcome rules, the SRB flag and the four-level stratum per respondent."""
    counts = {name: sum((F.coalesce((F.col(f"ptsd_q{i}") >= ENDORSED_AT).cast("int"), F.lit(0)) for i in items),
                        F.lit(0)).cast("int")
              for name, items in CLUSTERS.items()}

    def rule(mins):
        ok = None
        for (name, c), m in zip(counts.items(), mins):
            test = c >= F.lit(m)
            ok = test if ok is None else ok & test
        return F.when(ok, F.lit(1)).otherwise(F.lit(0))

    srb = F.when(F.col("phq_q9") > 0, F.lit(1)).otherwise(F.lit(0))
    scored = df.select("uid", *[c.alias(n) for n, c in counts.items()], rule(min_counts).alias("ptsd_pos"),
                       rule(strict_counts).alias("ptsd_pos_strict"), srb.alias("srb"), *keep)
    stratum = F.concat(F.when(F.col("ptsd_pos") == 1, "PTSD+").otherwise("PTSD-"), F.lit("/"),
                       F.when(F.col("srb") == 1, "SRB+").otherwise("SRB-"))
    return scored.withColumn("stratum", stratum)


def scored_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each respondent's covariates next to its scores (one row per uid)."""
    r = respondents(spark, base_dir)
    return score(r, keep=tuple(c for c in r.columns if c != "uid" and not c.startswith("ptsd_q")))


def ptsd_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster counts, PTSD outcome under both rules, SRB and stratum per respondent."""
    return score(respondents(spark, base_dir))


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respondents per PTSD outcome, SRB flag and income category."""
    s = scored_respondents(spark, base_dir)
    return s.groupBy("ptsd_pos", "srb", "income_cat").agg(F.count("*").cast("bigint").alias("n"))


def _number_text(x: F.Column) -> F.Column:
    """A number as text, without decimals when it is whole."""
    return F.when(x == F.floor(x), x.cast("bigint").cast("string")).otherwise(x.cast("string"))


def _range_label(lo: F.Column, hi: F.Column) -> F.Column:
    return F.when(lo.isNotNull(), F.concat(_number_text(lo), F.lit("-"), _number_text(hi)))


def survey_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per continuous variable, all variables in one scan."""
    long = melt(respondents(spark, base_dir), ["uid"], PROFILE_VARIABLES)
    agg = long.groupBy("variable").agg(
        F.avg("value").alias("mean"), F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_distinct("value").cast("bigint").alias("n_distinct"))
    return agg.select("variable", round_half_away(F.col("mean"), 2).alias("mean"),
                      round_half_away(F.col("sd"), 2).alias("sd"), "min", "max",
                      _range_label(F.col("min"), F.col("max")).alias("range_label"), "n_distinct")


def survey_grouped_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and SD of each covariate within each outcome stratum."""
    s = scored_respondents(spark, base_dir)
    m = moments(melt(s, ["uid", "stratum"], GROUPED_VARIABLES), ["stratum", "variable"])
    return m.select("stratum", "variable", F.col("n").cast("bigint"), "mean", "sd")


def survey_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of each continuous variable by PTSD outcome."""
    s = scored_respondents(spark, base_dir)
    return box_stats(melt(s, ["uid", "ptsd_pos"], PROFILE_VARIABLES), ["ptsd_pos", "variable"])


CATEGORY_VARIABLES = ["alc_abuse", "income_cat", "ptsd_rx"]
STRATA = [f"PTSD{p}/SRB{s}" for p in "+-" for s in "+-"]


def describe_strata(scored: DataFrame) -> DataFrame:
    """Baseline table: every covariate summarized within each outcome stratum that has respondents.

    Continuous variables have one row per stratum, with moments and box-plot statistics; categorical
    ones have one per stratum and level found anywhere. One pass over the respondents counts how
    often each value occurs, and everything else is computed from those counts.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    nothing = F.lit(None)
    answers = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x"), nothing.cast("string").alias("level"))
               for v in PROFILE_VARIABLES]
    answers += [F.struct(F.lit(v).alias("variable"), nothing.cast("double").alias("x"), (
        _number_text(F.col(v)) if v in NUMERIC_FEATURES else F.col(v)).alias("level")) for v in CATEGORY_VARIABLES]
    counts = (scored.select("stratum", F.explode(F.array(*answers)).alias("a")).groupBy("stratum", "a.variable", "a.x", "a.level")
              .agg(F.count("*").alias("c")).checkpoint())
    keys = ["stratum", "variable"]

    numbers = counts.where(F.col("variable").isin(*PROFILE_VARIABLES))
    missing = numbers.groupBy(*keys).agg(F.sum(F.when(F.col("x").isNull(), F.col("c")).otherwise(0)).alias("n_missing"))
    continuous = missing.join(counted_box_stats(numbers.where("x IS NOT NULL").select(*keys, "x", "c"), keys), keys, "left")

    levels = counts.where(F.col("variable").isin(*CATEGORY_VARIABLES)).groupBy("variable", "level").agg(F.array(*[
        F.struct(F.lit(s).alias("stratum"), F.sum(F.when(F.col("stratum") == s, F.col("c")).otherwise(0)).alias("n"))
        for s in STRATA]).alias("strata"))
    group = Window.partitionBy(*keys)
    levels = (levels.select("variable", "level", F.explode("strata").alias("s")).select("variable", "level", "s.*")
              .withColumns({"all": F.sum("n").over(group), "n_missing": F.sum(
                  F.when(F.col("level").isNull(), F.col("n")).otherwise(0)).over(group)})
              .where((F.col("all") > 0) & F.col("level").isNotNull())
              .withColumn("percent", 100 * F.col("n") / F.nullif(F.col("all") - F.col("n_missing"), F.lit(0))))
    both = continuous.unionByName(levels.drop("all"), allowMissingColumns=True)
    n, outliers = F.coalesce("n", F.lit(0)).cast("bigint"), F.coalesce("n_outliers", F.lit(0)).cast("bigint")
    return both.select(
        *keys, "level", n.alias("n"), F.col("n_missing").cast("bigint"), "percent", "mean", "sd", "q1", "median", "q3",
        "whisker_low", "whisker_high", F.when(F.col("variable").isin(*PROFILE_VARIABLES), outliers).alias("n_outliers"))


def baseline_characteristics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort's covariates within each of the four outcome strata, as published studies report them."""
    return describe_strata(scored_respondents(spark, base_dir))


def anxiety_density_by_outcome(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of the baseline anxiety score within each PTSD outcome group."""
    s = scored_respondents(spark, base_dir)
    return gaussian_kde(s, "beck_anxiety", points, by=["ptsd_pos"]).select(
        F.col("ptsd_pos").cast("int"), "point_no", "x", "density")


def anxiety_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concordance AUC of the baseline anxiety score for the PTSD outcome."""
    s = scored_respondents(spark, base_dir).where(F.col("beck_anxiety").isNotNull())
    return concordance_auc(s, "beck_anxiety", "ptsd_pos")


def anxiety_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the anxiety score against the PTSD outcome at every threshold, plus the origin."""
    s = scored_respondents(spark, base_dir).where(F.col("beck_anxiety").isNotNull())
    return roc_points(s, "beck_anxiety", "ptsd_pos")


FEATURE_COLUMNS = NUMERIC_FEATURES + [f"income_cat_{x}" for x in sorted(INCOME_LEVELS)] + \
    [f"ptsd_rx_{x}" for x in sorted(RX_LEVELS)]


def eligible(df_features: DataFrame) -> DataFrame:
    """Respondents whose numeric features are all present."""
    return df_features.dropna(subset=NUMERIC_FEATURES)


def split_of(uid: F.Column, seed: int = 5393, test_fraction: float = 0.2) -> F.Column:
    """'test' with probability ``test_fraction``, else 'train'.

    The draw is a hash of the uid and the seed, so it never depends on row order, partitioning
    or other rows.
    """
    return F.when(unit_interval_hash(uid, f"split-{seed}") < F.lit(test_fraction), "test").otherwise("train")


def assign_split(uids: DataFrame, seed: int = 5393, test_fraction: float = 0.2) -> DataFrame:
    """Seeded, unstratified split of the uids."""
    return uids.select("uid", split_of(F.col("uid"), seed, test_fraction).alias("split"))
