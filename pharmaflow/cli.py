"""Command line: run one job over a data folder and write its result.

    python -m pharmaflow <job> <data_folder> <output_path> [--format parquet|csv] [--master local[*]]
    python -m pharmaflow --list

``load_workbooks`` and ``load_drug_archives`` take a folder of workbooks or zip archives as their data folder.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pharmaflow.plans import adverse_events, bmi, diagnoses, prescriptions, stockouts, survey
from pharmaflow.plans.survey import modeling
from pharmaflow.sources.delimited import write_delimited

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every batch job by name."""
    modules = [bmi, prescriptions, diagnoses, survey, modeling, adverse_events, stockouts]
    names = {
        bmi: ["bmi_values", "bmi_risk_cohorts", "bmi_cohort_refresh", "bmi_cohort_check", "contact_gaps",
              "measurement_checks", "snapshot_changes", "bmi_histogram", "bmi_age_band_stats", "sample_contacts",
              "bmi_cohort_extract_files", "load_workbooks"],
        prescriptions: ["rx_harmonized", "dual_enrollment_link", "opioid_rates", "at_risk_by_enrollment",
                        "mme_histogram", "mme_density", "mme_density_tail", "drug_spelling_audit", "ingredient_share",
                        "rx_fiscal_quarters", "cms_id_problems", "va_id_format", "approx_patients_by_quarter",
                        "opioid_overlap_days", "overprescription_days", "mme_distributions",
                        "same_opioid_patients"],
        diagnoses: ["diagnosis_cohort", "diagnosis_regex_matches", "repeated_cohort_patients", "code_search",
                    "diagnosis_code_counts", "diagnosis_row_sequence"],
        survey: ["ptsd_scoring", "outcome_counts", "survey_profile", "survey_grouped_stats", "survey_box_stats",
                 "anxiety_density_by_outcome", "anxiety_auc", "anxiety_roc", "one_hot_features", "design_matrix",
                 "train_test_split", "baseline_characteristics"],
        modeling: ["ptsd_model_eval", "logistic_predictions", "glm_summary", "forest_importance", "tuned_logistic",
                   "compare_models", "logistic_coefficients", "logistic_roc", "logistic_probability_density"],
        adverse_events: ["ingredient_events", "ingredient_events_fiscal_year", "archive_members", "drug_header_check",
                         "quarter_row_counts", "matched_ingredient_names", "role_by_quarter", "ingredient_set_compare",
                         "ingredients_every_quarter", "approx_top_ingredients", "malformed_drug_lines",
                         "ingredient_latest_cases", "reaction_signals", "load_drug_archives"],
        stockouts: ["stockout_counts", "early_refills", "previous_balance", "stockout_distribution",
                    "restock_candidates", "department_stockouts", "type_crosstab", "refill_cycles", "ledger_anomalies",
                    "dispensed_medications", "approx_withdrawal_quantiles", "refill_interval_days",
                    "empty_drawer_periods", "par_level_sizing", "stockout_seasonality"],
    }
    return {n: getattr(m, n) for m in modules for n in names[m]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pharmaflow", description="Run one pharmaflow job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_folder or not args.output_path:
        parser.error("give a known job, a data folder and an output path")
    builder = SparkSession.builder.appName(f"pharmaflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = table[args.job](spark, args.data_folder)
    if args.format == "csv":
        write_delimited(result, args.output_path)
    else:
        result.write.mode("overwrite").parquet(args.output_path)
    return 0
