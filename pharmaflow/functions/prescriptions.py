"""Prescription measures: drug names, dose units, durations, morphine milligram equivalents, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spelling (lower-cased, trimmed) to ingredient: the drug dictionary of the dual-enrollment analysis.
DRUG_DICTIONARY: dict[str, str] = {
    "buprenorphine": "buprenorphine",
    "buprenorphine tablet": "buprenorphine",
    "bupernorphine": "buprenorphine",
    "butorphanol": "butorphanol",
    "dihydrocodeine": "dihydrocodeine",
    "dihydrocodeine-acetaminophin-caff": "dihydrocodeine",
    "tramadol": "tramadol",
    "tramadol hcl": "tramadol",
    "gabapentin": "gabapentin",
    "ibuprofen": "ibuprofen",
    "acetaminophen": "acetaminophen",
}

# Morphine milligram equivalent factor per mg of each opioid ingredient (teaching values, not clinical advice).
MME_FACTORS: dict[str, float] = {
    "buprenorphine": 30.0,
    "butorphanol": 7.0,
    "dihydrocodeine": 0.25,
    "tramadol": 0.1,
}

OPIOIDS: tuple[str, ...] = tuple(MME_FACTORS)

# Days per duration unit; a month counts as 30 days.
DURATION_DAYS: dict[str, int] = {"day": 1, "week": 7, "month": 30}


def _map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def recode(c: Column, mapping: dict[str, str], key: Column | None = None) -> Column:
    """Dictionary recode: the mapped value of ``key`` (default ``c``), else ``c`` unchanged."""
    return F.coalesce(F.try_element_at(_map_literal(mapping), key if key is not None else c), c)


def ingredient(medication: Column, dictionary: dict[str, str] | None = None) -> Column:
    """Ingredient of a medication text: the dictionary entry of ``lower(trim(text))``, else the text as stored."""
    d = dictionary or DRUG_DICTIONARY
    return recode(medication, d, F.lower(F.trim(medication)))


def opioid_flag(ingredient_col: Column, opioids: tuple[str, ...] = OPIOIDS) -> Column:
    """1 when the ingredient is one of the opioids, else 0 (NULL gives 0)."""
    return F.when(ingredient_col.isin(*opioids), F.lit(1)).otherwise(F.lit(0))


def dose_mg(dose: Column, unit: Column) -> Column:
    """Dose in mg: ``mg`` unchanged, ``mcg`` divided by 1000; other or NULL units give NULL."""
    u = F.lower(F.trim(unit))
    return F.when(u == "mg", dose).when(u == "mcg", dose / F.lit(1000.0))


def duration_days(value: Column, unit: Column) -> Column:
    """Duration in days: Day x1, Week x7, Month x30; any other or NULL unit gives NULL."""
    u = F.lower(F.trim(unit))
    out = None
    for name, days in DURATION_DAYS.items():
        out = (F.when(u == name, value * F.lit(days)) if out is None else out.when(u == name, value * F.lit(days)))
    return out.cast("int")


def mme(ingredient_col: Column, dose_mg_col: Column, factors: dict[str, float] | None = None) -> Column:
    """Morphine milligram equivalents: dose_mg times the factor of an opioid, 0 for any other drug."""
    f = factors or MME_FACTORS
    out = None
    for name, factor in f.items():
        term = dose_mg_col * F.lit(float(factor))
        out = F.when(ingredient_col == name, term) if out is None else out.when(ingredient_col == name, term)
    return out.otherwise(F.lit(0.0))


def normalize_claims_id(patient_id: Column) -> Column:
    """Claims id text to the primary feed's integer id: trim, drop hyphens, keep exactly nine digits."""
    digits = F.regexp_replace(F.trim(patient_id), "-", "")
    return F.when(digits.rlike("^[0-9]{9}$"), digits.cast("bigint"))


def format_identifier(patient_id: Column) -> Column:
    """Integer id to ``ddd-dd-dddd``, left-padded with zeros to nine digits."""
    s = F.lpad(patient_id.cast("string"), 9, "0")
    return F.concat_ws("-", F.substring(s, 1, 3), F.substring(s, 4, 2), F.substring(s, 6, 4))
