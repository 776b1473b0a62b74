"""Declared schemas of the raw source tables; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _DT = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MEASUREMENTS = _schema(("person_id", _L), ("snapshot", _DT), ("age", _I), ("height_cm", _D), ("weight_kg", _D))
CONTACT_INFO = _schema(("person_id", _L), ("snapshot", _DT), ("phone_no", _S), ("address", _S))
VA_RX = _schema(("patient_id", _L), ("visit_date", _DT), ("age", _D), ("height_cm", _D), ("weight_kg", _D),
                ("medication", _S), ("dose", _D), ("dose_unit", _S), ("duration", _I), ("duration_unit", _S))
CMS_RX = _schema(("patient_id", _S), ("medication", _S), ("dose_unit", _S), ("dose", _D), ("duration", _I),
                 ("duration_unit", _S), ("visit_date", _DT))
ICD_DIAGNOSES = _schema(("row_index", _L), ("patient_id", _L), ("icd_code", _S), ("age", _I))
ICD_CODES = _schema(("code", _S), ("version", _I), ("long_descr", _S), ("short_descr", _S))
SURVEY_ITEMS = [f"ptsd_q{i}" for i in range(1, 21)]
SURVEY_RESPONSES = _schema(("uid", _S), *[(c, _I) for c in SURVEY_ITEMS], ("phq_q9", _D), ("age", _D),
                           ("months_since_dx", _D), ("alc_abuse", _D), ("beck_anxiety", _D), ("income_cat", _S),
                           ("social_support", _D), ("ptsd_rx", _S))
FORMULARY = _schema(("med_name", _S), ("note", _S), ("emergency_status", _S))
MACHINE_DEPARTMENTS = _schema(("machine_id", _I), ("department", _S))
DISPENSE_LOG = _schema(("transaction_id", _S), ("machine", _I), ("day", _DT), ("medication", _S), ("txn_type", _S),
                       ("amt_remaining", _I), ("seq", _L))
AE_ARCHIVE_LINES = _schema(("archive", _S), ("member", _S), ("line_no", _L), ("line", _S))

TABLES: dict[str, T.StructType] = {
    "measurements": MEASUREMENTS,
    "contact_info": CONTACT_INFO,
    "va_rx": VA_RX,
    "cms_rx": CMS_RX,
    "icd_diagnoses": ICD_DIAGNOSES,
    "icd_codes": ICD_CODES,
    "survey_responses": SURVEY_RESPONSES,
    "formulary": FORMULARY,
    "machine_departments": MACHINE_DEPARTMENTS,
    "dispense_log": DISPENSE_LOG,
    "ae_archive_lines": AE_ARCHIVE_LINES,
}
