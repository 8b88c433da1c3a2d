"""Declared schemas and constraints of the clinical source system.

Identifiers are 64-bit, money is decimal(12,2), calendar dates are dates and
admission and discharge times are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
D, TS, M = T.DateType(), T.TimestampNTZType(), T.DecimalType(12, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_PATIENT_COLS = [("patient_id", L), ("first_name", S), ("last_name", S),
                 ("date_of_birth", D), ("gender", S), ("mrn", S)]
_PROVIDER_COLS = [("provider_id", L), ("first_name", S), ("last_name", S),
                  ("credential", S), ("specialty_id", L), ("department_id", L)]

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "specialties": _schema(("specialty_id", L), ("specialty_name", S), ("specialty_code", S)),
    "departments": _schema(("department_id", L), ("department_name", S), ("floor", I), ("capacity", I)),
    "diagnoses": _schema(("diagnosis_id", L), ("icd10_code", S), ("icd10_description", S)),
    "procedures": _schema(("procedure_id", L), ("cpt_code", S), ("cpt_description", S)),
    "patients": _schema(*_PATIENT_COLS),
    "patient_updates": _schema(*_PATIENT_COLS, ("changed_at", TS)),
    "providers": _schema(*_PROVIDER_COLS),
    "provider_updates": _schema(*_PROVIDER_COLS, ("changed_at", TS)),
    "encounters": _schema(("encounter_id", L), ("patient_id", L), ("provider_id", L),
                          ("encounter_type", S), ("encounter_date", TS),
                          ("discharge_date", TS), ("department_id", L)),
    "encounter_diagnoses": _schema(("encounter_diagnosis_id", L), ("encounter_id", L),
                                   ("diagnosis_id", L), ("diagnosis_sequence", I)),
    "encounter_procedures": _schema(("encounter_procedure_id", L), ("encounter_id", L),
                                    ("procedure_id", L), ("procedure_date", D)),
    "billing": _schema(("billing_id", L), ("encounter_id", L), ("claim_amount", M),
                       ("allowed_amount", M), ("claim_date", D), ("claim_status", S)),
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)

# Primary key of each table. The change feeds are keyed by entity and time.
PRIMARY_KEYS: dict[str, list[str]] = {
    "specialties": ["specialty_id"],
    "departments": ["department_id"],
    "diagnoses": ["diagnosis_id"],
    "procedures": ["procedure_id"],
    "patients": ["patient_id"],
    "patient_updates": ["patient_id", "changed_at"],
    "providers": ["provider_id"],
    "provider_updates": ["provider_id", "changed_at"],
    "encounters": ["encounter_id"],
    "encounter_diagnoses": ["encounter_diagnosis_id"],
    "encounter_procedures": ["encounter_procedure_id"],
    "billing": ["billing_id"],
}

# Tables whose extracts carry exactly one row per primary key (code tables and
# the provider roster); the others may repeat a row verbatim and are
# deduplicated on their key before use.
ONE_ROW_PER_KEY = {"specialties", "departments", "diagnoses", "procedures", "providers"}

# Code tables: fixed code sets (specialties, departments, ICD-10 and CPT
# entries) whose size does not grow with activity. Only these, and tables
# bounded by a parameter, are ever broadcast explicitly; everything that grows
# with the data is left to adaptive execution, which broadcasts a side only
# after measuring it below the configured threshold.
CODE_TABLES = {"specialties", "departments", "diagnoses", "procedures"}

# Declared foreign keys of the source schema: (child, column, parent, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("providers", "specialty_id", "specialties", "specialty_id"),
    ("providers", "department_id", "departments", "department_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("encounter_diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("encounter_diagnoses", "diagnosis_id", "diagnoses", "diagnosis_id"),
    ("encounter_procedures", "encounter_id", "encounters", "encounter_id"),
    ("encounter_procedures", "procedure_id", "procedures", "procedure_id"),
    ("billing", "encounter_id", "encounters", "encounter_id"),
]

# Declared maximum string lengths (characters) of the source columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "specialties": {"specialty_name": 100, "specialty_code": 10},
    "departments": {"department_name": 100},
    "diagnoses": {"icd10_code": 10, "icd10_description": 200},
    "procedures": {"cpt_code": 10, "cpt_description": 200},
    "patients": {"first_name": 100, "last_name": 100, "gender": 1, "mrn": 20},
    "providers": {"first_name": 100, "last_name": 100, "credential": 20},
    "encounters": {"encounter_type": 50},
    "billing": {"claim_status": 50},
}

# Declared unique keys beyond the primary keys.
UNIQUE_KEYS: dict[str, list[str]] = {"patients": ["mrn"]}
