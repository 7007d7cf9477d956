"""Table definitions, excluding the raw and validated tables derived from each `Feed`."""

from wardhouse.feeds import APPOINTMENTS, BILLING
from wardhouse.functions.measures import MONEY_TYPE
from wardhouse.schema import Table

_VALIDITY_COLUMNS = {"start_date": "date", "end_date": "date", "is_current": "boolean"}
_MEASURE_COLUMNS = {
    "appointment_count": "bigint",
    "no_show_count": "bigint",
    "billing_amount": MONEY_TYPE,
}

CORRECTED_APPOINTMENTS = Table(
    "validated",
    "corrected_appointments",
    {
        **APPOINTMENTS.validated_table.columns,
        "first_status": "string",
        "deliveries": "bigint",
    },
)

CORRECTED_BILLING = Table(
    "validated",
    "corrected_billing",
    {
        **BILLING.validated_table.columns,
        "amount": MONEY_TYPE,
        "first_amount": MONEY_TYPE,
        "adjustment": "decimal(13,2)",
    },
)

DIM_PATIENT = Table(
    "curated",
    "dim_patient",
    {
        "patient_sk": "bigint",
        "patient_id": "string",
        "name": "string",
        "gender": "string",
        "age": "bigint",
        "city": "string",
        **_VALIDITY_COLUMNS,
    },
    bucket_key="patient_id",
)

DIM_PATIENT_HISTORY = Table(
    "curated",
    "dim_patient_history",
    {
        "patient_sk": "bigint",
        "patient_id": "string",
        "version_no": "int",
        **DIM_PATIENT.columns,
    },
)

DIM_DOCTOR = Table(
    "curated",
    "dim_doctor",
    {
        "doctor_sk": "bigint",
        "doctor_id": "string",
        "doctor_name": "string",
        "specialization": "string",
        **_VALIDITY_COLUMNS,
    },
)

DIM_DIAGNOSIS = Table(
    "curated",
    "dim_diagnosis",
    {"diagnosis_sk": "bigint", "disease_name": "string", "chronic_flag": "string"},
)

DIM_DATE = Table(
    "curated",
    "dim_date",
    {
        "date_sk": "int",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
        "weekday": "string",
    },
)

FACT_HEALTHCARE = Table(
    "curated",
    "fact_healthcare",
    {
        "fact_sk": "bigint",
        "patient_sk": "bigint",
        "doctor_sk": "bigint",
        "date_sk": "int",
        "diagnosis_sk": "bigint",
        **_MEASURE_COLUMNS,
    },
    bucket_key="patient_sk",
)

FACT_BY_BUSINESS_KEYS = Table(
    "curated",
    "fact_by_business_keys",
    {
        "patient_id": "string",
        "doctor_id": "string",
        "date_sk": "int",
        "disease_name": "string",
        **_MEASURE_COLUMNS,
    },
)

FACT_CHANGES = Table(
    "curated",
    "fact_changes",
    {**FACT_BY_BUSINESS_KEYS.columns, "change_type": "string"},
)

SURVIVING_KEYS = Table(
    "control",
    "surviving_keys",
    {
        "dimension": "string",
        "old_sk": "bigint",
        "business_id": "string",
        "kept_sk": "bigint",
        **_VALIDITY_COLUMNS,
        "action": "string",
    },
)

ERROR_LOG = Table(
    "control",
    "error_log",
    {
        "table_name": "string",
        "error_type": "string",
        "record_data": "variant",
        "error_time": "timestamp",
    },
)

ANOMALY_LOG = Table(
    "control",
    "anomaly_log",
    {
        "anomaly_type": "string",
        "record_id": "string",
        "description": "string",
        "detected_at": "timestamp",
    },
)

CONSUMED_FILES = Table(
    "control",
    "consumed_files",
    {
        "feed": "string",
        "source_file": "string",
        "load_ts": "timestamp",
        "row_count": "bigint",
    },
)

RETRACTED_FILES = Table(
    "control", "retracted_files", {"feed": "string", "source_file": "string"}
)

BATCH_HISTORY = Table(
    "control",
    "batch_history",
    {
        "batch_start": "timestamp",
        "feed": "string",
        "row_count": "bigint",
        "file_count": "bigint",
        "new_keys": "bigint",
        "error_rows": "bigint",
    },
)

REJECTED_LINES = Table(
    "control",
    "rejected_lines",
    {
        "path": "string",
        "line_no": "bigint",
        "feed": "string",
        "reason": "string",
        "line": "string",
    },
)

PATIENT_SKETCHES = Table(
    "analytics",
    "patient_sketches",
    {
        "specialization": "string",
        "year": "int",
        "month": "int",
        "appointments": "bigint",
        "patients": "binary",
    },
)

PATIENT_CHANGES = Table(
    "analytics",
    "patient_changes",
    {
        "patient_id": "string",
        "load_ts": "timestamp",
        "change_type": "string",
        "old_name": "string",
        "old_age": "decimal(38,0)",
        "old_city": "string",
        "new_name": "string",
        "new_age": "decimal(38,0)",
        "new_city": "string",
    },
)

ERROR_RATES = Table(
    "analytics",
    "error_rates",
    {
        "table_name": "string",
        "load_date": "date",
        "row_count": "bigint",
        "error_rows": "bigint",
        "missing_id_rows": "bigint",
        "error_rate": "decimal(5,2)",
    },
)

DOCTOR_DAYS = Table(
    "analytics",
    "doctor_days",
    {"doctor_id": "string", "appointment_date": "date", "booked": "bigint"},
    bucket_key="appointment_date",
)

OVERLOAD_ALERTS = Table(
    "analytics",
    "overload_alerts",
    {
        "doctor_id": "string",
        "appointment_date": "date",
        "raised_at": "timestamp",
        "appointments_at_alert": "bigint",
    },
)

PATIENT_DAYS = Table(
    "analytics",
    "patient_days",
    {
        "patient_id": "string",
        "visit_date": "date",
        "appointments": "bigint",
        "bills": "bigint",
        "billed": "double",
        "first_visit_at": "timestamp",
        "first_bill_at": "timestamp",
    },
    bucket_key="visit_date",
)

VISIT_BILL_MATCHES = Table(
    "analytics",
    "visit_bill_matches",
    {
        "patient_id": "string",
        "visit_date": "date",
        "appointments": "bigint",
        "bills": "bigint",
        "billed": "double",
        "matched_at": "timestamp",
    },
    bucket_key="visit_date",
)

MONTHLY_BILLING = Table(
    "analytics",
    "monthly_billing",
    {
        "year": "int",
        "month": "int",
        "bills": "bigint",
        "billed": "double",
        "high_bills": "bigint",
        "last_load_ts": "timestamp",
    },
)

STAR_TABLES = (DIM_PATIENT, DIM_DOCTOR, DIM_DIAGNOSIS, DIM_DATE, FACT_HEALTHCARE)
CONTROL_TABLES = (ERROR_LOG, ANOMALY_LOG, CONSUMED_FILES)
