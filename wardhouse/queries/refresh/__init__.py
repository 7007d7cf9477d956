"""End-to-end warehouse queries: initial load from files, incremental refresh and recovery."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.clock import to_utc_date, truncate_to_minute
from wardhouse.jobs.star import read_denormalized_fact, find_changed_patient_keys
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.plans.cleaning import RawRows
from wardhouse.queries.inputs import RUN_AT, unpack_landing_folder, raw_feeds
from wardhouse.schema import Table
from wardhouse.session import run_in_parallel
from wardhouse.settings import Settings
from wardhouse.sources.scratch import materialize, create_scratch_folder
from wardhouse.sources.store import Snapshot
from wardhouse.tables import CONSUMED_FILES, DIM_DATE, FACT_BY_BUSINESS_KEYS

_VIEW_AGGREGATES = {
    "kpi_patient_360": "sum(total_visits)",
    "kpi_risk_index": "count_if(risk_level = 'HIGH')",
    "kpi_revenue": "sum(total_revenue)",
    "kpi_noshows": "sum(total_appointments)",
    "kpi_patient_detail": "sum(billing_amount)",
    "kpi_billing_risk": "count_if(risk = 'HIGH')",
    "kpi_revenue_by_month": "sum(rev)",
    "kpi_missed_by_doctor": "sum(missed)",
}
