"""Queries for the anomaly log and per-rule detail reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import APPOINTMENTS, BILLING, MEDICAL, PATIENTS
from wardhouse.queries.inputs import RUN_AT, create_scratch_store, validated
from wardhouse.tables import ANOMALY_LOG
