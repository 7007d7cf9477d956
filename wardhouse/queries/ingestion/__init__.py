"""Queries that list, load and quarantine CSV files in the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.feeds import APPOINTMENTS, BILLING, FEEDS, Feed
from wardhouse.operators.joins import union_all
from wardhouse.queries.inputs import (
    unpack_landing_folder,
    create_scratch_raw_tables,
    create_scratch_store,
)
from wardhouse.streaming.runner import await_all
