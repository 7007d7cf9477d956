"""Queries that replay the extract's raw rows through the streams and return the live tables.

Rows are loaded in increments, and the stream is stopped and resumed between increments.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardhouse import tables
from wardhouse.feeds import APPOINTMENTS, BILLING, PATIENTS, Feed
from wardhouse.queries.inputs import (
    create_scratch_raw_tables,
    create_scratch_store,
    raw_feeds,
)
from wardhouse.settings import Settings
from wardhouse.sources.raw import RawTables
from wardhouse.sources.store import TableStore
from wardhouse.streaming import live

_NUM_INCREMENTS = 2
