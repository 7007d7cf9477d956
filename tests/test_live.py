"""Tests for live tables under different micro-batch boundaries and after batch replay."""

from contextlib import contextmanager

import pytest

from tests.support import at, to_multiset, raw, rows
from wardhouse import tables
from wardhouse.feeds import APPOINTMENTS
from wardhouse.queries.inputs import raw_feeds
from wardhouse.sources.store import TableStore
from wardhouse.streaming import live


class FailAfterCommitStore(TableStore):
    """A store that commits a transaction, then fails before the stream checkpoints the batch."""

    @contextmanager
    def transaction(self):
        with super().transaction() as transaction:
            yield transaction
        raise RuntimeError("died after publishing")


class ReadTrackingStore(TableStore):
    """A store that records every folder opened for reading."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.opened: set[str] = set()

    def read_folders(self, table, names):
        self.opened.update(names)
        return super().read_folders(table, names)

    def folders(self) -> set[str]:
        return {
            name
            for entry in self.snapshot().tables.values()
            for name in entry["folders"]
        }


def test_overload_alert_fires_once_on_sixth_appointment(spark, raw_tables, store):
    def ingest_and_get_alerts(ids: str, day: int):
        visits = [(key, "P1", None, "2020-01-01", None, None, at(day)) for key in ids]
        raw_tables.append(APPOINTMENTS, raw(spark, APPOINTMENTS, *visits))
        live.start_overload_alerts(raw_tables, store).awaitTermination()
        return rows(
            store.read(tables.OVERLOAD_ALERTS),
            "doctor_id",
            "raised_at",
            "appointments_at_alert",
        )

    assert ingest_and_get_alerts("abcde", day=0) == to_multiset([])
    assert ingest_and_get_alerts("efg", day=1) == to_multiset([(None, at(1), 7)])
    assert ingest_and_get_alerts("hijklm", day=2) == to_multiset([(None, at(1), 7)])
