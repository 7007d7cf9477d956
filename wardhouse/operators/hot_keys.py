"""Joins that stay balanced when one key holds a large share of the rows.

A key's rows are dealt over lanes by a second column, and what they look up is copied to just the
lanes that hold any of them. An ordinary key is therefore hardly copied at all, and a hot one is
split without being known beforehand and whatever the session's settings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "wardhouse.broadcast.maxBytes"

_DEFAULT_BROADCAST_LIMIT = 10 << 20
_BYTES_PER_FIELD = 24
# One for each bit of the mask that records which lanes a key occupies.
_NUM_SALTS = 64


def fits_broadcast(table: DataFrame, payload_bytes: Column | None = None) -> bool:
    """Measure whether `table` is within the session's `wardhouse.broadcast.maxBytes` (10 MB).

    This runs a job, so pass a stored table. `payload_bytes` is the size of a row's strings and
    arrays, if it has any.
    """
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = lit(_BYTES_PER_FIELD * (len(table.columns) + 1))
    if payload_bytes is not None:
        row_bytes += coalesce(payload_bytes.cast("bigint"), lit(0))
    return (table.select(F.sum(row_bytes)).first()[0] or 0) < int(limit)


def broadcast_if_small(
    table: DataFrame, payload_bytes: Column | None = None
) -> DataFrame:
    """`table`, marked for broadcast if it `fits_broadcast`. For joins without a hot key."""
    return broadcast(table) if fits_broadcast(table, payload_bytes) else table


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    payload_bytes: Column | None = None,
) -> DataFrame:
    """Inner-join `rows`, in which a key may be hot, to a stored `table`, in which none is.

    A small table is broadcast. Otherwise a key's rows are split by their values of `spread_by`.
    """
    if fits_broadcast(table, payload_bytes):
        return rows.join(broadcast(table), list(keys))
    dealt = _add_salt(rows, spread_by)
    wanted = dealt.groupBy(*keys).agg(_salt_bitmask())
    return _join_on_salted_key(dealt, wanted.join(table, list(keys)), keys)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **totals: Column
) -> DataFrame:
    """Add aggregates of each row's group, as a window would, without gathering the group.

    Rows with a null key are dropped, and so are groups whose totals fail the condition `having`.
    """
    dealt = _add_salt(rows, spread_by)
    named = [total.alias(name) for name, total in totals.items()]
    groups = dealt.groupBy(*keys).agg(_salt_bitmask(), *named).filter(having)
    return _join_on_salted_key(dealt, groups, keys)


def _add_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        "_lane", pmod(xxhash64(spread_by), lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _lane))").alias("_lanes")


def _join_on_salted_key(
    dealt: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lanes = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda lane: bit_get("_lanes", lane) == 1
    )
    copies = groups.withColumn("_lane", explode(lanes)).drop("_lanes")
    return dealt.join(copies, [*keys, "_lane"]).drop("_lane")
