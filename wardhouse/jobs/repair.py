"""Repair legacy dimensions by deduplicating rows and fixing gaps and overlaps in SCD history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lead, lit, struct

from wardhouse.jobs.star import DIMENSION_TABLES, Dimensions
from wardhouse.operators.hot_keys import with_group_totals
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.sources.store import Transaction
from wardhouse.tables import DIM_DIAGNOSIS, SURVIVING_KEYS


def repair_dimensions(transaction: Transaction, existing_dims: Dimensions) -> DataFrame:
    """Write the repaired dimensions and return the stored mapping from old to surviving keys.

    Among versions that differ only in surrogate key, `end_date` and `is_current`, the latest is
    kept. Each remaining version ends when the next starts, and the last one for each business key
    is marked current. The repair is idempotent.
    """
    key_mappings = []
    for name, table, df in zip(existing_dims._fields, DIMENSION_TABLES, existing_dims):
        key, business_key = df.columns[:2]
        repair_fn = (
            _deduplicate_diagnoses if table is DIM_DIAGNOSIS else _repair_scd_versions
        )
        mapped = transaction.scratch.materialize(repair_fn(df, key, business_key))
        transaction.replace(table, mapped.filter(f"{key} = kept_sk"))
        key_mappings.append(
            mapped.selectExpr(
                "*",
                f"'{name.upper()}' AS dimension",
                f"{key} AS old_sk",
                f"{business_key} AS business_id",
                f"if({key} != kept_sk, 'MERGED', if(redated, 'REDATED', 'KEPT')) AS action",
            )
        )
    return transaction.replace(SURVIVING_KEYS, union_all(key_mappings))


def _deduplicate_diagnoses(rows: DataFrame, key: str, name: str) -> DataFrame:
    surviving_key = F.max(struct("chronic_flag", key))[key]
    return with_group_totals(
        rows, [name], key, kept_sk=surviving_key, redated=lit(False)
    )


def _repair_scd_versions(rows: DataFrame, key: str, business_key: str) -> DataFrame:
    versions = rows.withColumn(
        "copy", struct(*rows.drop(key, "end_date", "is_current").columns)
    )
    sort_key = struct("start_date", isnull("end_date").alias("open"), "end_date", key)
    version_window = Window.partitionBy(f"copy.{business_key}").orderBy("last")
    deduplicated = versions.groupBy("copy").agg(F.max(sort_key).alias("last"))
    end_dates = deduplicated.select(
        "copy",
        col(f"last.{key}").alias("kept_sk"),
        lead("last.start_date").over(version_window).alias("ends"),
    )
    is_redated = expr("NOT (end_date <=> ends AND is_current = isnull(ends))")
    mapped = (
        lookup_join(versions, end_dates, ["copy"])
        .withColumn("redated", is_redated)
        .drop("copy")
    )
    return mapped.withColumns({"end_date": col("ends"), "is_current": isnull("ends")})
