"""Table definitions: warehouse layer, name and column schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A named table in a warehouse layer. `columns` maps names to SQL types, in order.

    A table with a `bucket_key` can be hash-bucketed by that column.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    bucket_key: str | None = None

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns from `df` and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame the optimizer can prune, so initial loads skip merge joins."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
