"""Idempotent inserts into a database table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from surgewatch.plans.workspace import checkpoint
from surgewatch.sources.tables import Table


@dataclass(frozen=True)
class KeyedTable:
    """A table with a primary key, typically accessed over JDBC, that can be used in place of a `BatchFolder`.

    The `generated` columns are omitted from inserts so that the database populates them.
    """

    spark: SparkSession
    table: Table
    schema: str
    key: Sequence[str]
    generated: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.table.read(self.spark, self.schema)

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Insert the rows whose key is not yet in the table. Retries are deduplicated by key, not by batch name."""
        new_rows = df.join(self.read(), list(self.key), "left_anti")
        # Checkpoint so that the read finishes before the insert starts; otherwise the two could deadlock.
        self.table.write(checkpoint(new_rows).drop(*self.generated))
