"""Access tables and streams through any Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from surgewatch.functions.times import as_utc, epoch_millis

# Formats that accept an explicit read schema; all other connectors provide their own.
_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


@dataclass(frozen=True)
class Table:
    """A table's location, connector settings and column name mapping.

    Attributes:
        path: Folder or file, for file formats.
        format: A Spark connector such as "parquet", "jdbc" or "kafka".
        options: The connector's options.
        columns: Mapping from canonical column names to the table's physical names, where they differ.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the table without renaming or casting columns."""
        return spark.read.load(self.path, self.format, **self.options)

    def read(
        self, spark: SparkSession, schema: str, streaming: bool = False
    ) -> DataFrame:
        """Read the columns in `schema`, converted to their canonical names and types."""
        target_schema = StructType.fromDDL(schema)
        source_schema = StructType(
            [StructField(self._own_name(f.name), f.dataType) for f in target_schema]
        )
        reader = spark.readStream if streaming else spark.read
        read_schema = source_schema if self.format in _FILE_FORMATS else None
        df = reader.load(self.path, self.format, read_schema, **self.options)
        df = df.select(*(f"`{name}`" for name in source_schema.names)).toDF(
            *target_schema.names
        )
        if [f.dataType for f in df.schema] == [f.dataType for f in target_schema]:
            return df
        return _convert_timestamps_to_ntz(df).select(
            *(F.col(f.name).cast(f.dataType) for f in target_schema)
        )

    def write(self, df: DataFrame) -> None:
        """Append `df`, mapping canonical column names to the table's physical names."""
        renamed_df = df.toDF(*map(self._own_name, df.columns))
        renamed_df.write.save(self.path, self.format, "append", **self.options)

    def _own_name(self, name: str) -> str:
        return self.columns.get(name, name)


def table_to_events(df: DataFrame, source_column: str, time_column: str) -> DataFrame:
    """Convert a table to events (eoi_id, time_ms). `time_column` may hold timestamps or epoch milliseconds."""
    events = _convert_timestamps_to_ntz(
        df.select(
            F.col(source_column).cast("string").alias("eoi_id"),
            F.col(time_column).alias("moment"),
        )
    )
    is_timestamp = isinstance(events.schema["moment"].dataType, TimestampNTZType)
    time_ms = epoch_millis("moment") if is_timestamp else F.col("moment").cast("bigint")
    return events.select("eoi_id", time_ms.alias("time_ms"))


def _convert_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    timestamp_columns = [
        f.name for f in df.schema if isinstance(f.dataType, TimestampType)
    ]
    return df.withColumns({name: as_utc(name) for name in timestamp_columns})
