"""Idempotent, atomic writes to output folders.

Spark writes to a hidden staging folder, which is then renamed. Nothing is ever overwritten or deleted. Like Spark's
own streaming checkpoints, this requires a file system with atomic renames and a single writer per folder.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.plans.workspace import checkpoint, resolve_hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_once(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` to `path` atomically, unless the path already exists."""
    if not exists(df.sparkSession, path):
        with staged(df.sparkSession, path) as staging_path:
            df.write.save(staging_path, file_format, partitionBy=list(partition_by))


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` if the block succeeds."""
    staging_path = f"{resolve_hadoop_path(spark, path)[1].getParent().toString()}/.staging-{uuid.uuid4().hex}"
    yield staging_path
    _rename(spark, staging_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file without running a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def find_last_path_number(spark: SparkSession, get_path: Callable[[int], str]) -> int:
    """Return the highest existing path number, or 0 if there is none.

    Paths must be numbered from 1 without gaps. Uses exponential search to avoid a directory listing.
    """
    last_found, step = 0, 1
    while exists(spark, get_path(last_found + step)):
        last_found, step = last_found + step, 2 * step
    while step := step // 2:
        last_found += step * exists(spark, get_path(last_found + step))
    return last_found


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, counting duplicates and ignoring order."""
    signed_df = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    return (
        signed_df.groupBy(*left.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign <> 0")
        .isEmpty()
    )


def format_batch_name(number: int) -> str:
    """Zero-pad a batch number so that names sort in numeric order."""
    return f"{number:012d}"


@dataclass(frozen=True)
class BatchFolder:
    """An append-only table partitioned by `batch=<name>`. Appending an existing batch name is a no-op."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def create(self) -> str:
        """Create the folder if needed, so that an empty table can be read, and return its path."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        fs.mkdirs(hadoop_path)
        return self.path

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch unless it already exists."""
        write_once(df, self._folder(batch), self.file_format, self.partition_by)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> str | None:
        """Append rows with new keys as the next batch. Return its name, or None if no batch was written."""
        batch_number = self.next_number()
        if batch_number:
            df = checkpoint(df.join(self.read(), list(key_columns), "left_anti"))
            if df.isEmpty():
                return None
        self.append(df, format_batch_name(batch_number))
        return format_batch_name(batch_number)

    def next_number(self) -> int:
        """Return the next batch number without listing the folder. Assumes consecutive numbering from 0."""
        return find_last_path_number(
            self.spark, lambda count: self._folder(format_batch_name(count - 1))
        )

    def adopt(
        self, source: "BatchFolder", source_batch: str, target_batch: str
    ) -> None:
        """Move a batch that the caller has just written to another folder into this table."""
        self.create()
        _rename(self.spark, source._folder(source_batch), self._folder(target_batch))

    def has(self, batch: str) -> bool:
        """Return whether a batch exists."""
        return exists(self.spark, self._folder(batch))

    def batches(self) -> list[str]:
        """Return all batch names in sorted order."""
        return _list_partition_values(self.spark, self.path, "batch")

    def read(self, batch: str | None = None) -> DataFrame:
        """Read one batch, or all existing batches if none is given."""
        path = self.create() if batch is None else self._folder(batch)
        return self.spark.read.load(path, self.file_format, self.schema).drop("batch")

    def stream(self) -> DataFrame:
        """Read the table as a stream. A batch is never split across micro-batches."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return reader.load(self.create(), self.file_format, self.schema)

    def _folder(self, batch: str) -> str:
        return f"{self.path}/batch={batch}"


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table that publishes each update as a new `version=<n>` snapshot. Readers use the latest."""

    spark: SparkSession
    path: str

    def versions(self) -> range:
        """Return all version numbers, oldest first."""
        return range(
            find_last_path_number(self.spark, lambda count: self._folder(count - 1))
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self.spark.read.parquet(self._folder(versions[-1]))

    def publish(self, df: DataFrame) -> None:
        """Write `df` as a new snapshot, unless it matches the latest one."""
        versions = self.versions()
        if not versions or not have_same_rows(df := checkpoint(df), self.read()):
            write_once(df, self._folder(len(versions)))

    def seed(self, df: DataFrame) -> None:
        """Publish `df` if the table does not exist yet."""
        if not self.versions():
            self.publish(df)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={format_batch_name(version)}"


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table with one row per `key`. Upserts read and rewrite only the affected buckets.

    Each `version=<n>` contains the changed buckets and a manifest mapping every bucket to its latest version.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    n_buckets: int

    def version(self) -> int:
        """Return the current version, which is the number of merges that changed the table."""
        return find_last_path_number(self.spark, self._folder)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._homes(self.version()), range(self.n_buckets))

    def merge(
        self, updates_df: DataFrame, reduce_by_key: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert `updates_df`. `reduce_by_key` must reduce any mix of existing and new rows to one row per key."""
        version = self.version()
        bucket_versions = self._homes(version)
        bucket_expr = F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets))
        updates_df = checkpoint(reduce_by_key(updates_df))
        existing_df = self._read(
            bucket_versions, updates_df.agg(F.collect_set(bucket_expr)).first()[0]
        )
        merged_df = checkpoint(reduce_by_key(updates_df.unionByName(existing_df)))
        changed = (
            merged_df.subtract(existing_df.select(*merged_df.columns))
            .agg(F.collect_set(bucket_expr))
            .first()[0]
        )
        if not changed:
            return
        for bucket_id in changed:
            bucket_versions[bucket_id] = version + 1
        with staged(self.spark, self._folder(version + 1)) as staging_path:
            rewritten_df = merged_df.withColumn("bucket", bucket_expr).filter(
                F.col("bucket").isin(changed)
            )
            rewritten_df.hint("rebalance", "bucket").write.parquet(
                staging_path, partitionBy="bucket"
            )
            write_text(
                self.spark, f"{staging_path}/_buckets.json", json.dumps(bucket_versions)
            )

    def _homes(self, version: int) -> list[int]:
        if not version:
            return [0] * self.n_buckets
        bucket_versions = json.loads(
            read_text(self.spark, f"{self._folder(version)}/_buckets.json")
        )
        if len(bucket_versions) != self.n_buckets:
            raise ValueError(
                f"{self.path} has {len(bucket_versions)} buckets, not {self.n_buckets}"
            )
        return bucket_versions

    def _read(self, bucket_versions: list[int], bucket_ids: Sequence[int]) -> DataFrame:
        paths = (
            f"{self._folder(bucket_versions[i])}/bucket={i}"
            for i in bucket_ids
            if bucket_versions[i]
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={format_batch_name(version)}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = resolve_hadoop_path(spark, target)
    # Hadoop would move the folder into an existing target instead of failing.
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    )
