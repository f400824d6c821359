"""Test helpers, mainly for comparing results as multisets of rows."""

from collections import Counter
from contextlib import contextmanager

import duckdb

from surgewatch.schemas import TABLE_SCHEMAS


def to_multiset(rows):
    """Convert the rows of a DataFrame or a list to a multiset of plain tuples."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def connect_duckdb_warehouse(warehouse_dir):
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(f"{warehouse_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def snapshot_files(directory):
    """Map every file under `directory` to its contents, for checking that a rerun is idempotent."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
