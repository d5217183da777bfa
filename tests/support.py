"""Helpers for building small tables and comparing results."""

import math
import os
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from giftloom.runtime import build_session, create_local_df
from giftloom.sources import schemas
from giftloom.sources.inputs import Inputs

AS_OF = datetime(2020, 11, 1, 10)


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a small local SparkSession that retries failed tasks, as a cluster would.

    The session time zone has a DST transition on the ``AS_OF`` date, which must not affect any result.
    """
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Test tables are too small to justify the overhead of the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("giftloom-tests", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def sample_data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (0,) if value is None else (1, value)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows into a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if pair[0] != pair[1] and not _is_close(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def write_tables(spark: SparkSession, folder: Path, **tables: list[tuple]) -> Inputs:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_local_df(spark, tables.pop(name, []), schema).toArrow(),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return Inputs(spark, str(folder))


def at(text: str) -> datetime:
    """Parse a month, day and optional time as a datetime in 2020, e.g. ``at("11-01 10:00")``."""
    return datetime.fromisoformat(f"2020-{text}")


def day(text: str) -> date:
    return at(text).date()


def event(
    name: str, account_id: int | None, time: str, filed: str | None = None
) -> tuple:
    return account_id, at(time), day(filed or time), name, None, None, None


def login(account_id: int | None, time: str, filed: str | None = None) -> tuple:
    return event("login", account_id, time, filed)


def payment(account_id: int | None, time: str, filed: str | None = None) -> tuple:
    return event("order_finish", account_id, time, filed)


def purchase(
    account_id: int | None,
    gain: str | None,
    route: str | None = "shop",
    time: str = "09-01",
    paid: int | None = 0,
) -> tuple:
    return account_id, at(time), day(time), "diamond_consume", route, gain, paid


def make_events_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.GAME_EVENTS)


def with_line_numbers(*rows: tuple) -> list[tuple]:
    """Prepend a 1-based ``line_no`` to each spreadsheet row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]
