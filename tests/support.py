"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.sources.tables import TABLE_SCHEMAS

# 2024-01-01 00:00:00 UTC.
T = 1_704_067_200.0


def at(seconds: float) -> datetime:
    """Convert Unix seconds to a naive UTC datetime, matching the timestamps returned by `rows`."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def create_arrow_table(
    records: Iterable[Sequence], schema: StructType | str
) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )


def create_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(records, schema))


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _records(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, record))
        for record in zip(*(column.to_pylist() for column in table.columns))
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect `df` as plain tuples, preserving row order."""
    return _records(df.toArrow())


def _sort_key(record: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in record if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.17e}" for value in record if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=0, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by 1e-12, and NaN equals NaN."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, _records(table)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def list_data_files(folder: Path | str) -> list[Path]:
    """List the part files under `folder` recursively, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, omitting AQE's initial plans for the query and subqueries."""
    df.collect()
    final_plan_lines, initial_plan_depth = [], None
    for line in (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
        .splitlines()
    ):
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
        if initial_plan_depth is None:
            final_plan_lines.append(line)
    return "\n".join(final_plan_lines)
