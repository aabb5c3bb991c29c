"""Test helpers for writing small Parquet tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.tables import SCHEMAS

NEW_YORK = ZoneInfo("America/New_York")
MINUTE = timedelta(minutes=1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def new_york(text: str) -> datetime:
    return (
        datetime.fromisoformat(text).replace(tzinfo=NEW_YORK).astimezone(timezone.utc)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are written as null."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
        )
    return str(folder)


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def query_records(folder: str, sql: str) -> list[SimpleNamespace]:
    """Run a DuckDB query and return its rows as ``SimpleNamespace`` records."""
    return [SimpleNamespace(**row) for row in run_duckdb(folder, sql).to_pylist()]


def group_records(rows: Iterable, *keys: str) -> dict:
    """Group rows by the given attributes, preserving input order."""
    groups = {}
    for row in rows:
        key = tuple(getattr(row, name) for name in keys)
        groups.setdefault(key[0] if len(keys) == 1 else key, []).append(row)
    return groups


def collect_rows(df: DataFrame, *order_by: str) -> list[SimpleNamespace]:
    """Collect a DataFrame as ``SimpleNamespace`` records, sorted by the ``order_by`` columns if given."""
    table = df.toArrow()
    return [
        SimpleNamespace(**row)
        for row in (
            table.sort_by([(c, "ascending") for c in order_by]) if order_by else table
        ).to_pylist()
    ]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [getattr(row, column) for row in collect_rows(df, *(order_by or [column]))]


def _find_mismatches(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if pa.types.is_list(actual.type):
        length_mismatches = _find_mismatches(
            pc.list_value_length(actual), pc.list_value_length(expected), 0
        )
        if len(length_mismatches):
            return length_mismatches
        return pc.list_parent_indices(actual).to_numpy()[
            _find_mismatches(
                pc.list_flatten(actual), pc.list_flatten(expected), tolerance
            )
        ]
    if pa.types.is_floating(actual.type):
        equal = pc.less_equal(
            pc.abs(pc.subtract(actual, expected)),
            pc.multiply(pc.add(pc.abs(expected), 0.1), tolerance),
        )
    else:
        equal = pc.equal(actual, expected)
    null_safe_equal = pc.or_(
        pc.fill_null(equal, False), pc.and_(pc.is_null(actual), pc.is_null(expected))
    )
    return np.flatnonzero(~null_safe_equal.to_numpy())


def assert_same(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Sequence[Mapping],
    key: Sequence[str] | None = None,
    tolerance: float = 1e-8,
) -> None:
    """Assert that two tables contain the same rows, ignoring row order.

    Rows are matched on ``key``, which defaults to all columns that are neither floating-point nor lists.
    """
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (result, expected)
    )
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    else:
        expected = pa.Table.from_pylist(list(expected), schema)
    key = key or [
        f.name
        for f in schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    actual, expected = (
        side.cast(schema).sort_by([(name, "ascending") for name in key])
        for side in (actual, expected)
    )
    if actual.num_rows != expected.num_rows:
        actual_keys, expected_keys = (
            {tuple(row.values()) for row in side.select(key).to_pylist()}
            for side in (actual, expected)
        )
        extra = list(actual_keys - expected_keys)[:3]
        missing = list(expected_keys - actual_keys)[:3]
        raise AssertionError(
            f"{actual.num_rows} rows, not {expected.num_rows}: extra {extra}, missing {missing}"
        )
    for name in schema.names:
        mismatches = _find_mismatches(actual[name], expected[name], tolerance)
        if len(mismatches):
            actual_rows, expected_rows = (
                side.select(list(dict.fromkeys([*key, name])))
                .take(mismatches[:2])
                .to_pylist()
                for side in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {len(mismatches)} of {actual.num_rows} rows: {actual_rows}, not {expected_rows}"
            )
