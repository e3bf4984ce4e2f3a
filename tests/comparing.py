"""Compares Spark results with DuckDB's, as multisets and with a tolerance for doubles."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def assert_matches_sql(
    result: DataFrame | pa.Table, conn: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that ``result`` matches the query's column names, types and rows, in any row order."""
    conn.register(
        "actual", result.toArrow() if isinstance(result, DataFrame) else result
    )
    conn.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {query}")
    columns = _columns(conn, "expected")
    assert _columns(conn, "actual") == columns

    exact_cols = [f'"{name}"' for name, dtype in columns if dtype != "DOUBLE"]
    double_cols = [f'"{name}"' for name, dtype in columns if dtype == "DOUBLE"]
    actual, expected = (
        conn.sql(
            f"FROM {name} ORDER BY {', '.join(exact_cols + double_cols)}"
        ).to_arrow_table()
        for name in ("actual", "expected")
    )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    for name, dtype in columns:
        if dtype == "DOUBLE":
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-14,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )


def _columns(conn: duckdb.DuckDBPyConnection, table: str) -> list[tuple[str, str]]:
    return [row[:2] for row in conn.execute(f"DESCRIBE {table}").fetchall()]
