"""Compare Spark results with reference SQL run in DuckDB on the same input files."""

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from tillhouse.catalogue import with_shared_relations

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(path.stem)
    return conn


def run_reference_sql(data_dir: str, result_df: DataFrame, sql: str) -> list[tuple]:
    """Run ``sql`` on the input tables, ``facts``, ``links`` and ``result_df`` (as ``result``)."""
    with connect_duckdb(data_dir) as conn:
        conn.register("result", result_df.toArrow())
        return conn.sql(with_shared_relations(sql)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the SQL result, which may omit only surrogate keys."""
    with connect_duckdb(data_dir) as conn:
        conn.execute(f"CREATE TABLE expected AS {sql}")
        conn.register("actual", df.toArrow())
        expected = conn.table("expected")

        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        fields = [
            (column, dtype) for column, dtype in df.dtypes if column in expected.columns
        ]
        assert fields == list(zip(expected.columns, types))
        for column in set(df.columns) - set(expected.columns):
            _assert_surrogate_key(conn, column, expected.columns)

        exact_cols = [f'"{column}"' for column, dtype in fields if dtype != "double"]
        approx_cols = [f'"{column}"' for column, dtype in fields if dtype == "double"]

        def fetch_sorted(table: str, columns: list[str]) -> list[tuple]:
            order_by = ", ".join(exact_cols + approx_cols)
            return (
                conn.table(table).order(order_by).select(", ".join(columns)).fetchall()
            )

        actual_rows = fetch_sorted("actual", exact_cols)
        expected_rows = fetch_sorted("expected", exact_cols)
        for actual_row, expected_row in zip(actual_rows, expected_rows):
            assert actual_row == expected_row
        assert len(actual_rows) == len(expected_rows)
        for column in approx_cols:
            actual_vals, expected_vals = (
                np.array(fetch_sorted(t, [column]), float)
                for t in ("actual", "expected")
            )
            np.testing.assert_allclose(actual_vals, expected_vals, rtol=1e-9)


def _assert_surrogate_key(
    conn: duckdb.DuckDBPyConnection, key: str, other_cols: list[str]
) -> None:
    """Assert that the surrogate key is positive and maps one-to-one to the natural key."""
    assert key.endswith("_key")
    id_col = key.replace("_key", "_id")
    natural_key = ", ".join(
        ["branch_code", id_col] if id_col in other_cols else other_cols
    )
    scoped_key = f"dimension, {key}" if "dimension" in other_cols else key
    invalid_count, key_count, record_count, pair_count = conn.sql(
        f"SELECT count(*) FILTER (({key} > 0) IS NOT TRUE), count(DISTINCT ({scoped_key})), "
        f"count(DISTINCT ({natural_key})), count(DISTINCT ({key}, {natural_key})) FROM actual"
    ).fetchall()[0]
    assert invalid_count == 0 and key_count == record_count == pair_count
