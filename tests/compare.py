"""Helpers for comparing results regardless of row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lotlake.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ignore=()
) -> None:
    """Assert equal column names and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (_normalize_rows(rows, ignore) for rows in (actual, expected))
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-9
    )


def _normalize_rows(rows: DataFrame | pa.Table, ignore) -> pd.DataFrame:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    exact_columns, float_columns = {}, {}
    for name in table.column_names:
        column = table[name]
        if name in ignore:
            continue
        if pa.types.is_floating(column.type):
            float_columns[name] = column.to_numpy()
            exact_columns[f"{name} is null"] = column.is_null().to_numpy()
        else:
            normalized = (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            exact_columns[name] = normalized.cast(pa.string()).to_numpy()
    pdf = pd.DataFrame(exact_columns | float_columns)
    return pdf.loc[pdf.round(6).sort_values(list(pdf.columns)).index].reset_index(
        drop=True
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
