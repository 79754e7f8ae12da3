"""Helpers shared by the tests: input folders, an SQL engine and row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql.types import DateType

from gridlake.schemas import INPUT_TABLES
from gridlake.sources.tables import table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An SQL engine with every input table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, np.ndarray):
        return tuple(value.tolist())
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    # Both engines may turn NULL into NaN in pandas, so NaN and NULL compare equal.
    return [tuple(_normal(v) for v in rec) for rec in pdf[columns].itertuples(index=False)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return a == b


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, sql: str, root: str, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-6, rounded: tuple[str, ...] = ()) -> int:
    """Spark result equals the SQL result as a multiset of rows.

    Floats compare with tolerance; ``rounded`` columns may differ by one unit
    in the last of two decimals (ties within 1e-9 may round either way).
    """
    got = to_pandas(spark_df)
    want = duck(root).execute(sql).df()
    for field in spark_df.schema.fields:
        if isinstance(field.dataType, DateType) and field.name in want.columns:
            want[field.name] = pd.to_datetime(want[field.name]).dt.date
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    def order(r):
        # Key columns first; the whole row breaks ties between rows sharing a key.
        lead = [] if key is None else [r[cols.index(k)] for k in key]
        return _sort_key(list(lead) + list(r))

    g = sorted(rows_of(got, cols), key=order)
    w = sorted(rows_of(want, cols), key=order)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            tol = 0.0100001 if c in rounded else abs_
            assert _close(x, y, rel, tol), f"column {c}: {x!r} != {y!r}\n{a}\n{b}"
    return len(g)
