"""Compare a Spark DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from shopflow.sources.tables import table_path

TABLES = (
    "shop_orders",
    "order_lines",
    "products",
    "invoices",
    "addresses",
    "order_messages",
    "order_cells",
    "text_lines",
    "phone_numbers",
    "department_boxes",
)


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.000001"))
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def rows_of_sql(tables_dir: str, sql: str) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in duck(tables_dir).sql(sql).fetchall()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset of rows, else a short description."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a == e:
        return ""
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    return f"{len(a)} rows vs {len(e)} expected; extra={extra}; missing={missing}"
