"""Where the test tables live, and DuckDB connections over them."""

import os

import duckdb

TABLES = [
    "invoice_lines",
    "meter_readings",
    "prospects",
    "listings",
    "search_logs",
    "store_sales",
    "stores",
    "store_future",
    "holiday_dates",
    "price_requests",
    "rank_requests",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("SET memory_limit='3GB'")
    con.execute("SET threads=4")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
