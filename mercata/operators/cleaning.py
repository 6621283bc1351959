"""Row-level cleaning of the raw inputs: invoice lines, listings, store sales
and meter readings.  All are narrow transformations (no shuffle) except where
a join to a dimension is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.exprs import clip_below, integer_text
from mercata.sources.tables import require_columns

TRANSACTION_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Clean invoice lines and flag returns and amounts.

    Trims the invoice number, rewrites the customer id as integer text, drops
    rows without customer, date, quantity or a positive price, and adds
    ``is_return``, ``line_amount``, ``purchase_amount`` and ``return_amount``.
    Repeated rows stay repeated; other columns pass through unchanged.
    """
    require_columns(lines, TRANSACTION_COLUMNS, "invoice lines")
    qty = F.col("Quantity").try_cast("double")
    price = F.col("UnitPrice").try_cast("double")
    base = lines.select(
        F.trim(F.col("InvoiceNo")).alias("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        qty.alias("Quantity"),
        F.col("InvoiceDate"),
        price.alias("UnitPrice"),
        integer_text("CustomerID").alias("CustomerID"),
        F.col("Country"),
    ).where(
        F.col("CustomerID").isNotNull()
        & F.col("InvoiceDate").isNotNull()
        & F.col("Quantity").isNotNull()
        & F.col("UnitPrice").isNotNull()
        & (F.col("UnitPrice") > 0)
    )
    is_return = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)) | (F.col("Quantity") < 0)
    line_amount = F.col("Quantity") * F.col("UnitPrice")
    return (
        base.withColumn("is_return", is_return)
        .withColumn("line_amount", line_amount)
        .withColumn(
            "purchase_amount",
            F.when(~F.col("is_return") & (F.col("Quantity") > 0), F.col("line_amount")).otherwise(F.lit(0.0)),
        )
        .withColumn(
            "return_amount", F.when(F.col("is_return"), F.abs(F.col("line_amount"))).otherwise(F.lit(0.0))
        )
    )


LISTING_DEFAULTS = {
    "name": "",
    "item_description": "missing_description",
    "category_name": "unknown",
    "brand_name": "unknown_brand",
}


def clean_listings(listings: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill listing defaults and keep rows with a positive price."""
    fills = dict(LISTING_DEFAULTS, **(defaults or {}))
    out = listings
    for c, v in fills.items():
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    for c in ("shipping", "item_condition_id"):
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("int"))
    if "price" in out.columns:
        out = out.where(F.col("price").isNotNull() & (F.col("price") > 0))
    return out


def listing_features(cleaned: DataFrame, title_cap: int = 300, desc_cap: int = 3000) -> DataFrame:
    """Text lengths (capped), main category, brand flag and log price."""
    return cleaned.select(
        "*",
        F.least(F.char_length("name"), F.lit(title_cap)).cast("int").alias("title_len"),
        F.least(F.char_length("item_description"), F.lit(desc_cap)).cast("int").alias("desc_len"),
        F.substring_index("category_name", "/", 1).alias("category_main"),
        (F.col("brand_name") != F.lit("unknown_brand")).cast("int").alias("has_brand"),
        F.log1p("price").alias("log_price"),
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Fill store-day flags (Open 1, Promo and SchoolHoliday 0, StateHoliday '0')
    and floor sales at 0, leaving null sales null.  Closed days stay."""
    out = sales
    fills = {"Open": 1, "Promo": 0, "SchoolHoliday": 0}
    for c, v in fills.items():
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)).cast("int"))
    if "StateHoliday" in out.columns:
        out = out.withColumn("StateHoliday", F.coalesce(F.col("StateHoliday"), F.lit("0")))
    if "Sales" in out.columns:
        out = out.withColumn("Sales", clip_below(F.col("Sales").cast("double")))
    return out


def enrich_sales(sales: DataFrame, stores: DataFrame, key: str = "Store") -> DataFrame:
    """Left-join the store dimension; unmatched stores get null attributes.

    The dimension holds one row per store, so adaptive execution broadcasts
    it when its measured size allows and shuffles otherwise.
    """
    extra = [c for c in stores.columns if c != key and c not in sales.columns]
    return sales.join(stores.select(key, *extra), key, "left")


METER_NUMERIC = [
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
]

_DATE_RE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
_TIME_RE = r"^\s*(\d{1,2}):(\d{1,2}):(\d{1,2})\s*$"


def parse_meter_readings(readings: DataFrame) -> DataFrame:
    """Parse day-first ``Date`` and ``Time`` text into ``ts`` and numbers.

    Invalid dates (``31/2/2024``, empty, junk) give a null ``ts``; ``?`` and
    other unparseable numbers give null values.  Every input row is kept, so
    callers can count what the parse rejected.
    """
    def part(c: str, rx: str, i: int):
        return F.regexp_extract(F.col(c), rx, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(
        part("Date", _DATE_RE, 3),
        part("Date", _DATE_RE, 2),
        part("Date", _DATE_RE, 1),
        part("Time", _TIME_RE, 1),
        part("Time", _TIME_RE, 2),
        part("Time", _TIME_RE, 3).cast("decimal(16,6)"),
    )
    date_ok = F.col("Date").rlike(_DATE_RE) & F.col("Time").rlike(_TIME_RE)
    cols = [c for c in readings.columns if c not in METER_NUMERIC + ["Date", "Time"]]
    return readings.select(
        *cols,
        F.when(date_ok, ts).alias("ts"),
        *[F.col(c).try_cast("double").alias(c) for c in METER_NUMERIC if c in readings.columns],
    )
