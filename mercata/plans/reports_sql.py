"""Reference SQL (DuckDB dialect) for the cross-table reports, over the raw
tables registered as views under their own names."""

# Numeric columns of the two modelling inputs, ids left out.
NUMERIC_COLUMNS = {
    "listings": ["item_condition_id", "shipping", "price"],
    "prospects": [
        "Age", "Driving_License", "Region_Code", "Previously_Insured", "Annual_Premium", "Policy_Sales_Channel",
        "Vintage", "Response",
    ],
}


def _summary(table: str, column: str) -> str:
    x = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", count({column}) AS count, avg({x}) AS mean, "
        f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
        f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM {table}"
    )


NUMERIC_SUMMARY = "\nUNION ALL\n".join(_summary(t, c) for t, cols in NUMERIC_COLUMNS.items() for c in cols)
