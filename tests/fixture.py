"""A small invented retail data set whose KPIs were worked out by hand.

All shops, rates, orders and costs below are made up for the tests.
Shop numbers are offset by 10,000,000,000 so that ids need 64 bits.
"""

import datetime as dt
import os
import tempfile

SHOP = 10_000_000_000
T0 = dt.datetime(2030, 1, 5, tzinfo=dt.timezone.utc)

SHOP_LIST = [
    (SHOP + 1, "Acme DE", "EUR", T0),
    (SHOP + 2, "Acme HU", "HUF", T0),
    (SHOP + 3, "Acme Uk", "GBP", T0),
    (SHOP + 4, "Acme", "EUR", T0),
]

FX_RATES = [
    ("2030-01-01", "LKR", "EUR", "0.005", T0),
    ("2030-01-02", "LKR", "EUR", "0.004", T0),
    ("2030-01-01", "HUF", "EUR", "0.0025", T0),
    ("2030-01-02", "HUF", "EUR", "0.002", T0),
    ("2030-01-01", "GBP", "EUR", "1.2", T0),
    ("2030-01-02", "GBP", "EUR", "1.25", T0),
]

# (order_date, shop offset, category, revenue, discount, label)
ORDERS = [
    ("2030-01-01", 1, "Chairs", "100", "-10", "EUR"),
    ("2030-01-01", 2, "Chairs", "200", "-1000", "local currency"),
    ("2030-01-02", 3, "Lamps", "50", "-5", "in LOCAL-"),
    ("2030-01-02", 1, None, "40", "0", None),
    ("2030-01-02", 1, "NaN", "10", "-2", "€"),
    ("2030-01-03", 1, "Chairs", "999", "0", "EUR"),
    ("2030-01-01", 9, "Tables", "80", "-8", "Local"),
    ("2030-01-02", 4, "Tables", "20", "oops", "EUR"),
]

AD_SPEND = [
    ("2030-01-01", SHOP + 1, "100", "costs_1.xlsx", T0),
    ("2030-01-02", SHOP + 2, "5000", "costs_1.xlsx", T0),
    ("2030-01-03", SHOP + 1, "70", "costs_1.xlsx", T0),
]

RATE_RESPONSES = [
    (1, T0, "LKR", "2030-01-01", "2030-01-02", "EUR", 200,
     '{"success": true, "timeseries": true, "base": "LKR", "rates": {"2030-01-01": {"EUR": 0.005}, "2030-01-02": {"EUR": 0.004}}}'),
    (2, T0, "LKR", "2030-01-01", "2030-01-02", "EUR", 500, '{"success": false}'),
]

ORDER_SCHEMA = (
    "order_date string, year int, month int, day int, shop_id bigint, customer_id string, "
    "product_category string, revenue_before_discount string, discount string, discount_currency string, "
    "source_file string, source_row int, loaded_at timestamp"
)


def order_rows():
    rows = []
    for i, (d, shop, cat, rev, disc, label) in enumerate(ORDERS):
        y, m, dd = (int(x) for x in d.split("-"))
        rows.append((d, y, m, dd, SHOP + shop, f"C{i:010d}", cat, rev, disc, label, "orders_1.xlsx", i + 2, T0))
    return rows


def write_tables(spark) -> str:
    """Write the fixture as raw Parquet tables into a fresh folder and return it."""
    root = tempfile.mkdtemp(prefix="tillroll-fixture-")
    frames = {
        "order_rows": spark.createDataFrame(order_rows(), ORDER_SCHEMA),
        "shop_list": spark.createDataFrame(SHOP_LIST, "shop_id bigint, shop_name string, local_currency string, exported_at timestamp"),
        "fx_rates": spark.createDataFrame(FX_RATES, "rate_date string, base string, quote string, rate string, fetched_at timestamp"),
        "rate_responses": spark.createDataFrame(
            RATE_RESPONSES,
            "response_id bigint, fetched_at timestamp, base string, start_date string, end_date string, "
            "symbols string, http_status int, body string",
        ),
        "ad_spend": spark.createDataFrame(AD_SPEND, "cost_date string, shop_id bigint, advertising_costs string, source_file string, loaded_at timestamp"),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
