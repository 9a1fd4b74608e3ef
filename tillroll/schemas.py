"""Column names, positions and Spark types of the sales fact and store dimension.

Both follow the layout of the standard decision-support benchmark's
``store_sales`` and ``store`` tables: the raw files hold the columns in this
order, pipe-delimited, and the typed tables carry the same names.
"""

from __future__ import annotations

MONEY = "decimal(7,2)"
# Exact sums of decimal(18,2) widen to decimal(28,2).
TOTAL_MONEY = "decimal(28,2)"
SCANNED_MONEY = "decimal(18,2)"

# The 23 sales columns in file order, with their types.
SALES_COLUMNS: list[tuple[str, str]] = [
    ("ss_sold_date_sk", "int"),
    ("ss_sold_time_sk", "int"),
    ("ss_item_sk", "bigint"),
    ("ss_customer_sk", "bigint"),
    ("ss_cdemo_sk", "bigint"),
    ("ss_hdemo_sk", "bigint"),
    ("ss_addr_sk", "bigint"),
    ("ss_store_sk", "bigint"),
    ("ss_promo_sk", "bigint"),
    ("ss_ticket_number", "bigint"),
    ("ss_quantity", "int"),
    ("ss_wholesale_cost", MONEY),
    ("ss_list_price", MONEY),
    ("ss_sales_price", MONEY),
    ("ss_ext_discount_amt", MONEY),
    ("ss_ext_sales_price", MONEY),
    ("ss_ext_wholesale_cost", MONEY),
    ("ss_ext_list_price", MONEY),
    ("ss_ext_tax", MONEY),
    ("ss_coupon_amt", MONEY),
    ("ss_net_paid", MONEY),
    ("ss_net_paid_inc_tax", MONEY),
    ("ss_net_profit", MONEY),
]

# The 29 store columns in file order, with their types.
STORE_COLUMNS: list[tuple[str, str]] = [
    ("s_store_sk", "bigint"),
    ("s_store_id", "string"),
    ("s_rec_start_date", "date"),
    ("s_rec_end_date", "date"),
    ("s_closed_date_sk", "int"),
    ("s_store_name", "string"),
    ("s_number_employees", "int"),
    ("s_floor_space", "int"),
    ("s_hours", "string"),
    ("s_manager", "string"),
    ("s_market_id", "int"),
    ("s_geography_class", "string"),
    ("s_market_desc", "string"),
    ("s_market_manager", "string"),
    ("s_division_id", "int"),
    ("s_division_name", "string"),
    ("s_company_id", "int"),
    ("s_company_name", "string"),
    ("s_street_number", "string"),
    ("s_street_name", "string"),
    ("s_street_type", "string"),
    ("s_suite_number", "string"),
    ("s_city", "string"),
    ("s_county", "string"),
    ("s_state", "string"),
    ("s_zip", "string"),
    ("s_country", "string"),
    ("s_gmt_offset", "decimal(5,2)"),
    ("s_tax_precentage", "decimal(5,2)"),
]

SALES_FIELD_COUNT = len(SALES_COLUMNS)
STORE_FIELD_COUNT = len(STORE_COLUMNS)


def sales_position(name: str) -> int:
    """0-based position of a sales column in a raw record."""
    return [c for c, _ in SALES_COLUMNS].index(name)


def store_position(name: str) -> int:
    """0-based position of a store column in a raw line."""
    return [c for c, _ in STORE_COLUMNS].index(name)


# Positions the reports read: day 0, item 2, store 7, quantity 10, profit 22;
# store key 0 and employees 6 in the store dimension.
DAY = sales_position("ss_sold_date_sk")
ITEM = sales_position("ss_item_sk")
STORE = sales_position("ss_store_sk")
QUANTITY = sales_position("ss_quantity")
PROFIT = sales_position("ss_net_profit")
STORE_KEY = store_position("s_store_sk")
EMPLOYEES = store_position("s_number_employees")
