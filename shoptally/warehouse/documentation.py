"""Descriptions, owners, PII flags and lineage of the warehouse views and tables."""

from functools import partial

from shoptally.sources.publishing import Documentation

OWNER = "analytics_team"

_staging_view = partial(
    Documentation,
    owner="data_engineering",
    custom_schema="staging",
    materialization="view",
    refresh_frequency="hourly",
)

STG_CUSTOMERS = _staging_view(
    table="stg_customers",
    description="Customers with a usable email and a signup date, their text tidied.",
    contains_pii=True,
    parents=["raw_customers"],
    columns={
        "customer_id": "The customer's number in the shop.",
        "email": "Their address, in lower case.",
        "signup_date": "The day on which the account was opened.",
        "customer_segment": "Their plan, in lower case: standard, premium or enterprise.",
    },
)

STG_ORDERS = _staging_view(
    table="stg_orders",
    description="Usable orders with standard statuses, payment names and a subtotal.",
    parents=["raw_orders"],
    columns={
        "order_id": "The order's number in the shop.",
        "customer_id": "The buyer's number in stg_customers.",
        "order_status": "How far the order has come, in lower case.",
        "order_total": "The amount charged, shipping included.",
    },
)

STG_PRODUCTS = _staging_view(
    table="stg_products",
    description="The tidied catalog with margins and price categories.",
    parents=["raw_products"],
    columns={
        "product_id": "The product's number in the catalog.",
        "unit_price": "The price of one unit.",
        "profit_margin_percentage": "What is left of the price after the cost, in percent.",
    },
)

DIM_CUSTOMERS = Documentation(
    table="dim_customers",
    description="Who each customer is and how they have ordered: counts, spending, churn status and flags.",
    owner=OWNER,
    contains_pii=True,
    custom_schema="marts",
    parents=["stg_customers", "stg_orders"],
    columns={
        "customer_key": "MD5 of customer_id; the fact table refers to customers by it.",
        "customer_id": "The customer's number in the shop.",
        "lifetime_value": "What the customer has paid for completed orders, shipping included.",
    },
)

FCT_ORDERS = Documentation(
    table="fct_orders",
    description="Every usable order, with its calendar fields, customer attributes and line item totals.",
    owner=OWNER,
    parents=["dim_customers", "stg_orders", "stg_products"],
    columns={
        "order_key": "MD5 of order_id.",
        "order_id": "The order's number in the shop.",
        "customer_key": "The buyer's key in dim_customers; null if the buyer isn't there.",
        "order_total": "The amount charged, shipping included.",
    },
)

DAILY_REVENUE = Documentation(
    table="daily_revenue",
    description="Orders and completed revenue of each day, split by payment method, segment and country.",
    owner=OWNER,
    materialization="incremental",
    parents=["fct_orders"],
    columns={
        "date_day": "The day on which the orders were placed.",
        "total_revenue": "The summed totals of the day's completed orders.",
    },
)

CUSTOMER_LIFETIME_VALUE = Documentation(
    table="customer_lifetime_value",
    description="What each customer has spent so far, and a rule-based estimate of their lifetime value.",
    owner=OWNER,
    materialization="incremental",
    parents=["fct_orders"],
    columns={
        "customer_id": "The customer's number in the shop.",
        "total_revenue": "The summed totals of all the customer's completed orders.",
        "total_completed_orders": "Days with a completed order; several orders on one day count once.",
    },
)

VIEWS = (STG_CUSTOMERS, STG_ORDERS, STG_PRODUCTS)
MARTS = (DIM_CUSTOMERS, FCT_ORDERS)
MODELS = (*VIEWS, *MARTS, DAILY_REVENUE, CUSTOMER_LIFETIME_VALUE)
