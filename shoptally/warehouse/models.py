"""Warehouse models built on the raw tables in a data lake directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally.config import DEFAULT_RULES, REPORT_DATE, BusinessRules
from shoptally.sources.readers import read_table
from shoptally.warehouse import intermediate, marts, metrics, staging

MODEL_NAMES = (
    "stg_customers",
    "stg_orders",
    "stg_products",
    "int_customer_orders",
    "int_order_items",
    "dim_customers",
    "fct_orders",
    "daily_revenue",
    "customer_lifetime_value",
)


@dataclass(frozen=True)
class Warehouse:
    """Expose each model as a lazily built DataFrame; nothing is materialized.

    ``as_of`` is the reference date for churn statuses and lifetime values.
    ``loaded_before`` excludes orders loaded at or after that time, reproducing the input of an earlier run.
    """

    spark: SparkSession
    folder: str
    as_of: date = REPORT_DATE
    rules: BusinessRules = DEFAULT_RULES
    loaded_before: datetime | None = None

    def create_views(self) -> None:
        """Register each model as a temporary view of the same name, for use with ``spark.sql``."""
        for name in MODEL_NAMES:
            getattr(self, name).createOrReplaceTempView(name)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "raw_customers")

    @cached_property
    def raw_orders(self) -> DataFrame:
        orders = read_table(self.spark, self.folder, "raw_orders")
        return (
            orders
            if self.loaded_before is None
            else orders.filter(col("loaded_at") < self.loaded_before)
        )

    @cached_property
    def raw_order_items(self) -> DataFrame:
        return read_table(self.spark, self.folder, "raw_order_items")

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders, self.rules)

    @cached_property
    def loaded_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders, self.rules, keep=["loaded_at"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(
            read_table(self.spark, self.folder, "raw_products")
        )

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return intermediate.customer_orders(
            self.stg_customers, self.stg_orders, self.as_of, self.rules
        )

    @cached_property
    def int_order_items(self) -> DataFrame:
        return intermediate.order_items(self.stg_orders, self.stg_products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.build_customer_dimension(self.int_customer_orders, self.rules)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.build_order_facts(
            self.stg_orders, self.stg_customers, self.int_order_items
        )

    @cached_property
    def attributed_orders(self) -> DataFrame:
        return marts.attributed_orders(self.stg_orders, self.stg_customers)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return metrics.daily_revenue(self.attributed_orders)

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return metrics.customer_lifetime_value(
            self.attributed_orders, self.as_of, self.rules
        )
