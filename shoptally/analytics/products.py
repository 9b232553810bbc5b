"""Margin and market basket analysis based on actual order line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    lead,
    lit,
    xxhash64,
)

from shoptally.functions.numbers import to_money, sum_money, zero_if_null
from shoptally.operators.frames import top_per_group, filter_not_null
from shoptally.operators.pairs import find_frequent_pairs
from shoptally.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    join_skewed,
    semi_join,
)
from shoptally.sources.scratch import materialize
from shoptally.warehouse.intermediate import LINE_AMOUNTS


def compute_order_margins(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute line item revenue, cost, profit and the subtotal discrepancy for each staged order row."""
    # A line counts once per matching catalog row. Pre-aggregate the catalog by product to avoid join fan-out.
    unit_amounts = (
        col("unit_price"),
        col("cost_per_unit"),
        col("unit_price") - col("cost_per_unit"),
    )
    catalog = products.groupBy("product_id").agg(
        count("*").alias("catalog_rows"),
        *(
            F.sum(amount).alias(name)
            for name, amount in zip(LINE_AMOUNTS, unit_amounts, strict=True)
        ),
    )
    order_lines = _preaggregate_skewed_orders(filter_not_null(lines, "order_id"))
    if is_broadcastable(catalog):
        # A broadcast join preserves partitioning, so shuffle the lines before the amount columns widen them.
        order_lines = order_lines.repartition("order_id")
    totals = _aggregate_order_totals(join_skewed(order_lines, catalog, ["product_id"]))
    measures = zero_if_null("line_count", "distinct_products_count", *LINE_AMOUNTS)
    return (
        join_skewed(orders, totals, ["order_id"], "left")
        .select("order_id", "order_status", "order_subtotal", *measures)
        .withColumn(
            "subtotal_gap", to_money(col("order_subtotal") - col("line_item_revenue"))
        )
    )


def get_top_products_by_profit(
    orders: DataFrame, lines: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` products per category, ranked by profit from completed orders."""
    completed_lines = _filter_completed_lines(
        filter_not_null(lines, "quantity"), orders
    )
    units_sold = completed_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    catalog = (
        filter_not_null(products, "cost_per_unit")
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("rows"),
            F.sum("unit_price").alias("price"),
            F.sum("cost_per_unit").alias("cost"),
        )
    )
    units = col("units")
    profits = catalog.join(units_sold, "product_id").select(
        "category",
        "product_id",
        (units * col("rows")).alias("units"),
        to_money(units * col("price")).alias("revenue"),
        to_money(units * (col("price") - col("cost"))).alias("profit"),
    )
    top_products = top_per_group(
        profits, ["category"], [desc("profit"), asc("product_id")], limit, "profit_rank"
    )
    return top_products.select(
        "category", "profit_rank", "product_id", "units", "revenue", "profit"
    )


def find_copurchased_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two completed orders; ``lift`` > 1 means positive association."""
    purchases = _filter_completed_lines(
        filter_not_null(lines, "product_id").filter(col("quantity") >= 1), orders
    )
    distinct_items = purchases.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    ).distinct()
    basket_items = materialize(distinct_items, "baskets")
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = col("pair_baskets") / col("baskets_a") * basket_count / col("baskets_b")
    pairs = find_frequent_pairs(basket_items).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
    return pairs.withColumn("lift", lift)


def _preaggregate_skewed_orders(lines: DataFrame) -> DataFrame:
    """Aggregate orders too large for one task to one row per product; ``line_rows`` counts each row's source lines."""
    weighted_lines = lines.select(
        "order_id", "product_id", "quantity", lit(1).alias("line_rows")
    )
    hot_keys = find_hot_keys(lines, ["order_id"])
    if not hot_keys:
        return weighted_lines
    is_hot_key = xxhash64("order_id").isin(list(hot_keys))
    aggregated_lines = (
        weighted_lines.filter(is_hot_key)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("line_rows").alias("line_rows"))
    )
    return weighted_lines.filter(~is_hot_key).unionByName(aggregated_lines)


def _aggregate_order_totals(priced_lines: DataFrame) -> DataFrame:
    """Compute the line count, distinct product count and total amounts for each order.

    A window shares the sort already required by the join to orders; ``groupBy`` would also hold hash tables in memory.
    """
    order_window = Window.partitionBy("order_id").orderBy("product_id")
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = priced_lines.select(
        "order_id",
        F.sum(col("line_rows") * col("catalog_rows"))
        .over(unbounded_window)
        .alias("line_count"),
        *(
            sum_money(col("quantity") * col(name), over=unbounded_window).alias(name)
            for name in LINE_AMOUNTS
        ),
        # The dense rank of an order's last line equals its distinct product count.
        dense_rank().over(order_window).cast("long").alias("distinct_products_count"),
        lead("product_id").over(order_window).isNull().alias("is_last"),
    )
    return totals.filter("is_last").drop("is_last")


def _filter_completed_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return semi_join(lines, orders.filter("is_completed"), "order_id")
