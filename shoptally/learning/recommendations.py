"""Product recommendations based on each customer's category preferences.

The model is a Dirichlet-multinomial: a customer picks a category by preference, then a product by
its popularity in that category. The prior is the global category distribution, and its weight relative
to a customer's own purchases is estimated from category loyalty across all customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    try_divide,
)

from shoptally.functions.numbers import divide_or_zero
from shoptally.operators.frames import top_per_group
from shoptally.operators.ordered import with_rank
from shoptally.operators.skew import find_hot_keys, join_skewed
from shoptally.sources.scratch import materialize

# Bounds on the prior weight, in purchases, for when the data is too sparse for a reliable estimate.
MIN_PRIOR, MAX_PRIOR = 0.1, 1_000.0


def recommend_products(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 10,
) -> DataFrame:
    """Return the ``top_k`` highest-scoring unpurchased products for each customer who bought before the cutoff."""
    catalog = products.groupBy("product_id").agg(
        coalesce(F.min("category"), lit("")).alias("category")
    )
    purchases = materialize(
        _get_distinct_purchases(
            orders.filter(col("order_date") < cutoff), order_items, catalog
        ),
        "purchases",
    )
    rankings = materialize(_rank_products_by_popularity(purchases, catalog), "charts")
    category_counts = purchases.groupBy("customer_id", "category").agg(
        F.count("*").alias("bought_in_category")
    )
    candidates = _candidates(
        category_counts,
        rankings,
        _estimate_prior_weight(category_counts, rankings),
        top_k,
    )

    # A null score marks a purchase. Catalog size bounds rows per customer, so filtering and ranking share one shuffle.
    unpurchased = (
        candidates.unionByName(purchases.drop("category"), allowMissingColumns=True)
        .repartition("customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    top_products = top_per_group(
        unpurchased,
        ["customer_id"],
        [desc("score"), asc("product_id")],
        top_k,
        "item_rank",
    )
    return top_products.select("customer_id", "item_rank", "product_id", "score")


def _get_distinct_purchases(
    orders: DataFrame, order_items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per customer and purchased catalog product, deduplicating before joins to avoid fan-out."""
    order_customers = (
        orders.filter("is_completed").select("order_id", "customer_id").distinct()
    )
    order_products = order_items.select("order_id", "product_id").distinct()
    purchases = join_skewed(
        order_customers,
        order_products,
        ["order_id"],
        hot=find_hot_keys(orders, ["order_id"]),
    )
    return join_skewed(
        purchases.select("customer_id", "product_id").distinct(),
        catalog,
        ["product_id"],
    )


def _rank_products_by_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each product's rank and share by distinct buyers, within its category and globally."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = materialize(
        catalog.join(buyer_counts, "product_id", "left").fillna({"buyers": 0}),
        "products",
    )
    category_totals = products.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    sort_order = desc("buyers"), asc("product_id")
    ranked = with_rank(
        with_rank(products, [], sort_order, "shop_place"),
        ["category"],
        sort_order,
        "category_place",
    )
    return join_skewed(ranked, category_totals, ["category"]).withColumns(
        {
            "category_share": divide_or_zero(col("buyers"), col("category_buyers")),
            "shop_share": divide_or_zero(
                col("buyers"), products.agg(F.sum("buyers")).scalar()
            ),
        }
    )


def _candidates(
    category_counts: DataFrame, rankings: DataFrame, prior_weight: float, top_k: int
) -> DataFrame:
    """Generate and score all possible top-k candidates without cross joining customers and the catalog.

    Scores decrease down each ranking, so it is enough to take the first ``top_k`` products plus as many as
    the customer has already bought from that ranking. The global ranking covers categories they never bought
    from; products in the remaining categories get their full score from the category ranking.
    """
    affinity = col("bought_in_category") * col("category_share")
    score = (affinity + prior_weight * col("shop_share")) / (
        col("bought") + prior_weight
    )

    def score_top_products(
        customers: DataFrame, count_col: str, rank_col: str, join_keys: list[str]
    ) -> DataFrame:
        candidate_ranks = customers.withColumn(
            rank_col, explode(sequence(lit(1), col(count_col) + top_k))
        )
        return join_skewed(candidate_ranks, rankings, [*join_keys, rank_col]).select(
            "customer_id", "product_id", score.alias("score")
        )

    category_counts = category_counts.withColumn(
        "bought", F.sum("bought_in_category").over(Window.partitionBy("customer_id"))
    )
    customer_totals = category_counts.select(
        "customer_id", "bought", lit(0).alias("bought_in_category")
    ).distinct()
    category_candidates = score_top_products(
        category_counts, "bought_in_category", "category_place", ["category"]
    )
    return category_candidates.unionByName(
        score_top_products(customer_totals, "bought", "shop_place", [])
    )


def _estimate_prior_weight(category_counts: DataFrame, rankings: DataFrame) -> float:
    """Estimate the prior weight by the method of moments, comparing how often two purchases share
    a category for the same customer versus across different customers."""
    count = col("bought_in_category")
    loyalty = category_counts.groupBy("customer_id").agg(
        try_divide(F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)).alias(
            "alike"
        )
    )
    category_shares = rankings.groupBy("category").agg(
        F.sum("shop_share").alias("share")
    )
    match_rate, baseline_rate = loyalty.agg(
        avg("alike"), category_shares.agg(F.sum(col("share") ** 2)).scalar()
    ).first()
    if match_rate is None or match_rate <= baseline_rate:
        return MAX_PRIOR
    return min(
        max((1 - match_rate) / (match_rate - baseline_rate), MIN_PRIOR), MAX_PRIOR
    )
