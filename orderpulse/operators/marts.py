"""The seven summary tables over clean orders, plus revenue totals.

Each summary is one ``groupBy().agg()`` with partial aggregation, so a hot customer,
product or day is combined map-side before its shuffle. Distinct order counts are
estimated with a mergeable HyperLogLog sketch (Apache DataSketches, ``hll_sketch_agg``):
a group keeps its distinct ids as an exact list until it grows large, then switches to
4,096 registers (about 1.6% relative standard error). Small groups are therefore counted
exactly, unlike ``approx_count_distinct``, whose registers can merge two ids into one.
``revenue`` is always ``quantity * unit_price`` with no discount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.functions.numeric import round_half_up
from orderpulse.functions.timeutil import utc_hour_start

# log2 of the sketch's register count once a group leaves exact list mode.
SKETCH_LG_K = 12


def revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def counted_id() -> Column:
    """Order id as sketches take it: they skip empty texts, so an empty id gets a stand-in."""
    return F.when(F.col("order_id") == "", "\0").otherwise(F.col("order_id"))


def approx_orders() -> Column:
    """Estimated number of distinct order ids in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(counted_id(), SKETCH_LG_K))


def hourly_order_metrics(clean: DataFrame) -> DataFrame:
    """Per UTC hour with orders: row count of order ids, revenue and mean discount."""
    return clean.groupBy(utc_hour_start("event_timestamp").alias("hour_start")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum(revenue()).alias("total_revenue"),
        F.avg("discount").alias("avg_discount"),
    )


def daily_business_metrics(clean: DataFrame) -> DataFrame:
    """Per UTC day: revenue, approximate orders, units, mean quality score and discount."""
    return clean.groupBy("event_date").agg(
        F.sum(revenue()).alias("total_daily_revenue"),
        approx_orders().alias("total_daily_orders"),
        F.sum("quantity").alias("total_units_sold"),
        F.avg("quality_score").alias("avg_quality_score"),
        F.avg("discount").alias("avg_discount_given"),
    )


def category_summary(clean: DataFrame) -> DataFrame:
    """Per normalised category: order-id row count and revenue."""
    return clean.groupBy("category").agg(
        F.count("order_id").alias("total_category_orders"),
        F.sum(revenue()).alias("total_category_revenue"),
    )


def category_daily_metrics(clean: DataFrame) -> DataFrame:
    """Per day and category: approximate orders, revenue and units."""
    return clean.groupBy("event_date", "category").agg(
        approx_orders().alias("total_orders"),
        F.sum(revenue()).alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Per product and category: units, revenue, mean discount and approximate orders."""
    return clean.groupBy("product_id", "category").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum(revenue()).alias("total_product_revenue"),
        F.avg("discount").alias("avg_discount_given"),
        approx_orders().alias("times_ordered"),
    )


def product_daily_metrics(clean: DataFrame) -> DataFrame:
    """Per day, product and category: approximate orders, revenue, units and mean discount."""
    return clean.groupBy("event_date", "product_id", "category").agg(
        approx_orders().alias("total_orders"),
        F.sum(revenue()).alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
        F.avg("discount").alias("avg_discount_given"),
    )


def customer_360(clean: DataFrame) -> DataFrame:
    """Per masked customer (NULL is one group): spend, orders, dates and preferences.

    Lifetime spend subtracts the discount *fraction* from each row's revenue. Preferences
    are the most frequent non-NULL value with ties to the smallest; ``mode`` keeps a small
    value-to-count map per customer, merged map-side, so a reseller account holding a large
    share of rows is never gathered whole.
    """
    summary = clean.groupBy("customer_id").agg(
        F.sum(revenue() - F.col("discount")).alias("total_lifetime_spend"),
        approx_orders().alias("total_orders_placed"),
        F.min("event_date").alias("first_order_date"),
        F.max("event_date").alias("latest_order_date"),
        F.mode("device_type", True).alias("preferred_device"),
        F.mode("payment_method", True).alias("preferred_payment_method"),
        F.mode("category", True).alias("preferred_category"),
    )
    return summary.withColumn(
        "avg_order_value",
        round_half_up(F.try_divide(F.col("total_lifetime_spend"), F.col("total_orders_placed")), 2),
    )


def total_revenue(clean: DataFrame) -> DataFrame:
    """One row: revenue over every clean row (NULL when there are none)."""
    return clean.agg(F.sum(revenue()).alias("total_revenue"))


def revenue_reconciliation(clean: DataFrame) -> DataFrame:
    """Total revenue per source: clean orders and the six summaries that carry revenue.

    All summaries are computed from the same clean rows in one plan; equal totals show
    that no summary loses or double-counts a row.
    """
    sources = [("clean_orders", total_revenue(clean), "total_revenue")]
    sources += [(name, SUMMARY_BUILDERS[name](clean), measure) for name, measure in REVENUE_COLUMNS.items()]
    frames = [
        table.agg(F.sum(measure).alias("revenue_total")).select(
            F.lit(name).alias("table_name"), "revenue_total"
        )
        for name, table, measure in sources
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# The summaries that carry revenue, and the column that holds it.
REVENUE_COLUMNS = {
    "hourly_order_metrics": "total_revenue",
    "daily_business_metrics": "total_daily_revenue",
    "category_summary": "total_category_revenue",
    "category_daily_metrics": "total_revenue",
    "product_performance": "total_product_revenue",
    "product_daily_metrics": "total_revenue",
}

SUMMARY_BUILDERS = {
    "hourly_order_metrics": hourly_order_metrics,
    "daily_business_metrics": daily_business_metrics,
    "category_summary": category_summary,
    "category_daily_metrics": category_daily_metrics,
    "product_performance": product_performance,
    "product_daily_metrics": product_daily_metrics,
    "customer_360": customer_360,
}
