"""Newest-N and top-k reports over the summary tables.

A global top-k is ``orderBy().limit()`` (Spark plans it as a bounded per-partition heap,
``TakeOrderedAndProject``); ranks are numbered only on the k survivors. A per-day top-k
is a ``row_number`` filter, which Spark pre-limits per partition (``WindowGroupLimit``)
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.functions.timeutil import utc_date, utc_hour_start


def newest_hours(rows: DataFrame, events: DataFrame, n: int) -> DataFrame:
    """The rows of the n newest hours that ``events`` has, found in a narrow scan.

    The bound is a plain comparison of event times, which the file scan of ``rows`` takes over.
    """
    hours = events.select(F.unix_micros(utc_hour_start("event_timestamp")).alias("hour")).where("hour is not null").distinct()
    oldest = hours.orderBy(F.col("hour").desc()).limit(n).agg(F.min("hour")).first()[0]
    return rows if oldest is None else rows.where(F.col("event_timestamp") >= F.timestamp_micros(F.lit(oldest)))


def last_n_hours(hourly: DataFrame, n: int = 24) -> DataFrame:
    """The N newest rows of the hourly metrics, newest first (rows present, not a clock range)."""
    return hourly.orderBy(F.col("hour_start").desc()).limit(n)


def top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the greatest lifetime spend, ties by id; NULL ids left out."""
    order = [F.col("total_lifetime_spend").desc(), F.col("customer_id").asc()]
    top = customers.where(F.col("customer_id").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "total_lifetime_spend")


def _top_per_day(df: DataFrame, item: str, measure: str, k: int, day) -> DataFrame:
    if day is not None:
        if isinstance(day, str):
            day = dt.date.fromisoformat(day)
        df = df.where(F.col("event_date") == F.lit(day))
    window = Window.partitionBy("event_date").orderBy(F.col(measure).desc(), F.col(item).asc())
    ranked = df.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)
    return ranked.select("event_date", "rank", item, measure)


def top_categories_by_day(category_daily: DataFrame, k: int = 3, day=None) -> DataFrame:
    """Per day (or one given day) the k categories with the greatest revenue."""
    return _top_per_day(category_daily, "category", "total_revenue", k, day)


def top_products_by_day(product_daily: DataFrame, k: int = 5, day=None) -> DataFrame:
    """Per day (or one given day) the k products by revenue summed across categories."""
    per_product = (
        product_daily.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
        .groupBy("event_date", "product_id")
        .agg(F.sum("total_revenue").alias("total_revenue"))
    )
    return _top_per_day(per_product, "product_id", "total_revenue", k, day)


def standing_answers(table: Callable[[str], DataFrame]) -> DataFrame:
    """The answers to four standing questions, one row each, read from stored summary tables.

    ``table`` gives a summary by its name. 'hours' are the newest hours' revenue, 'customers' those who
    spent most, 'categories' and 'products' the best of the newest stored day.
    """
    def answers(question: str, ranked: DataFrame, item: str | Column, value: str) -> DataFrame:
        return ranked.select(F.lit(question).alias("question"), "rank", (F.col(item) if isinstance(item, str) else item).alias("item"), F.col(value).alias("value"))

    hours = last_n_hours(table("hourly_order_metrics"))
    hours = hours.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("hour_start"))).cast("int"))
    seconds = F.unix_seconds("hour_start")
    text = F.concat(utc_date("hour_start").cast("string"), F.format_string(" %02d:00", F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")))
    categories, products = table("category_daily_metrics"), table("product_daily_metrics")
    newest = categories.agg(F.max("event_date")).first()[0]
    return (
        answers("hours", hours, text, "total_revenue")
        .unionByName(answers("customers", top_customers(table("customer_360")), "customer_id", "total_lifetime_spend"))
        .unionByName(answers("categories", top_categories_by_day(categories, day=newest), "category", "total_revenue"))
        .unionByName(answers("products", top_products_by_day(products, day=newest), "product_id", "total_revenue"))
    )
