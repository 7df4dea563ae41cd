"""What changed over time: revenue growth, late deliveries and the versions of each order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpulse.config import CLEAN_COLUMNS, ORDER_KEY
from orderpulse.functions.timeutil import utc_date
from orderpulse.operators import cleanse
from orderpulse.operators.dedup import latest_by_key
from orderpulse.sources.landing import delivery_folder

#: Weeks of lateness, each with the first and last age in days that it covers.
LATENESS = {
    "under_one_week": (0, 7),
    "one_week": (8, 14),
    "two_weeks": (15, 21),
    "three_weeks": (22, 28),
    "four_weeks": (29, 35),
    "later": (36, None),
    "before_event": (None, -1),
}


def category_revenue_trend(category_daily: DataFrame) -> DataFrame:
    """Per category and day: revenue, month and year to date, and growth against the same weekday a week earlier.

    A day without a row a week earlier has no growth; missing days are not skipped over.
    """
    revenue, day = F.col("total_revenue"), F.unix_date("event_date")

    def to_date(unit: str):
        return F.sum(revenue).over(Window.partitionBy("category", F.trunc("event_date", unit)).orderBy(day))

    week_ago = F.sum(revenue).over(Window.partitionBy("category").orderBy(day).rangeBetween(-7, -7))
    return category_daily.select(
        "event_date",
        "category",
        revenue.alias("revenue"),
        to_date("month").alias("month_to_date"),
        to_date("year").alias("year_to_date"),
        week_ago.alias("week_ago_revenue"),
    ).withColumn(
        "growth_pct",
        F.try_divide(F.lit(100.0) * (F.col("revenue") - F.col("week_ago_revenue")), F.col("week_ago_revenue")),
    )


#: Days that a revenue forecast looks ahead, and days of history that it rests on.
FORECAST_DAYS = 14
HISTORY_DAYS = 28


def revenue_forecast(category_daily: DataFrame, last_day: dt.date, origin: dt.date | None = None) -> DataFrame:
    """Forecast each category's daily revenue for two weeks from ``origin`` on, with what came of it.

    The forecast is halfway between the category's mean day and its mean same weekday, both over the
    four weeks before origin, or as many of them as the table covers. A single week's noise thus weighs
    little, and half of a weekday's habit stays. Days without sales count as 0.0, also those before a
    category's first sale, so that a rare category's only sale is not taken for its daily trade.

    ``last_day`` is the last day with complete figures; later days have no actual revenue. By default
    the forecast ends there, so that all of it can be judged.
    """
    origin = origin or last_day - dt.timedelta(days=FORECAST_DAYS - 1)
    revenue, age = F.nanvl("total_revenue", F.lit(0.0)), F.date_diff(F.lit(origin), "event_date")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, revenue)), F.lit(0.0))

    # Weekday k is that of the k-th forecast day; its last day before origin is 7 - k days old.
    earlier = category_daily.where(F.col("event_date") < F.lit(origin))
    days = min(earlier.agg(F.max(age).alias("age")).first()["age"] or 0, HISTORY_DAYS)
    past = earlier.groupBy("category").agg(
        total(age <= HISTORY_DAYS).alias("all_days"),
        F.array(*[total((age <= HISTORY_DAYS) & (age % 7 == (7 - k) % 7)) for k in range(7)]).alias("weekdays"),
        F.array(*[total(age == 7 - k) for k in range(7)]).alias("last_week"),
    )
    ahead = past.select("*", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))).alias("ahead")).withColumn("k", F.col("ahead") % 7)
    mean_day = F.col("all_days") / F.lit(days)
    # A table that covers less than a week has no day yet for some weekdays.
    mean_weekday = F.try_divide(F.get("weekdays", "k"), F.floor((F.lit(days) + F.col("k")) / 7))
    event_date = F.date_add(F.lit(origin), F.col("ahead"))
    forecast = ahead.select(
        "category",
        event_date.alias("event_date"),
        ((mean_day + F.coalesce(mean_weekday, mean_day)) / 2).alias("forecast_revenue"),
        F.get("last_week", "k").alias("last_week_revenue"),
    )
    actual = category_daily.select("category", "event_date", "total_revenue")
    return forecast.join(actual, ["category", "event_date"], "left").select(
        "category",
        "event_date",
        "forecast_revenue",
        F.when(F.col("event_date") <= F.lit(last_day), F.coalesce("total_revenue", F.lit(0.0))).alias("actual_revenue"),
        "last_week_revenue",
    )


def late_arrival_profile(bronze: DataFrame) -> DataFrame:
    """Per delivery folder, how many accepted orders arrive how many weeks after their event day.

    Only the first arrival of each order counts, so copies, replays and corrections never pass
    for late events. Folders without such an order have zeros.
    """
    first = bronze.where(cleanse.keep_condition()).groupBy(*ORDER_KEY).agg(F.min(F.struct("arrived_at", "source_file")).alias("first"))
    aged = first.select(
        delivery_folder("first.source_file").alias("delivery"),
        F.date_diff(utc_date("first.arrived_at"), utc_date("event_timestamp")).alias("age"),
    )

    def within(low: int | None, high: int | None):
        return (F.col("age") >= low if low is not None else F.lit(True)) & (F.col("age") <= high if high is not None else F.lit(True))

    counts = aged.groupBy("delivery").agg(
        F.count("*").alias("order_events"), *[F.count_if(within(*ages)).alias(name) for name, ages in LATENESS.items()]
    )
    folders = bronze.select(delivery_folder("source_file").alias("delivery")).distinct()
    return folders.join(counts, "delivery", "left").fillna(0)


def order_change_history(bronze: DataFrame) -> DataFrame:
    """Every accepted version of each order with the time span it was valid.

    Rows of one order that arrive together make one version. A version that equals the one before
    it is left out, so copies and replays add nothing.
    """
    together = [*ORDER_KEY, "processing_time"]
    versions = latest_by_key(cleanse.accepted_rows(bronze), together, [c for c in cleanse.VERSION_ORDER if c not in together])
    values = [c for c in CLEAN_COLUMNS if c not in (*together, "event_date", "quality_score")]
    # An order has one row for each arrival here, so its window stays small however often it was copied.
    arrivals = Window.partitionBy(*ORDER_KEY).orderBy("processing_time")
    changes = versions.withColumn("before", F.lag(F.struct(*values)).over(arrivals)).where(~F.struct(*values).eqNullSafe(F.col("before")))
    valid_to = F.lead("processing_time").over(arrivals)
    return changes.select(
        *ORDER_KEY,
        F.row_number().over(arrivals).alias("version"),
        F.col("processing_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *values,
        "quality_score",
        "event_date",
    )
