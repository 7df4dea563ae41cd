"""Row quality score: 1.0 less penalties for missing ids and invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quality_tenths(customer_id, product_id, quantity, unit_price, discount) -> Column:
    """The score in integer tenths before flooring at zero.

    Penalties: customer NULL or empty 2; product NULL or empty 2; quantity NULL or below 1, 3;
    price NULL or negative 3; discount NULL 1, else below 0 or above 1, 2. Working in integer
    tenths keeps 0.7 exactly 0.7 instead of a rounded single-precision value.
    """
    cust, prod, qty, price, disc = map(_col, (customer_id, product_id, quantity, unit_price, discount))

    def penalty(cond: Column, tenths: int) -> Column:
        return F.when(cond, F.lit(tenths)).otherwise(F.lit(0))

    discount_penalty = (
        F.when(disc.isNull(), F.lit(1)).when((disc < 0) | (disc > 1), F.lit(2)).otherwise(F.lit(0))
    )
    return (
        F.lit(10)
        - penalty(cust.isNull() | (cust == ""), 2)
        - penalty(prod.isNull() | (prod == ""), 2)
        - penalty(qty.isNull() | (qty < 1), 3)
        - penalty(price.isNull() | (price < 0), 3)
        - discount_penalty
    )


def quality_score(customer_id, product_id, quantity, unit_price, discount) -> Column:
    """Quality score in [0, 1] as an exact tenth (a double)."""
    tenths = quality_tenths(customer_id, product_id, quantity, unit_price, discount)
    return (F.greatest(F.lit(0), tenths).cast("double") / F.lit(10.0)).alias("quality_score")


def quality_score_sql(customer_id: str, product_id: str, quantity: str, unit_price: str, discount: str) -> str:
    return (
        "CAST(greatest(0, 10"
        f" - CASE WHEN {customer_id} IS NULL OR {customer_id} = '' THEN 2 ELSE 0 END"
        f" - CASE WHEN {product_id} IS NULL OR {product_id} = '' THEN 2 ELSE 0 END"
        f" - CASE WHEN {quantity} IS NULL OR {quantity} < 1 THEN 3 ELSE 0 END"
        f" - CASE WHEN {unit_price} IS NULL OR {unit_price} < 0 THEN 3 ELSE 0 END"
        f" - CASE WHEN {discount} IS NULL THEN 1 WHEN {discount} < 0 OR {discount} > 1 THEN 2 ELSE 0 END"
        ") AS DOUBLE) / 10.0D"
    )
