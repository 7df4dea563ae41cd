"""Column rules of the pipeline, as native Spark expressions and as SQL functions."""

from orderpulse.functions.category import normalize_category
from orderpulse.functions.masking import mask_customer_id
from orderpulse.functions.quality import quality_score, quality_tenths
from orderpulse.functions.timeutil import utc_date, utc_hour_start, utc_hour_of_day

__all__ = [
    "normalize_category",
    "mask_customer_id",
    "quality_score",
    "quality_tenths",
    "utc_date",
    "utc_hour_start",
    "utc_hour_of_day",
]
