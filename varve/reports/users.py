"""User engagement metrics computed from activity bitmasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.bitmask import last_days_mask, longest_streak, weekend_mask


def compute_monthly_engagement(browser_masks: DataFrame) -> DataFrame:
    """Aggregate per-browser activity bitmasks into engagement metrics per user and month."""
    mask = F.col("datelist_int")
    month = F.col("month")
    return (
        browser_masks.groupBy("user_id", month)
        .agg(
            F.count("*").cast("int").alias("browsers"),
            F.bit_or("mask").alias("datelist_int"),
        )
        .withColumns(
            {
                "days_active": F.bit_count(mask),
                "weekend_days": F.bit_count(mask.bitwiseAND(weekend_mask(month))),
                "longest_streak": longest_streak(mask),
                "active_last_week": mask.bitwiseAND(last_days_mask(month, 7)) != 0,
            }
        )
    )
