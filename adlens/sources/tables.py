"""Access to the Parquet tables of the advertising logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "conversion_log", "display_impressions", "search_log", "audience_ads", "audience_pairs",
    "user_profiles", "exposure_ads", "auction_log", "request_lists", "bid_changes",
    "forecast_requests",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
