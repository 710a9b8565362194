"""Scans of the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
