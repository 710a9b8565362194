"""Parquet folders as sinks of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists at ``path`` (an empty table counts); only lists files."""
    try:
        spark.read.format("text").load(path).schema
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed: it left its success marker.
    What an interrupted write leaves behind doesn't count."""
    return table_exists(spark, f"{path}/_SUCCESS")


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch's rows to the table at ``root`` as a folder of its
    own; a repeated batch replaces what it wrote before."""
    rows.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
