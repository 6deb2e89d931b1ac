"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that later steps do not compute it
    again and a lost executor costs no more than its own step."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
