"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store a result in the shared checkpoint folder, so later steps survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_digest(text: str) -> Column:
    """Digest that tells texts apart where keys do not; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
