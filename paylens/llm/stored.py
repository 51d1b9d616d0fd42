"""Intermediate results written to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylens.session import run_folder
from paylens.sources import materialize


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own in the shared folder.

    Like a checkpoint, this cuts the lineage and survives lost executors. Spark also learns the
    real size; the estimates of a checkpoint multiply with every join of a loop.
    """
    return materialize(df, run_folder(df.sparkSession, "stored"))
