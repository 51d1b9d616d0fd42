"""Writing marts and tables so that a later job reads a stored relation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``; partition columns let later scans prune folders.

    Rows are first dealt by those columns into pieces of about the advisory partition size, so
    a folder gets as many files as its data needs, not one from every task. Overwriting replaces
    the whole table, also where the session would replace only folders that get new rows.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                spark: SparkSession | None = None) -> DataFrame:
    """Store a mart and read it back, cutting the lineage of the plan that built it.

    The revenue mart reads the payments mart as a stored relation in the same way.
    ``path`` must be on storage every executor can reach.
    """
    write_table(df, path, partition_by)
    session = spark or df.sparkSession
    return session.read.schema(df.schema).parquet(path)
