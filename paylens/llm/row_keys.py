"""A key for each row of documents, also where ``doc_id`` is missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """``doc_id``, or where it is null a hash of ``text`` from 2^62 on, after all usual ids."""
    own = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), own)
