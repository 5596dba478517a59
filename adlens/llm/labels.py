"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_remainder(id_col: str) -> Column:
    """Remainder by 4 of the CRC-32 of an id written as text; spreads ids evenly and for good."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4


def held_out(id_col: str) -> Column:
    """Rows whose labels are never learned from, so that they can measure a classifier."""
    return F.coalesce(id_remainder(id_col) == 2, F.lit(False))
