"""Telling cheaply which rows of a large table surely have no partner in a join.

A join of large rows with few keys moves every row to meet them. Here the keys
are first noted in a bitmap of bounded size, which goes to all tasks, so that
only rows that may have a partner need to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 2 MB. Keys beyond some millions only let more rows pass that have no partner.
BITS = 1 << 24
PART = 1 << 15


def with_may_match(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``may_match``: false only if the row's ``key`` isn't in ``keys``, a table of one column of the same type."""
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS)).cast("int")
    noted = keys.select(bit(keys.columns[0]).alias("bit"))
    parts = noted.groupBy(F.floor(F.col("bit") / PART).cast("int").alias("_part")).agg(F.bitmap_construct_agg(F.col("bit") % PART).alias("_bits"))
    placed = rows.withColumn("_bit", bit(key)).withColumn("_part", F.floor(F.col("_bit") / PART).cast("int"))
    at = F.col("_bit") % PART
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = placed.join(F.broadcast(parts), "_part", "left").withColumn("may_match", F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False)))
    return found.drop("_part", "_bit", "_bits")
