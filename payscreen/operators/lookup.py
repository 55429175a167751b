"""Joins against reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_country(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``country`` by exact match of ``location`` in the lookup.

    The lookup is unique on location, so every payment is kept once;
    unmapped and null locations get a null country. Spark broadcasts the
    lookup while its size in bytes allows it.
    """
    places = lookup.select(F.col("location").alias("_lk_location"), F.col("country"))
    return tx.join(places, tx["location"] == places["_lk_location"], "left").drop("_lk_location")
