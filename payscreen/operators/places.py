"""Location data quality: spelling variants, unmapped places, new places per user.

Unicode normalisation runs on distinct location strings only (a few per
city), never on every payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.functions.text import clean_location
from payscreen.operators.lookup import attach_country
from payscreen.operators.rules import DEFAULT_COUNTRY_ABOVE, window_distinct


def location_spelling_variants(tx: DataFrame) -> DataFrame:
    """Cleaned locations written two or more raw ways, with all spellings."""
    per_spelling = tx.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    cleaned = per_spelling.withColumn("cleaned", clean_location(F.col("location")))
    out = cleaned.groupBy("cleaned").agg(
        F.array_sort(F.collect_list("location")).alias("spellings"),
        F.sum("n").cast("long").alias("payments"),
    )
    return out.where(F.size("spellings") >= 2).select(
        "cleaned", F.size("spellings").alias("variants"), "spellings", "payments"
    )


def unmapped_locations(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Locations absent from the lookup, with the entry each matches after cleanup.

    ``cleaned_match`` is the one lookup location equal after NFC
    normalisation, trimming and lower-casing on both sides; null when none
    or several match.
    """
    per_location = tx.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("users"),
    )
    names = lookup.select(F.col("location").alias("_known"))
    missing = per_location.join(names, per_location["location"] == names["_known"], "left_anti")
    clean_lookup = lookup.select(F.col("location").alias("_match"), clean_location(F.col("location")).alias("_clean"))
    unique_clean = clean_lookup.groupBy("_clean").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_match").alias("_match")
    ).where(F.col("_n") == 1)
    candidates = unique_clean.select("_clean", "_match")
    keyed = missing.withColumn("_clean", clean_location(F.col("location")))
    out = keyed.join(candidates, "_clean", "left")
    return out.select("location", "payments", "users", F.col("_match").alias("cleaned_match"))


def visited_places(history: DataFrame) -> DataFrame:
    """Each user's distinct places in the history; a null place is kept, so every user with history has a row."""
    return history.where(F.col("user_id").isNotNull()).select("user_id", "location").distinct()


def new_locations(visited: DataFrame, users: DataFrame, live: DataFrame) -> DataFrame:
    """Live payments in places their user never paid in before.

    ``visited`` comes from :func:`visited_places`, ``users`` is its number of
    places per user as ``history_locations``. Pass both as stored tables: a
    join with a stored table can be split at run time when one user holds
    many of the live rows, one with a fresh aggregate cannot.
    """
    rows = live.where(F.col("user_id").isNotNull() & F.col("location").isNotNull())
    fresh = rows.join(visited, ["user_id", "location"], "left_anti")
    out = fresh.join(users, "user_id")
    return out.select("kafka_partition", "kafka_offset", "user_id", "location", "event_time", F.col("history_locations").cast("long"))


def _piece(text: Column, size: Column, i: int, parts: int, shift: Column | int = 0) -> Column:
    """Piece ``i`` of ``parts`` that a text of ``size`` characters is cut into, moved by ``shift``."""
    begin, end = (F.floor(size * k / parts).cast("int") for k in (i, i + 1))
    return F.substring(text, begin + shift + 1, end - begin)


def closest_places(names: DataFrame, lookup: DataFrame, edits: int = 2) -> DataFrame:
    """The lookup locations closest to each name of ``names`` (column ``location``), within ``edits`` edits.

    Columns: ``location``, ``matches``, ``distance`` and ``country``, null if the
    matches lie in several. Names without a match are left out.

    A place is cut into one piece more than there may be edits, so a name that
    close to it holds some piece unchanged, moved by no more than the edits.
    Names and places meet on such pieces; only those that do are compared.
    """
    parts = edits + 1
    clean = lambda rows: rows.withColumn("clean", clean_location(F.col("location"))).withColumn("size", F.length("clean"))
    places = clean(lookup.select("location", "country")).select(F.col("location").alias("place"), "country", F.col("clean").alias("place_clean"), "size")
    pieces = places.select("*", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _piece(F.col("place_clean"), F.col("size"), i, parts).alias("piece")) for i in range(parts)])).alias("own"))
    pieces = pieces.select("place", "country", "place_clean", "size", "own.i", "own.piece")
    nearby = clean(names.where("location is not null").select("location").distinct()).withColumnRenamed("size", "length")
    tried = nearby.select("*", F.explode(F.sequence(F.greatest(F.col("length") - edits, F.lit(0)), F.col("length") + edits)).alias("size"))
    moved = tried.select("location", "clean", "size", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift"))
    begins = lambda i: F.floor(F.col("size") * i / parts) + F.col("shift") >= 0
    own = moved.select("location", "clean", "size", F.explode(F.array(*[
        F.when(begins(i), F.struct(F.lit(i).alias("i"), _piece(F.col("clean"), F.col("size"), i, parts, F.col("shift")).alias("piece"))) for i in range(parts)
    ])).alias("own")).where("own is not null").select("location", "clean", "size", "own.i", "own.piece").distinct()
    met = own.join(pieces, ["size", "i", "piece"]).select("location", "clean", "place", "place_clean", "country").distinct()
    close = met.withColumn("distance", F.levenshtein("clean", "place_clean")).where(F.col("distance") <= edits)
    # A name is close to a few places at most, whatever the number of payments.
    ranked = close.groupBy("location", "distance").agg(F.array_sort(F.collect_set("place")).alias("matches"), F.min("country").alias("country"), F.max("country").alias("other"))
    best = ranked.groupBy("location").agg(F.min(F.struct("distance", "matches", "country", "other")).alias("b"))
    return best.select("location", "b.matches", "b.distance", F.when(F.col("b.country") == F.col("b.other"), F.col("b.country")).alias("country"))


def hidden_country_alerts(tx: DataFrame, lookup: DataFrame, repaired: DataFrame, above: int = DEFAULT_COUNTRY_ABOVE) -> DataFrame:
    """User windows that the country rule flags only once misspelled locations are ``repaired``."""
    fixed = lookup.select("location", "country").unionByName(repaired.where("country is not null").select("location", "country"))
    exact = window_distinct(attach_country(tx, lookup), "country", name="exact_count")
    found = window_distinct(attach_country(tx, fixed), "country").where(F.col("country_count") > above)
    both = found.join(exact.select(F.col("user_id").alias("u"), F.col("window_start").alias("w"), "exact_count"), F.col("user_id").eqNullSafe(F.col("u")) & (F.col("window_start") == F.col("w")))
    return both.where(F.col("exact_count") <= above).select("user_id", "window_start", "exact_count", "country_count")
