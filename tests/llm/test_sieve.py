"""Rows without a partner are told from the others before a join."""

from pyspark.sql import functions as F

from payscreen.llm.sieve import with_may_match


def test_every_partner_is_let_through_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.struct("id", F.col("id").cast("string").alias("name"))).alias("key"), "id")
    keys = rows.where("id % 50 = 1").select("key")
    told = with_may_match(rows, "key", keys)
    assert told.columns == ["key", "id", "may_match"]
    assert told.count() == 20_000
    assert told.where("may_match and id % 50 = 1").count() == 400
    assert told.where("may_match and id % 50 <> 1").count() < 20
    assert with_may_match(rows, "key", keys.limit(0)).where("may_match").isEmpty()
