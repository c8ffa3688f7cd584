"""Leaving copies out before documents are compared."""

from pyspark.sql import functions as F

from paysift.llm.near_duplicates import SET_KEY, without_equal_sets


def test_only_possible_copies_are_moved(spark):
    # 400 documents; 40 of them repeat the set of the one 10 before them. Two have no set or no identifier.
    docs = spark.range(0, 400, 1, 4).withColumn("set", F.when((F.col("id") % 100).between(10, 19), F.col("id") - 10).otherwise(F.col("id")))
    facts = docs.select(
        F.when(F.col("id") != 77, F.col("id")).alias("doc_id"),
        F.when(F.col("id") == 78, 0).otherwise(5).cast("long").alias("n_shingles"),
        F.col("set").alias("key_a"),
        F.col("set").alias("key_b"),
        F.array("set").alias("hashes"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    equal = facts.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*SET_KEY).agg(F.min("doc_id").alias("first_id"))
    found = without_equal_sets(facts, equal).select("doc_id", (F.shiftright("row", 33) == F.spark_partition_id()).alias("stayed")).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(400) if not 10 <= i % 100 < 20 and i not in (77, 78)]
    assert sum(r.stayed for r in found) > 350
