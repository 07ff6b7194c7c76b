"""Dense numbering across key ranges and groups."""

import random

from pyspark.sql import functions as F

from starload.operators.keys import dense_sequence


def test_dense_sequence_matches_a_sort(spark):
    rng = random.Random(5)
    keys = rng.sample(range(1, 10_000_000), 5000)
    rows = [(k, rng.randint(1, 9)) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, g bigint").repartition(7)
    got = {r["k"]: r["surrogate_key"] for r in dense_sequence(df, "g", "k", start=11, rows_per_bucket=300).collect()}
    want = {k: i + 11 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_dense_sequence_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "k bigint, g bigint")
    assert dense_sequence(df, "g", "k").count() == 0
    assert dense_sequence(spark.range(3).select(F.col("id").alias("k"), F.lit(1).alias("g")), "g", "k").count() == 3
