"""Test that results stay correct when lost shuffle output forces a partial recomputation."""

from collections import Counter

from loadquay.operators.ordered import add_row_number
from loadquay.operators.skew import balanced_join
from tests.support import settings


def read_with_shuffle_loss(df):
    """Read half of the partitions, drop all shuffle output, then read the other half."""
    spark = df.sparkSession
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rdd = df.select("*").rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    rows_before_loss = spark.sparkContext.runJob(rdd, list, partition_ids[::2])
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        spark._jvm.org.apache.spark.SparkEnv.get().executorId()
    )
    rows_after_loss = spark.sparkContext.runJob(rdd, list, partition_ids[1::2])
    assert rows_before_loss and rows_after_loss
    return Counter(map(tuple, rows_before_loss + rows_after_loss))


def test_nondeterministic_salt_drops_rows_after_shuffle_loss(spark):
    random_salt_df = spark.range(2_000).selectExpr(
        "id", "reflect('java.lang.Math', 'random') AS salt"
    )
    assert (
        len(read_with_shuffle_loss(random_salt_df.repartition(8, "salt").select("id")))
        < 2_000
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, large):
    df = spark.range(2_000).selectExpr("id % 3 AS k", "id % 500 AS v")
    joined_df = balanced_join(
        df.repartition(5), spark.range(2).selectExpr("id k", "id w"), ["k"]
    )
    expected = Counter(
        (i % 3, i % 500, i % 3 if i % 3 < 2 else None) for i in range(2_000)
    )
    assert read_with_shuffle_loss(joined_df) == expected


def test_hot_key_row_numbers_are_stable_after_shuffle_loss(spark, large):
    df = spark.range(2_000).selectExpr("0 AS k", "id").repartition(5)
    numbered_df = add_row_number(df, "k", ["id"], "no")
    assert read_with_shuffle_loss(numbered_df) == Counter(
        (0, i, i + 1) for i in range(2_000)
    )
