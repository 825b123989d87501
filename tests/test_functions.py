from pyspark.sql import functions as F

from sparkmine.functions.joins import cut_sides, paired_rows


def test_join_by_pieces_equals_plain_join(spark):
    # Key 0 is hot (600 rows), so it is cut into several pieces.
    rows = [(0, i) for i in range(600)] + [(k, i) for k in range(1, 30) for i in range(k)]
    left = spark.createDataFrame(rows, "key long, a long")
    right = spark.createDataFrame(rows, "key long, b long")
    cut = paired_rows(left, right, "key", piece=50)
    plain = left.join(right, "key")
    assert cut.count() == plain.count() == 600 * 600 + sum(k * k for k in range(1, 30))
    assert cut.exceptAll(plain.select(*cut.columns)).count() == 0
    assert cut.groupBy("key", "a", "b").count().where(F.col("count") > 1).count() == 0


def test_a_lookup_leaves_a_hot_key_uncopied(spark):
    hot = spark.range(100_000).select(F.lit(1).cast("long").alias("key"), F.col("id").alias("b"))
    one = spark.createDataFrame([(1, 7)], "key long, a long")
    asked, pieces = cut_sides(one, hot, "key")
    assert pieces.count() == 100_000
    sizes = [row["count"] for row in pieces.groupBy("_b").count().collect()]
    assert max(sizes) < 400 and asked.count() == len(sizes)
    assert paired_rows(one, hot, "key").count() == 100_000


def test_rows_on_one_side_only_are_not_paired(spark):
    left = spark.createDataFrame([(1, 1), (2, 2), (None, 3)], "key long, a long")
    right = spark.createDataFrame([(2, 5), (3, 6), (None, 7)], "key long, b long")
    assert [tuple(row) for row in paired_rows(left, right, "key").collect()] == [(2, 2, 5)]
