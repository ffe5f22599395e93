from pyspark.sql import Window
from pyspark.sql import functions as F

from cragline.operators.ids import assign_ids


def test_dense_ids_match_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("src_row")).repartition(7)
    got = assign_ids(df, "rid", ["src_row"], ranges=80)
    expected = df.withColumn("rid", F.row_number().over(Window.orderBy("src_row")))
    assert sorted(map(tuple, got.select("src_row", "rid").collect())) == sorted(
        map(tuple, expected.select("src_row", "rid").collect())
    )


def test_ids_start_from_column(spark):
    df = spark.createDataFrame([(10,), (4,), (7,)], "src_row bigint")
    got = assign_ids(df, "rid", ["src_row"], start=F.lit(100))
    assert sorted(map(tuple, got.collect())) == [(4, 100), (7, 101), (10, 102)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "src_row bigint")
    assert assign_ids(df, "rid", ["src_row"]).count() == 0


def test_rows_take_as_many_ids_as_their_width(spark):
    df = spark.createDataFrame([(i, i % 3 + 1) for i in range(300)], "src_row bigint, n int")
    got = assign_ids(df, "rid", ["src_row"], ranges=7, width="n").orderBy("src_row").collect()
    taken = [i for row in got for i in range(row.rid, row.rid + row.n)]
    assert taken == list(range(1, 601))
