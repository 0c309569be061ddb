import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_keys


def test_dense_keys_equal_global_row_number(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"v{i % 11}", i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, c int").distinct()
    expected = {
        tuple(r[1:]): r[0]
        for r in df.select(
            F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])).alias("k"),
            *df.columns,
        ).collect()
    }
    for partitions in (1, 3, 7, 16):
        got = {tuple(r[1:]): r[0] for r in dense_keys(df, "k", partitions=partitions).collect()}
        assert got == expected


def test_dense_keys_same_for_repartitioned_input(spark):
    df = spark.createDataFrame([(i, f"x{i % 13}") for i in range(200)], "a int, b string")
    one = dense_keys(df.coalesce(1), "k", partitions=4).collect()
    many = dense_keys(df.repartition(7), "k", partitions=4).collect()
    assert sorted(one) == sorted(many)
    assert sorted(r.k for r in one) == list(range(1, 201))


def test_distinct_rows_need_no_shuffle_of_their_own(spark):
    df = spark.createDataFrame([(i % 50, None if i % 3 else "x") for i in range(600)], "a int, b string")
    rows = dense_keys(df, "key", partitions=4, distinct=True).orderBy("key").collect()
    assert [r.key for r in rows] == list(range(1, 101))
    assert {(r.a, r.b) for r in rows} == {tuple(r) for r in df.distinct().collect()}
    plan = df.repartitionByRange(4, "a", "b").distinct()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
