import datetime as dt
from decimal import Decimal

from salesmart.functions import date_rule, decimal_rule, integer_rule, source_key


def typed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select(
        integer_rule("s").alias("i"), decimal_rule("s").alias("d"), date_rule("s").alias("t")
    ).collect()


def test_integer_rule(spark):
    rows = typed(spark, ["", "n/a", "3.7", " 7 ", "-3.7", "99999999999", None, "12", "x30"])
    assert [r.i for r in rows] == [None, None, 3, 7, -3, None, None, 12, None]


def test_decimal_rule(spark):
    rows = typed(spark, ["19.49", "0.49", "$12.50", "N/A", " 2.5 ", "19.495", "-1", "", None])
    assert [r.d for r in rows] == [
        Decimal("19.49"), Decimal("0.49"), None, None, Decimal("2.50"),
        Decimal("19.50"), Decimal("-1.00"), None, None,
    ]


def test_date_rule(spark):
    rows = typed(spark, ["2/3/2021", "02/03/2021", "2/30/2021", "2/3/2021 x", "2021-02-03",
                         "1/13/2019 00:00", "12/31/2024", None])
    d = dt.date
    assert [r.t for r in rows] == [d(2021, 2, 3), d(2021, 2, 3), None, None, None, None,
                                   d(2024, 12, 31), None]


def test_source_key_is_64_bit(spark):
    df = spark.createDataFrame([(0, 10001), (1, 1), (300000, 5)], "f int, i int")
    keys = [r.k for r in df.select(source_key("f", "i").alias("k")).collect()]
    assert keys == [10001, 10001, 3000000005]
    wide = [r.k for r in df.select(source_key("f", "i", 10**9).alias("k")).collect()]
    assert wide[0] != wide[1]


def test_decimal_rule_takes_the_money_type(spark):
    from pyspark.sql.types import DecimalType

    df = spark.createDataFrame([("19.49",), ("0.49",), ("4.5",)], "s string")
    whole = [r.d for r in df.select(decimal_rule("s", DecimalType(10, 0)).alias("d")).collect()]
    assert whole == [Decimal("19"), Decimal("0"), Decimal("5")]
