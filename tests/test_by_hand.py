"""Jobs whose results are worked out by hand from a few made-up rows."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from salesmart.functions.rules import date_rule, decimal_rule, integer_rule
from salesmart.plans import analytics, audits, flagship, marts, reports, typed
from salesmart.sources.tables import Tables, write_table
from tests.conftest import data_dir
from tests.rows import Frames, base_record, raw_frame


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_top_stores_count_each_sale_once(spark, tmp_path):
    # Two versions of one customer must not double the sales.
    records = [
        base_record(id=1, customer_email="old@x.example", sale_total_price="10.00"),
        base_record(id=2, customer_email="new@x.example", sale_total_price="2.50"),
        base_record(id=3, store_name="Pets Two", sale_total_price="20.00"),
        base_record(id=4, store_name=None, sale_total_price="99.00"),
        base_record(id=5, store_name="", sale_total_price="99.00"),
    ]
    write_table(raw_frame(spark, records), str(tmp_path), "raw_data")
    assert rows(flagship.top_stores_from_raw(spark, str(tmp_path))) == [
        (1, "Pets Two", "Lima", "Peru", Decimal("20.00")),
        (2, "Pets One", "Lima", "Peru", Decimal("12.50")),
    ]


def small_warehouse(spark):
    day = dt.date
    return Frames(
        fact_sales=spark.createDataFrame(
            [
                (1, day(2021, 5, 3), 1, 1, 2, Decimal("6.00")), (2, day(2021, 5, 1), 1, 1, 1, Decimal("2.00")),
                (3, None, 2, 1, 1, Decimal("4.00")), (4, day(2020, 1, 1), 2, 2, 1, None),
                (5, day(2020, 1, 1), None, 1, 1, Decimal("4.00")), (6, day(2020, 1, 1), 9, None, 1, Decimal("1.00")),
            ],
            "sale_id long, sale_date date, product_id long, store_id long, quantity int, total_price decimal(18,2)",
        ),
        dim_product=spark.createDataFrame(
            [
                (1, 10, "Food", Decimal("2.00"), day(2021, 4, 30), 1), (2, 10, "Food", None, day(2021, 1, 1), 1),
                (3, 11, "Toy", Decimal("3.00"), None, None),
            ],
            "product_id long, source_product_id long, product_name string, price decimal(18,2),"
            " release_date date, supplier_id long",
        ),
        dim_supplier=spark.createDataFrame([(1, "Sup", 5)], "supplier_id long, supplier_name string, location_id long"),
        dim_store=spark.createDataFrame(
            [(1, "One", None), (2, "Two", 5)], "store_id long, store_name string, location_id long"
        ),
        dim_location=spark.createDataFrame([(5, "Peru", "Lima")], "location_id long, country string, city string"),
    )


def test_supplier_price_counts_only_priced_products(spark):
    assert rows(reports.supplier_avg_price(small_warehouse(spark))) == [("Sup", "Peru", 2.0, 1)]


def test_first_sale_lag(spark):
    assert rows(analytics.product_first_sale_lag(small_warehouse(spark))) == [
        (1, 10, "Food", dt.date(2021, 4, 30), dt.date(2021, 5, 1), 1),
        (2, 10, "Food", dt.date(2021, 1, 1), dt.date(2020, 1, 1), -366),
        (3, 11, "Toy", None, None, None),
    ]


def test_supplier_country_mix(spark):
    assert rows(analytics.supplier_country_mix(small_warehouse(spark))) == sorted([
        (1, "Peru", "One", Decimal("12.00"), 0.75), (1, None, "One", Decimal("4.00"), 0.25),
        (2, "Peru", "Two", None, None),
    ], key=repr)


def test_quarantine_is_written_beside_the_typed_table(spark, tmp_path):
    write_table(raw_frame(spark, [base_record(customer_age="n/a"), base_record(id=2)]), str(tmp_path), "raw_data")
    found = typed.quarantine_raw_rows_job(spark, str(tmp_path))
    assert rows(found) == [(0, 1, "customer_age", "n/a")]
    beside = found.inputFiles()[0].rsplit("/", 2)[0] + "/typed_raw_rows.parquet"
    assert spark.read.parquet(beside).count() == 2


def test_reports_of_two_warehouses_stay_apart(spark):
    first = marts.report_store_job(spark, data_dir("sf0.001"))
    count = first.count()
    marts.report_store_job(spark, data_dir("sf0.01"))
    assert first.agg(F.count("*")).first()[0] == count


def test_repeated_and_conflicting_records(spark):
    raw = raw_frame(spark, [
        base_record(id=1), base_record(id=1), base_record(id=1, supplier_name="Sup B"),
        base_record(id=2, customer_country=None, sale_customer_id=""),
        base_record(id=2, customer_country="", sale_customer_id=""),
        base_record(id=3, file_num=1, seller_email=None), base_record(id=4, file_num=1, seller_email=""),
    ])
    found = Frames(raw_data=raw)
    assert rows(audits.duplicate_raw_rows(found)) == [(0, 1, 2)]
    assert rows(audits.shard_row_counts(found)) == [(0, 5, 2, 1, 2), (1, 2, 2, 0, 0)]
    assert rows(audits.source_id_conflicts(found)) == [("product", 1, 2), ("seller", 10001, 2)]
    assert rows(audits.location_blank_ambiguity(found)) == [("", "", "", "1000", "", 2)]


def test_marts_go_wherever_the_caller_stores_them(spark):
    stored = {}
    counts = marts.build_marts(Tables(spark, data_dir("sf0.001")), lambda name, mart: stored.setdefault(name, mart))
    assert {name: mart.count() for name, mart in stored.items()} == dict(rows(counts))
    assert len(stored) == 6


def test_numbers_and_dates_end_with_the_text(spark):
    texts = spark.createDataFrame([("12\n", "1/2/2021\n"), ("12", "1/2/2021")], "n string, d string")
    typed_texts = texts.select(integer_rule("n"), decimal_rule("n"), date_rule("d"))
    assert rows(typed_texts) == [(12, Decimal("12.00"), dt.date(2021, 1, 2)), (None, None, None)]
