"""Store forecasts on held-out months and short histories."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans.forecast import forecast_store_revenue
from salesmart.sources.tables import Tables
from tests.conftest import data_dir


def test_better_than_the_same_month_last_year(spark):
    t = Tables(spark, data_dir("sf0.1"))
    monthly = t.fact_sales.groupBy("store_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("total_price").alias("n"))
    seen = {(r.store_id, r.month): float(r.n or 0) for r in monthly.where("month IS NOT NULL").collect()}
    for year in (2023, 2024):
        rows = forecast_store_revenue(t.fact_sales.where(F.year("sale_date") < year), t.dim_store).collect()
        assert {r.month for r in rows} == {dt.date(year, m, 1) for m in range(1, 13)}
        ours = sum(abs(seen.get((r.store_id, r.month), 0) - r.revenue) for r in rows)
        before = [(seen.get((r.store_id, r.month), 0), seen.get((r.store_id, r.month.replace(year=year - 1)), 0)) for r in rows]
        assert ours < 0.9 * sum(abs(a - b) for a, b in before)


def sales(spark, rows):
    rows = [(store, day, None if total is None else Decimal(total)) for store, day, total in rows]
    return spark.createDataFrame(rows, "store_id long, sale_date date, total_price decimal(18,2)")


def test_short_and_missing_histories(spark):
    stores = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "store_id long, store_name string")
    day = dt.date(2024, 12, 5)
    fact = sales(spark, [(1, day, 100), (2, None, 5), (None, day, 5), (9, day, 5), (3, day, None)])
    rows = forecast_store_revenue(fact, stores, ahead=3).orderBy("month").collect()
    assert [(r.store_id, r.month, r.history_months) for r in rows] == [(1, dt.date(2025, m, 1), 1) for m in (1, 2, 3)]
    assert [r.revenue for r in rows] == pytest.approx([100] * 3, rel=0.3)
    assert forecast_store_revenue(fact.limit(0), stores).count() == 0
