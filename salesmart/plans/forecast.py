"""Forecast the monthly revenue of stores from their trend and season."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.rules import month_start
from salesmart.sources.tables import Tables

#: How strongly a store's season and trend are held back towards none, in months of history.
SEASON_HELD, TREND_HELD = 3.0, 12.0


def _inputs(months: np.ndarray, first: int, last: int) -> np.ndarray:
    """A constant, the time since the history's middle in years, and the calendar month of months counted from year 0."""
    years = (months - (first + last) / 2) / 12
    return np.column_stack([np.ones(len(months)), years, months[:, None] % 12 == np.arange(12)])


def fit_and_extend(months: np.ndarray, revenue: np.ndarray, last: int, ahead: int) -> np.ndarray:
    """Revenue of the ``ahead`` months after ``last``, by ridge regression on the months with sales and the empty ones between."""
    first = int(months.min())
    history = np.zeros(last - first + 1)
    history[months - first] = revenue
    x = _inputs(np.arange(first, last + 1), first, last)
    held = np.diag([1e-9, TREND_HELD, *[SEASON_HELD] * 12])
    weights = np.linalg.solve(x.T @ x + held, x.T @ history)
    return np.maximum(_inputs(np.arange(last + 1, last + 1 + ahead), first, last) @ weights, 0)


def forecast_store_revenue(fact: DataFrame, store: DataFrame, ahead: int = 12) -> DataFrame:
    """``store_id``, ``store_name``, ``month``, the ``revenue`` to expect and the ``history_months`` it rests on.

    The forecast covers the ``ahead`` months after the last month with any sale.
    Sales are summed up by store and month first; then each store has a model of
    its own, fitted in parallel on as many rows as it has months. A short history
    gives little trend and season, and a single month is carried on. Stores
    without dated sales have no forecast; months without sales count as zero.
    """
    sales = fact.where("sale_date IS NOT NULL AND store_id IS NOT NULL AND total_price IS NOT NULL")
    monthly = sales.groupBy("store_id", month_start("sale_date").alias("month")).agg(
        F.sum("total_price").cast("double").alias("revenue")
    )
    number = (F.year("month") * 12 + F.month("month") - 1).alias("number")
    end = fact.agg(F.max("sale_date")).first()[0] or dt.date(1970, 1, 1)
    last = end.year * 12 + end.month - 1

    def extend(own: pd.DataFrame) -> pd.DataFrame:
        months = own["number"].to_numpy()
        revenue = fit_and_extend(months, own["revenue"].to_numpy(), last, ahead)
        coming = [dt.date(m // 12, m % 12 + 1, 1) for m in range(last + 1, last + 1 + ahead)]
        return pd.DataFrame(
            {"store_id": own["store_id"].iloc[0], "month": coming, "revenue": revenue.round(2), "history_months": last - months.min() + 1}
        )

    schema = "store_id long, month date, revenue double, history_months int"
    found = monthly.select("store_id", number, "revenue").groupBy("store_id").applyInPandas(extend, schema)
    names = store.select("store_id", "store_name")
    return found.join(names, "store_id").select("store_id", "store_name", "month", "revenue", "history_months")


def forecast_store_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return forecast_store_revenue(t.fact_sales, t.dim_store)
