"""Approximate profiles against exact counts, and customer segments against
a direct computation of their features."""

import numpy as np
from pyspark.sql import functions as F

from salesmart.plans import approx, audits, reports
from salesmart.sources.tables import Tables
from tests.conftest import data_dir


def within(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_column_profile_estimates(spark):
    t = Tables(spark, data_dir("sf0.1"))
    exact = {r.column_name: r for r in audits.raw_profile(t).collect()}
    est = {r.column_name: r for r in approx.approx_column_profile(t).collect()}
    assert set(est) == set(exact) and len(est) == 51
    for c, e in exact.items():
        assert est[c].null_count == e.null_count and est[c].row_count == e.row_count
        assert within(est[c].distinct_approx, e.distinct_count), c


def test_distinct_customers_by_country(spark):
    t = Tables(spark, data_dir("odd"))
    exact = {r.country: r.customers for r in reports.customers_by_country(t).collect() if r.customers > 0}
    est = {r.country: r.customers_approx for r in approx.approx_distinct_customers_by_country(t).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], exact[k]) for k in exact)


def test_quantiles_rank_error(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = approx.approx_check_quantiles(t).collect()
    totals = (
        t.fact_sales.join(t.dim_store.select("store_id"), "store_id")
        .where(F.col("total_price").isNotNull())
        .groupBy("store_id")
        .agg(F.sort_array(F.collect_list(F.col("total_price").cast("double"))).alias("v"))
    )
    values = {r.store_id: r.v for r in totals.collect()}
    assert {r.store_id for r in got} == set(values)
    for r in got:
        v = np.array(values[r.store_id])
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            target = q * len(v)
            slack = max(1.0, 0.01 * len(v))
            assert lo - slack <= target <= hi + slack, (r.store_id, q)
