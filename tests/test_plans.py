"""Plan shape: no Python in any plan, filters reach the scan, the fact is
reduced before it meets a dimension."""

import pytest

from salesmart.plans import analytics, audits, marts, reports, typed
from tests.conftest import data_dir

JOBS = [
    typed.typed_raw_rows_job, typed.quarantine_raw_rows_job,
    marts.mart_reconciliation_job,
    reports.top_products_job, reports.sales_by_geography_job, reports.rating_extremes_job,
    audits.raw_profile_job, audits.late_raw_rows_job, analytics.category_year_cube_job,
    analytics.customer_cohort_retention_job,
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in text


def test_mart_reduces_fact_before_join(spark):
    from salesmart.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    mart = marts.report_product(t.fact_sales, t.dim_product)
    text = mart._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate over product_id sits below the join with the product table.
    join_at = text.find("Join Inner")
    partial = text.find("Aggregate [product_id", join_at)
    assert join_at >= 0 and partial > join_at


def test_filters_and_columns_reach_the_scan(spark):
    from salesmart.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    df = audits.expired_product_sales(t)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(sale_date)]" in text or (
        "IsNotNull(sale_date)" in text and "IsNotNull(product_id)" in text
    )
    assert "ReadSchema: struct<sale_id:bigint,sale_date:date,product_id:bigint>" in text
