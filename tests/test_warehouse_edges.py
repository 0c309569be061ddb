"""Hand-built edge cases of warehouse modelling, marts and reports."""

import datetime as dt
from decimal import Decimal

from salesmart.operators.checks import foreign_key_violations, unique_violations
from salesmart.plans import marts, reports


def test_unique_check_with_equal_nulls(spark):
    loc = spark.createDataFrame(
        [(1, "Peru", None, None, "1", None), (2, "Peru", None, None, "1", None)],
        "location_id long, country string, city string, state string, postal_code string, address string",
    )
    cols = ["country", "city", "state", "postal_code", "address"]
    assert unique_violations(loc, "dim_location", cols).count() == 0
    found = unique_violations(loc, "dim_location", cols, nulls_distinct=False).collect()
    assert len(found) == 1 and found[0].row_count == 2


def test_foreign_key_check_reports_only_unknown_keys(spark):
    fact = spark.createDataFrame([(1, 5), (2, None), (3, 99), (4, 99)], "sale_id long, store_id long")
    store = spark.createDataFrame([(5,)], "store_id long")
    rows = foreign_key_violations(fact, "fact_sales", "store_id", store, "store_id").collect()
    assert [(r.key_value, r.row_count) for r in rows] == [(99, 2)]
