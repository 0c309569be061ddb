"""The wide sales table and mart records."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import marts, publish
from salesmart.sources.tables import Tables, parquet_store
from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tests.rows import Frames

WIDE_SQL = """
SELECT f.sale_id, f.source_id, f.sale_date, year(f.sale_date)::INT AS sale_year, f.quantity, f.total_price,
  f.product_id, p.product_name, p.category, u.supplier_name, ul.country AS supplier_country,
  f.store_id, s.store_name, sl.city AS store_city, sl.country AS store_country,
  f.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name, cl.country AS customer_country,
  f.seller_id, e.first_name AS seller_first_name, e.last_name AS seller_last_name, el.country AS seller_country
FROM fact_sales f
LEFT JOIN dim_product p USING (product_id) LEFT JOIN dim_supplier u ON u.supplier_id = p.supplier_id
LEFT JOIN dim_location ul ON ul.location_id = u.location_id
LEFT JOIN dim_store s ON s.store_id = f.store_id LEFT JOIN dim_location sl ON sl.location_id = s.location_id
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id LEFT JOIN dim_location cl ON cl.location_id = c.location_id
LEFT JOIN dim_seller e ON e.seller_id = f.seller_id LEFT JOIN dim_location el ON el.location_id = e.location_id
"""


def test_wide_sales(spark, tmp_path):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    for _ in range(2):  # a rerun replaces the table
        stored = publish.publish_wide_sales(spark, t, str(tmp_path))
    assert_same(stored, duck(folder), WIDE_SQL)


def test_one_year_reads_its_own_files(spark, tmp_path):
    stored = publish.publish_wide_sales(spark, Tables(spark, data_dir("sf0.001")), str(tmp_path))
    one = stored.where("sale_year = 2021")
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert files and all("sale_year=2021" in f for f in files)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_year" in plan
    assert stored.where("sale_year IS NULL").count() == stored.where("sale_date IS NULL").count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mart_records(spark, tmp_path, scale):
    t = Tables(spark, data_dir(scale))
    given = Frames(**{n: getattr(t, n) for n in ["fact_sales", "dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_location"]})
    for _ in range(2):
        rows = publish.publish_mart_records(given, parquet_store(spark, str(tmp_path))).collect()
    found = {(r.mart_name, tuple(r.record_key), r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    expected = {}
    for name, mart in marts.all_marts(t).items():
        keys = publish.MART_KEYS[name]
        for row in mart.collect():
            key = tuple(None if row[k] is None else str(row[k]) for k in keys)
            for measure in set(mart.columns) - set(keys):
                expected[name, key, measure] = None if row[measure] is None else float(row[measure])
    assert found.keys() == expected.keys()
    assert all(found[k] == (v if v is None else pytest.approx(v)) for k, v in expected.items())
