"""Marts that are brought up to date load by load, against marts built anew."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart.plans import marts
from salesmart.plans.publish import MART_KEYS, mart_records
from salesmart.plans.refresh import latest_shards, refresh_marts
from salesmart.sources.tables import Tables, parquet_store, read_table
from tests.conftest import data_dir

DIMENSIONS = ["dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_location"]


def with_sales(t, condition):
    return SimpleNamespace(fact_sales=t.fact_sales.where(condition), **{name: getattr(t, name) for name in DIMENSIONS})


def records(built):
    rows = mart_records(built).collect()
    return {(r.mart_name, tuple(r.record_key), r.measure): r.value for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loads_add_up_to_a_full_rebuild(spark, tmp_path, scale):
    t, folder = Tables(spark, data_dir(scale)), str(tmp_path)
    part = F.pmod(F.xxhash64("sale_id"), F.lit(20))
    loads = {"2024/01 a%": part < 12, "2": (part >= 12) & (part < 19), "02": part == 19}
    for load in ["2024/01 a%", "2", "2", "02"]:  # one load is applied twice
        changes = refresh_marts(with_sales(t, loads[load]), folder, load, parquet_store(spark, folder))
    whole = marts.all_marts(t)
    stored = {name: read_table(spark, folder, name) for name in whole}
    for name in whole:
        assert stored[name].columns == whole[name].columns
        assert [f.dataType for f in stored[name].schema] == [f.dataType for f in whole[name].schema]
        assert Counter(stored[name].collect()) == Counter(whole[name].collect())
    new, old, only = records(whole), records(marts.all_marts(with_sales(t, part < 19))), records(marts.all_marts(with_sales(t, part == 19)))
    found = {(r.mart_name, tuple(r.record_key), r.measure): r for r in changes.collect()}
    assert found.keys() == only.keys() and len(found) == changes.count()
    for key, row in found.items():
        assert row.new_value == new[key] and row.old_value == old.get(key)
    dated = {key[1]: row.sales_added for key, row in found.items() if key[0] == "report_time"}
    assert sum(dated.values()) == t.fact_sales.where(part == 19).count()
    assert set(MART_KEYS) == {key[0] for key in found}


def test_latest_shards(spark):
    ids = [None, 5, 90_000, 99_999, 100_001, 109_999]
    fact = spark.createDataFrame([(i,) for i in ids], "source_id long")
    assert [r.source_id for r in fact.where(latest_shards(fact)).collect()] == [100_001, 109_999]
    assert fact.where("source_id IS NULL").select(latest_shards(fact.limit(0))).first()[0] is False
