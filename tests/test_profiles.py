"""Profiles of persons against plain Python."""

from collections import Counter

import pytest

from salesmart.plans.customers import resolve_customers
from salesmart.plans.profiles import build_customer_profiles
from salesmart.sources.tables import Tables
from tests.conftest import data_dir


def favourite(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles(spark, tmp_path, scale):
    t = Tables(spark, data_dir(scale))
    person = {r.customer_id: r.person_id for r in resolve_customers(t.dim_customer).collect()}
    categories = {r.product_id: r.category for r in t.dim_product.collect()}
    stores = {r.store_id for r in t.dim_store.collect()}
    sales, pets = {p: [] for p in person.values()}, {p: set() for p in person.values()}
    for row in t.fact_sales.collect():
        if row.customer_id in person:
            sales[person[row.customer_id]].append(row)
    for row in t.dim_pet.where("pet_type IS NOT NULL").collect():
        if row.customer_id in person:
            pets[person[row.customer_id]].add(row.pet_type)
    records, expected = Counter(person.values()), {}
    for who, own in sales.items():
        dates = [r.sale_date for r in own if r.sale_date]
        totals = [r.total_price for r in own if r.total_price is not None]
        expected[who] = (
            records[who], sorted(pets[who]), len(own), min(dates, default=None), max(dates, default=None),
            sum(totals) if totals else None, favourite(categories.get(r.product_id) for r in own),
            favourite(r.store_id for r in own if r.store_id in stores),
        )
    for _ in range(2):  # a rerun replaces the table
        found = build_customer_profiles(spark, t, str(tmp_path)).collect()
    assert len(found) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in found} == expected
