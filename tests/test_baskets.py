"""Products bought together, against a plain computation."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from salesmart.plans import baskets
from salesmart.sources.tables import Tables
from tests.conftest import data_dir


def plain_pairs(fact, customer, product):
    names = {r.product_id: r.product_name for r in product.collect() if r.product_name is not None}
    known = {r.customer_id for r in customer.collect()}
    bought = defaultdict(set)
    for r in fact.select("customer_id", "product_id").collect():
        if r.customer_id in known and r.product_id in names:
            bought[r.customer_id].add(names[r.product_id])
    each = Counter(name for own in bought.values() for name in own)
    both = Counter(pair for own in bought.values() for pair in combinations(sorted(own, key=str.encode), 2))
    return {
        (a, b): (each[a], each[b], n, pytest.approx(n * len(bought) / (each[a] * each[b]))) for (a, b), n in both.items()
    }


@pytest.mark.parametrize("at_once", [500, 2])
def test_pairs(spark, monkeypatch, at_once):
    """With 2, the names of most customers are dealt into parts."""
    monkeypatch.setattr(baskets, "NAMES_AT_ONCE", at_once)
    t = Tables(spark, data_dir("odd"))
    tables = t.fact_sales, t.dim_customer, t.dim_product
    found = baskets.products_bought_together(tables[0].unionByName(tables[0]), *tables[1:]).collect()
    expected = plain_pairs(*tables)
    assert len(found) == len(expected)
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in found} == expected


def test_a_very_large_basket_is_spread(spark):
    bought = spark.range(3000).selectExpr("1L AS customer_id", "concat('p', id) AS product_name")
    pairs = baskets.name_pairs(bought)
    assert pairs.count() == 3000 * 2999 // 2
    assert pairs.where("customers_both <> 1").count() == 0
