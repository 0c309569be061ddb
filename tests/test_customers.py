"""Persons and dated versions against plain Python. Names and emails are made up for the tests."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.operators import components
from salesmart.plans import customers
from salesmart.plans.typed import typed_raw_rows
from salesmart.sources.tables import Tables
from tests.conftest import data_dir
from tests.rows import base_record, raw_frame


def persons(rows):
    """Merge the groups that share a key, one record after the other."""
    group = {row[0]: {row[0]} for row in rows}
    seen = {}
    for customer, source, email in rows:
        email = re.sub(r"^\s+|\s+$", "", email or "").lower()
        for key in [("source", source)] * (source is not None) + [("email", email)] * bool(email):
            other = group[seen.setdefault(key, customer)]
            if other is not group[customer]:
                other |= group[customer]
                for member in group[customer]:
                    group[member] = other
    return sorted((c, min(g), len(g)) for c, g in group.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_persons(spark, scale):
    stored = Tables(spark, data_dir(scale)).dim_customer.select("customer_id", "source_customer_id", "email")
    expected = persons([tuple(r) for r in stored.collect()])
    assert sorted(map(tuple, customers.resolve_customers(stored).collect())) == expected


def test_chains_blank_and_common_emails(spark):
    random.seed(1)
    rows = [(i, i // 2, f"m{(i + 1) // 2}@x.example") for i in range(100, 160)]
    rows += [(1, None, "  A@x.example\n"), (2, None, "a@X.example"), (3, None, " "), (4, None, None), (5, None, "")]
    rows += [(i, None, "shop@x.example") for i in range(1000, 4000)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "customer_id long, source_customer_id long, email string")
    assert sorted(map(tuple, customers.resolve_customers(df).collect())) == persons(rows)


def test_a_common_key_is_spread(spark):
    df = spark.range(20_000).withColumn("key", F.lit("same"))
    edges = components.links_by_key(df, "id", "key")
    assert edges.count() == 19_999
    assert edges.groupBy("v").count().agg(F.max("count")).first()[0] < 1_000


ATTRIBUTES = ["first_name", "last_name", "age", "email", "country", "postal_code"]


def history(rows):
    """Periods of each customer from (customer, day, id, attributes)."""
    def order(row):
        return [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in (row[2], *row[3])]

    days = defaultdict(list)
    for row in rows:
        days[row[0], row[1]].append(row)
    found = []
    for (customer, day), own in sorted(days.items()):
        values = max(own, key=order)[3]
        last = found[-1] if found and found[-1][0] == customer else None
        if last and last[3] == values:
            last[4] += len(own)
            continue
        if last:
            last[2] = day
        found.append([customer, day, None, values, len(own)])
    return [(c, a, b, *values, n) for c, a, b, values, n in found]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_of_stored_sales(spark, scale):
    raw = Tables(spark, data_dir(scale)).raw_data
    typed = typed_raw_rows(raw).select("source_customer_id", "sale_date", "customer_age")
    names = ["id", "customer_first_name", "customer_last_name", "customer_email", "customer_country", "customer_postal_code"]
    rows = []
    for r, t in zip(raw.select(names).collect(), typed.collect()):
        if t.source_customer_id is not None and t.sale_date is not None:
            values = (r[1], r[2], t.customer_age, r[3], r[4] or None, r[5] or None)
            rows.append((t.source_customer_id, t.sale_date, r.id, values))
    found = customers.customer_history(raw)
    assert found.columns == ["source_customer_id", "valid_from", "valid_to", *ATTRIBUTES, "sales"]
    assert Counter(map(tuple, found.collect())) == Counter(history(rows))


def test_returning_details_start_a_new_period(spark):
    days = [("1/1/2021", "a"), ("1/2/2021", "b"), ("1/2/2021", "b"), ("1/5/2021", "a"), ("1/6/2021", "a"), ("bad", "c")]
    records = [base_record(id=i, sale_date=day, customer_email=mail) for i, (day, mail) in enumerate(days)]
    rows = customers.customer_history(raw_frame(spark, records)).orderBy("valid_from").collect()
    first, second, third = (dt.date(2021, 1, d) for d in (1, 2, 5))
    assert [(r.valid_from, r.valid_to, r.email, r.sales) for r in rows] == [
        (first, second, "a", 1), (second, third, "b", 2), (third, None, "a", 2)
    ]
