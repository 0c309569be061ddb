"""A repaired warehouse against plain Python."""

import pytest

from salesmart.plans.repair import repair_warehouse
from salesmart.schemas import FOREIGN_KEYS, NATURAL_KEYS, PRIMARY_KEYS, WAREHOUSE_TABLES
from salesmart.sources.tables import Tables, read_table
from tests.conftest import data_dir


def repaired(tables):
    """The repaired rows of each table as dictionaries, and the expected counts."""
    order = {"dim_supplier": "contact_name", "dim_store": "phone"}
    moved = {name: {} for name in tables}
    for name, columns in NATURAL_KEYS:
        groups, key = {}, PRIMARY_KEYS[name]
        for row in tables[name]:
            if None not in (names := tuple(row[c] for c in columns)):
                groups.setdefault(names, []).append(row)
        for rows in groups.values():
            first = min(rows, key=lambda r: ((v := r.get(order.get(name))) is not None, v or "", r[key]))
            moved[name] |= {r[key]: first[key] for r in rows if r is not first}
    known = {name: {row[PRIMARY_KEYS[name]] for row in rows} for name, rows in tables.items()}
    kept, counts = {}, {}
    for name, rows in tables.items():
        kept[name] = [dict(row) for row in rows if row[PRIMARY_KEYS[name]] not in moved[name]]
        went = cleared = 0
        for child, column, parent in FOREIGN_KEYS:
            for row in kept[name] if child == name else []:
                old = row[column]
                row[column] = moved[parent].get(old, old if old in known[parent] else None)
                went += row[column] not in (old, None)
                cleared += old is not None and row[column] is None
        counts[name] = (len(rows), len(rows) - len(kept[name]), went, cleared)
    return kept, counts


def rows_of(t):
    return {name: [r.asDict() for r in getattr(t, name).collect()] for name in WAREHOUSE_TABLES}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_copy(spark, tmp_path, scale):
    t, folder = Tables(spark, data_dir(scale)), str(tmp_path / "first")
    rows, counts = repaired(rows_of(t))
    assert {r[0]: tuple(r[1:]) for r in repair_warehouse(t, folder).collect()} == counts
    assert sum(n for _, *changes in counts.values() for n in changes)
    for name, stored in rows_of(Tables(spark, folder)).items():
        order = lambda r: r[PRIMARY_KEYS[name]]
        assert sorted(stored, key=order) == sorted(rows[name], key=order)
    assert read_table(spark, folder, "warehouse_audit").where("violations > 0").count() == 0
    listed = read_table(spark, folder, "changed_references")
    assert listed.where("new_value IS NULL").count() == sum(c[3] for c in counts.values())
    again = repair_warehouse(Tables(spark, folder), str(tmp_path / "second")).collect()
    assert all(tuple(r[2:]) == (0, 0, 0) for r in again)
