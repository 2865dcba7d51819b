"""Deleting what hangs on deleted entities: no live orphan is left, other rows stay as they were, a second run finds none."""

from __future__ import annotations

import tempfile

import pytest

from compare import data_dir, duck, duck_rows, spark_rows
from fleetlens.operators import cleanup
from fleetlens.sources.tables import read_table


def cascade(tables):
    target = tempfile.mkdtemp(prefix="cascaded-") + "/new"
    found = cleanup.blacklist_cascade(tables, target)
    return found, {n: found.sparkSession.read.schema(t.schema).parquet(f"{target}/{n}.parquet") if n in cleanup.DEPENDENTS else t for n, t in tables.items()}


def test_application_data_falls_with_its_message(spark):
    table = lambda rows, columns: spark.createDataFrame(rows, columns + ", status string")
    tables = {
        "entities": table([(1, "1"), (2, "5"), (3, None)], "id long"),
        "messages": table([(1, 1, "1"), (2, 2, "1"), (2, 2, "1"), (3, None, "1"), (4, 2, None), (5, 1, "5")], "id long, group_id long"),
        "message_application_data": table([(1, "1"), (2, "1"), (2, "1"), (4, "1"), (5, "1"), (9, "5")], "item_id long"),
        "group_memberships": table([(1, 1, 1, "1"), (2, 1, None, "1"), (3, 3, 1, "1")], "id long, group_id long, member_id long"),
        "entity_images": table([(1, 2, "1"), (2, 1, "2")], "id long, entity_id long"),
        "entity_relations": table([], "id long, from_entity long, to_entity long"),
    }
    found, written = cascade(tables)
    assert {tuple(r) for r in found.collect()} == {
        ("messages", 2, 2), ("messages", 3, 1), ("message_application_data", 2, 2), ("message_application_data", 4, 1),
        ("message_application_data", 5, 1), ("group_memberships", 2, 1), ("group_memberships", 3, 1), ("entity_images", 1, 1)}
    assert sorted(map(str, written["messages"].collect())) == sorted(map(str, table(
        [(1, 1, "1"), (2, 2, "5"), (2, 2, "5"), (3, None, "5"), (4, 2, None), (5, 1, "5")], "id long, group_id long").collect()))
    assert cascade(written)[0].count() == 0


@pytest.mark.data
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_supplied_tables(spark, sf):
    base = data_dir(sf)
    tables = {n: read_table(spark, base, n) for n in ("entities", *cleanup.DEPENDENTS)}
    found, written = cascade(tables)
    rows = spark_rows(found)
    assert rows and rows == duck_rows(duck(base), cleanup.BLACKLIST_CASCADE_SQL)
    for name in cleanup.DEPENDENTS:
        assert spark_rows(written[name].drop("status")) == spark_rows(tables[name].drop("status"))
    assert cascade(written)[0].count() == 0
