"""Duplicate cleanup and the reach of a group's risk, on small made-up rows and on the supplied tables."""

from __future__ import annotations

import tempfile
from collections import deque

import pytest

from compare import data_dir, duck, duck_rows, spark_rows
from fleetlens.operators import cleanup, reach
from fleetlens.sources.tables import read_table

SCHEMAS = {
    "entities": "id long, scrapping_id string, type string, status string, system_creation_time timestamp_ntz",
    "group_memberships": "id long, group_id long, member_id long, status string, system_creation_time timestamp_ntz",
    "messages": "id long, group_id long, sender_id long, scrapping_id string, status string, system_creation_time timestamp_ntz",
    "entity_images": "id long, entity_id long, checksum string, status string, system_creation_time timestamp_ntz",
    "entity_relations": "id long, from_entity long, to_entity long, relation_type string, status string, system_creation_time timestamp_ntz",
}


def tables_of(spark, rows):
    from datetime import datetime

    return {name: spark.createDataFrame([(*r[:-1], datetime(2026, 1, 1, 0, 0, r[-1])) for r in rows.get(name, [])], schema)
            for name, schema in SCHEMAS.items()}


def clean(tables):
    target = tempfile.mkdtemp(prefix="cleaned-") + "/new"
    found = cleanup.duplicate_cleanup(tables, target)
    spark = found.sparkSession
    written = {n: spark.read.schema(tables[n].schema).parquet(f"{target}/{n}.parquet") for n in tables}
    return {tuple(r) for r in found.collect()}, written


def test_references_follow_before_rows_are_compared(spark):
    tables = tables_of(spark, {
        "entities": [(1, "a", "group", "1", 5), (2, "a", "group", "1", 4), (3, "a", "member", "1", 1), (4, "a", "group", "5", 0),
                     (5, "b", "member", "1", 2), (6, "b", "member", "2", 2), (7, None, "member", "1", 1), (8, None, "member", "1", 1),
                     (9, "a", "group", None, 0)],
        "group_memberships": [(1, 1, 6, "1", 9), (2, 2, 5, "1", 3), (3, 2, None, "1", 1), (4, 1, None, "1", 1), (5, 1, 5, "5", 0)],
        "messages": [(1, 1, 6, "m", "1", 3), (1, 1, 6, "m", "1", 3), (2, 9, 9, "m", "1", 1), (3, 1, 1, None, "1", 1), (3, 1, 1, None, "1", 1)],
        "entity_images": [(1, 5, "x", "1", 1), (2, 6, "x", "1", 0), (3, 6, None, "1", 0)],
        "entity_relations": [(1, 5, 1, "r", "1", 1), (2, 6, 2, "r", "1", 2), (3, 6, 2, "R", "1", 2)]})
    removed, written = clean(tables)
    assert removed == {("entities", 1, 2), ("entities", 6, 5), ("group_memberships", 1, 2), ("messages", 1, 2),
                       ("entity_images", 1, 2), ("entity_relations", 2, 1)}
    assert sorted(r[:3] for r in map(tuple, written["group_memberships"].where("id > 2").collect())) == [(3, 2, None), (4, 2, None), (5, 2, 5)]
    assert sorted(r.id for r in written["messages"].collect()) == [2, 3]
    assert clean(written)[0] == set()


def test_nothing_to_clean(spark):
    removed, written = clean(tables_of(spark, {}))
    assert removed == set() and all(t.count() == 0 for t in written.values())


@pytest.mark.data
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cleanup_of_supplied_tables(spark, sf):
    base = data_dir(sf)
    removed, written = clean({n: read_table(spark, base, n) for n in cleanup.DUPLICATE_KEYS})
    assert sorted(removed) == duck_rows(duck(base), cleanup.DUPLICATE_CLEANUP_SQL) and len(removed) > 0
    assert not {(t, kept) for t, _, kept in removed} & {(t, gone) for t, gone, _ in removed}
    assert clean(written)[0] == set()


def search(entities, memberships, relations, start):
    nodes = {i: (t, r) for i, t, s, r in entities if s is not None and s != "5"}
    edges = [(g, m) for g, m, s in memberships if s is not None and s != "5"]
    edges += [(to, of) for of, to, kind, s in relations if s is not None and s != "5" and (kind or "").lower() == "member_of"]
    out = {}
    for group, member in edges:
        if group in nodes and nodes[group][0] == "group" and member in nodes:
            out.setdefault(group, set()).add(member)
    steps, waiting = ({start: 0}, deque([start])) if nodes.get(start, ("",))[0] == "group" else ({}, deque())
    while waiting:
        at = waiting.popleft()
        for member in out.get(at, ()):
            if member not in steps:
                steps[member] = steps[at] + 1
                waiting.append(member)
    return {(i, *nodes[i], n) for i, n in steps.items() if n}


@pytest.mark.parametrize("together", [20, 2])
def test_reach_through_nested_groups_and_circles(spark, monkeypatch, together):
    monkeypatch.setattr(reach, "ROUNDS_TOGETHER", together)
    entities = [(1, "group", "1", 9), (2, "group", "1", None), (3, "group", "2", 3), (4, "member", "1", 4), (5, "group", "5", 5),
                (6, "member", "1", 6), (7, "member", None, 7), (8, "group", "1", 8), (9, "member", "1", 1), (10, None, "1", 1)]
    memberships = [(1, 2, "1"), (1, 2, "2"), (2, 3, "1"), (3, 1, "1"), (3, 4, "1"), (1, 5, "1"), (5, 6, "1"), (1, 7, "1"), (4, 6, "1"),
                   (1, None, "1"), (1, 1, "1"), (2, 10, "1"), (10, 9, "1"), (3, 6, "5"), (3, 99, "1")]
    relations = [(8, 3, "Member_Of", "1"), (9, 8, "member_of", "1"), (6, 1, "friend_of", "1"), (6, 1, None, "1"), (1, 9, "member_of", "1")]
    frames = (spark.createDataFrame(entities, "id long, type string, status string, risk_score int"),
              spark.createDataFrame(memberships, "group_id long, member_id long, status string"),
              spark.createDataFrame(relations, "from_entity long, to_entity long, relation_type string, status string"))
    for group in (1, 3, 4, 5, 77):
        assert {tuple(r) for r in reach.group_risk_reach(*frames, group).collect()} == search(entities, memberships, relations, group), group
    assert spark_rows(reach.group_risk_reach(*frames)) == spark_rows(reach.group_risk_reach(*frames, 1))
    assert reach.group_risk_reach(*(f.limit(0) for f in frames)).count() == 0


@pytest.mark.data
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reach_in_supplied_tables(spark, sf):
    frames = [read_table(spark, data_dir(sf), n) for n in ("entities", "group_memberships", "entity_relations")]
    rows = [[tuple(r) for r in f.select(*c).collect()] for f, c in zip(frames, (
        ("id", "type", "status", "risk_score"), ("group_id", "member_id", "status"), ("from_entity", "to_entity", "relation_type", "status")))]
    start = min(i for i, t, s, _ in rows[0] if t == "group" and s == "1")
    assert {tuple(r) for r in reach.group_risk_reach(*frames).collect()} == search(*rows, start)
