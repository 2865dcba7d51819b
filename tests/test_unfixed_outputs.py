"""Reports without a fixed SQL form: checked against brute-force versions or the exact report they bound."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fleetlens.operators.quality import risk_inheritance
from fleetlens.plans import statements


def _graph(seed: int):
    """Made-up entities and memberships: nested groups, cycles, NULL risks and statuses, deleted rows."""
    rnd = random.Random(seed)
    ts = dt.datetime(2026, 10, 1)
    entities = []
    for i in range(1, 41):
        typ = rnd.choice(["group", "group", "member", None])
        risk = rnd.choice([None, 0, 10, 20, 50, 90, 5])
        status = rnd.choice(["1", "1", "1", "2", "5", None])
        entities.append((i, f"src{i}", typ, risk, status, ts))
    memberships = []
    for j in range(1, 90):
        group = rnd.randint(1, 45)
        member = rnd.choice([rnd.randint(1, 45), None])
        status = rnd.choice(["1", "1", "2", "5", None])
        memberships.append((j, group, member, status, ts))
    memberships += [(100, 1, 2, "1", ts), (101, 2, 3, "1", ts), (102, 3, 1, "1", ts), (103, 1, 2, "1", ts)]
    return entities, memberships


def _fixpoint(entities, memberships):
    nodes = {i: (typ, risk) for i, _, typ, risk, status, _ in entities if status is not None and status != "5"}
    edges = {(g, m) for _, g, m, status, _ in memberships if status is not None and status != "5" and m is not None}
    eff = {i: risk for i, (_, risk) in nodes.items()}
    changed = True
    while changed:
        changed = False
        incoming = {}
        for g, m in edges:
            if g in eff and eff[g] is not None:
                incoming[m] = max(incoming.get(m, eff[g]), eff[g])
        for i in eff:
            if i in incoming and (eff[i] is None or incoming[i] > eff[i]):
                eff[i] = incoming[i]
                changed = True
    out = {}
    for i, (typ, risk) in nodes.items():
        e = eff[i]
        out[i] = (typ, risk, e, (e if e is not None else -1) != (risk if risk is not None else -1))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_risk_inheritance_matches_fixpoint(spark, seed):
    entities, memberships = _graph(seed)
    e = spark.createDataFrame(entities, "id bigint, scrapping_id string, type string, risk_score int, status string, "
                                        "system_creation_time timestamp_ntz")
    m = spark.createDataFrame(memberships, "id bigint, group_id bigint, member_id bigint, status string, "
                                           "system_creation_time timestamp_ntz")
    got = {r.entity_id: (r.type, r.risk_score, r.effective_risk, r.inherited)
           for r in risk_inheritance(e, m).collect()}
    assert got == _fixpoint(entities, memberships)


@pytest.mark.data
def test_approx_statement_timeline_is_close_to_exact(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {(r.cluster_id, r.hour): (r.statements, r.calls)
             for r in statements.statement_timeline(spark, base).collect()}
    approx = statements.approx_statement_timeline(spark, base)
    assert approx.columns == ["cluster_id", "hour", "statements_approx", "calls"]
    got = {(r.cluster_id, r.hour): (r.statements_approx, r.calls) for r in approx.collect()}
    assert got.keys() == exact.keys()
    errors = []
    for key, (n, calls) in exact.items():
        a, c = got[key]
        assert c == calls
        errors.append(abs(a - n) / max(n, 1))
    assert max(errors) <= 0.15
    assert sum(errors) / len(errors) <= 0.05
