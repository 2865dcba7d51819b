"""Inputs carry zone-less timestamps, so no report may return a zoned one (a time bucket included)."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

PLANS = ("pipeline", "statements", "table_health", "indexes", "sessions", "settings", "workload")


def _jobs():
    out = []
    for plan in PLANS:
        module = importlib.import_module(f"fleetlens.plans.{plan}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out.append((plan, name))
    return out


@pytest.mark.data
@pytest.mark.parametrize("plan,name", _jobs(), ids=[f"{p}.{n}" for p, n in _jobs()])
def test_no_zoned_timestamp_in_output(spark, plan, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(importlib.import_module(f"fleetlens.plans.{plan}"), name)(spark, base)
    zoned = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp"]
    assert not zoned
