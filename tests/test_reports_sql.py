"""Every batch report equals its DuckDB SQL over the same parquet tables.

Checked on the sf0.01 tables and on the small odd tables (NULLs, repeated
rows, repeated keys), so NULL handling and tie-breaks are covered.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import assert_same, duck

FAMILIES = {
    "pipeline": "operators.quality",
    "statements": "operators.statements",
    "table_health": "operators.table_health",
    "indexes": "operators.indexes",
    "sessions": "operators.sessions",
    "settings": "operators.settings",
    "workload": "operators.workload",
    "databases": "operators.databases",
    "constraints": "operators.constraints",
    "feeds": "operators.feeds",
}


def _cases():
    out = []
    for plan, ops in FAMILIES.items():
        jobs = importlib.import_module(f"fleetlens.plans.{plan}")
        sql = importlib.import_module(f"fleetlens.{ops}")
        for name in dir(sql):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[:-4].lower()):
                out.append((plan, name[:-4].lower(), ops))
    return sorted(out)


CASES = _cases()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return base, duck(base)


@pytest.mark.data
@pytest.mark.parametrize("plan,name,ops", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, dataset, plan, name, ops):
    base, con = dataset
    job = getattr(importlib.import_module(f"fleetlens.plans.{plan}"), name)
    sql = getattr(importlib.import_module(f"fleetlens.{ops}"), name.upper() + "_SQL")
    assert_same(job(spark, base), con, sql)


def test_every_family_has_cases():
    assert {c[0] for c in CASES} == set(FAMILIES)
    assert len(CASES) > 80
