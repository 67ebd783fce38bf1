"""Plan shape of every named query: no cartesian products, no nested-loop
joins, no row-at-a-time Python UDFs."""

import importlib
import inspect
import os

import pytest

MODULES = ["catalog", "crawl", "ranking", "mentions", "packing", "live", "jobs"]
BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def named_queries():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"shelfpulse.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                out.append((m, name))
    return out


@pytest.fixture(scope="module")
def small_dir(data_root):
    path = f"{data_root}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


@pytest.mark.parametrize("module,name", named_queries())
def test_plan_shape(spark, small_dir, module, name):
    fn = getattr(importlib.import_module(f"shelfpulse.plans.{module}"), name)
    df = fn(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in BANNED:
        assert word not in plan, f"{name}: {word}"
