"""Inspect a query's physical plans, including those of its intermediate writes."""

import threading
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter

SLOW_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(*plans):
    assert not [
        operator for operator in SLOW_OPERATORS for plan in plans if operator in plan
    ]


def record_write_plans(monkeypatch):
    """Return a context manager that captures the plan of every DataFrame written by the calling thread."""
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__

    def patched_init(writer, df):
        if getattr(thread_state, "plans", None) is not None:
            thread_state.plans.append(get_executed_plan(df))
        original_init(writer, df)

    @contextmanager
    def capture_plans():
        thread_state.plans = []
        try:
            yield thread_state.plans
        finally:
            thread_state.plans = None

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return capture_plans
