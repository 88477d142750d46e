"""Test helpers for inspecting Spark query plans and their metrics."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from contextlib import redirect_stdout

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

_UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python in tasks": r"EvalPython|InPandas|InArrow",
    "a window in one task": r"Window \[.*\n(?:.*Sort \[.*\n)?.*Exchange SinglePartition",
    "a table squeezed into one task": r"Coalesce 1\b",
}


def explained(rows: DataFrame) -> str:
    """Return a DataFrame's formatted explain output, including per-node details."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a tree string; after collect(), this is the final plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _walk_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _walk_plan_nodes(child)


def get_node_metrics(
    rows: DataFrame, node_pattern: str, metric: str = "numOutputRows"
) -> list[int]:
    """Return a metric for each plan node whose name matches. Collect the DataFrame first."""
    nodes = _walk_plan_nodes(rows._jdf.queryExecution().executedPlan())
    matching_nodes = [
        node for node in nodes if re.search(node_pattern, node.nodeName())
    ]
    return [node.metrics().apply(metric).value() for node in matching_nodes]


def get_scan_metric(rows: DataFrame, metric: str = "numOutputRows") -> int:
    """Sum a metric (rows read by default) over the Parquet scans of a collected DataFrame."""
    return sum(get_node_metrics(rows, "Scan parquet", metric))


def track_shuffled_rows(monkeypatch: pytest.MonkeyPatch, column: str) -> list[int]:
    """Return a list that records how many rows each later write shuffles with `column`."""
    counts = []
    original_write = ClassicDataFrame.write.fget

    def tracked_write(rows):
        counts.append(count_shuffled_rows(rows, column))
        return original_write(rows)

    monkeypatch.setattr(ClassicDataFrame, "write", property(tracked_write))
    return counts


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Collect a DataFrame and count rows in shuffles containing the column or nested field."""
    rows.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan_nodes(rows._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
        and f"{column}:" in node.schema().catalogString()
    )


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the physical plan has no operators known to scale poorly."""
    plan = get_physical_plan(rows)
    for description, pattern in _UNSCALABLE_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"The plan has {description}:\n{plan}"


def check_every_plan(
    monkeypatch: pytest.MonkeyPatch,
    check: Callable[[DataFrame], object] = assert_scalable,
) -> None:
    """Patch collect, checkpoint and write to run `check` on each batch DataFrame first."""

    def with_check(action):
        def wrapper(rows, *args, **kwargs):
            if not rows.isStreaming:
                check(rows)
            return action(rows, *args, **kwargs)

        return wrapper

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            ClassicDataFrame, name, with_check(getattr(ClassicDataFrame, name))
        )
    monkeypatch.setattr(
        ClassicDataFrame, "write", property(with_check(ClassicDataFrame.write.fget))
    )
