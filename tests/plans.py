"""Helpers for inspecting the physical plan of a DataFrame."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted plan. After an action, it reflects adaptive query execution."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_scalable_plan(df: DataFrame, *write_plans: str) -> None:
    """Assert that the plans of ``df`` and its intermediate writes have no unscalable operators."""
    plan = "".join([get_query_plan(df), *write_plans])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
