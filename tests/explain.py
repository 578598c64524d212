"""Reading physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    """The formatted physical plan of ``rows``."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain("formatted")
    return printed.getvalue()


def get_plan_operators(rows: DataFrame) -> list[str]:
    """The names of the plan's operators, inputs first."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(rows), re.MULTILINE)


def assert_no_cross_join_or_row_udf(rows: DataFrame) -> None:
    """The plan has no join without keys, and calls no Python function row by row."""
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }.intersection(get_plan_operators(rows))
