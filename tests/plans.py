"""Reading physical plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_physical_plan(frame: DataFrame, run: bool = False) -> str:
    """The physical plan; with ``run``, as adaptive execution left it."""
    if run:
        frame.collect()
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain()
    return text.getvalue().partition("== Initial Plan ==")[0]


def get_output_row_counts(frame: DataFrame, operator: str) -> list[int]:
    """Run the query, which must not be adaptive, and count the rows from each operator of that kind."""
    frame.collect()
    counts = []
    nodes = [frame._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if operator in node.nodeName():
            counts.append(node.metrics().apply("numOutputRows").value())
    return counts
