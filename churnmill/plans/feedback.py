"""Join live predictions to their ground-truth outcomes."""

from pyspark.sql import DataFrame

from churnmill.operators.monitoring import live_outcomes
from churnmill.sources.tables import Table
from churnmill.sources.workspace import Workspace

LABELLED_SCORES_TABLE = "labelled_scores"


def label_live_scores(
    workspace: Workspace,
    scores: DataFrame,
    feed: DataFrame,
    request: str,
    table_name: str = LABELLED_SCORES_TABLE,
) -> Table:
    """Overwrite the table with every live score and its observed outcome, if one is available yet."""
    table = workspace.table(table_name)
    if not table.resume(request):
        description = "One row per live score, with the outcome that the feed next reported for its customer."
        table.overwrite(live_outcomes(scores, feed), request, description=description)
    return table
