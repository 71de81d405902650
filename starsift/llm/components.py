"""Connected components, with each iteration checkpointed to a workspace."""

from pyspark.sql import DataFrame

from starsift.llm.storage import Workspace
from starsift.operators import components


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node`` and ``component`` for each node that ``edges_df`` (``left``, ``right``) connects to another."""
    return components.connected_components(edges_df, workspace.store)
