"""Connected components whose steps are kept like the other tables of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemart.functions import components
from tidemart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``a``, ``b`` for every node ``a`` that is not the least of its component ``b``."""
    return components.connected_components(edges, stored)
