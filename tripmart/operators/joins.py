"""Joining facts to dimensions.

A dimension is broadcast only behind a size check: either its size is fixed by construction
(the caller passes ``known_rows``), or its rows are counted first. Above the limit the join is
left to Spark's planner, which shuffles both sides (and AQE may still pick a broadcast at run
time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import settings


def sized_broadcast(dim: DataFrame, limit: int = settings.BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    Pass ``known_rows`` for a dimension whose size is fixed by how it is built, to skip the
    counting job.
    """
    rows = known_rows if known_rows is not None else dim.count()
    return F.broadcast(dim) if rows <= limit else dim
