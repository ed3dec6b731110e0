"""Run a streaming query until its source is drained, and notice lost rows."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

PROGRESS_SECONDS = 5


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising its failure.

    Rows that arrive later than the query's allowed disorder are dropped by Spark
    without an error; here they raise one, so that the run is repeated with more.
    """
    done = False
    while not done:
        try:
            done = query.awaitTermination(PROGRESS_SECONDS)
        except StreamingQueryException as failure:
            raise RuntimeError(str(failure)) from failure
        dropped = sum(state.get("numRowsDroppedByWatermark", 0) for progress in query.recentProgress
                      for state in progress["stateOperators"])
        if dropped:
            query.stop()
            raise RuntimeError(f"{dropped} rows arrived later than the allowed disorder")
    if (failure := query.exception()) is not None:
        raise RuntimeError(str(failure))
