"""Replay a stored table through a streaming job, simulating late data and a restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from snaptrail.scratch import new_scratch_path


class ReplaySource:
    """Writes a table unchanged to a new directory in two batches: on-time rows, then late rows."""

    def __init__(self, df: DataFrame, is_late: Column):
        self.folder = new_scratch_path(df.sparkSession, "arrivals")
        self._deliveries = [df.filter(~is_late), df.filter(is_late)]

    def deliver(self) -> bool:
        """Write the next batch and return True, or return False if none remain."""
        if not self._deliveries:
            return False
        self._deliveries.pop(0).write.mode("append").parquet(self.folder)
        return True


def hash_split(*columns: str) -> Column:
    """Return a deterministic predicate that is true for about half the values of `columns`."""
    return xxhash64(*columns) < 0


def run_replay(
    sources: Sequence[ReplaySource], start_query: Callable[[], StreamingQuery]
) -> None:
    """After writing each batch, start the query from its checkpoint and wait for it to finish."""
    while any([source.deliver() for source in sources]):
        start_query().awaitTermination()
