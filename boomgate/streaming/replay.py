"""Backfill a stream by replaying historical rows."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boomgate.functions.calendar import wall_clock
from boomgate.storage.warehouse import Warehouse
from boomgate.streaming.runner import await_all

StartStreams = Callable[[Warehouse, str], Iterable[StreamingQuery]]


def split_into_batches(
    df: DataFrame, arrival_col: str, tiebreak_col: str, num_batches: int = 2
) -> Iterator[DataFrame]:
    """Split all rows into consecutive, equal-length intervals of the non-null timestamp column ``arrival_col``.

    If all timestamps are equal, split the rows in two at the midpoint of the hash range of ``tiebreak_col``.
    """
    tiebreak_hash = F.xxhash64(tiebreak_col)
    min_ts, max_ts, min_hash, max_hash = df.agg(
        F.min(arrival_col),
        F.max(arrival_col),
        F.min(tiebreak_hash),
        F.max(tiebreak_hash),
    ).first()
    if min_ts != max_ts:
        batch_filters = [
            F.col(arrival_col)
            <= wall_clock(min_ts + (max_ts - min_ts) * i // num_batches)
            for i in range(1, num_batches)
        ]
    else:
        batch_filters = (
            [tiebreak_hash <= (min_hash + max_hash) // 2]
            if min_hash != max_hash
            else []
        )
    for batch_filter in batch_filters:
        yield df.filter(batch_filter)
        df = df.filter(~batch_filter)
    yield df


def replay_batches(
    batches: Iterable[DataFrame],
    warehouse: Warehouse,
    landing: str,
    start_streams: StartStreams,
) -> None:
    """Append the batches to the landing directory in order, running the streams to completion after each one."""
    for batch_df in batches:
        batch_df.write.parquet(landing, "append")
        await_all(start_streams(warehouse, landing))
