"""Replay historical data through a stream to backfill its tables and state."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


@dataclass(frozen=True)
class BackfillSource:
    """Historical `rows` to write to `inbox`, batched by a hash of the `split_by` columns."""

    rows: DataFrame
    inbox: str
    split_by: tuple[str, ...]
    deliver: Callable[[DataFrame, str], None] = _append_parquet


def backfill(
    start_query: Callable[[], StreamingQuery],
    *sources: BackfillSource,
    instalments: int = 2,
) -> None:
    """Write the rows in `instalments` batches, running the stream to completion after each."""
    for batch_index in range(instalments):
        for source in sources:
            is_in_batch = (
                F.pmod(F.xxhash64(*source.split_by), F.lit(instalments)) == batch_index
            )
            source.deliver(source.rows.filter(is_in_batch), source.inbox)
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
