"""An exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import CommitConflict
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Rows, Warehouse


@dataclass(frozen=True)
class BatchChanges:
    """The tables that one micro-batch replaces or appends to, as passed to ``Warehouse.commit``."""

    replace: Mapping[str, Rows] = field(default_factory=dict)
    append: Mapping[str, Rows] = field(default_factory=dict)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Warehouse, DataFrame], BatchChanges],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes atomically with its batch ID.

    Spark replays a batch if it stopped before checkpointing it. Replays are detected by batch ID
    and not applied twice. ``every`` is the trigger interval, such as ``"1 minute"``; without it,
    the query processes all available data and then stops. Its commits are visible through
    ``warehouse.newest()``.
    """
    mark_key = f"stream/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.newest()
        if batch_id <= snapshot.marks.get(mark_key, -1):
            # A stateful stream saves its state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(snapshot.spark):
            changes = apply_batch(snapshot, batch)
            # Use a partitioned write so that an empty append leaves no folder.
            staged = {
                t: snapshot.stage(t, rows, F.lit("new"))
                for t, rows in changes.append.items()
            }
            snapshot.commit(changes.replace, staged, marks={mark_key: batch_id})

    checkpoint = f"{warehouse.folder}/_streams/{name}"
    if mark_key in warehouse.marks and not filesystem.exists(
        warehouse.spark, checkpoint
    ):
        raise CommitConflict(
            f"the stream has written batches, but {checkpoint} is gone"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
