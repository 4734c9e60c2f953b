"""Exactly-once writes of streaming micro-batches to a snapshot store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gradehouse.sources.scratch import releasing_scratch, scratch_table
from gradehouse.sources.snapshots import STREAM_CHECKPOINT, Draft, SnapshotStore


def start_foreach_batch(
    stream_df: DataFrame,
    store: SnapshotStore,
    update_fn: Callable[[DataFrame, Draft], None],
    trigger_interval: str | None = None,
    *,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that calls ``update_fn`` with each micro-batch and a draft snapshot.

    The batch's new or changed rows are materialized, so ``update_fn`` can read them repeatedly.
    The draft is then published with the batch ID, and the batch's scratch tables are released.
    A batch replayed after a restart is detected by its ID and leaves the store unchanged. The
    checkpoint lives inside the store, so each stream needs its own store, and restarting with the
    same store resumes the stream.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_id = draft.notes.get("last_batch", -1)
        if batch_id > last_batch_id:
            with releasing_scratch(store.spark):
                update_fn(scratch_table(batch_df, store.spark), draft)
                draft.publish(last_batch=batch_id)
        elif batch_id == last_batch_id:
            # Consume the replayed batch: stateful operators only commit state when it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store.root} holds batch {last_batch_id}, but its checkpoint is older"
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{store.root}/{STREAM_CHECKPOINT}")
