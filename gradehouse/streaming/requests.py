"""Streaming jobs for transcript requests.

Duplicates are dropped and late rows are processed no matter how late they arrive. These streams
therefore have no watermark and keep state for every key.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradehouse.analysis.progress import compute_student_standings
from gradehouse.operators.skew import lookup_table
from gradehouse.operators.upsert import append_rows, read_matching_rows
from gradehouse.schemas import LONG, RECORD_KEY, TABLES, TEXT, TIME, struct_of
from gradehouse.sources.scratch import scratch_table
from gradehouse.sources.snapshots import Draft, Snapshot, SnapshotStore
from gradehouse.sources.tables import local_table
from gradehouse.streaming.runner import start_foreach_batch
from gradehouse.warehouse import Warehouse

ANSWERS = "answers"
MATCHES = "matches"
ARRIVALS = "arrivals"

_MATCH_KEY = {
    "request_id": LONG,
    "doc_id": TEXT,
    "student_id": TEXT,
    "requested_at": TIME,
}
_MATCH_SCHEMA = struct_of(**_MATCH_KEY, received_at=TIME, n_records=LONG)

# Each row is a request, or a bitmap (``bits``, indexed by ``word``) of up to 64 document records.
_ARRIVAL_KEY = [
    "student_id",
    "request_id",
    "requested_at",
    "doc_id",
    "received_at",
    "word",
]


def answer_requests(
    requests: DataFrame,
    store: SnapshotStore,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per request to ``answers``, with the student's standing from the warehouse."""
    standings = lookup_table(compute_student_standings(warehouse))

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.append(ANSWERS, _build_answers(batch_df, standings))

    return start_foreach_batch(
        requests.dropDuplicates(["request_id"]), store, process_batch, interval
    )


def read_answers(snapshot: Snapshot) -> DataFrame:
    """Read the ``answers`` table, or return an empty DataFrame if it does not exist yet."""
    if ANSWERS in snapshot.tables:
        return snapshot.read(ANSWERS)
    spark = snapshot.store.spark
    empty_requests = local_table(spark, [], TABLES["transcript_requests"])
    return _build_answers(
        empty_requests, compute_student_standings(Warehouse.empty(spark))
    )


def watch_outdated_requests(
    requests: DataFrame,
    records: DataFrame,
    store: SnapshotStore,
    *,
    within: datetime.timedelta = datetime.timedelta(hours=720),
    salt_buckets: int = 8,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each request to the student's records received up to ``within`` after it.

    State for both streams is stored in ``arrivals``, partitioned by student, with one bit per
    record. Each micro-batch is deduplicated against it, and matches for the new rows are appended.
    Read the results with ``read_outdated_requests``.

    The join key is the student and a time bucket, so only rows close in time are compared. To
    handle skewed students, documents are salted into ``salt_buckets`` buckets and requests are
    replicated to each. ``within`` must not change for the lifetime of a store.
    """
    window_us = within // datetime.timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        incoming = scratch_table(_encode_arrival_bitmaps(batch_df))
        existing = read_matching_rows(draft, ARRIVALS, incoming, ["student_id"])
        new_rows = scratch_table(_filter_new_arrivals(incoming, existing))
        new_request_matches = _match_requests_to_records(
            new_rows, new_rows.unionByName(existing), window_us, salt_buckets
        )
        matches = new_request_matches.unionByName(
            _match_requests_to_records(existing, new_rows, window_us, salt_buckets)
        )
        draft.append(MATCHES, _aggregate_matches_by_document(matches))
        append_rows(draft, ARRIVALS, new_rows, "student_id")

    events = requests.select("request_id", "student_id", "requested_at").unionByName(
        records.select(*RECORD_KEY, "student_id", "received_at"),
        allowMissingColumns=True,
    )
    keyed_events = events.filter(F.col("student_id").isNotNull())
    return start_foreach_batch(
        keyed_events, store, process_batch, interval, output_mode="append"
    )


def read_outdated_requests(snapshot: Snapshot) -> DataFrame:
    """Return one row per request and later document, even if the document spanned batches."""
    return _aggregate_matches_by_document(
        snapshot.read_or_empty(MATCHES, _MATCH_SCHEMA)
    )


def _encode_arrival_bitmaps(batch_df: DataFrame) -> DataFrame:
    bit_position = F.pmod(F.coalesce("row_no", F.lit(0)), 64)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    with_word_index = batch_df.withColumn("word", F.shiftright("row_no", 6))
    return with_word_index.groupBy(*_ARRIVAL_KEY).agg(F.bit_or(bit_mask).alias("bits"))


def _filter_new_arrivals(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    unseen_mask = F.bitwise_not(F.coalesce(F.bit_or("seen"), F.lit(0)))
    return (
        incoming.unionByName(
            existing.withColumnRenamed("bits", "seen"), allowMissingColumns=True
        )
        .groupBy(*_ARRIVAL_KEY)
        .agg(F.bit_or("bits").bitwiseAND(unseen_mask).alias("bits"))
        .filter(F.col("bits") != 0)
    )


def _match_requests_to_records(
    request_side: DataFrame, record_side: DataFrame, window_us: int, salt_buckets: int
) -> DataFrame:
    """Join requests to the student's records received up to ``window_us`` microseconds later."""
    requested_us = F.unix_micros("requested_at")
    received_us = F.unix_micros("received_at")

    def time_bucket(timestamp_us: Column) -> Column:
        return timestamp_us - F.pmod(timestamp_us, F.lit(window_us))

    requests = (
        request_side.filter(F.col("requested_at").isNotNull())
        .select("request_id", "student_id", "requested_at")
        .withColumn(
            "period",
            F.explode(
                F.array(
                    time_bucket(requested_us), time_bucket(requested_us) + window_us
                )
            ),
        )
        .withColumn("lane", F.explode(F.lit(list(range(salt_buckets)))))
    )
    records = record_side.filter(F.col("received_at").isNotNull()).select(
        *("doc_id", "student_id", "received_at"),
        F.bit_count("bits").alias("n_records"),
        time_bucket(received_us).alias("period"),
        F.pmod(F.hash("doc_id", "word"), salt_buckets).alias("lane"),
    )
    # Force a sort-merge join: size estimates ignore the explodes, risking an oversized broadcast.
    joined = requests.hint("merge").join(records, ["student_id", "period", "lane"])
    return joined.filter((received_us - requested_us).between(1, window_us))


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_MATCH_KEY).agg(
        F.min("received_at").alias("received_at"), F.sum("n_records").alias("n_records")
    )


def _build_answers(requests: DataFrame, standings: DataFrame) -> DataFrame:
    is_known = F.col("student_name").isNotNull().alias("known")
    joined = requests.join(standings, "student_id", "left")
    return joined.select(
        *requests.columns, is_known, *standings.drop("student_id").columns
    )
