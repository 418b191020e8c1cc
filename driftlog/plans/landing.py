"""Runnable landing jobs over a folder of log tables.

Each job works in a fresh folder under the session's shared checkpoint folder:
it starts its own ledger from the folder's ``offset_ledger`` table, lands
there, and returns what it landed or recorded, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.routing import with_route
from driftlog.functions.text import decode_utf8
from driftlog.operators import ledger as ledger_ops
from driftlog.operators.messages import MESSAGE_ID, PARTITION, distinct_messages
from driftlog.operators.offset_exchange import import_json_docs, import_text_docs, latest_valid_docs
from driftlog.operators.positions import COMMITTED, saved_positions, select_ranges
from driftlog.operators.reconcile import landing_reconciliation as reconcile
from driftlog.operators.subscriptions import DEFAULT_CAP, rate_cap, topic_entries
from driftlog.plans import ingest
from driftlog.plans.claims import ConsumerBusy
from driftlog.plans.ingest import IngestPaths, PositionPastEnd, copy_ledger, new_root_ledger, read_ledger
from driftlog.sinks import files
from driftlog.sources import landed, tables
from driftlog.workspace import fresh_dir, path_exists, read_written

UTC = dt.timezone.utc
RUN_TIME = dt.datetime(2025, 3, 29, 0, 0, tzinfo=UTC)
LANDING_CONSUMER = "audit_copy"
REJECTS_CONSUMER = "ingest"
SKIP_TOPIC = "cdc.retail"
RECONCILE_CAP = 500
COMMITTED_READ_CAP = 200
FILE_BOUND = 20_000
PAIR_TOPIC = "ops.audit"
VALUE_TOPIC = "cdc.retail"
BACKFILL_ROUTE = ("core", "payments")
BACKFILL_WINDOW = (dt.datetime(2025, 3, 10, tzinfo=UTC), dt.datetime(2025, 3, 12, tzinfo=UTC))

INGEST_COLUMNS = [
    "source_system", "table_name", "topic", "part_id", "msg_offset", "payload", "batch_ts", "batch_id",
]
INGEST_SCHEMA = (
    "source_system string, table_name string, topic string, part_id int, msg_offset bigint, "
    "payload string, batch_ts string, batch_id bigint"
)


class FailedBeforeCommit(RuntimeError):
    """Raised on purpose between a run's write and its commit."""


def _fail_before_commit(run: ingest.IngestRun) -> None:
    raise FailedBeforeCommit(f"stopped batch {run.batch_id} before its commit")


def workspace(spark: SparkSession, base_dir: str, name: str, keep_open: bool = False) -> IngestPaths:
    """Fresh landing root, ledger (started from the folder's ledger) and rejects folder.

    Runs that the folder's ledger left unfinished stay so only with ``keep_open``.
    """
    work = fresh_dir(spark, name)
    paths = IngestPaths(f"{work}/landing", f"{work}/ledger", f"{work}/rejects")
    ledger = tables.offset_ledger(spark, base_dir)
    copy_ledger(spark, ledger if keep_open else new_root_ledger(ledger), paths.ledger_path)
    return paths


def landed_rows(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """Landed messages under ``root``: manifest identities with their payloads from the log.

    ``log`` should already be narrowed to what the batches read (their ranges
    or window), so only those messages are joined.
    """
    manifest = landed.read_manifest(spark, root)
    payloads = distinct_messages(log, ["payload"])
    return manifest.join(payloads, MESSAGE_ID).select(*INGEST_COLUMNS)


def batch_ranges(spark: SparkSession, ledger_path: str, consumer: str, batch_ids: list[int]) -> DataFrame:
    """The range that committed batches of ``consumer`` cover in each partition, from the ledger."""
    return (
        read_ledger(spark, ledger_path)
        .where((F.col("consumer") == consumer) & F.col("commit_seq").isin(batch_ids)
               & (F.col("state") == COMMITTED))
        .groupBy(*PARTITION)
        .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
    )


def batch_totals(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Messages that each batch landed and rejected of each partition, from what it wrote."""
    kinds = [("n_landed", landed.read_manifest(spark, paths.landing_root)), ("n_rejected", read_written(spark, paths.rejects_root, files.REJECTS_SCHEMA))]
    counted = [rows.select("batch_id", *PARTITION, *(F.lit(int(name == n)).alias(n) for n in ("n_landed", "n_rejected"))) for name, rows in kinds]
    return counted[0].unionByName(counted[1]).groupBy("batch_id", *PARTITION).agg(
        F.sum("n_landed").alias("n_landed"), F.sum("n_rejected").alias("n_rejected")
    )


def open_run_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finish every consumer's open runs; returns the repeated ranges with what they landed.

    Each consumer lands in a root of its own, since batch numbers belong to a consumer.
    """
    paths = workspace(spark, base_dir, "open_run_recovery", keep_open=True)
    log = tables.messages(spark, base_dir)
    ledger = read_ledger(spark, paths.ledger_path)
    found = spark.createDataFrame([], f"{ingest.OPEN_SCHEMA}, n_landed bigint, n_rejected bigint")
    for row in ledger_ops.unfinished_plans(ledger).select("consumer").distinct().collect():
        own = IngestPaths(f"{paths.landing_root}/{row.consumer}", paths.ledger_path, f"{paths.rejects_root}/{row.consumer}")
        repeated = ingest.recover_open_runs(spark, log, own, row.consumer)
        if not ingest.recover_open_runs(spark, log, own, row.consumer).isEmpty():
            raise RuntimeError(f"runs of {row.consumer!r} are still open after their recovery")
        totals = batch_totals(spark, own)
        found = found.unionByName(repeated.join(totals, ["batch_id", *PARTITION], "left").fillna(0, ["n_landed", "n_rejected"]))
    return found.select("consumer", "batch_id", "batch_ts", *PARTITION, "from_offset", "until_offset", "was_open", "n_landed", "n_rejected")


def run_totals(spark: SparkSession, paths: IngestPaths, consumer: str, runs: list[ingest.IngestRun]) -> DataFrame:
    """Per run (numbered from 1) and partition: the range it committed, and what it landed and rejected."""
    numbers = spark.createDataFrame([(n, r.batch_id) for n, r in enumerate(runs, start=1) if r.landed], "run_no int, batch_id bigint")
    committed = read_ledger(spark, paths.ledger_path).where((F.col("consumer") == consumer) & (F.col("state") == COMMITTED)).select(
        F.col("commit_seq").alias("batch_id"), *PARTITION, "from_offset", "until_offset"
    ).distinct()
    return committed.join(numbers, "batch_id").join(batch_totals(spark, paths), ["batch_id", *PARTITION]).select(
        "run_no", *PARTITION, "from_offset", "until_offset", "n_landed", "n_rejected"
    )


def expired_message_recovery(spark: SparkSession, base_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Land for every consumer what the broker deleted unread; returns the landed messages."""
    paths = workspace(spark, base_dir, "expired_message_recovery")
    archive, held = tables.messages(spark, base_dir), tables.read_table(spark, base_dir, "broker_bounds")
    found = spark.createDataFrame([], f"consumer string, {INGEST_SCHEMA}")
    for row in read_ledger(spark, paths.ledger_path).select("consumer").distinct().collect():
        own = IngestPaths(f"{paths.landing_root}/{row.consumer}", paths.ledger_path, f"{paths.rejects_root}/{row.consumer}")
        run = ingest.recover_expired(spark, archive, held, own, row.consumer, run_time)
        if not run.landed:
            continue
        if ingest.recover_expired(spark, archive, held, own, row.consumer, run_time).landed:
            raise RuntimeError(f"{row.consumer!r} still misses messages after their recovery")
        read = select_ranges(archive, batch_ranges(spark, paths.ledger_path, row.consumer, [run.batch_id]))
        found = found.unionByName(landed_rows(spark, read, own.landing_root).withColumn("consumer", F.lit(row.consumer)))
    return found.select("consumer", "source_system", "table_name", *MESSAGE_ID, "payload")


def simultaneous_runs(spark: SparkSession, base_dir: str, consumer: str = "twice") -> DataFrame:
    """Start two runs of a new consumer at once; returns what the one that was let through landed."""
    work = fresh_dir(spark, "simultaneous_runs")
    paths = IngestPaths(f"{work}/landing", f"{work}/ledger", f"{work}/rejects")
    log = tables.messages(spark, base_dir)
    start = threading.Barrier(2)

    def run() -> ingest.IngestRun | ConsumerBusy:
        start.wait()
        try:
            return ingest.run_ingest(spark, log, paths, consumer, RUN_TIME)
        except ConsumerBusy as stopped:
            return stopped

    with ThreadPoolExecutor(2) as both:
        ends = [f.result() for f in [both.submit(run), both.submit(run)]]
    if sum(isinstance(end, ConsumerBusy) for end in ends) != 1:
        raise RuntimeError(f"one of two runs should have stopped: {ends}")
    return landed.read_landed_text(spark, paths.landing_root).groupBy("source_system", "table_name").agg(
        F.count_distinct("batch_id").alias("n_batches"), F.count("*").alias("n_lines")
    )


def incremental_ingest(spark: SparkSession, base_dir: str, consumer: str = LANDING_CONSUMER,
                       run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Land everything new for ``consumer`` and return the landed messages."""
    paths = workspace(spark, base_dir, "incremental_ingest")
    log = tables.messages(spark, base_dir)
    start = saved_positions(read_ledger(spark, paths.ledger_path).where(F.col("consumer") == consumer))
    runs = ingest.run_until_new(spark, log, paths, consumer, run_time)
    if not runs:
        return spark.createDataFrame([], INGEST_SCHEMA)
    # A repeated run may land messages again that it had committed; they are not new.
    read = select_ranges(log, batch_ranges(spark, paths.ledger_path, consumer, [r.batch_id for r in runs]))
    landed_now = landed_rows(spark, read, paths.landing_root)
    before = spark.createDataFrame(start.select(*PARTITION, "resume_offset").collect(), "topic string, part_id int, resume_offset bigint")
    return landed_now.join(before, PARTITION, "left").where("resume_offset is null or msg_offset >= resume_offset").select(*INGEST_COLUMNS)


def ingest_rejects(spark: SparkSession, base_dir: str, consumer: str = REJECTS_CONSUMER,
                   run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Quarantine output of an ingest for ``consumer``: new messages it cannot land, with reasons.

    The rejects are written as Parquet partitioned by the batch the next run
    of the consumer would get, and read back.
    """
    work = fresh_dir(spark, "ingest_rejects")
    log = tables.messages(spark, base_dir)
    ledger = tables.offset_ledger(spark, base_dir)
    ranges = ingest.plan_ranges(ledger, log, consumer).where(F.col("from_offset") < F.col("until_offset"))
    batch_id = (ledger.where(F.col("consumer") == consumer).agg(F.max("commit_seq")).first()[0] or 0) + 1
    clustered = ingest.prepare_landing(
        select_ranges(log, ranges), batch_id, ingest.utc_stamp(run_time)
    )
    files.write_rejects(
        clustered.where(F.col("reason").isNotNull()).select(
            "topic", "part_id", "msg_offset", "msg_key", "reason", "batch_ts", "batch_id"
        ),
        f"{work}/rejects",
    )
    return read_written(spark, f"{work}/rejects", files.REJECTS_SCHEMA).select(
        "topic", "part_id", "msg_offset", "msg_key", "reason"
    )


def ingest_retry_after_failure(spark: SparkSession, base_dir: str, consumer: str = LANDING_CONSUMER,
                               run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Fail a run between write and commit, rerun twice, and count landed copies per message."""
    paths = workspace(spark, base_dir, "ingest_retry")
    log = tables.messages(spark, base_dir)
    try:
        ingest.run_ingest(spark, log, paths, consumer, run_time, before_commit=_fail_before_commit)
    except FailedBeforeCommit:
        pass
    rerun = ingest.run_ingest(spark, log, paths, consumer, run_time + dt.timedelta(minutes=5))
    if not rerun.reused_plan:
        raise RuntimeError("the rerun did not repeat the unfinished plan")
    ingest.run_ingest(spark, log, paths, consumer, run_time + dt.timedelta(minutes=10))
    return (
        landed.read_manifest(spark, paths.landing_root)
        .groupBy(*MESSAGE_ID)
        .agg(F.count("*").alias("n_copies"))
    )


def consumer_cap(subs: DataFrame, consumer: str) -> int:
    """Per-partition offsets per run of ``consumer``: rate times interval, or the default."""
    row = subs.where(F.col("consumer") == consumer).select(
        rate_cap(F.col("max_rate_per_partition"), F.col("batch_interval_s")).alias("cap")
    ).first()
    return int(row.cap) if row is not None and row.cap is not None else DEFAULT_CAP


def capped_catchup_ingest(spark: SparkSession, base_dir: str, consumer: str = LANDING_CONSUMER,
                          run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Capped runs until caught up; per partition with work: runs, messages, final position."""
    paths = workspace(spark, base_dir, "capped_catchup")
    log = tables.messages(spark, base_dir)
    cap = consumer_cap(tables.subscriptions(spark, base_dir), consumer)
    first_new = (read_ledger(spark, paths.ledger_path)
                 .where(F.col("consumer") == consumer).agg(F.max("commit_seq")).first()[0] or 0) + 1
    ingest.run_until_caught_up(spark, log, paths, consumer, cap, run_time)
    runs = (
        read_ledger(spark, paths.ledger_path)
        .where((F.col("consumer") == consumer) & (F.col("state") == COMMITTED)
               & (F.col("commit_seq") >= first_new))
        .groupBy(*PARTITION)
        .agg(F.count_distinct("commit_seq").alias("n_runs"), F.max("until_offset").alias("final_position"))
    )
    landed_ids = landed.read_manifest(spark, paths.landing_root).select(*MESSAGE_ID)
    rejected_ids = read_written(spark, paths.rejects_root, files.REJECTS_SCHEMA).select(*MESSAGE_ID)
    counts = landed_ids.unionByName(rejected_ids).distinct().groupBy(*PARTITION).agg(
        F.count("*").alias("n_messages")
    )
    return runs.join(counts, PARTITION, "left").select(
        *PARTITION, "n_runs", F.coalesce("n_messages", F.lit(0)).alias("n_messages"), "final_position"
    )


def skip_to_latest(spark: SparkSession, base_dir: str, consumer: str = LANDING_CONSUMER,
                   topic: str = SKIP_TOPIC, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Move ``consumer``'s position on ``topic`` to the log end; returns the appended rows."""
    paths = workspace(spark, base_dir, "skip_to_latest")
    return ingest.skip_to_latest(
        spark, tables.messages(spark, base_dir), paths.ledger_path, consumer, topic, run_time
    )


def _new_committed_ranges(ledger: DataFrame, consumer: str, first_new: int) -> DataFrame:
    return ledger.where(
        (F.col("consumer") == consumer) & (F.col("state") == COMMITTED) & (F.col("commit_seq") >= first_new)
    ).select(*PARTITION, "from_offset", "until_offset").distinct()


def landing_reconciliation(spark: SparkSession, base_dir: str, consumer: str = LANDING_CONSUMER,
                           run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Three capped runs, the second failing before its commit and rerun; then reconcile."""
    paths = workspace(spark, base_dir, "landing_reconciliation")
    log = tables.messages(spark, base_dir)
    first_new = (read_ledger(spark, paths.ledger_path)
                 .where(F.col("consumer") == consumer).agg(F.max("commit_seq")).first()[0] or 0) + 1
    step = dt.timedelta(minutes=1)
    ingest.run_ingest(spark, log, paths, consumer, run_time, cap=RECONCILE_CAP)
    try:
        ingest.run_ingest(spark, log, paths, consumer, run_time + step, cap=RECONCILE_CAP,
                          before_commit=_fail_before_commit)
    except FailedBeforeCommit:
        pass
    ingest.run_ingest(spark, log, paths, consumer, run_time + 2 * step, cap=RECONCILE_CAP)
    ingest.run_ingest(spark, log, paths, consumer, run_time + 3 * step, cap=RECONCILE_CAP)
    ranges = _new_committed_ranges(read_ledger(spark, paths.ledger_path), consumer, first_new)
    return reconcile(log, ranges, landed.read_manifest(spark, paths.landing_root))


def committed_landing_read(spark: SparkSession, base_dir: str, consumer: str = LANDING_CONSUMER,
                           run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Two committed capped runs and one that fails before its commit; read committed batches."""
    paths = workspace(spark, base_dir, "committed_landing_read")
    log = tables.messages(spark, base_dir)
    step = dt.timedelta(minutes=1)
    ingest.run_ingest(spark, log, paths, consumer, run_time, cap=COMMITTED_READ_CAP)
    ingest.run_ingest(spark, log, paths, consumer, run_time + step, cap=COMMITTED_READ_CAP)
    try:
        ingest.run_ingest(spark, log, paths, consumer, run_time + 2 * step, cap=COMMITTED_READ_CAP,
                          before_commit=_fail_before_commit)
    except FailedBeforeCommit:
        pass
    return landed.read_committed_text(
        spark, paths.landing_root, read_ledger(spark, paths.ledger_path), consumer
    ).select("source_system", "table_name", "batch_ts", "batch_id", "payload")


def ledger_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ledger without retried duplicate rows to a new location and read it back."""
    target = f"{fresh_dir(spark, 'ledger_compaction')}/ledger"
    ledger_ops.compact_ledger(tables.offset_ledger(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)


def current_positions_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the committed ledger rows into a positions table, in two steps and once more."""
    from driftlog.sinks.versioned import merge_into, read_current

    table = f"{fresh_dir(spark, 'current_positions')}/positions"
    commits = tables.offset_ledger(spark, base_dir).where(F.col("state") == COMMITTED).select(
        "consumer", "topic", "part_id", F.col("until_offset").alias("position"), "commit_seq", "recorded_at"
    )
    middle = commits.agg(F.percentile_approx("commit_seq", 0.5)).first()[0] or 0
    merge_into(spark, table, commits.where(F.col("commit_seq") <= middle))
    merge_into(spark, table, commits.where(F.col("commit_seq") > middle))
    merge_into(spark, table, commits)
    return read_current(spark, table)


def offset_store_migration(spark: SparkSession, base_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Import legacy consumers' latest valid documents into a ledger, twice; returns the imported rows."""
    from driftlog.plans.migration import migrate_documents

    paths = workspace(spark, base_dir, "offset_store_migration")
    docs = tables.offset_docs(spark, base_dir)
    migrate_documents(spark, docs, paths.ledger_path, paths.rejects_root, run_time)
    migrate_documents(spark, docs, paths.ledger_path, paths.rejects_root, run_time)
    return (
        read_ledger(spark, paths.ledger_path)
        .where(F.col("note").startswith("imported doc "))
        .select(
            "consumer", "topic", "part_id", "until_offset",
            F.regexp_extract("note", r"imported doc (\d+)", 1).cast("bigint").alias("doc_id"),
        )
    )


def import_offsets_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions of valid JSON documents; invalid documents go to a rejects dataset."""
    positions, rejects = import_json_docs(tables.offset_docs(spark, base_dir))
    rejects.write.parquet(f"{fresh_dir(spark, 'import_offsets_json')}/rejects")
    return positions


def import_offsets_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions of valid text documents; invalid documents go to a rejects dataset."""
    positions, rejects = import_text_docs(tables.offset_docs(spark, base_dir))
    rejects.write.parquet(f"{fresh_dir(spark, 'import_offsets_text')}/rejects")
    return positions


def pair_text_sink(spark: SparkSession, base_dir: str, topic: str = PAIR_TOPIC) -> DataFrame:
    """Write a topic's rows as ``(key,value)`` lines to one destination and count the lines read back."""
    target = f"{fresh_dir(spark, 'pair_text_sink')}/batch"
    rows = tables.messages(spark, base_dir).where(
        (F.col("topic") == topic) & F.col("payload").isNotNull()
    )
    files.write_pair_text(rows, target)
    return landed.read_text_lines(spark, target).groupBy("line").agg(F.count("*").alias("n"))


def value_text_sink(spark: SparkSession, base_dir: str, topic: str = VALUE_TOPIC) -> DataFrame:
    """Write a topic's single-line payloads to one location, prove a second write fails, count lines."""
    target = f"{fresh_dir(spark, 'value_text_sink')}/table"
    p = F.col("payload")
    rows = tables.messages(spark, base_dir).where(
        (F.col("topic") == topic) & p.isNotNull() & ~p.contains("\n") & ~p.contains("\r")
    )
    files.write_value_text(spark, rows, target)
    try:
        files.write_value_text(spark, rows, target)
    except FileExistsError:
        pass
    else:
        raise RuntimeError("a second write to the same location did not fail")
    return landed.read_text_lines(spark, target).groupBy("line").agg(F.count("*").alias("n"))


def sequencefile_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write non-null binary payloads as a SequenceFile, read back, and count each byte string."""
    target = f"{fresh_dir(spark, 'sequencefile_roundtrip')}/records"
    rows = tables.blob_messages(spark, base_dir).where(F.col("payload").isNotNull())
    files.write_sequence_file(rows, target)
    return landed.read_sequence_file(spark, target).groupBy("payload").agg(F.count("*").alias("n"))


BLOB_AVRO_SCHEMA = (
    "topic string, part_id int, msg_offset bigint, msg_key string, payload binary, "
    "source_system string, table_name string, batch_id bigint"
)


def land_blobs_avro(spark: SparkSession, blobs: DataFrame, root: str, rejects_root: str,
                    batch_id: int, keep_suffix: bool = False, dedup: bool = True) -> None:
    """Land binary messages as Avro by route and batch; unlandable rows go to rejects.

    Keys are decoded as UTF-8 (invalid bytes become U+FFFD) before routing;
    payload bytes are written unchanged.
    """
    decoded = blobs.withColumn("msg_key", decode_utf8(F.col("msg_key")))
    clustered = files.cluster_for_landing(
        with_route(decoded, keep_suffix=keep_suffix, payload="payload").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ),
        dedup=dedup,
    ).persist()
    files.write_routed_avro(
        clustered.where(F.col("reason").isNull()).select(
            *MESSAGE_ID, "msg_key", "payload", "source_system", "table_name", "batch_id"
        ),
        root,
        ["source_system", "table_name", "batch_id"],
    )
    files.write_rejects(
        clustered.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "msg_key", "reason", "batch_id"),
        rejects_root,
    )
    clustered.unpersist()


def blob_avro_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the binary log as Avro by route and read it back."""
    work = fresh_dir(spark, "blob_avro_ingest")
    land_blobs_avro(spark, tables.blob_messages(spark, base_dir), f"{work}/landing", f"{work}/rejects", 1)
    return landed.read_avro(spark, f"{work}/landing", BLOB_AVRO_SCHEMA).select(
        "source_system", "table_name", *MESSAGE_ID, "msg_key", "payload"
    )


def bounded_file_landing(spark: SparkSession, base_dir: str, bound: int = FILE_BOUND) -> DataFrame:
    """Land all landable messages with at most ``bound`` lines per file; rows per written file."""
    work = fresh_dir(spark, "bounded_file_landing")
    paths = IngestPaths(f"{work}/landing", f"{work}/ledger", f"{work}/rejects")
    log = tables.messages(spark, base_dir)
    clustered = ingest.prepare_landing(log, 1, ingest.utc_stamp(RUN_TIME))
    ingest.land_batch(clustered, paths, max_records_per_file=bound)
    return (
        landed.read_landed_text(spark, paths.landing_root)
        .withColumn("_file", F.col("_metadata.file_path"))
        .groupBy("source_system", "table_name", "_file")
        .agg(F.count("*").alias("file_rows"))
        .drop("_file")
    )


def route_backfill(spark: SparkSession, base_dir: str, route: tuple[str, str] = BACKFILL_ROUTE,
                   window: tuple[dt.datetime, dt.datetime] = BACKFILL_WINDOW,
                   run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Re-land one route's messages of a time window as a new batch; returns the re-landed messages."""
    paths = workspace(spark, base_dir, "route_backfill")
    log = tables.messages(spark, base_dir)
    picked = with_route(log).where(
        (F.col("source_system") == route[0]) & (F.col("table_name") == route[1])
        & F.col("payload").isNotNull()
        & (F.col("msg_ts") >= F.lit(window[0])) & (F.col("msg_ts") < F.lit(window[1]))
    )
    batch_id = (tables.offset_ledger(spark, base_dir).agg(F.max("commit_seq")).first()[0] or 0) + 1
    picked = picked.drop("source_system", "table_name")
    ingest.land_batch(ingest.prepare_landing(picked, batch_id, ingest.utc_stamp(run_time)), paths)
    return landed_rows(spark, picked, paths.landing_root).select(*MESSAGE_ID, "payload")


def subscribed_multi_ingest(spark: SparkSession, base_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Run the ingest for every configured consumer over its own topics and landing root."""
    from driftlog.plans.multi import ingest_all_subscribed

    return ingest_all_subscribed(
        spark,
        tables.messages(spark, base_dir),
        tables.subscriptions(spark, base_dir),
        tables.offset_ledger(spark, base_dir),
        fresh_dir(spark, "subscribed_multi_ingest"),
        run_time,
    )
