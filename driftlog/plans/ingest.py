"""The incremental ingest: land everything new since a consumer's last commit.

One run of ``run_ingest``:

1. plans pending ranges per partition from the ledger: from the consumer's
   saved position (or the partition's first offset) to the log end, capped
   per partition when a rate cap is given;
2. fails, before writing anything, when a saved position lies past its
   partition's end;
3. appends ``planned`` ledger rows holding the ranges and batch stamp;
4. scans the ranges, routes every message by its key, and in one shuffle
   de-duplicates repeated deliveries and groups rows for writing;
5. writes payloads as text partitioned by source_system, table_name,
   batch_ts and batch_id, a manifest of landed message identities, and the
   rejected rows with a reason (dynamic overwrite of this batch only);
6. appends ``committed`` ledger rows.

A run that finds an earlier one unfinished (it stopped before its commit, or while
its committed rows were written) repeats that one with the same batch id and
stamp, so its folders are overwritten rather than duplicated.  A run with nothing
pending adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.routing import with_route
from driftlog.operators.ledger import open_runs, unfinished_plans
from driftlog.operators.log_index import extend_index, in_range_files, indexed_bounds
from driftlog.operators.messages import PARTITION, in_topics, partition_bounds
from driftlog.plans.claims import sole_run
from driftlog.operators.positions import (
    ABANDONED,
    COMMITTED,
    PLANNED,
    saved_positions,
    select_ranges,
    within_bounds,
)
from driftlog.sinks.backlog import cut_backlog, land_cut_batch
from driftlog.sinks.files import (
    DEFAULT_SLICE_OFFSETS,
    cluster_for_landing,
    write_manifest,
    write_rejects,
    write_routed_text,
)
from driftlog.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA
from driftlog.workspace import drop_dir, path_exists

BOUNDS_SCHEMA = "topic string, part_id int, first_offset bigint, end_offset bigint"
RANGE_SCHEMA = "topic string, part_id int, from_offset bigint, until_offset bigint"
OPEN_SCHEMA = (
    "consumer string, batch_id bigint, batch_ts string, topic string, part_id int, "
    "from_offset bigint, until_offset bigint, was_open boolean"
)


class PositionPastEnd(RuntimeError):
    """A saved position lies past the end of its partition in the log."""


@dataclass(frozen=True)
class IngestPaths:
    landing_root: str
    ledger_path: str
    rejects_root: str


@dataclass(frozen=True)
class IngestRun:
    consumer: str
    batch_id: int | None
    batch_ts: str | None
    reused_plan: bool
    landed: bool


def utc_stamp(run_time: dt.datetime) -> str:
    """``yyyyMMddHHmm`` of a run time in UTC."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    return run_time.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger at ``ledger_path``, or an empty one when it does not exist yet."""
    if path_exists(spark, ledger_path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def append_ledger(rows: DataFrame, ledger_path: str) -> None:
    """Append rows to the ledger as one small file."""
    rows.select(*LEDGER_COLUMNS).repartition(1).write.mode("append").parquet(ledger_path)


def copy_ledger(spark: SparkSession, source: DataFrame, ledger_path: str) -> None:
    """Start a ledger at ``ledger_path`` from existing rows."""
    source.select(*LEDGER_COLUMNS).write.mode("errorifexists").parquet(ledger_path)


def new_root_ledger(source: DataFrame) -> DataFrame:
    """A ledger's rows as the start for another landing root, where its unfinished runs wrote nothing.

    Positions and run numbers carry on.  Messages of unfinished plans are still new, so the
    next run lands them; repeating those plans would also land again what they had committed.
    """
    key = ["consumer", "commit_seq", "topic", "part_id"]
    left = unfinished_plans(source).select(*key).distinct().withColumn("_left", F.lit(True))
    state = F.when(F.col("_left") & (F.col("state") == PLANNED), ABANDONED).otherwise(F.col("state"))
    return source.join(F.broadcast(left), key, "left").withColumn("state", state).select(*LEDGER_COLUMNS)


def open_plan(log: DataFrame, ledger: DataFrame, consumer: str) -> DataFrame | None:
    """Ranges of the consumer's unfinished runs (see ``open_runs``), or None when all are finished."""
    own = ledger.where(F.col("consumer") == consumer)
    unfinished = unfinished_plans(own).select("commit_seq").distinct()
    topics = own.join(unfinished, "commit_seq", "left_semi").select("topic").distinct().collect()
    if not topics:
        return None
    partitions = in_topics(log, [r.topic for r in topics]).select(*PARTITION).distinct()
    ranges = log.sparkSession.createDataFrame(open_runs(own, partitions).collect(), OPEN_SCHEMA)
    return None if ranges.isEmpty() else ranges


def rows_past_saved(log: DataFrame, saved_rows: list) -> DataFrame:
    """The rows of the log that can move a partition's end past its saved position.

    A partition saved at ``s`` only needs offsets from ``s - 1`` on: if offset
    ``s - 1`` or later exists, the largest of them is the partition's largest;
    if none exists, the partition ends before ``s``.
    """
    lowest: dict[str, int] = {}
    for r in saved_rows:
        lowest[r.topic] = min(r.saved - 1, lowest.get(r.topic, r.saved))
    return log.where(within_bounds([(topic, low, None) for topic, low in lowest.items()]))


def _bounds(log: DataFrame, saved_rows: list) -> list:
    """First and end offset of every partition in the log, for planning.

    Without saved positions the offsets are read once.  Otherwise the end of a saved
    partition comes from the rows past its position, which Parquet finds by skipping row
    groups when the log is stored in offset order; only new partitions, and those that end
    before their position, are read whole.
    """
    if not saved_rows:
        return partition_bounds(log).collect()
    saved = {(r.topic, r.part_id) for r in saved_rows}
    found = [r for r in partition_bounds(rows_past_saved(log, saved_rows)).collect() if (r.topic, r.part_id) in saved]
    seen = {(r.topic, r.part_id) for r in found}
    rest = [r for r in log.select(*PARTITION).distinct().collect() if (r.topic, r.part_id) not in seen]
    if rest:
        whole = log.sparkSession.createDataFrame(rest, "topic string, part_id int")
        found += partition_bounds(in_topics(log, sorted({r.topic for r in rest})).join(whole, PARTITION, "left_semi")).collect()
    return found


def plan_ranges(
    ledger: DataFrame,
    log: DataFrame,
    consumer: str,
    cap: int | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Per log partition: saved position, end, and the capped range to take next.

    Positions and bounds have one row per partition.  The bounds are taken once and
    become the plan, so files that arrive meanwhile are left to the next run.  An
    ``index`` of the log's files (see ``operators.log_index``) gives them without a scan.
    """
    saved = (
        saved_positions(ledger.where(F.col("consumer") == consumer))
        .select(*PARTITION, F.col("resume_offset").alias("saved"))
    )
    found = indexed_bounds(index).collect() if index is not None else _bounds(log, saved.collect())
    bounds = log.sparkSession.createDataFrame(found, BOUNDS_SCHEMA)
    start = F.coalesce("saved", "first_offset")
    until = F.col("end_offset") if cap is None else F.least(F.col("end_offset"), start + F.lit(cap))
    return bounds.join(saved, PARTITION, "left").select(
        *PARTITION,
        "saved",
        "end_offset",
        start.alias("from_offset"),
        until.alias("until_offset"),
    )


def _check_positions(ranges: DataFrame, consumer: str) -> int:
    """Raise when a saved position lies past its partition's end; else return the partitions with work."""
    counts = ranges.agg(
        F.count_if(F.col("saved") > F.col("end_offset")).alias("ahead"),
        F.count_if(F.col("from_offset") < F.col("until_offset")).alias("todo"),
    ).first()
    if counts.ahead:
        ahead = ranges.where(F.col("saved") > F.col("end_offset")).limit(5).collect()
        detail = ", ".join(f"{r.topic}/{r.part_id}: {r.saved} > {r.end_offset}" for r in ahead)
        raise PositionPastEnd(f"saved positions of {consumer!r} lie past the log end: {detail}")
    return counts.todo


def next_run(ledger: DataFrame, consumer: str) -> int:
    """The number after the consumer's last run, planned or committed."""
    row = ledger.where(F.col("consumer") == consumer).agg(F.max("commit_seq")).first()
    return (row[0] or 0) + 1


def _ledger_rows(ranges: DataFrame, consumer: str, batch_id: int, batch_ts: str,
                 state: str, recorded_at: dt.datetime, note: str | None = None) -> DataFrame:
    return ranges.select(
        F.lit(consumer).alias("consumer"),
        F.lit(batch_id).cast("bigint").alias("commit_seq"),
        F.lit(state).alias("state"),
        "topic",
        "part_id",
        "from_offset",
        "until_offset",
        F.lit(batch_ts).alias("batch_ts"),
        F.lit(note).cast("string").alias("note"),
        F.lit(recorded_at).cast("timestamp").alias("recorded_at"),
    )


def route_batch(rows: DataFrame, batch_id: int, batch_ts: str, keep_suffix: bool = False) -> DataFrame:
    """Route rows and attach the batch."""
    routed = with_route(rows, keep_suffix=keep_suffix, payload="payload")
    return routed.withColumns({"batch_ts": F.lit(batch_ts), "batch_id": F.lit(batch_id).cast("bigint")})


def prepare_landing(rows: DataFrame, batch_id: int, batch_ts: str, keep_suffix: bool = False,
                    slice_offsets: int = DEFAULT_SLICE_OFFSETS) -> DataFrame:
    """Route rows, attach the batch and cluster them for writing, de-duplicated."""
    return cluster_for_landing(route_batch(rows, batch_id, batch_ts, keep_suffix), slice_offsets)


def land_batch(clustered: DataFrame, paths: IngestPaths, max_records_per_file: int | None = None) -> None:
    """Write the landed text, its manifest and the rejects of one clustered batch.

    Payloads are moved and written once and not kept.  The manifest and the rejects
    share a second scan without payloads, whose narrow rows are kept until both are written.
    """
    write_routed_text(clustered.where(F.col("reason").isNull()), paths.landing_root, max_records_per_file)
    narrow = clustered.select("topic", "part_id", "msg_offset", "msg_key", "source_system", "table_name", "reason", "batch_ts", "batch_id").persist()
    try:
        write_manifest(narrow.where(F.col("reason").isNull()), paths.landing_root)
        write_rejects(narrow.where(F.col("reason").isNotNull()).drop("source_system", "table_name"), paths.rejects_root)
    finally:
        narrow.unpersist()


def run_ingest(
    spark: SparkSession,
    log: DataFrame,
    paths: IngestPaths,
    consumer: str,
    run_time: dt.datetime | None = None,
    cap: int | None = None,
    topics: Sequence[str] | None = None,
    keep_suffix: bool = False,
    before_commit: Callable[[IngestRun], None] | None = None,
    slice_offsets: int = DEFAULT_SLICE_OFFSETS,
    index_path: str | None = None,
    ordered_copy: DataFrame | None = None,
) -> IngestRun:
    """Run one ingest of ``log`` for ``consumer``; see the module docstring.

    ``topics`` and ``cap`` shape a new plan.  A repeated plan is landed as it was
    made, whatever this run's topics and cap are, because all of it is committed.

    Only one run of a consumer is at work at a time; a second one raises ``ConsumerBusy``
    before it writes anything.

    With ``index_path``, planning reads the index of the log's files that is kept there,
    and the batch opens only files that hold its ranges.

    ``ordered_copy`` holds at least the new messages of ``log``, once each and in log order
    (see ``sinks.backlog``).  A new plan is then landed from it without a shuffle.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    with sole_run(spark, paths.ledger_path, consumer):
        ledger = read_ledger(spark, paths.ledger_path)
        index = extend_index(spark, log, index_path) if index_path else None

        plan = plan_ranges(ledger, in_topics(log, topics), consumer, cap, None if index is None else in_topics(index, topics))
        pending = _check_positions(plan, consumer)
        unfinished = open_plan(log, ledger, consumer)
        if unfinished is not None:
            return _finish_runs(spark, log, paths, consumer, unfinished, keep_suffix, before_commit, slice_offsets, index)[-1]
        if not pending:
            return IngestRun(consumer, None, None, False, False)
        batch_id, batch_ts = next_run(ledger, consumer), utc_stamp(run_time)
        ranges = plan.where(F.col("from_offset") < F.col("until_offset")).select(*PARTITION, "from_offset", "until_offset")
        append_ledger(_ledger_rows(ranges, consumer, batch_id, batch_ts, PLANNED, run_time), paths.ledger_path)
        run = IngestRun(consumer, batch_id, batch_ts, False, True)
        _land_run(spark, log, paths, run, ranges, ranges, keep_suffix, before_commit, slice_offsets, index, ordered_copy)
        return run


def _land_run(spark, log, paths, run, ranges, to_commit, keep_suffix=False, before_commit=None,
              slice_offsets=DEFAULT_SLICE_OFFSETS, index=None, ordered_copy=None) -> None:
    """Land the ranges of a run in its own folders, then commit ``to_commit`` of them."""
    if ordered_copy is not None:
        land_batch(route_batch(select_ranges(ordered_copy, ranges), run.batch_id, run.batch_ts, keep_suffix), paths)
    else:
        rows = select_ranges(log if index is None else in_range_files(log, index, ranges), ranges)
        land_batch(prepare_landing(rows, run.batch_id, run.batch_ts, keep_suffix, slice_offsets), paths)
    if before_commit is not None:
        before_commit(run)
    commit_ranges(to_commit, paths.ledger_path, run.consumer, run.batch_id, run.batch_ts)


def commit_ranges(ranges: DataFrame, ledger_path: str, consumer: str, batch_id: int, batch_ts: str) -> None:
    """Record ranges as landed by a run."""
    done_at = dt.datetime.now(dt.timezone.utc)
    append_ledger(_ledger_rows(ranges, consumer, batch_id, batch_ts, COMMITTED, done_at), ledger_path)


def _finish_runs(spark, log, paths, consumer, unfinished, keep_suffix=False, before_commit=None,
                 slice_offsets=DEFAULT_SLICE_OFFSETS, index=None) -> list[IngestRun]:
    """Land unfinished runs again under their own batch ids and stamps, oldest first."""
    runs = []
    for batch in unfinished.select("batch_id", "batch_ts").distinct().orderBy("batch_id").collect():
        ranges = unfinished.where(F.col("batch_id") == batch.batch_id)
        run = IngestRun(consumer, batch.batch_id, batch.batch_ts, True, True)
        _land_run(spark, log, paths, run, ranges, ranges.where("was_open"), keep_suffix, before_commit, slice_offsets, index)
        runs.append(run)
    return runs


def recover_open_runs(spark: SparkSession, log: DataFrame, paths: IngestPaths, consumer: str) -> DataFrame:
    """Finish every run of ``consumer`` that stopped before or during its commit.

    Each is landed again in place, with the ranges that ``open_runs`` names, and only its
    open ranges are committed, after the write.  Returns those ranges; none when there was
    nothing to do.
    """
    with sole_run(spark, paths.ledger_path, consumer):
        unfinished = open_plan(log, read_ledger(spark, paths.ledger_path), consumer)
        if unfinished is None:
            return spark.createDataFrame([], OPEN_SCHEMA)
        _finish_runs(spark, log, paths, consumer, unfinished)
        return unfinished


def recover_expired(spark: SparkSession, archive: DataFrame, broker_bounds: DataFrame, paths: IngestPaths,
                    consumer: str, run_time: dt.datetime | None = None) -> IngestRun:
    """Land from an archive what the broker deleted before ``consumer`` had read it.

    That is, per partition, everything from the saved position to the earliest offset that
    the broker still holds, where the position then stands.  Partitions without a saved
    position missed nothing.  Nothing is planned in the ledger: a run that stops is repeated
    from the archive under the same batch id, not from the broker's log.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    with sole_run(spark, paths.ledger_path, consumer):
        ledger = read_ledger(spark, paths.ledger_path)
        saved = saved_positions(ledger.where(F.col("consumer") == consumer)).select(*PARTITION, F.col("resume_offset").alias("from_offset"))
        held = broker_bounds.groupBy(*PARTITION).agg(F.max("earliest_offset").alias("until_offset"))
        missed = saved.join(held, PARTITION).where("from_offset < until_offset").collect()
        if not missed:
            return IngestRun(consumer, None, None, False, False)
        ranges = spark.createDataFrame(missed, "topic string, part_id int, from_offset bigint, until_offset bigint")
        run = IngestRun(consumer, next_run(ledger, consumer), utc_stamp(run_time), False, True)
        _land_run(spark, archive, paths, run, ranges, ranges)
        return run


def run_until_new(spark: SparkSession, log: DataFrame, paths: IngestPaths, consumer: str,
                  run_time: dt.datetime | None = None, **options) -> list[IngestRun]:
    """Finish what earlier runs left open, then take the new messages; the runs that landed."""
    runs = []
    while (run := run_ingest(spark, log, paths, consumer, run_time, **options)).landed:
        runs.append(run)
        if not run.reused_plan:
            break
    return runs


def run_until_caught_up(
    spark: SparkSession,
    log: DataFrame,
    paths: IngestPaths,
    consumer: str,
    cap: int,
    run_time: dt.datetime | None = None,
    topics: Sequence[str] | None = None,
    max_runs: int | None = None,
) -> list[IngestRun]:
    """Repeat capped runs, each committed before the next, until nothing is pending.

    The pending messages are read from the log once, see ``sinks.backlog``; what arrives
    meanwhile is taken afterwards.  ``max_runs`` guards against a log that grows faster than
    it is read.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    runs: list[IngestRun] = []
    while max_runs is None or len(runs) < max_runs:
        taken = _capped_runs(spark, log, paths, consumer, cap, run_time, topics, None if max_runs is None else max_runs - len(runs))
        if not taken:
            break
        runs += taken
    return runs


def _capped_runs(spark, log, paths, consumer, cap, run_time, topics, max_runs) -> list[IngestRun]:
    """Land what is pending now in capped runs, or finish what earlier runs left open."""
    with sole_run(spark, paths.ledger_path, consumer):
        ledger = read_ledger(spark, paths.ledger_path)
        plan = plan_ranges(ledger, in_topics(log, topics), consumer)
        pending = _check_positions(plan, consumer)
        unfinished = open_plan(log, ledger, consumer)
        if unfinished is not None:
            return _finish_runs(spark, log, paths, consumer, unfinished)[-1:]
        if not pending:
            return []
        todo = plan.where(F.col("from_offset") < F.col("until_offset")).select(*PARTITION, "from_offset", "until_offset").collect()
        n_runs = max(-(-(r.until_offset - r.from_offset) // cap) for r in todo)
        n_runs = n_runs if max_runs is None else min(n_runs, max_runs)
        first, batch_ts = next_run(ledger, consumer), utc_stamp(run_time)

        def rows(run_no: int, state: str, at: dt.datetime) -> list[tuple]:
            starts = [(r, r.from_offset + run_no * cap) for r in todo]
            return [
                (consumer, first + run_no, state, r.topic, r.part_id, start, min(start + cap, r.until_offset), batch_ts, None, at)
                for r, start in starts if start < r.until_offset
            ]

        def append(entries: list[tuple]) -> None:
            spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(paths.ledger_path)

        reach = [(r.topic, r.part_id, r.from_offset, min(r.until_offset, r.from_offset + n_runs * cap)) for r in todo]
        backlog = f"{paths.ledger_path.rstrip('/')}_backlog/{uuid.uuid4().hex}"
        try:
            cut_backlog(log, spark.createDataFrame(reach, RANGE_SCHEMA), cap, first, batch_ts, backlog)
            append(rows(0, PLANNED, run_time))
            for n in range(n_runs):
                land_cut_batch(spark, backlog, first + n, paths.landing_root, paths.rejects_root)
                # One file commits this run and plans the next, which starts only after it.
                following = rows(n + 1, PLANNED, run_time) if n + 1 < n_runs else []
                append(rows(n, COMMITTED, dt.datetime.now(dt.timezone.utc)) + following)
        finally:
            drop_dir(spark, backlog)
        return [IngestRun(consumer, first + n, batch_ts, False, True) for n in range(n_runs)]


def skip_to_latest(
    spark: SparkSession,
    log: DataFrame,
    ledger_path: str,
    consumer: str,
    topic: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Commit the log end of every partition of ``topic`` for ``consumer`` without landing.

    Returns the appended rows.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    ledger = read_ledger(spark, ledger_path)
    batch_id = next_run(ledger, consumer)
    ends = partition_bounds(log.where(F.col("topic") == topic)).select(
        *PARTITION, F.col("end_offset").alias("from_offset"), F.col("end_offset").alias("until_offset")
    )
    rows = _ledger_rows(ends, consumer, batch_id, utc_stamp(run_time), COMMITTED, run_time, "skip to latest")
    append_ledger(rows, ledger_path)
    return (
        read_ledger(spark, ledger_path)
        .where((F.col("consumer") == consumer) & (F.col("commit_seq") == batch_id))
        .select("consumer", "topic", "part_id", "from_offset", "until_offset", "state")
    )
