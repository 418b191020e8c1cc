"""Reports by route (source system and table) over a message log.

Every report de-duplicates repeated deliveries on the message identity after
computing the narrow columns it needs (route, lengths, flags), so the shuffle
never carries whole payloads unless the report returns them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlog.functions.routing import bare_destination, key_problem, route_columns, with_route
from driftlog.functions.text import char_length, minute_stamp, utf8_bytes, utc_time
from driftlog.operators.messages import PARTITION, distinct_messages

ROUTE = ["source_system", "table_name"]


def routed(log: DataFrame, keep_suffix: bool = False) -> DataFrame:
    """The log with source_system and table_name added (null when unroutable)."""
    return with_route(log, keep_suffix=keep_suffix)


def routable(log: DataFrame, keep_suffix: bool = False) -> DataFrame:
    return routed(log, keep_suffix).where(F.col("source_system").isNotNull())


def parse_route(log: DataFrame, keep_suffix: bool = False) -> DataFrame:
    """Every distinct raw key with its route or the reason it has none."""
    counts = distinct_messages(log, ["msg_key"]).groupBy("msg_key").agg(
        F.count("*").alias("n_messages")
    )
    source, table = route_columns(F.col("msg_key"), keep_suffix)
    return counts.select(
        "msg_key",
        source.alias("source_system"),
        table.alias("table_name"),
        key_problem(F.col("msg_key")).alias("reason"),
        "n_messages",
    )


def route_summary(new_messages: DataFrame) -> DataFrame:
    """Messages, payload characters and raw keys per route of a set of new messages."""
    rows = distinct_messages(
        routable(new_messages).where(F.col("payload").isNotNull()),
        [*ROUTE, "msg_key", char_length(F.col("payload")).alias("_chars")],
    )
    return rows.groupBy(*ROUTE).agg(
        F.count("*").alias("n_messages"),
        F.sum("_chars").cast("bigint").alias("payload_chars"),
        F.count_distinct("msg_key").alias("n_raw_keys"),
    )


def rejected(new_messages: DataFrame) -> DataFrame:
    """Messages an ingest cannot land, with the reason (key reasons before payload)."""
    flagged = with_route(new_messages, payload="payload").where(F.col("reason").isNotNull())
    return distinct_messages(flagged, ["msg_key", "reason"]).select(
        "topic", "part_id", "msg_offset", "msg_key", "reason"
    )


def reject_summary(log: DataFrame) -> DataFrame:
    """Unlandable messages per topic and reason, with the raw keys involved."""
    return rejected(log).groupBy("topic", "reason").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct(F.struct("msg_key")).alias("n_raw_keys"),
    )


def route_daily_volume(log: DataFrame) -> DataFrame:
    """Messages and payload bytes per route and UTC day of message time."""
    rows = distinct_messages(
        routable(log),
        [
            *ROUTE,
            utc_time(F.col("msg_ts")).cast("date").alias("day"),
            F.coalesce(utf8_bytes(F.col("payload")), F.lit(0)).alias("_bytes"),
            F.col("payload").isNull().alias("_null"),
        ],
    )
    return rows.groupBy(*ROUTE, "day").agg(
        F.count("*").alias("n_messages"),
        F.sum("_bytes").cast("bigint").alias("payload_bytes"),
        F.count_if("_null").cast("bigint").alias("n_null_payloads"),
    )


def route_minute_counts(log: DataFrame) -> DataFrame:
    """Messages per route and minute of message time, as ``yyyyMMddHHmm``."""
    rows = distinct_messages(
        routable(log).where(F.col("msg_ts").isNotNull()),
        [*ROUTE, minute_stamp(F.col("msg_ts")).alias("minute")],
    )
    return rows.groupBy(*ROUTE, "minute").agg(F.count("*").alias("n_messages"))


def payload_shape(log: DataFrame, long_chars: int = 4096) -> DataFrame:
    """What in each route's payloads breaks text landing."""
    p = F.col("payload")
    # A text has a character above U+007F exactly when its UTF-8 form is longer than its
    # character count, which avoids a regular expression over every payload.
    sized = routable(log).withColumn("_chars", char_length(p))
    rows = distinct_messages(
        sized,
        [
            *ROUTE,
            p.isNull().alias("_null"),
            (p == "").alias("_empty"),
            p.contains("\n").alias("_lf"),
            p.contains("\r").alias("_cr"),
            (utf8_bytes(p) > F.col("_chars")).alias("_non_ascii"),
            "_chars",
        ],
    )

    def n(flag: str):
        return F.count_if(F.coalesce(F.col(flag), F.lit(False))).cast("bigint")

    return rows.groupBy(*ROUTE).agg(
        F.count("*").alias("n_messages"),
        n("_null").alias("n_null"),
        n("_empty").alias("n_empty"),
        n("_lf").alias("n_multiline"),
        n("_cr").alias("n_carriage"),
        n("_non_ascii").alias("n_non_ascii"),
        F.max("_chars").cast("int").alias("max_chars"),
        F.count_if(F.col("_chars") > long_chars).cast("bigint").alias("n_long"),
    )


def hot_routes(log: DataFrame, threshold: float = 0.05, rows_per_file: int = 20_000) -> DataFrame:
    """Routes holding at least ``threshold`` of all routable messages."""
    per_part = (
        distinct_messages(routable(log), ROUTE)
        .groupBy(*ROUTE, *PARTITION)
        .agg(F.count("*").alias("_n"))
    )
    per_route = per_part.groupBy(*ROUTE).agg(
        F.sum("_n").alias("n_messages"), F.count("*").alias("n_partitions")
    )
    total = per_route.select(F.sum("n_messages")).scalar()
    return (
        per_route.withColumn("share", F.col("n_messages") / total)
        .where(F.col("share") >= threshold)
        .select(
            *ROUTE,
            "n_messages",
            "share",
            "n_partitions",
            F.ceil(F.col("n_messages") / F.lit(rows_per_file)).cast("bigint").alias("suggested_files"),
        )
    )


def route_first_last_seen(log: DataFrame) -> DataFrame:
    """Each route's first and last offsets and times per partition."""
    rows = distinct_messages(routable(log), [*ROUTE, "msg_ts"])
    return rows.groupBy(*ROUTE, *PARTITION).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("n_messages"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )


def count_keys(log: DataFrame) -> DataFrame:
    """Distinct raw keys, routes and unroutable keys per topic."""
    keys = log.select("topic", "msg_key").distinct()
    source, table = route_columns(F.col("msg_key"))
    keyed = keys.select("topic", "msg_key", source.alias("s"), table.alias("t"))
    return keyed.groupBy("topic").agg(
        F.count("*").alias("n_raw_keys"),
        F.count_distinct("s", "t").alias("n_routes"),
        F.count_if(F.col("s").isNull()).cast("bigint").alias("n_unroutable_keys"),
        (F.count("*") == 1).alias("single_key"),
    )


def key_merges(log: DataFrame) -> DataFrame:
    """Routes reached by two or more raw keys, with each key's share of the route."""
    per_key = (
        distinct_messages(routable(log), [*ROUTE, "msg_key"])
        .groupBy(*ROUTE, "msg_key")
        .agg(F.count("*").alias("n_messages"))
    )
    # Route totals are one row per route, joined back so a route with very many raw keys
    # is not gathered into one task as a window over the route would.
    totals = (
        per_key.groupBy(*ROUTE)
        .agg(F.sum("n_messages").alias("route_messages"), F.count("*").alias("_keys"))
        .where("_keys > 1")
        .drop("_keys")
    )
    return per_key.join(totals, ROUTE).select(*per_key.columns, "route_messages")


def destination_paths(log: DataFrame, root: str, stamp: str) -> DataFrame:
    """Manifest of bare ``root/source/table/stamp`` paths a batch of the log would write."""
    rows = distinct_messages(routable(log), ROUTE)
    return (
        rows.groupBy(*ROUTE)
        .agg(F.count("*").alias("_n"))
        .withColumn("path", bare_destination(root, F.col("source_system"), F.col("table_name"), stamp))
        .groupBy("path")
        .agg(
            F.min(F.struct(*ROUTE)).alias("_route"),
            F.sum("_n").alias("n_messages"),
        )
        .select("path", "_route.source_system", "_route.table_name", "n_messages")
    )


def approx_distinct_payloads(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact message count and HyperLogLog++ estimate of distinct payloads per route."""
    rows = distinct_messages(
        routable(log).where(F.col("payload").isNotNull()), [*ROUTE, F.xxhash64("payload").alias("_payload")]
    )
    return rows.groupBy(*ROUTE).agg(
        F.count("*").alias("n_messages"),
        F.approx_count_distinct("_payload", rsd).alias("distinct_payloads"),
    )


def approx_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact message count and approximate 50th, 90th and 99th percentile payload lengths."""
    rows = distinct_messages(
        routable(log).where(F.col("payload").isNotNull()),
        [*ROUTE, char_length(F.col("payload")).alias("_len")],
    )
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(*ROUTE).agg(F.count("*").alias("n_messages"), q.alias("_q")).select(
        *ROUTE,
        "n_messages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_keys(log: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Raw keys carrying at least ``support`` of all messages, with counts.

    Counting per key combines map-side, so the shuffle carries one row per key
    per task; the counts reported are exact, which is within any error bound.
    Keys below ``support - error`` are never reported.
    """
    per_key = distinct_messages(log, ["msg_key"]).groupBy("msg_key").agg(
        F.count("*").alias("approx_count")
    )
    total = per_key.select(F.sum("approx_count")).scalar()
    return per_key.where(F.col("approx_count") >= total * F.lit(support))


def route_sample(log: DataFrame, k: int, seed: int = 17) -> DataFrame:
    """A uniform sample of up to ``k`` messages per route.

    Every message gets a pseudo-random score from a seeded hash of its
    identity, so repeated deliveries share a score and need no separate
    de-duplication shuffle.  A route keeps the messages with its ``k``
    smallest scores (ties broken by identity); Spark applies that limit per
    task before the shuffle, so at most ``k`` rows per route and task move,
    even for a hot route.
    """
    score = F.xxhash64("topic", "part_id", "msg_offset", F.lit(seed))
    ranked = routable(log).where(F.col("payload").isNotNull()).withColumn("_score", score)
    order = Window.partitionBy(*ROUTE).orderBy("_score", *PARTITION, "msg_offset")
    return (
        ranked.withColumn("_r", F.dense_rank().over(order))
        .where(F.col("_r") <= k)
        .select(*ROUTE, *PARTITION, "msg_offset", "payload")
        .dropDuplicates(["topic", "part_id", "msg_offset"])
    )
