"""Current rows of the source tables, built from a topic of change records.

A change is a payload that is one JSON object with an integer ``id`` and an ``op``: ``c``,
``r`` and ``u`` replace the row, ``d`` deletes it.  The last change of a row decides, so
changes can be applied in any number of runs; deleted rows stay in the stored table as
deletions, which keeps an older change from bringing them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.functions.routing import with_route
from driftlog.operators.messages import MESSAGE_ID
from driftlog.sources import tables
from driftlog.workspace import fresh_dir

CHANGE_TOPIC = "cdc.core"
#: Ids are folded to so many rows for each partition of a source table.
ROWS = 1000
ROW = ["source_system", "table_name", "part_id", "row_id"]
NOT_A_CHANGE = "not_a_change"


def with_change(log: DataFrame, rows: int | None = None) -> DataFrame:
    """Add route, row_id, op and reason; the reason tells why a message is no change, else null.

    With ``rows``, ids are folded to 0 .. ``rows`` - 1.
    """
    # In an array, anything after the object makes the text invalid or the array longer, unless
    # the payload closes the array itself; then it is one without the bracket added here, too.
    opened = F.concat(F.lit("["), F.col("payload"))
    closes = F.when(F.contains("payload", F.lit("]")), F.try_parse_json(opened).isNotNull()).otherwise(F.lit(False))
    parsed = F.when(~closes, F.try_parse_json(F.concat(opened, F.lit("]"))))
    row_id = F.try_variant_get("_v", "$[0].id", "bigint")
    op = F.try_variant_get("_v", "$[0].op", "string")
    whole = (F.schema_of_variant(F.try_variant_get("_v", "$[0].id", "variant")) == "BIGINT") & F.try_variant_get("_v", "$[1]", "variant").isNull()
    valid = F.coalesce(whole & op.isin("c", "r", "u", "d"), F.lit(False))
    return (
        with_route(log, payload="payload")
        .withColumn("_v", parsed)
        .withColumns(
            {
                "row_id": row_id if rows is None else F.pmod(row_id, F.lit(rows)),
                "op": op,
                "reason": F.coalesce("reason", F.when(~valid, F.lit(NOT_A_CHANGE))),
            }
        )
        .drop("_v")
    )


def apply_changes(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The last change of every row among ``changes`` and the ``current`` table: row, topic, msg_offset, op.

    Payloads are left out, so a row that changes very often costs one narrow aggregate.
    """
    last = changes.where(F.col("reason").isNull()).select(*ROW, "topic", "msg_offset", "op")
    if current is not None:
        last = last.unionByName(current.select(*last.columns))
    newest = F.max(F.struct("msg_offset", "op", "topic"))
    return last.groupBy(*ROW).agg(newest.alias("_last")).select(*ROW, "_last.topic", "_last.msg_offset", "_last.op")


def build_table(log: DataFrame, table: str, quarantine: str, current: DataFrame | None = None, rows: int | None = None) -> None:
    """Apply the changes of ``log`` to ``current`` and write the result to ``table``, a new folder.

    What is no change goes to ``quarantine`` with its reason.  Rows keep the payload of their
    last change; those deleted keep none.
    """
    changes = with_change(log, rows)
    changes.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "msg_key", "reason").distinct().write.parquet(quarantine)
    payloads = log.select(*MESSAGE_ID, "payload")
    if current is not None:
        payloads = payloads.unionByName(current.select(*MESSAGE_ID, "payload"))
    last = apply_changes(changes, current)
    kept = last.where("op <> 'd'").join(payloads, MESSAGE_ID).dropDuplicates(ROW)
    kept.unionByName(last.where("op = 'd'").withColumn("payload", F.lit(None).cast("string"))).write.parquet(table)


def change_table_build(spark: SparkSession, base_dir: str, topic: str = CHANGE_TOPIC) -> DataFrame:
    """Build the current rows of every source table from a topic and read them back."""
    work = fresh_dir(spark, "change_table_build")
    log = tables.messages(spark, base_dir).where(F.col("topic") == topic)
    build_table(log, f"{work}/table", f"{work}/quarantine", rows=ROWS)
    return spark.read.parquet(f"{work}/table").where("op <> 'd'").select(*ROW, "msg_offset", "payload")
