"""Small hand-built logs and ledgers for tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from driftlog.plans.ingest import IngestPaths
from driftlog.sources.tables import LEDGER_SCHEMA, LOG_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def log(spark, rows):
    """Rows of (topic, part_id, msg_offset, msg_key, payload); times rise with the offset."""
    full = [
        (t, p, o, k, v, (T0 + dt.timedelta(seconds=o)).replace(tzinfo=None), 0) for t, p, o, k, v in rows
    ]
    return spark.createDataFrame(full, LOG_SCHEMA)


def ledger(spark, rows=()):
    return spark.createDataFrame(list(rows), LEDGER_SCHEMA)


def paths() -> IngestPaths:
    work = tempfile.mkdtemp(prefix="driftlog-run-")
    return IngestPaths(f"{work}/landing", f"{work}/ledger", f"{work}/rejects")
