"""Audited steps: STARTED, then SUCCESS or FAILED, around a table write.

The row count comes from the write itself (an ``Observation`` on the
DataFrame being written, or a streaming query's own progress), so the data
is never computed a second time just to be counted.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import AUDIT_LOG
from shelfline.sinks.tables import append_audit

#: Longest error text kept in an audit row.
MAX_TRACE_CHARS = 3000

#: User recorded when none is known.
DEFAULT_USER = "system"


def audit_metadata(user: str | None, extra: dict | None = None) -> str:
    """Key-sorted JSON metadata that always holds ``user``."""
    data = dict(extra or {})
    data["user"] = user or DEFAULT_USER
    return json.dumps(data, sort_keys=True)


def audit_record(spark: SparkSession, environment: str, pipeline: str, step: str,
                 status: str, records: int = 0, seconds: float | None = 0.0,
                 error: str | None = "", user: str | None = None,
                 at: dt.datetime | None = None) -> DataFrame:
    """One audit row; status upper case, a missing duration 0.0, a missing error ''."""
    row = (at or dt.datetime.now(dt.timezone.utc), environment, pipeline, step,
           status.upper(), int(records), float(seconds or 0.0), error or "",
           audit_metadata(user))
    return spark.createDataFrame([row], AUDIT_LOG)


def audited_write(df: DataFrame, write: Callable[[DataFrame], int | None], audit_table: str,
                  pipeline: str, step: str, environment: str = "prod",
                  user: str | None = None) -> int:
    """Run ``write(df)`` between a STARTED and a SUCCESS (or FAILED) audit row.

    ``write`` may return the number of rows it wrote (a streaming step does);
    otherwise the rows are counted during the write. A failure is logged,
    with its trace cut to 3000 characters, and raised again.
    """
    spark = df.sparkSession
    append_audit(audit_record(spark, environment, pipeline, step, "STARTED", user=user),
                 audit_table)
    started = time.monotonic()
    obs = Observation()
    try:
        reported = write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
        rows = int(reported) if reported is not None else int(obs.get["rows"])
    except Exception as exc:
        trace = (f"{type(exc).__name__}: {exc}\n" + traceback.format_exc())[:MAX_TRACE_CHARS]
        append_audit(audit_record(spark, environment, pipeline, step, "FAILED", 0,
                                  time.monotonic() - started, trace, user), audit_table)
        raise
    append_audit(audit_record(spark, environment, pipeline, step, "SUCCESS", rows,
                              time.monotonic() - started, "", user), audit_table)
    return rows
