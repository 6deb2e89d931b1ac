"""Independent parts of a refresh run at the same time and end with the same tables."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql.streaming import StreamingQuery

from shelfline.jobs.medallion import together
from shelfline.session import work_path
from shelfline.streaming import sinks


def _numbers(spark, rows: int) -> str:
    path = work_path(spark, "numbers")
    spark.range(rows).write.parquet(path)
    return path


def test_steps_run_at_the_same_time_and_keep_their_order():
    met = threading.Barrier(2, timeout=30)
    assert together(lambda: met.wait() and None or "first", lambda: met.wait() and None or "second") == ["first", "second"]


def test_an_error_is_raised_after_the_other_steps_have_ended():
    done, failed = [], threading.Event()

    def fails():
        failed.set()
        raise ValueError("no such export")

    with pytest.raises(ValueError, match="no such export"):
        together(fails, lambda: failed.wait(30) and done.append(True))
    assert done == [True]


def test_all_streams_start_before_one_is_awaited(spark, monkeypatch):
    events, start, wait = [], sinks.start_append, StreamingQuery.awaitTermination
    monkeypatch.setattr(sinks, "start_append", lambda *args, **options: events.append("start") or start(*args, **options))
    monkeypatch.setattr(StreamingQuery, "awaitTermination", lambda query, *args: events.append("wait") or wait(query, *args))
    tables = {name: work_path(spark, name) for name in ("few", "many")}
    sources = {"few": _numbers(spark, 3), "many": _numbers(spark, 50)}

    def run():
        return sinks.append_streams({name: (sinks.table_stream(spark, sources[name]), tables[name]) for name in tables})

    runs = run()
    assert events == ["start", "start", "wait", "wait"]
    assert {name: done.rows for name, done in runs.items()} == {"few": 3, "many": 50}
    assert {name: done.rows for name, done in run().items()} == {"few": 0, "many": 0}
    assert {name: sinks.read_table(spark, path).count() for name, path in tables.items()} == {"few": 3, "many": 50}


def test_a_failed_stream_leaves_the_others_to_be_resumed(spark):
    good, bad, source = work_path(spark, "good"), work_path(spark, "bad"), _numbers(spark, 20)
    broken = sinks.table_stream(spark, source).selectExpr("raise_error('unreadable') AS id")
    with pytest.raises(Exception, match="unreadable"):
        sinks.append_streams({"bad": (broken, bad), "good": (sinks.table_stream(spark, source), good)})
    sinks.append_stream(sinks.table_stream(spark, source), good)
    assert sinks.read_table(spark, good).count() == 20
