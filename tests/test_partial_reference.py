"""Queries whose output also carries a load time or an estimate: their
deterministic columns are compared with SQL, their estimates with exact
values under the allowed error."""

from __future__ import annotations

import math

from shelfline.plans import landing, retail
from tests.oracle import diff_rows, duckdb_over, rows_of_duckdb, rows_of_spark

ORDERS_SQL = ("WITH " + retail.CLEAN_PRODUCTS_CTE + "," + retail.PARSED_ORDERS_CTE + ","
              + retail.DATED_ORDERS_CTE + "," + retail.SILVER_ORDERS_CTE)


def test_silver_orders_without_load_time(spark, small):
    df = retail.silver_orders(spark, small).drop("_ingested_at")
    _, want = rows_of_duckdb(duckdb_over(small), ORDERS_SQL + " SELECT * FROM silver_orders")
    got = [r for r in rows_of_spark(df)]
    assert not diff_rows(got, want)


def test_silver_inventory_without_load_time(spark, odd):
    df = retail.silver_inventory(spark, odd).drop("_ingested_at")
    _, want = rows_of_duckdb(duckdb_over(odd), "WITH " + retail.INVENTORY_CTE
                             + " SELECT * FROM silver_inventory")
    assert not diff_rows(rows_of_spark(df), want)


def test_order_dates_that_do_not_fall_back_to_load_time(spark, odd):
    got = {(r[0], r[1]): r for r in rows_of_spark(retail.resolve_order_date(spark, odd))}
    _, want = rows_of_duckdb(duckdb_over(odd), "WITH " + retail.PARSED_ORDERS_CTE + ","
                             + retail.DATED_ORDERS_CTE + """
        SELECT "partition", "offset", transaction_date, order_date FROM dated_orders""")
    assert len(got) == len(want)
    resolved = [w for w in want if w[3] is not None]
    assert resolved and not diff_rows([got[(w[0], w[1])] for w in resolved], resolved)


def test_approximate_order_counts_stay_within_the_allowed_error(spark, small):
    approx = {r[0]: r for r in rows_of_spark(retail.order_velocity_approx(spark, small))}
    _, exact = rows_of_duckdb(duckdb_over(small), ORDERS_SQL + """
        SELECT date_trunc('minute', order_date), count(DISTINCT order_id),
               CAST(sum(quantity) AS BIGINT)
        FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1""")
    assert len(approx) == len(exact)
    for minute, distinct, units in exact:
        _, estimate, got_units = approx[minute]
        assert got_units == units
        assert abs(estimate - distinct) <= max(1, 0.05 * distinct)


def test_profile_quartiles_are_column_values_near_their_exact_rank(spark, small):
    profile = {r[0]: r for r in rows_of_spark(landing.column_profile(spark, small))}
    con = duckdb_over(small)
    for column in ("product_retail_price", "product_cost", "product_weight"):
        values = sorted(v for (v,) in con.sql(f"""
            SELECT {column} FROM product_documents
            WHERE snapshot_no = (SELECT max(snapshot_no) FROM product_documents)
              AND {column} IS NOT NULL AND NOT isnan({column})""").fetchall())
        name, count, mean, stddev, lo, p25, p50, p75, hi = profile[column]
        n = len(values)
        assert count == n and lo == values[0] and hi == values[-1]
        assert math.isclose(mean, sum(values) / n, rel_tol=1e-9)
        for q, estimate in ((0.25, p25), (0.5, p50), (0.75, p75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_audit_records_match_the_dedup_sql_field_by_field(spark, odd):
    import datetime as dt
    import json

    from shelfline.plans import runlog

    got = {}
    for r in runlog.audit_records_from_flows(spark, odd).collect():
        meta = json.loads(r.metadata)
        got[meta["event_key"]] = (
            r.timestamp, r.environment, r.pipeline_name, r.step_name, r.status,
            r.records_processed, r.execution_time_seconds, r.error_message,
            dt.datetime.fromisoformat(meta["event_timestamp"]).replace(tzinfo=None),
            meta["update_id"], meta["pipeline_id"], meta["expectations_summary"])
    _, rows = rows_of_duckdb(duckdb_over(odd), runlog.AUDIT_EVENT_DEDUP_SQL)
    assert len(got) == len(rows)
    for (key, pipeline_id, update_id, _flow, step, _start, end, status, records, seconds,
         error, rules) in rows:
        parsed = json.loads(rules) if rules else None
        summary = (parsed if isinstance(parsed, list)
                   else [parsed] if isinstance(parsed, dict) else [])
        want = (end, "prod", runlog.audit_pipeline_name(pipeline_id), step, status, records,
                seconds if seconds is not None else 0.0, error if status == "FAILED" else "",
                end, update_id, pipeline_id, summary)
        assert got[key] == want


def test_lineage_stamps_with_a_given_time(spark, small):
    import datetime as dt

    at = dt.datetime(2024, 5, 6, 7, 8, 9)
    df = landing.ingest_lineage(spark, small, at=at, folder="/landing/pos")
    _, want = rows_of_duckdb(duckdb_over(small), """
        SELECT transaction_date, stock_date, product_id, customer_id, store_id, quantity,
               TIMESTAMP '2024-05-06 07:08:09', '/landing/pos/' || source_file, source_file,
               NULL::VARCHAR
        FROM pos_transactions""")
    assert not diff_rows(rows_of_spark(df), want)
