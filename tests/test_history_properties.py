"""Properties of the type-2 histories over random sequences of exports.

The export contents are made up for the test.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfline.operators import history

DOC = ("_id string, snapshot_no int, product_id bigint, product_sku string, "
       "product_name string, product_brand string, product_retail_price double, "
       "product_cost double, product_weight double, recyclable boolean")

KEY, TRACKED, COLUMNS = "product_id", history.PRODUCT_TRACKED, history.PRODUCT_COLUMNS

document = st.tuples(st.sampled_from([1.0, 2.0, None, math.nan]),
                     st.sampled_from(["a", None]), st.sampled_from(["x", "y"]))
export = st.dictionaries(st.integers(1, 4), document, max_size=4)
exports = st.lists(export, min_size=1, max_size=4)


def rows_of(seq):
    out = []
    for number, docs in enumerate(seq, start=1):
        for key, (price, brand, name) in docs.items():
            out.append((f"d{key}", number, key, "sku", name, brand, price, 0.5, 1.0, True))
    return out


def canonical(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    rows = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(exports)
def test_incremental_history_equals_rebuild(spark, seq):
    docs = spark.createDataFrame(rows_of(seq), DOC)
    rebuilt = history.scd2_from_snapshots(docs, KEY, TRACKED, COLUMNS)
    applied = [n for n, d in enumerate(seq, start=1) if d]
    if not applied:
        assert rebuilt.count() == 0
        return
    current = history.scd2_from_snapshots(docs.where(f"snapshot_no = {applied[0]}"), KEY,
                                          TRACKED, COLUMNS)
    for n in applied[1:] + applied[-1:]:
        current = history.apply_snapshot(current, docs.where(f"snapshot_no = {n}"), n, KEY,
                                         TRACKED, COLUMNS)
        current = spark.createDataFrame(current.collect(), current.schema)
    assert canonical(current) == canonical(rebuilt)

    by_key = {}
    for r in rebuilt.collect():
        by_key.setdefault(r[KEY], []).append((r["__START_AT"], r["__END_AT"]))
    for spans in by_key.values():
        spans.sort()
        assert sum(end is None for _, end in spans) <= 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and s1 < e1 <= s2
