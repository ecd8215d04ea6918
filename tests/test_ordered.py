"""The chunked ordered scan equals a brute-force walk of each key in order, for any
chunk width (including one row per chunk), with copies and nulls in the input."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from calora.operators.ordered import CHUNK, OrderedKeys

ROW = st.tuples(
    st.sampled_from(["a", "b", "hot"]),
    st.integers(min_value=0, max_value=40),
    st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda x: round(x, 1))),
)


def _brute(rows):
    by_key = {}
    for rid, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, rid, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        seen, prev = [], []
        for t, rid, v in items:
            vals = [x for x in seen if x is not None]
            incl = vals + ([v] if v is not None else [])
            out[rid] = (
                min(incl) if incl else None,
                max(vals) if vals else None,
                len(seen) + 1,
                prev[-2:],
            )
            seen.append(v)
            prev.append(v)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40), width=st.sampled_from([1, 3, 7, 100]), copies=st.integers(0, 3))
def test_prefix_and_lookback_match_brute_force(spark, rows, width, copies):
    data = [(rid, k, t, v) for rid, (k, t, v) in enumerate(rows)]
    # Made-up redeliveries: exact copies of the first rows.
    data += data[:copies]
    df = spark.createDataFrame(data, "rid long, k string, t long, v double")
    seq = OrderedKeys.by_clock(["k"], ["t", "rid"], width, clock_is_timestamp=False)
    d = seq.drop_copies(df, "rid")
    out = seq.prefix(d, {"mn": ("min", F.col("v")), "n": ("sum", F.lit(1))}, raw=None)
    out = seq.prefix(out, {"mx_before": ("max", F.col("v"))}, inclusive=False)
    out = seq.lookback(out, 2, F.col("v"), "prev2")
    out = seq.position(out, "pos", raw=df, copies_id="rid")
    got = {r.rid: (r.mn, r.mx_before, r.n, list(r.prev2)) for r in out.collect()}
    assert all(r.pos == r.n for r in out.collect())
    want = _brute(rows)
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert (g[0] is None and w[0] is None) or math.isclose(g[0], w[0]), (rid, g, w)
        assert (g[1] is None and w[1] is None) or math.isclose(g[1], w[1]), (rid, g, w)
        assert g[2] == w[2] and g[3] == w[3], (rid, g, w)


def test_one_far_off_clock_leaves_chunks_near_their_target(spark):
    # Made-up clocks: seconds of a day, one key with a third of the rows, one value in milliseconds and one of long ago.
    df = spark.range(30_000).selectExpr("id rid", "if(id % 3 = 0, 'hot', concat('k', id % 500)) k", "case when id = 7 then 1772409600000 when id = 8 then 1 when id = 9 then null else 1772409600 + id end t")
    for target, sizes in ((1_000, (10, 1_500)), (50, (200, 120))):
        seq = OrderedKeys.sized(df, ["k"], ["t", "rid"], target)
        found = seq.with_chunk(df).where("k = 'hot'").groupBy(CHUNK).count().toPandas()
        assert len(found) >= sizes[0] and found["count"].max() <= sizes[1]
        kept = seq.with_chunk(df).orderBy("t", "rid").select(CHUNK).toPandas()[CHUNK]
        assert kept.iloc[1:].is_monotonic_increasing and kept.isna().sum() == 1
        assert seq.position(df).groupBy("k").agg(F.max("pos").alias("last"), F.count("*").alias("n")).where("last <> n").count() == 0
