"""Hard negatives of small vectors made up for the test, against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from calora.llm.hard_negatives import hard_negatives, packed_scores

SCHEMA = "id bigint, label int, vector array<float>, source string"


def brute_force(rows, anchors, positives=5, k=5, scale=256):
    fine = [(i, label, [math.floor(scale * float(np.float32(x))) for x in v]) for i, label, v, _ in rows if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in fine:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in fine if i != a and len(w) == len(v))
        for p, pid, _ in [s for s in scored if s[2]][:positives]:
            near = [(n, i) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, pid, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [1, 9, 256, 3_000_000, 2**29])
def test_packed_scores_are_exact(most):
    draw = np.random.default_rng(most)
    anchors, rows = (draw.integers(-most, most + 1, (n, 5)) for n in (7, 23))
    rows[0], anchors[0] = -most, most
    assert (packed_scores(anchors.astype(float), rows.astype(float)) == anchors @ rows.T).all()


def test_equals_brute_force_with_ties_copies_and_odd_rows(spark):
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(0, 4)), [float(x) for x in draw.integers(-3, 4, 4) / 4], "a") for i in range(400)]
    rows += [(1000 + i, i % 3, [0.5, 0.5, 0.25, 0.5], None) for i in range(300)]
    rows += [(2000 + i, i % 2, [0.5, 1.0], "short") for i in range(30)]
    rows += [(3000, None, [1.0] * 4, ""), (3010, 1, None, ""), (3020, 1, [None, 1.0, 1.0, 1.0], ""), (3030, 1, [math.nan] * 4, ""), (3040, 1, [math.inf] * 4, ""), (None, 1, [1.0] * 4, ""), (3050, 1, [], ""), (3060, 1, [0.0] * 4, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives(table, table.where("id % 10 = 0"), block=40)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, set(range(0, 4000, 10)))


def test_no_rows_and_no_other_label(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).collect() == []
    one = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [1.0], "")], SCHEMA)
    assert hard_negatives(one, one).collect() == []
