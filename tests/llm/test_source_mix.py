"""The mix of sources against targets worked out with fractions, on small invented rows."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from cellarflow.llm.source_mix import mixed


def plain_targets(sizes: dict) -> dict:
    """Shares by weight 5, 2, 1, stopping at three times a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    out, left, total = {}, set(order), Fraction(sum(sizes.values()))
    while True:
        level = (total - sum(out.values())) / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level > 3 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in left}
        out |= {s: Fraction(3 * sizes[s]) for s in full}
        left -= full


def test_small_sources_get_their_share(spark):
    """A source of ten words, an empty one, null texts, equal ids and a null source."""
    rows = [(i, "w " * (40 + i % 7), "a") for i in range(40)] + [(i, "w " * 700, "b") for i in range(5)] + [(7, "one two three four five", "c"), (7, "six seven eight nine ten", "c")]
    rows += [(60, None, "d"), (61, " ", "d"), (None, "w " * 90, None), (None, "w " * 90, None)]
    got = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    want = plain_targets(sizes)
    assert all(abs(target[s] - want[s]) < 1e-6 for s in want)
    assert all(abs(taken[s] - want[s]) <= max(2, want[s] / 16) for s in want)
    assert taken["c"] == 30 and taken["d"] == 0
