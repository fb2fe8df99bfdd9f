"""Mixing: apportionment against dealing out seat by seat, and the laws of the mix."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from shoplake.llm import source_mixing
from shoplake.llm.source_mixing import apportion, share_by_weight

SCHEMA = "doc_id long, text string, source string, size string, shard int"


def test_apportion_equals_highest_quotients():
    draw = Random(4)
    for _ in range(200):
        n = draw.randint(1, 8)
        votes = np.array([draw.choice([0, 1, 3, 10, draw.random() * 100]) for _ in range(n)], float)
        most, seats = np.array([draw.randint(0, 20) for _ in range(n)]), draw.randint(0, 40)
        want = np.zeros(n, int)
        for _ in range(min(seats, most[votes > 0].sum())):
            want[max((i for i in range(n) if votes[i] and want[i] < most[i]), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        assert apportion(votes, seats, most).tolist() == want.tolist(), (votes, most, seats)
    assert apportion(np.zeros(0), 5, np.zeros(0, int)).tolist() == []
    assert apportion(np.array([3e12, 1e12]), 4 * 10 ** 11, np.array([10 ** 12] * 2)).tolist() == [3 * 10 ** 11, 10 ** 11]


def test_excess_is_shared_by_weight():
    got = share_by_weight(np.array([100, 10, 1, 0]), np.array([5.0, 2, 1, 5]))
    assert got.tolist() == [78.0, 30.0, 3.0, 0.0]
    assert share_by_weight(np.array([10, 10]), np.array([5.0, 2])) == pytest.approx([100 / 7, 40 / 7])
    assert share_by_weight(np.array([0, 0]), np.array([5.0, 2])).tolist() == [0, 0]


def rows():
    """Made-up documents: one source with most of them, small ones, a null one, repeated rows, odd texts."""
    draw = Random(8)
    names = ["big"] * 12 + ["a", "B", "é", None]
    out = [(i, "w\t" * draw.choice([0, 1, 5, 40, 300]), draw.choice(names)) for i in range(500)]
    return out + [(1000, None, "a"), (1001, "", "only empty"), (7, "again again", "big"), (7, "again again", "big"), (None, " x ", None)]


def test_laws_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHARD_WORDS", 3000)
    docs = spark.createDataFrame([(*r, "another column", 1) for r in rows()], SCHEMA)
    mix = source_mixing.mix_sources(spark, docs).collect()
    again = source_mixing.mix_sources(spark, docs.repartition(7, "text")).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, mix), key=key) == sorted(map(tuple, again), key=key)
    assert len(mix) == len(rows())
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert 0 <= r.passes * r.size + r.first_words <= 3 * r.size and r.first_words < max(r.size, 1)
        total[r.source] += r.size
        taken[r.source] += r.passes * r.size + r.first_words
        target[r.source] = r.target
    assert all(r.source_size == total[r.source] for r in mix)
    names = sorted(n for n in total if n) + [None]
    weights = np.resize([5.0, 2, 1], len(names))
    assert [target[n] for n in names] == pytest.approx(share_by_weight(np.array([total[n] for n in names]), weights).tolist())
    for n in names:
        shards = 1 + total[n] // 3000
        assert abs(taken[n] - target[n]) <= source_mixing.BLOCK_WORDS * (1 + shards)
    assert sum(0 < r.first_words for r in mix) <= sum(1 + t // 3000 for t in total.values())


def test_empty_table(spark):
    assert source_mixing.mix_sources(spark, spark.createDataFrame([], SCHEMA)).count() == 0
