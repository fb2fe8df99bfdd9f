"""Separator scan against a plain loop, with documents that cross files and blocks."""

import random

import numpy as np
import pytest

from shoplake.llm.separator_scan import count_tokens


def plain(ids, separator):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == separator:
            out.append((len(out), start, i - start))
            start = i + 1
    return out + [(len(out), start, len(ids) - start)] * (start < len(ids))


@pytest.mark.parametrize("seed,last", [(1, 7), (2, 1)])
def test_counts_equal_a_plain_loop(spark, tmp_path, seed, last):
    draw = random.Random(seed)
    ids = [draw.choice([1, 2, 3, 500, 257, 256]) for _ in range(2000)] + [9] * 90 + [last]
    cuts = sorted(draw.sample(range(len(ids)), 5)) + [len(ids)]
    for k, (a, b) in enumerate(zip([0, *cuts], cuts)):
        (tmp_path / f"part-{k:03d}").write_bytes(np.array(ids[a:b], "<u2").tobytes())
    (tmp_path / "part-999").write_bytes(b"")
    got = count_tokens(spark, str(tmp_path), 1, block_tokens=64)
    assert sorted(map(tuple, got.collect())) == plain(ids, 1)


def test_folder_of_empty_files(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"")
    assert count_tokens(spark, str(tmp_path), 1).count() == 0
