import random

import numpy as np
import pytest

from orderlake.llm import decontamination
from orderlake.llm.decontamination import find_leaks, tiled


def plain_tiling(item, text, shortest):
    """Greedy string tiling by comparing every pair of places."""
    item, text, marked = list(item), list(text), [False] * len(item)
    while True:
        best = (shortest - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and item[i + n] > 0:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < shortest:
            return marked
        marked[i:i + n] = [True] * n
        item[i:i + n], text[j:j + n] = [-1] * n, [-2] * n


@pytest.mark.parametrize("seed", range(30))
def test_tiles_equal_plain_search(seed):
    rng = np.random.default_rng(seed)
    item, text = rng.integers(1, 30, 40), rng.integers(0, 30, 60)
    for _ in range(4):
        n, i, j = rng.integers(3, 12), rng.integers(0, 28), rng.integers(0, 48)
        text[j:j + n] = item[i:i + n]
    got = tiled(item, text, 3)
    assert got.sum() == sum(plain_tiling(item, text, 3))


def test_leaks_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK", 400)
    rng = random.Random(4)
    make = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [make(40) for _ in range(6)]
    join = " ".join
    docs = [
        (0, join(make(300))), (1, None), (2, ""), (3, join(make(50) + items[0] + make(50))),
        (4, join(make(9) + items[1][20:] + make(30) + items[1][:20])), (5, join(items[2][:12] + make(100))),
        (6, "; ".join(items[3]).upper() + " " + join(items[4])), (7, join(items[5]) + join(make(200_000))), (7, join(items[5]))]
    benchmark = [(i, join(words)) for i, words in enumerate(items)] + [(90, None), (91, "w1 w2"), (92, "")]
    found = find_leaks(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, leaks int"),
                       spark.createDataFrame(benchmark, "item_id int, text string"))
    got = [(r.doc_id, sorted(x.item_id for x in r.leaks)) for r in found.collect()]
    assert got == [(0, []), (1, []), (2, []), (3, [0]), (4, [1]), (5, []), (6, [3, 4]), (7, [5]), (7, [5])]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text of several words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.leaks for r in find_leaks(docs, none).collect()] == [[]]
    assert find_leaks(docs.limit(0), none).count() == 0
