import random

import pytest

from orderlake.llm import periodic_runs
from orderlake.llm.periodic_runs import RunFinder, SuffixTree


def brute_force(words, repeats=4, least=6):
    """Every stretch with a smallest period, long enough, that no neighbour continues."""
    n, found = len(words), []
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start:start + length]
            smallest = next(p for p in range(1, period + 1) if all(stretch[i] == stretch[i + p] for i in range(length - p)))
            if end > start and length >= max(least, repeats * period) and smallest == period:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words):
    dropped = {i for s, n, p in brute_force(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def samples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 6))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[:rng.randrange(3, 7) * len(unit) + rng.randrange(len(unit))]
        yield words


def test_runs_equal_brute_force():
    texts = list(samples(1, 1500))
    got = RunFinder(4, 6).runs([[w.encode() for w in words] for words in texts])
    assert sum(map(len, got)) > 500
    for words, runs in zip(texts, got):
        assert [tuple(r) for r in runs] == brute_force(words), words


@pytest.mark.parametrize("repeats, least", [(3, 3), (3, 10), (5, 5), (6, 20)])
def test_other_limits(repeats, least):
    texts = list(samples(repeats, 400))
    got = RunFinder(repeats, least).runs([[w.encode() for w in words] for words in texts])
    assert [[tuple(r) for r in runs] for runs in got] == [brute_force(words, repeats, least) for words in texts]


def test_suffix_tree_orders_and_compares_suffixes():
    rng = random.Random(3)
    for _ in range(200):
        text = [rng.randrange(3) for _ in range(rng.randrange(1, 40))]
        tree, n = SuffixTree(text), len(text)
        assert sorted(range(n + 1), key=lambda i: text[i:]) == sorted(range(n + 1), key=lambda i: tree.ranks[i])
        pairs = [(i, j) for i in range(n + 1) for j in range(n + 1) if i != j]
        import numpy as np

        got = tree.agreement(*np.array(pairs).T)
        for (i, j), shared in zip(pairs, got):
            assert text[i:i + shared] == text[j:j + shared] and text[i + shared:i + shared + 1] != text[j + shared:j + shared + 1]


def test_documents(spark):
    texts = [" ".join(w) for w in samples(5, 200)] + [
        None, "", " \t\n", "a", "no no no no no no", "no no no no no", "é\u00a0x é\u00a0x é\u00a0x é\u00a0x é\u00a0x é\u00a0x",
        "one two  three\r\nfour " * 5, "word " * 30_000, " ".join(map(str, range(50_000)))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7)], "doc_id long, text string, runs int")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (r.text or "").replace("\u00a0", "_").split()
        if len(words) < 1000:
            assert [tuple(x) for x in r.runs] == brute_force(words)
            assert r.collapsed.replace("\u00a0", "_") == collapsed(words)
    long = {r.doc_id: r for r in rows}
    assert [tuple(x) for x in long[len(texts) - 2].runs] == [(0, 30_000, 1)] and long[len(texts) - 2].collapsed == "word"
    assert long[len(texts) - 1].runs == []


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
