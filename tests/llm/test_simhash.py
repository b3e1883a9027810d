import random

import numpy as np
import pytest
import xxhash

from orderlake.llm import simhash
from orderlake.llm.components import connected_components
from orderlake.session import materialize


def brute_components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    values = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(v >> b & 1 for v in values) * 2 > len(values))


def test_components_of_chain_star_and_loops(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = brute_components({v for e in edges for v in e if e[0] != e[1]}, edges[:-3] + [(300, 301)])
    assert got == want


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "Two Words", "ÄB c D e", "a b c " * 200_000])
def test_fingerprint_matches_definition(text):
    assert simhash.simhash((text or "").encode(), 3) == plain_fingerprint(text)


def test_links_equal_all_pairs_within_two_bits(spark):
    rng = np.random.default_rng(5)
    values = {0, (1 << 64) - 1, 1 << 63}
    for centre in rng.integers(0, 1 << 63, 12):
        values.add(int(centre))
        for _ in range(12):
            value = int(centre)
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                value ^= 1 << int(bit)
            values.add(value)
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = brute_components(signed, [tuple(r) for r in links.collect()])
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert got == brute_components(signed, close)


def test_groups_of_odd_rows(spark):
    rows = [(5, "a b c d", 1), (3, "A b  c d", 1), (9, None, 1), (7, "", 1), (8, "quite another text here", 1), (8, "quite another text here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_never_pass_through_the_driver(spark, broadcast_sources):
    stored = materialize(spark.range(500).selectExpr("id * 7919 AS fingerprint"))
    assert broadcast_sources(simhash.close_fingerprints(stored)) == []
