import hashlib
import random

import pytest

from orderlake.llm import queries, repeated_text


def plain_removal(texts, length):
    """Kept bytes, removed bytes and spans by looking at every window."""
    seen = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            seen[t[p:p + length]] = seen.get(t[p:p + length], 0) + 1
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        yield kept, sum(gone), len([s for s in bytes(gone).split(b"\0") if s])


@pytest.mark.parametrize("length", [24, 60, 400])
def test_equals_removal_by_every_window(spark, length):
    rng = random.Random(length)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [make(rng.randint(length - 3, 3 * length)) for _ in range(4)]
    texts = ["", None, "x", make(length), "a" * (5 * length), "ab" * (2 * length), make(4 * length)]
    for _ in range(25):
        texts.append("".join(rng.choice([make(rng.randint(0, length)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))))
    texts += [texts[8], texts[9], texts[10][:-1], "z" + texts[11], texts[12] + texts[12]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = {r.doc_id: r for r in repeated_text.remove_repeats(docs, length).collect()}
    for i, want in enumerate(plain_removal([(t or "").encode() for t in texts], length)):
        assert (bytes(rows[i].kept), rows[i].n_removed, rows[i].n_spans) == want, i
        assert rows[i].start == i


def test_texts_longer_than_a_block(spark, monkeypatch):
    rng = random.Random(2)
    shared = "".join(rng.choice("abcdefgh") for _ in range(900))
    filler = ["".join(rng.choice("abcdefgh") for _ in range(repeated_text.BLOCK - 300)) for _ in range(2)]
    docs = spark.createDataFrame([(1, filler[0] + shared), (2, "q" + shared + filler[1])], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept).decode(), r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == {1: (filler[0], 900, 1), 2: ("q" + filler[1], 900, 1)}


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_returns_what_remains(spark, tmp_path):
    # Made-up texts; "é" and "è" share their first byte, which goes with the repeated passage before them.
    shared = "".join(random.Random(3).choices("abcdefgh", k=500))
    texts = {1: "own words " + shared, 2: shared + "é", 3: "z" + shared + "è", 4: "nothing repeats", 5: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in rows.items()} == {1: "own words ", 2: "\ufffd", 3: "z\ufffd", 4: "nothing repeats", 5: ""}
    assert rows[2].kept_sha256 == hashlib.sha256("é".encode()[1:]).hexdigest()
