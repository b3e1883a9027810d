import base64
import os
import tempfile

import pytest
import tiktoken

from orderlake.llm import token_rollup
from orderlake.llm.token_rollup import TokenRollup, count_tokens, deleted, inserted, revised

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, lang string, tokens int"


@pytest.fixture(scope="module")
def encoding():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=token_rollup.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def plain_totals(rows, encoding, tokenizer):
    found = {}
    for _, text, source, lang, _ in rows:
        docs, chars, tokens = found.get((source, lang, tokenizer), (0, 0, 0))
        found[source, lang, tokenizer] = docs + 1, chars + len(text or ""), tokens + len(encoding.encode_ordinary(text or ""))
    return found


def totals(store):
    return {(r.source, r.lang, r.tokenizer): (r.docs, r.chars, r.tokens) for r in store.totals().collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, encoding):
    store = TokenRollup(spark, tempfile.mkdtemp(prefix="rollup-"))
    rows = [(1, "one two three", "a", "en", 0), (2, None, "a", None, 0), (3, "", None, "en", 0), (3, "", None, "en", 0), (4, "Élan vital's", "b", "fr", 0)]
    counts = lambda rows, version: count_tokens(spark.createDataFrame(rows, SCHEMA), RANKS, version)
    assert store.commit("first", inserted(counts(rows, "v1")))
    assert totals(store) == plain_totals(rows, encoding, "v1")
    assert not store.commit("first", inserted(counts(rows, "v1")))
    assert totals(store) == plain_totals(rows, encoding, "v1")

    changed = [(1, "one two", "a", "en", 0), *rows[1:4], (4, "Élan vital's", "c", "fr", 0)]
    assert store.commit("second", revised(store.held(), counts(changed, "v1")))
    assert totals(store) == plain_totals(changed, encoding, "v1")

    assert store.commit("third", deleted(store.held().where("source = 'c'")))
    assert totals(store) == plain_totals(changed[:4], encoding, "v1")

    assert store.commit("new tokenizer", revised(store.held(), counts(changed[:4], "v2")))
    assert totals(store) == plain_totals(changed[:4], encoding, "v2")
    assert store.held().count() == 4


def test_interrupted_attempt_does_not_count(spark):
    folder = tempfile.mkdtemp(prefix="rollup-")
    store = TokenRollup(spark, folder)
    counts = inserted(count_tokens(spark.createDataFrame([(1, "word", "a", "en", 0)], SCHEMA), RANKS, "v1"))
    counts.write.parquet(f"{folder}/counts/attempt=0-interrupted")
    assert store.commit("again", counts)
    assert [r.docs for r in store.totals().collect()] == [1]
    assert store.held().count() == 1


def test_long_texts_count_as_a_whole(encoding, monkeypatch):
    monkeypatch.setattr(token_rollup, "STRETCH", 50)
    text = "It's one  of\n those 12 texts, really; that we'd cut in parts. " * 40 + "x" * 500
    parts = list(token_rollup._stretches(text))
    assert len(parts) > 10 and "".join(parts) == text
    assert sum(len(encoding.encode_ordinary(p)) for p in parts) == len(encoding.encode_ordinary(text))
