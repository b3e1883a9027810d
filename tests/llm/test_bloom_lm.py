import math
import sys
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import bloom_lm


def tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split() + [None]


def test_filter_counts_to_a_factor_of_two():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 64, 60_000, np.uint64)
    counts = rng.zipf(1.6, 50_000).clip(1, 1 << 40)
    found = bloom_lm.CountFilter(np.zeros(1 << 14, np.uint64))
    found.add(hashes[:50_000], counts)
    got = found.count(hashes)
    assert (got[:50_000] >= 2.0 ** np.floor(np.log2(counts))).all()
    assert np.mean(got[:50_000] <= counts) > 0.9
    assert np.mean(got[50_000:] == 0) > 0.9


@pytest.mark.parametrize("exact_words", [3, 1000])
def test_base_score_is_exact(spark, exact_words, monkeypatch):
    monkeypatch.setattr(bloom_lm, "TOKENS_AT_ONCE", 7)
    learned = ["A b a c", "b b\tÉ", None, "", "a long text " * 9, "b b\tÉ"]
    asked = [*learned, "a z z", "unseen"]
    frame = lambda texts: spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    counts = Counter(t for text in learned for t in tokens(text))
    n, scale = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = {r.doc_id: r for r in bloom_lm.score(frame(asked), bloom_lm.train(frame(learned), 1 << 18, exact_words)).collect()}
    for i, text in enumerate(asked):
        own = tokens(text)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / scale) for t in own))
        assert rows[i].score < 0


def scorer():
    return bloom_lm.Scorer(1e6, np.zeros(0, np.int64), np.zeros(0, np.int64), bloom_lm.SlicedFilter(1, {}))


def test_only_ascii_white_space_separates_words():
    found = scorer()([b"", b" \n", b"  a \x0b\x0c b\r\n", "a\u00a0b\u2003c".encode()])
    assert found.field("n_tokens").to_pylist() == [1, 1, 3, 2]


def test_scoring_takes_no_python_step_for_each_word():
    steps = []
    sys.setprofile(lambda frame, event, value: steps.append(event))
    try:
        scorer()([" ".join(map(str, range(50_000))).encode()])
    finally:
        sys.setprofile(None)
    assert len(steps) < 5000


def test_filter_grows_until_it_holds_every_pair(spark):
    texts = [" ".join(f"w{i * 7919 % 5003}" for i in range(at, at + 50)) for at in range(0, 5000, 50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    small, large = bloom_lm.train(docs, 1 << 14), bloom_lm.train(docs, 1 << 22)
    assert small.slices > 5 and large.slices == 1
    scores = [dict(bloom_lm.score(docs, model).select("doc_id", "score").collect()) for model in (small, large)]
    assert all(scores[0][i] == pytest.approx(scores[1][i], rel=0.02) for i in range(len(texts)))


def test_without_training_text(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = bloom_lm.score(docs, bloom_lm.train(docs.limit(0), 1 << 18)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isfinite(row.score)


def test_pairs_predict_held_out_text_better_than_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    fold = "crc32(cast(doc_id AS string)) % 5"
    model = bloom_lm.train(docs.where(f"{fold} <> 1"), 1 << 24)
    row = bloom_lm.score(docs.where(f"{fold} = 1"), model).selectExpr("sum(score) / sum(base_score) AS ratio").first()
    assert row.ratio < 0.98
