import os

import numpy as np
import pytest

from orderlake.llm import language_id

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def spellings(word, pieces):
    """Every segmentation of a word; a letter may always stand alone."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces or end == 1:
            for rest in spellings(word[end:], pieces):
                yield [word[:end]] + rest


@pytest.fixture(scope="module")
def toy():
    pieces = {p: i for i, p in enumerate(["▁a", "a", "ab", "b", "▁ab", "ba", "▁"])}
    probabilities = np.random.default_rng(3).random((2, len(pieces) + 2))
    probabilities[:, -1] = 0
    return language_id.PieceModel(["x", "y"], pieces, probabilities / probabilities.sum(1, keepdims=True))


def test_word_score_sums_over_all_segmentations(toy):
    words = ["a", "ab", "abba", "zab", "bababa"]
    for word, scores in zip(words, toy.word_scores(words)):
        for k in range(2):
            ways = [np.prod([toy.probabilities[k, toy.pieces.get(p, len(toy.pieces))] for p in way])
                    for way in spellings("▁" + word, toy.pieces)]
            assert scores[k] == pytest.approx(np.log(sum(ways)))


def test_learning_raises_the_likelihood(toy):
    words, counts = ["ab", "ba", "abab", "zz"], np.array([[9.0, 1, 3, 0], [1, 8, 0, 2]])
    model = language_id.PieceModel(toy.languages, toy.pieces, toy.probabilities.copy())
    likelihood = []
    for _ in range(4):
        likelihood.append((model.word_scores(words).T * counts).sum())
        model.learn(words, counts, rounds=1)
    assert likelihood == sorted(likelihood)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = docs.where("crc32(cast(doc_id AS string)) % 3 = 1")
    model = language_id.train(docs.where("crc32(cast(doc_id AS string)) % 3 <> 1"), VOCABULARY)
    rows = language_id.identify(held_out, model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_clashing_columns(spark):
    rows = [(1, None, "en", "k"), (2, "", None, "k"), (3, "12 ... 34", "en", "k"), (4, "x" * 100_000, "en", "k"), (5, "the word", "en", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.train(docs, VOCABULARY)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("en", 1.0), 5: ("en", 1.0)}
    untaught = language_id.train(docs.limit(0), VOCABULARY)
    assert {r.lang_pred for r in language_id.identify(docs, untaught).collect()} == {"und"}


def test_numerals_are_no_letters_and_small_languages_keep_their_words(spark):
    # Two made-up languages; the larger one has many more words, and all of them are more frequent.
    large = " ".join(f"{a}{b}o" for a in "bcdfghjklm" for b in "aeiou") + " "
    labelled = spark.createDataFrame([(large * 5, "large")] * 50 + [("xyx zyz xzx", "small")] * 2, "text string, lang string")
    model = language_id.train(labelled, VOCABULARY, words=20)
    texts = ["xyx zyz", "bao cao", "²", "½ Ⅷ 12", "x²", None]
    found = language_id.identify(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), model)
    assert [r.lang_pred for r in found.orderBy("i").collect()] == ["small", "large", "und", "und", "small", "und"]
