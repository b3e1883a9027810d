import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_best_fit(lengths, window):
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [f for f in free if f >= length]
        if fitting:
            free.remove(min(fitting))
            free.append(min(fitting) - length)
        else:
            free.append(window - length)
    return sorted(free)


@pytest.mark.parametrize("window", [1, 7, 64, 2048])
def test_best_fit_equals_plain_search(window):
    rng = np.random.default_rng(window)
    for n in (0, 1, 5, 300):
        lengths = rng.integers(1, window + 1, n)
        number, offset = packing.best_fit_decreasing(lengths, window)
        free = {}
        for w in set(number.tolist()):
            spans = sorted((offset[i], offset[i] + lengths[i]) for i in range(n) if number[i] == w)
            assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
            free[w] = window - spans[-1][1]
        assert sorted(free.values()) == plain_best_fit(lengths.tolist(), window)


def test_ids_word_by_word_equal_whole_text():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    words, whole = packing.WordIds(definition), Tokenizer.from_str(definition)
    texts = ["", " ", "It's THE end of\tÉté été ΣΑΣ, ok?!", "a\x1cb \x85 c", "日本語 テキスト 12345 <|endoftext|> x",
             "́ lone accent", "I'll we'd 'TIS " * 9, "Straße, ÀÉÎõü÷× ÿß! naïve-ish «été» x) y| ŒUVRE þð Þ"]
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_every_document_once(spark):
    texts = {1: "some words here", 2: None, 3: "", 4: "long text " * 3000, 5: "some words here"}
    docs = spark.createDataFrame([(k, v, k) for k, v in texts.items()], "doc_id long, text string, offset int")
    rows = packing.pack_documents(docs, TOKENIZER, window=512).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in pieces)
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
