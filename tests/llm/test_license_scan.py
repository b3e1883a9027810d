import random
import re

import pytest

from orderlake.llm import license_scan, queries
from orderlake.llm.license_scan import PHRASES, TEMPLATES, Automaton, words_of

BSD_3 = """Copyright (c) 2020, A Name
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
3. Neither the name of the Example Society nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE EXAMPLE SOCIETY "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE EXAMPLE SOCIETY BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""


def spans(templates, text):
    return [m[2:] for m in Automaton({"x": templates}).matches(words_of(text.encode()))]


def test_whole_texts_need_their_exact_mandatory_wording():
    automaton = Automaton(TEMPLATES)

    def labels(text):
        return {m[1] for m in automaton.matches(words_of(text.encode()))}

    assert labels(BSD_3) == {"bsd-3-clause"}
    assert labels(BSD_3.replace("1. ", "* ")) == {"bsd-3-clause"}
    assert labels(BSD_3.replace("must retain", "should retain")) == set()
    assert labels("x " + BSD_3[:900]) == set()


def test_optional_and_replaceable_wording():
    texts = ['a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> d <<var;name="n";original="o";match=".+">> e']
    assert spans(texts, "a d x e") == [(0, 4)]
    assert spans(texts, "a B-c d x y z e") == [(0, 8)]
    assert spans(texts, "a c d x e") == spans(texts, "a d e") == []
    assert spans(texts, "a d x e e") == [(0, 5)]
    assert spans(texts, "a d " + "x " * 40 + "e") == [(0, 43)] and spans(texts, "a d " + "x " * 41 + "e") == []
    assert spans(['a <<var;name="n";original="o";match=".*">> e'], "a e") == [(0, 2)]
    assert spans(['a <<var;name="n";original="o";match="two words|one">> e'], "a one e a two words e a two e") == [(0, 3), (3, 4)]


@pytest.mark.parametrize("text", ["<<beginOptional>>a", "a <<endOptional>>", "a <<var;match=\"[a-z]+\">> b", "a <<what>> b", "<<beginOptional>>a<<endOptional>>"])
def test_broken_templates(text):
    with pytest.raises(ValueError):
        Automaton({"x": [text]})


def test_phrases_equal_brute_force(spark, tmp_path):
    rng = random.Random(4)
    terms = "gnu general public license apache cc by mit the nc 4 0 é under licensed version 2".split()
    texts = [" ".join(rng.choice(terms) for _ in range(rng.randrange(80))) for _ in range(800)]
    texts += [f"{p} " * k for ps in PHRASES.values() for p in ps for k in (1, 3)]
    texts += [None, "", "...", "The MIT\n\nLicense", "MIT-license;Apache__LICENSE", "mit licensee", "émit license", "CC BY-NC 4.0", "x " * 50_000 + "mit license", BSD_3]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.licensed_documents(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((k, label) for label, phrases in PHRASES.items() for phrase in phrases for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[len(texts) - 1].labels == "bsd-3-clause" and rows[len(texts) - 1].score > 0.9
    assert rows[len(texts) - 3].labels == "cc-by,cc-by-nc-4.0"


def test_empty_table_and_clashing_columns(spark):
    assert license_scan.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row = license_scan.scan(spark.createDataFrame([("mit license", 1, 2)], "text string, matches int, n_words int")).first()
    assert row.n_words == 2 and row.licensed_words == 2 and len(row.matches) == 1
