"""Language identification by the likelihood of a text's words under each language.

A language is a probability for each piece of a fixed vocabulary. A word's
likelihood is the sum over all ways to spell it with pieces, each the product
of its pieces' probabilities, so no single segmentation has to be right. The
probabilities are learned by expectation maximisation over the same sums.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

UNDETERMINED = "und"
WORD_START = "▁"
#: Letter runs are scored in stretches of at most this many letters.
LONGEST_WORD = 32
WORDS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
CACHED_WORDS = 400_000
TEXTS_AT_ONCE = 256
#: Expected uses added to every piece of every language.
SMOOTHING = 0.05
#: Log likelihood a letter of text in no learned language, as a multiple of a language's own text.
#: Related languages that were not learned lie near 2, own texts rarely above 1.5.
BACKGROUND = 1.75


def read_pieces(vocabulary_file: str) -> dict[str, int]:
    """Number the vocabulary's pieces that can occur in lower-cased words."""
    model = SentencePieceProcessor(model_file=vocabulary_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return {p: i for i, p in enumerate(p for p in pieces if p.removeprefix(WORD_START).isalpha() and p == p.lower())}


@dataclass
class PieceModel:
    """Piece probabilities: a row per language, a column per piece, one for unknown letters and one of zeros.

    ``levels`` is the log likelihood a letter of each language's own words.
    """

    languages: list[str]
    pieces: dict[str, int]
    probabilities: np.ndarray

    def __post_init__(self):
        self.levels = np.zeros(len(self.languages))
        self._longest = max(map(len, self.pieces), default=1)
        self._begins = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}

    def _grid(self, words: list[str]) -> np.ndarray:
        """Piece that covers each stretch of equally long words: [start, length - 1, word]; the last column if none does."""
        unknown, size = len(self.pieces), len(words[0])
        longest = min(self._longest, size)
        at, piece = [], []
        for first, word in zip(range(0, len(words) * size * longest, size * longest), words):
            for start in range(size):
                for end in range(start + 1, min(size, start + longest) + 1):
                    part = word[start:end]
                    if part in self.pieces:
                        at.append(first + start * longest + end - start - 1)
                        piece.append(self.pieces[part])
                    elif part not in self._begins:
                        break
        found = np.full((len(words), size, longest), unknown + 1, np.int32)
        found[:, :, 0] = unknown
        found.reshape(-1)[at] = piece
        return found.transpose(1, 2, 0)

    def _forward(self, grid: np.ndarray) -> np.ndarray:
        """Likelihood of each word's first n letters, summed over all segmentations: [n, language, word]."""
        size, longest, count = grid.shape
        total = np.zeros((size + 1, len(self.languages), count))
        total[0] = 1
        for end in range(1, size + 1):
            for length in range(1, min(end, longest) + 1):
                total[end] += total[end - length] * self.probabilities[:, grid[end - length, length - 1]]
        return total

    def _backward(self, grid: np.ndarray) -> np.ndarray:
        size, longest, count = grid.shape
        total = np.zeros((size + 1, len(self.languages), count))
        total[size] = 1
        for start in range(size - 1, -1, -1):
            for length in range(1, min(size - start, longest) + 1):
                total[start] += total[start + length] * self.probabilities[:, grid[start, length - 1]]
        return total

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word (a row) in each language (a column)."""
        scores = np.zeros((len(words), len(self.languages)))
        for rows in _by_length(words):
            grid = self._grid([WORD_START + words[i] for i in rows])
            scores[rows] = np.log(self._forward(grid)[-1]).T
        return scores

    def learn(self, words: list[str], counts: np.ndarray, rounds: int = 4) -> None:
        """Fit the probabilities to word counts (a row per language, a column per word)."""
        groups = [(rows, self._grid([WORD_START + words[i] for i in rows])) for rows in _by_length(words)]
        columns = len(self.pieces) + 2
        for _ in range(rounds):
            uses = np.full((len(self.languages), columns), SMOOTHING)
            for rows, grid in groups:
                ahead, behind = self._forward(grid), self._backward(grid)
                weight = counts[:, rows] / ahead[-1]
                for start in range(grid.shape[0]):
                    for length in range(1, min(grid.shape[0] - start, grid.shape[1]) + 1):
                        used = grid[start, length - 1]
                        share = weight * ahead[start] * self.probabilities[:, used] * behind[start + length]
                        for k in range(len(self.languages)):
                            uses[k] += np.bincount(used, share[k], columns)
            uses[:, -1] = 0
            self.probabilities = uses / uses.sum(1, keepdims=True)
        letters = counts @ np.fromiter(map(len, words), float, len(words))
        self.levels = (counts * self.word_scores(words).T).sum(1) / np.maximum(letters, 1)


def _by_length(words: list[str], most: int = 20_000) -> Iterator[list[int]]:
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for rows in groups.values():
        yield from (rows[i:i + most] for i in range(0, len(rows), most))


def train(labelled: DataFrame, vocabulary_file: str, docs_per_language: int = 2000, words: int = 100_000) -> PieceModel:
    """Learn a model from the columns ``text`` and ``lang``.

    Rows where either is null are left out. The model is fitted on a random
    sample of about ``docs_per_language`` documents of each language, from which
    it uses the most frequent words of each, ``words`` in all, so training
    costs the same on any corpus and small languages keep their words. Without labelled rows it knows no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), read_pieces(vocabulary_file)
    start = np.full((len(languages), len(pieces) + 2), 1 / (len(pieces) + 1))
    start[:, -1] = 0
    model = PieceModel(languages, pieces, start)
    if not languages:
        return model
    sample = labelled.sampleBy("lang", {k: min(1.0, docs_per_language / n) for k, n in sizes.items()}, seed=1)
    found = sample.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(rf"(\p{{L}}{{1,{LONGEST_WORD}}})"))).alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = found.withColumn("place", place).where(F.col("place") <= max(1, words // len(languages))).orderBy("lang", "place").collect()
    column = {w: i for i, w in enumerate(sorted({r["word"] for r in rows}))}
    counts = np.zeros((len(languages), len(column)))
    for row in rows:
        counts[languages.index(row["lang"]), column[row["word"]]] = row["count"]
    model.learn(list(column), counts)
    return model


class Judge:
    """Languages of texts, remembering the scores of words met before."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._known: dict[str, int] = {}
        self._scores = np.zeros((1024, len(model.languages)))

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        if not self._model.languages:
            return [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        words = [WORDS.findall((text or "").lower()) for text in texts]
        new = list(set().union(*words).difference(self._known))
        first = len(self._known)
        if first + len(new) > len(self._scores):
            self._scores = np.vstack([self._scores, np.zeros((first + len(new), self._scores.shape[1]))])
        self._scores[first:first + len(new)] = self._model.word_scores(new)
        self._known.update(zip(new, range(first, first + len(new))))
        return [self._best(found) for found in words]

    def _best(self, words: list[str]) -> tuple[str, float, float]:
        # Numerals such as "²" and "Ⅷ" can stand in words, but are no letters.
        if not any(letter.isalpha() for word in words for letter in word):
            return UNDETERMINED, 0.0, 0.0
        total = self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))].sum(0)
        top = int(total.argmax())
        background = BACKGROUND * self._model.levels[top] * sum(map(len, words))
        return self._model.languages[top], float(1 / np.exp(total - total[top]).sum()), float(total[top] - background)


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit`` to every row, judged by its whole ``text`` alone.

    ``lang_pred`` is the language under which the text's words are most likely
    and ``score`` its probability among the model's languages, taken as equally
    frequent (ties: the first name). ``fit`` is how much likelier (as a natural
    logarithm) the text is in that language than in none of the model's; it falls
    with the length of a text in another language. A text that is null or has no
    letter gets ``und`` and zeros. All other columns stay; clashing ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, fit double")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judged = Judge(shared.value)
        for column in columns:
            found = [judged(column.slice(at, TEXTS_AT_ONCE).to_pylist()) for at in range(0, len(column), TEXTS_AT_ONCE)]
            best, sure, fit = zip(*(row for part in found for row in part)) if found else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(sure, pa.float64()), pa.array(fit, pa.float64())],
                                              ["lang_pred", "score", "fit"])

    kept = docs.drop("lang_pred", "score", "fit", "_judged")
    return kept.withColumn("_judged", judge.asNondeterministic()(F.col("text").cast("string"))).select(
        *[F.col(f"`{c}`") for c in kept.columns], "_judged.lang_pred", "_judged.score", "_judged.fit")
