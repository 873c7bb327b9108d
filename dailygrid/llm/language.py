"""Language identification by unigram models that sum over all segmentations.

Words are lower-cased runs of letters. For each language the model has a probability for every
piece of a fixed public vocabulary of byte strings, which holds all single bytes. A word's
probability is the sum over all ways to cut it into pieces, found by the forward algorithm; the
same sums, backward as well, give the expected piece counts that expectation maximisation learns
from. A text's language is the one under which its words are most probable.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.llm.letters import LETTERS
from dailygrid.llm.shingles import sliced
from dailygrid.llm.tables import saved
from dailygrid.llm.worker_memory import remembered as kept

UNKNOWN = "und"
MOST_PIECE, MOST_WORD, AT_ONCE = 10, 32, 1 << 14
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, TURNS = 600, 20_000, 4
REMEMBERED = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(2)
def vocabulary(path: str) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Pieces of a rank file by length: sorted hashes and numbers. Pieces with white space are left out."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines]
    pieces = [p for p in pieces if len(p) == 1 or (len(p) <= MOST_PIECE and not any(c <= 32 for c in p))]
    hashes, numbers = [], []
    for size in range(1, MOST_PIECE + 1):
        own = [i for i, p in enumerate(pieces) if len(p) == size]
        value = np.zeros(len(own), np.uint64)
        for place in range(size):
            value = value * _BASE + np.array([pieces[i][place] + 1 for i in own], np.uint64)
        order = np.argsort(value)
        hashes.append(value[order])
        numbers.append(np.array(own, np.int64)[order])
    return hashes, numbers, len(pieces)


class Segmentations:
    """Which pieces start where in each of some words of at most MOST_WORD bytes."""

    def __init__(self, words: list[bytes], path: str):
        hashes, numbers, self.unused = vocabulary(path)
        self.sizes = np.array([len(w) for w in words])
        self.width = int(self.sizes.max())
        letters = np.frombuffer(b"".join(w.ljust(self.width + MOST_PIECE, b"\0") for w in words), np.uint8).reshape(len(words), -1).astype(np.uint64)
        value = np.zeros((len(words), self.width), np.uint64)
        self.pieces = np.full((min(MOST_PIECE, self.width), self.width, len(words)), self.unused, np.int64)
        for size in range(len(self.pieces)):
            value = value * _BASE + letters[:, size : size + self.width] + np.uint64(1)
            if len(hashes[size]):
                place = np.minimum(np.searchsorted(hashes[size], value), len(hashes[size]) - 1)
                fits = (hashes[size][place] == value) & (np.arange(self.width) + size < self.sizes[:, None])
                self.pieces[size] = np.where(fits, numbers[size][place], self.unused).T

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """[place, word, language]: the probability of everything before a place."""
        sums = np.zeros((self.width + 1, len(self.sizes), chances.shape[1]))
        sums[0] = 1
        for end in range(1, self.width + 1):
            for size in range(min(end, len(self.pieces))):
                sums[end] += sums[end - size - 1] * chances[self.pieces[size, end - size - 1]]
        return sums

    def whole(self, chances: np.ndarray) -> np.ndarray:
        return self.forward(chances)[self.sizes, np.arange(len(self.sizes))]

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used for words that occur `weights` times in each language."""
        before, words = self.forward(chances), np.arange(len(self.sizes))
        after = np.zeros_like(before)
        after[self.sizes, words] = weights / np.maximum(before[self.sizes, words], 1e-300)
        counts = np.zeros_like(chances)
        for start in range(self.width - 1, -1, -1):
            for size in range(min(len(self.pieces), self.width - start)):
                piece = self.pieces[size, start]
                used = chances[piece] * after[start + size + 1]
                after[start] += used
                used *= before[start]
                for language in range(chances.shape[1]):
                    counts[:, language] += np.bincount(piece, used[:, language], len(chances))
        return counts


def _cut(word: str) -> list[bytes]:
    """A word's bytes, in runs of at most MOST_WORD."""
    letters = word.encode()
    return [letters[i : i + MOST_WORD] for i in range(0, len(letters), MOST_WORD)]


class LanguageModel:
    """Piece probabilities for each language; the last row belongs to no piece and is 0."""

    def __init__(self, languages: list[str], chances: np.ndarray, path: str):
        self.languages, self.chances, self.path = languages, chances, path

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        runs = [(number, run) for number, word in enumerate(words) for run in _cut(word)]
        runs.sort(key=lambda x: len(x[1]))
        scores = np.zeros((len(words), len(self.languages)))
        for at in range(0, len(runs), AT_ONCE):
            numbers, some = zip(*runs[at : at + AT_ONCE], strict=True)
            np.add.at(scores, list(numbers), np.log(np.maximum(Segmentations(some, self.path).whole(self.chances), 1e-300)))
        return scores


def fit(docs: DataFrame, path: str, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS, turns: int = TURNS) -> LanguageModel:
    """Learn from `text` and non-null `lang`, on about `documents` distinct texts a language.

    Texts are picked by hash, whatever their length; `characters` bounds what is learned from each. Copies
    of a text count once. One scan counts the texts of each language, a second one picks them, so only
    picked texts are sent. Only their word counts reach Spark's driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("print"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("print", 0.02).alias("texts"))
    limits = saved(sizes.select("lang", (F.lit(float(documents)) / F.col("texts")).alias("share")), "language-shares")
    chosen = known.join(limits, "lang").where(F.pmod("print", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    picked = chosen.groupBy("lang", "print").agg(F.first(F.substring("text", 1, characters)).alias("text"))
    words = picked.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word"))
    table = words.groupBy("word").pivot("lang").count().fillna(0).toPandas()
    languages = sorted(c for c in table.columns if c != "word")
    runs = sorted(((run, number) for number, word in enumerate(table["word"]) for run in _cut(word)), key=lambda x: len(x[0]))
    uses = table[languages].to_numpy(float)
    pieces = vocabulary(path)[2]
    chances = np.full((pieces + 1, len(languages)), 1 / pieces)
    chances[-1] = 0
    for _ in range(turns if runs else 0):
        counts = np.zeros_like(chances)
        for at in range(0, len(runs), AT_ONCE):
            some, numbers = zip(*runs[at : at + AT_ONCE], strict=True)
            counts += Segmentations(some, path).expected(chances, uses[list(numbers)])
        # A piece unseen in one language keeps a small share of its use in all of them.
        counts = counts / np.maximum(counts.sum(0), 1)
        chances = 0.99 * counts + 0.0099 * counts.mean(1, keepdims=True) + 0.0001 / pieces
        chances[-1] = 0
    return LanguageModel(languages, chances, path)


def identify(docs: DataFrame, model: LanguageModel, remembered: int = REMEMBERED, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `carried` columns, lang_pred and score (the language's posterior probability) for every row.

    Only `text` is looked at, in whole. Null texts and texts without letters get `und` and score 0.
    With equal probabilities the first language by name wins.
    """
    name = model.chances[:: max(1, len(model.chances) // 999)].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker's known words and their scores, for later tasks, too.
        memory = kept(("language", name), lambda: [{}, np.zeros((0, len(model.languages)))])
        for batch in sliced(batches, "text", 1 << 22):
            known, scores = memory
            texts = [LETTERS.findall(t.lower()) if t else [] for t in batch["text"].to_pylist()]
            new = list(set().union(*texts).difference(known))
            if len(known) + len(new) > remembered:
                known, scores, new = {}, scores[:0], list(set().union(*texts))
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.concatenate([scores, model.word_scores(new)])
            memory[:] = known, scores
            found, sure = [], []
            for words in texts:
                if not words or not model.languages:
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(total.argmax())
                found.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), pa.array(found, pa.string()), pa.array(sure, pa.float64())], [*carried, "lang_pred", "score"])

    plain = docs.select(*carried, F.col("text").cast("string").alias("text")) if "text" not in carried else docs.select(*carried)
    kinds = ", ".join(f"`{c}` {plain.schema[c].dataType.simpleString()}" for c in carried)
    return plain.mapInArrow(run, f"{kinds}, lang_pred string, score double")
