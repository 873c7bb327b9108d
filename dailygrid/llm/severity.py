"""Toxicity as a severity grade, by ordinal regression with cumulative links.

Grades run from 0 (clean) upward. With one weight for each hashed word, shared by all grades, and
rising thresholds t_1 < t_2 < ..., the chance of a grade of at least k is the logistic function of
(sum of the weights of a text's distinct words) - t_k. The expected severity is the sum of these
chances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dailygrid.llm.letters import LETTERS
from dailygrid.llm.shingles import sliced
from dailygrid.llm.worker_memory import forget

SAMPLE_DOCUMENTS, FEATURES, LEAST_DOCUMENTS, TURNS, SPARSITY = 10_000, 1 << 20, 5, 400, 2e-4


@dataclass
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, totals: np.ndarray) -> np.ndarray:
        """The chance that a text with this sum of weights has grade 1, 2, ... or more."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - totals[:, None], -500, 500)))


def feature(word: str) -> int:
    return xxh3_64_intdigest(word) % FEATURES


def sample(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """text and grade of `documents` labelled documents at most, picked by the hash of doc_id.

    `docs` has doc_id and text, `labels` doc_id and grade. Ids are picked before any text is looked at,
    and only they are sent to the documents, so other texts are read once and never sent.
    """
    known = labels.where("doc_id is not null and grade is not null").select("doc_id", "grade")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(documents)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "grade")


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each distinct text, with a fingerprint that tells copies in other tasks."""
    seen: set[tuple[int, int]] = set()
    for batch in sliced(batches, "text"):
        rows = []
        for text, grade in zip(batch["text"].to_pylist(), batch["grade"].to_pylist(), strict=True):
            own = xxh3_64_intdigest(text) >> 1, grade
            if own not in seen:
                seen.add(own)
                rows.append((*own, sorted({feature(w) for w in LETTERS.findall(text.lower())})))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["print", "grade", "words"])


def _learned(grades: np.ndarray, row: np.ndarray, column: np.ndarray, columns: int, turns: int, sparsity: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by proximal gradient steps, each weight with a rate of its own (Adagrad)."""
    steps, at = np.arange(1, grades.max() + 1), np.arange(len(grades))
    share = np.clip((grades[:, None] >= steps).mean(0), 1e-4, 1 - 1e-4)
    model = SeverityModel(np.zeros(columns), np.maximum.accumulate(np.log(1 / share - 1)) + 1e-3 * steps)
    seen, seen_steps = np.full(columns, 1e-8), np.full(len(steps), 1e-8)
    for _ in range(turns):
        above = model.at_least(np.bincount(row, model.weights[column], len(grades)))
        above = np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        spread = above * (1 - above)
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        low, high = spread[at, grades] / chance, spread[at, grades + 1] / chance
        slope = np.bincount(column, (high - low)[row], columns) / len(grades)
        seen += slope**2
        rate = 0.3 / np.sqrt(seen)
        moved = model.weights - rate * slope
        slope_steps = np.array([(low * (grades == k) - high * (grades == k - 1)).sum() for k in steps]) / len(grades)
        seen_steps += slope_steps**2
        thresholds = np.maximum.accumulate(model.thresholds - 0.3 * slope_steps / np.sqrt(seen_steps)) + 1e-6 * steps
        model = SeverityModel(np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0), thresholds)
    return model.weights, model.thresholds


def fit(labelled: DataFrame, turns: int = TURNS, sparsity: float = SPARSITY) -> SeverityModel:
    """Learn from `text` and `grade` (0, 1, ...) of a bounded table, such as `sample` gives.

    Rows without text or grade say nothing, and repeated rows count once. Words in fewer than LEAST_DOCUMENTS of them get no weight. An L1 penalty (`sparsity`) keeps the
    weights of words that say nothing about the grade at 0, so long texts don't add up to a grade.

    Where grades only tell toxic (1) from clean (0) texts, a first fit ranks the toxic ones, those
    above the median get grade 2, and a second fit learns all three grades.
    """
    picked = labelled.where("text is not null and grade is not null").select(F.col("grade").cast("int").alias("grade"), F.col("text").cast("string").alias("text"))
    found = picked.mapInArrow(_features, "print long, grade int, words array<int>").toArrow()
    order = np.lexsort([found["grade"].to_numpy(), found["print"].to_numpy()])
    prints, marks = found["print"].to_numpy()[order], found["grade"].to_numpy()[order]
    first = np.append(True, (prints[1:] != prints[:-1]) | (marks[1:] != marks[:-1]))[: len(order)]
    table = found.take(order[first]).combine_chunks()
    grades = table["grade"].to_numpy().astype(int)
    weights = np.zeros(FEATURES)
    if not len(grades) or not grades.max():
        return SeverityModel(weights, np.array([500.0]))
    words = table["words"].combine_chunks()
    names, column, uses = np.unique(words.flatten().to_numpy(), return_inverse=True, return_counts=True)
    often = uses >= LEAST_DOCUMENTS
    used = often[column]
    row, column = np.repeat(np.arange(len(grades)), np.diff(words.offsets.to_numpy()))[used], (np.cumsum(often) - 1)[column[used]]
    own, thresholds = _learned(grades, row, column, int(often.sum()), turns, sparsity)
    if grades.max() == 1:
        totals = np.bincount(row, own[column], len(grades))
        grades = grades + (grades == 1) * (totals > np.median(totals[grades == 1]))
        own, thresholds = _learned(grades, row, column, int(often.sum()), turns, sparsity)
    weights[names[often]] = own
    return SeverityModel(weights, thresholds)


def severities(docs: DataFrame, model: SeverityModel, least: float = 0.3, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `carried` columns, severity (expected grade), grade (the most likely one) and toxic for every row.

    `toxic` says that the expected grade is at least `least`. Whole texts are read. Null texts and
    texts without letters are clean by definition: severity 0.
    """
    heavy = {int(i): float(model.weights[i]) for i in np.flatnonzero(model.weights)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        known: dict[str, float] = {}
        for batch in sliced(batches, "text", 1 << 21):
            sets = [set(LETTERS.findall(t.lower())) if t else set() for t in batch["text"].to_pylist()]
            if len(known) > 500_000:
                known.clear()
            for word in set().union(*sets).difference(known):
                known[word] = heavy.get(feature(word), 0.0)
            # Words that share a feature count once, as in fitting.
            totals = np.array([sum({feature(w): known[w] for w in words if known[w]}.values()) for words in sets])
            above = model.at_least(totals)
            above[[not words for words in sets]] = 0
            exact = np.concatenate([np.ones((len(above), 1)), above], 1) - np.concatenate([above, np.zeros((len(above), 1))], 1)
            severity = above.sum(1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carried), pa.array(severity), pa.array(exact.argmax(1).astype(np.int32)), pa.array(severity >= least)], [*carried, "severity", "grade", "toxic"]
            )

    plain = docs.select(*carried, F.col("text").cast("string").alias("text")) if "text" not in carried else docs.select(*carried)
    kinds = ", ".join(f"`{c}` {plain.schema[c].dataType.simpleString()}" for c in carried)
    return plain.mapInArrow(run, f"{kinds}, severity double, grade int, toxic boolean")
