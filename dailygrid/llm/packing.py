"""Packing token streams into training sequences by order-preserving dynamic programming.

Documents stay in the order of their partition. A sequence is a window of the token stream of at
most `length` tokens. Windows are cut at document ends for free, at sentence ends for a small
penalty and inside long sentences for a larger one. With f(j) the least cost of cutting at j,

    f(j) = penalty(j) + min over i of f(i) + length - (j - i),    j - length <= i < j,

so the best i has the least f(i) + i in a sliding window, which a monotone queue keeps at hand.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.llm.shingles import sliced
from dailygrid.llm.tokens import REMEMBERED, text_tokenizer

LENGTH, END_ID = 2048, 1
SENTENCE_PENALTY, INSIDE_PENALTY, INSIDE_STEP = 1, 6, 16
CHUNK_TOKENS = 1 << 18


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts of a stream from 0 to places[-1].

    `places` rise and leave no gap of more than `length`. The result starts with 0 and ends with
    the last place.
    """
    places, penalties = [0, *places.tolist()], [0, *penalties.tolist()]
    came, ready = [0] * len(places), deque([(0, 0, 0)])  # (f(i) + i, place, number), rising
    for number in range(1, len(places)):
        place = places[number]
        while place - ready[0][1] > length:
            ready.popleft()
        value = ready[0][0] + length + penalties[number]
        came[number] = ready[0][2]
        while ready and ready[-1][0] >= value:
            ready.pop()
        ready.append((value, place, number))
    cuts, number = [], len(places) - 1
    while number:
        cuts.append(places[number])
        number = came[number]
    return [0, *reversed(cuts)]


def candidate_cuts(ids: np.ndarray, ends: np.ndarray, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut a stream at, and their penalties. `ends` are the ends of its documents."""
    penalties = np.full(len(ids) + 1, -1, np.int32)
    penalties[np.flatnonzero(np.isin(ids, sentence_ids)) + 1] = SENTENCE_PENALTY
    penalties[ends] = 0
    penalties[0] = -1
    places = np.flatnonzero(penalties >= 0)
    before = np.append(0, places[:-1])
    inner = [np.arange(a + INSIDE_STEP, b, INSIDE_STEP) for a, b in zip(before, places, strict=True) if b - a > 2 * INSIDE_STEP]
    if inner:
        penalties[np.concatenate(inner)] = INSIDE_PENALTY
        places = np.flatnonzero(penalties >= 0)
    return places, penalties[places]


def pack(
    docs: DataFrame,
    vocabulary: str,
    length: int = LENGTH,
    end_id: int = END_ID,
    chunk_tokens: int = CHUNK_TOKENS,
    remembered_parts: int = REMEMBERED,
) -> DataFrame:
    """Pieces of documents with their place in a sequence; every token lies in exactly one piece.

    `docs` has `doc_id` and `text`; a null text counts as empty, and each text is followed by
    `end_id`. The result has doc_id, start (tokens of the document before the piece), ids (binary,
    unsigned little-endian 32-bit values), doc_tokens (of the whole document), sequence_id and
    offset (of the piece in its sequence). Rows without doc_id are packed like others. A partition
    leaves at most one sequence that isn't full. Sequence ids follow from the input's partitions,
    so a task that runs again gives the same ones. Workers that remember fewer parts of texts take
    less memory and more time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(vocabulary, remembered_parts)
        stops = np.array([i for i in map(tokenizer.whole.token_to_id, (".</w>", "!</w>", "?</w>", "...</w>")) if i is not None])
        end, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, bytes, int]] = []  # doc_id, ids, how many are packed
        waiting = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal held, waiting, number
            sizes = np.array([len(ids) // 4 - done for _, ids, done in held])
            ends = np.cumsum(sizes)
            stream = np.frombuffer(b"".join([ids[4 * done :] for _, ids, done in held]), "<u4")
            cuts = best_cuts(*candidate_cuts(stream, ends, stops), length)
            if not last:
                cuts = cuts[:-1]
            borders = np.union1d(cuts, ends[ends < cuts[-1]])
            first = borders[:-1]
            doc, sequence = np.searchsorted(ends, first, "right"), np.searchsorted(cuts, first, "right") - 1
            start = first - (ends - sizes)[doc] + np.array([done for *_, done in held])[doc]
            size = np.diff(borders)
            pieces = pa.RecordBatch.from_arrays(
                [
                    pa.array([held[d][0] for d in doc], pa.int64()),
                    pa.array(start),
                    pa.array([held[d][1][4 * a : 4 * (a + n)] for d, a, n in zip(doc, start, size, strict=True)], pa.binary()),
                    pa.array([len(held[d][1]) // 4 for d in doc], pa.int64()),
                    pa.array(number + sequence),
                    pa.array(first - np.array(cuts)[sequence]),
                ],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            number += len(cuts) - 1
            rest = int(np.searchsorted(ends, cuts[-1], "right"))
            kept = held[rest:]
            if kept:
                doc_id, ids, done = kept[0]
                kept[0] = doc_id, ids, done + int(cuts[-1] - (ends - sizes)[rest])
            held, waiting = kept, int(ends[-1]) - cuts[-1]
            return pieces

        for batch in sliced(batches, "text"):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held.append((doc_id, (tokenizer.ids(text) if text else b"") + end, 0))
                waiting += len(held[-1][1]) // 4
                if waiting >= chunk_tokens:
                    yield packed(last=False)
        if held:
            yield packed(last=True)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
