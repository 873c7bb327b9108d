"""Archives of token ids, entropy-coded with range asymmetric numeral systems (rANS).

An archive is a folder of Parquet tables that Spark writes and commits, in any store that it can
write to:

- `table`: the static frequency table that all blocks share, as (id, share); the shares of all ids
  that occur add up to a power of two.
- `blocks`: whole documents in ascending order of doc_id. A block has its place (part, block), the
  number of tokens before it in its part, its documents' ids and token counts, a checksum, and its
  code: `words`, a stream of little-endian unsigned 32-bit values.
- `parts`: the number of tokens before each part.

A block is coded by itself. Its tokens are dealt to interleaved coders, token i to coder i modulo
their number, so that each step handles one token of every coder at once. `states` and `places` hold
checkpoints: the coders' states and the place in `words`, for the start and every CHECKPOINT_STEPS
steps. Any task can decode any block, and start at any checkpoint.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.llm.shingles import sliced
from dailygrid.llm.tables import saved
from dailygrid.llm.tokens import text_tokenizer

END_ID, CODERS, BLOCK_TOKENS, CHECKPOINT_STEPS = 2, 1024, 1 << 19, 256
FILE_PART_BYTES = 1 << 24
_LEAST, _WORD = np.uint64(1 << 31), np.uint64(32)
BLOCKS = """part int, block int, before long, doc_ids array<long>, sizes array<long>, checksum long,
    words binary, states binary, places array<long>"""


class FrequencyTable:
    """Ids that occur, rising, with their shares of 2 ** bits."""

    def __init__(self, ids: np.ndarray, share: np.ndarray):
        self.ids, self.share = ids.astype(np.uint32), share.astype(np.uint64)
        self.begin = np.cumsum(self.share) - self.share
        self.bits = np.uint64(int(self.share.sum()).bit_length() - 1)

    @cached_property
    def number(self) -> np.ndarray:
        """The place of each id in the table."""
        number = np.zeros(int(self.ids[-1]) + 1, np.int32)
        number[self.ids] = np.arange(len(self.ids))
        return number

    @cached_property
    def slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each of the 2 ** bits slots its id, that id's share and the slot's place in it."""
        symbol = np.repeat(np.arange(len(self.ids)), self.share.astype(np.int64))
        return self.ids[symbol], self.share[symbol], np.arange(len(symbol), dtype=np.uint64) - self.begin[symbol]

    @staticmethod
    def fitted(ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Shares in proportion to counts, at least 1 each; what rounding leaves goes to the most frequent id."""
        order = np.argsort(ids)
        ids, counts = ids[order], counts[order].astype(float)
        total = 1 << max(12, int(len(ids)).bit_length() + 4)
        share = 1 + np.floor(counts / counts.sum() * (total - len(ids))).astype(np.int64)
        share[counts.argmax()] += total - share.sum()
        return FrequencyTable(ids, share)

    def encoded(self, tokens: np.ndarray, coders: int = CODERS, checkpoint_steps: int = CHECKPOINT_STEPS) -> tuple[bytes, bytes, list[int]]:
        """words, states and places of a block. Steps are coded from last to first, so that they decode in order."""
        symbols = self.number[tokens]
        share, begin, room = self.share[symbols], self.begin[symbols], np.uint64(63) - self.bits
        state, words, written, states, places = np.full(coders, _LEAST), [], 0, [], []
        for step in range((len(tokens) - 1) // coders, -1, -1):
            own = slice(step * coders, (step + 1) * coders)
            size, first = share[own], begin[own]
            now = state[: len(size)]
            full = now >= size << room
            words.append(now[full].astype("<u4"))
            written += len(words[-1])
            now = np.where(full, now >> _WORD, now)
            times = now // size
            state[: len(size)] = (times << self.bits) + (now - times * size) + first
            if step % checkpoint_steps == 0:
                states.append(state.astype("<u8").tobytes())
                places.append(written)
        return b"".join(w.tobytes() for w in reversed(words)), b"".join(reversed(states)), [written - place for place in reversed(places)]

    def decoded(self, words: bytes, states: bytes, places: list[int], tokens: int, checkpoint: int = 0, coders: int = CODERS, checkpoint_steps: int = CHECKPOINT_STEPS) -> np.ndarray:
        """The tokens of a block of `tokens`, from a checkpoint to the end."""
        ids, size, inside = self.slots
        stream, at, mask = np.frombuffer(words, "<u4").astype(np.uint64), places[checkpoint], np.uint64(len(ids) - 1)
        state = np.frombuffer(states, "<u8", coders, checkpoint * coders * 8).astype(np.uint64)
        first = checkpoint * checkpoint_steps * coders
        result = np.empty(tokens - first, np.uint32)
        for start in range(0, len(result), coders):
            now = state[: len(result) - start]
            slot = (now & mask).astype(np.int64)
            result[start : start + coders] = ids[slot]
            now[:] = size[slot] * (now >> self.bits) + inside[slot]
            low = np.flatnonzero(now < _LEAST)
            now[low] = now[low] << _WORD | stream[at : at + len(low)]
            at += len(low)
        return result


def write(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the token ids of all texts to a new archive, each text followed by `end_id`.

    `docs` has doc_id and text; a null text is empty. Rows with equal doc_id stay next to each other,
    in the order of their ids' checksums, and rows without doc_id come first.
    """
    spark = docs.sparkSession

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = text_tokenizer(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in sliced(batches, "text"):
            ids = [(tokenizer.ids(text) if text else b"") + end for text in batch["text"].to_pylist()]
            # Ids that fit into 16 bits are stored so; a leading byte tells.
            ids = [b"\2" + v.astype("<u2").tobytes() if v.max() < 1 << 16 else b"\4" + v.tobytes() for v in (np.frombuffer(i, "<u4") for i in ids)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "print", "ids"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = saved(plain.mapInArrow(tokenised, "doc_id long, print long, ids binary"), "token-ids", compression="zstd")
    counts = rows.select("ids").mapInArrow(_counted, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).toPandas()
    table = FrequencyTable.fitted(counts["id"].to_numpy(), counts["uses"].to_numpy()) if len(counts) else FrequencyTable(np.zeros(1), np.ones(1))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before, size, doc_ids, held = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def one() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            values = [part, block, before, doc_ids, [len(h) for h in held], zlib.crc32(tokens), *table.encoded(tokens)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values, strict=True))], schema)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                doc_ids.append(doc_id)
                held.append(_ids(ids.as_py()))
                size += len(held[-1])
                if size >= block_tokens:
                    yield one()
                    block, before, size, doc_ids, held = block + 1, before + size, 0, [], []
        if held:
            yield one()

    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    schema = pa.schema(list(zip(("part", "block", "before", "doc_ids", "sizes", "checksum", "words", "states", "places"), kinds, strict=True)))
    # The row's number lets Spark part even rows that are equal in all else.
    order = ["doc_id", "print", "row"]
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ordered.select("doc_id", "ids").mapInArrow(encoded, BLOCKS)
    blocks.write.option("compression", "none").option("parquet.block.size", FILE_PART_BYTES).parquet(f"{folder}/blocks")

    spark.createDataFrame([(int(i), int(s)) for i, s in zip(table.ids, table.share, strict=True)], "id long, share long").coalesce(1).write.parquet(f"{folder}/table")
    sizes = spark.read.parquet(f"{folder}/blocks").select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))
    parts, start = [], 0
    for row in sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect():
        parts.append((row["part"], start))
        start += row["tokens"]
    spark.createDataFrame(parts, "part int, start long").coalesce(1).write.parquet(f"{folder}/parts")


def _ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype("<u4")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = np.zeros(0, np.int64)
    for batch in sliced(batches, "ids"):
        own = np.bincount(np.concatenate([_ids(ids.as_py()) for ids in batch["ids"]]))
        uses = np.pad(uses, (0, max(0, len(own) - len(uses))))
        uses[: len(own)] += own
    ids = np.flatnonzero(uses)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(uses[ids])], ["id", "uses"])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids (binary, unsigned little-endian 32-bit).

    A block whose checksum doesn't fit raises an error.
    """
    stored = spark.read.parquet(f"{folder}/table").orderBy("id").toPandas()
    table = FrequencyTable(stored["id"].to_numpy(), stored["share"].to_numpy())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, before, doc_ids, sizes, checksum, words, states, places = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(sizes)
                tokens = table.decoded(words, states, places, int(ends[-1]))
                if zlib.crc32(tokens) != checksum:
                    raise ValueError(f"the block that starts with document {doc_ids[0]} is damaged")
                begins = ends - sizes
                ids = [tokens[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(start + before + begins), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks").join(spark.read.parquet(f"{folder}/parts"), "part")
    return blocks.select("start", "before", "doc_ids", "sizes", "checksum", "words", "states", "places").mapInArrow(decoded, "doc_id long, start long, ids binary")
