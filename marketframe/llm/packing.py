"""Pack documents into training sequences along a space-filling curve.

Each document's tokens are hashed to a few random directions; the Hilbert
key of that short vector puts documents with like tokens near each other.
Documents are range-sorted by the key, laid end to end and cut every
``length`` tokens, so neighbours share sequences and nothing is padded.
What is left at the end of a partition is cut into sequences whose lengths
are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.shared import slices, staged, texts_of
from marketframe.llm.subwords import subwords, text_encoder
from marketframe.sources.tables import read_table

DIMENSIONS = 4
BITS = 8
PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of ``points`` (integers below ``2**bits``) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    # From coordinates to the curve's transposed index: undo the turns, then Gray-encode.
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(dims):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> level & 1)
    return key


def directions(n_tokens: int) -> np.ndarray:
    """A fixed random vector for every token id. Frequent tokens have low ids and
    weigh less; the last column holds the squared weight."""
    ids = np.arange(n_tokens)
    weight = ids / (ids + 2000.0)
    return np.column_stack([np.random.default_rng(7).standard_normal((n_tokens, DIMENSIONS)) * weight[:, None], weight**2]).astype(np.float32)


def curve_keys(ids: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """Hilbert key of each document from its (non-empty) token ids."""
    tokens, starts = np.concatenate(ids), np.cumsum([0] + [len(x) for x in ids[:-1]])
    sums = np.column_stack([np.add.reduceat(column[tokens], starts, dtype=np.float64) for column in np.ascontiguousarray(table.T)])
    scaled = sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1e-9))
    return hilbert_key(np.minimum((1 << BITS) / (1 + np.exp(-np.clip(scaled, -30, 30))), (1 << BITS) - 1).astype(np.int64))


def encoded(docs: DataFrame, vocabulary: str, end_id: int, length: int) -> DataFrame:
    """Every document's packed 32-bit token ids, ``end_id`` last, cut into rows of up to ``length`` tokens.

    Cutting keeps rows alike in size, so that ranges of equally many rows are equally large.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = text_encoder(vocabulary), directions(len(subwords(vocabulary).tokens))
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, 1):
            packed = [ids + end for ids in encoder.encode(batch.column(1).to_pylist())]
            keys = curve_keys([np.frombuffer(ids, "<u4") for ids in packed], table).tolist()
            rows = [(doc_id, key, at // 4, len(ids) // 4, ids[at : at + 4 * length]) for doc_id, key, ids in zip(batch.column(0).to_pylist(), keys, packed, strict=True) for at in range(0, len(ids), 4 * length)]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "curve_key", "start", "doc_tokens", "ids"])

    return docs.mapInArrow(encode, "doc_id long, curve_key long, start long, doc_tokens long, ids binary")


class _Packer:
    """Lays documents end to end; ``rows`` gathers finished pieces."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.filled, self.left = length, first_id, 0, 0
        self.open: list[tuple] = []  # pieces of the sequence that is being filled
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes, start: int, total: int, room: int) -> None:
        while ids:
            part = ids[: 4 * (room - self.filled)]
            self.open.append((self.sequence, self.filled, doc_id, start, len(part) // 4, total, part))
            ids, start, self.filled = ids[len(part) :], start + len(part) // 4, self.filled + len(part) // 4
            if self.filled == room:
                self.rows += self.open
                self.open, self.filled, self.sequence = [], 0, self.sequence + 1
                room = self._room(room)

    def _room(self, room: int) -> int:
        """Length of the next sequence; near the end the largest power of two that the tokens left can fill."""
        if not self.left:
            return self.length
        self.left -= room
        return 1 << max(0, self.left.bit_length() - 1)

    def close(self) -> None:
        """Cut the last, partly filled sequence into lengths that are powers of two."""
        rest, self.left, self.open, self.filled = self.open, self.filled, [], 0
        for _, _, doc_id, start, _, total, ids in rest:
            self.add(doc_id, ids, start, total, 1 << (self.left.bit_length() - 1))


def pack(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null and
    empty texts consist of ``end_id`` alone, repeated rows are packed as often
    as they occur, and an empty table gives no pieces. Long documents run over
    several sequences. Equal keys are spread by document id, so a large group
    of copies doesn't meet in one task.
    """

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        names = [c.split(" ")[0] for c in PIECES.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]

        def gathered() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * 7
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, start, total, ids in zip(*(batch.column(k) for k in range(4)), strict=True):
                packer.add(doc_id.as_py(), ids.as_py(), start.as_py(), total.as_py(), length)
                if len(packer.rows) >= 2000:
                    yield gathered()
        packer.close()
        yield gathered()

    ready = staged(encoded(texts_of(docs), vocabulary, end_id, length), "packing")
    order = ["curve_key", "doc_id", "start"]
    return ready.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "start", "doc_tokens", "ids").mapInArrow(lay, PIECES)


def packed_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Every document packed into sequences of 4096 tokens: each piece's place and the checksum of its ids."""
    pieces = pack(read_table(spark, tables, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
