"""Packing documents into training sequences in the order of a space-filling curve.

Documents that share a sequence should be alike, or the model learns that context is noise.
Each text is hashed to a vector and projected to a few dimensions; its place along a Hilbert
curve through that space is one number, and texts with near numbers are alike. Sorting a table by
range of one number is what Spark does well. Each range is then cut into full sequences, so
padding is only possible at its end, and there the rest is cut at powers of two.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casascope.llm.language_id import BUCKET_BITS, trigram_profile

DIMENSIONS = 3
BITS = 20

#: How the byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Texts that spell out a special token get its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``points`` (integers below ``2**bits``) along the Hilbert curve.

    Goes down the bits from the highest: each step reflects or swaps axes so that the sub-cube
    is entered where the one before was left, then the Gray code of the bits gives the place.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            inside = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(inside, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swapped)
            x[axis] = x[axis] if axis == 0 else x[axis] ^ swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips = np.where(x[-1] >> bit & 1, flips ^ ((1 << bit) - 1), flips)
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def curve_key(text: Column, seed: int = 11) -> Column:
    """Column of each whole text's place on the curve; a null text counts as empty."""
    planes = np.random.default_rng(seed).standard_normal((1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)

    @F.arrow_udf("long")
    def key(texts: pa.Array) -> pa.Array:
        spots = np.array([trigram_profile(t.as_py() or "") @ planes for t in texts]).reshape(-1, DIMENSIONS)
        # Projections of unit vectors seldom exceed 4; beyond that they share the border.
        cells = np.clip((spots + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1)
        return pa.array(hilbert_index(cells, BITS))

    return key(text)


def load_tokenizer(folder: str) -> Callable[[str], np.ndarray]:
    """Function from a whole text to its ids in the byte-level BPE vocabulary below ``folder``.

    tiktoken gives the same ids as the vocabulary's ``tokenizers`` file, and faster, but can't split
    runs of about a million white-space characters. Texts with such runs are left to ``tokenizers``.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )

    @cache
    def thorough() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(thorough().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class Packer:
    """Cuts a stream of documents into full sequences; holds less than one sequence."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.open: deque[tuple] = deque()
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """Take in a document; give the pieces of every sequence that it fills."""
        self.open.append((doc_id, ids, 0))
        self.held += len(ids)
        while self.held >= self.length:
            yield from self._cut(self.length)

    def close(self) -> Iterator[tuple]:
        """Cut what is left at powers of two, which need no padding."""
        while self.held:
            yield from self._cut(1 << self.held.bit_length() - 1)

    def _cut(self, length: int) -> Iterator[tuple]:
        offset = 0
        while offset < length:
            doc_id, ids, start = self.open.popleft()
            end = min(len(ids), start + length - offset)
            if end < len(ids):
                self.open.appendleft((doc_id, ids, end))
            piece = np.ascontiguousarray(ids[start:end], "<u4")
            yield doc_id, start, end - start, zlib.crc32(piece), len(ids), self.sequence, offset, piece
            offset += end - start
        self.held -= length
        self.sequence += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2048,
    end_id: int = 1,
    with_tokens: bool = False,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document is its text's tokens and ``end_id``. A piece is ``length`` of these from ``start``,
    and lies in sequence ``sequence_id`` at ``offset``; ``doc_tokens`` is the whole document's
    number and ``ids_crc32`` the checksum of the piece as little-endian 32-bit numbers. ``ids`` has
    the tokens themselves on request. Sequences are full, but for the last few of each range of
    the curve, whose lengths are powers of two.

    ``tokenizer_dir`` must exist on the executors. A null text counts as empty: its document is
    ``end_id`` alone. Repeated rows and null ids are packed like any other row, and equal texts are
    spread over ranges by id. An empty table gives an empty result.
    """
    schema = (
        f"{id_column} long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_dir)
        packer = Packer(sequence_length, TaskContext.get().partitionId() << 33)

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            arrays = [pa.array(c, pa.int64()) for c in columns[:-1]]
            if with_tokens:
                arrays.append(pa.array(columns[-1], pa.list_(pa.int32())))
            return pa.record_batch(arrays, names=[*names, "ids"][:len(arrays)])

        pieces: list[tuple] = []
        for rows in batches:
            for doc_id, text in zip(rows[0], rows[1]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                for piece in packer.add(doc_id.as_py(), ids):
                    pieces.append(piece if with_tokens else (*piece[:-1], None))
                    if len(pieces) >= 4096:
                        yield batch(pieces)
                        pieces = []
        pieces += packer.close()
        if pieces:
            yield batch(pieces)

    return (
        docs.select(F.col(id_column).cast("long").alias(id_column), F.col(text_column).alias("text"))
        .withColumn("key", curve_key(F.col("text")))
        .repartitionByRange("key", id_column).sortWithinPartitions("key", id_column)
        .select(id_column, "text")
        .mapInArrow(pack, schema + (", ids array<int>" if with_tokens else ""))
    )
