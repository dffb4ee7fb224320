"""Packing documents into token sequences along a space-filling curve."""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from catalog_search.llm.words import slices, texts_of
from catalog_search.workers import ensure_importable

END_ID = 0
DIMS, BITS = 3, 10
BATCH_BYTES = 4_000_000
MEMO_CHUNKS = 600_000
#: How byte-level BPE splits text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_UNSAFE = re.compile(r" (?=\s|$)")
_BOUNDARY = re.compile(r"(?= \S)")

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of ``cells`` (unsigned grid coordinates) on a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def curve_keys(texts: list[bytes]) -> np.ndarray:
    """Hilbert position of each text's hashed counts of four-byte runs, projected to ``DIMS`` dimensions."""
    points = np.zeros((len(texts), DIMS))
    for k, text in enumerate(texts):
        if len(text) > 3:
            b = np.frombuffer(text, np.uint8).astype(np.uint32)
            runs = (b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24) * np.uint32(0x9E3779B1)
            ones = [np.count_nonzero(runs & np.uint32(1 << (31 - d))) for d in range(DIMS)]
            points[k] = (2 * np.array(ones) - len(runs)) / np.sqrt(len(runs))
    cells = (1 / (1 + np.exp(-np.clip(points, -30, 30))) * (1 << BITS)).astype(np.int64)
    return hilbert_index(np.minimum(cells, (1 << BITS) - 1))


def _with_curve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, BATCH_BYTES):
        keys = pa.array(curve_keys(texts_of(batch.column("text"))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), keys],
                                         ["doc_id", "text", "curve"])


def encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers file, whose ids follow the order of its merges.

    Such files write each byte as one visible character: itself if it is
    visible in Latin-1, else the next free one from code point 256.
    """
    model = json.loads(tokenizer_json)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """Token ids of whole texts, as bytes, with the ids of common chunks remembered.

    Byte-level BPE never joins characters across a space that a visible
    character follows, so texts are cut there and each distinct chunk is
    encoded once.
    """

    def __init__(self, tokenizer_json: str):
        self.encoding = encoding(tokenizer_json)
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = []
        for text in texts:
            if _UNSAFE.search(text):
                chunks.append(_BOUNDARY.split(text))
            else:
                first, *rest = text.split(" ")
                chunks.append([first, *[" " + x for x in rest]])
        if len(self.memo) > MEMO_CHUNKS:
            self.memo.clear()
        for chunk in {c for each in chunks for c in each}:
            if chunk not in self.memo:
                self.memo[chunk] = np.array(self.encoding.encode(chunk, allowed_special="all"), "<u4").tobytes()
        return [b"".join(map(self.memo.__getitem__, each)) for each in chunks]


@functools.cache
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per Python worker, kept for its later tasks."""
    return ChunkEncoder(tokenizer_json)


def _packer(tokenizer_json: str, length: int) -> Callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 33
        filled, waiting, out = 0, [], []

        def place(pieces, sequence):
            offset = 0
            for doc_id, start, ids, total in pieces:
                out.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset))
                offset += len(ids) // 4

        for batch in slices(batches, BATCH_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += np.array([END_ID], "<u4").tobytes()
                total, start = len(ids) // 4, 0
                while start < total:
                    end = min(total, start + length - filled)
                    waiting.append((doc_id, start, ids[4 * start:4 * end], total))
                    filled += end - start
                    start = end
                    if filled == length:
                        place(waiting, sequence)
                        sequence, filled, waiting = sequence + 1, 0, []
            if out:
                yield _rows(out)
                out.clear()
        for size in (1 << b for b in range(filled.bit_length() - 1, -1, -1)):
            if filled & size:
                taken, room = [], size
                while room:
                    doc_id, start, ids, total = waiting.pop(0)
                    n = min(room, len(ids) // 4)
                    taken.append((doc_id, start, ids[:4 * n], total))
                    if 4 * n < len(ids):
                        waiting.insert(0, (doc_id, start + n, ids[4 * n:], total))
                    room -= n
                place(taken, sequence)
                sequence += 1
        if out:
            yield _rows(out)

    return pack


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def pack(docs: DataFrame, tokenizer_json: str, length: int = 1024) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens, without padding.

    Documents are ordered by the position of their hashed count vector on a
    Hilbert curve, so that neighbours in a sequence resemble each other, and
    range-partitioned by it; equal positions are spread by ``doc_id``.  Each
    task fills sequences in that order, cutting documents where a sequence is
    full.  What is left at the end of a task is cut into sequences whose
    lengths are powers of two.

    ``tokenizer_json`` is the content of a byte-level BPE file of the
    tokenizers library.  Each document's ids are followed by ``END_ID``; a null
    or empty text has only that.  Returns one row per piece: doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    ensure_importable(docs.sparkSession)
    placed = docs.select("doc_id", "text").mapInArrow(_with_curve, "doc_id bigint, text string, curve bigint")
    ordered = placed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "text")
    return ordered.select("doc_id", "text").mapInArrow(_packer(tokenizer_json, length), PIECES)
