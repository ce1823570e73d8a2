"""Packing tokenized documents into sequences of fixed length.

A document longer than the window fills whole sequences; what remains of it is
combined with other remainders. The choice is made on the histogram of their
lengths: list the combinations of two or three lengths that fill the window
exactly, solve for how often to use each so that together they match the
histogram (non-negative least squares), round, and pack what is left over
greedily. Only there may a remainder be cut once more to close a gap.

Each task packs its documents in blocks of a bounded number of tokens, so
packing needs no shuffle; a block leaves one sequence that isn't full.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.batches import bounded, limit_batches, read_table
from shopstream.llm.tokens import word_tokenizer

WINDOW = 2048
END = 1
BLOCK_TOKENS = 1_000_000


def combinations(lengths: np.ndarray, window: int, third: int = 8) -> np.ndarray:
    """Rows of three lengths that add up to ``window``; 0 stands for none.

    All pairs are listed. With each length, up to ``third`` partners spread
    over the others are tried for a combination of three.
    """
    present = np.zeros(window + 1, dtype=bool)
    present[lengths] = True
    pairs = lengths[(2 * lengths <= window) & present[window - lengths]]
    found = [np.stack([window - pairs, pairs, np.zeros_like(pairs)], axis=1)]
    for shift in range(third):
        other = np.roll(lengths, 1 + shift * max(1, len(lengths) // third))
        rest = window - lengths - other
        fits = (rest > 0) & present[np.clip(rest, 0, window)]
        found.append(np.stack([lengths[fits], other[fits], rest[fits]], axis=1))
    return np.unique(np.sort(np.concatenate(found), axis=1)[:, ::-1], axis=0)


def repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 100) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern, by multiplicative updates."""
    use = np.ones(len(patterns))
    real = patterns > 0
    goal = (histogram[patterns] * real).sum(axis=1)
    for _ in range(steps):
        made = np.bincount(patterns[real], (use[:, None] * real)[real], minlength=len(histogram))
        use *= goal / np.maximum((made[patterns] * real).sum(axis=1), 1e-9)
    return use


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(item, start, length)`` that hold every item; all but one are full.

    An item is cut only where no other one fits the gap that is left.
    """
    waiting: dict[int, list[int]] = {}
    for item, length in enumerate(lengths):
        waiting.setdefault(length, []).append(item)
    sequences: list[list[tuple[int, int, int]]] = []
    for item in waiting.pop(window, []):
        sequences.append([(item, 0, window)])
    if len(waiting) > 1:
        histogram = np.zeros(window + 1)
        histogram[list(waiting)] = [len(v) for v in waiting.values()]
        patterns = combinations(np.array(sorted(waiting)), window)
        use = repeats(patterns, histogram)
        for row in np.argsort(-use, kind="stable"):
            pattern = [int(x) for x in patterns[row] if x]
            for _ in range(int(np.rint(use[row]))):
                if any(len(waiting[x]) < pattern.count(x) for x in pattern):
                    break
                sequences.append([(waiting[x].pop(), 0, x) for x in pattern])
    left = sorted((length, item, 0) for length, items in waiting.items() for item in items)
    while left:
        length, item, start = left.pop()
        sequence, gap = [(item, start, length)], window - length
        while gap and left:
            at = bisect_right(left, gap, key=lambda x: x[0])
            if at:
                length, item, start = left.pop(at - 1)
                sequence.append((item, start, length))
                gap -= length
            else:
                length, item, start = left.pop(0)
                sequence.append((item, start, gap))
                rest = (length - gap, item, start + gap)
                left.insert(bisect_right(left, rest), rest)
                gap = 0
        sequences.append(sequence)
    return sequences


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END,
         block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of documents with their place in a sequence, and their packed token ids.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-
    endian, 32 bits each). ``tokenizer`` is a byte-level BPE file that every
    executor can open. A document is its ids and then ``end``; a null or empty
    text is ``end`` alone. Repeated rows are packed as often as they occur.
    """
    schema = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    limit_batches(docs.sparkSession)
    closing = np.array([end], dtype="<u4").tobytes()

    def place(doc_ids: list[int], data: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        items = [(d, s, min(window, len(ids) // 4 - s)) for d, ids in enumerate(data)
                 for s in range(0, len(ids) // 4, window)]
        sequences = pack_lengths([length for _, _, length in items], window)
        rows = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for item, cut, length in sequence:
                doc, start, _ = items[item]
                start += cut
                rows.append((doc_ids[doc], start, length, len(data[doc]) // 4, number, offset,
                             data[doc][4 * start:4 * (start + length)]))
                offset += length
        columns = [pa.array(c, pa.binary() if n == "ids" else pa.int64())
                   for n, c in zip(names, zip(*rows, strict=True), strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=names), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int] = []
        data: list[bytes] = []
        held = 0
        for batch in batches:
            for part in bounded(batch, 1, 1 << 22):
                doc_ids += part.column(0).to_pylist()
                data += [encode(t or "") + closing for t in part.column(1).to_pylist()]
                held += sum(map(len, data[-part.num_rows:])) // 4
                if held >= block_tokens:
                    made, number = place(doc_ids, data, number)
                    yield made
                    doc_ids, data, held = [], [], 0
        if data:
            yield place(doc_ids, data, number)[0]

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each piece with its ids' checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
