"""Pack documents into training windows by the sum-of-squares rule.

Whole windows are cut off long documents. What is left of each document is
placed as it comes: into a partly filled window, or a new one, at the fill
level that leaves the smallest sum of squared counts of partly filled windows
per level. Keeping these counts small keeps windows of every level at hand, so
later remainders fit exactly. One array holds the counts; windows themselves
are only looked up by level.

Every task packs the documents of its partition, so nothing is shuffled and
memory holds only open windows. Windows still open at the end of a task are
filled up from each other by cutting pieces once more.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

END_ID = 0
END_BYTES = np.array([END_ID], "<u4").tobytes()
# How this kind of BPE cuts texts before it merges bytes, and its one special
# token, whose id follows the ranks.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
# A run of white space with all but its last character, or all at a text's end,
# is merged as one piece. Finding very long ones by pattern takes too deep a search.
LONG_GAP = 100_000
GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def load_tokenizer(path: str):
    """A byte-level BPE from its ranks: lines of a base64 token and its id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding, text: str | None) -> np.ndarray:
    """The ids of a whole text, however long its words or runs of white space are."""
    text, start, parts = text or "", 0, []
    for gap in GAP.finditer(text) if len(text) >= LONG_GAP else ():
        end = gap.end() - (gap.end() < len(text))
        parts += [encoding.encode_to_numpy(text[start:gap.start()], allowed_special="all"),
                  encoding._encode_single_piece(text[gap.start():end])]
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], allowed_special="all")]).astype("<u4")


class Packer:
    """Windows of ``size`` tokens, numbered from ``first_id``, filled online."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.counts = np.zeros(size + 1, np.int64)  # partly filled windows per level
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) for a piece shorter than a window."""
        # Moving a window from level h to h + length changes the sum of squares
        # by 2 * (counts[h + length] - counts[h]) + 2, or by less at the ends.
        before, after = self.counts[:self.size - length + 1], self.counts[length:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1] if length < self.size else 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.open[level].pop() if level else self.new()
        self.counts[level] -= level > 0
        if level + length < self.size:
            self.open[level + length].append(window)
            self.counts[level + length] += 1
        return window, level


def pack_stream(docs: Iterator[tuple[int, bytes]], size: int, first_id: int) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    The pieces of windows that are still open wait until the end. Then the
    fullest windows take pieces, or parts of them, from the emptiest.
    """
    packer = Packer(size, first_id)
    waiting: dict[int, list[tuple]] = {}  # of open windows, with their ids

    def row(piece: tuple, window: int, offset: int) -> tuple:
        doc, start, ids, total = piece
        return doc, start, len(ids) // 4, zlib.crc32(ids), total, window, offset

    for doc, ids in docs:
        total = len(ids) // 4
        whole = total - total % size
        for start in range(0, whole, size):
            yield row((doc, start, ids[4 * start:4 * (start + size)], total), packer.new(), 0)
        if total > whole:
            window, offset = packer.place(total - whole)
            pieces = waiting.setdefault(window, [])
            pieces.append((doc, whole, ids[4 * whole:], total))
            if offset + total - whole == size:
                yield from laid_out(waiting.pop(window), window, row)
    left = sorted(waiting.items(), key=lambda x: -sum(len(p[2]) for p in x[1]))
    while left:
        window, pieces = left.pop(0)
        room = size - sum(len(p[2]) for p in pieces) // 4
        while room and left:
            doc, start, ids, total = left[-1][1].pop()
            if len(ids) > 4 * room:  # its end fills the window, its beginning stays
                cut = len(ids) - 4 * room
                left[-1][1].append((doc, start, ids[:cut], total))
                start, ids = start + cut // 4, ids[cut:]
            pieces.append((doc, start, ids, total))
            room -= len(ids) // 4
            if not left[-1][1]:
                left.pop()
        yield from laid_out(pieces, window, row)


def laid_out(pieces: list[tuple], window: int, row) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield row(piece, window, offset)
        offset += len(piece[2]) // 4


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Pack all documents into windows of ``size`` tokens.

    Reads ``doc_id`` and ``text``; a null text is empty. ``tokenizer`` is the
    path of a byte-level BPE's ranks, readable on every executor. Each document is
    its ids and one end id (0). Returns one row per piece: where it lies in its document and window, and a CRC of its ids.
    Repeated ids or texts are packed like any others; an empty table gives an
    empty result. Window ids are unique, not dense: each task counts from its
    partition number times 2**40, so a task that runs again gives the same.
    """
    names = [x.split()[0] for x in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer)

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                    yield doc, token_ids(encoding, text).tobytes() + END_BYTES

        rows: list[tuple] = []
        for piece in pack_stream(encoded(), size, TaskContext.get().partitionId() << 40):
            rows.append(piece)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
