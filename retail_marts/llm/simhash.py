"""SimHash fingerprints of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

SEED = 42
# Each value of a byte as eight counters of one byte, for adding bits in bulk.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255):  # as many as a one-byte counter holds
        lanes = SPREAD[hashes[i:i + 255].view(np.uint8).reshape(-1, 8)]
        counts += lanes.sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's shingles of lower-cased words; 0 without words."""
    words = (text or "").encode().lower().split()  # A-Z only; words end at ASCII white space
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    return majority(np.array([xxh64_intdigest(b" ".join(x), SEED) for x in runs], np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long with the same 64 bits."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {ids}, fingerprint long")
