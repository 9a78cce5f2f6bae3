"""Texts as byte arrays for models that look at short runs of characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 19


def byte_blocks(texts: list[str | None], pad: bytes, overlap: int,
                block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into blocks of about ``block`` bytes: (bytes, row numbers, starts).

    Each text stands between two ``pad``; a null text is empty. A text longer
    than a block goes on in the next one and repeats its last ``overlap``
    bytes there, so every run of ``overlap`` + 1 bytes is whole somewhere.
    """
    parts: list[bytes] = []
    rows: list[int] = []
    held = 0

    def out() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(p) for p in parts]
        return (np.frombuffer(b"".join(parts), np.uint8), np.array(rows),
                np.concatenate([[0], np.cumsum(sizes[:-1])]).astype(np.int64))

    for row, text in enumerate(texts):
        data = pad + (text or "").encode() + pad
        for start in range(0, max(1, len(data) - overlap), block):
            piece = data[start:start + block + overlap]
            parts.append(piece)
            rows.append(row)
            held += len(piece)
            if held >= block:
                yield out()
                parts, rows, held = [], [], 0
    if parts:
        yield out()
