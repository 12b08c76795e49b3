"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Lower-cases A-Z and turns white space (0x20, 0x09-0x0D) into a space.
SPACED = bytes.maketrans(UPPER + b"\t\n\v\f\r", UPPER.lower() + b"     ")
#: The same, with every other ASCII byte but letters and digits made a space too.
ALPHANUMERIC = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hash_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of ``data``, split at spaces.

    A word's hash is a polynomial of its bytes modulo 2**64, taken from one
    running sum over the chunk.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(codes != 0x20, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = max(CHUNK_BYTES, 1 << len(data).bit_length())
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[codes] * _powers(_BASE, size)[: len(codes)], out=total[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), size)
    return mixed((total[ends] - total[starts]) * inverse[starts]), starts


def pieces(texts: Sequence[str | None], table: bytes) -> Iterator[tuple[int, bytes]]:
    """Each text as translated bytes with its number; long ones cut at spaces."""
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").translate(table)
        while len(data) > CHUNK_BYTES and (cut := data.find(b" ", CHUNK_BYTES // 2)) >= 0:
            yield number, data[:cut]
            data = data[cut:]
        yield number, data


def hashed_words(texts: Sequence[str | None], table: bytes = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and where each text begins in them.

    Text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``. None has no
    words.
    """
    counts = np.zeros(len(texts) + 1, dtype=np.int64)
    found, waiting, size = [], [], 0

    def flush() -> None:
        hashes, starts = _hash_chunk(b" ".join(data for _, data in waiting))
        found.append(hashes)
        bounds = np.cumsum([0] + [len(data) + 1 for _, data in waiting])
        owners = np.array([number for number, _ in waiting], dtype=np.int64)
        np.add.at(counts, owners + 1, np.diff(np.searchsorted(starts, bounds)))
        waiting.clear()

    for piece in pieces(texts, table):
        waiting.append(piece)
        size += len(piece[1])
        if size >= CHUNK_BYTES:
            flush()
            size = 0
    if waiting:
        flush()
    hashes = np.concatenate(found) if found else np.empty(0, dtype=np.uint64)
    return hashes, np.cumsum(counts)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of one text, hashed, in order.

    A text of fewer words is one run; a text without words has none.
    """
    width = min(size, len(hashes))
    if width == 0:
        return np.empty(0, dtype=np.uint64)
    run = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        run = mixed(run) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mixed(run))
