"""Word hashes and word shingles of many texts at once, inside Spark tasks.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as a to z. Texts arrive as Arrow string arrays and are hashed as
arrays of bytes, in blocks, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cyclewise.llm.rolling import RangeHashes, mixed

SHINGLE_WORDS = 5
_BLOCK = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
SPACES = b" \t\n\r\x0b\x0c"


def byte_table(separators: bytes) -> np.ndarray:
    """Map each byte to its lower case, and every separator to 0 (which no word holds)."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[0] = 255  # a byte that UTF-8 never uses stands for NUL
    table[list(separators)] = 0
    return table


PLAIN_WORDS = byte_table(SPACES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the offset at which each text starts (and the last ends). Null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, table: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the offset of each text's first word in that array."""
    data, offsets = text_bytes(texts)
    first_bytes = np.unique(offsets[:-1])
    hashes, starts, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while begin < len(data):
        end = min(begin + _BLOCK, len(data))
        block = table[data[begin:end]]
        while end < len(data) and block[-1]:  # end between words
            gaps = np.flatnonzero(block == 0)
            if len(gaps):
                end = begin + int(gaps[-1]) + 1
                block = block[: end - begin]
            else:  # one word longer than a block
                end = min(begin + 2 * (end - begin), len(data))
                block = table[data[begin:end]]
        inside = block != 0
        starting = inside.copy()
        starting[1:] &= ~inside[:-1]
        ending = inside.copy()
        ending[:-1] &= ~inside[1:]
        cuts = first_bytes[np.searchsorted(first_bytes, begin, "right") : np.searchsorted(first_bytes, end)] - begin
        starting[cuts] = inside[cuts]
        ending[cuts - 1] = inside[cuts - 1]
        first = np.flatnonzero(starting)
        hashes.append(mixed(RangeHashes(block).raw(first, np.flatnonzero(ending) + 1)))
        starts.append(first + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the hashes of its distinct ``size``-word shingles, ascending.

    A text with fewer words has one shingle, all its words in sequence. A text
    without words, and null, have none.
    """
    words, offsets = word_hashes(texts)
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k : k + len(total)]
    total = mixed(total)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= size:
            yield np.unique(total[start : end - size + 1])
        elif end > start:
            short = np.full(1, end - start, np.uint64)
            for k in range(start, end):
                short = short * _STEP + words[k : k + 1]
            yield mixed(short)
        else:
            yield words[:0]
