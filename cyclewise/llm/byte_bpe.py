"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that its encoding
can end with: the one whose pairing with the last token of the shorter prefix is
itself stable under the merges. ``PrefixTokens`` stores that token for each
prefix. Reading them backwards gives the encoding. Appending bytes only adds
entries, and after an edit only those near it are computed anew.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: How a text is split into pieces before each is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 1_000_000
CACHED_PAIRS = 1_000_000
TEXTS_AT_ONCE = 500


class Vocabulary:
    """Token ranks of a ``.tiktoken`` file with what the dynamic programming needs to know about them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.backwards, self.spelled = self._tree_of_endings()
        self.lengths = list(map(len, self.tokens))
        self.longest = max(self.lengths)
        self.stable: dict[tuple[int, int], bool] = {}
        self.merges: dict[int, tuple[int, int] | None] = {}

    def _tree_of_endings(self) -> tuple[dict[int, int], list[int]]:
        """A tree that spells tokens from their last byte to their first.

        ``backwards`` leads from ``node * 256 + byte`` to the next node (0 is the root); ``spelled`` holds each node's token, or -1.
        """
        backwards, spelled = {}, [-1]
        for token, rank in self.ranks.items():
            node = 0
            for byte in reversed(token):
                node = backwards.setdefault(node << 8 | byte, len(spelled))
                if node == len(spelled):
                    spelled.append(-1)
            spelled[node] = rank
        return backwards, spelled

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.merges:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                joined = [self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:])]
                best = min(joined)
                if best >= token:
                    break
                at = joined.index(best)
                parts[at : at + 2] = [best]
            self.merges[token] = tuple(parts) if len(parts) == 2 else None
        return self.merges[token]

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand right after ``last`` (-1: at the start) in an encoding."""
        if last < 0:
            return len(self.tokens[token]) == 1 or self.halves(token) is not None
        known = self.stable.get((last, token))
        if known is None:
            if len(self.stable) >= CACHED_PAIRS:
                self.stable.clear()
            known = self.stable[last, token] = self._apart(last, token)
        return known

    def _apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first, and see whether a merge across their border came earlier."""
        if any(len(self.tokens[t]) > 1 and self.halves(t) is None for t in (left, right)):
            return False  # a token that merging never produces
        undone = len(self.tokens)  # merges from this rank on lie in the future
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < undone:
                return False
            before, after = self.halves(left), self.halves(right)
            if before is None and after is None:
                return True
            # Of equal tokens the left one was merged first, so the right one is undone first.
            if after is None or (before is not None and left > right):
                undone, left = left, before[1]
            else:
                undone, right = right + 1, after[0]


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def become(self, data: bytes) -> None:
        """Switch to another string, keeping the entries of the start that both share."""
        shared, most = 0, min(len(self.data), len(data))
        while shared < most and self.data[shared] == data[shared]:
            shared += 1
        self.data = self.data[:shared]
        del self.last[shared + 1 :]
        self.append(data[shared:])

    def append(self, more: bytes) -> None:
        """Add bytes at the end. Earlier entries stay as they are."""
        start = len(self.data)
        self.data += more
        self.last += [-1] * len(more)
        for end in range(start + 1, len(self.data) + 1):
            self._settle(end)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``data[start:end]``. Entries after it are computed only until they agree with the old ones again."""
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[: start + 1] + [-1] * len(new) + old[end + 1 :]
        agreeing = 0  # as long as the longest token: all later entries agree too
        for at in range(start + 1, len(self.data) + 1):
            before = old[at - shift] if at > start + len(new) else None
            self._settle(at)
            agreeing = agreeing + 1 if self.last[at] == before else 0
            if agreeing >= self.vocabulary.longest:
                break

    def _settle(self, end: int) -> None:
        """Find the one token that ends at ``end`` and can follow the encoding of the bytes before it."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        step, spelled, stable = vocabulary.backwards.get, vocabulary.spelled, vocabulary.stable.get
        node, start = 0, end
        while start:
            start -= 1
            node = step(node << 8 | data[start])
            if node is None:
                return
            token = spelled[node]
            if token >= 0:
                before = last[start]
                known = stable((before, token))
                if known or (known is None and vocabulary.follows(before, token)):
                    last[end] = token
                    return

    def ids(self) -> list[int]:
        found, end, last, lengths = [], len(self.data), self.last, self.vocabulary.lengths
        while end:
            token = last[end]
            found.append(token)
            end -= lengths[token]
        return found[::-1]


class ByteEncoder(dict):
    """Encodes texts piece by piece; maps each piece met so far to its ids as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.vocabulary, self.pattern = Vocabulary(ranks), regex.compile(pattern)

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order, so that each continues from what it shares with the one before."""
        if len(self) + len(pieces) > CACHED_PIECES:
            self.clear()
        prefixes = PrefixTokens(self.vocabulary)
        for data in sorted(piece.encode("utf-8") for piece in pieces):
            whole = self.vocabulary.ranks.get(data)
            if whole is None:
                prefixes.become(data)
            ids = prefixes.ids() if whole is None else [whole]
            self[data.decode("utf-8")] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, as bytes. Null counts as empty."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            pieces = [self.pattern.findall(text or "") for text in some]
            new = set().union(*pieces) - self.keys()
            if new:
                if len(self) + len(new) > CACHED_PIECES:
                    new = set().union(*pieces)
                self.learn(new)
            for found in pieces:
                yield b"".join(map(self.__getitem__, found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> ByteEncoder:
    """The encoder of a rank file, one per Python worker."""
    with open(rank_file, "rb") as file:
        return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (ids as little-endian unsigned 32-bit integers, end to end) and ``n_tokens`` to ``docs``.

    Whole texts are encoded, without special tokens. Null counts as empty and
    has no ids. Existing columns with these names are replaced. The rank file
    has to exist on every executor; by default it is
    ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = _rank_file(rank_file)

    @F.pandas_udf(BinaryType())
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encoder(path).encode(texts)), dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text))).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for."""
    path = _rank_file(rank_file)

    @F.pandas_udf(BinaryType())
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(encoder(path).decode)

    return encoded.withColumn("decoded", decoded(F.col("token_ids")))
