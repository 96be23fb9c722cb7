"""Token counts of texts under a word-splitting BPE tokenizer, without tokenizing every word.

Such a tokenizer normalises a text, splits it into pre-tokens and encodes each
on its own. So a text's count is the sum of its pre-tokens' lengths, looked up
in two tiers, both on the map side:

* frequent pre-tokens: the whole words of the tokenizer's own vocabulary, with
  their lengths, broadcast once. Its size is bounded by the vocabulary;
* all others: encoded when a worker first meets them and kept in its cache.

Pre-tokens never hold white space, so a word with its punctuation is looked up
at once; the pattern splits it only when it is new.

No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

CACHED_PRE_TOKENS = 1_000_000
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
TOKEN_LIMIT = 2048
SPACE = regex.compile(r"\s+")
CONTROL = re.compile("[\x1c-\x1f]")


class PreTokenLengths(dict):
    """Word to number of tokens: starts from the frequent pre-tokens and learns the rest."""

    def __init__(self, tokenizer: Tokenizer, pattern: regex.Pattern, frequent: dict[str, int]):
        super().__init__(frequent)
        self.pattern = pattern
        self.model, self.frequent = tokenizer.model, frequent

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_PRE_TOKENS:
            self.clear()
            self.update(self.frequent)
        length = 0
        for part in self.pattern.findall(word):
            known = self.get(part) if part != word else None
            length += known or len(self.model.tokenize(part.encode("utf-8").decode("latin-1").translate(BYTE_SYMBOLS)))
        self[word] = length
        return length


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` would."""

    def __init__(self, tokenizer_file: str, frequent: dict[str, int]):
        with open(tokenizer_file, encoding="utf-8") as file:
            config = json.load(file)
        self.pattern, self.special = _word_rules(config)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.lengths = PreTokenLengths(self.tokenizer, self.pattern, frequent)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if "İ" in text:  # its lower case is two characters, which the tokenizer orders its own way
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        total, parts = 0, [text]
        if any(s in text for s in self.special):
            found = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            parts, total = found[::2], len(found) // 2
        for part in parts:
            if not part.isascii():
                # The tokenizer lowers each character alone; Python writes a final capital sigma differently.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            # ``str.split`` also splits at the control characters 28 to 31, which are no white space here.
            words = SPACE.split(part.lower()) if CONTROL.search(part) else part.lower().split()
            total += sum(map(self.lengths.__getitem__, words))
        return total


def _word_rules(config: dict) -> tuple[regex.Pattern, list[str]]:
    """The pre-token pattern and the special strings of a tokenizer file; an error if it does not split into words."""
    steps = [step["type"] for step in config["normalizer"]["normalizers"]]
    split = config["pre_tokenizer"]["pretokenizers"][0]
    if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or split["behavior"] != "Removed":
        raise ValueError("the tokenizer must lower-case texts and split them into words by a pattern")
    return regex.compile(split["pattern"]["Regex"]), [t["content"] for t in config["added_tokens"]]


@lru_cache(maxsize=4)
def _counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file, {})


def frequent_lengths(tokenizer_file: str) -> dict[str, int]:
    """Lengths of the ASCII words that the vocabulary holds whole."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    words = [t[:-4] for t in tokenizer.get_vocab() if t.endswith("</w>") and t.isascii() and t[:-4].isalpha()]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    Whole texts are counted. Null counts as empty, and an empty text has no
    tokens. Special strings inside a text count as one token each, as the
    tokenizer reads them by default. Existing columns with these names are
    replaced. The tokenizer file has to exist on every executor; by default it
    is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    @F.pandas_udf(LongType())
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(path)
        if not counter.lengths.frequent:
            counter.lengths.frequent = frequent.value
            counter.lengths.update(frequent.value)
        return texts.map(counter.count, na_action=None)

    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": tokens(F.col(text)),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
