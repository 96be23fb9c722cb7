"""Token counts and token ids against the libraries that define them."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cyclewise.llm.byte_bpe import SPLIT_PATTERN, PrefixTokens, decode_ids, encode_texts, encoder
from cyclewise.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")


def _texts():
    """Made-up strings of letters, marks, digits, spaces, control characters and special strings."""
    chance = random.Random(4)
    pool = [chr(c) for c in [*range(0, 0x250), *range(0x300, 0x330), *range(0x390, 0x3D0), 0x2028, 0x3000, 0x4E2D, 0x1F600]]
    pool += ["<|endoftext|>", "'s", "'S", " ", " ", "  ", "ΟΔΟΣ", "the", " and"]
    texts = ["".join(chance.choice(pool) for _ in range(chance.randint(0, 40))) for _ in range(1500)]
    return texts + [None, "", " " * 500, "a" * 5000, "= " * 300]


def test_counts_equal_the_tokenizers_library(spark):
    texts = _texts()
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), limit=30).orderBy("doc_id").collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.n_tokens for r in got] == want
    assert [r.over_limit for r in got] == [n > 30 for n in want]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    texts = _texts()
    ranks = encoder(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")).vocabulary.ranks
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode_ids(encode_texts(frame)).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.n_tokens == len(row.token_ids) // 4


def test_appends_and_edits_equal_encoding_anew():
    vocabulary = encoder(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")).vocabulary
    chance = random.Random(5)
    for _ in range(200):
        data = "".join(chance.choice("then andingé ") for _ in range(60)).encode()
        tokens = PrefixTokens(vocabulary, data[:30])
        tokens.append(data[30:])
        assert tokens.ids() == PrefixTokens(vocabulary, data).ids()
        start = chance.randint(0, len(data))
        end, new = chance.randint(start, len(data)), b"the" * chance.randint(0, 3)
        tokens.replace(start, end, new)
        assert tokens.ids() == PrefixTokens(vocabulary, data[:start] + new + data[end:]).ids()
