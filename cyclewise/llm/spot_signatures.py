"""Document fingerprints from spot signatures: chains of content words that follow common words.

Running prose is full of articles, prepositions and auxiliaries; menus, tables
and other page furniture are not. Each such anchor, with the next ``CHAIN``
content words, is a spot. A text's fingerprint is the set of its spots, so
two copies of an article match however their surroundings differ.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cyclewise.llm.rolling import RangeHashes, mixed
from cyclewise.llm.storage import written
from cyclewise.llm.words import SPACES, byte_table, word_hashes

CHAIN = 3
SIMILAR = 0.75
#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an the is are was were be been of to in on at by for with from and or that this it as not "
    "le la les un une des du de et est dans que qui par pour sur avec au ne pas en "
    "der die das den dem des ein eine ist und zu von mit auf für im sich als nicht "
    "el los las un una del y es en que por con para se su al lo no"
).split()
_PUNCTUATION = SPACES + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TABLE = byte_table(_PUNCTUATION)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_AT_ONCE = 1000


def anchor_hashes(anchors: list[str]) -> np.ndarray:
    return np.unique(word_hashes(pa.array(anchors), _TABLE)[0])


def fingerprints_of(texts: pa.Array, anchors: np.ndarray, chain: int = CHAIN) -> list[str]:
    """Fingerprint of each text: its distinct spots as eight hex digits each, ascending.

    A text without any spot has one derived from its whole content, so that it
    only matches its own copies.
    """
    words, offsets = word_hashes(texts, _TABLE)
    at = np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)
    anchor = anchors[at] == words
    content, spots = np.flatnonzero(~anchor), np.flatnonzero(anchor)
    following = np.searchsorted(content, spots)
    ends = offsets[np.searchsorted(offsets, spots, "right")]
    complete = following + chain <= len(content)
    complete[complete] = content[following[complete] + chain - 1] < ends[complete]
    spots, following = spots[complete], following[complete]
    values = words[spots]
    for k in range(chain):
        values = values * _STEP + words[content[following + k]]
    values = (mixed(values) >> np.uint64(32)).astype(">u4")
    edges = np.searchsorted(spots, offsets)
    found = []
    for text, start, end in zip(texts, edges[:-1].tolist(), edges[1:].tolist()):
        if end > start:
            found.append(np.unique(values[start:end]).astype(">u4").tobytes().hex())
        else:
            found.append(xxhash.xxh32_hexdigest((text.as_py() or "").encode()))
    return found


def fingerprint(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """Fingerprint of a whole text. Null counts as an empty text; equal texts have equal fingerprints."""
    hashes = anchor_hashes(anchors)

    @F.pandas_udf(StringType())
    def of(texts: pd.Series) -> pd.Series:
        parts = (texts.iloc[i : i + _TEXTS_AT_ONCE] for i in range(0, len(texts), _TEXTS_AT_ONCE))
        return pd.Series([f for part in parts for f in fingerprints_of(pa.array(part, pa.string()), hashes, chain)], dtype=object)

    return of(text)


def fingerprint_likeness(one: str, other: str, least: float = 0.0) -> float:
    """Share of common spots. Below ``least``, which the sizes alone may show, the result is 0."""
    if one == other:
        return 1.0
    if min(len(one), len(other)) < least * max(len(one), len(other)):
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    common = len(a) + len(b) - len(np.union1d(a, b))
    share = common / (len(a) + len(b) - common)
    return share if share >= least else 0.0


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1; 0 where it is below ``least`` or one is null."""

    @F.pandas_udf(DoubleType())
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_likeness(a, b, least) if a and b else 0.0 for a, b in zip(left, right)], dtype=float)

    return of(one, other)


def _leading_spots(distinct: DataFrame, least: float) -> DataFrame:
    """The rarest spots of each distinct fingerprint: as many as guarantee one in common with every similar one."""
    size = F.length("fingerprint") / 8
    spots = distinct.select(
        F.xxhash64("fingerprint").alias("print"), size.alias("size"),
        F.floor(F.log(size) / F.log(F.lit(1 / least))).cast("int").alias("band"),
        F.explode(F.transform(F.sequence(F.lit(0), (size - 1).cast("int")), lambda i: F.substring("fingerprint", i * 8 + 1, F.lit(8)))).alias("spot"),
    )
    ranked = spots.join(spots.groupBy("spot").agg(F.count("*").alias("n")), "spot").groupBy("print", "size", "band").agg(
        F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("spots"))
    needed = (F.col("size") - F.ceil(F.col("size") * least) + 1).cast("int")
    return ranked.select("print", "size", "band", F.explode(F.slice("spots.spot", F.lit(1), needed)).alias("spot"))


def similar_fingerprints(prints: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Pairs of distinct fingerprints (column ``fingerprint``) with a likeness of at least ``least``.

    Fingerprints are partitioned by size into bands so wide that similar ones
    lie in the same or neighbouring bands. Within these, only those that share
    one of their rarest spots can be similar; each such pair is compared once.
    Returns ``a``, ``b`` (``a`` is the smaller string) and ``likeness``.
    """
    distinct = written(prints.select("fingerprint").where("fingerprint is not null").distinct(), "fingerprints")
    spots = written(_leading_spots(distinct, least), "leading-spots")
    nearby = spots.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    pairs = (
        spots.alias("x").join(nearby.alias("y"), ["band", "spot"])
        .where(f"x.print != y.print and least(x.size, y.size) >= {least} * greatest(x.size, y.size)")
        .select(F.least("x.print", "y.print").alias("p"), F.greatest("x.print", "y.print").alias("q")).distinct()
    )
    named = distinct.withColumn("print", F.xxhash64("fingerprint"))
    both = pairs.join(named.withColumnsRenamed({"print": "p", "fingerprint": "a"}), "p").join(
        named.withColumnsRenamed({"print": "q", "fingerprint": "b"}), "q")
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).withColumn(
        "likeness", likeness(F.col("a"), F.col("b"), least)).where("likeness > 0")
