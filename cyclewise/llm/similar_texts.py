"""Near-duplicate texts: an exact Jaccard join of word-shingle sets over a prefix tree.

Two texts are linked when their sets of word shingles share at least
``percent`` of a hundred of their union. Texts with equal sets count as one
node, so copies cost nothing after the first step.

All sets are written in one global order, rare shingles first. Two similar
sets then share a shingle among their first few, so only those are shuffled:

1. Count shingles over all texts in a table of ``CLASSES`` counters. Its size is
   fixed; it tells widespread passages from the rest and so sets the order.
2. Group the leading shingles. Of groups that hold the same sets, one is kept.
   Each set in a group is compared with the smallest set of that group, which
   links most copies to one text.
3. Where a group still holds sets that are not connected, each is compared with
   the closest set of another component, and after that with all of them that
   the bounds on length and position allow. So no link between different
   components is missed, and large groups of near copies never expand into all
   their pairs. A large group is cut into blocks, and each pair of blocks that may
   hold a link between components is a group of its own, so no task holds more
   than two blocks at once.

Before any set is moved, a small bitmap of each rules out most candidates: the
bits in which two bitmaps differ are a lower bound on their sets' difference.

Candidates of one set are compared in the order of a prefix tree: sets with a
common start share the overlap counted so far, and a branch is left as soon as
the shingles that remain cannot reach the wanted overlap.
"""

from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.components import connected_components
from cyclewise.llm.rolling import mixed
from cyclewise.llm.storage import in_small_batches, possible_members, written
from cyclewise.llm.words import SHINGLE_WORDS, shingle_sets

PERCENT = 75
CLASSES = 1 << 20
_LEVEL_BITS = np.uint64(5)
_CLASS_SHIFT = np.uint64(44)
_TEXTS_AT_ONCE = 2000
_SEEN_SETS = 1_000_000
_SEEN_PAIRS = 100_000
_PAIRS_AT_ONCE = 10_000
BLOCK_ROWS = 4096


def _set_key(values: np.ndarray) -> int:
    """One hash for a whole set, so that equal sets can be found by it."""
    with np.errstate(over="ignore"):
        total = values.sum(dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mixed(values ^ np.uint64(0x5555)).sum(dtype=np.uint64)
        return int(mixed(np.array([total + np.uint64(len(values))])).view(np.int64)[0])


def _parity(values: np.ndarray) -> bytes:
    """A bitmap with one to two bits per shingle, each flipped once by every shingle that falls on it."""
    bits = max(64, 1 << len(values).bit_length())
    return np.packbits(np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound on how many shingles only one of two sets has: bits in which their bitmaps differ."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _close_enough(percent: int):
    """Drop pairs whose bitmaps prove that they differ too much."""

    def rows(batches):
        for batch in batches:
            size_a, size_b = (batch.column(c).to_numpy().astype(np.int64) for c in ("size_a", "size_b"))
            allowed = (size_a + size_b - 2 * _wanted(size_a, size_b, percent)).tolist()
            parities = zip(batch.column("parity_a").to_pylist(), batch.column("parity_b").to_pylist())
            keep = [i for i, (a, b) in enumerate(parities) if allowed[i] >= 0 and _least_difference(a, b) <= allowed[i]]
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return rows


def _sets(batches, words: int):
    """Yield (row number in slice, set) by slices of bounded size."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(start, _TEXTS_AT_ONCE)
            yield part, shingle_sets(part.column("text"), words)


def _set_keys(words: int):
    """Size and key of each text's set, and the task's counts of shingle classes."""

    def rows(batches):
        counts = np.zeros(CLASSES, np.uint32)
        for part, sets in _sets(batches, words):
            sizes, keys, parities, held = [], [], [], []
            for values in sets:
                sizes.append(len(values))
                keys.append(_set_key(values))
                parities.append(_parity(values))
                held.append(values)
            np.add(counts, np.bincount((np.concatenate(held) >> _CLASS_SHIFT).astype(np.int64), minlength=CLASSES), out=counts, casting="unsafe")
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(parities, pa.binary()),
                 pa.nulls(len(sizes), pa.binary())],
                ["row", "n_shingles", "set_key", "parity", "counts"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64())] * 3 + [pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())],
            ["row", "n_shingles", "set_key", "parity", "counts"])

    return rows


def _summed(batches):
    total = np.zeros(CLASSES, np.uint64)
    for batch in batches:
        for counts in batch.column(0):
            total += np.frombuffer(counts.as_buffer(), np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())], ["counts"])


def _levels(counts: DataFrame) -> np.ndarray:
    """How widespread each class of shingles is, in quarter powers of two over the mean, from 0 to 31."""
    for parts in (64, 8):
        counts = counts.repartition(parts).mapInArrow(_summed, "counts binary")
    total = sum(np.frombuffer(row.counts, np.uint32).astype(float) for row in counts.toLocalIterator())
    share = np.maximum(total / max(1.0, float(np.mean(total))), 1.0)
    return np.clip(np.round(4 * np.log2(share)), 0, 31).astype(np.uint8)


def _in_order(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The set in the global order: as numbers that sort by how widespread a shingle is, then by its hash."""
    level = levels[(values >> _CLASS_SHIFT).astype(np.int64)].astype(np.uint64)
    return np.sort((level << (np.uint64(64) - _LEVEL_BITS)) | (values >> _LEVEL_BITS))


def _leading(words: int, percent: int, levels):
    """The leading shingles of each distinct set: as many as guarantee one in common with every similar set."""

    def rows(batches):
        seen = set()
        for part, sets in _sets(batches, words):
            tokens, keys, sizes = [], [], []
            for values in sets:
                key = _set_key(values)
                if not len(values) or key in seen:
                    continue
                if len(seen) >= _SEEN_SETS:
                    seen.clear()
                seen.add(key)
                count = len(values) - (percent * len(values) + 99) // 100 + 1
                tokens.append(_in_order(values, levels.value)[:count])
                keys.append(key)
                sizes.append(len(values))
            if keys:
                counts = [len(t) for t in tokens]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), counts)),
                     pa.array(np.repeat(np.array(sizes, np.int32), counts)),
                     pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts]))],
                    ["token", "set_key", "size", "place"])

    return rows


def _ordered_sets(words: int, levels):
    def rows(batches):
        for part, sets in _sets(batches, words):
            values = [_in_order(v, levels.value).astype(">u8").tobytes() for v in sets]
            yield pa.RecordBatch.from_arrays([part.column("set_key"), pa.array(values, pa.binary())], ["set_key", "shingles"])

    return rows


def _wanted(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Least number of common shingles that links sets of these sizes."""
    return -(-percent * (n + m) // (100 + percent))


def _in_blocks(rows: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Deal the rows of large token groups to groups of two blocks of about ``block_rows`` rows at most.

    Blocks hold sets of similar size. A component that fills a block has blocks
    of its own, so the few sets outside it are compared with it, but it is not
    compared with itself. Adds ``part``, the group, and ``side``: rows of one
    side are not compared with each other, except on side -1.
    """
    width = math.log(100 / percent) + 0.01  # similar sets lie in the same or neighbouring bands
    rows = rows.distinct().withColumn("band", F.floor(F.log("size") / F.lit(width)))
    owners = rows.groupBy("token", "band", "root").agg(F.count("*").alias("n")).where(F.col("n") >= block_rows)
    rows = rows.join(owners.select("token", "band", "root", F.lit(True).alias("own")), ["token", "band", "root"], "left")
    rows = rows.withColumn("own", F.coalesce("own", F.lit(False))).withColumn("owner", F.when(F.col("own"), F.col("root")).otherwise(0))
    section = ["token", "band", "own", "owner"]
    sections = written(rows.groupBy(section).agg(F.ceil(F.count("*") / block_rows).alias("blocks")), "sections")
    blocks = sections.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "token", F.struct("band", "own", "owner", "block").alias("at"))
    pairs = blocks.withColumnRenamed("at", "x").join(blocks.withColumnRenamed("at", "y"), "token").where(
        "x <= y and y.band <= x.band + 1 and not (x.own and y.own and x.owner = y.owner)")
    sides = pairs.select("token", F.xxhash64("token", "x", "y").alias("part"), F.explode(F.expr(
        "if(x = y, array(struct(x as at, -1 as side)), array(struct(x as at, 0 as side), struct(y as at, 1 as side)))")).alias("to"))
    return (
        rows.join(sections, section)
        .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
        .join(sides.select("token", "part", "to.side", "to.at.*"), [*section, "block"])
        .select("token", "set_key", "size", "place", "root", "part", "side")
    )


def _without_like_groups(leading: DataFrame) -> DataFrame:
    """Keep one token group of all that hold the same sets: that of the token that comes first in them.

    A passage that some texts share gives them many such groups. All sets are in
    one order, so at its first token each set has the most left to share, and any
    pair that a later token would allow is allowed there too.
    """
    members = leading.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "set_key")).alias("y"),
        F.sum("place").alias("places"))
    first = members.groupBy("n", "x", "y").agg(F.min(F.struct("places", "token")).alias("least"))
    return leading.join(first.select("least.token"), "token")


def _open_pairs(percent: int, first_only: bool):
    """Pairs within each group that are not connected yet and that sizes, places and bitmaps allow.

    A task remembers its last pairs, so few come twice. With ``first_only`` a text gets one partner
    per group, the one whose bitmap is closest.
    """

    def pairs(group: dict[str, np.ndarray], parity: list[bytes], seen: set):
        token, part, side, key, size, place, root = (group[c] for c in ("token", "part", "side", "set_key", "size", "place", "root"))
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            for i in range(begin, end - 1):  # sizes ascend within a group
                other = slice(i + 1, begin + int(np.searchsorted(size[begin:end], size[i] * 100 // percent, "right")))
                most = np.minimum(size[i] - place[i], size[other] - place[other])
                wanted = _wanted(size[i], size[other], percent)
                fits = (root[other] != root[i]) & (most >= wanted) & ((side[other] != side[i]) | (side[i] < 0))
                allowed, closest = size[i] + size[other] - 2 * wanted, None
                for j in np.flatnonzero(fits).tolist():
                    partner = i + 1 + j
                    pair = (min(int(key[i]), int(key[partner])), max(int(key[i]), int(key[partner])))
                    if pair in seen:
                        continue
                    if len(seen) >= _SEEN_PAIRS:
                        seen.clear()
                    seen.add(pair)
                    difference = _least_difference(parity[i], parity[partner])
                    if difference <= allowed[j]:
                        found = (int(token[i]), int(key[i]), difference, *pair)
                        if not first_only:
                            yield found
                        elif closest is None or difference < closest[2]:
                            closest = found
                if closest:
                    yield closest

    def rows(batches):
        seen, held = set(), None

        def out(table):
            group = {c: table.column(c).to_numpy().astype(np.int64) for c in ("token", "part", "side", "set_key", "size", "place", "root")}
            found = pairs(group, table.column("parity").to_pylist(), seen)
            while some := list(islice(found, _PAIRS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], ["token", "text", "difference", "a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            part = held.column("part").to_numpy()
            cut = int(np.searchsorted(part, part[-1])) if len(part) else 0
            if cut:  # the last group may go on in the next batch
                yield from out(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from out(held)

    return rows


def _linked(percent: int):
    """Compare each set ``a`` with its candidates ``b``, which come in the order of a prefix tree."""

    def rows(batches):
        current, probe, last, shared = None, None, np.zeros(0, np.uint64), np.zeros(1, np.int64)
        for batch in batches:
            links = []
            for i in range(batch.num_rows):
                a = batch.column("a")[i].as_py()
                values = np.frombuffer(batch.column("shingles_b")[i].as_buffer(), ">u8").astype(np.uint64)
                if a != current:
                    current, probe = a, np.frombuffer(batch.column("shingles_a")[i].as_buffer(), ">u8").astype(np.uint64)
                    last, shared = np.zeros(0, np.uint64), np.zeros(1, np.int64)
                common = min(len(last), len(values), len(shared) - 1)
                differ = np.flatnonzero(last[:common] != values[:common])
                depth = int(differ[0]) if len(differ) else common
                wanted = int(_wanted(np.int64(len(probe)), np.int64(len(values)), percent))
                if shared[depth] + min(len(values) - depth, len(probe)) < wanted:
                    continue  # nothing below this branch can be similar; the path so far stays valid
                rest = values[depth:]
                at = np.searchsorted(probe, rest)
                found = probe[np.minimum(at, len(probe) - 1)] == rest
                shared = np.r_[shared[: depth + 1], shared[depth] + np.cumsum(found)]
                last = values
                if 100 * shared[-1] >= percent * (len(probe) + len(values) - shared[-1]):
                    links.append(i)
            yield batch.select(["a", "b"]).take(pa.array(links, pa.int64()))

    return rows


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
                  words: int = SHINGLE_WORDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group texts that are connected by links of at least ``percent`` Jaccard similarity.

    Returns ``docs`` without ``text`` and with ``n_shingles`` (size of the
    text's shingle set) and ``component_id`` (the smallest ``key`` in the
    group). Existing columns with these names are replaced. Texts without words
    and null have an empty set and stay alone, also when their key is null. A
    text with fewer words than a shingle counts as one shingle. Repeated rows
    are copies of one text. An empty table gives an empty result. Sets that share
    a leading shingle are compared in blocks of about ``block_rows``, which bounds
    a task's memory and does not change the result.
    """
    spark = docs.sparkSession
    in_small_batches(spark)
    docs = docs.drop(*({"n_shingles", "component_id"} - {text, key}))
    keyed = docs.withColumn("_row", F.xxhash64(key, text))
    texts = keyed.select(F.col("_row").alias("row"), F.col(text).alias("text"))
    first = written(texts.mapInArrow(_set_keys(words), "row long, n_shingles long, set_key long, parity binary, counts binary"), "shingle-sets")
    sets = first.where("row is not null").select("row", "n_shingles", "set_key").distinct()
    levels = spark.sparkContext.broadcast(_levels(first.where("counts is not null").select("counts")))

    def compared(pairs: DataFrame) -> DataFrame:
        """Links among candidate pairs of set keys, found on the sets of one text each."""
        pairs = written(pairs, "candidate-pairs")
        named = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
        rows = sets.join(named, "set_key").groupBy("set_key").agg(F.min("row").alias("row"))
        ordered = written(
            possible_members(texts, rows, "row").where("_possible").join(rows, "row").select("set_key", "text")
            .mapInArrow(_ordered_sets(words, levels), "set_key long, shingles binary").dropDuplicates(["set_key"]),
            "ordered-sets")
        return (
            pairs.join(ordered.withColumnsRenamed({"set_key": "b", "shingles": "shingles_b"}), "b")
            .join(ordered.withColumnsRenamed({"set_key": "a", "shingles": "shingles_a"}), "a")
            .sortWithinPartitions("a", "shingles_b")
            .mapInArrow(_linked(percent), "a long, b long")
        )

    group = Window.partitionBy("token").orderBy("size", "set_key")
    leading = (
        texts.mapInArrow(_leading(words, percent, levels), "token long, set_key long, size int, place int")
        .withColumn("first", F.first(F.struct("set_key", "size", "place")).over(group.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next", F.lead(F.struct("set_key", "size")).over(group))
        .withColumn("previous", F.lag("size").over(group))
        .where("first.set_key != set_key or next.set_key != set_key")
        # Sizes ascend, so a set whose neighbours differ too much in size has no partner in the group.
        .where(f"{percent} * next.size <= 100 * size or {percent} * size <= 100 * previous")
    )
    leading = written(leading.drop("next", "previous"), "leading-shingles")
    leading = written(_without_like_groups(leading), "leading-groups")
    bitmaps = written(
        first.where("parity is not null").join(leading.select("set_key").distinct(), "set_key")
        .groupBy("set_key").agg(F.first("n_shingles"), F.first("parity")), "set-bitmaps")
    stars = leading.where(f"first.set_key != set_key and 100 * first.size >= {percent} * size").where(
        f"{100 + percent} * least(size - place, first.size - first.place) >= {percent} * (size + first.size)")
    stars = (
        stars.select(F.col("first.set_key").alias("a"), F.col("set_key").alias("b")).distinct()
        .join(bitmaps.toDF("b", "size_b", "parity_b"), "b").join(bitmaps.toDF("a", "size_a", "parity_a"), "a")
        .select("a", "b", "size_a", "size_b", "parity_a", "parity_b").mapInArrow(_close_enough(percent), "a long, b long")
    )
    roots = connected_components(compared(stars))
    for first_only in (True, False):
        rooted = leading.drop("first").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
            "root", F.coalesce("root", "set_key"))
        open_tokens = rooted.groupBy("token").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
            F.sum("size").alias("sizes"), F.min(F.col("size") - F.col("place")).alias("rest"),
        ).where("low != high").where(f"n > 2 or {100 + percent} * rest >= {percent} * sizes")  # a lone pair has to have enough left to share
        open_tokens = written(open_tokens.select("token", "n"), "open-tokens")
        columns = ["token", "set_key", "size", "place", "root"]
        large = open_tokens.where(F.col("n") > block_rows)
        grouped = rooted.join(open_tokens.where(F.col("n") <= block_rows), "token").select(
            *columns, F.col("token").alias("part"), F.lit(-1).alias("side"))
        if not large.isEmpty():
            grouped = grouped.unionByName(_in_blocks(written(rooted.join(large, "token").select(columns), "large-groups"), percent, block_rows))
        pairs = (
            grouped.join(bitmaps.toDF("set_key", "_size", "parity"), "set_key").drop("_size")
            .repartition("part").sortWithinPartitions("part", "size", "set_key")
            .mapInArrow(_open_pairs(percent, first_only), "token long, text long, difference long, a long, b long")
        )
        if first_only:  # a text's closest partner over all blocks of a group
            pairs = pairs.groupBy("token", "text").agg(F.min(F.struct("difference", "a", "b")).alias("pair")).select("pair.*")
        pairs = pairs.select("a", "b").distinct()
        roots = connected_components(compared(pairs).unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    alone = sets.where("n_shingles = 0").select("row", "n_shingles", F.lit(None).cast("long").alias("root"))
    grouped = (
        sets.where("n_shingles > 0").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .select("row", "n_shingles", F.coalesce("root", "set_key").alias("root")).unionByName(alone)
    )
    named = keyed.drop(text).join(grouped.toDF("_row", "n_shingles", "_root"), "_row", "left")
    least = named.where("_root is not null").groupBy("_root").agg(F.min(key).alias("component_id"))
    return named.join(least, "_root", "left").withColumn("component_id", F.coalesce("component_id", key)).drop("_root", "_row")
