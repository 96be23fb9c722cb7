"""Removal of passages that occur more than once in a corpus, by sorted text suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts
somewhere else, in the same text or another. Matches never cross texts.

Sorting the suffix at every byte would move many times the corpus. Instead,
every string of ``length`` bytes is represented by the suffix that starts with
its smallest ``GRAM``-byte hash. Equal strings have equal representatives, and
neighbouring strings mostly share one, so about one suffix in fifty bytes is
sorted:

1. Each run of neighbouring strings with one representative gives a row: hash
   of the suffix's leading bytes and hash of the whole stretch of text. Splitters
   sampled from the corpus deal the rows to range partitions, also within one
   very frequent stretch. Each partition is sorted and neighbours are compared.
2. A stretch equal to a neighbour's repeats as a whole. A stretch that only
   shares its suffix may repeat in part. Rows at partition boundaries, whose
   neighbours lie elsewhere, are treated as such.
3. Stretches that may repeat in part are compared string by string, again as
   sorted hashes.

Only hashes are sorted. Texts move once, and only those with something to
compare or remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.rolling import RangeHashes, mixed
from cyclewise.llm.storage import possible_members, written
from cyclewise.llm.words import text_bytes

LENGTH = 200
SAMPLED_SUFFIXES = 50_000
_BLOCK = 1 << 20
_PLACE_BITS = np.uint64(22)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
_SIGN = np.uint64(1 << 63)
_RUNS = "gram long, stretch long, row long, start long, count int, part int"


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into blocks of bounded size: bytes, offsets, row keys and start of each piece.

    A text longer than a block is cut into pieces that overlap by ``length - 1``
    bytes, so that every string of ``length`` bytes lies in exactly one piece.
    """
    data, offsets = text_bytes(batch.column("text"))
    rows = batch.column("row").to_numpy()
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, "right")) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        if end - begin <= _BLOCK:
            yield data[begin:end], offsets[first : last + 1] - begin, rows[first:last], np.zeros(last - first, np.int64)
        else:
            for place in range(0, end - begin - length + 1, _BLOCK):
                piece = data[begin + place : min(begin + place + _BLOCK + length - 1, end)]
                yield piece, np.array([0, len(piece)]), rows[first:last], np.array([place])
        first = last


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Runs of neighbouring strings of ``length`` bytes that share a representative suffix.

    Returns the piece, first string, number of strings, suffix hash and stretch hash of each run.
    """
    strings = len(data) - length + 1
    if strings <= 0:
        return None
    hashes = RangeHashes(data)
    grams = hashes.windows(gram)
    least = ((grams >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    sizes = np.diff(offsets)
    piece = np.repeat(np.arange(len(sizes)), sizes)[:strings]
    whole = np.arange(strings) + length <= offsets[piece + 1]
    new = np.ones(strings + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (piece[1:] != piece[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    start, end = start[whole[edges[:-1]]], end[whole[edges[:-1]]]
    place = (least[start] & _PLACE).astype(np.int64)
    stretch = mixed(hashes.raw(start, end - 1 + length) + (place - start).astype(np.uint64))
    return piece[start], start - offsets[piece[start]], end - start, grams[place], stretch


def _ordered(*columns: np.ndarray) -> np.ndarray:
    """Suffix hash, stretch hash and row key as one value that sorts by all three.

    The row key lets splitters fall inside a large group of equal stretches. The
    top bit is flipped, so that values compare as the signed numbers that Spark sorts.
    """
    return np.column_stack([c.view(np.uint64) ^ _SIGN for c in columns]).astype(">u8").view("S24").ravel()


def _suffix_rows(length: int, gram: int, splitters):
    def rows(batches):
        cuts = None if splitters is None else splitters.value
        for batch in batches:
            for data, offsets, keys, base in _blocks(batch, length):
                found = _runs(data, offsets, length, gram)
                if found is None:
                    continue
                piece, start, count, grams, stretches = found
                part = np.zeros(len(piece), np.int32)
                if cuts is not None:
                    part = np.searchsorted(cuts, _ordered(grams, stretches, keys[piece])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (grams.view(np.int64), stretches.view(np.int64), keys[piece],
                                           start + base[piece], count.astype(np.int32), part)],
                    ["gram", "stretch", "row", "start", "count", "part"])

    return rows


def _neighbours(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For rows 1 to n-2 of sorted columns: equal to the row before, equal to the row after (in all columns)."""
    same = np.logical_and.reduce([v[1:] == v[:-1] for v in values])
    return same[:-1], same[1:]


def _with_neighbours(batches) -> Iterator[tuple[pa.Table, bool, bool]]:
    """Yield tables in which all rows but the first and last are new, so each row is seen once with both neighbours.

    The very first and last row of a partition are repeated to stand for the unknown neighbour.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is None:
            held = pa.concat_tables([table.slice(0, 1), table])
            first = True
        else:
            held = pa.concat_tables([held, table])
        if held.num_rows > 2:
            yield held, first, False
            first = False
            held = held.slice(held.num_rows - 2)
    if held is not None:
        yield pa.concat_tables([held, held.slice(held.num_rows - 1)]), first, True


def _compared_suffixes(batches):
    """Keep the runs that repeat as a whole (``whole``) and those whose strings must be compared (``compare``)."""
    for table, first, last in _with_neighbours(batches):
        gram, stretch = table.column("gram").to_numpy(), table.column("stretch").to_numpy()
        gram_before, gram_after = _neighbours([gram])
        before, after = _neighbours([gram, stretch])
        compare = (gram_before & ~before) | (gram_after & ~after)
        if first:
            before[0], compare[0] = False, True
        if last:
            after[-1], compare[-1] = False, True
        whole = before | after
        keep = np.flatnonzero(whole | compare)
        kept = table.slice(1, table.num_rows - 2).select(["row", "start", "count"]).take(pa.array(keep))
        yield from kept.append_column("whole", pa.array(whole[keep])).append_column(
            "compare", pa.array(compare[keep])).to_batches()


def _string_rows(length: int):
    """Hash of every string of the runs to compare, with its text and place."""

    def rows(batches):
        for batch in batches:
            for text, row, runs in zip(batch.column("text"), batch.column("row").to_pylist(), batch.column("runs")):
                runs = runs.values
                order = np.argsort(runs.field("start").to_numpy(), kind="stable")
                start, count = runs.field("start").to_numpy()[order], runs.field("count").to_numpy()[order]
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at = 0
                while at < len(start):  # runs that lie close together share a block
                    upto = max(at + 1, int(np.searchsorted(start, start[at] + _BLOCK)))
                    begin = int(start[at])
                    end = int((start[at:upto] + count[at:upto]).max()) + length - 1
                    hashes = RangeHashes(data[begin:end])
                    n = count[at:upto]
                    places = np.repeat(start[at:upto] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
                    local = places - begin
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mixed(hashes.raw(local, local + length)).view(np.int64)),
                         pa.array(np.full(len(places), row, np.int64)), pa.array(places)],
                        ["string", "row", "start"])
                    at = upto

    return rows


def _repeated_strings(batches):
    for table, first, last in _with_neighbours(batches):
        before, after = _neighbours([table.column("string").to_numpy()])
        if first:
            before[0] = False
        if last:
            after[-1] = False
        kept = table.slice(1, table.num_rows - 2).select(["row", "start"]).take(pa.array(np.flatnonzero(before | after)))
        yield from kept.append_column("count", pa.array(np.ones(kept.num_rows, np.int32))).to_batches()


def _cut(length: int, as_text: bool):
    """Cut the marked strings out of each text."""

    def rows(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, runs in zip(batch.column("_text"), batch.column("_runs")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if runs.is_valid:
                    start = runs.values.field("start").to_numpy()
                    end = start + runs.values.field("count").to_numpy() + length - 1
                    np.add.at(depth, start, 1)
                    np.add.at(depth, end, -1)
                gone = np.cumsum(depth[:-1]) > 0
                left = data[~gone].tobytes()
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            out = batch.drop_columns(["_text", "_runs"])
            for name, values, kind in (("kept", kept, pa.string() if as_text else pa.binary()), ("n_removed", removed, pa.int64()),
                                       ("n_spans", spans, pa.int64())):
                out = out.append_column(name, pa.array(values, kind))
            yield out

    return rows


def _splitters(texts: DataFrame, length: int, gram: int, parts: int) -> np.ndarray:
    """Boundaries between ``parts`` ranges of suffixes, from at most ``SAMPLED_SUFFIXES`` suffixes of sampled texts."""
    sample = (
        texts.where(F.pmod(F.col("row"), F.lit(64)) == 0)
        .mapInArrow(_suffix_rows(length, gram, None), _RUNS)
        .select("gram", "stretch", "row")
        .limit(SAMPLED_SUFFIXES)
        .toArrow()
    )
    if not sample.num_rows:
        return np.zeros(0, "S24")
    keys = np.sort(_ordered(*(sample.column(c).to_numpy() for c in sample.column_names)))
    return keys[np.linspace(0, len(keys) - 1, parts + 1).astype(int)[1:-1]]


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH,
                    as_text: bool = False) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns the rows of ``docs`` with ``kept``, ``n_removed`` and ``n_spans``
    (maximal removed runs) in place of ``text``. Existing columns with these
    names are replaced. ``kept`` holds the remaining bytes, which may break a
    character at a cut, or with ``as_text`` the remaining text without the
    pieces of such characters.
    Null counts as an empty text. Texts under ``length`` bytes stay whole.
    ``key`` tells copies of a text apart; rows repeated with their key are
    copies of each other like any others, and an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    gram = length // 2 + 4
    docs = docs.drop(*({"kept", "n_removed", "n_spans"} - {text, key}))
    keyed = docs.withColumn("_row", F.xxhash64(key, text))
    texts = keyed.select(F.col("_row").alias("row"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = spark.sparkContext.broadcast(_splitters(texts, length, gram, parts))
    runs = written(
        texts.mapInArrow(_suffix_rows(length, gram, splitters), _RUNS)
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("gram", "stretch")
        .mapInArrow(_compared_suffixes, "row long, start long, count int, whole boolean, compare boolean"),
        "repeated-suffixes",
    )
    run = F.struct("start", "count")
    compared = runs.where("compare").groupBy("row").agg(F.collect_list(run).alias("runs"))
    strings = (
        possible_members(texts, runs.where("compare"), "row").where("_possible").select("row", "text")
        .join(compared, "row")
        .mapInArrow(_string_rows(length), "string long, row long, start long")
        .repartition(parts, "string")
        .sortWithinPartitions("string")
        .mapInArrow(_repeated_strings, "row long, start long, count int")
    )
    marks = written(
        runs.where("whole").select("row", "start", "count").unionByName(strings)
        .groupBy("row").agg(F.collect_list(run).alias("runs")),
        "repeated-passages",
    )
    marks = marks.toDF("_row", "_runs")
    split = possible_members(keyed.withColumnRenamed(text, "_text"), marks, "_row")
    others = [c for c in docs.columns if c != text]
    clean = split.where(~F.col("_possible")).select(
        *others, F.coalesce(F.col("_text"), F.lit("")).cast("string" if as_text else "binary").alias("kept"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    marked = split.where("_possible").join(marks, "_row", "left").select(*others, "_text", "_runs")
    return clean.unionByName(marked.mapInArrow(_cut(length, as_text), clean.schema))
