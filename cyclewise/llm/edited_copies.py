"""How well fingerprints recognise a text whose end was replaced by another text.

Each text is spliced with the next one by descending key. Rows are laid out in
key ranges, so a task only has to look one row ahead, and texts are moved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.batches import parts_by_size
from cyclewise.llm.spot_signatures import ANCHORS, anchor_hashes, fingerprint_likeness, fingerprints_of

#: One part in so many is replaced, at the end.
REPLACED = 3


def in_ranges(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Sort rows by descending key within ranges (``part``), each followed by a copy of the next range's first row.

    In copies, ``own`` is false. The last range ends with a copy of the very first row.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = sorted(set(docs.approxQuantile(key, [k / parts for k in range(1, parts)], 0.2 / parts)), reverse=True)
    bounds = F.array(*[F.lit(int(c)).cast("long") for c in cuts])
    number = F.size(F.filter(bounds, lambda c: F.col(key) < c)) if cuts else F.lit(0)
    ranged = docs.withColumn("part", F.greatest(number, F.lit(0)).cast("int"))
    firsts = sorted((r["part"], r["first"]) for r in ranged.where(F.col(key).isNotNull()).groupBy("part").agg(F.max(key).alias("first")).collect())
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    edge = F.create_map(*[F.lit(x) for item in before.items() for x in item])[F.col(key)] if before else F.lit(None).cast("int")
    copies = F.array(F.struct(F.col("part"), F.lit(True).alias("own")), F.struct(edge.alias("part"), F.lit(False).alias("own")))
    dealt = ranged.withColumn("copy", F.explode(F.filter(copies, lambda c: c["part"].isNotNull()))).select(*docs.columns, "copy.part", "copy.own")
    return dealt.repartition("part").sortWithinPartitions("part", F.desc("own"), F.desc(key))


def compare_edited_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, and an edited one that ends with the start of the next text by descending key.

    The last third of the code points, rounded down, is replaced by the first
    as many of the next text, or by all of it if it is shorter. After the last text comes the first.

    Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``: the
    likeness, 0 to 1, of a text's fingerprint to those of its edited version and of the next text. Null text counts as empty. Rows without a
    key come last in their range. Equal keys follow each other in any order. Other columns are ignored. An empty table gives no rows. Texts
    are held in memory one batch at a time, or one by one if they are very long.
    """
    kind = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    anchors = anchor_hashes(ANCHORS)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row so far, whose next text isn't known yet
        for part in parts_by_size(batches, "text"):
            part = pa.concat_batches([waiting, part]) if waiting is not None else part
            yield finished(part, part.num_rows - 1)
            waiting = part.slice(part.num_rows - 1)
        if waiting is not None:
            yield finished(waiting, 1)

    def finished(part: pa.RecordBatch, count: int) -> pa.RecordBatch:
        texts, groups, own = (part.column(c).to_pylist() for c in ("text", "part", "own"))
        prints = fingerprints_of(part.column("text"), anchors)
        kept = [k for k in range(count) if own[k]]
        follows = [k + 1 if k + 1 < len(texts) and groups[k + 1] == groups[k] else None for k in kept]
        edited = []
        for k, after in zip(kept, follows):
            cut = len(texts[k]) // REPLACED
            edited.append(texts[k][: len(texts[k]) - cut] + (texts[after][:cut] if after is not None else ""))
        changed = fingerprints_of(pa.array(edited, pa.string()), anchors)
        return pa.RecordBatch.from_pydict({
            "key": part.column("key").take(pa.array(kept, pa.int64())),
            "n_chars": pa.array([len(texts[k]) for k in kept], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([prints[k] for k in kept], pa.string()),
            "edited_fingerprint": pa.array(changed, pa.string()),
            "near_edited": pa.array([fingerprint_likeness(prints[k], c) for k, c in zip(kept, changed)], pa.float64()),
            "near_next": pa.array([fingerprint_likeness(prints[k], prints[a]) if a is not None else 0.0 for k, a in zip(kept, follows)], pa.float64()),
        })

    schema = (f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return in_ranges(rows, "key").mapInArrow(compared, schema).withColumnRenamed("key", key)
