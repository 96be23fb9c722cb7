"""How far apart the sources of each language are, judged by the terms they use.

Terms are counted inside Arrow, from raw text to partial counts per task, so
only one row per term, language and source leaves a task. Terms that are frequent
enough are then dealt into shards by term. A shard lays its counts out as a
matrix of sources by terms and adds up its part of every divergence. All
numbers are integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.batches import parts_by_size
from cyclewise.llm.storage import written

#: Everything in ASCII that is not a letter ends a term.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term's share of its group is an integer out of this number.
SCALE = 10**9
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARD_ROWS = 1 << 19
_KEYS = ["lang", "source", "term"]
_MERGE_ROWS = 1 << 19
_CELLS = 1 << 20


def count_terms(part: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` and texts ``docs`` of each term, by ``lang`` and ``source``."""
    words = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), pattern=SEPARATORS)
    terms, lang, source = (pc.dictionary_encode(c) for c in (words.flatten(), part.column("lang"), part.column("source")))
    per_text = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices}).group_by(
        ["row", "term"], use_threads=False).aggregate([([], "count_all")])
    coded = pa.table({"lang": lang.indices.take(per_text["row"]), "source": source.indices.take(per_text["row"]),
                      "term": per_text["term"], "n": per_text["count_all"]})
    counts = coded.group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    named = pa.table({"lang": lang.dictionary.take(counts["lang"]), "source": source.dictionary.take(counts["source"]),
                      "term": terms.dictionary.take(counts["term"]), "n": counts["n_sum"], "docs": counts["count_all"]})
    return named.filter(pc.not_equal(named["term"], ""))


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task, merged before they leave it. They leave early only when there are too many to hold."""
    held, rows = [], 0
    for part in parts_by_size(batches, "text"):
        held.append(count_terms(part))
        rows += held[-1].num_rows
        if rows > _MERGE_ROWS:
            held = [_merged(held)]
            rows = held[0].num_rows
            if rows > _MERGE_ROWS // 2:
                yield from held.pop().to_batches()
                rows = 0
    if held:
        yield from _merged(held).to_batches()


def _scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``floor(SCALE * count / total)`` by long division, three digits at a time, which totals up to 9e15 cannot overflow."""
    share, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shard_divergences(counts: pa.Table, groups: pa.Table, top: int = TOP_TERMS) -> pa.Table:
    """One shard's part of the divergence of each two sources of a language, and its most distinctive terms.

    ``groups`` holds every source of the language with its ``total`` over kept
    terms and the number ``kept`` of these; ``counts`` the shard's rows.
    """
    sources, kept = groups["source"].combine_chunks(), groups["kept"].to_numpy()
    totals = groups["total"].to_numpy()
    vocabulary = pc.unique(counts["term"])
    vocabulary = vocabulary.take(pc.sort_indices(vocabulary))
    term = pc.index_in(counts["term"], value_set=vocabulary).to_numpy()
    source = pc.index_in(counts["source"], value_set=sources).to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, n = term[order], source[order], counts["n"].to_numpy()[order]
    apart = np.zeros((len(sources), len(sources)), np.int64)
    found = [(np.zeros(0, np.int64),) * 3]
    width = max(1, _CELLS // len(sources))
    for start in range(0, len(vocabulary), width):
        rows = slice(*np.searchsorted(term, [start, start + width]))
        seen = np.zeros((len(sources), min(width, len(vocabulary) - start)), np.int64)
        seen[source[rows], term[rows] - start] = n[rows]
        own = 1 + _scaled_share(seen + 2, (totals + 2 * kept)[:, None])
        whole = 1 + _scaled_share(seen.sum(axis=0) + 2, totals.sum() + 2 * kept[0])
        for k in range(len(sources) - 1):
            apart[k, k + 1 :] += _gap(own[k], own[k + 1 :]).sum(axis=1)
        at, word = np.nonzero((seen > 0) & (own > whole))
        value = _gap(own[at, word], whole[word])
        best = np.lexsort((word, -value, at))
        at, word, value = at[best], word[best], value[best]
        first = np.arange(len(at)) - np.searchsorted(at, at) < top
        found.append((at[first], word[first] + start, value[first]))
    apart += apart.T
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    at, word, value = map(np.concatenate, zip(*found))
    return pa.table({
        "lang": pa.repeat(groups["lang"][0], len(one) + len(at)),
        "source": sources.take(pa.array(np.concatenate([one, at]))),
        "part": pa.array(["pair"] * len(one) + ["term"] * len(at), pa.string()),
        "item": pa.concat_arrays([sources.take(pa.array(other)), vocabulary.take(pa.array(word)).cast(pa.string())]),
        "value": np.concatenate([apart[one, other], value]),
    })


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare each source of a language with the language's other sources and with the language as a whole.

    Terms are runs of letters (anything outside ASCII counts as one), with A to
    Z lower-cased. A language keeps the terms that ``least_documents`` of its
    texts hold. With two added to every count, a term's share ``p`` of its
    group is ``1 + floor(SCALE * count / total)``, and two shares differ by
    ``(p - q)^2 / (p + q)``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has a row for every other source, with the sum over all kept terms. Part
    ``term`` has the ``top`` terms that the source uses more than its language
    does. Ranks go by value, largest first, ties to the smaller item.

    Null text, language or source counts as an empty string. A source without terms
    is still compared; without any kept term all values are 0. A repeated row counts as another
    text. Other columns of ``docs`` are ignored, whatever their names. An empty table gives no rows. The counts of
    a very long text are built in its task, which needs several times its size in memory.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    partial = texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, docs long")
    # Dealt by term once: both sums and the filter then need no further shuffle.
    counts = partial.repartition("lang", "term").groupBy(_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    counts = written(counts.withColumn("docs", everywhere).where(F.col("docs") >= least_documents).drop("docs"), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kept"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    shards = 1 + counts.count() // SHARD_ROWS
    by_shard = ["lang", "shard"]
    dealt = counts.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everyone = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        return shard_divergences(left, right, top)

    parts = dealt.groupBy(by_shard).cogroup(everyone.groupBy(by_shard)).applyInArrow(
        compared, "lang string, source string, part string, item string, value long")
    whole = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return whole.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
