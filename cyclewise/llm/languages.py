"""Which languages a text is written in, and in what proportions.

Each language is a distribution over hashed letter triples, counted over all
texts of known language. A text is a mixture of languages: expectation
maximisation finds the shares that explain its triples best. Another language
always explains a text a little better, so each one has to raise the
likelihood by more than a penalty to stay in the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from cyclewise.llm.batches import parts_by_size
from cyclewise.llm.words import text_bytes

UNDETERMINED = "und"
GRAM = 3
BUCKETS = 1 << 16
#: Log-likelihood that one more language has to gain, times the logarithm of the text's number of triples.
PENALTY = 4.0
SMOOTHING = 0.5
_STEPS = 12
_TEXT_BYTES = 1 << 20
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128][[not chr(b).isalpha() for b in range(128)]] = 32


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every letter triple of every text, and the offset of each text's first. A run of other signs counts as one space."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    data, offsets = text_bytes(padded)
    letters = _LETTERS[data]
    kept = letters != 32
    kept[1:] |= letters[:-1] != 32
    kept[offsets[:-1]] = True
    offsets = np.r_[0, np.cumsum(kept)][offsets]
    letters = letters[kept].astype(np.uint32)
    grams = np.zeros(max(0, len(letters) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        grams = grams * np.uint32(256) + letters[k : k + len(grams)]
    inside = np.ones(len(grams), bool)
    for k in range(1, GRAM):
        last = offsets[1:] - k
        inside[last[(last >= 0) & (last < len(grams))]] = False
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return buckets[inside], np.r_[0, np.cumsum(inside)][np.minimum(offsets, len(grams))]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every bucket in every language, as one row per bucket."""

    languages: list[str]
    logs: np.ndarray

    def mixtures(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each language in each text; a row of zeros for a text without letter triples."""
        shares = np.zeros((len(offsets) - 1, len(self.languages)))
        texts = np.repeat(np.arange(len(shares)), np.diff(offsets))
        pairs, times = np.unique(texts * BUCKETS + buckets, return_counts=True)
        texts, logs = pairs // BUCKETS, self.logs[pairs % BUCKETS]
        if not len(texts):
            return shares
        present, texts = np.unique(texts, return_inverse=True)
        starts = np.searchsorted(texts, np.arange(len(present)))
        single = np.add.reduceat(logs * times[:, None], starts, axis=0)
        best = single.argmax(axis=1)
        found = np.eye(len(self.languages))[best]
        penalty = PENALTY * np.log1p(np.add.reduceat(times, starts))
        everything, fit = _fitted(logs, times, texts, starts, np.ones_like(found))
        # No set can fit better than all languages together, so most texts need no further look.
        open_ = np.flatnonzero(fit - penalty > single.max(axis=1))
        if len(open_):
            rows = np.isin(texts, open_)
            again = np.searchsorted(open_, texts[rows])
            found[open_] = _reduced(logs[rows], times[rows], again, np.searchsorted(again, np.arange(len(open_))),
                                    everything[open_], fit[open_], penalty[open_])
        shares[present] = found
        return shares


def _fitted(logs: np.ndarray, times: np.ndarray, texts: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation of each text's shares over its allowed languages, and the log-likelihood reached."""
    highest = logs.max(axis=1)
    likely = np.exp(logs - highest[:, None])
    total = np.add.reduceat(times, starts)[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_STEPS):
        joint = likely * shares[texts]
        joint *= (times / np.maximum(joint.sum(axis=1), 1e-300))[:, None]
        shares = np.add.reduceat(joint, starts, axis=0) / total
    mixed = np.log(np.maximum((likely * shares[texts]).sum(axis=1), 1e-300)) + highest
    return shares, np.add.reduceat(mixed * times, starts)


def _reduced(logs, times, texts, starts, shares, fit, penalty) -> np.ndarray:
    """Take the weakest language out of each text's set for as long as that improves the penalised likelihood."""
    allowed = np.ones_like(shares)
    for _ in range(shares.shape[1] - 1):
        fewer = allowed.copy()
        fewer[np.arange(len(shares)), np.where(allowed > 0, shares, 2.0).argmin(axis=1)] = 0
        fewer[fewer.sum(axis=1) == 0] = 1
        trial, lower = _fitted(logs, times, texts, starts, fewer)
        better = (fewer.sum(axis=1) < allowed.sum(axis=1)) & (lower + penalty >= fit)
        if not better.any():
            break
        allowed[better], shares[better], fit[better] = fewer[better], trial[better], lower[better]
    return shares


def fit_languages(known: DataFrame) -> LanguageModel:
    """Count the letter triples of all texts by language: columns ``text`` and ``lang``, both without nulls.

    At most ``BUCKETS`` rows per language reach the driver, however many texts there are.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in parts_by_size(batches, "text", _TEXT_BYTES):
            buckets, offsets = gram_buckets(part.column("text"))
            named = part.column("lang").dictionary_encode()
            lang = np.repeat(named.indices.to_numpy(), np.diff(offsets))
            for code, name in enumerate(named.dictionary.to_pylist()):
                counts[name] = counts.get(name, 0) + np.bincount(buckets[lang == code], minlength=BUCKETS)
        for name, times in counts.items():
            seen = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.repeat(name, len(seen)), pa.array(seen, pa.int32()), pa.array(times[seen])], ["lang", "bucket", "n"])

    counts = known.select("text", "lang").mapInArrow(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.toArrow()
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    times = np.full((BUCKETS, len(languages)), SMOOTHING)
    times[counts["bucket"].to_numpy(), pc.index_in(counts["lang"], value_set=pa.array(languages, pa.string())).to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(times / times.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, held_out: Column | None = None, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``lang_pred``, the main language of each whole text, its share ``score``, and all ``languages`` with their shares.

    Languages are learned from the rows of ``docs`` that have both ``text`` and ``lang`` and for which ``held_out`` is
    not true. Predictions see the text alone. A text that is null or has no letter is ``und`` with a score of 0, and so is every text if
    there is nothing to learn from. Ties go to the language that sorts first. Repeated rows get equal results. Existing columns with the
    added names are replaced; ``text`` and ``lang`` are dropped. An empty table gives no rows. Memory does not grow with the length of a
    text beyond a few times its size.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    if held_out is not None:
        known = known.where(~F.coalesce(held_out, F.lit(False)))
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(fit_languages(known.select(F.col(text).alias("text"), F.col(lang).alias("lang"))))
    added = ["lang_pred", "score", "languages"]
    rest = [c for c in docs.columns if c not in (text, lang, *added)]
    share = StructType().add("lang", StringType()).add("share", DoubleType())
    schema = docs.select(*rest).schema
    for name, kind in zip(added, (StringType(), DoubleType(), ArrayType(share))):
        schema = schema.add(name, kind)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNDETERMINED], object)
        for part in parts_by_size(batches, "_text", _TEXT_BYTES):
            texts = part.column("_text")
            shares = model.value.mixtures(*gram_buckets(texts)) if len(names) > 1 else np.zeros((len(texts), 0))
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            shares[~letters] = 0
            shares = np.column_stack([shares, shares.sum(axis=1) == 0])
            main = shares.argmax(axis=1)
            score = np.where(main < len(names) - 1, shares.max(axis=1), 0.0)
            sets = [[{"lang": names[k], "share": row[k]} for k in np.argsort(-row, kind="stable") if row[k] > 0 and k < len(names) - 1] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(names[main], pa.string()), pa.array(np.minimum(score, 1.0)),
                 pa.array(sets, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))], [*rest, *added])

    return docs.select(*rest, F.col(text).alias("_text")).mapInArrow(predicted, schema)
