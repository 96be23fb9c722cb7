"""Source divergence, vector clusters and languages against brute-force versions. All rows are made up."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from cyclewise.llm import source_divergence as divergence
from cyclewise.llm.languages import identify_languages
from cyclewise.llm.pivot_clusters import cluster_vectors
from cyclewise.llm.source_divergence import source_divergence


def divergence_by_hand(rows, least, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    found = set()
    for lang in {r[1] for r in rows}:
        texts = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))) for t, g, s in rows if g == lang]
        frequency = Counter(w for _, words in texts for w in set(words))
        kept = {w for w, n in frequency.items() if n >= least}
        counts = {s: Counter() for s, _ in texts}
        for s, words in texts:
            counts[s].update(w for w in words if w in kept)
        whole = sum(counts.values(), Counter())

        def shares(c):
            return {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        q = shares(whole)
        for s, c in counts.items():
            p = shares(c)
            pairs = [(-sum(gap(p[w], shares(o)[w]) for w in kept), t) for t, o in counts.items() if t != s]
            terms = [(-gap(p[w], q[w]), w) for w in kept if c[w] and p[w] > q[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return found


def test_divergence_equals_plain_python(spark, monkeypatch):
    chance = np.random.default_rng(3)
    words = ["Été", "été", "the", "The", "a", "ÇA", "ça", "x1y", "日本", "don't", "zu"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(" ".join(chance.choice(words, chance.integers(0, 30))), chance.choice(["en", "fr", ""]), chance.choice(["s", "t", "É", "z"])) for _ in range(300)]
    rows = [tuple(map(str, r)) for r in rows]
    rows += [(None, "en", "silent"), ("the \x00 the", None, None), ("12 34", "xx", "s"), ("rare", "xx", "t")] + [("the", "en", "s")] * 3
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, term int")
    want = divergence_by_hand(rows, 10, 10)
    assert {tuple(r) for r in source_divergence(docs).collect()} == want
    # Small shards, blocks and merges have to add up to the same numbers.
    for name, value in (("SHARD_ROWS", 16), ("_CELLS", 8)):
        monkeypatch.setattr(divergence, name, value)
    got = source_divergence(docs.repartition(3)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert source_divergence(docs.limit(0)).count() == 0


def test_counts_that_leave_early_are_complete(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "_MERGE_ROWS", 3)
    batch = pa.RecordBatch.from_pydict({"text": ["a b c d e"] * 4, "lang": ["x"] * 4, "source": ["s"] * 4})
    counts = Counter()
    for part in divergence._partial_counts([batch, batch]):
        for row in part.to_pylist():
            counts[row["term"]] += row["n"]
    assert counts == {t: 8 for t in "abcde"}


def clusters_by_hand(vectors, clusters, rounds):
    kept = {k: [int(np.floor(256 * float(np.float32(x)))) for x in v] for k, v in vectors.items()}
    order = sorted(kept, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    centres = [kept[k] for k in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    final = {k: nearest(v) for k, v in kept.items()}
    inertia = Counter()
    for distance, k in final.values():
        inertia[k] += distance
    return {(key, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
            for key, (d, k) in final.items()}


def test_clusters_equal_plain_python(spark):
    chance = np.random.default_rng(4)
    data = (chance.normal(size=(400, 6)) / 4 + chance.normal(size=(9, 6))[chance.integers(0, 9, 400)]).astype(np.float32)
    data[50:150] = data[0]  # many equal vectors, so start centroids are equal too and one of them stays empty
    vectors = {k - 3: v.tolist() for k, v in enumerate(data)}
    odd = [(900, None), (901, [1.0]), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [])]
    table = spark.createDataFrame([(k, v, 1) for k, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster int")
    got = cluster_vectors(table, clusters=12, rounds=4, dimensions=6).collect()
    assert len(got) == 400 and {tuple(r) for r in got} == clusters_by_hand(vectors, 12, 4)
    few = {k: vectors[k] for k in (5, 250)}
    some = spark.createDataFrame(list(few.items()) + [(None, few[5])], "vec_id long, embedding array<float>")
    got = cluster_vectors(some, clusters=2, rounds=2, dimensions=6)
    assert sorted((r.vec_id is None, r.distance) for r in got.collect()) == [(False, 0), (False, 0), (True, 0)]
    assert cluster_vectors(table.limit(0), dimensions=6).count() == 0


SYLLABLES = {"aa": ["the", "ing", "oro", "wh", "er", "st"], "bb": ["é", "eau", "que", "oi", "le", "ré"], "cc": ["sch", "ung", "ei", "ü", "pf", "tz"]}


def made_up_text(chance, lang, words):
    return " ".join("".join(chance.choice(SYLLABLES[lang], chance.integers(1, 4))) for _ in range(words))


def test_languages_are_recognised_in_unseen_and_mixed_texts(spark):
    chance = np.random.default_rng(5)
    rows = [(k, made_up_text(chance, lang, int(chance.integers(4, 60))), lang, 1.0) for k, lang in enumerate(chance.choice(list(SYLLABLES), 600))]
    rows = [(k, t, str(lang), s) for k, t, lang, s in rows]
    mixed = made_up_text(chance, "aa", 80) + ". " + made_up_text(chance, "cc", 40)
    odd = [(1000, None, "aa", 0.0), (1001, "", "aa", 0.0), (1002, "12 :;- \x00 34", "bb", 0.0), (1003, mixed, None, 0.0), (1004, mixed, None, 0.0),
           (None, "SCHUNG TZ", None, 0.0), (1005, "é", None, 0.0), (1006, "the ing " * 200_000, None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, docs.doc_id % 3 == 0).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[k].lang_pred == lang for k, _, lang, _ in rows if k % 3 == 0]) > 0.99
    assert {got[k].lang_pred for k in (1000, 1001, 1002)} == {"und"} and got[1002].score == 0 and got[1002].languages == []
    shares = {s.lang: s.share for s in got[1003].languages}
    assert got[1003].lang_pred == "aa" and set(shares) == {"aa", "cc"} and shares["aa"] == pytest.approx(2 / 3, abs=0.12)
    assert got[1003][1:] == got[1004][1:]
    assert got[None].lang_pred == "cc" and got[1005].lang_pred == "bb" and got[1006].lang_pred == "aa"
    assert {r.lang_pred for r in identify_languages(docs.where("lang is null")).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0
