"""Repeated passages, similar texts and spot signatures against brute-force versions. All texts are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cyclewise.llm import components, storage
from cyclewise.llm.components import connected_components
from cyclewise.llm.edited_copies import compare_edited_copies
from cyclewise.llm.repeated_passages import _ordered, without_repeats
from cyclewise.llm.similar_texts import _in_blocks, _without_like_groups, similar_texts
from cyclewise.llm.spot_signatures import _leading_spots, fingerprint, likeness, similar_fingerprints

SCHEMA = "doc_id long, text string, kept string, root int"


def _texts(seed):
    chance = random.Random(seed)
    words = ["".join(chance.choice("abcdeéAB") for _ in range(chance.randint(1, 8))) for _ in range(300)]
    some = lambda n: [chance.choice(words) for _ in range(n)]
    passages = [some(n) for n in (4, 8, 30, 60, 60)]
    rows = []
    for i in range(150):
        text = list(chance.choice(passages))
        for _ in range(chance.randint(0, 3)):
            text[chance.randrange(len(text))] = chance.choice(words)
        text = some(chance.choice([0, 5, 30])) + text + some(chance.choice([0, 0, 5])) + chance.choice(passages + [[]])
        rows.append((i, chance.choice([" ", "\n", "\t "]).join(text)))
    odd = [None, "", " \n", "a", "A", "a" * 1000, "ab" * 300, "b" * 199, "b" * 200, "x y z " * 100, rows[0][1]]
    rows += [(1000 + i, text) for i, text in enumerate(odd)] + [(None, rows[1][1]), (3, rows[3][1])]
    return [(i, text, "clash", 1) for i, text in rows]


def _cut(rows, length=200):
    data = [(key, (text or "").encode()) for key, text, *_ in rows]
    starts = Counter(b[i : i + length] for _, b in data for i in range(len(b) - length + 1))
    for key, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield key, bytes(x for x, g in zip(b, gone) if not g), sum(gone), len([s for s in bytes(gone).split(b"\0") if s])


def _groups(rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))]


def test_repeated_passages_match_brute_force(spark):
    rows = _texts(1)
    out = without_repeats(spark.createDataFrame(rows, SCHEMA))
    assert sorted(out.columns) == ["doc_id", "kept", "n_removed", "n_spans", "root"]
    got = [(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in out.collect()]
    assert sorted(got, key=str) == sorted(_cut(rows), key=str)
    texts = without_repeats(spark.createDataFrame(rows, SCHEMA), as_text=True).collect()
    assert sorted((r.doc_id, r.kept) for r in texts if r.doc_id is not None) == sorted(
        (key, kept.decode("utf-8", "ignore")) for key, kept, *_ in _cut(rows) if key is not None)


def test_ranges_of_suffixes_follow_the_order_they_are_sorted_in():
    values = np.array([-(2**63), -5, -1, 0, 1, 2**63 - 1])
    one, other = (x.ravel() for x in np.meshgrid(values, values, indexing="ij"))
    assert (np.argsort(_ordered(one, other, other)) == np.arange(len(one))).all()


@pytest.mark.parametrize("seed", [2, 3])
def test_similar_texts_match_brute_force(spark, seed):
    rows = _texts(seed)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted(_groups(rows), key=str)


def test_small_blocks_give_the_same_groups(spark):
    rows = _texts(2)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, SCHEMA), block_rows=3).collect()]
    assert sorted(got, key=str) == sorted(_groups(rows), key=str)


def test_a_large_group_is_compared_in_bounded_blocks(spark):
    # Two thirds are one component; the others are alone. All share one shingle.
    rows = [(7, key, 60 + key % 50, 0, 0 if key % 3 else key) for key in range(1, 1201)]
    dealt = _in_blocks(spark.createDataFrame(rows, "token long, set_key long, size int, place int, root long"), 75, 50).collect()
    parts = {}
    for r in dealt:
        parts.setdefault(r.part, []).append(r)
    assert max(map(len, parts.values())) <= 200
    met = Counter((min(a.set_key, b.set_key), max(a.set_key, b.set_key)) for part in parts.values() for i, a in enumerate(part)
                  for b in part[:i] if a.root != b.root and (a.side != b.side or a.side < 0))
    assert set(met.values()) == {1}
    assert all((a[1], b[1]) in met for i, b in enumerate(rows) for a in rows[:i]
               if a[4] != b[4] and 100 * min(a[2], b[2]) >= 75 * max(a[2], b[2]))


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(empty).count() == 0
    assert similar_texts(empty).count() == 0


def test_fingerprints_follow_the_prose_and_pairs_are_found(spark):
    story = "the cat sat down and a dog barked loud at the old gate near home of many small birds in green trees"
    rows = [(0, story), (1, story.upper()), (2, "menu start page " + story), (3, "a b"), (4, None), (5, ""), (6, "menu start page")]
    prints = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", fingerprint("text"))
    by = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert by[0] == by[1] == by[2] and by[4] == by[5] and len({by[0], by[3], by[4], by[6]}) == 4
    edited = spark.createDataFrame([(7, story + " is now a wholly different ending")], "doc_id long, text string").withColumn(
        "fingerprint", fingerprint("text"))
    pairs = similar_fingerprints(prints.unionByName(edited), 0.6).collect()
    a, b = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (by[0], edited.first().fingerprint))
    assert [(p.a, p.b) for p in pairs] == [tuple(sorted((by[0], edited.first().fingerprint)))]
    assert pairs[0].likeness == pytest.approx(len(a & b) / len(a | b))
    assert edited.select(likeness("fingerprint", "fingerprint")).first()[0] == 1.0


def test_a_frequent_spot_does_not_lead_fingerprints(spark):
    rows = [("00000000" + "".join(f"{16 * i + k + 1:08x}" for k in range(3)),) for i in range(20)]
    leading = _leading_spots(spark.createDataFrame(rows, "fingerprint string"), 0.75).collect()
    assert len(leading) == 40 and "00000000" not in {r.spot for r in leading}


def test_edited_copies_equal_plain_python(spark):
    chance = np.random.default_rng(12)
    words = ["the", "of", "é", "house", "river", "stone", "\U0001f600", "und", "green", "old"]
    texts = {k * 3: " ".join(chance.choice(words, chance.integers(0, 60))) for k in range(200)} | {601: None, 602: "", 603: "a"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, part int")
    got = {r.doc_id: r for r in compare_edited_copies(docs).collect()}
    assert len(got) == len(texts)
    order = sorted(texts, reverse=True)
    pairs = []
    for k, after in zip(order, order[1:] + order[:1]):
        text, following = texts[k] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        pairs.append((k, text, edited, following))
    prints = spark.createDataFrame(pairs, "doc_id long, own string, edited string, following string").select(
        "doc_id", *[fingerprint(F.col(c)).alias(c) for c in ("own", "edited", "following")])
    for r in prints.withColumns({"a": likeness("own", "edited"), "b": likeness("own", "following")}).collect():
        row = got[r.doc_id]
        assert (row.fingerprint, row.edited_fingerprint, row.near_edited, row.near_next) == (r.own, r.edited, r.a, r.b)
    single = compare_edited_copies(docs.where("doc_id = 30")).first()
    assert single.near_next == 1.0
    repeated = compare_edited_copies(docs.where("doc_id < 30").unionByName(docs.where("doc_id = 27")).unionByName(
        docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long"))))
    assert repeated.count() == 12
    assert compare_edited_copies(docs.limit(0)).count() == 0


def test_of_groups_with_the_same_sets_the_first_is_kept(spark):
    members = {-5: [(1, 4), (2, 9)], 3: [(1, 2), (2, 7)], 8: [(1, 5), (3, 1)], 9: [(1, 6), (2, 10), (3, 2)]}
    rows = [(token, key, place) for token, group in members.items() for key, place in group]
    kept = _without_like_groups(spark.createDataFrame(rows, "token long, set_key long, place int")).collect()
    assert sorted((r.token, r.set_key, r.place) for r in kept) == sorted(r for r in rows if r[0] != -5)


def test_components_reach_along_chains_and_rings(spark):
    chain = [(i, i + 1) for i in range(20)]
    ring = [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    links = chain + ring + [(300, 200), (300, 250), (400, 400), (20, 3), (3, 20)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 107)}, 300: 200, 250: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("nodes_at_once", [components.NODES_AT_ONCE, 2])
def test_stars_of_a_task_connect_what_its_links_connect(monkeypatch, nodes_at_once):
    monkeypatch.setattr(components, "NODES_AT_ONCE", nodes_at_once)
    links = [(5, 4), (4, 3), (9, 8), (3, 5), (8, 1), (7, 7), (9, 2), (6, 5)]
    batches = [pa.RecordBatch.from_pylist([{"a": a, "b": b}]) for a, b in links]
    stars = [(r["a"], r["b"]) for batch in components._own_stars(batches) for r in batch.to_pylist()]
    group = {n: {n} for n in range(1, 10)}
    for a, b in stars:
        assert a > b
        joined = group[a] | group[b]
        group.update(dict.fromkeys(joined, joined))
    assert {frozenset(g) for g in group.values()} == {frozenset(g) for g in ({3, 4, 5, 6}, {1, 2, 8, 9}, {7})}
    if nodes_at_once > 2:
        assert sorted(stars) == [(2, 1), (4, 3), (5, 3), (6, 3), (8, 1), (9, 1)]


def test_long_texts_go_to_python_in_small_batches(spark):
    similar_texts(spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")).collect()
    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    found = [r.size for r in long_texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 2 * storage.BATCH_BYTES
    spark.conf.set(storage.BATCH_KEY, "1000000")
    storage.in_small_batches(spark)
    assert spark.conf.get(storage.BATCH_KEY) == "1000000"
    spark.conf.unset(storage.BATCH_KEY)
