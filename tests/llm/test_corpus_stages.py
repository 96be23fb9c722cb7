"""Stages of the corpus pipeline on repeated rows, repeated ids and missing ids. All texts are made up."""

from corpus_pipeline import cut_repeats, keep_one_of_each

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_outlives_both_removals(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(80)) for name in ("again", "shared", "unique", "unnamed", "mixed")}
    near = text["unnamed"] + " end"
    rows = [(1, text["again"])] * 3 + [(2, text["shared"]), (3, text["shared"]), (3, text["unique"]), (None, text["unnamed"]),
                                       (None, near), (None, text["mixed"]), (4, text["mixed"])]
    docs = spark.createDataFrame([(key, t, "en", "web", len(t)) for key, t in rows] + [(1, text["again"], None, "web", len(text["again"]))], SCHEMA)
    left = cut_repeats(spark, keep_one_of_each(spark, docs, ""), "").collect()
    got = sorted(((r.doc_id, r.text, r.lang) for r in left), key=str)
    unnamed = [r for r in got if r[0] is None]
    assert len(unnamed) == 1 and unnamed[0][1] in (text["unnamed"], near)
    assert [r for r in got if r[0] is not None] == [
        (1, text["again"], "en"), (2, text["shared"], "en"), (3, text["unique"], "en"), (4, text["mixed"], "en")]
