"""Prepare a document corpus for training: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the landed tables, and returns a DataFrame
that is written and read again for the next stage. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm.byte_bpe import encode_texts
from cyclewise.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, with_domain
from cyclewise.llm.quality import score_quality
from cyclewise.llm.repeated_passages import without_repeats
from cyclewise.llm.similar_texts import similar_texts
from cyclewise.llm.source_mixing import mix_sources
from cyclewise.llm.storage import possible_members, written
from cyclewise.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = docs.select("doc_id", F.col("text"), F.xxhash64("doc_id", "text").alias("row"))
    scored = score_quality(judged, read_table(spark, folder, "labels"))
    rejected = scored.where("predicted = 0").select("row").distinct()
    return docs.withColumn("row", F.xxhash64("doc_id", "text")).join(rejected, "row", "left_anti").select(COLUMNS)


def one_of_each_copy(docs: DataFrame) -> DataFrame:
    """Reduce rows that share both id and text to one. Only rows that may be repeated are moved."""
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row"))
    again = keyed.groupBy("row").agg(F.count("*").alias("n")).where("n > 1")
    split = possible_members(keyed, again, "row")
    rest = F.max(F.struct("lang", "source", "n_chars")).alias("rest")
    once = split.where("_possible").groupBy("doc_id", "text").agg(rest).select("doc_id", "text", "rest.*")
    return split.where("not _possible").select(COLUMNS).unionByName(once)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    The next stage cuts what several rows share out of all of them, so a second
    row left here would cost the text of both.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row).alias("order")
    extra = similar_texts(docs.select("text", order), key="order").where("component_id.row != order.row").select("order.row").distinct()
    return one_of_each_copy(docs).withColumn("row", row).join(extra, "row", "left_anti").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur more than once. A character broken by a cut goes; documents left empty go too."""
    cut = without_repeats(docs.select(COLUMNS), as_text=True)
    return cut.withColumnRenamed("kept", "text").withColumn("n_chars", F.length("text").cast("long")).where("n_chars > 0").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Select documents, some of them for several epochs, so that sources reach their target weights."""
    return mix_sources(with_domain(docs.select(COLUMNS)), MIX_LEVELS, MIX_WEIGHTS).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document as token ids."""
    return encode_texts(docs.select(COLUMNS)).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
