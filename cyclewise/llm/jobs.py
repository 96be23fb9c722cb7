"""Corpus jobs over a folder of landed tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm.byte_bpe import decode_ids, encode_texts
from cyclewise.llm.edited_copies import compare_edited_copies
from cyclewise.llm.host_reputation import Rule, judge_urls
from cyclewise.llm.languages import identify_languages
from cyclewise.llm.neighbours import nearest_neighbours
from cyclewise.llm.pivot_clusters import cluster_vectors
from cyclewise.llm.quality import score_quality
from cyclewise.llm.repeated_passages import without_repeats
from cyclewise.llm.similar_texts import similar_texts
from cyclewise.llm.source_divergence import source_divergence
from cyclewise.llm.source_mixing import mix_sources
from cyclewise.llm.token_counts import count_tokens
from cyclewise.sources.tables import read_table

URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
#: The general crawl feeds one source; all others are collected by hand and wanted more.
CRAWL_SOURCE = "src0"
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"crawl": 1.0, "collected": 2.0, "crawl/en": 2.0, "collected/en": 2.0}


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, which teach no model and so can evaluate it."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def with_domain(documents: DataFrame) -> DataFrame:
    """Add the top level of the mixing tree: ``crawl`` or ``collected``."""
    return documents.withColumn("domain", F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("collected"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url", "html"), URL_RULES).drop("url")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The uses of documents, by epoch, that bring domains, languages and sources to their target weights."""
    documents = with_domain(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return mix_sources(documents, MIX_LEVELS, MIX_WEIGHTS).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how far it withstands the replacement of the text's last third."""
    return compare_edited_copies(read_table(spark, folder, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents."""
    return similar_texts(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without a fifth of the documents, which ``held_out`` marks for evaluation."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, read_table(spark, folder, "labels"), held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = decode_ids(encode_texts(read_table(spark, folder, "documents").select("doc_id", "text")))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document, and a digest of what stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = without_repeats(documents)
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned without a fifth of the documents, which ``held_out`` marks for evaluation."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents, held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
