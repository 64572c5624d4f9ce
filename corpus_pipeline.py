"""From raw documents to token ids: the whole preparation of a training corpus.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one returns token ids.  Stages are stored as
Parquet between each other, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.byte_bpe import encode_and_decode, read_vocabulary
from coffer.llm.line_dedup import cut_repeated_chunks
from coffer.llm.mixing import cycled_weights, mix_sources
from coffer.llm.quality import keep_good_documents
from coffer.llm.simhash import keep_one_of_each_group
from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that earlier documents hold; ``n_chars`` follows the text."""
    n_chars = F.when(F.col("removed_lines") > 0, F.length("doc.text").cast("long")).otherwise(F.col("doc.n_chars"))
    left = cut_repeated_chunks(docs).withColumn("doc", F.col("doc").withField("n_chars", n_chars))
    return left.select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as their source's weight asks."""
    return mix_sources(docs, cycled_weights)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed, and whether they decode to its text."""
    encoded = docs.withColumn("t", encode_and_decode(F.col("text"), read_vocabulary()))
    exact = F.col("t.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.octet_length("t.ids") / 4).cast("long")
    return encoded.select("doc_id", "lang", "source", "t.ids", n_tokens.alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
