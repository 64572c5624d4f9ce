"""Exact duplicates, with the commonest texts split off before the shuffle.

Texts are equal if they are the same after each run of white space has become one space;
the SHA-256 of that form stands for them.  A text that very many documents share would
put all of its rows in one task.  So frequent digests are found first, in one pass of the
Misra-Gries algorithm with a fixed number of counters.  It misses none that is frequent but
may name others, so an exact pass over all rows verifies each one's size and first document.
These few winners are broadcast, and copies of them are marked where they lie.
Only the remaining digests, none of which is frequent, are shuffled.

Of equal texts, the row with the smallest id stays, one without an id last.

Defined cases: a null text counts as empty; of rows that repeat an id and text, one
stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize

#: A digest with this share of all rows is frequent; its inverse bounds the counters and the rows broadcast.
FREQUENT = 0.001

VERDICT = ["keep_id", "group_size", "kept", "text_sha256"]


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of a text with every run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def mark_copies(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of all documents as a column ``doc``, and each one's group.

    Adds keep_id (the document that stays), group_size, kept and text_sha256.  What is shuffled
    are the named columns, so leave out the text where only the groups matter.
    """
    first_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = docs.select(
        F.struct(*columns).alias("doc"), first_id.alias("place"), text_digest(F.col("text")).alias("text_sha256")
    )
    # stored, so that the row numbers hold whatever is computed again
    rows = materialize(docs.sparkSession, rows, "text-digests")

    frequent = rows.freqItems(["text_sha256"], FREQUENT).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    group = [F.min("place").alias("first"), F.count("*").alias("group_size")]
    winners = rows.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(*group)
    winners = F.broadcast(materialize(docs.sparkSession, winners, "frequent-texts"))

    alike = Window.partitionBy("text_sha256")
    rest = rows.join(winners, "text_sha256", "left_anti").withColumns({
        "first": F.min("place").over(alike), "group_size": F.count("*").over(alike),
    })
    return rows.join(winners, "text_sha256").unionByName(rest).select(
        "doc", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("first")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of every group of equal texts, with all of its columns."""
    return mark_copies(docs, docs.columns).where("kept").select("doc.*")


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return mark_copies(corpus_table(spark, root, "documents"), ["doc_id"]).select("doc.doc_id", *VERDICT)
