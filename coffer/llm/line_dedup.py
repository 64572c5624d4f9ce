"""Removing passages of several lines that occur elsewhere in the corpus.

From every line on, and up to every line, a chunk is the shortest run of two or more
lines with enough characters; a long line is a chunk by itself.  Chunks depend on
their own lines alone, and those of a passage cover it from its first line to its last,
so a passage is found in full whatever stands around it.  A chunk that occurs more
than once is removed everywhere but at its first place (by document id, then
position), after its text has been compared with the first one byte by byte.

The index of chunks holds hashes only.  Texts are joined to it twice: to fetch
the first text of each repeated chunk, and to remove the others.

Defined cases: a null text stays null; a text of repeated chunks only becomes
empty; rows repeated with the same id and text count as one document and are
treated alike; lines end at a line feed, and white space counts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table, word_count
from coffer.sinks.workspace import materialize

#: A line of more words is long, however few its characters.
LONG_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _text_of(lines: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, length), "\n")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as a column ``doc``, with two hashes that name the document by its id and text."""
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.select(
        F.xxhash64("doc.doc_id", "doc.text").alias("key"), F.xxhash64("doc.text", "doc.doc_id").alias("key2"), "doc"
    )


def line_chunks(docs: DataFrame, min_chars: int, long_line: int) -> DataFrame:
    """The chunks of all texts: doc_id, key, key2, start, length (in lines) and chunk, a hash.

    Those of several lines have ``min_chars`` characters, line ends included; a line is long from
    ``long_line`` characters or above LONG_WORDS words.
    """
    def is_long(line: Column) -> Column:
        # so many words and the spaces between them take twice as many characters
        many = (F.length(line) > 2 * LONG_WORDS) & (word_count(line) > LONG_WORDS)
        return (F.length(line) >= long_line) | many

    def pair(first: Column) -> Column:
        return F.get("sizes", first) + F.get("sizes", first + 1)

    def needed(sizes: Column) -> Column:
        """How many of the first lines make a chunk; null if all are too few."""
        def enough(run: Column) -> Column:
            return (run["length"] > 1) & (run["chars"] >= min_chars)

        def longer(run: Column, size: Column) -> Column:
            more = F.struct((run["length"] + 1).alias("length"), (run["chars"] + size).alias("chars"))
            return F.when(enough(run), run).otherwise(more)

        none = F.struct(F.lit(0).alias("length"), F.lit(0).alias("chars"))
        return F.aggregate(sizes, none, longer, lambda run: F.when(enough(run), run["length"]))

    def span(start: Column, length: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"))

    def onwards(i: Column) -> Column:
        return span(i, F.when(pair(i) >= min_chars, 2).otherwise(needed(F.slice("sizes", i + 1, min_chars + 1))))

    def upto(i: Column) -> Column:
        first = F.greatest(i - min_chars, F.lit(0))
        length = needed(F.reverse(F.slice("sizes", first + 1, i - first + 1)))
        return span(i - length + 1, length)

    places = F.sequence(F.lit(0), F.size("sizes") - 1)
    spans = F.concat(
        F.transform(places, onwards),
        # two lines that are enough were taken from the first one on
        F.transform(F.filter(places, lambda i: pair(i - 1) < min_chars), upto),
        F.transform(F.filter(places, lambda i: F.get("long", i)), lambda i: span(i, F.lit(1))),
    )
    chunks = F.transform(F.filter("spans", lambda c: c["length"].isNotNull()), lambda c: F.struct(
        c["start"].alias("start"),
        c["length"].alias("length"),
        F.xxhash64(F.slice("hashes", c["start"] + 1, c["length"])).alias("chunk"),
    ))
    return (
        _keyed(docs.select("doc_id", "text"))
        .where("doc.text is not null")
        .withColumn("lines", _lines(F.col("doc.text")))
        .select(
            "doc.doc_id", "key", "key2",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line) + 1).alias("sizes"),
            F.transform("lines", is_long).alias("long"),
        )
        .withColumn("spans", spans)
        .select("doc_id", "key", "key2", F.inline(chunks))
    )


def cut_repeated_chunks(docs: DataFrame, min_chars: int = 80, long_line: int = 300) -> DataFrame:
    """All documents without the chunks that stand in an earlier place, as a column ``doc``, and ``removed_lines``."""
    spark = docs.sparkSession
    keyed = _keyed(docs)
    chunks = materialize(spark, line_chunks(docs, min_chars, long_line).distinct(), "line-chunks")
    place = F.struct("doc_id", "key", "key2", "start", "length")
    repeated = chunks.groupBy("chunk").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    repeated = materialize(spark, repeated, "repeated-chunks")

    firsts = repeated.select("chunk", "first.key", "first.key2", "first.start", "first.length")
    first_texts = keyed.join(firsts, ["key", "key2"]).select(
        "chunk", F.col("key").alias("first_key"), (F.col("start") + F.col("length")).alias("first_end"),
        _text_of(_lines(F.col("doc.text")), F.col("start"), F.col("length")).alias("first_text"),
    )
    first_texts = materialize(spark, first_texts.dropDuplicates(["chunk"]), "repeated-texts")
    others = (
        chunks.join(first_texts, "chunk")
        .where((F.col("key") != F.col("first_key")) | (F.col("start") >= F.col("first_end")))
        .groupBy("key", "key2")
        .agg(F.collect_list(F.struct("start", "length", "first_text")).alias("others"))
    )

    # a hash may mislead, so only what equals the first text goes
    lines = _lines(F.col("doc.text"))
    equal = F.filter("others", lambda c: _text_of(F.col("lines"), c["start"], c["length"]) == c["first_text"])
    gone = F.transform(equal, lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return (
        keyed.join(others, ["key", "key2"], "left")
        .withColumn("lines", F.when(F.col("others").isNotNull(), lines))
        .withColumn("gone", F.array_distinct(F.flatten(gone)))
        .withColumn("text", F.when(F.size("gone") > 0, text).otherwise(F.col("doc.text")))
        .select(
            F.struct(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]).alias("doc"),
            F.greatest(F.size("gone"), F.lit(0)).alias("removed_lines"),
        )
    )


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that stand in earlier ones."""
    return cut_repeated_chunks(corpus_table(spark, root, "documents").select("doc_id", "text")).select("doc.*", "removed_lines")
