"""Quality rules by distribution divergence.

A text in a language uses letters, capitals and punctuation, and that
language's commonest words, in steady proportions.  Each document's histograms
of character classes and of common words are compared with references for every language
by the Jensen-Shannon distance (0: equal, 1: nothing in common).  A document is kept if one
language fits it in both.  Histograms of short texts say little, so below a minimum
length they are not held against a document.

The references come from all documents: for each language the median shares of
the character classes, which a minority of junk does not move, and the shares
of its commonest words, in bands by rank.  A language of few documents or words shapes no
reference, or its junk would vouch for itself.

Two base rules come first: a document needs ten words, and at most a fifth of
its words may lie in passages of five words that the text repeats.

Everything is built from SQL functions within the row, so no text is shuffled.

Defined cases: a null text has no words and is not kept; documents without a language are judged
like others but shape no reference unless no language has enough text; without any reference the base rules
decide alone; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize

SPACE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: What is left of a text for counting: capitals, punctuation and symbols.
MARKS = r"[^\p{Lu}\p{P}\p{S}]+"
#: Classes of these; the other characters of a text are its plain ones.
CLASSES = {"capital": r"\p{Lu}", "sentence": r"[.,;:!?'\"()\-‐-—‘-”«»¿¡]"}
#: A language's commonest words fall into bands that end at these ranks.
BANDS = (4, 16, 64)
#: Longer words, in bytes, don't count as common in any language.
COMMON_BYTES = 12
#: Length of the word windows in which repetition is looked for.
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules; distances are Jensen-Shannon distances."""

    min_words: int = 10
    max_repeated_percent: int = 20
    class_distance: float = 0.19
    min_class_chars: int = 100
    word_distance: float = 0.25
    min_common_words: int = 30


#: Documents and words that a language needs to become a reference.
MIN_DOCUMENTS = 20
MIN_WORDS = 1000


@dataclass(frozen=True)
class LanguageReference:
    """Shares of the character classes and word bands in one language, each summing to 1."""

    classes: tuple[float, ...]
    bands: tuple[float, ...]
    words: tuple[tuple[str, ...], ...]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _with_classes(docs: DataFrame, text: str) -> DataFrame:
    """Add marks (the characters that are neither plain nor white space) and classes, the shares of the classes.

    The classes are plain characters, those of CLASSES in order, and other marks.
    """
    chars = F.greatest(F.length(text), F.lit(1))
    counts = [F.regexp_count("marks", F.lit(c)) for c in CLASSES.values()]
    return (
        docs.withColumn("marks", F.coalesce(F.regexp_replace(text, MARKS, ""), F.lit("")))
        .withColumn("counts", F.array(*counts))
        .withColumn("classes", F.concat(
            F.array(1 - F.length("marks") / chars),
            F.transform("counts", lambda n: n / chars),
            F.array((F.length("marks") - F.aggregate("counts", F.lit(0), lambda a, n: a + n)) / chars),
        ))
    )


def language_references(docs: DataFrame) -> list[LanguageReference]:
    """References of all languages in ``docs``, from all of its texts.

    The driver gets one row per language, with the words of the bands.
    """
    texts = docs.select("lang", "text").where(F.length("text") > 0)
    medians = F.array(*[F.percentile_approx(F.get("classes", F.lit(i)), 0.5, 1000) for i in range(len(CLASSES) + 2)])
    measured = _with_classes(texts, "text").groupBy("lang").agg(medians.alias("classes"), F.count("*").alias("n"))
    classes = {r["lang"]: r["classes"] for r in measured.where(F.col("n") >= MIN_DOCUMENTS).collect()}

    word = F.when(F.octet_length("word") <= COMMON_BYTES, F.col("word")).alias("word")
    counts = texts.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", word).count()
    counts = materialize(docs.sparkSession, counts, "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total")).where(F.col("total") >= MIN_WORDS)
    totals = {r["lang"]: r["total"] for r in totals.collect() if sum(classes.get(r["lang"], [])) > 0}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    enough = [F.col("lang").eqNullSafe(lang) for lang in totals]
    common = counts.where("word is not null").where(reduce(or_, enough, F.lit(False))).withColumn("rank", rank).where(F.col("rank") <= BANDS[-1])
    ranked: dict[str | None, list] = {lang: [] for lang in totals}
    for row in common.orderBy("lang", "rank").collect():
        ranked[row["lang"]].append(row)

    references = {}
    for lang, rows in ranked.items():
        cuts = [rows[a:b] for a, b in zip((0, *BANDS), BANDS)]
        bands = [sum(r["count"] for r in cut) / totals[lang] for cut in cuts]
        references[lang] = LanguageReference(
            tuple(share / sum(classes[lang]) for share in classes[lang]),
            (*bands, max(0.0, 1 - sum(bands))),
            tuple(tuple(r["word"] for r in cut) for cut in cuts),
        )
    return [r for lang, r in references.items() if lang is not None] or list(references.values())


def js_distance(shares: list[Column], reference: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance (logarithms to base 2) between a document's histogram and a fixed one."""
    parts = []
    for p, q in zip(shares, reference):
        middle = (p + F.lit(q)) / 2
        parts.append(F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0))
        if q > 0:
            parts.append(F.lit(q) * F.log2(F.lit(q) / middle))
    return F.sqrt(F.greatest(sum(parts) / 2, F.lit(0.0)))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words in windows of five that occur again in the same text.

    Windows are sorted by hash, so that equal ones are neighbours; the words that the repeated
    windows cover follow from the gaps between their positions.
    """
    at = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    windows = F.when(
        F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), at)
    )
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    again = F.filter(
        "ordered", lambda x, i: (F.get("ordered", i + 1)["h"] == x["h"]) | (F.get("ordered", i - 1)["h"] == x["h"])
    )
    gaps = F.transform(
        "starts", lambda s, i: F.least(F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return (
        docs.withColumn("windows", windows)
        .withColumn("ordered", ordered)
        .withColumn("starts", F.sort_array(F.transform(again, lambda x: x["i"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0), lambda n, g: n + g), F.lit(0)).cast("long"))
        .drop("windows", "ordered", "starts")
    )


def _count_of(words: str, wanted: tuple[str, ...]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(list(wanted))))


def judge(docs: DataFrame, references: list[LanguageReference], limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of every document, beside the document itself in column ``doc``."""
    words = F.coalesce(_words(F.col("doc.text")), F.array().cast("array<string>"))
    measured = repeated_words(docs.select(F.struct("*").alias("doc")).withColumn("words", words))
    measured = _with_classes(measured, "doc.text")
    lines = F.filter(F.split("doc.text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    measured = measured.withColumn("lines", lines)
    measured = measured.withColumn("n_words", F.size("words").cast("long")).withColumns({
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("marks", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long"),
        "base_failed": (F.col("n_words") < limits.min_words)
        | (100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")),
    })

    # the words that are common in any language are picked out once, then counted by band
    known = sorted({w for r in references for band in r.words for w in band})
    measured = measured.withColumn("common", F.filter("words", lambda w: w.isin(known)))
    words = F.greatest("n_words", F.lit(1))
    class_shares = [F.get("classes", F.lit(i)) for i in range(len(CLASSES) + 2)]
    measured = measured.withColumns({
        f"bands_{k}": F.array(*[_count_of("common", band) / words for band in r.words]) for k, r in enumerate(references)
    })
    fits = F.lit(not references)
    class_gaps, word_gaps = [], []
    for k, reference in enumerate(references):
        bands = [F.get(f"bands_{k}", F.lit(i)) for i in range(len(BANDS))]
        class_gap = js_distance(class_shares, reference.classes)
        word_gap = js_distance([*bands, F.greatest(1 - sum(bands), F.lit(0.0))], reference.bands)
        fits |= ((F.col("word_chars") < limits.min_class_chars) | (class_gap <= limits.class_distance)) & (
            (F.col("n_words") < limits.min_common_words) | (word_gap <= limits.word_distance)
        )
        class_gaps.append(class_gap)
        word_gaps.append(word_gap)
    return measured.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & fits).alias("kept"),
        F.array_min(F.array(F.lit(None).cast("double"), *class_gaps)).alias("class_distance"),
        F.array_min(F.array(F.lit(None).cast("double"), *word_gaps)).alias("word_distance"),
    )


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    judged = judge(docs, language_references(docs), limits).select("doc", "kept")
    # stored first: a filter on the verdict would be pushed below the measures and repeat them all
    return materialize(docs.sparkSession, judged, "judged-documents").where("kept").select("doc.*")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, against references learned from all of them."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = judge(docs, language_references(docs))
    return judged.select("doc.doc_id", *[c for c in judged.columns if c != "doc"])
