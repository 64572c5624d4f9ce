"""How filters interact: what each removes, in every order in which they can run.

Five conditions are worked out once for each document.  A part of the corpus is then nothing
but 32 counts, one for each combination of passed and failed filters: a contingency
tensor of shape 2 x 2 x 2 x 2 x 2.  Whatever a step of some order does is a contraction
of it.  Along the axes of earlier filters only "passed" is selected, along that of the step's own
filter "failed", and along the others both.  So all 120 orders cost no further look at the texts.

The filters are A: few words; B: few different words; C: many capitals; D: symbols of code and
tables; E: the text of a document with a smaller id, whether that one is removed or not.
All documents with one text share the outcome of A to D, so copies are counted before they meet.

Defined cases: a null text counts as empty, and a null language as part ''; documents without an id
copy none and aren't copied; rows that repeat an id are counted singly and don't copy each other; of labels that
repeat an id, the highest count; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.tables import WORD, corpus_table

FILTERS = "ABCDE"
#: What a contraction keeps along one axis of (passed, failed).
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as the bits 16, 8, 4 and 2."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    failures = F.transform(F.array(words), lambda w: (
        F.when(F.size(w) < 200, 16).otherwise(0) + F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 8).otherwise(0)
    ))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (
        F.get(failures, F.lit(0))
        + F.when(100 * capitals > 3 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), 2).otherwise(0)
    )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and combination of failed filters: part, failed (five bits), n, good and toxic."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed")
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    kind = ["digest", "failed", "part", "good", "toxic"]
    copies = rows.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # of each kind of copies, those with the smallest id can be originals
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    kinds = copies.groupBy(*kind).agg(
        first.alias("first"), F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")
    )
    entry = F.struct("part", "good", "toxic", "first", "n", "unnamed")
    texts = kinds.groupBy("digest", "failed").agg(F.min("first.doc_id").alias("original"), F.collect_list(entry).alias("kinds"))
    texts = texts.select("failed", "original", F.inline("kinds"))
    originals = F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("original"), F.col("first.n")).otherwise(0)
    sides = F.array(
        F.struct(F.col("failed").alias("failed"), originals.alias("n")),
        F.struct((F.col("failed") + 1).alias("failed"), (F.col("n") - originals).alias("n")),
    )
    return texts.select("part", "good", "toxic", F.inline(sides)).groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def contract(counts: np.ndarray, selected: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of a tensor of five axes, preceded by any others, over what each row of ``selected`` keeps."""
    axes = np.array(selected, np.int64).transpose(1, 0, 2)
    return np.einsum("...abcde,ma,mb,mc,md,me->...m", counts, *axes)


def audit_tensor(counts: np.ndarray) -> list[tuple]:
    """All steps of all orders for one part, from its documents, good and toxic ones by failed filters (3 x 2 x 2 x 2 x 2 x 2)."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, k) for order in orders for k in range(len(order))]

    def selected(own: tuple[int, int]) -> list[list[tuple[int, int]]]:
        return [[PASS if f in order[:k] else own if f == order[k] else ALL for f in FILTERS] for order, k in steps]

    removed, good, toxic = contract(counts, selected(FAIL))
    kept = contract(counts[0], selected(PASS))
    fails = dict(zip(FILTERS, contract(counts[0], [[FAIL if f == g else ALL for g in FILTERS] for f in FILTERS])))
    alone = dict(zip(FILTERS, contract(counts[0], [[FAIL if f == g else PASS for g in FILTERS] for f in FILTERS])))
    over_orders = dict.fromkeys(FILTERS, 0)
    for (order, k), n in zip(steps, removed):
        over_orders[order[k]] += n
    return [
        (order, k + 1, kept[i], removed[i], fails[order[k]] - removed[i], alone[order[k]], good[i], toxic[i], over_orders[order[k]])
        for i, (order, k) in enumerate(steps)
    ]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, by language.

    ``docs`` has doc_id, text and lang; ``labels`` doc_id, quality and toxic.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    names = [field.split()[0] for field in AUDIT.split(",")]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for cell in cells:
                    counts[:, cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                columns = list(zip(*audit_tensor(counts.reshape(3, *[2] * len(FILTERS)))))
                types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
                arrays = [pa.array([part] * len(columns[0])), *(pa.array(c, t) for c, t in zip(columns, types))]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return cells.mapInArrow(audit, AUDIT)


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
