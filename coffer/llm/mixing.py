"""Mixing sources to target weights.

Every document gets a fixed position on a hash line.  A source that should
contribute 2.4 times its words takes each of its documents twice, and once more
those below a threshold on the line.  The threshold comes from histograms:
words are summed by source and hash bucket, the bucket in which the running
sum crosses the budget is the only one looked into more finely, and after
``LEVELS`` such steps the bucket is too small to matter.  The mix itself is a
filter on the position; nothing is sorted.

Positions depend only on a document's id and text, so reruns agree, and a mix
with a smaller budget is contained in one with a larger budget.

Defined cases: a null text has no words and is never taken; a null source is a
source of its own; rows repeated with the same id and text share a position and
are taken or left together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table, local_table, word_count
from coffer.sinks.workspace import materialize

#: Each histogram splits a range of positions into 2**LEVEL_BITS buckets.
LEVEL_BITS = 12
LEVELS = 3
POSITIONS = 1 << (LEVEL_BITS * LEVELS)

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def position(doc_id: Column, text: Column) -> Column:
    """A document's place on the hash line, from 0 to POSITIONS - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - LEVEL_BITS * LEVELS)


def share_budget(budget: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split a budget by weight; what exceeds a limit is shared again among the others."""
    targets = [0.0] * len(weights)
    open_ = {i for i, w in enumerate(weights) if w > 0}
    left = float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= limits[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(limits[i])
        left -= sum(limits[i] for i in full)
        open_ -= full
    return targets


def _thresholds(sized: DataFrame, need: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the position below which its documents hold ``need`` words."""
    spark = sized.sparkSession
    low = dict.fromkeys(need, 0)
    need = {s: n for s, n in need.items() if n > 0}
    for level in range(1, LEVELS + 1):
        if not need:
            break
        shift = LEVEL_BITS * (LEVELS - level)
        ranges = local_table(
            spark,
            {"of": list(need), "low": [low[s] for s in need], "need": list(need.values())},
            {"of": pa.string(), "low": pa.int64(), "need": pa.float64()},
        )
        histogram = (
            sized.join(ranges, F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("position").between(F.col("low"), F.col("low") + ((1 << (shift + LEVEL_BITS)) - 1)))
            .groupBy("of", "need", F.shiftright("position", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossed = (
            histogram.withColumn("upto", upto)
            .where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("words") < F.col("need")))
            .collect()  # one row for each source
        )
        need = {r["of"]: r["need"] - (r["upto"] - r["words"]) for r in crossed}
        for r in crossed:
            # past the last level, the bucket goes in whole if that comes nearer to the budget
            whole = level == LEVELS and need[r["of"]] > r["words"] / 2
            low[r["of"]] = (r["bucket"] + whole) << shift
    return low


def source_plan(sized: DataFrame, weights: Weights, share: float, max_repeats: int) -> DataFrame:
    """One row per source: its size and target in words, and how often its documents are taken.

    ``sized`` has source, size and position of every document.  A document is
    taken ``whole`` times, and once more if its position is below ``below``.
    The driver holds one row per source here, as it does for the weights.
    """
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    given = weights(sources) if callable(weights) else [weights.get(s, 0.0) for s in sources]
    targets = share_budget(
        share * sum(sizes.values()), [float(w) for w in given], [max_repeats * sizes[s] for s in sources]
    )
    whole = [min(int(t // sizes[s]), max_repeats) if sizes[s] else 0 for s, t in zip(sources, targets)]
    rest = {s: t - n * sizes[s] if n < max_repeats else 0.0 for s, t, n in zip(sources, targets, whole)}
    below = _thresholds(sized, rest)
    return local_table(
        sized.sparkSession,
        {"of": sources, "source_size": [sizes[s] for s in sources], "target": targets, "whole": whole,
         "below": [below[s] for s in sources]},
        {"of": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "whole": pa.int64(),
         "below": pa.int64()},
    )


def _sized(docs: DataFrame) -> DataFrame:
    """Id, source, word count and position of every document, stored so that texts are read once."""
    rows = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        position(F.col("doc_id"), F.col("text")).alias("position"),
    )
    return materialize(docs.sparkSession, rows, "mix-sizes")


def _times(size: Column, place: Column) -> Column:
    """How often a document joined with its source's plan is taken."""
    return F.when(size > 0, F.col("whole") + (place < F.col("below")).cast("long")).otherwise(0)


def mix_report(docs: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """What the mix takes of each document.

    ``weights`` maps sources to weights, or is a function from the sources in
    code-point order (null last) to their weights.  The mix has ``share`` times
    the words of ``docs``; no source gives more than ``max_repeats`` times its
    size.  Returns doc_id, source, size, source_size, target, times and taken.
    """
    sized = _sized(docs)
    plan = source_plan(sized, weights, share, max_repeats)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", _times(F.col("size"), F.col("position")).alias("times"))
        .withColumn("taken", F.col("size") * F.col("times"))
    )


def mix_sources(docs: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with the same columns."""
    plan = source_plan(_sized(docs), weights, share, max_repeats)
    times = _times(word_count(F.col("doc.text")), position(F.col("doc.doc_id"), F.col("doc.text")))
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(plan, F.col("doc.source").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
        .select("doc.*")
    )


def cycled_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating over the sources in order."""
    return [w for _, w in zip(sources, cycle((5.0, 2.0, 1.0)))]


def run_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by cycled weights to the corpus's own size."""
    report = mix_report(corpus_table(spark, root, "documents"), cycled_weights)
    return report.select("doc_id", "size", "source_size", "target", "taken", "source", "times")
