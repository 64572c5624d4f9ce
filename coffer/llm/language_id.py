"""Language identification by prediction from partial matches.

For each language, a tree of byte contexts predicts every byte of a text from the
up to three bytes before it.  A byte that a context has not been followed by costs an
escape, and is then predicted from a shorter context; in the end all bytes are
equally likely.  The language whose frozen statistics give the text the shortest code wins.

The trees of all languages are merged, and all their predictions are worked out
beforehand.  Scoring is then two table lookups for each byte and context length,
over whole arrays.

The statistics come from a bounded sample: for each language, the texts of
SAMPLE documents at most that have text, and the beginning of those above SAMPLE_BYTES.

Defined cases: a text that is null or has no letter is ``und`` with score 0; without any labelled
document everything is ``und``; equal code lengths go to the language that sorts first;
an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table, local_table

#: Longest context in bytes.
ORDER = 3
#: Labelled documents for each language, and the size of the longest that is taken whole.
SAMPLE = 400
SAMPLE_BYTES = 1 << 16
#: Bytes scored at a time.
BLOCK = 1 << 20

UNKNOWN = "und"
GAP = b"\n" * ORDER
WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions and circled digits are word characters too, but no letters."""
    return any(found[0].isalpha() for found in WORD_CHARACTER.finditer(text))


class ContextTrees:
    """Predictions of every language in every context that some language has."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [GAP.join([b"", *(t.lower().encode() for t in samples[lang])]) for lang in self.languages]
        data = np.frombuffer(b"".join(texts), np.uint8)
        language = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        seen = np.unique(data)
        self.size = len(seen) + 1  # the last symbol stands for bytes that no sample has
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))

        symbols = self.symbol[data]
        self.steps: list[np.ndarray] = []
        node = np.zeros(len(data), np.int64)
        predicted = np.full((1, len(texts), self.size), 1 / 256)
        levels = []
        shorter = np.zeros(1, np.int64)
        for order in range(ORDER + 1):
            if order:  # a context is the one that was there a byte earlier, and that byte
                codes = np.concatenate(([0], node[:-1] * self.size + symbols[:-1]))
                known, first, longer = np.unique(codes, return_index=True, return_inverse=True)
                step = np.full((node.max() + 1) * self.size, -1, np.int32)
                step[known] = np.arange(len(known))
                self.steps.append(step)
                shorter, node = node[first], longer
            counts = np.zeros((len(shorter), len(texts), self.size), np.float32)
            np.add.at(counts, (node, language, symbols), 1)
            kinds = np.count_nonzero(counts, axis=2, keepdims=True)
            total = counts.sum(2, keepdims=True) + kinds
            escape = np.where(total > 0, kinds / np.maximum(total, 1), 1)
            predicted = np.where(counts > 0, counts / np.maximum(total, 1), escape * predicted[shorter])
            levels.append(predicted.astype(np.float32))
        self.starts = np.cumsum([0, *(len(level) for level in levels)])
        bits = -np.log2(np.concatenate(levels))
        self.bits = np.ascontiguousarray(bits.transpose(0, 2, 1)).reshape(-1, len(texts))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        data = np.frombuffer(GAP + GAP.join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        text = np.repeat(np.arange(len(texts) + 1), [*(sizes + ORDER), 0])[: len(data)]
        scored = np.ones(len(data), bool)
        starts = np.cumsum(sizes + ORDER) - sizes - ORDER
        for gap in range(ORDER):
            scored[starts + gap] = False
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(ORDER, len(data), BLOCK):
            symbols = self.symbol[data[at - ORDER : at + BLOCK]]
            best = node = np.zeros(len(symbols), np.int64)
            for order, step in enumerate(self.steps, 1):
                before = np.concatenate(([-1], node[:-1]))
                code = before * self.size + np.concatenate(([0], symbols[:-1]))
                node = np.where(before >= 0, step[np.maximum(code, 0)], -1)
                best = np.where(node >= 0, node + self.starts[order], best)
            bits = self.bits[(best * self.size + symbols)[ORDER:]]
            own, use = text[at : at + BLOCK], scored[at : at + BLOCK]
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(own[use], bits[use, k], len(texts))
        return total


def learn_languages(docs: DataFrame) -> ContextTrees | None:
    """Trees of the languages in ``docs`` (doc_id, text, lang), from a sample that the driver holds."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.octet_length("text") > 0))
    labelled = labelled.withColumn("place", F.xxhash64("doc_id"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    first = labelled.select("lang", "place").withColumn("rank", rank).where(F.col("rank") <= SAMPLE)
    limits = first.groupBy("lang").agg(F.max("place").alias("upto")).collect()
    limits = local_table(
        docs.sparkSession, {"of": [r["lang"] for r in limits], "upto": [r["upto"] for r in limits]},
        {"of": pa.string(), "upto": pa.int64()},
    )
    chosen = labelled.join(limits, (F.col("lang") == F.col("of")) & (F.col("place") <= F.col("upto")))
    # a character takes four bytes at most
    piece = F.when(F.octet_length("text") <= SAMPLE_BYTES, F.col("text")).otherwise(F.substring("text", 1, SAMPLE_BYTES // 4))
    samples: dict[str, list[str]] = {}
    for row in chosen.groupBy("lang", "place").agg(F.min(piece).alias("text")).orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return ContextTrees(samples) if samples else None


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score (the probability of that language, all being equally likely before)."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            names = np.full(batch.num_rows, UNKNOWN, object)
            scores = np.zeros(batch.num_rows)
            waiting: list[tuple[int, bytes]] = []

            def settle() -> None:
                rows, texts = zip(*waiting)
                bits = trees.code_lengths(list(texts))
                best = bits.argmin(1)
                names[list(rows)] = np.array(trees.languages, object)[best]
                scores[list(rows)] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                waiting.clear()

            size = 0
            for row, text in enumerate(batch.column(1)):
                text = text.as_py()
                if trees and text and has_letter(text):
                    waiting.append((row, text.lower().encode()))
                    size += len(text)
                    if size >= BLOCK:
                        settle()
                        size = 0
            if waiting:
                settle()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """One in four documents, which no statistics are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by statistics from three in four of the labelled ones."""
    docs = corpus_table(spark, root, "documents")
    trees = learn_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify(docs, trees)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
