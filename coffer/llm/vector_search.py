"""Exact search for the nearest vectors, in tiles.

Vectors are rounded down to integers in steps of 1/256 and compared by inner product.  Queries and
candidates are packed into matrices of bounded size.  Every pair of a query matrix and a
candidate matrix is a tile: one matrix product, from which each query keeps its best few.
These short lists are merged as a tree: within groups of tiles first, and the
survivors then, so no task sees the lists of all tiles.

Defined cases: a vector that is null or empty, or holds nulls or numbers that
aren't finite, takes no part, nor does one without an id; only vectors of one length are compared;
rows that repeat an id are candidates and queries of their own; equal scores go to the
smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize

STEP = 256
#: Vectors in one matrix.
TILE = 2048
#: Candidate matrices that a task compares with all queries.
MATRICES = 16
#: Branches in which the lists of a query's tiles are merged first.
FAN = 64

MATRIX = "tile long, length int, rows binary, ids binary, vectors binary"


def _matrices(vectors: DataFrame) -> DataFrame:
    """Rows of row number, id and vector as matrices of at most TILE integer vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def matrix(length: int) -> pa.RecordBatch:
            rows, ids, vectors = zip(*waiting.pop(length))
            values = np.floor(STEP * np.array(vectors, np.float64))
            packed = {"rows": np.array(rows, np.int64), "ids": np.array(ids, np.int64), "vectors": values}
            row = {"tile": rows[0], "length": length} | {name: array.tobytes() for name, array in packed.items()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                length = len(row[2])
                waiting.setdefault(length, []).append(row)
                if len(waiting[length]) == TILE:
                    yield matrix(length)
        for length in list(waiting):
            yield matrix(length)

    binaries = [(name, pa.binary()) for name in ("rows", "ids", "vectors")]
    schema = pa.schema([("tile", pa.int64()), ("length", pa.int32()), *binaries])
    return vectors.mapInArrow(pack, MATRIX)


def _exact_product(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products as longs: by floating point where that is exact, else by integers held to a long's range."""
    bound = np.abs(queries).max() * np.abs(others).max() * queries.shape[1]
    if bound < 2**24:
        return (queries.astype(np.float32) @ others.T.astype(np.float32)).astype(np.int64)
    if bound < 2**53:
        return (queries @ others.T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in side.tolist()] for side in (queries, others)]
    sums = [[sum(a * b for a, b in zip(q, o)) for o in whole[1]] for q in whole[0]]
    return np.array([[max(-(2**63), min(2**63 - 1, s)) for s in row] for row in sums], np.int64)


def _best_of_tiles(top: int):
    """For each pair of matrices, the ``top`` best candidates of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                length, *binaries, vectors, other_tile, other_rows, other_ids, other_vectors = (c[k].as_py() for c in batch.columns)
                rows, ids = (np.frombuffer(b, np.int64) for b in binaries)
                other_rows, other_ids = np.frombuffer(other_rows, np.int64), np.frombuffer(other_ids, np.int64)
                scores = _exact_product(
                    np.frombuffer(vectors).reshape(-1, length), np.frombuffer(other_vectors).reshape(-1, length)
                )
                found = []
                for row, query, score in zip(rows, ids, scores):
                    near = np.flatnonzero(other_rows != row)
                    if len(near) > top:  # all that reach the last place, ties included
                        near = near[score[near] >= np.partition(score[near], -top)[-top]]
                    near = near[np.lexsort((other_ids[near], ~score[near]))][:top]
                    found.append((np.full(len(near), row), np.full(len(near), query), other_ids[near], score[near]))
                columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                tile = pa.array(np.full(len(columns[0]), other_tile))
                yield pa.RecordBatch.from_arrays([tile, *columns], ["tile", "query", "query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 5) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, its own left out.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
    # stored, so that a row keeps its number in both tables of matrices
    valid = materialize(spark, valid.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding"), "valid-vectors")
    others = materialize(spark, _matrices(valid), "vector-tiles")
    queries = materialize(spark, _matrices(valid.where(is_query)), "query-tiles")
    # the stated queries meet all candidates, a matrix at a time; each share of the candidates gets its own copy of them
    shares = -(-others.count() // MATRICES)
    others = others.withColumn("share", F.pmod(F.xxhash64("tile"), F.lit(max(1, shares))))
    queries = queries.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, shares - 1)).cast("long"))))
    pairs = queries.alias("q").join(others.alias("o"), (F.col("q.length") == F.col("o.length")) & (F.col("q.share") == F.col("o.share")))
    other = [F.col(f"o.{c}").alias(f"other_{c}") for c in ("tile", "rows", "ids", "vectors")]
    pairs = pairs.select("q.length", "q.rows", "q.ids", "q.vectors", *other)
    lists = pairs.mapInArrow(_best_of_tiles(top), "tile long, query long, query_id long, vec_id long, score long")

    place = [F.desc("score"), F.col("vec_id")]
    branch = Window.partitionBy("query", F.pmod(F.xxhash64("tile"), F.lit(FAN))).orderBy(*place)
    merged = lists.withColumn("rank", F.row_number().over(branch)).where(F.col("rank") <= top).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*place))
    return merged.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return nearest_vectors(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
