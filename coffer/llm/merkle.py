"""A manifest that proves which documents a dataset holds.

Every document is a leaf: a digest of its fields.  For each language the leaves, in order of
their ids, are hashed together two by two until one digest is left, and those of all languages likewise give
the root.  Whoever knows the root can check a single document with the few digests beside its way up.

The trees are stored by content, as records from a digest to the up to 1,024 digests ten levels
below it.  So a tree of a billion leaves is three records deep.  To prove documents,
their requests descend from the root: the digits of a document's rank, to base 1,024, select the child of each record, and
the digests beside that way are collected.  Requests with the same leading digits go as one, so
each record is opened once.  The collected segments, reversed, lead from the leaf to the root.

Ranks come from a range sort and the sizes of its parts, so no task sees a whole language.

Defined cases: nulls have a mark of their own; documents without an id or language come first; rows that
repeat an id are leaves of their own, ordered by digest; a lone document is its own subroot, and a lone subroot the root;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize

#: Levels of hashing between a record's digest and its children.
BITS = 10
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

NODES = "tree string, rank long, digest string, subroot string, path array<struct<sibling: string, left: boolean>>"
PROOFS = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def digest_of(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, some of them changed."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(name) for name in FIELDS]).cast("binary"), 256)


def numbered(rows: DataFrame, by: str) -> DataFrame:
    """Add rank (from 0) within each ``tree`` in the order of column ``by``, then digest; and n, the tree's rows."""
    spark = rows.sparkSession
    # stored before and after the sort: ranges are drawn from a sample, which must not compute the rows again
    rows = materialize(spark, rows, "unranked")
    placed = rows.repartitionByRange("tree", by).sortWithinPartitions("tree", by, "digest")
    placed = materialize(spark, placed.withColumn("place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("shard", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = placed.groupBy("tree", "shard").agg(F.min("place").alias("first"), F.count("*").alias("size")).withColumns({
        "before": F.coalesce(F.sum("size").over(before), F.lit(0)), "n": F.sum("size").over(tree),
    })
    rank = (F.col("place") - F.col("first") + F.col("before")).alias("rank")
    return placed.join(shards, ["tree", "shard"]).select(*rows.columns, rank, "n")


def levels(children: list[str], n: int, bits: int = BITS) -> list[list[str]]:
    """The levels of a record from its children to its digest; the whole tree has ``n`` nodes beside each other."""
    found = [children]
    for _ in range(min(bits, (n - 1).bit_length())):
        found.append([digest_of(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def steps(found: list[list[str]], slot: int) -> list[tuple[str, bool]]:
    """From a child up: the digest beside it ('' if none) and whether that one stands on the left."""
    way = []
    for level in found[:-1]:
        beside = slot ^ 1
        way.append((level[beside] if beside < len(level) else "", beside < slot))
        slot >>= 1
    return way


def fold(digest: str, way: list[tuple[str, bool]]) -> str:
    """The digest at the upper end of a way."""
    for sibling, left in way:
        digest = digest_of(sibling, digest) if left else digest_of(digest, sibling)
    return digest


def _records(nodes: DataFrame, bits: int) -> tuple[list[DataFrame], DataFrame]:
    """Records above ``nodes`` (tree, rank, n, digest), a table for each height, and the top node of every tree."""
    def digests(children: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([levels(c.as_py(), k.as_py(), bits)[-1][0] for c, k in zip(children, n)], pa.string())

    spark, record_digest = nodes.sparkSession, F.arrow_udf(digests, "string")
    widest = nodes.agg(F.max("n")).first()[0] or 0
    heights, tops = [], nodes.where("n = 1").select("tree", "digest")
    while widest > 1:
        child = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        blocks = nodes.where("n > 1").groupBy("tree", F.shiftright("rank", bits).alias("rank"), "n").agg(child["digest"].alias("children"))
        blocks = materialize(spark, blocks.withColumn("digest", record_digest("children", "n")), "merkle-records")
        heights.append(blocks.select("digest", "n", "children"))
        nodes = blocks.select("tree", "rank", F.shiftright(F.col("n") + (1 << bits) - 1, bits).alias("n"), "digest")
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))
        widest = -(-widest >> bits)
    return heights, tops


@dataclass
class Manifest:
    """The records of all trees by height, and the numbered leaves with the columns they came with."""

    bits: int
    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    records: list[DataFrame]
    top_records: list[DataFrame]


def build_manifest(leaves: DataFrame, bits: int = BITS) -> Manifest:
    """The manifest of ``leaves``: lang, doc_id, digest and any other columns but tree, rank and n.

    A record spans ``bits`` levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = numbered(leaves.withColumn("tree", tree), "doc_id")
    records, tops = _records(leaves, bits)
    subroots = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of")
    top_records, roots = _records(subroots, bits)
    root = roots.first()
    return Manifest(bits, root and root["digest"], leaves, subroots, records, top_records)


def _descend(nodes: DataFrame, records: DataFrame, bits: int) -> DataFrame:
    """Replace nodes that have a record by its children; others stay."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                below, n = node.pop("children"), node.pop("n")
                if below is None:
                    yield pa.RecordBatch.from_pylist([node], schema)
                    continue
                found, rows = levels(below, n, bits), []
                for slot, digest in enumerate(below):
                    segment = [{"sibling": s, "left": left} for s, left in reversed(steps(found, slot))]
                    rows.append(node | {"rank": (node["rank"] << bits) + slot, "digest": digest, "path": node["path"] + segment})
                yield pa.RecordBatch.from_pylist(rows, schema)

    step = pa.struct([("sibling", pa.string()), ("left", pa.bool_())])
    schema = pa.schema([
        ("tree", pa.string()), ("rank", pa.int64()), ("digest", pa.string()), ("subroot", pa.string()), ("path", pa.list_(step)),
    ])
    return nodes.join(records, "digest", "left").select(*nodes.columns, "n", "children").mapInArrow(children, NODES)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Proofs of the requested leaves, and whether what is claimed of them leads to the root.

    ``requests`` has tree and rank of a leaf, doc_id, and claimed, the digest that its document has now.
    """
    spark, root, bits = requests.sparkSession, manifest.root, manifest.bits
    nodes = spark.createDataFrame([("", 0, root, None, [])] if root else [], NODES)
    for records in reversed(manifest.top_records):
        nodes = _descend(nodes, records, bits)
    trees = manifest.subroots.select("rank", F.col("of").alias("tree"))
    nodes = nodes.drop("tree").join(trees, "rank").select(
        "tree", F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("subroot"), "path"
    )
    for records in reversed(manifest.records[1:]):
        nodes = _descend(nodes, records, bits)

    slot = F.col("rank").bitwiseAND((1 << bits) - 1).alias("slot")
    wanted = requests.groupBy("tree", F.shiftright("rank", bits).alias("rank")).agg(
        F.collect_list(F.struct(slot, "doc_id", "claimed")).alias("requests")
    )
    if manifest.records:
        nodes = nodes.join(manifest.records[0], "digest", "left")
    else:
        nodes = nodes.withColumns({"n": F.lit(None).cast("long"), "children": F.lit(None).cast("array<string>")})

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PROOFS.split(",")]
        for batch in batches:
            for node in batch.to_pylist():
                found = levels(node["children"] or [node["digest"]], node["n"] or 1, bits)
                above = [(step["sibling"], step["left"]) for step in reversed(node["path"])]
                rows = []
                for request in node["requests"]:
                    way = steps(found, request["slot"]) + above
                    folded = fold(request["claimed"], way)
                    proof = digest_of(*(sibling for sibling, _ in way))
                    leaf = found[0][request["slot"]]
                    rows.append((request["doc_id"], leaf, node["subroot"], root, proof, folded, folded == root))
                types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    joined = wanted.join(nodes, ["tree", "rank"]).select("requests", "digest", "subroot", "path", "n", "children")
    return joined.mapInArrow(proofs, PROOFS)


def run_merkle_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of all documents; one in seven is checked after its length was changed, and must fail."""
    docs = corpus_table(spark, root, "documents")
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select(
        "lang", "doc_id", leaf_digest().alias("digest"), F.when(tampered, leaf_digest(n_chars=F.col("n_chars") + 1)).alias("changed")
    )
    manifest = build_manifest(leaves)
    return prove(manifest, manifest.leaves.withColumn("claimed", F.coalesce("changed", "digest")))
