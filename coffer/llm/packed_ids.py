"""Token ids in files of fixed-width fields.

Each id takes the fewest bits that hold any id of the vocabulary.  Documents
lie in ascending order of their ids, gathered into blocks.  A block is one row
of a Parquet dataset: its shard, how many ids of the shard come before it, its
documents' ids and ends, and the packed fields.  Any range of a block unpacks
with a few numpy calls, and the offsets lead straight to a position or, through Parquet's
own statistics, to a document.

Defined cases: a null text holds the end id only; a null document id comes
first; rows with the same id follow each other in the order of a hash of their texts;
an empty table gives files without blocks, which read back as no documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coffer.llm.byte_bpe import PartEncoder
from coffer.llm.tables import corpus_table, local_table
from coffer.sinks.workspace import new_location

#: A block is closed once it has so many ids; also the number of ids packed at a time (a multiple of 8).
BLOCK_IDS = 1 << 16

BLOCKS = (
    "shard int, start long, n_ids long, width int, first_doc long, last_doc long,"
    " doc_ids array<long>, ends array<long>, fields binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Unsigned 32-bit integers as fields of ``width`` bits, lowest bits first."""
    parts = []
    for at in range(0, len(ids), BLOCK_IDS):
        octets = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        if width % 8 == 0:
            parts.append(octets[:, : width // 8].tobytes())
            continue
        bits = np.unpackbits(octets[:, : (width + 7) // 8], axis=1, bitorder="little")[:, :width]
        parts.append(np.packbits(bits, bitorder="little").tobytes())
    return b"".join(parts)


def unpack(fields: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to ``end`` (exclusive) of packed fields."""
    out = np.zeros((end - start, 4), np.uint8)
    for at in range(start, end, BLOCK_IDS):
        upto = min(at + BLOCK_IDS, end)
        skipped = at * width // 8
        octets = np.frombuffer(fields, np.uint8, (upto * width + 7) // 8 - skipped, skipped)
        if width % 8 == 0:
            out[at - start : upto - start, : width // 8] = octets.reshape(-1, width // 8)
            continue
        bits = np.unpackbits(octets, bitorder="little")[at * width - 8 * skipped :][: (upto - at) * width]
        found = np.packbits(bits.reshape(-1, width), axis=1, bitorder="little")
        out[at - start : upto - start, : found.shape[1]] = found
    return out.view("<u4").ravel()


def tokenizer_encoder(model: Tokenizer) -> PartEncoder:
    """An encoder by a byte-level tokenizer, which gets all new parts of a text at once.

    Parts of a space and a word are encoded in one string, as they are cut apart
    there anyway; the lengths of the tokens tell where each one ends.
    """
    sizes = np.zeros(model.get_vocab_size(), np.int64)
    for token, i in model.get_vocab().items():
        sizes[i] = len(token)  # byte-level tokens have a letter for each byte

    def encode_parts(parts: list[str]) -> list[bytes]:
        joined = [part for part in parts if part[0] == " " and part[-1].isalpha()]
        others = [part for part in parts if not (part[0] == " " and part[-1].isalpha())]
        parts[:] = joined + others
        ids = np.array(model.encode("".join(joined), add_special_tokens=False).ids, np.int64)
        cuts = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(part.encode()) for part in joined])) * 4 + 4
        packed, cuts = ids.astype("<u4").tobytes(), cuts.astype(int).tolist()
        found = [packed[a:b] for a, b in zip([0, *cuts], cuts)]
        return found + [np.array(model.encode(part, add_special_tokens=False).ids, "<u4").tobytes() for part in others]

    return PartEncoder(encode_parts)


@cache
def _encoder(tokenizer: str) -> tuple[PartEncoder, int]:
    """The encoder of a tokenizer's description, and the bits that its ids need."""
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    return tokenizer_encoder(model), max(1, (model.get_vocab_size() - 1).bit_length())


def write_packed(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode all texts, each followed by ``end_id``, and write them as packed blocks to ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = _encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        shard, start, names, parts, ends = TaskContext.get().partitionId(), 0, [], [], [0]

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            known = [n for n in names if n is not None]
            row = {
                "shard": shard, "start": start, "n_ids": len(ids), "width": width,
                "first_doc": known[0] if known else None, "last_doc": known[-1] if known else None,
                "doc_ids": names, "ends": ends[1:], "fields": pack(ids, width),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                names.append(name)
                parts.append(ids)
                ends.append(ends[-1] + len(ids) // 4)
                if ends[-1] >= BLOCK_IDS:
                    yield block()
                    start, names, parts, ends = start + ends[-1], [], [], [0]
        if names:
            yield block()

    longs = pa.list_(pa.int64())
    schema = pa.schema([
        ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
        ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", longs), ("ends", longs), ("fields", pa.binary()),
    ])
    order = ["doc_id", "tie"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    rows.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a packed dataset.

    Returns doc_id, start (the ids of all documents before it), n_tokens and
    ids, packed as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # one row per shard, so that every block knows its place in the whole
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).orderBy("shard").collect()
    before = list(accumulate((s["n_ids"] for s in shards), initial=0))[:-1]
    places = local_table(
        spark, {"shard": [s["shard"] for s in shards], "before": before}, {"shard": pa.int32(), "before": pa.int64()}
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, width, names, ends, fields = (column[k].as_py() for column in batch.columns)
                ids = unpack(fields, width, 0, ends[-1])
                cuts = [0, *ends]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int64()),
                        pa.array([start + a for a in cuts[:-1]], pa.int64()),
                        pa.array([b - a for a, b in zip(cuts, ends)], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(places, "shard").select(
        (F.col("start") + F.col("before")).alias("start"), "width", "doc_ids", "ends", "fields"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's description; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def run_packed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed ids, read them back, and give each one's place and checksum."""
    path = new_location(spark, "packed-ids")
    write_packed(corpus_table(spark, root, "documents"), read_tokenizer(), path)
    return read_packed(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
