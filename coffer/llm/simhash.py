"""SimHash near-duplicates, found through Golay codewords.

Two documents are linked if their 64-bit fingerprints differ in at most three
bits.  A fingerprint is cut into three segments, which fit into the 23 bits of
the binary Golay code.  Of at most three differing bits, either one segment has
none and another at most one, or each segment has exactly one.  So two linked
fingerprints always share a key made of

* one segment as it is and the codeword near another one, or
* the codewords near all three.

The codeword near a segment tolerates one differing bit as follows.  The code
is perfect: each 23-bit word lies within three bits of exactly one codeword.
If one flipped bit leads to another codeword, both words lie three bits from
their own and four from the other's.  Words with an odd number of ones
therefore list every codeword within four bits (six at most), words with an
even number only their own; of two words one bit apart, one is odd and one is
even, so they meet.

Equal fingerprints are merged before any of this, and only the distinct ones are joined
on their keys and compared.

Defined cases: a null text or one without words has fingerprint zero, which is linked like any
other; extra columns are ignored; a null id takes no part in choosing a group's
smallest id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.components import connected_components
from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize

SEED = 42
#: Widths of the fingerprint's three segments.
SEGMENTS = (22, 21, 21)
#: The Golay code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: So many shingles are counted at once, which bounds the memory of a very long text.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit integer.

    bytes.lower() changes A-Z alone, and bytes.split() cuts at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return prints(text)


@cache
def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns of up to four bits that lead to a codeword.

    Returns the parity of every 12-bit message, and a table of 2,048 x 6
    patterns: the lightest first, absent ones repeat it.
    """

    def remainder(word: np.ndarray) -> np.ndarray:
        word = word.copy()
        for bit in range(22, 10, -1):
            word ^= np.where(word >> bit & 1, GENERATOR << (bit - 11), 0)
        return word

    one = 1 << np.arange(23)
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):  # patterns of one more bit, each above those set so far
        patterns.append(np.concatenate([p | one[one > p] for p in patterns[-1]]))
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight, found in enumerate(patterns):
        for syndrome, pattern in zip(remainder(found), found):
            if weight < 4 or near[syndrome][0].bit_count() == 3:
                near[syndrome].append(int(pattern))
    table = np.array([x + x[:1] * (6 - len(x)) for x in near], np.int64)
    return remainder(np.arange(4096) << 11), table


def segment_codewords(words: np.ndarray) -> np.ndarray:
    """Up to six codeword numbers for each 23-bit word, so that words one bit apart share one.

    Absent entries are -1.
    """
    parity, near = _near_codewords()
    patterns = near[parity[words >> 11] ^ (words & 2047)]
    found = (words[:, None] ^ patterns) >> 11
    odd = np.bitwise_count(words) % 2 == 1
    found[:, 1:][~odd[:, None] | (patterns[:, 1:] == patterns[:, :1])] = -1
    return found


def fingerprint_keys(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays (row, key): fingerprints that differ in up to three bits share a key."""
    values = prints.astype(np.uint64)
    shifts = np.cumsum((0, *SEGMENTS[:-1]))
    segments = [(values >> np.uint64(s)).astype(np.int64) & ((1 << w) - 1) for s, w in zip(shifts, SEGMENTS)]
    codes = [segment_codewords(s) for s in segments]
    kind = 0
    for exact in range(3):
        for near in range(3):
            if near != exact:
                row, k = np.nonzero(codes[near] >= 0)
                yield row, (kind << 40) | (segments[exact][row] << 12) | codes[near][row, k]
                kind += 1
    first, second, third = codes
    for i in range(6):
        for j in range(6):
            for k in range(6):
                row = np.flatnonzero((first[:, i] >= 0) & (second[:, j] >= 0) & (third[:, k] >= 0))
                if len(row):
                    yield row, (kind << 40) | (first[row, i] << 24) | (second[row, j] << 12) | third[row, k]


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs a < b of distinct fingerprints (column print) that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find differences of up to three bits")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for row, key in fingerprint_keys(own.view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row])], ["key", "print"])

    keyed = prints.mapInArrow(keys, "key long, print long")
    left, right = (keyed.select("key", F.col("print").alias(c)) for c in "ab")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # each fingerprint has about 50 keys, so a small table of fingerprints still gives too many to broadcast
    return left.join(right.hint("merge"), (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def _key() -> Column:
    return F.xxhash64("doc_id", "text").alias("key")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, key (a hash of id and text), print (the fingerprint as a
    signed long), root (a fingerprint of the group, the same for all of it)
    and component_id, the smallest id that links reach.
    """
    spark = docs.sparkSession
    printed = materialize(
        spark,
        docs.select("doc_id", _key(), fingerprint(F.col("text"), shingle).alias("print")),
        "simhash-prints",
    )
    prints = materialize(spark, printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(near_fingerprints(prints.select("print"), max_bits))
    # these tables grow with the number of fingerprints, so they are joined by a merge and never broadcast
    linked = prints.join(roots.hint("merge"), prints["print"] == roots["node"], "left")
    grouped = linked.select("print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest.hint("merge"), "root").select("print", "root", "component_id")
    return printed.join(groups.hint("merge"), "print").select("doc_id", "key", "print", "root", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its own columns."""
    found = near_duplicates(docs, shingle, max_bits).groupBy("root", "key")
    found = found.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key", "copies")).alias("first")
    kept = materialize(docs.sparkSession, found.groupBy("root").agg(first).select("first.*"), "simhash-kept")
    rows = docs.select(_key(), F.struct("*").alias("doc"))
    single = rows.join(kept.where("copies = 1"), "key").select("doc.*")
    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return single
    # rows repeated as a whole can't be told apart by their key
    return single.union(rows.join(repeated, "key").dropDuplicates(["key"]).select("doc.*"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of three words and three bits."""
    found = near_duplicates(corpus_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
