"""Scoring texts by a Katz backoff model of word triples, pairs and single words.

The model gives a word after two others its discounted share of what followed
them in training.  A triple that training doesn't hold twice falls back to the pair of its last
two words, and an unseen pair to the word alone, each times a weight of the words before
that makes all probabilities after them sum to one.  Rare counts are discounted by Good and Turing's
estimate; triples seen once are left out, as they say little and are most of all triples.

Corpora hold far too many pairs for one table in memory, and far too many
tokens to join each one by itself.  So texts are gathered into chunks, and each
chunk asks for every distinct word, pair or triple just once.  The counts lie in parts
by a hash of what is counted.  A part gets the keys of all chunks, adds up what they
counted in training, and answers each chunk in the order of its keys.  That happens
three times: for words and pairs; for triples and the weights of words; and for the
weights of pairs.  A triple is asked for only if training holds both its pairs twice.  No word, pair
or triple, however common, brings a part more than one key from each chunk.

Defined cases: a null text is scored like an empty one, which is an end token only;
words that training never saw share the probability of one unknown word; a
document without an id belongs to training; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.llm.tables import corpus_table
from coffer.sinks.workspace import materialize

#: Tokens of a chunk (a longer text makes a longer one), and of the corpus for each part.
CHUNK_TOKENS = 1 << 20
PART_TOKENS = 1 << 20
#: Counts up to this one are discounted.
RARE = 5
#: Bits of a word's hash, and of a key beyond those that name its part.  Two of a part's million keys meet by chance once in 500 parts.
WORD_BITS, KEY_BITS = 56, 48

CHUNKS = "chunk long, doc_ids array<long>, held array<boolean>, sizes array<long>, words binary, tokens binary"
ASKED = "part int, step string, chunk long, keys binary, counts binary, extra binary"
ANSWERS = "chunk long, part int, step string, answer binary"


def _planes(values: np.ndarray) -> bytes:
    """An array compressed as all its first bytes, then all second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3)


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


class Numbers(dict):
    """Words by number, in order of appearance; number 0 is the end of a text."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as numbered words, each followed by an end token, with a hash of every distinct word."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = total = 0
        numbers, ids, held, sizes, tokens = Numbers({b"": 0}), [], [], [], []

        def chunk() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh64_intdigest(word, 1) for word in numbers], np.uint64)
            hashes &= np.uint64(2**64 - 2 ** (64 - WORD_BITS))
            row = {
                "chunk": (TaskContext.get().partitionId() << 32) + made, "doc_ids": ids, "held": held, "sizes": sizes,
                "words": _planes(hashes), "tokens": _planes(np.concatenate(tokens)),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, is_held, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = (text.as_py() or "").encode().lower().split()
                words.append(b"")
                ids.append(name)
                held.append(is_held)
                sizes.append(len(words))
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                total += len(words)
                if total >= CHUNK_TOKENS:
                    yield chunk()
                    made, total = made + 1, 0
                    numbers, ids, held, sizes, tokens = Numbers({b"": 0}), [], [], [], []
        if ids:
            yield chunk()

    schema = pa.schema([
        ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
        ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary()),
    ])
    return docs.mapInArrow(gather, CHUNKS)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Chunk:
    """A chunk's arrays, and the order in which its keys are dealt to the parts."""

    def __init__(self, row: dict, parts: int):
        self.id, self.doc_ids, self.held = row["chunk"], row["doc_ids"], row["held"]
        self.sizes = np.array(row["sizes"])
        self.words = _from_planes(row["words"], "u8")
        self.tokens = _from_planes(row["tokens"], "u4").astype(np.int64)
        self.training = np.repeat(~np.array(row["held"], bool), self.sizes)
        self.parts = parts
        self.spare = np.uint64(max(64 - KEY_BITS - (parts - 1).bit_length(), 0))

    def pairs(self) -> None:
        """The distinct pairs: first and second word, key, and which pair each token ends."""
        before = np.concatenate(([0], self.tokens[:-1]))
        codes, self.pair_of = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(codes, len(self.words))
        self.pair_keys = _mixed(self.words[self.first], self.words[self.second])

    def triples(self, pair_counts: np.ndarray) -> None:
        """The distinct triples that training may hold twice, as it does both their pairs.

        Sets their keys, first and last pair, the tokens that end one, and which one each of these
        ends; also the pairs whose weight matters, because something may have followed them twice.
        """
        often = pair_counts[self.pair_of] > 1
        self.ends = np.flatnonzero(often[1:] & often[:-1] & (self.tokens[:-1] > 0)) + 1
        codes, self.triple_of = np.unique(
            self.pair_of[self.ends - 1] * len(self.words) + self.tokens[self.ends], return_inverse=True
        )
        self.first_pair, last = np.divmod(codes, len(self.words))
        self.last_pair = np.zeros(len(codes), np.int64)
        self.last_pair[self.triple_of] = self.pair_of[self.ends]
        self.triple_keys = _mixed(self.pair_keys[self.first_pair], self.words[last])
        self.weighted = np.flatnonzero((pair_counts > 1) & (self.second > 0))

    def _dealt(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the keys, and where each part starts in it; a part is a range of keys."""
        order = np.argsort(keys)
        edges = np.array([part * 2**64 // self.parts for part in range(self.parts)], np.uint64)
        return order, np.append(np.searchsorted(keys[order], edges), len(keys))

    def trained(self, of: np.ndarray, keys: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How often each key occurs in training, if the tokens ``at`` these places have the keys ``of``."""
        return np.bincount(of[self.training[at]], minlength=len(keys)).astype(np.uint64)

    def ask(self, step: str, keys: np.ndarray, counts: np.ndarray, extra: np.ndarray | None = None) -> Iterator[dict]:
        """A row for each part that holds some of the keys, which are sent in order as the gaps between them."""
        order, cuts = self._dealt(keys)
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                own = order[a:b]
                yield {
                    "part": part, "step": step, "chunk": self.id, "counts": _planes(counts[own]),
                    "keys": _planes(np.diff(keys[own] >> self.spare, prepend=np.uint64(0))),
                    "extra": None if extra is None else _planes(extra[own]),
                }

    def answers(self, keys: np.ndarray, replies: dict[int, bytes], kind: str) -> np.ndarray:
        """What the parts answered, in the order of ``keys``."""
        order, cuts = self._dealt(keys)
        found = np.zeros(len(keys), kind)
        for part, answer in replies.items():
            found[order[cuts[part] : cuts[part + 1]]] = _from_planes(answer, kind)
        return found


ASKED_SCHEMA = pa.schema([
    ("part", pa.int32()), ("step", pa.string()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
    ("extra", pa.binary()),
])


def _answered(asked: DataFrame, name: str) -> DataFrame:
    """Each part's answers to the chunks, and a row without a chunk that sums up the part.

    For counts, the answer is twice the count in training, plus one for the
    first chunk that asks.  Where chunks send shares (see _shares), it is the backoff weight.
    """

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.cumsum(_from_planes(r["keys"], "u8"), dtype=np.uint64) for r in rows]
        ends = np.cumsum([len(k) for k in keys])
        known, first, where = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        counts = np.concatenate([_from_planes(r["counts"], "u8") for r in rows]).astype(np.float64)
        if rows[0]["extra"] is not None:
            extra = np.concatenate([_from_planes(r["extra"], "f8").reshape(-1, 2) for r in rows])
            kept, lower = (np.bincount(where, extra[:, i]) for i in (0, 1))
            answer = _weights(counts[first], kept, lower)[where].astype("f4")
            summary = np.zeros(0)
        else:
            totals = np.bincount(where, counts).astype(np.uint64)
            answer = 2 * totals[where]
            answer[first] += 1
            summary = np.concatenate((
                [totals.sum(), np.count_nonzero(totals)], np.bincount(np.minimum(totals, RARE + 2).astype(np.int64), minlength=RARE + 3)
            )).astype(np.float64)
        own = {"part": rows[0]["part"], "step": rows[0]["step"]}
        out = [{**own, "chunk": r["chunk"], "answer": _planes(answer[b - len(k) : b])} for r, k, b in zip(rows, keys, ends)]
        return pa.Table.from_pylist([*out, {**own, "chunk": None, "answer": summary.tobytes()}], schema)

    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("step", pa.string()), ("answer", pa.binary())])
    answered = asked.groupBy("part", "step").applyInArrow(merge, ANSWERS)
    return materialize(asked.sparkSession, answered, f"katz-{name}")


def _weights(count: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Backoff weights of words or pairs with a count, from the discounted counts and lower probabilities of their followers.

    What is followed by frequent words only leaves nothing over; it counts as
    followed once more by something unseen, and its weight is negative to say so.
    """
    left = count - kept
    none = left <= 1e-9 * count
    weight = np.where(none, 1.0, left) / np.where(none, count + 1, np.maximum(count, 1)) / np.maximum(1 - lower, 1e-12)
    return np.where(count == 0, 1.0, np.where(none, -weight, weight))


@dataclass(frozen=True)
class Totals:
    """Tokens and distinct keys in training, and the discount of each count up to RARE."""

    tokens: float
    distinct: float
    discounts: tuple[float, ...]

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """The counts less their discounts."""
        factors = np.array([0.0, *self.discounts, 1.0])
        return counts * factors[np.minimum(counts, RARE + 1).astype(np.int64)]


def good_turing(of: list[float]) -> tuple[float, ...]:
    """Discount factors for counts 1 to RARE, from how many keys have each count (``of[r]``).

    Where too few counts allow no estimate between 0 and 1, half a count is taken off.
    """
    out = []
    common = (RARE + 1) * of[RARE + 1] / of[1] if of[1] else 1.0
    for r in range(1, RARE + 1):
        factor = ((r + 1) * of[r + 1] / (r * of[r]) - common) / (1 - common) if of[r] and common < 1 else 0.0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return tuple(out)


def _summary(answered: DataFrame, step: str) -> np.ndarray:
    """Tokens, distinct keys and how many keys have each count, added up over one short row for each part."""
    rows = answered.where((F.col("step") == step) & F.col("chunk").isNull()).select("answer").collect()
    return np.sum([np.frombuffer(r["answer"]) for r in rows], axis=0) if rows else np.zeros(RARE + 5)


def _pair_totals(answered: DataFrame) -> Totals:
    tokens, distinct, *of = _summary(answered, "pair").tolist()
    return Totals(tokens, distinct, good_turing(of))


def _triple_totals(answered: DataFrame, tokens: int) -> Totals:
    """Totals of the triples that training holds twice or more, given how many ``tokens`` end one.

    Not every triple seen once was asked for, but all others were, so those seen once are the rest.
    """
    asked, _, *of = _summary(answered, "triple").tolist()
    of[1] = tokens - (asked - of[1])
    return Totals(tokens, sum(of[2:]), (0.0, *good_turing(of)[1:]))


@dataclass(frozen=True)
class WordModel:
    """Probabilities of single words, which sum to one with that of the unknown word."""

    totals: Totals
    known: float
    unknown: float

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.totals.discounted(counts) * self.known, self.unknown)


def _word_model(answered: DataFrame) -> WordModel:
    tokens, distinct, *of = _summary(answered, "word").tolist()
    totals = Totals(tokens, distinct, good_turing(of))
    taken = sum((1 - d) * r * of[r] for r, d in enumerate(totals.discounts, 1))
    unknown = max(taken, 1.0) / (totals.tokens + (taken < 1))
    return WordModel(totals, (1 - unknown) / max(totals.tokens - taken, 1.0), unknown)


def _backed_off(totals: Totals, seen: np.ndarray, before: np.ndarray, weight: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of words ``seen`` so often after something with the count ``before``, or its weight times the ``lower`` ones."""
    kept = totals.discounted(seen)
    return np.where(kept > 0, kept / np.maximum(before + (weight < 0), 1), np.abs(weight) * lower)


def _shares(totals: Totals, answer: np.ndarray, before: np.ndarray, lower: np.ndarray, size: int) -> np.ndarray:
    """Discounted counts and lower probabilities of what follows each of ``size`` words or pairs.

    Each follower is added by the first chunk that asked for it, so that all chunks together add it once.
    """
    kept = totals.discounted(answer >> np.uint64(1))
    own = np.flatnonzero((answer & np.uint64(1) == 1) & (kept > 0))
    return np.stack([np.bincount(before[own], values[own], size) for values in (kept, lower)], axis=1)


def _ask_counts(chunks: DataFrame, parts: int) -> DataFrame:
    """The distinct words and pairs of every chunk, with their counts in training."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                chunk = Chunk(batch.slice(k, 1).to_pylist()[0], parts)
                chunk.pairs()
                for step, keys, of in (("word", chunk.words, chunk.tokens), ("pair", chunk.pair_keys, chunk.pair_of)):
                    yield pa.RecordBatch.from_pylist(list(chunk.ask(step, keys, chunk.trained(of, keys))), ASKED_SCHEMA)

    return chunks.mapInArrow(ask, ASKED)


class Replies:
    """What the parts answered to one chunk, by step."""

    def __init__(self, chunk: Chunk, rows: list[dict]):
        self.chunk = chunk
        self.by_step: dict[str, dict[int, bytes]] = defaultdict(dict)
        for r in rows:
            self.by_step[r["step"]][r["part"]] = r["answer"]
        self.words = self.counts("word", chunk.words)
        self.pairs = self.counts("pair", chunk.pair_keys)

    def answers(self, step: str, keys: np.ndarray, kind: str) -> np.ndarray:
        return self.chunk.answers(keys, self.by_step[step], kind)

    def counts(self, step: str, keys: np.ndarray) -> np.ndarray:
        return self.answers(step, keys, "u8") >> np.uint64(1)

    def pair_probability(self, words: WordModel, pairs: Totals) -> np.ndarray:
        """The probability of each distinct pair's second word after its first."""
        first, second = self.chunk.first, self.chunk.second
        weight = self.answers("word weight", self.chunk.words, "f4")[first].astype(np.float64)
        return _backed_off(pairs, self.pairs, self.words[first], weight, words.probability(self.words[second]))


def _with_answers(
    chunks: DataFrame, answered: list[DataFrame], parts: int, finish: Callable[[Chunk, Replies], pa.Table], schema: str
) -> DataFrame:
    """Call ``finish`` with every chunk and the answers it got, and make a table of what it returns."""
    answers = answered[0]
    for more in answered[1:]:
        answers = answers.union(more)

    def meet(own: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(own.to_pylist()[0], parts)
        chunk.pairs()
        return finish(chunk, Replies(chunk, replies.to_pylist()))

    grouped = answers.where("chunk is not null").groupBy("chunk")
    return chunks.groupBy("chunk").cogroup(grouped).applyInArrow(meet, schema)


def score_texts(docs: DataFrame, is_held: Column) -> DataFrame:
    """Score all texts by a model of those for which ``is_held`` isn't true.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (single words with one added to each count) and
    score, both as log10 of the text's probability.
    """
    spark = docs.sparkSession
    held = F.coalesce(is_held, F.lit(False)).alias("held")
    chunks = materialize(spark, _chunks(docs.select("doc_id", held, "text")), "katz-chunks")
    tokens, texts = chunks.select(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)),
        F.sum(F.size(F.filter("held", lambda h: ~h))),
    ).first()
    parts = -(-(tokens or 0) // PART_TOKENS) or 1

    counted = _answered(_ask_counts(chunks, parts), "counts")
    words, pairs = _word_model(counted), _pair_totals(counted)

    def ask_triples(chunk: Chunk, replies: Replies) -> pa.Table:
        """Ask for triples, and for the weights of words, given what this chunk knows of their followers."""
        chunk.triples(replies.pairs)
        lower = words.probability(replies.words[chunk.second])
        shares = _shares(pairs, replies.answers("pair", chunk.pair_keys, "u8"), chunk.first, lower, len(chunk.words))
        counts = chunk.trained(chunk.triple_of, chunk.triple_keys, chunk.ends)
        rows = [*chunk.ask("triple", chunk.triple_keys, counts), *chunk.ask("word weight", chunk.words, replies.words, shares)]
        return pa.Table.from_pylist(rows, ASKED_SCHEMA)

    tripled = _answered(_with_answers(chunks, [counted], parts, ask_triples, ASKED), "triples")
    triples = _triple_totals(tripled, int(words.totals.tokens) - (texts or 0))

    def ask_weights(chunk: Chunk, replies: Replies) -> pa.Table:
        """Ask for the weights of pairs, given what this chunk knows of their followers."""
        chunk.triples(replies.pairs)
        lower = replies.pair_probability(words, pairs)[chunk.last_pair]
        answer = replies.answers("triple", chunk.triple_keys, "u8")
        shares = _shares(triples, answer, chunk.first_pair, lower, len(chunk.pair_keys))[chunk.weighted]
        rows = chunk.ask("pair weight", chunk.pair_keys[chunk.weighted], replies.pairs[chunk.weighted], shares)
        return pa.Table.from_pylist(list(rows), ASKED_SCHEMA)

    weights = _answered(_with_answers(chunks, [counted, tripled], parts, ask_weights, ASKED), "weights")

    def scores(chunk: Chunk, replies: Replies) -> pa.Table:
        chunk.triples(replies.pairs)
        found = replies.pair_probability(words, pairs)[chunk.pair_of]
        weight = np.ones(len(chunk.pair_keys))
        weight[chunk.weighted] = replies.answers("pair weight", chunk.pair_keys[chunk.weighted], "f4")
        seen = np.zeros(len(chunk.tokens), np.uint64)
        seen[chunk.ends] = replies.counts("triple", chunk.triple_keys)[chunk.triple_of]
        later = np.flatnonzero(chunk.tokens[:-1] > 0) + 1  # a text's first word has no pair before it
        before = chunk.pair_of[later - 1]
        found[later] = _backed_off(triples, seen[later], replies.pairs[before], weight[before], found[later])
        base = np.log10((replies.words + 1.0) / (words.totals.tokens + words.totals.distinct + 1))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        n = len(chunk.sizes)
        return pa.table({
            "doc_id": pa.array(chunk.doc_ids, pa.int64()),
            "held_out": pa.array(chunk.held, pa.bool_()),
            "n_tokens": chunk.sizes,
            "n_known": np.add.reduceat((replies.words > 0)[chunk.tokens].astype(np.int64), starts),
            "train_tokens": np.full(n, int(words.totals.tokens)),
            "base_score": np.add.reduceat(base[chunk.tokens], starts),
            "score": np.add.reduceat(np.log10(found), starts),
        })

    return _with_answers(
        chunks, [counted, tripled, weights], parts, scores,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model of six in seven of them."""
    return score_texts(corpus_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
