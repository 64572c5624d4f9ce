"""Exact copies, the filter audit and the Merkle manifest against brute force, on small made-up rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coffer.llm import exact_dedup, filter_audit, merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, row long, place string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with a third of all rows alike, nulls, repeated rows, white space of all kinds and clashing column names."""
    rng = np.random.default_rng(5)
    texts = ["A b\tc", "A  b c", "a b c", " A b c", "A b c ", "", None, "\x0b", " ", "é b", "WORDS " * 250, "x | y", "漢字 🙂"]
    texts += [" ".join(map(str, rng.integers(0, k, 230))) for k in (5, 300, 1000)]
    rows = [(i, f"s{i % 3}", [None, "", "en", "es"][i % 4], i if i % 5 else None, texts[i % len(texts)], 1, "p") for i in range(90)]
    rows += [(1000 - i, "hot", "en", 7, "The same everywhere", 1, "p") for i in range(45)]
    rows += [rows[3], rows[3], (None, None, "en", None, "A b c", 1, "p"), (None, None, None, 3, None, 1, "p"), (7, "s", "zz", 1, "lone", 1, "p")]
    return spark.createDataFrame(rows, SCHEMA)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_equal_brute_force(docs):
    rows, groups = docs.collect(), defaultdict(list)
    for r in rows:
        groups[normal(r.text)].append(r.doc_id)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = exact_dedup.mark_copies(docs, docs.columns).select("doc.*", *exact_dedup.VERDICT).collect()
    want = [(r.doc_id, first[normal(r.text)], len(groups[normal(r.text)]), sha256(normal(r.text).encode()).hexdigest()) for r in rows]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((normal(r.text), str(r.doc_id)) for r in kept.collect()) == sorted((t, str(i)) for t, i in first.items())
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def test_audit_equals_running_every_order(docs, spark):
    marks = [(i, i % 2, i % 3 == 0) for i in range(0, 90, 2)] + [(4, 1, True), (None, 1, True), (5000, 1, True)]
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in marks], "doc_id long, quality int, toxic int")
    good = {i for i, q, _ in marks if q and i is not None}
    toxic = {i for i, _, t in marks if t and i is not None}
    rows, first = docs.collect(), {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    judged = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        failed += "E" * (r.doc_id is not None and first[text] < r.doc_id)
        judged.append((r.lang or "", failed, r.doc_id in good, r.doc_id in toxic))
    want, over_orders = {}, Counter()
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            alive = own
            for step, f in enumerate(order, 1):
                gone = [j for j in alive if f in j[1]]
                alive = [j for j in alive if f not in j[1]]
                over_orders[part, f] += len(gone)
                fails = sum(f in j[1] for j in own)
                want[part, order, step] = (
                    len(alive), len(gone), fails - len(gone), sum(j[1] == f for j in own), sum(j[2] for j in gone), sum(j[3] for j in gone),
                )
    found = filter_audit.audit_filters(docs, labels).collect()
    assert len(found) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == want
    assert all(r.shapley == over_orders[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def runs_above(nodes, place):
    """The top of a tree of ``nodes``, and from one of them up: its run of two, and its place there."""
    way = []
    while len(nodes) > 1:
        way.append((nodes[place & ~1 :][:2], place & 1))
        nodes, place = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], place >> 1
    return nodes[0], way


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_manifest_equals_hashing_all_levels(docs, bits):
    """Small records make trees of many heights."""
    named = docs.where("doc_id is not null")
    changed = F.when(F.col("doc_id") % 3 == 0, merkle.leaf_digest(text=F.concat("text", F.lit("."))))
    manifest = merkle.build_manifest(named.select("lang", "doc_id", merkle.leaf_digest().alias("digest"), changed.alias("changed")), bits)
    requests = manifest.leaves.withColumn("claimed", F.coalesce("changed", "digest"))
    proofs = merkle.prove(manifest, requests).collect()

    def leaf(r, end=""):
        values = (r.doc_id, r.source, r.lang, r.n_chars, None if r.text is None else r.text + end)
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = defaultdict(list)
    for r in named.collect():
        trees[r.lang].append((r.doc_id, leaf(r), leaf(r, ".") if r.doc_id % 3 == 0 else leaf(r)))
    langs = sorted(trees, key=lambda name: (name is not None, name or ""))
    subroots = [runs_above([node for _, node, _ in sorted(trees[lang])], 0)[0] for lang in langs]
    want = []
    for k, lang in enumerate(langs):
        leaves = sorted(trees[lang])
        for i, (name, node, claimed) in enumerate(leaves):
            way = runs_above([n for _, n, _ in leaves], i)[1] + runs_above(subroots, k)[1]
            root, folded = runs_above(subroots, 0)[0], claimed
            for run, place in way:
                folded = digest(*run[:place], folded, *run[place + 1 :])
            beside = digest(*(n for run, place in way for j, n in enumerate(run) if j != place))
            want.append((name, node, subroots[k], root, beside, folded, folded == root))
    assert sorted(map(tuple, proofs)) == sorted(want)
    some = merkle.prove(manifest, requests.where("doc_id in (5, 1000)")).collect()
    assert sorted(map(tuple, some)) == sorted(w for w in want if w[0] in (5, 1000))


def test_manifest_of_one_or_no_document(docs):
    leaves = docs.select("lang", "doc_id", merkle.leaf_digest().alias("digest"))
    for rows, n in ((leaves.where("lang = 'zz'"), 1), (leaves.limit(0), 0)):
        manifest = merkle.build_manifest(rows)
        proofs = merkle.prove(manifest, manifest.leaves.withColumn("claimed", F.col("digest"))).collect()
        assert len(proofs) == n
        assert all(r.verified and r.leaf == r.subroot == r.root and r.proof_sha256 == digest() for r in proofs)
