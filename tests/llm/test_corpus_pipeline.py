"""Every stage of the corpus pipeline on made-up documents, and the whole of it."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = "\n".join(prose(5000 + i, 20) for i in range(4))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose from three sources with exact and near copies, a shared passage, junk, nulls and a clashing column name."""
    texts = {i: prose(i, 120) for i in range(60)}
    texts |= {100: texts[1], 101: texts[2] + " again", 102: f"{prose(102, 80)}\n{PASSAGE}", 103: f"{prose(103, 80)}\n{PASSAGE}"}
    texts |= {200: "%% ## && " * 40, 201: None, 202: "", 203: "too short"}
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, removed_lines long")


def texts(frame):
    return {r["doc_id"]: r["text"] for r in frame.collect()}


def test_poor_documents_go(spark, docs):
    kept = STAGES["quality rules"](spark, docs, "")
    assert kept.columns == docs.columns and set(texts(kept)) == set(texts(docs)) - {200, 201, 202, 203}


def test_repeated_lines_go_but_for_the_first_place(spark, docs):
    left = STAGES["line dedup"](spark, docs, "")
    assert left.columns == docs.columns
    found, before = texts(left), texts(docs)
    assert found[102] == before[102] and found[103] == prose(103, 80)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) and r["removed_lines"] == 7 for r in left.collect())


def test_one_of_each_near_duplicate_group_stays(spark, docs):
    kept = STAGES["near-duplicates"](spark, docs, "")
    assert kept.columns == docs.columns
    found = set(texts(kept))
    assert {1, 2, 30} <= found and 100 not in found and len(found & {201, 202}) <= 1


def test_sources_reach_their_shares(spark, docs):
    mixed = STAGES["source mix"](spark, docs, "")
    words = {}
    for r in mixed.collect():
        words[r["source"]] = words.get(r["source"], 0) + len((r["text"] or "").split())
    assert mixed.columns == docs.columns and words["s0"] > words["s1"] > words["s2"]


def test_whole_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r["exact"] and r["n_tokens"] > 0 for r in tokens)
    found = {r["doc_id"] for r in tokens}
    assert not found & {100, 200, 201, 202, 203}
    assert {i for i in range(60) if i % 3 == 0} <= found  # the source with the largest share
