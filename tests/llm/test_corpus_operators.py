"""Corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coffer.llm import byte_bpe, html_content, language_id, line_dedup, mixing, packed_ids, quality, simhash, vector_search

WORDS = "the of and harbour winter letters carry stone under bright morning slowly village paper answer river".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, empty texts, repeated rows and a clashing extra column."""
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, prose(1), "en", "s0") for i in range(20)]
    rows += [(200, prose(2, 300), "en", None), (201, prose(2, 300) + " Extra", "en", "s1")]
    rows += [(300, None, None, None), (301, "", "en", "s1"), (302, " \n\t", None, "s2"), (None, "no id here", "en", "s1")]
    rows += [(5, prose(5), "en", "s2")] * 2 + [(400, "one two", "xx", "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("key", F.lit("k"))


def empty(docs):
    return docs.limit(0)


def test_mix_meets_targets_and_repeats_itself(docs):
    report = mixing.mix_report(docs, mixing.cycled_weights).collect()
    again = mixing.mix_report(docs.repartition(5), mixing.cycled_weights).collect()
    assert sorted(map(str, report)) == sorted(map(str, again))
    assert len(report) == docs.count()
    for source in {r["source"] for r in report}:
        own = [r for r in report if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        largest = max(Counter(r["doc_id"] for r in own).values()) * max(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= largest
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    mixed = mixing.mix_sources(docs, mixing.cycled_weights)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["times"] for r in report)
    assert mixing.mix_sources(empty(docs), mixing.cycled_weights).count() == 0


def test_smaller_mixes_lie_in_larger_ones(docs):
    small, large = (mixing.mix_report(docs, mixing.cycled_weights, share).collect() for share in (0.3, 0.6))
    times = {str((r["doc_id"], r["source"], r["size"])): r["times"] for r in large}
    assert all(r["times"] <= times[str((r["doc_id"], r["source"], r["size"]))] for r in small)


def test_budget_is_shared_again_above_limits():
    assert mixing.share_budget(100, [5, 2, 1], [30, 300, 300]) == pytest.approx([30, 140 / 3, 70 / 3])
    assert mixing.share_budget(10, [1, 1], [0, 5]) == [0, 5]


def test_passages_are_removed_but_for_their_first_place(spark):
    passage = "\n".join(prose(1000 + i, 15) for i in range(8))
    rows = [(1, f"{prose(1)}\n{passage}\n{prose(2)}"), (2, f"{prose(3)}\n{prose(4)}\n{passage}"), (3, prose(5)), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_dedup.cut_repeated_chunks(frame).select("doc.*", "removed_lines").collect()}
    texts = dict(rows)
    assert all(found[i]["text"] == texts[i] for i in (1, 3, 4, 5))
    assert found[2]["removed_lines"] >= 5 and found[2]["text"].startswith(f"{prose(3)}\n{prose(4)}")
    assert line_dedup.cut_repeated_chunks(frame.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [[60], [30, 30], [1, 59], [30, 30, 30], [25] * 4, [60, 3, 3], [3] * 20, [1] * 51])
def test_short_passages_are_removed_whatever_stands_around_them(spark, sizes):
    # made-up words of few letters, so that no line is long by its characters
    rng = random.Random(len(sizes))
    passage = "\n".join(" ".join(rng.choices("abcdefgh", k=n)) for n in sizes)
    rows = [(i, f"{prose(2000 + i, 20)}\n{passage}\n{prose(3000 + i, 20)}") for i in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = dict(line_dedup.cut_repeated_chunks(frame).select("doc.doc_id", "doc.text").collect())
    assert found == {i: text if i == 0 else text.replace(f"{passage}\n", "") for i, text in rows}


def repeated(words: list[str]) -> int:
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_quality_measures_and_verdicts(docs, spark):
    junk = [(900 + i, " ".join(w + "%%%" for w in prose(i).split()), "en", "s0", "k") for i in range(5)]
    junk += [(950, "same words come back again " * 20, "en", "s0", "k")]
    frame = docs.union(spark.createDataFrame(junk, docs.schema))
    references = quality.language_references(frame)
    judged = quality.judge(frame, references).select("doc.*", "n_words", "n_repeat_words", "word_chars", "kept").collect()
    for r in judged:
        words = (r["text"] or "").split()
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), repeated(words))
        assert r["kept"] == (len(words) >= 10 and (r["doc_id"] or 0) < 900)
    kept = quality.keep_good_documents(frame)
    assert kept.columns == docs.columns and kept.count() == sum(r["kept"] for r in judged)
    assert quality.keep_good_documents(empty(docs)).count() == 0


@pytest.mark.parametrize("texts", [["a", "A", "."], ["%% $$ ##" * 50]])
def test_small_languages_are_no_reference(spark, docs, texts):
    """Made-up junk in a language of its own can't vouch for itself, nor for others."""
    assert quality.language_references(spark.createDataFrame([(t, "zz") for t in texts], "text string, lang string")) == []
    junk = spark.createDataFrame([(900 + i, "%%% ### && " * 30 + str(i), lang, "s", "k") for i, lang in enumerate(["zz", "en"])], docs.schema)
    frame = docs.union(junk)
    references = quality.language_references(frame)
    assert len(references) == 1
    assert [r["kept"] for r in quality.judge(frame.where("doc_id >= 900"), references).select("kept").collect()] == [False] * 2


def test_divergences_equal_a_direct_computation(docs):
    (reference,) = quality.language_references(docs)

    def distance(p, q):
        middle = [(a + b) / 2 for a, b in zip(p, q)]
        return np.sqrt(max(0, sum(x * np.log2(x / m) / 2 for side in (p, q) for x, m in zip(side, middle) if x > 0)))

    for r in quality.judge(docs, [reference]).select("doc.text", "class_distance", "word_distance", "n_symbols", "n_dup_lines").collect():
        text = r["text"] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        if not text:
            continue
        bands = [sum(w in band for w in words) / max(1, len(words)) for band in reference.words]
        assert r["word_distance"] == pytest.approx(distance([*bands, 1 - sum(bands)], reference.bands), abs=1e-6)
        marks = [c for c in text if not (c.isalnum() and not c.isupper()) and not c.isspace()]
        capitals, sentence = sum(c.isupper() for c in marks), sum(c in ".,;:!?'\"()-" for c in marks)
        shares = [len(text) - len(marks), capitals, sentence, len(marks) - capitals - sentence]
        assert r["class_distance"] == pytest.approx(distance([n / len(text) for n in shares], reference.classes), abs=1e-6)


def test_near_fingerprints_always_share_a_key():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    near = prints.copy()
    for _ in range(3):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64)
    keys = [[set() for _ in prints] for _ in range(2)]
    for side, values in zip(keys, (prints, near)):
        for rows, found in simhash.fingerprint_keys(values):
            for row, key in zip(rows.tolist(), found.tolist()):
                side[row].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_keys_of_few_fingerprints_are_not_broadcast(spark, capsys):
    simhash.near_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("print"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_fingerprints_are_not_broadcast(docs, capsys):
    simhash.near_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_equal_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["print"] for r in rows}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    for r in rows:
        assert r["component_id"] == min((x["doc_id"] for x in rows if x["print"] in group[r["print"]] and x["doc_id"] is not None), default=None)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(empty(docs)).count() == 0


TEXTS = ["", "It's  2 o'clock,\t\n\n ok\x0b!", "naïve café — 12½ 漢字 🙂🙂", "<|endoftext|> a", "\x00\x1c  x", "w" * 5000, " lead", "trail  "]


def test_bpe_equals_its_own_library_and_decodes():
    vocabulary = byte_bpe.read_vocabulary()
    tokens = byte_bpe.ranked_tokens(vocabulary)
    known = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoder = byte_bpe.sentencepiece_encoder(tokens)
    for text in [*TEXTS, prose(1)]:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == known.encode_ordinary(text)
        assert byte_bpe.decode(packed, tokens) == text.encode()


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_fields_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 70_003, dtype=np.uint64).astype(np.uint32)
    fields = packed_ids.pack(ids, width)
    assert len(fields) == -(-len(ids) * width // 8)
    assert (packed_ids.unpack(fields, width, 0, len(ids)) == ids).all()
    assert (packed_ids.unpack(fields, width, 1234, 69_001) == ids[1234:69_001]).all()


def test_packed_dataset_reads_back_in_order(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(50, None), (3, "again")]
    path = str(tmp_path / "ids")
    packed_ids.write_packed(spark.createDataFrame(rows, "doc_id long, text string"), packed_ids.read_tokenizer(), path)
    found = packed_ids.read_packed(spark, path).orderBy("start").collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    want = sorted((i, [*model.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows)
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want
    assert [r["doc_id"] for r in found] == [i for i, _ in want]
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()


PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a> <a>News</a></nav>"
    "<div class='cookie-notice'>We use cookies for you</div><{0}><h1>A title</h1><p>Tea &amp; bread<br>for <b>two</b>"
    "<p>More words follow here today.</{0}><section class=comments><p>So nice a post</section><footer>&copy; me</footer>"
)


def test_main_text_of_marked_and_unmarked_pages(spark):
    rows = [(1, PAGE.replace("{0}", "article")), (2, PAGE.replace("{0}", "div")), (3, None), (4, ""), (5, "<p>"), (6, "<nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    texts = pages.select("page_id", html_content.extract_text(F.col("html"), html_content.learn_weights(pages)).alias("text"))
    want = "A title\n\nTea & bread for two\n\nMore words follow here today."
    assert dict(texts.collect()) == {1: want, 2: want, 3: "", 4: "", 5: "", 6: ""}


@pytest.mark.parametrize("page", [
    "<head><title>T</title><meta charset=utf-8><script>'<p>'</script><body>{0}",
    "<html><head><meta charset=utf-8><title>T</title>{0}",
    "<html><head><title>T</head><body>{0}",
    "<title>T</title>{0}",
    "<svg class='x' />{0}",
    "<p class=notice>Old<p>{0}",
    "<div><p class=notice>Old <b>one</b></div>{0}",
    "<ul><li class=menu>Old<ul><li>one</ul>two</ul>{0}",
    "<ul><li class=menu>Old<li>{0}</ul>",
    "<dl><dt class=menu>Old<dd>{0}</dl>",
    "<table><tr class=menu><td>Old<tr><td>{0}</table>",
    "<table><tr><td class=menu>Old<table><tr><td>one</table><td>{0}</table>",
])
def test_main_text_where_end_tags_are_left_out(page):
    weights = {"word": 1.0, "outside word": -1.0}
    assert html_content.main_text(page.replace("{0}", "<p>Tea and bread<p>for two"), weights) == "Tea and bread\n\nfor two"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{0}",
    "<body><div class='site no-sidebar'><nav>Home</nav>{0}</div>",
    "<body class=header-fixed><form id=search-all>{0}</form>",
    "<body>{0}<section class=comments><article><p>So nice</article><article><p>Me too</article></section>",
    "<body><article>{0}</article><div id=comments><article><p>So nice, I could read it all day long</article></div>",
    "<body><main>{0}</main><aside><article><p>Also read</article></aside>",
    "<body><nav><a>Home</a><article>{0}</article>",
])
def test_names_of_frames_and_articles_in_comments_do_not_mislead(page):
    weights = {"word": 1.0, "outside word": -1.0}
    text = "<h1 class=header>Tea</h1><p>Tea and bread<p>for two"
    assert html_content.main_text(page.replace("{0}", text), weights) == "Tea\n\nTea and bread\n\nfor two"


def test_best_stretch_equals_a_search_over_all():
    rng = random.Random(8)
    for n in range(60):
        scores = [rng.randint(-3, 3) for _ in range(n % 12)]
        spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        start, end = html_content.best_stretch(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a, b in spans)])


def test_common_kinds_are_learned_among_many_rare_tags(spark):
    rare = "".join(f"<a-{i}>" for i in range(1100))
    page = f"{rare}<article>{'<section>Tea</section>' * 50}</article>"
    weights = html_content.learn_weights(spark.createDataFrame([(1, page)], "page_id long, html string"))
    assert weights["section"] > 0 and len(weights) <= html_content.KINDS + len(html_content.PRIOR)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.integers(-3, 4, 4) / 4] for i in range(150)}
    rows = [*vectors.items(), (3, vectors[3][::-1]), (50, vectors[51]), (500, None), (501, []), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (550, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    usable = [(i, [int(256 * x // 1) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and x == x for x in v)]
    want = []
    for k, (q, query) in enumerate(usable):
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for j, (i, v) in enumerate(usable) if j != k)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    assert len(want) == 20 and sorted(map(tuple, found)) == sorted(want)


def test_languages_are_told_apart(spark):
    other = "el mar de la casa y los vientos que llegan con una carta".split()
    texts = [(i, prose(i, 12), "en") if i % 2 else (i, " ".join(random.Random(i).choices(other, k=12)), "es") for i in range(80)]
    frame = spark.createDataFrame([*texts, (90, None, "en"), (91, "12 34! ½ ² ①", "es"), (92, "", None)], "doc_id long, text string, lang string")
    trees = language_id.learn_languages(frame.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in language_id.identify(frame, trees).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang in texts)
    assert all(found[i]["lang_pred"] == "und" for i in (90, 91, 92))
    assert language_id.learn_languages(frame.where("lang is null")) is None
    assert {r["lang_pred"] for r in language_id.identify(frame, None).collect()} == {"und"}


def test_languages_of_long_or_mostly_empty_texts_are_learned(spark):
    rows = [(i, None if i % 2 else "", "es") for i in range(5000)] + [(5000, "el mar de la casa", "es"), (5001, prose(1, 20_000), "en")]
    trees = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert trees.languages == ["en", "es"]
