"""The corpus operators against plain statements of their rules, on small made-up rows with odd cases."""

from __future__ import annotations

import collections
import os
import random
import re
import string
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cairn.llm import (exact_dedup, jobs, language_id, licences, line_dedup, main_text, near_dedup, pieces, pivot_search,
                       sharding, source_mix)
from cairn.llm.components import connected_components

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = "doc_id long, text string, lang string, source string, digest string, key long, row long"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, repeated and shared lines, nulls, blanks and a very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß中") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(9) for _ in range(4)]
    found = [None, "", " \t", "word", "\n\n", line(60_000)]
    for _ in range(40):
        text = "\n".join([line(rng.randint(1, 40)), rng.choice(shared), line(12), rng.choice(shared).upper()])
        found += [text, text.replace(" ", "  ") if rng.random() < 0.4 else text, text + " " + line(2)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns whose names the operators use themselves."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", "x", 1, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for result in (exact_dedup.exact_duplicates(none), exact_dedup.drop_exact_duplicates(none),
                   line_dedup.drop_shared_lines(none), near_dedup.near_duplicates(none),
                   near_dedup.drop_near_duplicates(none), source_mix.mix_sources(none), source_mix.take_mix(none),
                   sharding.assign_shards(none, 4), licences.scan_licences(none, licences.known_licences()),
                   language_id.identify_language(none, language_id.fit_profiles(none)),
                   pivot_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0


def test_repeated_rows_and_null_ids(spark):
    text = "one two three four five six seven"
    rows = [(None, text, None, None), (None, text, None, None), (3, text, None, None), (3, text, None, None),
            (9, "other\nwords here", None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    same = exact_dedup.exact_duplicates(odd).collect()
    assert sorted((r["keep_id"], r["group_size"], r["kept"]) for r in same) == [
        (3, 4, False), (3, 4, False), (3, 4, False), (3, 4, True), (9, 1, True)]
    assert exact_dedup.drop_exact_duplicates(odd).count() == 2
    assert {r["component_id"] for r in near_dedup.near_duplicates(odd).collect()} == {3, 9}
    assert sorted(r["n_dropped"] for r in line_dedup.drop_shared_lines(odd).collect()) == [0, 0, 0, 1, 1]
    assert source_mix.mix_sources(odd).count() == 5
    slots = sorted((r["shard"], r["slot"]) for r in sharding.assign_shards(odd, 1).collect())
    assert slots == [(0, i) for i in range(5)]


def test_exact_duplicates(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = by_id(exact_dedup.exact_duplicates(docs))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in got.items()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(SPACES).translate(LOWER)
    holders = collections.defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    got = by_id(line_dedup.drop_shared_lines(docs))
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if min(holders.get(key(x), {i})) == i]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_text"]) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, texts, words):
    def shingles(text):
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        n = min(words, len(found))
        return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    name = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {i: new if n == old else n for i, n in name.items()}
    got = by_id(near_dedup.near_duplicates(docs, shingle_words=words))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), name[i]) for i in sets}
    assert len(set(name.values())) < len(name) - 30


def test_links_in_block_connect_all_groups():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, np.append(base[5:], np.uint64(200)), np.arange(300, 340, dtype=np.uint64), base[:85]]
    assert near_dedup.links_in_block(sets, np.arange(4), 80) == [(0, 1), (0, 3)]


def test_connected_components(spark):
    # A long chain, a star and a pair.
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 if n < 100 else 100 if n < 200 else 200 for n in {x for link in links for x in link}}


def test_mix(docs, texts):
    got = by_id(source_mix.mix_sources(docs, bucket_rows=5))
    again = by_id(source_mix.mix_sources(docs.repartition(7), bucket_rows=5))
    assert got == again
    sizes = {i: len((t or "").split()) for i, t in texts.items()}
    total = collections.defaultdict(list)
    for i, r in got.items():
        assert r["size"] == sizes[i] and r["taken"] in (0, sizes[i], 2 * sizes[i])
        total[None if i % 7 == 0 else f"s{i % 3}"].append(r)
    assert sum(rows[0]["target"] for rows in total.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for rows in total.values():
        assert rows[0]["target"] <= 2 * rows[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= max(r["size"] for r in rows) / 2 + 1
    assert source_mix.take_mix(docs).count() == sum(r["copies"] for r in by_id(source_mix.mix_sources(docs)).values())


def test_rows_without_an_id_of_their_own(spark):
    near = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [(1, near + " a b c d e f g h i j k l m n o p q r s t u v w x y z", "s"), (None, "no id here", "s"),
            (2, near + " a b c d e f g h i j k l m n o p q r s t u v w x y !", "s"), (2, "another text of this id", "s"),
            (None, "nor here", None), (None, "nor here", None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = near_dedup.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert collections.Counter(map(tuple, left.collect())) == collections.Counter(rows[:2] + rows[3:])
    twice = source_mix.take_mix(odd, total_share=2.0, max_repeats=2)
    assert twice.columns == odd.columns
    assert collections.Counter(map(tuple, twice.collect())) == collections.Counter(rows * 2)


def test_shards_move_only_to_a_new_one(spark):
    rows = sharding.assign_shards(spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")), 16).collect()
    assert {r["size"] for r in rows} == {3}
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert 0.04 < sum(r["grown_shard"] == 16 for r in rows) / len(rows) < 0.08
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 1000 < len(slots) < 1500


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(150, 8)), 2, axis=0).astype(np.float32)  # every vector twice: ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [float("nan")] * 8), (1000, [1.0, None] + [0.0] * 6), (None, [1.0] * 8)]
    got = pivot_search.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors.astype(float))
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(order, 1)}
    assert set(map(tuple, got.collect())) == want


def test_languages_of_held_out_documents(spark, small):
    found = jobs.predict_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id")
    right, n = found.where("held_out AND lang IS NOT NULL").agg(
        F.count(F.when(F.col("lang") == F.col("lang_pred"), 1)), F.count("*")).first()
    assert n > 200 and right / n > 0.98


def test_texts_without_letters(spark):
    rows = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, None),
                                  (4, "12 + 3 = 15!", None)], "doc_id long, text string, lang string")
    got = by_id(language_id.identify_language(rows, language_id.fit_profiles(rows)))
    assert [got[i]["lang_pred"] for i in range(1, 5)] == ["en", "de", "und", "und"]
    assert [got[i]["score"] for i in range(1, 5)] == [1, 1, 0, 0]


def test_documents_without_any_language_stay(spark):
    rows = spark.createDataFrame([(1, "the cat", None), (2, "猫", None), (3, None, None), (4, "12 + 3!", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, rows, "")
    assert sorted(kept.collect()) == [(1, "the cat", None), (2, "猫", None)]


def test_ngrams_of_a_long_text_in_blocks(monkeypatch):
    letters = language_id._letters()
    text = "Été à la mer, 12 fois! " * 50
    whole = language_id.ngrams(text, letters)
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language_id.ngrams(text, letters)))


PAGE = """<!DOCTYPE html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Title &amp; more</h1></header><p>First <b>bold</b>
 text<br>goes on<p>Second &lt;p&gt; <span class="ad">Buy!</span></p><form>Your name</form><!-- no --><p>Short.</p></article>
<section class="comments"><article><p>Nice post, I have always wanted to read something like that.</p></article></section>
<aside>More</aside><footer>&copy; Site</footer>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "Title & more\n\nFirst bold text goes on\n\nSecond <p>\n\nShort."
    for page in (None, "", "<", "<nav>a</nav>", "<p", "<script>", "<!--", "</p></div>"):
        assert main_text.main_text(page) == ""
    assert len(main_text.main_text("<article>" + "<p>word" * 20_000)) == 20_000 * 6 - 2


def test_main_text_of_an_article_with_telling_names():
    page = """<article class="post tag-social category-search"><h2 id="notice">Notice</h2><p>One.</p>
    <section id="related-work"><h2 id="related">Related work</h2><p class="search-example">Two.</p></section>
    <section id="comments">Three.</section><div class="share-buttons">Share</div><div class="post-comments">Nice!</div>
    <div class="related">More</div><p class="ad">Buy!</p></article>"""
    assert main_text.main_text(page) == "Notice\n\nOne.\n\nRelated work\n\nTwo.\n\nThree."


def test_main_text_of_short_blocks_without_an_article():
    page = """<body><div><a href=/>Home</a></div><div><a href=/a>About us.</a></div><div><h1>A walk</h1><p>We set out early.</p>
    <p>It rained, <a href=/b>as always</a>.</p><h2 id="search">The search</h2><p>“Where is it?” she asked.</p></div>
    <div class="sidebar">Read this too.</div><div><a href=/c>Terms of use.</a> <a href=/d>Imprint.</a></div>"""
    assert main_text.main_text(page) == ("A walk\n\nWe set out early.\n\nIt rained, as always.\n\nThe search\n\n"
                                         "“Where is it?” she asked.")
    assert main_text.main_text("<div><p>今日は雨です。</p></div>") == "今日は雨です。"


def test_minimum_cut_equals_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        gains = [rng.uniform(-3, 3) for _ in range(7)]
        edges = {(i, j): rng.random() * 2 for i in range(7) for j in range(i) if rng.random() < 0.4}
        cost = lambda side: (sum(g if g > 0 and not s else -g if g < 0 and s else 0 for g, s in zip(gains, side))
                             + sum(w for (i, j), w in edges.items() if side[i] != side[j]))
        best = min(cost([bool(m >> i & 1) for i in range(7)]) for m in range(128))
        assert cost(main_text.positive_side(gains, edges)) == pytest.approx(best)


def test_pieces_equal_the_library_and_decode(docs, texts):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    model, library = pieces.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    coded = pieces.encode_texts(docs, model)
    got = by_id(coded.withColumn("back", pieces.decoded(F.col("ids"), model)))
    for i, t in texts.items():
        assert got[i]["ids"] == library.encode(t or "") and got[i]["exact"] and got[i]["back"] == (t or "")
    codec, rng = pieces.PieceCodec(*model), random.Random(3)
    odd = ["".join(rng.choice("ab eti ▁.,é中語🙂0\n\x00") * rng.choice([1, 1, 2, 17]) for _ in range(30)) for _ in range(2000)]
    odd += ["a" * 5000, " " * 3000, "中" * 2000, "=-" * 900]
    assert [ids.tolist() for ids in codec.encode(odd)] == [library.encode(t) for t in odd]


def test_pieces_of_a_long_text_read_in_parts(monkeypatch):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    codec = pieces.PieceCodec(*pieces.load_pieces(path))
    monkeypatch.setattr(pieces, "CHARS_AT_ONCE", 50)
    for text in ("Some words, 中語 and more. " * 40, "a" * 333 + " b" * 70, " " * 120, "🙂 é" * 60, "x"):
        ids, = codec.encode([text])
        assert ids.tolist() == library.encode(text) and codec.decode(ids) == text
    batch = pieces.pa.RecordBatch.from_pydict({"text": ["a" * n for n in (0, 20, 30, 1, 400, 0, 3)]})
    assert [part["text"].to_pylist() for part in pieces._in_parts(batch)] == [
        ["", "a" * 20, "a" * 30], ["a"], ["a" * 400], ["", "aaa"]]


def test_licences(spark):
    known = licences.known_licences()
    mit = next(t for t in (jobs.licences.Path(licences.__file__).parent / "licence_texts").glob("MIT.txt")).read_text()
    changed = "Copyright (c) 2020 Ada\n\n" + mit.partition("\n\n")[2].upper().replace("SUBLICENSE", "sub-licence").replace(",", " ;")
    rows = [(1, mit), (2, changed), (3, mit + " And more."), (4, "Text.\nLicenced under the Apache License, version 2.0!\nText."),
            (5, None), (6, "(c) Ada"), (7, "© 2020\nReleased under the MIT License.")]
    got = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known))
    assert [got[i]["licence"] for i in range(1, 8)] == ["MIT", "MIT", None, None, None, None, "MIT"]
    assert [got[i]["notices"] for i in range(3, 8)] == [[], ["Apache-2.0"], [], [], ["MIT"]]
    assert got[5]["text_digest"] is None and got[6]["text_digest"] is None


def test_licences_with_other_line_breaks():
    known = licences.known_licences()
    for path in (Path(licences.__file__).parent / "licence_texts").glob("*.txt"):
        paragraphs = re.split(r"\n\s*\n", path.read_text("utf-8"))
        for width in (*range(30, 110, 7), 10**6):
            text = "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False) for p in paragraphs)
            for copy in (text, "Copyright 2020 Ada\n\n" + text):
                assert {known.get(d) for d in licences.digests(copy)[0]} - {None} == {path.stem}, (path.stem, width)


def test_copyright_lines():
    for line in ("Copyright (c) 2020 Ada", "copyright 2020 ada", "Copyright The Authors", "Portions Copyright © Ada", "(c) Ada",
                 "Copyright <year> <holder>", "© ada", "All rights reserved."):
        assert not licences.digests(line)[0], line
    for line in ("copyright notice and this permission notice", "COPYRIGHT HOLDERS OR CONTRIBUTORS", "Copyright License. Subject to",
                 "(c) You must retain, in the Source form", "copyright owner that is granting"):
        assert licences.digests(line)[0], line


def test_full_texts_of_long_licences():
    known = licences.known_licences()
    folder = Path(licences.__file__).parent / "licence_texts"
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"):
        text = (folder / f"{name}.txt").read_text("utf-8")
        terms = text.partition("END OF TERMS AND CONDITIONS")[0]
        applied = text.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 Ada")
        assert [known.get(licences.digests(t)[0][0]) for t in (text, terms, applied)] == [name] * 3
        assert not any(d in known for d in licences.digests(text + " And more.")[0])
