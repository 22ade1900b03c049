"""Each operator against a plain version of its rule, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import sys

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from allelix.llm import (chats, edits, leaks, main_text, pieces, queries, recompression, simhash, suffix_tree, toxicity, urls)
from allelix.llm.html import blocks

ODD = [(900, None, 1), (901, "", 2), (902, " \t\n", 3), (903, "one", 4), (904, "x " * 5000, 5)]


def documents(spark, texts):
    """The texts and some odd rows, with a column whose name an operator could also use."""
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + ODD, "doc_id long, text string, first long")


def said(draw, n, words="abcdefgh"):
    return " ".join(draw.choice(words) for _ in range(n))


def test_repeated_passages(spark):
    draw = random.Random(1)
    base = said(draw, 300).split()
    texts = [" ".join(base[a:a + 30]) + " " + said(draw, 9) for a in (draw.randrange(270) for _ in range(80))]
    frame = documents(spark, texts)
    rows = {r.doc_id: (r.text or "").split() for r in frame.collect()}
    first = {}
    for i in sorted(rows):
        for k in range(len(rows[i]) - 12):
            first.setdefault(tuple(rows[i][k:k + 13]), i)
    for r in recompression.without_repeats(frame).collect():
        words = rows[r.row.doc_id]
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < r.row.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert recompression.shortened(frame.limit(0)).count() == 0


def test_near_duplicates(spark):
    draw = random.Random(2)
    base = said(draw, 200, "abcdefghijklmnop")
    texts = [base.replace(draw.choice("abc") + " ", "z ", draw.randrange(4)) for _ in range(60)] + [said(draw, 30) for _ in range(60)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for i in rows:
            for j in rows:
                if (int(rows[i].fingerprint, 16) ^ int(rows[j].fingerprint, 16)).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
        if all(rows[i].component_id == group[i] for i in rows):
            break
    assert {i: r.component_id for i, r in rows.items()} == group
    assert rows[900].fingerprint == "0" * 16 and rows[902].component_id == 900


def test_toxicity(spark):
    """Insults are made up: the word ``nasty`` marks a sentence."""
    draw = random.Random(3)
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [". ".join(said(draw, 8) + (" nasty" if t and s == 1 else "") for s in range(3)) for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    frame = documents(spark, texts)
    model = toxicity.train(frame, labels, F.col("doc_id") < 200)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(frame, model).collect()}
    assert np.mean([rows[i].predicted == toxic[i] for i in range(200, 400)]) > 0.97
    assert all("nasty" in s for s in rows[200].offending) and rows[200].offending
    assert rows[900].score == rows[901].score == 0
    assert toxicity.harmless(frame, model).columns == frame.columns


def test_edit_fingerprints(spark):
    draw = random.Random(4)
    frame = documents(spark, [said(draw, 60, "abcdefghijklmnopqrstuvwxyz") for _ in range(300)] + ["same text here"] * 2)
    texts = sorted((r.doc_id, r.text or "") for r in frame.collect())
    rows = {r.doc_id: r for r in edits.edit_fingerprints(frame).collect()}
    for k, (i, text) in enumerate(texts):
        cut = len(text) // 4
        assert rows[i].edited == text[:len(text) - cut] + texts[(k + 1) % len(texts)][1][:cut]
    assert rows[300].fingerprint == rows[301].fingerprint and rows[300].near_next == 1
    assert np.mean([rows[i].near_edited for i in range(300)]) > 0.2 > np.mean([rows[i].near_next for i in range(300)])


def test_suffix_tree_beats_single_words(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["a b c d", "e b f g", "h i"]) for _ in range(40)) for _ in range(200)]
    rows = suffix_tree.score_texts(documents(spark, texts), F.col("doc_id") < 150).collect()
    held = [r for r in rows if 150 <= r.doc_id < 200]
    assert all(r.score > 0.7 * r.base_score for r in held)
    assert next(r.n_tokens for r in rows if r.doc_id == 900) == 1


def test_urls(spark):
    rules = [("net", "/", "block"), ("a.net", "/x", "allow"), ("a.net", "/xy", "block"), ("a.net", "/xy/z", "allow")]
    addresses = ["http://a.net/xyz", "http://b.a.net/xy/z?q", "https://A.NET/x#f", "ftp://anet/x", "http://c.net", None, "no url", "http://c.net/"] * 2
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    for r in urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        host, path = re.match(r"[^/]*([^/?#]*)", "")[1], ""
        if "://" in (addresses[r.page_id] or ""):
            host, path = re.match(r".*?://([^/?#]*)([^?#]*)", addresses[r.page_id]).groups()
        fit = [x for x in rules if ("." + host.lower()).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fit, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.rule, r.verdict) == ((best[0] + best[1], best[2]) if best else (None, "allow"))


def test_chats(spark):
    """Made-up turns: 1 begins 2, 3 repeats 2, 4 differs in its last turn."""
    talk = {1: "ab", 2: "abc", 3: "abc", 4: "abd"}
    turns = [(i, k, "user", t) for i, said_ in talk.items() for k, t in enumerate(said_)] + [(5, 0, None, None), (None, 0, "user", "a")]
    rows = chats.format_chats(spark.createDataFrame(turns + turns[:2], "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns) for r in rows} == {(2, 3), (4, 3), (5, 1)}


@pytest.fixture(scope="module")
def coder():
    with open(queries.piece_model(), "rb") as file:
        return pieces.PieceCoder(file.read())


def test_pieces_match_the_library(coder):
    draw = random.Random(6)
    for text in ["", " ", "a  b", "0" * 99] + ["".join(draw.choice(" ▁aàeéthn\n🤗日.,09<s>") for _ in range(draw.randint(1, 90))) for _ in range(800)]:
        ids, offsets = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == coder.library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(offsets, "<u4")[-1] == len(text.encode())


def test_remembered_pieces_are_small(coder):
    """A worker keeps up to 800,000 of them."""
    coder.encode(" ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(600)))
    sizes = [sys.getsizeof(stretch) + sys.getsizeof(found) + (sum(map(sys.getsizeof, found)) if isinstance(found, tuple) else 0)
             for stretch, found in coder.stretches.items() if "word" in stretch]
    assert len(sizes) == 600 and max(sizes) <= 160


def test_pieces_of_documents(spark, coder):
    """Made-up texts whose words touch signs, breaks and other scripts, where stretches are cut."""
    frame = documents(spark, ["Word.\nNext,word  (x)y_z 3a ×é÷", "ñandú¿qué?\tпривет!мир", "a\n\n\nb" * 300])
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    rows = pieces.encode_pieces(frame, queries.piece_model()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = coder.library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens, r.decoded) == (ids, len(ids), coder.library.decode(ids))


def test_character_map(coder):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True,
                                                    remove_extra_whitespaces=True)
    proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()) \
        if hasattr(sentencepiece, "sentencepiece_model_pb2") else pieces.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    other = pieces.PieceCoder.__new__(pieces.PieceCoder)
    other.spec, other.map = proto.normalizer_spec, pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    draw = random.Random(7)
    for _ in range(500):
        text = "".join(draw.choice(" ａＡ①ﬁ㎞é　\n\tが.é🤗") for _ in range(draw.randint(0, 12)))
        assert other.normalized(text)[0] == library.normalize(text)


def test_main_text(spark):
    html = "<title>t</title><nav><a href=x>menu</a></nav><article><h1>Head</h1><p>One &amp; <b>two</b>.<p>Three</article><div class='ad'>buy</div><footer>© us</footer>"
    assert [b[0] for b in blocks(html)] == ["menu", "Head", "One & two.", "Three", "buy", "© us"]
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "<!-- cut")], "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.train_labeller(pages)).collect()}
    assert rows == {1: "Head One & two. Three", 2: "", 3: ""}


def test_leaks(spark):
    draw = random.Random(8)
    items = [said(draw, n, "abcdefghijklmnopqrst") for n in (14, 30, 50)]
    changed = items[2].split()
    changed[0] = "other"
    texts = [said(draw, 40) + " " + x for x in (items[0].upper(), items[1], " ".join(changed), items[1][:20])] + [said(draw, 80) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.benchmark_matches(documents(spark, texts), benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_phrases_count_in_a_corpus_of_any_size(spark):
    """A phrase that makes up a small share of the corpus still has its contexts."""
    draw = random.Random(9)
    texts = [said(draw, 200) + (" p q r s" if k % 10 == 0 else "") for k in range(200)] + ["p q r s"]
    frame = documents(spark, texts)
    score = lambda share: {r.doc_id: r for r in suffix_tree.score_texts(frame, F.col("doc_id") < 200, share=share).collect()}
    rare, common = score(0.01), score(1e-9)
    assert rare[200].score > 0.5 * rare[200].base_score
    for i, r in common.items():
        assert (r.n_tokens, r.n_known) == (rare[i].n_tokens, rare[i].n_known)
        assert np.allclose((r.base_score, r.score), (rare[i].base_score, rare[i].score))


def test_fingerprints_tell_how_often_a_passage_is_repeated(spark):
    passage = said(random.Random(10), 40, "abcdefghijklmnopqrstuvwxyz")
    frame = spark.createDataFrame([(1, " ".join([passage] * 3)), (2, " ".join([passage] * 300))], "doc_id long, text string")
    assert all(r.near_next < 0.2 for r in edits.edit_fingerprints(frame).collect())


def test_long_texts_of_both_classes_teach(spark):
    """Insults are made up: the word ``nasty`` marks a sentence. The toxic texts are read last."""
    draw = random.Random(11)
    texts = [". ".join(said(draw, 8) + (" nasty" if k >= 150 and s == 1 else "") for s in range(30)) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k >= 150)) for k in range(200)], "doc_id long, toxic int")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = toxicity.train(frame, labels, F.lit(True), sample_words=20_000)
    rows = toxicity.score_toxicity(frame, model).collect()
    assert np.mean([r.predicted == (r.doc_id >= 150) for r in rows]) > 0.95


def test_words_of_each_class_are_bounded_in_order():
    rows = [(k, int(k % 4 == 0), 100) for k in range(40)]
    assert toxicity.within(rows, 4000) == sorted([(k, t) for k, t, _ in rows], key=lambda r: r[1])
    kept = toxicity.within(rows, 1000)
    assert [k for k, t in kept if t] == [0, 4, 8] and [k for k, t in kept if not t] == [1, 2, 3, 5, 6, 7, 9, 10]
    assert {t for _, t in toxicity.within(rows, 1)} == {0, 1}


def test_tokens_come_with_offsets_and_decoded_text(spark, coder):
    frame = documents(spark, ["Some words, and more.", "ñandú"])
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    for r in corpus_pipeline.encode(spark, frame, "").collect():
        assert (r.ids, r.offsets) == coder.encode(texts[r.doc_id])
        assert r.decoded == coder.decode(r.ids)


def test_leaks_in_documents_shorter_than_the_item(spark):
    item = said(random.Random(12), 40, "abcdefghijklmnopqrst").split()
    texts = [" ".join(item[:38]), " ".join(item[3:]), " ".join(item[:20])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    rows = {r.doc_id: r for r in leaks.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert {i: (r.first_word, r.n_words) for i, r in rows.items()} == {0: (0, 38), 1: (0, 37)}
    assert np.isclose(rows[0].similarity, 34 / 36)


def test_quoted_attributes_may_hold_angle_brackets():
    assert blocks('<a title="a > b" href=x>link</a>') == [("link", (), 1.0)]
    assert blocks("<div class = 'ad > x'>t</div>") == [("t", ("div", ".ad", ".x"), 0.0)]
    assert [b[0] for b in blocks('<p a="b>never closed</p><p c=d>1 < 2')] == ["never closed", "1 < 2"]
