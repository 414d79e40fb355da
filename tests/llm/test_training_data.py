"""Mixing, packing, token files and main text: exact round trips and plain versions."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadledger.llm import main_text, mixing, packing, token_files, tokens


def test_targets_share_again_what_full_sources_leave():
    targets = mixing.source_targets({"b": 1000, "a": 10, None: 500}, 1510, mixing.MixPlan())
    assert list(targets) == ["a", None, "b"] or set(targets) == {"a", "b", None}
    assert targets["a"] == 20 and targets[None] == 1000 and abs(sum(targets.values()) - 1.5 * 1510) < 1e-6


def test_flow_uses_shared_documents_where_they_are_needed():
    patterns = {"a": (100, ["a"]), "b": (100, ["b"]), "ab": (100, ["a", "b"])}
    flows = mixing.pattern_flows(patterns, {"a": 100.0, "b": 200.0}, 2)
    assert flows == {"a": 100, "b": 100, "ab": 100}


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rows = [(i, "word " * (i * 37 % 90 + 1), "en", ("x", "y", None)[i % 3], 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = lambda: {r.doc_id: (r.mix_pattern, r.mix_size * r.mix_copies, r.mix_target, r.mix_copies) for r in mixing.mixed(docs, F.array("source")).collect()}
    first = taken()
    assert first == taken() and max(c for *_, c in first.values()) <= 2
    for pattern in {p for p, *_ in first.values()}:
        own = [v for v in first.values() if v[0] == pattern]
        assert abs(sum(v[1] for v in own) - own[0][2]) <= 1
    assert mixing.repeated(docs, F.array("source")).count() == sum(c for *_, c in first.values())


def test_a_long_document_does_not_keep_a_source_from_its_target(docs_of):
    docs = docs_of(["word " * 100] * 5000 + ["word " * 150_000])
    for seed in range(6):
        plan = mixing.MixPlan(weights=(1,), share=0.5, seed=seed)
        taken = mixing.mixed(docs, F.array("source"), plan).agg(F.sum(F.col("mix_size") * F.col("mix_copies")), F.max("mix_target")).first()
        assert abs(taken[0] - taken[1]) <= 100


def test_every_token_has_one_place(docs_of):
    texts = ["w " * (i * 131 % 700) for i in range(300)] + ["long " * 20_000, None]
    rows = packing.packed_sequences(docs_of(texts)).collect()
    assert sum(r.n_tokens for r in rows) == sum(len((t or "").split()) + 1 for t in texts)
    bins = {}
    for r in rows:
        bins.setdefault((r.group_id, r.bin_id, r.bin_length), []).append((r.bin_offset, r.n_tokens))
    for (_, _, length), pieces in bins.items():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length and (length == 512 or at > length // 2)


def test_index_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(2).integers(-2**62, 2**62, 20_000))
    index = token_files.KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (token_files.KeyIndex.build(keys[:0]).find(keys[:5]) == -1).all()
    assert (index.find(keys + 1) >= 0).mean() < 0.001


TEXTS = ["Plain words, with. Stops", "THE.!! café Straße 12,5 don't", "ΣΟΦΟΣ İx é,", None, "", "a\tb c\n\nd <|endoftext|> x..", "Hello World ΑΣ The End",
         "One <|ENDOFTEXT|> Two", "x" * 50_000]


def test_token_files_round_trip(docs_of, tmp_path):
    docs = docs_of(TEXTS).repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(docs, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id)
    plain = Tokenizer.from_str(tokens.tokenizer_file())
    start = 0
    for r, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (r.start, r.n_tokens, bytes(r.ids), r.ids_crc32) == (start, len(ids) // 4, ids, zlib.crc32(ids))
        start += r.n_tokens


def test_main_text_leaves_out_what_lies_beside_it_and_the_template(spark):
    page = ("<html><head><title>t</title><script>var a='<p>x</p>'</script></head><body><nav><ul><li>menu</ul></nav>"
            "<div class='cookie-notice'>notice</div><article><h1>Title {0}</h1><p>First &amp;\n <b>bold {0}</b><p>Second {0}<br>line {0}"
            "<p>Follow us every day</p><div class=comments>reader</div></article><footer>foot</footer>")
    rows = [(i, f"https://site.example.com/{i}", page.format(i)) for i in range(30)]
    rows += [(100, None, None), (101, "x", ""), (102, "https://other.example.com/", "<div>only<div>text &eacute;")]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7] == "Title 7\nFirst & bold 7\nSecond 7\nline 7"
    assert (found[100], found[101], found[102]) == ("", "", "only\ntext é")


def test_names_of_the_whole_page_do_not_hide_its_article(spark):
    page = ("<html class='search'><body class='has-sidebar social'><div class='sidebar'>beside</div><article class='comments-open comments'>"
            "<div class='entry-header'><h1>Headline</h1></div><div class='header'><h2>Second</h2></div><p>Text</p><div class='comments'>reader</div>")
    found = main_text.main_text(spark.createDataFrame([(1, "https://a.example.com/", page)], "page_id long, url string, html string"))
    assert found.first().text == "Headline\nSecond\nText"


def test_two_differing_pages_show_a_template(spark):
    page = "<body><div><p>Follow us every day</p></div><div><h1>Title {0}</h1><p>Text {0}</p></div>"
    rows = [(i, f"https://a.example.com/{i}", page.format(i)) for i in (1, 2)]
    rows += [(i, "https://b.example.com/", page.format(3)) for i in (3, 4)]
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    same = "Follow us every day\nTitle 3\nText 3"
    assert found == {1: "Title 1\nText 1", 2: "Title 2\nText 2", 3: same, 4: same}


def test_tree_matching_finds_the_most_common_nodes_in_order():
    leaf = lambda name: (name, ())
    left = ("body", (leaf("h1"), ("div", (leaf("p"), leaf("ul"))), leaf("hr")))
    right = ("body", (leaf("nav"), ("div", (leaf("ul"),)), leaf("h1"), leaf("hr")))
    assert main_text.align(left, right) == [0, -1, 2, -1, 3, 5]


def test_odd_and_empty_tables(odd_docs, tmp_path):
    assert mixing.mixed(odd_docs, F.array("source")).count() == 6
    assert packing.packed_sequences(odd_docs).select("doc_id").distinct().count() == 5
    for name, docs in (("odd", odd_docs), ("none", odd_docs.limit(0))):
        token_files.write_token_files(docs, os.path.join(tmp_path, name))
        assert token_files.read_token_files(docs, os.path.join(tmp_path, name)).count() == docs.count()
    assert packing.packed_sequences(odd_docs.limit(0)).count() == mixing.mixed(odd_docs.limit(0), F.array("source")).count() == 0
