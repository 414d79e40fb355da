"""Results that must not depend on how the input is partitioned, on large ids or on odd markup."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadledger.llm.main_text import main_text
from roadledger.llm.mixing import MixPlan, mixed
from roadledger.llm.packing import packed_sequences
from roadledger.llm.personal_data import personal_data
from roadledger.llm.secrets import find_secrets
from roadledger.llm.tokens import WordEncoder, tokenizer_file

LARGE = (1 << 53) + 1


def test_secrets_belong_to_their_documents_on_shuffled_input(docs_of):
    # All keys are made up for the test.
    rng = random.Random(4)
    texts = [f"{'word ' * rng.randint(0, 30)}password={''.join(rng.choices('abcdef0123456789', k=20))}" if i % 3 else "no secret"
             for i in range(300)]
    docs = docs_of(texts + texts[:50]).dropDuplicates(["text"]).repartition(7)
    expected = {i: re.search("password.*", text) for i, text in docs.select("doc_id", "text").collect()}
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "assign"] for r in find_secrets(docs).collect()}
    assert found == {i: [m.span()] if m else [] for i, m in expected.items()}


def test_a_repository_of_two_owners_counts_once(spark):
    rows = [(i, "secret: abcdefghijkl", "shared-repository", f"owner{i}") for i in range(4)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string, source string")
    spans = find_secrets(docs, repository="repo").first()["spans"]
    assert [(s["repositories"], s["owners"]) for s in spans] == [(1, 4)]


def test_large_ids_stay_exact_beside_missing_ones(spark):
    docs = spark.createDataFrame([(LARGE, "mail a@b.org", "h"), (None, "text", "h")], "doc_id long, text string, url string")
    pages = docs.select(F.col("doc_id").alias("page_id"), "url", F.col("text").alias("html"))
    for found in (personal_data(docs), packed_sequences(docs), main_text(pages)):
        assert {r[0] for r in found.collect()} == {LARGE, None}


def test_token_ids_of_random_texts_are_those_of_the_tokenizer():
    rng, definition = random.Random(5), tokenizer_file()
    encoder, tokenizer = WordEncoder(definition), Tokenizer.from_str(definition)
    parts = [*"abcXYZ.,;!?'-_01 \n\t", *"İıßẞÄÖñÉΣσςΐᾳΏ̇ŉªµ  ", "MERKEZİ.", "The", "ΟΔΟΣ", "ΐ.", "[SEP]", "</s>", "日本", "🙂"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("page,text", [
    ("<article><p>one<button>Share<p>two</p></article>", "oneShare\ntwo"),
    ("<div><button>Menu</div><article><p>text</p></article><button>x</button>", "text"),
    ("<article><p>one <svg/> two</p><p>three</p></article>", "one two\nthree"),
    ("<p>a <button><div>hidden</div></button> b</p>", "a b"),
    ("<div><select><option>1</div><p>kept</p></select>", "kept"),
    ("<article>text</article><script>never closed", "text"),
])
def test_unclosed_elements_hide_no_article(spark, page, text):
    assert main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()["text"] == text


def test_articles_keep_the_sentences_they_share_and_lose_the_template(spark):
    page = "<body><div class='top'>Site name</div><div class='story'><p>{}</p><p>A shared sentence.</p><p>{}</p></div></body>"
    pages = [(i, "https://news.example/a", page.format(f"Start {i}.", f"End {i}.")) for i in range(2)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Start {i}.\nA shared sentence.\nEnd {i}." for i in range(2)}


def test_mix_of_overlapping_sources_takes_its_share(spark):
    rng = random.Random(6)
    rows = [(i if i % 4 else None, f"{i} " + "w " * rng.randint(5, 40), rng.choice([["a"], ["b"], ["a", "b"], ["a", "b", "c"]]), "x", 1)
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, steps string, uses int")
    found = mixed(docs, F.col("sources"), MixPlan(share=0.8))
    taken, total = found.agg(F.sum(F.col("mix_size") * F.col("mix_copies")), F.sum("mix_size")).first()
    assert abs(taken - 0.8 * total) < 0.005 * total
    assert set(docs.columns) <= set(found.columns)
    unnamed = found.where("doc_id IS NULL").agg(F.sum(F.col("mix_size") * F.col("mix_copies")) / F.sum("mix_size")).first()[0]
    assert 0.7 < unnamed < 0.9
