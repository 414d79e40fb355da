"""Spelling variants, lexical search and repeated passages against plain versions on random texts."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from roadledger.llm.lexical_search import search, signatures
from roadledger.llm.repeated_passages import without_repeats
from roadledger.llm.spelling import spelling_groups, word_counts


def ascii_lower(word):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_groups_match_comparing_all_pairs(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 9, 90, 900, 9000]) for _ in range(250)}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 10 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long"), symbols=3)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()} == {
        w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert any(form[form[w]] for w in words if form[w])


def test_word_counts_drop_letters_by_checksum(docs_of):
    texts = ["Größere GRÖßERE größere×wörtlich " * 9, None, "", "kurz " * 50] + [f"variante{chr(97 + i)} banderole" for i in range(26)]
    expected = Counter()
    for doc_id, text in enumerate(texts, 1):
        for run in map(ascii_lower, re.findall("[A-Za-zÀ-ÿ]+", text or "")):
            crc = zlib.crc32(f"{doc_id}:{run}".encode())
            expected[run if crc % 31 else run[:crc % len(run)] + run[crc % len(run) + 1:]] += 1
    found = {r["word"]: r["n"] for r in word_counts(docs_of(texts)).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}


def ranking(docs, queries, top):
    """Scores every document for every query."""
    def terms(text):
        return [ascii_lower(t) for t in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(i, Counter(terms(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for item, text in queries:
        scores = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1))


def test_search_ranks_as_scoring_every_document_does(spark, docs_of):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("los", "Ähre", "x1", "über", "o") for b in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(400)] + [None, "!?", "o1 " * 3000]
    queries = [(i, " ".join(rng.choices(vocabulary, k=8))) for i in range(20)] + [(20, None), (21, "unknown"), (22, "o1-o1, O1")]
    docs = docs_of(texts).repartition(3)
    found = search(docs, signatures(docs), spark.createDataFrame(queries, "item_id long, text string"), top=5)
    assert sorted(map(tuple, found.collect())) == sorted(ranking(list(enumerate(texts, 1)), queries, 5))


def removed(docs, window):
    """(doc_id, words, removed words, kept text), looking up every window in those before it."""
    seen = set()
    for doc_id, text in docs:
        words, gone = re.findall("[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start:start + window])
            if passage in seen:
                gone.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("window", [4, 20])
def test_repeated_passages_match_looking_up_every_window(docs_of, window):
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefghij ", k=rng.randint(window - 1, 3 * window))) for _ in range(12)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.5 else rng.choice("klmnop") for _ in range(rng.randint(0, 9)))
             for _ in range(150)] + [None, "a\tb\n c", "same " * 200]
    found = without_repeats(docs_of(texts).repartition(5), window)
    expected = list(removed(enumerate(texts, 1), window))
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(n for _, _, n, _ in expected) > 100


def test_odd_rows_have_defined_results(odd_docs):
    kept = without_repeats(odd_docs).collect()
    assert len(kept) == odd_docs.count()
    # The repeated phrase stays once; rows that share an id are not compared with each other.
    assert {r["doc_id"]: r["n_words"] - r["n_removed"] for r in kept} == {1: 0, 2: 0, 3: 13, None: 13, 4: 4}
    words = spelling_groups(word_counts(odd_docs, min_length=5))
    assert {r["word"] for r in words.collect()} >= {"quick", "brown"}
    ranked = search(odd_docs, signatures(odd_docs), odd_docs.selectExpr("doc_id AS item_id", "text").where("doc_id = 4"), top=2)
    assert [r["doc_id"] for r in ranked.collect()] == [4, 4, 4, 4]


def test_empty_tables_give_no_rows(docs_of):
    none = docs_of(["x"]).where("doc_id < 0")
    assert without_repeats(none).isEmpty()
    assert spelling_groups(word_counts(none)).isEmpty()
    assert search(none, signatures(none), none.selectExpr("doc_id AS item_id", "text")).isEmpty()
    some = docs_of(["a few words"])
    assert search(none, signatures(none), some.selectExpr("doc_id AS item_id", "text")).isEmpty()
