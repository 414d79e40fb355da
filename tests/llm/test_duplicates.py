"""Exact and near duplicates against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from roadledger.llm.components import connected_components
from roadledger.llm.exact_duplicates import exact_duplicates
from roadledger.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, limit):
    """Smallest id reachable over pairs at most ``limit`` bits apart, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= limit and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def near_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=200)
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(200)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return [*texts, None, "", " \n ", "Two words", "two WORDS"]


def test_fingerprints_and_components_match_all_pairs(docs_of):
    texts = near_texts()
    rows = {r.doc_id: r for r in near_duplicates(docs_of(texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    expected = components(prints, 2)
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert len(set(expected.values())) < len(texts) - 5


def test_fingerprint_of_a_text_longer_than_a_block():
    text = "one two three four " * 20_000
    assert fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text)


def test_long_chains_reach_their_lowest_node(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(300, 301), (5, 5), (None, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert roots == {n: 0 for n in range(1, 200)} | {301: 300}
    assert connected_components(spark.createDataFrame([], "node long, other long")).count() == 0


def expected_groups(texts):
    lowered = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in enumerate(texts, 1)}
    ids = {}
    for i, text in lowered.items():
        ids.setdefault(text, []).append(i)
    return {i: (max(ids[t]), len(ids[t]), i == max(ids[t])) for i, t in lowered.items()}


TEXTS = ["Same Text", "same text", "SAME TEXT", "Été", "été", None, "", "other", "same  text"]


def test_exact_groups(docs_of):
    rows = exact_duplicates(docs_of(TEXTS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected_groups(TEXTS)


def test_clashing_digests_never_join_different_texts(docs_of):
    rows = exact_duplicates(docs_of(TEXTS), digest=lambda content: F.substring(content, 1, 1)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected_groups(TEXTS)


def test_odd_and_empty_tables(odd_docs):
    near = near_duplicates(odd_docs).collect()
    assert len(near) == 6 and {r.component_id for r in near if r.doc_id in (1, 2)} == {1}
    exact = exact_duplicates(odd_docs).collect()
    assert sorted(r.group_size for r in exact) == [1, 1, 2, 2, 2, 2]
    assert near_duplicates(odd_docs.limit(0)).count() == exact_duplicates(odd_docs.limit(0)).count() == 0
