"""Quality rules, personal data, secrets and quality scores against plain versions."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from roadledger.llm import boosted_trees, personal_data, quality_classifier, quality_rules, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


PROSE = ("the river of the north and its towns", "a long road in the hills was closed for snow", "it is said that the old mill was sold")


def test_quality_counts_and_verdicts(docs_of):
    prose = [" ".join(PROSE[(i + k) % 3] + f" number{i}x{k}" for k in range(12)) for i in range(30)]
    texts = [*prose, None, "", "a b c d e f a b c d e f", "\n\nline\nline\n x\x0by ", "### | $$$ " * 3 + "café  word", "| # | & ! " * 60 + " ".join(f"A{i}|#" for i in range(900))]
    rows = {r.doc_id: r for r in quality_rules.judged(docs_of(texts)).collect()}
    for i, text in enumerate(texts, 1):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert not rows[len(texts)].kept


def test_jensen_shannon_distance_of_classes(docs_of):
    texts = ["plain words only here " + " ".join(f"w{chr(97 + i)}{chr(97 + j)}" for j in range(26) for i in range(3)) for _ in range(9)]
    texts.append(" ".join(f"|{chr(97 + i)}{chr(97 + j)}#" for j in range(26) for i in range(3)))
    rows = {r.doc_id: r for r in quality_rules.judged(docs_of(texts)).collect()}
    shares = [np.array([0, 1.0])] * 9 + [np.array([0.5, 0.5])]  # signs and letters
    mean = np.mean(shares, axis=0)
    term = lambda p, q: sum(a * np.log2(2 * a / (a + b)) for a, b in zip(p, q) if a) / 2
    expected = np.sqrt(term(shares[-1], mean) + term(mean, shares[-1]))
    assert rows[10].class_distance == pytest.approx(expected) and rows[1].kept and not rows[10].kept


@pytest.mark.parametrize("lang", quality_rules.COMMON_WORDS)
def test_long_texts_without_common_words_are_left_out(docs_of, lang):
    common = quality_rules.COMMON_WORDS[lang]
    rare = lambda i, k: "".join(chr(97 + (i * 400 + k) // 26 ** n % 26) for n in range(3)) + "w"
    prose = [" ".join(common[k // 5 % 15] if k % 5 == 0 else rare(i, k) for k in range(300)) for i in range(20)]
    word_list = " ".join(rare(20, k) for k in range(300))
    rows = {r.doc_id: r for r in quality_rules.judged(docs_of([*prose, word_list], lang=lang)).collect()}
    assert [i for i, r in rows.items() if not r.kept] == [21] and not rows[21].base_failed


# Addresses, numbers and credentials below are made up for the tests.
PERSONAL = [
    "mail a@b.c_d@e.f or @x.y or a@b@c.d.e- end", "hosts 10.0.0.1, 300.1.2.3.4 and 1.2.3.4.5.6.7.8 or 0001.2.3.4",
    "card 4111 1111-1111 1111 and 4111111111111112", "call +1 (487) 555-7209 or +12 or +123456789012345678", None, "", "café \U0001f600 x@y.zz",
]


def plain_spans(text):
    text = text or ""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_pattern_spans(docs_of):
    for text in PERSONAL:
        assert personal_data.pattern_spans(text or "") == plain_spans(text)
    rows = personal_data.personal_data(docs_of(PERSONAL)).collect()
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.matched] == plain_spans(PERSONAL[r.doc_id - 1])


def test_repeated_mentions_are_labelled_alike(docs_of):
    texts = ["call +1 487 5557209 today and later ask 5557209 or room 12"] + [f"ring +1 487 555{i}209 now" for i in range(1000, 1040)]
    first = next(r for r in personal_data.personal_data(docs_of(texts)).collect() if r.doc_id == 1)
    linked = [(s.kind, texts[0][s.start:s.end]) for s in first.spans if not s.matched]
    assert linked == [("phone", "5557209")]


def test_an_address_is_labelled_where_no_pattern_matched(docs_of):
    texts = ["write to info@müller.de today"] + [f"write to anna@firm{chr(97 + i)}.de today" for i in range(20)]
    first = next(r for r in personal_data.personal_data(docs_of(texts)).collect() if r.doc_id == 1)
    assert [(s.kind, texts[0][s.start:s.end], s.matched) for s in first.spans] == [("email", "info@müller.de", False)]


def test_messages_on_a_chain_give_exact_odds():
    # On a chain without repeats, message passing is exact, so the odds equal those over all labellings.
    model = personal_data.LabelModel(neighbour_tie=0.7, rounds=60)
    weights = np.random.default_rng(2).normal(size=(4, 3))
    weights -= weights[:, :1]
    mass = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        score = sum(weights[i, y] for i, y in enumerate(labels)) + 0.7 * sum(a == b for a, b in zip(labels, labels[1:]))
        for i, y in enumerate(labels):
            mass[i, y] += np.exp(score)
    odds = personal_data.consistent_labels(weights, list("abcd"), model)
    assert np.allclose(odds - odds[:, :1], np.log(mass / mass[:, :1]))


def test_live_secrets_by_repositories_and_owners(spark):
    example, real = "Hw52mRe8XtBv30LsKd9P", "Jc74pNq1ZuFy69WgTa2E"
    rows = [(i, f"example {i} has {example}", "en", "one", 0) for i in range(50)]
    rows += [(100 + i, f"our own {real}", "en", owner, 0) for i, owner in enumerate(("one", "two"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: [(s.live, s.repositories, s.owners) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [] for i in range(50)} | {100: [(True, 2, 2)], 101: [(True, 2, 2)]}


def test_secrets(docs_of, spark):
    own, shared = "Zk39dLq0PwXv72HbTn5R", "Qm81sKe4YtGu60JcVo7W"
    texts = [f'token = "0123456789abcdef0123" and {own}', f"API_KEY: {'x' * 12} {shared}", f"{shared} AKIA{'Q' * 14} café password=short",
             "password: token: abcdefghijklmnop", None, ""]
    rows = [(i, t, "en", f"owner{i}", 0) for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: [(s.kind, texts[r.doc_id - 1][s.start:s.end], s.live) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {
        1: [("assign", 'token = "0123456789abcdef0123', True), ("hex", "0123456789abcdef0123", True), ("key", own, True)],
        2: [("assign", f"API_KEY: {'x' * 12}", True)], 3: [("access", f"AKIA{'Q' * 14}", True)], 4: [], 5: [], 6: []}


def test_trees_learn_a_rule_they_have_not_seen_all_of():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit_trees(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    empty = boosted_trees.fit_trees(np.zeros((0, 5)), np.zeros(0))
    assert np.allclose(empty.probability(x[:3]), 0.5)


def test_scores_of_held_out_rows(spark, small_dir):
    import os
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality_classifier.document_quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95


def test_odd_and_empty_tables(odd_docs):
    for operator in (quality_rules.judged, personal_data.personal_data, secrets.find_secrets):
        assert operator(odd_docs).count() == 6
        assert operator(odd_docs.limit(0)).count() == 0
