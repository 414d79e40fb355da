"""Personal data in texts: fixed patterns, and a skip-chain model that labels repeated mentions alike."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import kept, read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
# Shorter words are too common to point to a person or to be the same thing twice.
_TELLING = 4
_EDGES = ".,;:!?()[]{}<>\"'|"


@dataclass(frozen=True)
class LabelModel:
    """Strength of the ties in log-odds: between neighbouring candidates, and
    between distant ones with the same letters and digits; what a pattern's
    match counts for; and the rounds of message passing."""

    neighbour_tie: float = 0.2
    repeat_tie: float = 2.5
    match_weight: float = 8.0
    rounds: int = 12


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks left and right of each @, which takes linear time in any text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses, card and phone numbers, in the order of KINDS."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _shape(token: str) -> str:
    """The first four runs of letters, digits and marks with their lengths in doublings."""
    kinds = re.findall(r"[0-9]+|[^\W\d_]+|@+|[^0-9@\w]+|_+|\w+", token)[:4]
    mark = lambda run: "9" if run[0].isdecimal() else "a" if run[0].isalpha() else "@" if run[0] == "@" else "-"
    return "".join(f"{mark(run)}{min(len(run).bit_length(), 6)}" for run in kinds)


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """(start, end, key, shape, label) of every word with a digit or @. The label
    is one more than the place in KINDS of the pattern that matched there, or 0.
    Words with the same key are mentions of the same thing."""
    ordered, at, found = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in spans), 0, []
    reach, label = 0, 0  # the span that reaches farthest of those that began before the word ends
    for match in _TOKEN.finditer(text):
        if not _MARKED.search(match[0]):
            continue
        token = match[0].strip(_EDGES)
        if not token:
            continue
        start = match.start() + match[0].index(token)
        end = start + len(token)
        while at < len(ordered) and ordered[at][0] < end:
            if ordered[at][1] > reach:
                _, reach, label = ordered[at]
            at += 1
        key = "".join(c for c in token.lower() if c.isalnum())
        found.append((start, end, key, _shape(token), label if reach > start else 0))
    return found


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            spans, words = [], []
            if text and _MARKED.search(text):
                spans = pattern_spans(text)
                words = _candidates(text, spans)
            columns = list(map(list, zip(*words))) or [[]] * 5
            rows.append((doc_id, [dict(zip(("kind", "start", "end"), s)) for s in spans], *columns))
        yield pd.DataFrame(rows, columns=["doc_id", "spans", "starts", "ends", "keys", "shapes", "labels"])


def consistent_labels(weights: np.ndarray, keys: list[str], model: LabelModel) -> np.ndarray:
    """Log-odds of each label against the first for each candidate, after loopy
    message passing over a chain of neighbours and ties between equal keys.

    ``weights`` has a row for each candidate and a column for each label. A tie
    favours equal labels at its ends. Equal keys are tied in order of
    appearance, so ties grow with the words, not their pairs."""
    last, pairs, ties = {}, [], []
    for i, key in enumerate(keys):
        if i:
            pairs.append((i - 1, i))
            ties.append(model.neighbour_tie)
        if len(key) >= _TELLING and key in last:
            pairs.append((last[key], i))
            ties.append(model.repeat_tie)
        last[key] = i
    if not pairs:
        return weights
    a, b = np.array(pairs).T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    gain = np.expm1(np.tile(ties, 2))[:, None]
    back = np.roll(np.arange(2 * len(a)), len(a))
    messages = np.zeros((2 * len(a), weights.shape[1]))
    # The messages to a candidate lie together in this order, and each candidate gets some.
    order = np.argsort(target, kind="stable")
    starts = np.searchsorted(target[order], np.arange(len(weights)))
    for _ in range(model.rounds):
        sent = (weights + np.add.reduceat(messages[order], starts))[source] - messages[back]
        likely = np.exp(sent - sent.max(axis=1, keepdims=True))
        passed = np.log(likely.sum(axis=1, keepdims=True) + gain * likely)
        messages = (messages + passed - passed[:, :1]) / 2
    return weights + np.add.reduceat(messages[order], starts)


def _label(shape_weights: dict[str, np.ndarray], model: LabelModel):
    unknown = np.zeros(len(KINDS) + 1)
    certain = model.match_weight * (2 * np.eye(len(KINDS) + 1) - 1)  # by the label of the pattern that matched
    certain -= certain[:, :1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labelled = []
            for spans, starts, ends, keys, shapes, labels in zip(*(batch[c] for c in batch.columns[1:])):
                spans = [dict(span) | {"matched": True} for span in spans]
                labels = np.array(labels, int)
                if not labels.all():
                    weights = np.array([certain[label] if label else shape_weights.get(s, unknown) for label, s in zip(labels, shapes)])
                    if (weights > 0).any():  # without a positive weight no label can turn positive
                        best = consistent_labels(weights, list(keys), model).argmax(axis=1)
                        spans += [{"kind": KINDS[best[i] - 1], "start": starts[i], "end": ends[i], "matched": False}
                                  for i in np.flatnonzero((best > 0) & (labels == 0)) if len(keys[i]) >= _TELLING]
                        spans.sort(key=lambda span: (KINDS.index(span["kind"]), span["start"]))
                labelled.append(spans)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": labelled})

    return run


def personal_data(docs: DataFrame, model: LabelModel = LabelModel()) -> DataFrame:
    """One row (doc_id, spans) for each row of ``docs``; spans are (kind, start,
    end, matched) in code points, end exclusive, by kind and then start.

    Patterns find the spans of KINDS. Then every word with a digit or @ is a
    node of a skip-chain conditional random field, whose labels are the kinds
    and "none": its own weights are the log-odds, over all documents, that words
    of its shape are part of a match of each kind; neighbours and repeated words
    share potentials. Words that the model labels although no pattern matched
    them become spans of that kind that are not ``matched``, and pattern spans
    always stay. Null and empty texts have none, rows that repeat
    a doc_id are labelled one by one, and other columns are ignored.
    """
    span = "struct<kind:string,start:int,end:int{}>"
    # Ids travel as text, since pandas would round large ones beside a null.
    found = kept(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        _extract, f"doc_id string, spans array<{span.format('')}>, starts array<int>, ends array<int>, keys array<string>, "
                  "shapes array<string>, labels array<int>"))
    hits = [F.count_if(F.col("word.labels") == label) for label in range(len(KINDS) + 1)]
    seen = found.select(F.explode(F.arrays_zip("shapes", "labels")).alias("word")).groupBy("word.shapes").agg(F.array(*hits).alias("hits"))
    # A shape has at most four runs of four kinds and seven lengths, so their number is bounded.
    weights = {row["shapes"]: np.log((np.array(row["hits"]) + 0.5) / (row["hits"][0] + 0.5)) for row in seen.collect()}
    labelled = found.mapInPandas(_label(weights, model), f"doc_id string, spans array<{span.format(',matched:boolean')}>")
    return labelled.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in the documents table with counts and a digest of the pattern spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["matched"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["matched"])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
