"""Quality scores from gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .boosted_trees import TreeEnsemble, TreeSettings, fit_trees
from .common import read_table

_SIGNS = b"#*$%&|<>!?.,;:\"'()-_=/@+"


def _byte_classes() -> np.ndarray:
    """Which bytes belong to which class: capitals, small letters, digits, other scripts, and each sign."""
    classes = np.zeros((256, 4 + len(_SIGNS)))
    classes[65:91, 0] = classes[97:123, 1] = classes[48:58, 2] = classes[128:, 3] = 1
    classes[list(_SIGNS), range(4, 4 + len(_SIGNS))] = 1
    return classes


_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> np.ndarray:
    """Size, word lengths, repetition, capitals and character classes of a text."""
    text = text or ""
    octets = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    found, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, counts = max(len(found), 1), Counter(found)
    grams = max(len(found) - 2, 1)
    shares = np.bincount(octets, minlength=256) @ _CLASSES / max(len(octets), 1)
    return np.concatenate([[
        np.log1p(len(text)), np.log1p(len(found)), sum(map(len, found)) / n, len(counts) / n,
        max(counts.values(), default=0) / n, sum(map(str.__eq__, found, found[1:])) / n,
        len(set(zip(found, found[1:], found[2:]))) / grams, sum(map(str.isupper, found)) / n,
        len(lines) / n, len(set(lines)) / max(len(lines), 1), max(map(len, found), default=0)], shares])


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, settings: TreeSettings = TreeSettings()) -> TreeEnsemble:
    """Fit to ``labels`` (doc_id, label 0 or 1) of ``docs``. At most ``max_rows``
    of them are used, chosen by a hash of doc_id; their statistics, some thirty
    numbers each, are all that reaches the driver. Null labels are ignored."""
    sample = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(_statistics("text").alias("x"), "label").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(text_statistics(""))))
    return fit_trees(x, rows["label"].to_numpy(float), settings)


def quality_score(text: Column, model: TreeEnsemble) -> Column:
    """Probability of label 1. Null is scored like an empty text."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        blocks = [np.stack([text_statistics(t) for t in texts[i:i + 1000]]) for i in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate([model.probability(x) for x in blocks]) if blocks else [], dtype=float)

    return score(text)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table. A third of the rows, picked by a checksum
    of doc_id, is held out: their labels are never learnt from. A null doc_id
    is not held out. No rows give none, and repeated rows are scored alike."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
