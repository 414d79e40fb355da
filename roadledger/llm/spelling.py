"""Spelling variants of words, found through one-edit neighbourhoods in a reduced alphabet."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import kept, read_table

LETTERS = "A-Za-zÀ-ÿ"
# One word in so many of a document loses a letter, which plants misspellings of known words.
TYPO_EVERY = 31
# Distinct words that a task counts before it hands them on.
_HELD = 500_000


def _typed(word: str, document_crc: int) -> str:
    """The word, or the word without one letter where its checksum within the document says so."""
    encoded = word.encode()
    crc = zlib.crc32(encoded, document_crc)
    if crc % TYPO_EVERY:
        return word
    at = crc % len(word)
    return word[:at] + word[at + 1:]


def _count_words(min_length: int):
    # Shorter runs can't give a word that is long enough.
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                document = zlib.crc32(b"%s:" % str("" if doc_id.as_py() is None else doc_id.as_py()).encode())
                lowered = (text.as_py() or b"").lower().decode()  # bytes lower-case A-Z alone
                for word, n in Counter(runs.findall(lowered)).items():
                    counts[_typed(word, document)] += n
                if len(counts) > _HELD:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return run


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of at least ``min_length`` letters that ``docs``
    (doc_id, text) use ``min_count`` times or more, with A-Z lower-cased.

    One in TYPO_EVERY words of a document loses a letter, chosen by its
    checksum, so that the counts hold misspellings whose origin is known.
    Words are counted in each task before they are shuffled. Null and empty
    texts have no words, a null doc_id counts as empty text in the checksum,
    repeated rows count each, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(_count_words(min_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)))


def reduced(word: Column, symbols: int) -> Column:
    """The word with each letter hashed to one of ``symbols`` digits."""
    return F.array_join(F.transform(F.split(word, ""), lambda c: F.pmod(F.ascii(c), F.lit(symbols)).cast("string")), "")


def _neighbours(word: Column, symbols: int) -> Column:
    """The reduced word and its one-edit neighbours, each once.

    Left out is the half that the other word of a pair generates: an insertion
    here is a deletion there, and of two words that differ in one symbol, the
    one with the lower symbol generates the other.
    """
    places = F.sequence(F.lit(1), F.char_length(word))
    head, tail = lambda i: F.substr(word, F.lit(1), i - 1), lambda i: F.substr(word, i + 1)
    digits = F.array(*(F.lit(str(s)) for s in range(symbols)))
    deleted = F.transform(places, lambda i: F.concat(head(i), tail(i)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(digits, lambda s: s > F.substr(word, i, F.lit(1))), lambda s: F.concat(head(i), s, tail(i)))))
    return F.array_distinct(F.concat(F.array(word), deleted, replaced))


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """(word, n, near, near_n): every pair of ``words`` (word, n; each word
    once) that differs by one inserted, deleted or replaced character, in both
    directions.

    Reduced words that are one edit apart at most meet at a hash of the
    neighbourhood of one of them; the words themselves are compared then. More
    symbols (10 at most) mean more neighbours and fewer words that share one.
    """
    if not 2 <= symbols <= 10:
        raise ValueError("symbols must be 2 to 10")
    known = words.select("word", "n", F.xxhash64("word").alias("id"), reduced(F.col("word"), symbols).alias("reduced"))
    hashes = F.transform(_neighbours(F.col("reduced"), symbols), lambda v: F.xxhash64(v))
    # Two numbers for each neighbour; the words join later, when few rows are left.
    generated = known.select(F.col("id").alias("from_id"), F.explode(hashes).alias("meets"))
    reached = known.select(F.xxhash64("reduced").alias("meets"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = generated.join(reached, "meets").join(known.select(F.col("id").alias("from_id"), "word", "n"), "from_id")
    # Words of one reduced form generate each other, so one order of them is enough.
    once = (F.xxhash64(reduced(F.col("word"), symbols)) != F.col("meets")) | (F.col("word") < F.col("near"))
    pairs = kept(met.where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_groups(words: DataFrame, times: int = 10, symbols: int = 8) -> DataFrame:
    """One row (word, n, n_near, form, form_n, root) for each of ``words`` (word, n; each word once).

    n_near counts the words one edit away. The most frequent of them (of
    equals, the first by code points) is the word's ``form`` if it is at least
    ``times`` as frequent (``times`` over 1); otherwise the word has none.
    ``root`` follows forms to the last. No words give no rows.
    """
    words = kept(words.select("word", "n").where(F.col("word").isNotNull()))
    best = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    found = kept(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n")))
    # Each form is ``times`` as frequent, which bounds the steps to a root; every round doubles the steps taken.
    steps = log(max(found.agg(F.max("n")).first()[0] or 1, times), times)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(steps, 2)) + 1):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = kept(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents table with their near words, more frequent forms and roots."""
    found = spelling_groups(word_counts(read_table(spark, tables_dir, "documents")))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
