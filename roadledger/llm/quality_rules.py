"""Quality rules: repetition counts and divergence from the usual text of a language."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WHITE_SPACE, kept, read_table, words

# Frequent function words by language; the bins of the common-word histogram.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "on", "as", "be"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "qui", "est", "pour", "dans"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "nicht"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "para"),
}
# Characters left out to count a class; what no class counts is a letter or mark.
CHARACTER_CLASSES = {"symbols": r"[^#*$%&|<>]+", "capitals": r"[^\p{Lu}]+", "digits": r"[^0-9]+",
                     "punctuation": r"[^.,;:!?'\"()\[\]{}/_@=+~-]+"}
# Most of any text belongs to none of the classes and is left out in one pass.
_UNCLASSED = r"[a-z\x20]+"


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules. Distances are Jensen-Shannon distances from 0 to 1,
    judged only from ``guard_words`` words on, as short texts vary by chance.
    A text without any common word lies only about 0.30 from the mean of its
    language, and nearly all clean texts lie within 0.28."""

    min_words: int = 10
    max_repeat_percent: int = 20
    guard_words: int = 50
    max_class_distance: float = 0.30
    max_word_distance: float = 0.28
    common_words: dict[str, tuple[str, ...]] = field(default_factory=lambda: COMMON_WORDS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once and stays an object between
    the steps, where a column of its own would be written out and read again."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words_: Column, window: int) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    The windows' hashes are sorted with their positions, so that equal ones
    are neighbours; then each repeated window adds the words that the next one
    doesn't cover. Only texts with a repeated hash are sorted."""
    hashes = F.transform(F.slice(words_, 1, F.greatest(F.size(words_) - (window - 1), F.lit(0))),
                         lambda word, i: F.xxhash64(word, *(F.get(words_, i + k) for k in range(1, window))))

    def covered(places: Column) -> Column:
        same = lambda place, i: F.coalesce(F.get(places, i)["hash"] == place["hash"], F.lit(False))
        repeated = F.filter(places, lambda place, i: same(place, i - 1) | same(place, i + 1))
        starts = F.sort_array(F.transform(repeated, lambda place: place["at"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(starts, state, lambda s, at: F.struct(
            (s["n"] + F.least(F.lit(window), at - s["last"])).alias("n"), at.alias("last")), lambda s: s["n"])

    placed = lambda found: F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _let(hashes, lambda found: F.when(F.size(found) > F.size(F.array_distinct(found)), _let(placed(found), covered))
                .otherwise(0))


def _common_counts(words_: Column, bins: list[str]) -> Column:
    """The words of ``bins`` in the text with their counts. In sorted order, a
    word's count is the distance from its first place to that of the next word."""
    def counts(met: Column) -> Column:
        return _let(F.array_distinct(met), lambda found: F.transform(found, lambda word, i: F.struct(
            word.alias("word"), (F.when(i + 1 == F.size(found), F.size(met) + 1)
                                 .otherwise(F.array_position(met, F.get(found, i + 1)))
                                 - F.array_position(met, word)).alias("n"))))

    return _let(F.sort_array(F.filter(words_, lambda word: word.isin(bins))), counts)


def document_statistics(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Counts of each text: (doc_id, language, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, classes, common). ``classes`` counts
    characters by class and ``common`` the common words met."""
    text = F.coalesce(F.col("text"), F.lit(""))
    language = F.when(F.col("lang").isin(*limits.common_words), F.col("lang")).otherwise("other")
    bins = sorted({word for listed in limits.common_words.values() for word in listed})
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    of_words = _let(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w, 5).alias("n_repeat_words"), _common_counts(w, bins).alias("common")))
    classes = _let(F.regexp_replace(text, _UNCLASSED, ""), lambda marks: F.array(
        *(F.length(F.regexp_replace(marks, p, "")).cast("long") for p in CHARACTER_CLASSES.values())))
    counted = docs.select("doc_id", language.alias("language"), of_words.alias("counts"), classes.alias("classes"),
                          _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return counted.select(
        "doc_id", "language", *(F.col(f"counts.{n}").cast("long").alias(n) for n in ("n_words", "word_chars", "n_repeat_words")),
        F.col("classes")[0].alias("n_symbols"), "n_dup_lines", "classes", "counts.common")


def _divergence(p: Column, q: Column) -> Column:
    """What one bin with shares ``p`` and ``q`` adds to the Jensen-Shannon divergence, in bits."""
    half = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / half)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)) / 2


def _class_shares() -> list[Column]:
    """Shares of the character classes, letters last, among the characters of words."""
    counted = [F.col("classes")[i] for i in range(len(CHARACTER_CLASSES))]
    letters = F.greatest(F.col("word_chars") - sum(counted[1:], counted[0]), F.lit(0))
    return [n / F.greatest("word_chars", F.lit(1)) for n in [*counted, letters]]


def language_references(statistics: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The mean histograms of each language over all its documents of
    ``guard_words`` words or more: (language, class_shares, word_shares).
    There is one row for each configured language and one for all others."""
    long_enough = statistics.where(F.col("n_words") >= limits.guard_words)
    classes = long_enough.groupBy("language").agg(
        F.array(*(F.avg(share) for share in _class_shares())).alias("class_shares"), F.count("*").alias("documents"))
    met = long_enough.select("language", "n_words", F.explode("common").alias("bin"))
    common = met.groupBy("language", "bin.word").agg(F.sum(F.col("bin.n") / F.col("n_words")).alias("share"))
    return (classes.join(common, "language", "left").groupBy("language", "class_shares")
            .agg(F.map_from_entries(F.collect_list(F.when(F.col("word").isNotNull(), F.struct(
                "word", F.col("share") / F.col("documents"))))).alias("word_shares")))


def judged(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row for each row of ``docs``: (doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, class_distance,
    word_distance, kept).

    A text fails for too few words or too many repeated ones, or when its
    character classes or common words lie too far from the mean of its
    language. Null and blank texts have no words and fail; a null or unlisted
    language is judged against all documents of such languages. Rows that
    repeat a doc_id are judged one by one, and other columns are ignored.
    """
    statistics = kept(document_statistics(docs, limits))
    references = language_references(statistics, limits)
    compared = statistics.join(F.broadcast(references), "language", "left")

    class_terms = [_divergence(p, F.col("class_shares")[i]) for i, p in enumerate(_class_shares())]
    bins = F.transform("common", lambda bin_: F.struct(
        (bin_["n"] / F.col("n_words")).alias("p"),
        F.coalesce(F.try_element_at("word_shares", bin_["word"]), F.lit(0.0)).alias("q")))
    compared = compared.withColumn("bins", bins)
    total = lambda bins_, share: F.aggregate(bins_, F.lit(0.0), lambda s, b: s + share(b))
    mass = total(F.map_values("word_shares"), lambda q: q)
    met_p, met_q = total(F.col("bins"), lambda b: b["p"]), total(F.col("bins"), lambda b: b["q"])
    # Common words that the text lacks add half their usual share; all other words are one bin.
    word_divergence = (total(F.col("bins"), lambda b: _divergence(b["p"], b["q"])) + (mass - met_q) / 2
                       + _divergence(1 - met_p, 1 - mass))
    root = lambda divergence: F.sqrt(F.greatest(divergence, F.lit(0.0)))
    compared = (compared.withColumn("class_distance", root(sum(class_terms[1:], class_terms[0])))
                .withColumn("word_distance", root(word_divergence)))
    base_failed = ((F.col("n_words") < limits.min_words)
                   | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    diverges = (F.col("n_words") >= limits.guard_words) & (
        (F.col("class_distance") > limits.max_class_distance) | (F.col("word_distance") > limits.max_word_distance))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        "class_distance", "word_distance", (~base_failed & ~F.coalesce(diverges, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for the documents table."""
    return judged(read_table(spark, tables_dir, "documents"))
