"""Secrets in texts, told from copied examples by how many repositories and owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import kept, read_table

# Kinds with their patterns, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}+", 0, 16),
}
# Random-looking words in letters of both cases and digits, reported only where one owner has them.
KEY = "key"
_KEY = (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", 0, 20)
_ORDER = [*PATTERNS, KEY]


def _matches(text: Column, kind: str) -> Column:
    """(kind, i, gap, length, secret) of each match: characters since the last one, its own, and the secret."""
    pattern, group, _ = (PATTERNS | {KEY: _KEY})[kind]
    gaps = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    whole = F.regexp_extract_all(text, F.lit(pattern), 0)
    secret = F.regexp_extract_all(text, F.lit(pattern), group) if group else whole
    rows = F.transform(F.arrays_zip(whole.alias("whole"), secret.alias("secret"), gaps.alias("gap")), lambda m, i: F.struct(
        F.lit(_ORDER.index(kind)).alias("kind"), i.alias("i"), m["gap"].alias("gap"), F.length(m["whole"]).alias("length"),
        m["secret"].alias("secret")))
    # The last gap follows the last match.
    return F.when(text.rlike(pattern), F.filter(rows, lambda m: m["secret"].isNotNull())).otherwise(F.array())


def _searched(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Every document with a number of its own and all matches in its text."""
    every = F.concat(*(_matches(F.col("text"), kind) for kind in _ORDER))
    return (docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "repository", "owner", F.xxhash64("text").alias("content"), every.alias("matches"),
                    F.monotonically_increasing_id().alias("row")))


def _candidates(searched: DataFrame) -> DataFrame:
    """A row for each candidate with its place in the text."""
    found = searched.select("row", "content", "repository", "owner", F.explode("matches").alias("m"))
    so_far = Window.partitionBy("row", "m.kind").orderBy("m.i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    placed = found.select("row", "content", "repository", "owner", "m.kind", (end - F.col("m.length")).alias("start"), end.alias("end"),
                          "m.secret")
    least = F.element_at(F.array(*(F.lit((PATTERNS | {KEY: _KEY})[kind][2]) for kind in _ORDER)), F.col("kind") + 1)
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[a-z]") & F.col("secret").rlike("[A-Z]")
    return (placed.where((F.length("secret") >= least) & ((F.col("kind") < len(PATTERNS)) | mixed))
            .withColumn("secret", F.unhex(F.sha2("secret", 256))))


def owner_counts(candidates: DataFrame) -> DataFrame:
    """(secret, repositories, owners, origins) for each secret's hash; origins
    are the owners when copies of one text count for a single owner. Repeated
    uses are reduced before each shuffle, so an example that is copied
    everywhere costs one row for each task, repository and owner."""
    origins = (candidates.groupBy("secret", "content").agg(F.min("owner").alias("owner"))
               .groupBy("secret", "owner").agg(F.lit(1).alias("one")).groupBy("secret").agg(F.count("*").alias("origins")))
    different = lambda column, name: (candidates.groupBy("secret", column).agg(F.lit(1).alias("one"))
                                      .groupBy("secret").agg(F.count("*").alias(name)))
    return different("repository", "repositories").join(different("owner", "owners"), "secret").join(origins, "secret")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 1,
                 max_repositories: int = 10) -> DataFrame:
    """One row (doc_id, spans) for each row of ``docs``; spans are (start, kind,
    end, live, repositories, owners) in code points, end exclusive, by start and kind.

    Every candidate's hash is counted over the distinct repositories and
    owners of the corpus. One that at most ``max_repositories`` repositories
    and ``max_owners`` owners have is live; others are examples that were
    copied around. A whole text that was copied to other owners still counts
    for one. Spans of PATTERNS always
    stay; a random-looking word outside them is added only if live. Null and
    empty texts have none; a null repository or owner counts as one of its own.
    Rows that repeat a doc_id are searched one by one; other columns are ignored.
    """
    # Stored, since a row that is computed again may get another number.
    searched = kept(_searched(docs, repository, owner))
    found = kept(_candidates(searched))
    judged = found.join(owner_counts(found), "secret").withColumn(
        "live", (F.col("origins") <= max_owners) & (F.col("repositories") <= max_repositories))
    by_place = Window.partitionBy("row").orderBy("start", "kind")
    pattern = F.col("kind") < len(PATTERNS)
    before = F.max(F.when(pattern, F.col("end"))).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(pattern, F.col("start"))).over(by_place.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    shown = judged.withColumn("apart", apart).where(pattern | (F.col("live") & F.col("apart")))
    spans = shown.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "live", "repositories", "owners"))).alias("spans"))
    named = F.transform("spans", lambda s: s.withField("kind", F.element_at(F.array(*map(F.lit, _ORDER)), s["kind"] + 1)))
    return (searched.select("doc_id", "row").join(spans, "row", "left")
            .select("doc_id", F.coalesce(named, F.array()).alias("spans")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table with counts and a digest of the pattern spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != KEY)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
