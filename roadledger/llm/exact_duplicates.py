"""Exact duplicate documents by a stateful stream over content digests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ascii_lower, kept, read_table, shared_folder, utf8

# State lies on disk, and a store takes no more room there than its digests need.
DISK_BACKED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def seen_digests(arrivals: DataFrame) -> DataFrame:
    """Streaming state of (digest, doc_id, locator) arrivals: per digest the
    largest id with its locator and the number of rows. There is no watermark,
    so no digest ever expires; rows are combined before the shuffle, so a text
    that arrives very often reaches its key as one row per task."""
    return arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("newest"), F.count("*").alias("size"))


def digest_groups(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Run the stream over the digests in ``landing`` until none is left and
    read its state back: (digest, keep_id, locator, group_size). A later run
    with the same ``state`` goes on with the digests that landed since."""
    before = {key: spark.conf.get(key, None) for key in DISK_BACKED_STATE}
    for key, value in DISK_BACKED_STATE.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema("doc_id long, digest binary, locator string").parquet(landing)
        query = (seen_digests(arrivals).writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.format("statestore").load(state).select(
        "key.digest", F.col("value.max.doc_id").alias("keep_id"), F.col("value.max.locator").alias("locator"),
        F.col("value.count").alias("group_size"))


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row (doc_id, keep_id, group_size, kept, digest, locator) for each row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest doc_id of a group stays. Every digest goes
    through the stateful stream; where one was met again, the whole texts are
    compared, so that a clash of digests never joins different texts.
    ``locator`` names the file that holds the kept text, where Spark knows it.
    Rows that repeat both id and text can't be told apart and share their
    flags; a null id stays only where its group has no other. Other columns
    are ignored, and no rows give none.
    """
    spark = docs.sparkSession
    landing, state = shared_folder(spark, "digests"), shared_folder(spark, "digest-state")
    contents = docs.select("doc_id", ascii_lower(utf8(F.col("text"))).alias("content")).withColumn("digest", digest(F.col("content")))
    docs.select("doc_id", digest(ascii_lower(utf8(F.col("text")))).alias("digest"),
                F.input_file_name().alias("locator")).write.parquet(landing)
    rows = spark.read.parquet(landing).select("doc_id", "digest")
    groups = digest_groups(spark, landing, state)
    result = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "locator"]

    # Stored in eight bytes each, so that Spark knows their size and can mostly send them to the tasks instead of
    # shuffling texts. A text that shares only those bytes does no harm: it is grouped by its content.
    hits_at, hit = shared_folder(spark, "digest-hits"), F.xxhash64("digest").alias("hit")
    groups.where("group_size > 1").select(hit).write.parquet(hits_at)
    # Grouped by content alone, so that copies are combined before they are shuffled.
    texts = (contents.withColumn("hit", hit).join(spark.read.parquet(hits_at), "hit", "left_semi").groupBy("content")
             .agg(F.min("digest").alias("digest"), F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    per_digest = Window.partitionBy("digest")
    clashing = kept(texts.withColumn("texts", F.count("*").over(per_digest)).where("texts > 1").drop("texts"))
    grouped = rows.join(groups, "digest")
    if clashing.isEmpty():
        return grouped.select(*result)
    apart = contents.join(clashing, ["digest", "content"]).withColumn("locator", F.lit(None).cast("string"))
    return (grouped.join(clashing.select("digest"), "digest", "left_anti").select(*result)
            .union(apart.select(*result)))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table with their SHA-256 digests."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest", "locator")
