"""Benchmark passages in documents, with DataFrame functions only.

Every run of ten normalised words of a benchmark item becomes a hash, and the set of hashes is sent
to all executors.  The scan turns each document into the hashes of its own word windows and keeps
those in the set; a second step compares the words themselves, so a chance collision never counts.
Texts without hits are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.texts import kept_apart, read_documents
from winback.sources.storage import join_path

#: what separates words: all of ASCII but digits and letters
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: windows, and ids of documents with hits, that are sent to all executors at most; more are joined by shuffling
MOST_BROADCAST = 1_000_000


def split_words(text: Column) -> Column:
    """Words of a text as written; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS, -1), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def _rough(text: Column) -> Column:
    """Faster lower case that also joins words which differ only in other letters' case."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def _window_hashes(words: Column, length: int) -> Column:
    """Hash of the ``length`` words from each place on; none if there are fewer words."""
    return F.when(
        F.size(words) >= length,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(length)))
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``item_id``, ``size``, ``window`` (its words joined by blanks) and ``hash`` of all item windows.

    An item with fewer words is one window; an item without words has none.
    """
    words = F.col("words")
    size = F.least(F.size(words), F.lit(length))
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), split_words(lower_ascii(F.col("text"))).alias("words")
    ).where(F.size("words") > 0)
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.slice(words, i, size))
    exploded = items.select("item_id", size.alias("size"), F.explode(windows).alias("words"))
    return exploded.select(
        "item_id", "size", F.array_join("words", " ").alias("window"),
        F.xxhash64(F.transform("words", lambda w: F.xxhash64(_rough(w)))).alias("hash"),
    ).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Every document with the benchmark passages in it.

    Adds to the columns of ``docs``: ``words`` (lower-cased where there are hits) and ``hits``, an array of
    structs with ``at`` (place of the first word, from 1), ``size`` and ``item_id``, empty for a clean
    document.  Null texts have no words; repeated rows stay repeated; documents with a null id take
    part.  A column of ``docs`` called like an added one is replaced.
    """
    windows = kept_apart(benchmark_windows(benchmark, length))
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # at most ``length``
    hashed = F.transform(split_words(_rough(F.col("text"))), lambda w: F.xxhash64(w))
    hashes = docs.select(F.col("doc_id").alias("_hit_id"), hashed.alias("words"))
    known = windows.select("hash", "size", "item_id", "window")
    if windows.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    nothing = F.array().cast("array<struct<at:int,size:int,item_id:string,window:string>>")
    found = docs.withColumn("_likely", nothing)
    if sizes:
        lengths = F.array(*(
            F.struct(F.lit(size).alias("size"), _window_hashes(F.col("words"), size).alias("hashes")) for size in sizes
        ))
        places = hashes.select("_hit_id", F.inline(lengths)).select("_hit_id", "size", F.posexplode("hashes").alias("at", "hash"))
        hits = kept_apart(places.join(known, ["hash", "size"]).groupBy("_hit_id").agg(
            F.collect_set(F.struct(F.expr("at + 1").alias("at"), "size", "item_id", "window")).alias("_likely")
        ))
        same = F.col("doc_id").eqNullSafe(F.col("_hit_id"))
        if hits.count() <= MOST_BROADCAST:
            ids = F.broadcast(hits.select("_hit_id"))
            touched = docs.join(ids, same, "left_semi").join(hits, same).drop("_hit_id")
            found = docs.join(ids, same, "left_anti").withColumn("_likely", nothing).unionByName(touched)
        else:
            found = docs.join(hits, same, "left").drop("_hit_id").withColumn("_likely", F.coalesce("_likely", nothing))
    likely = F.col("_likely")
    words = F.when(F.size(likely) > 0, split_words(lower_ascii(F.col("text")))).otherwise(split_words(F.col("text")))

    def verified(hit: Column) -> Column:
        return F.array_join(F.slice("words", hit["at"], hit["size"]), " ") == hit["window"]

    return found.withColumn("words", words).withColumn(
        "hits", F.transform(F.filter(likely, verified), lambda h: F.struct(h["at"], h["size"], h["item_id"]))
    ).drop("_likely")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    return find_contamination(docs, benchmark, length).where(F.size("hits") == 0).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(join_path(folder, "benchmark.parquet")))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
