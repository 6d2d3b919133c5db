"""Benchmark decontamination: find test passages in training documents and cut them out.

Every run of ten words of a benchmark item is a window; an item with fewer words is one
window.  Windows are kept by their hash in a broadcast table.  Documents are scanned once:

1. Each window names its longest word as its anchor.  A bit table of anchor hashes, two
   kilobytes large, lets a scan drop nearly all positions of a document without a join.
2. What is left is joined with the windows of that anchor, and the document's
   words at that place are compared with the window's words.
3. All words inside a confirmed window are hit.

Only DataFrame functions are used.  The benchmark is broadcast when it has at most
``BROADCAST_WINDOWS`` windows, and joined by shuffling anchors beyond that.

Texts that are null have no words.  Rows that repeat a document id are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
#: Windows sent to all executors at most, some 200 bytes each.
BROADCAST_WINDOWS = 200_000
#: Places in the table of anchor hashes.
ANCHOR_BITS = 1 << 14
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither digits nor letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of a text: A-Z in lower case, cut at every ASCII character but digits and letters."""
    words = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows: anchor, its offset, the words (gram) and the ids of the items with them."""
    words = items.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    grams = words.select("item_id", "words", F.explode(starts).alias("start")) \
        .select("item_id", F.slice("words", F.col("start"), WINDOW).alias("gram")) \
        .groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    longest = F.array_max(F.transform("gram", F.length))
    offset = F.array_position(F.transform("gram", F.length), longest).cast("int") - 1
    return grams.withColumn("offset", offset).withColumn("anchor", F.get("gram", F.col("offset")))


def hit_ranges(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, ranges (start and end of every confirmed window,
    counted in words from 0) and items (ids with a confirmed window, each once)."""
    windows = benchmark_windows(items).persist()
    try:
        small = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
        place = F.pmod(F.xxhash64("anchor"), F.lit(ANCHOR_BITS)).cast("int")
        places = [r[0] for r in windows.select(place).distinct().collect()]
    finally:
        windows.unpersist()
    bits = [0] * (ANCHOR_BITS // 64)
    for at in places:
        bits[at // 64] |= 1 << at % 64
    table = F.array(*[F.lit(b - (1 << 64) if b >> 63 else b).cast("bigint") for b in bits])
    words = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             normalised_words(F.col("text")).alias("words"))

    def maybe_anchor(word: Column, i: Column) -> Column:
        hashed = F.pmod(F.xxhash64(word), F.lit(ANCHOR_BITS)).cast("int")
        return F.when(F.getbit(F.get(table, F.shiftright(hashed, 6)), hashed.bitwiseAND(63)) == 1, i)

    marked = F.transform("words", maybe_anchor)
    places_left = words.select("row", "doc_id", "words", F.explode_outer(F.array_compact(marked)).alias("at")) \
        .withColumn("anchor", F.get("words", F.col("at")))
    windows = benchmark_windows(items)
    found = places_left.join(F.broadcast(windows) if small else windows, "anchor", "left")
    start = F.col("at") - F.col("offset")
    same = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("gram")) == F.col("gram"))
    confirmed = F.when(same, F.struct(start.alias("start"), (start + F.size("gram")).alias("end")))
    return found.select("row", "doc_id", F.size("words").alias("n_words"), confirmed.alias("hit"),
                        F.when(same, F.col("items")).alias("items")) \
        .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                            F.collect_set("hit").alias("ranges"),
                            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")) \
        .drop("row")


def covered_words(ranges: Column) -> Column:
    """How many words the ranges of a row cover, each counted once."""
    merged = F.aggregate(
        F.array_sort(ranges), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda seen, r: F.struct(F.greatest(seen["upto"], r["end"]).alias("upto"),
                                 (seen["n"] + F.greatest(r["end"] - F.greatest(seen["upto"], r["start"]), F.lit(0)))
                                 .alias("n")))
    return merged["n"]


def without_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` with the words inside benchmark windows cut out of ``text``.

    In a text with a hit the separators after each kept word stay; all other texts are unchanged.
    """
    key = F.xxhash64("doc_id", "text")
    hits = hit_ranges(documents.select(key.alias("doc_id"), "text"), items).where(F.size("ranges") > 0) \
        .groupBy(F.col("doc_id").alias("_key")).agg(F.first("ranges").alias("_ranges"))
    # Each word together with the separators after it; separators before the first word stay.
    parts = F.regexp_extract_all("text", F.lit(r"([0-9A-Za-z\x{80}-\x{10FFFF}]+" + _SEPARATORS[:-1] + "*)"), 1)
    kept = F.filter(parts, lambda part, i: ~F.exists("_ranges", lambda r: (r["start"] <= i) & (i < r["end"])))
    head = F.regexp_extract("text", "^" + _SEPARATORS[:-1] + "*", 0)
    return documents.withColumn("_key", key).join(hits, "_key", "left") \
        .withColumn("text", F.when(F.col("_ranges").isNull(), F.col("text"))
                    .otherwise(F.concat(head, F.array_join(kept, "")))) \
        .drop("_key", "_ranges")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document.

    One row per document: doc_id, n_words, n_hit (words inside passages), n_items and
    items_sha256 (the items found, sorted as strings and joined by commas), contaminated.
    """
    found = hit_ranges(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                       spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = covered_words(F.col("ranges")).cast("bigint")
    return found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("ranges") > 0).alias("contaminated"))
