"""Benchmark items found in documents, also with other numbers, names and units.

Numbers, names and units are replaced by a placeholder of their type. What is left,
the template, is compared in windows of words: every window of the items and of the
documents is hashed, so a run of `WINDOW` shared words is found wherever it lies. The
windows of the items are few and sent to all tasks; those of the documents are looked up
where they arise, and only hits are moved. For each match, item and document are laid
side by side and the words counted, and the values behind the placeholders are compared: wherever
the item repeats a value, the document must repeat its own.

Everything is an expression of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import checkpoint_table

WINDOW = 6
MIN_SHARE = 0.7

# Placeholders are private-use characters, which ordinary text does not hold.
NUMBER, NAME, UNIT = "", "", ""

UNITS = ("mm cm m km in ft yd mi mile miles metre metres meter meters inch inches feet foot "
         "mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
         "ml cl l litre litres liter liters gallon gallons ms s sec second seconds min minute minutes "
         "h hr hour hours day days week weeks month months year years kmh mph "
         "euro euros dollar dollars cent cents percent degrees")

_SPACE = "[\\x20\\x09-\\x0D]+"


def marked_words(text: Column) -> Column:
    """The words in lower case without punctuation; a name or unit keeps its value
    behind the placeholder of its type. Words of punctuation alone are left out.

    A name is a word with only its first letter known to be a capital, after a word that
    does not end a sentence; a unit is a word of `UNITS` after a number.
    """
    names = F.regexp_replace(text, "([\\p{L}\\p{N},;][\\x20\\x09-\\x0D])(?=\\p{Lu}\\p{Ll})", f"$1{NAME}")
    plain = F.lower(F.regexp_replace(names, f"[^\\p{{L}}\\p{{N}}{NAME}\\x20\\x09-\\x0D]+", ""))
    units = F.regexp_replace(plain, f"(?<=\\p{{N}})([\\x20\\x09-\\x0D]*)(?={'|'.join(UNITS.split())})"
                             f"({'|'.join(sorted(UNITS.split(), key=len, reverse=True))})(?!\\p{{L}})",
                             f"$1{UNIT}$2")
    return F.filter(F.split(units, _SPACE), lambda word: word != "")


def template(word: Column) -> Column:
    """The word with its values replaced by placeholders."""
    first = F.substring(word, 1, 1)
    return (F.when(first.isin(NAME, UNIT), first)
            .when((first >= "0") & (first <= "9"), F.regexp_replace(
                F.regexp_replace(word, f"{UNIT}.*", UNIT), "\\p{N}+", NUMBER))
            .otherwise(word))


def _windows(words: Column) -> Column:
    """(place, hash) of every window; none in a shorter text."""
    last = F.size(words) - F.lit(WINDOW)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("place"), F.xxhash64(F.slice(words, i + 1, WINDOW)).alias("window")))


def template_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text",
                   min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold at least `min_share` of the words of a benchmark item.

    Returns one row per document and item: their keys, `n_words` of the item,
    `n_shared` of them found, and `n_changed`, the placeholders with another value.
    A passage whose values contradict each other is not reported, nor one without
    `WINDOW` shared words in a row. Items of fewer than
    `WINDOW` words, null texts and rows without a key have no matches; equal items
    are each reported. Rows that share a key count as one document. Other columns are
    not read.
    """
    spark = docs.sparkSession
    bench = items.select(F.col(item_key).alias("item"), marked_words(F.col(item_text)).alias("item_words"))
    bench = checkpoint_table(bench.where("item is not null").distinct(), spark, "benchmark-words")
    windows = checkpoint_table(bench.select("item", F.inline(
        _windows(F.transform("item_words", template)))), spark, "benchmark-windows")

    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    words = known.select("key", F.transform(marked_words(F.col("text")), template).alias("words"))
    chunks = words.select("key", F.inline(_windows(F.col("words"))))
    hits = chunks.join(F.broadcast(windows.select("window").distinct()), "window", "left_semi")
    hits = checkpoint_table(hits, spark, "benchmark-hits")
    spots = hits.join(windows.withColumnRenamed("place", "item_place"), "window").select(
        "key", "item", (F.col("place") - F.col("item_place")).alias("start")).distinct()

    texts = known.join(spots.select("key").distinct(), "key", "left_semi").select(
        "key", marked_words(F.col("text")).alias("doc_words"))
    aligned = spots.join(texts, "key").join(bench, "item").select(
        "key", "item", "start", F.size("item_words").alias("n_words"),
        F.transform("item_words", lambda word, i: F.struct(
            i.alias("at"), word.alias("own"),
            F.get("doc_words", F.col("start") + i).alias("found"))).alias("pairs"))
    same = aligned.withColumn("pairs", F.filter(
        "pairs", lambda p: template(p["own"]) == template(p["found"])))
    slots = F.filter("pairs", lambda p: p["own"].rlike(f"^[{NAME}{UNIT}\\p{{N}}]"))
    values = same.withColumn("slots", F.array_distinct(F.transform(
        slots, lambda p: F.struct(p["own"], p["found"]))))
    consistent = values.where(F.size("slots") == F.size(F.array_distinct(
        F.transform("slots", lambda p: p["own"]))))
    changed = F.size(F.filter("slots", lambda p: p["own"] != p["found"]))
    places = consistent.select("key", "item", "n_words", changed.alias("n_changed"),
                               F.explode(F.transform("pairs", lambda p: p["at"])).alias("at"))
    return places.groupBy("key", "item", "n_words").agg(
        F.count_distinct("at").alias("n_shared"), F.max("n_changed").cast("long").alias("n_changed")).where(
        F.col("n_shared") >= min_share * F.col("n_words")).select(
        F.col("key").alias(key), F.col("item").alias(item_key), F.col("n_words").cast("long").alias("n_words"),
        "n_shared", "n_changed")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return template_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
