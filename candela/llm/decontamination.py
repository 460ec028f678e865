"""Finding benchmark passages in documents by winnowed fingerprints, with SQL functions alone.

Every run of GRAM words has a hash. Of each sliding window of such hashes the lowest is kept as a
fingerprint, so a text and an item that share a run of `window` words share a fingerprint. Documents
and items are joined on fingerprints; in the documents found, whole windows are then compared word by
word. Items shorter than a window are looked up by the hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.texts import kept

GRAM = 5
#: Rows of benchmark fingerprints or windows up to which they are sent to every executor.
BROADCAST_ROWS = 500_000
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    low = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(low, NO_WORD), lambda w: w != "")


def each_run(n: int, what: str) -> Column:
    """`what` for every run of n words, as an array; `run` stands for the words of the run."""
    each = what.replace("run", f"slice(words, i, {n})")
    return F.expr(f"if(size(words) < {n}, array(), transform(sequence(1, size(words) - {n - 1}), i -> {each}))")


def fingerprints(window: int) -> Column:
    """The lowest hash of each window of GRAM-word runs, once each; shorter texts have none."""
    span = window - GRAM + 1
    near = ", ".join(f"hashes[i + {j}]" for j in range(span))
    lowest = f"transform(sequence(0, size(hashes) - {span}), i -> least({near}))"
    return F.expr(f"if(size(hashes) < {span}, array(), array_distinct({lowest}))")


def sized(rows: DataFrame) -> DataFrame:
    """Marks rows for broadcast if they are few; otherwise both sides of a join are shuffled."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, hits, items and contaminated of every row's whole text.

    A word is hit if it lies in a run of `window` words that a benchmark item holds too, or in all the
    words of an item that has fewer. hits lists the runs of hit words as (start, end, items), in words
    with ends exclusive, each with the ids of the items found in it; items has the ids of all of them.
    Ids are strings in ascending order. Null texts and items without words match nothing. Rows that share a doc_id are taken for copies of one document; rows without one match
    nothing. Empty tables give an empty result or one without hits.
    """
    items = kept(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
                 .where("size(words) > 0"), "benchmark-words")
    lengths = [window, *(r[0] for r in items.where(f"size(words) < {window}").select(F.size("words")).distinct().collect())]
    worded = docs.select("doc_id", words(F.col("text")).alias("words"))

    def printed(rows: DataFrame, *columns) -> DataFrame:
        hashed = rows.select(*columns, each_run(GRAM, "xxhash64(run)").alias("hashes"))
        return hashed.select(*columns[:1], *(c for c in hashed.columns[1:-1]), fingerprints(window).alias("prints"))

    prints = kept(printed(worded, "doc_id", F.size("words").alias("n_words")), "fingerprints")
    wanted = printed(items, "item_id").select(F.explode("prints").alias("print")).distinct()
    suspects = prints.select("doc_id", F.explode("prints").alias("print")).join(sized(wanted), "print", "left_semi").select("doc_id")
    for n in lengths[1:]:
        short = items.where(F.size("words") == n).select(F.xxhash64("words").alias("print")).distinct()
        found = worded.select("doc_id", F.explode(each_run(n, "xxhash64(run)")).alias("print"))
        suspects = suspects.union(found.join(sized(short), "print", "left_semi").select("doc_id"))

    def runs(rows: DataFrame, key: str) -> DataFrame:
        every = [rows.select(key, F.lit(n).alias("n"), F.posexplode(each_run(n, "array_join(run, ' ')")).alias("at", "run"))
                 for n in lengths]
        for other in every[1:]:
            every[0] = every[0].union(other)
        return every[0]

    item_runs = runs(items, "item_id").where(F.col("n") == F.lit(window)).select("item_id", "n", "run").union(
        items.where(f"size(words) < {window}").select("item_id", F.size("words"), F.array_join("words", " "))).distinct()
    # The texts of the documents found, not their fingerprints, decide.
    suspected = worded.join(suspects.distinct(), "doc_id", "left_semi")
    hits = kept(runs(suspected, "doc_id").join(sized(item_runs), ["n", "run"]).select("doc_id", "at", "n", "item_id"), "hits")

    # A run of hit words starts where no earlier match reaches; all matches up to the next start belong to it.
    order = Window.partitionBy("doc_id").orderBy("at", "n")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    places = (hits.groupBy("doc_id", "at", "n").agg(F.collect_set("item_id").alias("found"))
              .withColumn("end", F.col("at") + F.col("n"))
              .withColumn("opens", F.when(reached.isNull() | (F.col("at") > reached), F.col("at")))
              .withColumn("start", F.max("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    spans = places.groupBy("doc_id", "start").agg(
        F.max("end").alias("end"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"))
    found = spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.collect_list(F.struct("start", "end", "items"))).alias("hits"))
    none = F.expr("cast(array() AS array<struct<start: int, end: int, items: array<string>>>)")
    return (prints.join(found, "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("hits", none).alias("hits"))
            .select("*", F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
                    (F.col("n_hit") > 0).alias("contaminated")))
