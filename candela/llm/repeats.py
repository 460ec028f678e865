"""Finding every fixed-length window that occurs more than once in a corpus.

Texts are sequences of codes: words or bytes. Each window of `width` codes is assigned the run of
`gram` codes in it that has the lowest hash. Equal windows have equal lowest grams at equal places, so

- a stretch of neighbouring windows with one lowest gram needs comparing only with stretches of the
  same gram, and a gram that occurs once settles all windows of its stretch;
- stretches equal in all their codes repeat as a whole;
- what is left are the edges of repeated passages: one stretch of each distinct content, whose
  windows are hashed and counted one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.hashing import lowest_in_windows, prefix_sums, span_hashes, window_hashes
from candela.llm.texts import by_columns, kept

STRETCHES = pa.schema([("gram", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()),
                       ("first", pa.int32()), ("many", pa.int32()), ("turn", pa.int32()), ("near", pa.int32())])
#: Removed places of a text.
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<start: long, end: long>>"
WINDOWS = pa.schema([("window", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32())])


def stretches(codes: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Gram, content, first window and number of windows of each stretch of a text."""
    n = len(codes) - width + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    grams = window_hashes(codes, gram)
    lowest = lowest_in_windows(grams, width - gram + 1)
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    many = np.diff(first, append=n)
    content = span_hashes(prefix_sums(codes), first, first + many - 1 + width)
    return grams[lowest[first]], content ^ (many * 0x9E3779B1).astype(np.uint64), first, many


def turns(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how many equal ones stand before it, and how many there are in all."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    many = np.diff(starts, append=len(keys))
    turn, times = np.empty(len(keys), np.int32), np.empty(len(keys), np.int32)
    turn[order] = np.arange(len(keys)) - np.repeat(starts, many)
    times[order] = np.repeat(many, many)
    return turn, times


def covered(n: int, spans: list[dict] | None, width: int) -> np.ndarray:
    """Which of n codes lie in a window of the given spans of windows."""
    turns = np.zeros(n + 1, np.int64)
    for span in spans or ():
        turns[min(span["first"], n)] += 1
        turns[min(span["first"] + span["many"] - 1 + width, n)] -= 1
    return np.cumsum(turns[:-1]) > 0


def runs(marked: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of marked places."""
    turns = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0)).tolist()
    return list(zip(turns[::2], turns[1::2]))


def repeated_windows(texts: DataFrame, codes: Callable[[str], np.ndarray], width: int, gram: int,
                     spare_first: bool) -> DataFrame:
    """doc_id and spans (first, many) of the windows that occur more than once in (doc_id, text).

    With `spare_first` the earliest occurrence, by doc_id and place, is not among them. Documents
    without such windows have no row. All counting is exact up to collisions of 64-bit hashes.
    """
    def parse(rows):
        found = [stretches(codes(row["text"]), width, gram) for row in rows]
        grams, content, first, many = map(np.concatenate, zip(*found))
        doc_ids = np.repeat([row["doc_id"] for row in rows], [len(f[0]) for f in found])
        yield (grams.view(np.int64), content.view(np.int64), doc_ids, first.astype(np.int32), many.astype(np.int32),
               *turns(grams))

    def hash_windows(rows):
        for row in rows:
            every = window_hashes(codes(row["text"]), width).view(np.int64)
            at = np.concatenate([np.arange(s["first"], s["first"] + s["many"]) for s in row["spans"]])
            at = np.unique(at[at < len(every)])
            yield every[at], np.full(len(at), row["doc_id"]), at.astype(np.int32)

    named = texts.where("doc_id IS NOT NULL")
    # A gram met more than once in a batch is common for sure. Only its first stretch goes to the task
    # that counts the gram; the others are dealt out by their turn, so a very common gram fills no task.
    parsed = (named.mapInArrow(by_columns(parse, STRETCHES), "gram long, content long, doc_id long, first int, many int, turn int, near int")
              .repartition("gram", "turn"))
    # The filter looks at every column, so that this count reads the same exchange as the join.
    common = (parsed.groupBy("gram", "turn").agg(F.sum("near").alias("times"), F.bit_xor(F.hash("content", "doc_id", "first", "many")).alias("all"))
              .where("times > 1 AND all IS NOT NULL").select("gram", "turn"))
    shared = kept(parsed.join(common, ["gram", "turn"]).drop("turn", "near"), "shared-stretches")

    contents = shared.groupBy("gram", "content").agg(
        F.min(F.struct("doc_id", "first")).alias("origin"), F.max("many").alias("many"), F.count(F.lit(1)).alias("times"))
    contents = kept(contents, "stretch-contents")
    whole = shared.join(contents.where("times > 1").select("gram", "content", "origin"), ["gram", "content"])
    if spare_first:
        whole = whole.where("struct(doc_id, first) > origin")

    edges = contents.groupBy("gram").count().where("count > 1").select("gram")
    edges = (contents.join(edges, "gram").select("origin.doc_id", F.struct("origin.first", "many").alias("span"))
             .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))
    windows = (named.join(edges, "doc_id")
               .mapInArrow(by_columns(hash_windows, WINDOWS), "window long, doc_id long, first int").repartition("window"))
    again = windows.groupBy("window").agg(F.min(F.struct("doc_id", "first")).alias("origin"),
                                          F.max(F.struct("doc_id", "first")).alias("last")).where("origin < last")
    single = windows.join(again, "window").withColumn("many", F.lit(1))
    if spare_first:
        single = single.where("struct(doc_id, first) > origin")

    single = kept(single.select("doc_id", "first", "many"), "repeated-windows")
    columns = ["doc_id", F.struct("first", "many").alias("span")]
    spans = whole.select(columns).union(single.select(columns)).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return kept(spans, "repeated-spans")
