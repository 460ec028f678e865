"""Removing passages of words that stand in more than one place."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.hashing import utf8, word_hashes
from candela.llm.repeats import SPANS, SPANS_DDL, covered, repeated_windows, runs
from candela.llm.texts import by_batch, whole_texts

#: Words of the runs that pick which windows to compare. Shorter ones repeat by chance.
GRAM = 12
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", SPANS),
                    ("text", pa.string())])


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed, removed and text of every row's whole text.

    Words are runs of other bytes than ASCII white space. A word goes if it lies in a run of `window`
    words that also starts anywhere else, in the same text or another; overlapping runs merge into one
    interval. removed lists these intervals as (start, end) in words, ends exclusive, and text has the
    words left, joined by one space. Null and short texts lose nothing. Rows that share a doc_id are
    taken for copies of one document; rows without one keep all words. An empty table gives an empty one.
    """
    texts = whole_texts(docs)
    spans = repeated_windows(texts, lambda text: word_hashes(utf8(text)), window, min(GRAM, window), spare_first=False)

    def remove(rows):
        for row in rows:
            words = row["text"].encode().split()
            gone = covered(len(words), row["spans"], window)
            left = [w for w, g in zip(words, gone.tolist()) if not g] if row["spans"] else words
            yield row["doc_id"], len(words), int(gone.sum()), runs(gone), b" ".join(left).decode()

    return texts.join(spans, "doc_id", "left").mapInArrow(
        by_batch(remove, RESULT), f"doc_id long, n_words long, n_removed long, removed {SPANS_DDL}, text string")
