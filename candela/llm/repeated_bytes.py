"""Removing every repetition of a long byte string but the first, after a prefix-free parse.

A rolling hash sets triggers in the texts, at most a window apart, which cut them into phrases. The
dictionary holds each distinct phrase with the text that its windows reach into, and the parse is
the order of phrases in the documents. Occurrences of one dictionary entry are equal for the whole
window length, so only its earliest one is looked at again, next to other entries with the same
trigger. Highly repetitive text thus costs little more than one copy of it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.hashing import BYTE_CODES, utf8
from candela.llm.repeats import SPANS, SPANS_DDL, covered, repeated_windows, runs
from candela.llm.texts import by_batch, whole_texts

#: Bytes of a trigger. Shorter ones repeat by chance, longer ones make more phrases.
TRIGGER = 36
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("removed", SPANS), ("left", pa.binary())])


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, removed and left of every row's whole text as UTF-8.

    A byte goes if it lies in a string of `length` bytes that also starts earlier: in a document of
    smaller doc_id, or further ahead in the same one. removed lists the maximal removed runs as
    (start, end) in bytes, ends exclusive. left has the other bytes; it is binary, as a run may end
    inside a character. Null and short texts lose nothing. Rows that share a doc_id are taken for copies
    of one document, none earlier than the other; rows without one keep all bytes. An empty table gives
    an empty one.
    """
    texts = whole_texts(docs)
    spans = repeated_windows(texts, lambda text: BYTE_CODES[utf8(text)], length, min(TRIGGER, length), spare_first=True)

    def remove(rows):
        for row in rows:
            data = utf8(row["text"])
            gone = covered(len(data), row["spans"], length)
            yield row["doc_id"], len(data), int(gone.sum()), runs(gone), data[~gone].tobytes()

    return texts.join(spans, "doc_id", "left").mapInArrow(
        by_batch(remove, RESULT), f"doc_id long, n_bytes long, n_removed long, removed {SPANS_DDL}, left binary")
