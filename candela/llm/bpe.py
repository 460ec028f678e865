"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into leaves, which Spark encodes in parallel. Neighbours are then joined in a
tree: a window around each join is encoded again, and grows until both sides agree exactly with the
encoding of the joined text. Two kinds of agreement are proofs:

- At a space that opens a word a pre-token starts, whatever stands around it, and so it does between
  letters, digits and other signs. A window between two such places therefore fits between what either
  half has outside of it, unless a special string lies across one of them.
- Inside one long pre-token the window's first and last token must be tokens of the halves. A token
  sequence is the encoding of its text if and only if each neighbouring pair is the encoding of that
  pair's text, and then this holds for every pair.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from candela.llm.piece_codes import PieceCodes, byte_symbols
from candela.llm.texts import by_batch, whole_texts

OPENING_SPACE = re.compile(r"(?= [^\s\x1c-\x1f])")
#: Places where a pre-token starts in any text. Apostrophes may belong to the letters after them.
SPLIT = regex.compile(r"""(?=\x20[^\s\x1c-\x1f]) | (?<=\p{L})(?=[^\s\p{L}\x1c-\x1f]) | (?<=\p{N})(?=[^\s\p{N}\x1c-\x1f])
                          | (?<=[^\s\p{L}\p{N}'\x1c-\x1f])(?=[\p{L}\p{N}])""", regex.VERBOSE)
OTHER_SPACE = re.compile(r" (?=\s|$)")
#: Text that is part of one pre-token if it stands inside a longer run of its kind.
ONE_RUN = regex.compile(r"\p{L}+|\p{N}+|[^\S\x1c-\x1f]+|[^\s\p{L}\p{N}'\x1c-\x1f]+")
#: Characters beside a window that must be of its kind too, so that no other split reaches into it.
MARGIN = 4
RESULT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])
RESULT_DDL = "doc_id long, n_tokens long, ids binary, decoded string"
LEAF = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("text", pa.string()),
                  ("ids", pa.binary())])


class ByteBPE:
    """Encodes as the tokenizers library does, without added tokens at the ends, and decodes.

    Token ids are bytes: little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_file: str, memory: int = 700_000):
        self.codes = PieceCodes(tokenizer_file, memory)
        symbols = byte_symbols()
        vocabulary = self.codes.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_of = {i: bytes(symbols[c] for c in s) for s, i in vocabulary.items()
                         if s not in self.codes.specials}
        self.bytes_of |= {i: s.encode() for s, i in self.codes.specials.items()}
        self.merges = Tokenizer.from_file(tokenizer_file)
        self.merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, text: str) -> bytes:
        if OTHER_SPACE.search(text):
            return self.codes.join(OPENING_SPACE.split(text))
        first, *words = text.split(" ")
        return self.codes.join([first, *(" " + w for w in words)])

    def decode(self, ids: bytes) -> str:
        data = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.decode("utf-8", "replace")

    def join_all(self, leaves: list[tuple[str, bytes]]) -> bytes:
        """Joins neighbouring leaves (text, ids) pair by pair until one encoding is left."""
        while len(leaves) > 1:
            pairs = [(a[0] + b[0], self.join(*a, *b)) for a, b in zip(leaves[::2], leaves[1::2])]
            leaves = pairs + leaves[2 * len(pairs):]
        return leaves[0][1]

    def join(self, left: str, left_ids: bytes, right: str, right_ids: bytes, width: int = 64) -> bytes:
        """The ids of left + right, given the ids of either."""
        while width < max(len(left), len(right)):
            joined = (self._between_splits(left, left_ids, right, right_ids, width)
                      or self._inside_run(left, left_ids, right, right_ids, width))
            if joined:
                return joined
            width *= 4
        return self.encode(left + right)

    def _between_splits(self, left, left_ids, right, right_ids, width) -> bytes | None:
        longest = max(map(len, self.codes.specials), default=0)
        near, join = left[-width - longest:] + right[:width + longest], min(len(left), width + longest)
        splits = [m.start() for m in SPLIT.finditer(near, max(0, join - width), join + width)
                  if not any(s in near[max(0, m.start() - len(s) + 1):m.start() + len(s) - 1] for s in self.codes.specials)]
        before, after = [i for i in splits if i < join - 1], [i for i in splits if i >= join]
        if not before or not after:
            return None
        tail, head = near[before[0]:join], near[join:after[0]]
        return (left_ids[:len(left_ids) - len(self.encode(tail))] + self.encode(tail + head)
                + right_ids[len(self.encode(head)):])

    def _inside_run(self, left, left_ids, right, right_ids, width) -> bytes | None:
        if min(len(left), len(right)) < width + MARGIN or not ONE_RUN.fullmatch(
                left[-width - MARGIN:] + right[:width + MARGIN]):
            return None
        first = self._next_to_join(left_ids[-4 * width:], width, -1)
        last = self._next_to_join(right_ids[:4 * width], width, 1)
        while first and self.bytes_of[first[0]][0] & 0xC0 == 0x80:
            first = first[1:]
        data = b"".join(self.bytes_of[i] for i in first + last)
        while last:
            try:
                window = self.merges.encode(data.decode(), add_special_tokens=False).ids
                break
            except UnicodeDecodeError:
                data = data[:-len(self.bytes_of[last.pop()])]
        if not first or not last or (window[0], window[-1]) != (first[0], last[-1]):
            return None
        return (left_ids[:len(left_ids) - 4 * len(first)] + np.array(window, "<u4").tobytes()
                + right_ids[4 * len(last):])

    def _next_to_join(self, ids: bytes, width: int, step: int) -> list[int]:
        """The tokens next to the join that make up at most `width` bytes."""
        near, total = [], 0
        for i in np.frombuffer(ids, "<u4").tolist()[::step]:
            total += len(self.bytes_of[i])
            if total > width:
                break
            near.append(i)
        return near[::step]

    def result(self, doc_id: int | None, ids: bytes) -> tuple:
        return doc_id, len(ids) // 4, ids, self.decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, leaf_chars: int = 65_536,
                      memory: int = 700_000) -> DataFrame:
    """doc_id, n_tokens, ids and decoded of every row's whole text.

    The ids are those of the tokenizers library for `tokenizer_file`, a byte-level BPE, as
    little-endian unsigned 32-bit integers; special strings inside a text become their token. decoded
    is the text that the ids stand for. Texts of more than `leaf_chars` characters are encoded in
    parallel parts and joined. A task remembers the ids of up to `memory` frequent words. Null and empty texts have no ids and decode to an empty text. Repeated
    rows and ids give a row each; an empty table gives an empty one.
    """
    coders: list[ByteBPE] = []

    def coder() -> ByteBPE:
        if not coders:
            coders.append(ByteBPE(tokenizer_file, memory))
        return coders[0]

    def encode_whole(rows):
        for row in rows:
            yield coder().result(row["doc_id"], coder().encode(row["text"]))

    def encode_leaves(rows):
        for row in rows:
            yield row["row"], row["doc_id"], row["at"], row["text"], coder().encode(row["text"])

    def join_leaves(group: pa.Table) -> pa.Table:
        leaves = group.sort_by("at").to_pylist()
        ids = coder().join_all([(x["text"], x["ids"]) for x in leaves])
        return pa.Table.from_pylist(
            [dict(zip(RESULT.names, coder().result(leaves[0]["doc_id"], ids)))], RESULT)

    texts = whole_texts(docs)
    short = texts.where(F.length("text") <= leaf_chars).mapInArrow(by_batch(encode_whole, RESULT), RESULT_DDL)
    cut = F.expr(f"transform(sequence(0, (length(text) - 1) div {leaf_chars}), "
                 f"i -> substring(text, cast(i * {leaf_chars} + 1 as int), {leaf_chars}))")
    leaves = (texts.where(F.length("text") > leaf_chars)
              .withColumn("row", F.monotonically_increasing_id())  # before the texts are cut
              .select("row", "doc_id", F.posexplode(cut).alias("at", "text"))
              .repartition("row", "at")
              .mapInArrow(by_batch(encode_leaves, LEAF), "row long, doc_id long, at int, text string, ids binary"))
    return short.union(leaves.groupBy("row").applyInArrow(join_leaves, RESULT_DDL))
