"""The trie of conversations that begin alike, with the work that a shared prefix saves.

Conversations are sorted by their turns and cut into ranges at splitter conversations. A node whose
members lie in several ranges is a prefix of a splitter; the trie of the splitters, the skeleton, goes to
every task. Each task walks through its range once and finishes all nodes outside the skeleton. For nodes
of the skeleton it returns what its range adds, and the sums over all ranges complete them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.texts import kept

#: A word of a turn, and the length of the digest that a turn is known by.
WORD = r"[^\x20\x09-\x0D]+"
KEY = 32
#: Conversations that are looked at for each range to place the splitters.
LOOKED_AT = 30
#: skeleton: the node's number in the skeleton. above: that of its parent, if the node is outside.
PART = pa.schema([("skeleton", pa.int32()), ("above", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()),
                  ("ends", pa.string()), ("range", pa.int32())])
PART_DDL = ("skeleton int, above int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, words long, ends string, range int")
NODE_DDL = ("skeleton int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long")


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and turns, an array of key and words, of every conversation.

    Takes a row for each turn: conv_id, turn, role and text. A conversation is ordered by turn, null
    first, and turns of one number by their keys. The key stands for role and text, null for an empty
    one; words counts those of the text. Rows without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["key"], t["words"])).alias("turns"))


class Skeleton:
    """The trie of the splitters' turns. The root is node 0; every other node has a higher number than its parent."""

    def __init__(self, splitters: list[tuple[str, int]]):
        self.splitters, self.children, self.parents = splitters, {}, [0]
        for path, _ in splitters:
            node = 0
            for start in range(0, len(path), KEY):
                step = (node, path[start:start + KEY])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                node = self.children[step]

    def range_of(self, path: str, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


def splitters(paths: DataFrame, range_turns: int) -> list[tuple[str, int]]:
    """Conversations that cut the sorted ones into ranges of about range_turns turns."""
    n, turns = paths.agg(F.count(F.lit(1)), F.sum(F.size("words") + 1)).first()
    ranges = -(-(turns or 0) // range_turns)
    if ranges < 2:
        return []
    some = paths.select("path", "conv_id").sample(min(1.0, LOOKED_AT * ranges / n), seed=1).collect()
    some = sorted(map(tuple, some))
    return sorted({some[i * len(some) // ranges] for i in range(1, ranges)}) if some else []


@dataclass
class Node:
    """A node whose members are being read; sums are over the children finished so far."""
    key: str
    skeleton: int | None
    words: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[dict] = field(default_factory=list)     # finished children that lack parent_conv_id


class Walk:
    """Reads one range of conversations in order and yields its nodes."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.open = skeleton, []

    def read(self, conv_id: int, path: str, words: list[int]) -> Iterator[dict]:
        if not self.open:
            self.open.append(Node("", 0, 0, conv_id))
        depth = 1
        while depth < len(self.open) and self.open[depth].key == path[(depth - 1) * KEY:depth * KEY]:
            depth += 1
        while len(self.open) > depth:
            yield from self.close()
        for at in range(depth - 1, len(words)):
            key, above = path[at * KEY:(at + 1) * KEY], self.open[-1].skeleton
            number = None if above is None else self.skeleton.children.get((above, key))
            self.open.append(Node(key, number, words[at], conv_id))
        self.open[-1].ends.append(conv_id)
        self.open[-1].n_convs += 1

    def close(self) -> Iterator[dict]:
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        ends = ",".join(map(str, node.ends))
        row = {"skeleton": node.skeleton, "conv_id": node.conv_id, "depth": len(self.open), "n_convs": node.n_convs,
               "n_children": node.n_children, "n_leaves": node.n_leaves, "saved_tokens": node.saved_tokens,
               "words": node.words, "ends": ends}
        if above:
            above.n_convs += node.n_convs
            above.conv_id = min(above.conv_id, node.conv_id)
        if node.skeleton is not None:
            yield row
            return
        row["n_leaves"] = max(1, node.n_leaves)
        row["saved_tokens"] += (node.n_convs - 1) * node.words
        row["ends"] = hashlib.sha256(ends.encode()).hexdigest()
        above.n_children += 1
        above.n_leaves += row["n_leaves"]
        above.saved_tokens += row["saved_tokens"]
        for child in node.waiting:
            yield child | {"parent_conv_id": node.conv_id}
        if above.skeleton is None:
            above.waiting.append(row)
        else:
            yield row | {"above": above.skeleton}

    def rest(self) -> Iterator[dict]:
        while self.open:
            yield from self.close()


def in_batches(rows: Iterator[dict], most: int = 10_000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == most:
            yield pa.RecordBatch.from_pylist(some, PART)
            some = []
    if some:
        yield pa.RecordBatch.from_pylist(some, PART)


def completed(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes: each range's sums added up, then, from the deepest up, each node's to its parent's."""
    sums = parts.where("skeleton IS NOT NULL").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    nodes = {row["skeleton"]: row.asDict() for row in sums}
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if number:
            above = nodes[skeleton.parents[number]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return [(number, n["conv_id"], n["depth"], nodes[skeleton.parents[number]]["conv_id"] if number else None, n["n_convs"],
             n["n_children"], n["n_leaves"], n["saved_tokens"]) for number, n in nodes.items()]


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node of its parts, which come in order, joined by commas."""
    parts = ((row["skeleton"], row["ends"]) for batch in batches for row in batch.to_pylist())
    for number, ends in groupby(parts, key=lambda part: part[0]):
        digest, comma = hashlib.sha256(), b""
        for _, part in ends:
            digest.update(comma + part.encode())
            comma = b","
        yield pa.RecordBatch.from_pydict({"skeleton": pa.array([number], pa.int32()), "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, range_turns: int = 50_000) -> DataFrame:
    """One row for every distinct beginning of the conversations: a node of their trie.

    Takes conv_id and turns as `conversations` gives them, each conv_id once; turns may be empty. The
    node's members are the conversations that begin with its turns, and conv_id is the least of them. The
    row has its depth, the parent's conv_id (null for the root), n_convs members, n_children, n_leaves
    below it or itself, and saved_tokens: the words that need not be read again in the node's subtree
    when equal beginnings are read once. ends_sha256 is the digest of the conv_ids that end at the node,
    ascending and joined by commas. Without conversations there is no node.

    The keys and word counts of one conversation fit into a task's memory, and so do the conversations
    below one node outside the skeleton, which all lie in one range of about `range_turns` turns.
    """
    paths = kept(conversations.select(
        "conv_id", F.array_join(F.col("turns.key"), "").alias("path"), F.col("turns.words").alias("words")), "turn-paths")
    skeleton = Skeleton(splitters(paths, range_turns))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = map(skeleton.range_of, batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            yield batch.append_column("range", pa.array(ranges, pa.int32()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[dict]:
            reader, number = Walk(skeleton), 0
            for batch in batches:
                for row in batch.to_pylist():
                    number = row["range"]
                    for node in reader.read(row["conv_id"], row["path"], row["words"]):
                        yield node | {"range": number}
            for node in reader.rest():
                yield node | {"range": number}
        return in_batches(nodes())

    placed = paths.mapInArrow(place, "conv_id long, path string, words array<long>, range int")
    parts = kept(placed.repartitionById(len(skeleton.splitters) + 1, F.col("range")).sortWithinPartitions("path", "conv_id")
                 .mapInArrow(walk, PART_DDL), "trie-parts")
    # No more rows than the skeleton, which every task has had.
    top = F.broadcast(paths.sparkSession.createDataFrame(completed(parts, skeleton), NODE_DDL))
    ends = (parts.where("skeleton IS NOT NULL AND ends <> ''").select("skeleton", "range", "ends")
            .repartition("skeleton").sortWithinPartitions("skeleton", "range")
            .mapInArrow(joined_digests, "skeleton int, ends_sha256 string"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    skeleton_nodes = top.join(ends, "skeleton", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    above = top.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("above_conv_id"))
    others = (parts.where("skeleton IS NULL").join(above, "above", "left")
              .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
              .withColumnRenamed("ends", "ends_sha256"))
    return skeleton_nodes.select(columns).union(others.select(columns))
