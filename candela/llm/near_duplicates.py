"""Groups of near-duplicate texts, found with b-bit MinHash and confirmed on the full shingle sets.

1. Every text becomes a set of word shingles and a signature of minima. Bands of whole minima give
   bucket keys; of each minimum the two low bits are packed into the signature.
2. Equal sets count as one text from here on.
3. Texts that share a bucket, directly or over others, form a neighbourhood. All later comparisons
   stay inside one.
4. In a neighbourhood, the share of equal low bits, corrected for chance collisions, estimates the
   similarity. Pairs that may reach the threshold are compared on their full sets. A text that is
   already linked is not compared again with texts of its own group, so a group of n copies costs
   about n comparisons. Neighbourhoods too large for one task are cut into blocks, and every pair of
   blocks meets in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.llm.hashing import ASCII_LOWER, mix, utf8, window_hashes, word_hashes
from candela.llm.texts import by_batch, kept, whole_texts

#: Two texts that are just similar enough share no bucket in so many cases.
MISSED = 2e-5
#: Minima that bands may take up at most, unless even bands of one take more.
MOST_MINIMA = 224
#: Bands of one that a similarity of 1 % takes.
HASH_FUNCTIONS = 1077
#: Minima that similarity is estimated from.
MINIMA = 196
#: Low bits kept of each minimum.
BITS = 2
#: An estimate may fall so far below the true similarity: over five standard deviations.
SLACK = 0.2
_draw = np.random.default_rng(3)
FACTORS = _draw.integers(1, 1 << 32, (HASH_FUNCTIONS, 1), dtype=np.uint32) | np.uint32(1)
TERMS = _draw.integers(0, 1 << 32, (HASH_FUNCTIONS, 1), dtype=np.uint32)
ODD_BITS = np.uint64(0x5555555555555555)
SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                    ("buckets", pa.list_(pa.int64())), ("low_bits", pa.binary())])
SKETCH_DDL = "doc_id long, n_shingles long, set_key binary, buckets array<long>, low_bits binary"


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words, A-Z in lower case.

    A text with fewer words has its whole sequence as the only one; one without words has none.
    """
    codes = word_hashes(ASCII_LOWER[utf8(text)])
    return np.unique(window_hashes(codes, min(words, len(codes)))) if len(codes) else codes


def banding(percent: int) -> tuple[int, int]:
    """Number of bands, and of minima in each, for texts of at least this similarity.

    Bands are as long as MOST_MINIMA allows, as longer ones bring fewer dissimilar texts together.
    """
    def bands(rows: int) -> int:
        return 1 if percent >= 100 else ceil(log(MISSED) / log1p(-(percent / 100) ** rows))

    rows = 1
    while bands(rows + 1) * (rows + 1) <= MOST_MINIMA:
        rows += 1
    return bands(rows), rows


def minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of the shingles under each of n hash functions."""
    low = np.full(n, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        values = short[None, start:start + 1024] * FACTORS[:n] + TERMS[:n]
        np.minimum(low, (values ^ (values >> np.uint32(15))).min(axis=1), out=low)
    return low


def pack_low_bits(low: np.ndarray) -> bytes:
    bits = (low[:, None] >> np.arange(BITS, dtype=np.uint32)) & np.uint32(1)
    packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return packed + bytes(-len(packed) % 8)


def bucket_keys(low: np.ndarray, bands: int, rows: int) -> np.ndarray:
    key = np.arange(bands, dtype=np.uint64)
    for column in low[:bands * rows].reshape(bands, rows).astype(np.uint64).T:
        key = mix(key * np.uint64(31) + column + np.uint64(1))
    return key.view(np.int64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, without the matches that low bits have by chance."""
    differ = one ^ others
    differ = (differ | (differ >> np.uint64(1))) & ODD_BITS
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    return (equal - 0.5 ** BITS) / (1 - 0.5 ** BITS)


def linked_groups(sets: list[np.ndarray], low_bits: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the place of the first set of its group of linked ones.

    Sets link if 100 * intersection >= percent * union. Grows one group at a time and compares its
    members only with sets that are in no group yet.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.full(len(sets), -1)
    free = np.arange(len(sets))
    while len(free):
        first, free = free[0], free[1:]
        group[first], members = first, [first]
        while members and len(free):
            one = members.pop()
            near = (estimated_similarity(low_bits[one], low_bits[free]) >= percent / 100 - SLACK)
            near &= 100 * np.minimum(sizes[one], sizes[free]) >= percent * np.maximum(sizes[one], sizes[free])
            places = np.flatnonzero(near)
            found = []
            for start in range(0, len(places), 256):
                part = places[start:start + 256]
                other = [sets[i] for i in free[part]]
                at = np.searchsorted(sets[one], merged := np.concatenate(other))
                same = sets[one][np.minimum(at, sizes[one] - 1)] == merged
                common = np.add.reduceat(same, np.cumsum([0, *map(len, other[:-1])]), dtype=np.int64)
                linked = 100 * common >= percent * (sizes[one] + sizes[free[part]] - common)
                found.append(part[linked])
            if found and len(taken := np.concatenate(found)):
                group[free[taken]] = first
                members.extend(free[taken].tolist())
                free = np.delete(free, taken)
    return group


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_words: int = 4_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row's whole text.

    Texts whose sets of `words`-word shingles have a Jaccard similarity of `percent` or more are linked.
    component_id is the smallest doc_id that links lead to, the row's own included, and kept marks the
    row that has it. Null texts and texts without words are linked with nothing. Rows that repeat a
    doc_id and its text get equal answers. An empty table gives an empty one.
    """
    bands, band_rows = banding(percent)

    def sketch(rows) -> Iterator[tuple]:
        for row in rows:
            shingles = shingle_set(row["text"], words)
            if len(shingles):
                low = minima(shingles, max(MINIMA, bands * band_rows))
                key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                yield row["doc_id"], len(shingles), key, bucket_keys(low, bands, band_rows), pack_low_bits(low[:MINIMA])
            else:
                yield row["doc_id"], 0, None, None, None

    texts = whole_texts(docs)
    sketches = kept(texts.mapInArrow(by_batch(sketch, SKETCH), SKETCH_DDL), "sketches")
    sets = kept(sketches.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "sets")
    first = sketches.where("set_key IS NOT NULL").join(sets, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id"])

    dealt = first.select("doc_id", F.explode("buckets").alias("bucket")).repartition("bucket")
    shared = dealt.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    near = components(dealt.join(shared, "bucket").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))

    near = kept(near.withColumnsRenamed({"node": "doc_id", "component": "place"}), "neighbourhoods")
    blocks = (near.join(first.select("doc_id", "n_shingles", "low_bits"), "doc_id"))
    sizes = blocks.groupBy("place").agg(F.ceil(F.sum("n_shingles") / block_words).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    tile = F.explode(F.expr("transform(sequence(0, n_blocks - 1), i -> struct(least(i, block) AS i, greatest(i, block) AS j))"))
    tiles = (blocks.join(sizes, "place").withColumn("block", block).select("place", tile.alias("tile"), "doc_id", "low_bits")
             .join(texts.dropDuplicates(["doc_id"]), "doc_id"))

    def link(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        order = np.argsort(ids)
        every = [shingle_set(t.as_py(), words) for t in group["text"]]
        bits = np.frombuffer(b"".join(group["low_bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
        found = linked_groups([every[i] for i in order], bits[order], percent)
        return pa.table({"a": ids[order], "b": ids[order][found]})

    groups = components(tiles.groupBy("place", "tile").applyInArrow(link, "a long, b long"))
    answer = (sets.join(groups, sets.doc_id == groups.node, "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    return (sketches.join(answer, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
