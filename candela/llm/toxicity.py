"""Toxicity scores from a bidirectional gated recurrent network over words and characters.

A text is read as words. Each word gives the network how much more often toxic texts hold it, and the
same for the character n-grams in it, so that a word never seen still shows the stem it is built on.
The network scores overlapping windows over the whole text; the mean and the highest window make up
the text's score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.gated_network import Adam, GatedNetwork, sigmoid
from candela.llm.hashing import BYTE_CODES, prefix_sums, span_hashes, word_spans
from candela.llm.texts import slices

#: Words of a window, and how far apart windows begin.
WINDOW, STEP = 96, 72
GRAM = 5
#: Hash values that words and n-grams are told apart by.
BUCKETS = 1 << 20
#: Words, and n-grams, that the network is told about, at most.
KNOWN = 20_000
#: Texts that every word and n-gram counts to have been in besides, at the share of toxic texts overall.
PRIOR = 3
#: Characters that are read at once, and windows that are scored at once.
BLOCK_CHARS, BLOCK_RUNS = 250_000, 256
GAPS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


@dataclass
class Words:
    """The words of some texts: buckets of the words and of their n-grams."""
    words: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray      # words: where the n-grams of each start
    texts: np.ndarray       # words: the number of the text that each stands in


def read_words(texts: list[str]) -> Words:
    coded = [t.lower().encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b" " * GRAM, np.uint8)
    data = np.where(GAPS[data], np.uint8(32), data)
    starts, ends = word_spans(data, GAPS)
    code = data[:len(data) - GRAM + 1].astype(np.uint32)
    for i in range(1, GRAM):
        code = code * np.uint32(0x01000193) ^ data[i:len(data) - GRAM + 1 + i]
    grams = ((code * np.uint32(0x9E3779B1)) >> np.uint32(12)).astype(np.int32)
    words = (span_hashes(prefix_sums(BYTE_CODES[data]), starts, ends) >> np.uint64(44)).astype(np.int32)
    ends_of_texts = np.cumsum([len(c) + 1 for c in coded])
    return Words(words, grams, starts - 1, np.searchsorted(ends_of_texts, starts, side="right"))


def blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The texts, and the parts that long ones are cut into, in lists of about BLOCK_CHARS with their texts' numbers.

    A text is cut at a space; only a word of more than BLOCK_CHARS is cut itself.
    """
    some, numbers, total = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + BLOCK_CHARS - total
            if end < len(text):
                space = text.find(" ", end, end + BLOCK_CHARS)
                end = space if space >= 0 else end + BLOCK_CHARS
            some.append(text[start:end])
            numbers.append(number)
            total += len(some[-1])
            start = end
            if total >= BLOCK_CHARS:
                yield np.array(numbers), some
                some, numbers, total = [], [], 0
    if some:
        yield np.array(numbers), some


def windows(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each text's words as places from 1, padded with 0, and their texts."""
    firsts = np.flatnonzero(np.diff(texts, prepend=-1))
    counts = np.diff(np.append(firsts, len(texts)))
    n = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(firsts)), n)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    places = turn[:, None] * STEP + np.arange(WINDOW)
    tokens = np.where(places < counts[text][:, None], firsts[text][:, None] + places + 1, 0)
    return tokens, texts[firsts][text]


class Leanings:
    """For words or n-grams, the log ratio of the shares of toxic and of other texts that hold each.

    `texts` has the number of the text for each of the buckets, `toxic` the label of every text and
    `used` those that count.
    """

    def __init__(self, buckets: np.ndarray, texts: np.ndarray, toxic: np.ndarray, used: np.ndarray):
        pairs = np.unique(texts[used[texts]].astype(np.int64) * BUCKETS + buckets[used[texts]])
        side = toxic[pairs // BUCKETS]
        ones, others = (np.bincount(pairs[side == s] % BUCKETS, minlength=BUCKETS) for s in (1, 0))
        share = toxic[used].mean()
        ratio = (np.log((ones + PRIOR * share) / (toxic[used].sum() + PRIOR * share))
                 - np.log((others + PRIOR * (1 - share)) / ((1 - toxic[used]).sum() + PRIOR * (1 - share))))
        seen = np.flatnonzero(ones + others >= 2)
        self.buckets = seen[np.argsort(-np.abs(ratio[seen]), kind="stable")[:KNOWN]].astype(np.int32)
        self.ratios = ratio[self.buckets].astype(np.float32)

    def table(self) -> np.ndarray:
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.ratios
        return table


def inputs(read: Words, words: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For padding and every word: its leaning, and the mean and the highest leaning of its n-grams."""
    found = np.zeros((len(read.words) + 1, 3), np.float32)
    found[1:, 0] = words[read.words]
    leaning = grams[read.grams]
    found[1:, 1] = np.add.reduceat(leaning, read.firsts) / np.diff(np.append(read.firsts, len(leaning)))
    found[1:, 2] = np.maximum.reduceat(leaning, read.firsts)
    return found


class ToxicityModel:
    def __init__(self, words: Leanings, grams: Leanings, network: GatedNetwork):
        self.words, self.grams, self.network = words, grams, network
        #: Weights of a text's mean window, of its highest one, and of neither.
        self.blend = np.array([1.0, 0.0, 0.0])

    def evidence(self, texts: list[str]) -> np.ndarray:
        """The mean and the highest window logit of each text, and 1; no words count as 0."""
        words, grams = self.words.table(), self.grams.table()
        x, texts_of_words = [np.zeros((1, 3), np.float32)], [np.zeros(0, np.int64)]
        for numbers, some in blocks(texts):
            read = read_words(some)
            if len(read.words):
                x.append(inputs(read, words, grams)[1:])
                texts_of_words.append(numbers[read.texts])
        places, owners = windows(np.concatenate(texts_of_words))
        logits = self.logits(np.concatenate(x), places)
        return np.column_stack([summary(logits, owners, len(texts)), np.ones(len(texts))])

    def logits(self, x: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.float32), *(self.network.logits(x, places[i:i + BLOCK_RUNS])
                                                          for i in range(0, len(places), BLOCK_RUNS))])

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.evidence(texts) @ self.blend)


def summary(logits: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """The mean and the highest logit of each of n texts; 0 for a text without windows."""
    found = np.zeros((n, 2))
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    if not len(starts):
        return found
    found[owners[starts], 0] = np.add.reduceat(logits, starts) / np.diff(np.append(starts, len(logits)))
    found[owners[starts], 1] = np.maximum.reduceat(logits, starts)
    return found


def fit(texts: list[str], toxic: np.ndarray, stands_for: np.ndarray, trained: int = 30_000,
        batch: int = 128) -> ToxicityModel:
    """Trains on texts with a label of 1 or 0; every window of a text carries its label.

    While it trains, the leanings that half of the texts are read with come from the other half, so
    that the network can't learn texts by heart. `trained` windows go through the network at most, each
    up to 20 times. `stands_for` says how many texts of the corpus each one is a sample of; scores
    follow the corpus's share of toxic texts.
    """
    read = read_words(texts)
    owners_of_grams = np.repeat(read.texts, np.diff(np.append(read.firsts, len(read.grams))))
    grams = read.grams[read.firsts[0]:]

    def leanings(used: np.ndarray) -> tuple[Leanings, Leanings]:
        return Leanings(read.words, read.texts, toxic, used), Leanings(grams, owners_of_grams, toxic, used)

    half = np.arange(len(texts)) % 2 == 0
    x = [inputs(read, *(side.table() for side in leanings(used))) for used in (half, ~half)]
    x = np.where(np.append(False, half[read.texts])[:, None], x[1], x[0])
    places, owners = windows(read.texts)
    labels = toxic[owners].astype(np.float32)
    # Both sides count the same, and every text as much as any other.
    weights = 1 / np.bincount(owners)[owners]
    weights /= np.where(labels == 1, weights[labels == 1].sum(), weights[labels == 0].sum())
    model = ToxicityModel(*leanings(half | ~half), GatedNetwork(x.shape[1]))
    steps, draw = Adam(model.network.p, 0.01), np.random.default_rng(2)
    order = np.concatenate([draw.permutation(len(places)) for _ in range(20)])[:trained]
    for i in range(0, len(order), batch):
        some = order[i:i + batch]
        steps.step(model.network.gradients(x, places[some], labels[some], weights[some]))
    evidence = np.column_stack([summary(model.logits(x, places), owners, len(texts)), np.ones(len(texts))])
    model.blend = blend(evidence, toxic, stands_for)
    return model


def blend(evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression of the labels on the texts' evidence, each text counted so often, by Newton's method."""
    counts = counts * len(counts) / counts.sum()
    weights = np.zeros(evidence.shape[1])
    for _ in range(rounds):
        p = sigmoid(evidence @ weights)
        slope = evidence.T @ (counts * (toxic - p)) - 0.01 * weights
        curve = (evidence * (counts * p * (1 - p))[:, None]).T @ evidence + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


#: What the network learns from of a long text: so many parts of so many characters, evenly spread.
PARTS, PART_CHARS = 6, 500
EXCERPT = (f"IF(length(text) <= {PARTS * PART_CHARS}, text, array_join(transform(sequence(0, {PARTS - 1}), "
           f"i -> substring(text, cast(i * length(text) div {PARTS} + 1 as int), {PART_CHARS})), ' '))")


def learn(docs: DataFrame, labels: DataFrame, most: int) -> ToxicityModel | float:
    """Trains on up to `most` toxic and `most` other labelled documents, in one task.

    Without both kinds there is nothing to tell apart; the answer is then their share of toxic ones.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return float(*counts or [0])
    sides = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             .withColumn("stands_for", F.lit(max(1.0, n / most))) for side, n in counts.items()]
    # At most twice `most` rows, so small enough for every executor.
    chosen = F.broadcast(sides[0].union(sides[1]))
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
              .select("doc_id", F.expr(EXCERPT).alias("text"), "toxic", "stands_for").limit(2 * most))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        toxic = rows["toxic"].to_numpy().astype(np.int64)
        if len({*toxic}) == 2:
            model = fit(rows["text"].to_pylist(), toxic, rows["stands_for"].to_numpy())
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    trained = sample.repartition(1).mapInArrow(train, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else counts[1] / sum(counts.values())


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out_part: int = 2, threshold: float = 0.3,
                   most: int = 3_000) -> DataFrame:
    """doc_id, held_out, score and predicted of every row, from its whole text alone.

    labels has a toxic of 1 or 0 for some doc_ids; rows with another value teach nothing. Rows whose
    crc32 of doc_id modulo 4 is `held_out_part` are held out: the network never sees their labels. It
    learns from up to `most` toxic and as many other documents, chosen by a hash of doc_id. predicted
    is 1 from `threshold` on. Null and empty texts get the score of a text without any sign; without
    labels of both kinds, every text gets their share of toxic ones (0 if there are none). Repeated
    rows get equal answers; an empty table gives an empty one.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == held_out_part, F.lit(False))
    model = learn(docs, labels.where(~held_out), most)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part["text"].to_pylist()]
                scores = np.full(len(texts), model) if isinstance(model, float) else model.scores(texts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    schema = rows.select("doc_id", "held_out").schema.add("score", "double").add("predicted", "integer")
    return rows.mapInArrow(score, schema)
