"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over byte n-grams tells the
languages with a 1 from those with a 0: its weights are log ratios of smoothed n-gram frequencies.
A text gets the language whose codeword has the least loss, where a bit's loss counts as much as its
classifier separates the training languages. A runner-up that is nearly as close marks the text as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.hashing import ASCII_LOWER, utf8
from candela.llm.texts import slices

#: Hashed n-grams that the classifiers tell apart.
BUCKETS = 1 << 16
GRAM = 3
#: Positions that are scored at once.
BLOCK = 1 << 18
UNKNOWN = "und"
ANSWER = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def grams(text: str) -> np.ndarray:
    """The bucket of every byte n-gram of a text, A-Z in lower case; short texts have one."""
    data = ASCII_LOWER[utf8(f" {text} ")].astype(np.uint32)
    code = data[:len(data) - GRAM + 1] if len(data) >= GRAM else np.zeros(0, np.uint32)
    for i in range(1, GRAM):
        code = code * np.uint32(0x01000193) ^ data[i:len(data) - GRAM + 1 + i]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def codewords(n: int, most: int = 31) -> np.ndarray:
    """One row of +1 and -1 for each of n languages, all pairs far apart.

    They get every distinct split into two groups if that makes no more than `most`, and otherwise
    random splits into halves: `most`, or as many as there are.
    """
    if n < 2:
        return np.ones((n, 1))
    if 2 ** (n - 1) - 1 <= most:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, float).T
    draw = np.random.default_rng(7)
    splits = {}
    most = min(most, comb(n, n // 2) // (2 - n % 2))
    while len(splits) < most:
        split = np.where(draw.permutation(n) < n // 2, 1, -1) * (1 if draw.random() < 0.5 else -1)
        splits[tuple(split * split[0])] = split
    return np.array([*splits.values()], float).T


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray       # languages x bits
    weights: np.ndarray     # buckets x bits, log ratios
    middle: np.ndarray      # bits: the mean margin halfway between both groups
    spread: np.ndarray      # bits: half the distance between the groups' mean margins

    def losses(self, text: str) -> np.ndarray:
        """The loss of each language's codeword."""
        found, total = grams(text), np.zeros(self.weights.shape[1])
        for start in range(0, len(found), BLOCK):
            total += self.weights[found[start:start + BLOCK]].sum(axis=0, dtype=np.float64)
        margin = (total / max(1, len(found)) - self.middle) / self.spread
        return (np.logaddexp(0, -4 * self.codes * margin) * self.spread).sum(axis=1) / self.spread.sum()

    def predict(self, text: str, closest: float = 0.1) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether another one is nearly as close.

        Without languages to choose from, every text with a letter is unknown and ambiguous.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, any(map(str.isalpha, text))
        losses = self.losses(text)
        best, *others = np.sort(losses)
        share = 1 / np.exp(4 * (best - losses)).sum()
        return self.languages[int(losses.argmin())], float(share), bool(others and others[0] - best < closest)


def fit(docs: DataFrame) -> LanguageModel:
    """Learns from text and lang of all rows where both are present.

    Tasks count the n-grams of their rows; the counts by language, at most BUCKETS for each, are all
    that reaches the driver. Equal shares of every language make up either side of a bit.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                for row in part.to_pylist():
                    total = totals.setdefault(row["lang"], np.zeros(BUCKETS, np.int64))
                    found, times = np.unique(grams(row["text"]), return_counts=True)
                    total[found] += times
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.astype(np.int32)), pa.array(total[found])],
                ["lang", "gram", "n"])

    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = (labelled.mapInArrow(count, "lang string, gram int, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    langs, place = np.unique(np.array(counted["lang"].to_pylist(), object), return_inverse=True)
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[place, counted["gram"].to_numpy()] += counted["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(langs))
    if len(langs) < 2:
        return LanguageModel(list(langs), codes, np.zeros((BUCKETS, 1), np.float32), np.zeros(1), np.ones(1))
    ones, zeros = codes > 0, codes < 0
    weights = (np.log(shares.T @ ones / ones.sum(axis=0)) - np.log(shares.T @ zeros / zeros.sum(axis=0)))
    means = shares @ weights
    high = np.where(ones, means, np.inf).min(axis=0)
    low = np.where(zeros, means, -np.inf).max(axis=0)
    return LanguageModel(list(langs), codes, weights.astype(np.float32), (high + low) / 2,
                         np.maximum((high - low) / 2, 1e-3))


def identify(docs: DataFrame, held_out_part: int = 2, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The carried columns, held_out, lang_pred, score and ambiguous of every row, from its whole text alone.

    Rows whose crc32 of doc_id modulo 4 is `held_out_part` are held out: the classifiers never see them.
    A null text or one without a letter is `und`; so is every text if no row has a label to learn from,
    but then those with a letter are ambiguous. `carried` names the columns that the answers stand beside.
    Repeated rows get equal answers; an empty table gives an empty one.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == held_out_part, F.lit(False))
    docs = docs.select(*{**dict.fromkeys(carried), "text": None, "lang": None}, held_out.alias("held_out"))
    model = fit(docs.where("NOT held_out"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                answers = zip(*(model.predict(text or "") for text in part["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in carried), part["held_out"], *(pa.array(c, f.type) for c, f in zip(answers, ANSWER))],
                    [*carried, "held_out", *ANSWER.names])

    schema = (docs.select(*carried, "held_out").schema.add("lang_pred", "string").add("score", "double")
              .add("ambiguous", "boolean"))
    return docs.select(*dict.fromkeys([*carried, "held_out", "text"])).mapInArrow(predict, schema)
