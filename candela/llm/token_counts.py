"""Token counts of whole texts, without merging what the vocabulary holds whole.

Most pre-tokens of ordinary text stand in the vocabulary as they are. `whole_tokens` proves once,
on the driver, which vocabulary strings the tokenizer encodes alone as one token; in the tasks such
pre-tokens count as one each, and only the rest go through the merges.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from candela.llm.piece_codes import WordMerges, plain_word, shortest, text_of
from candela.llm.texts import by_batch, whole_texts

WORD_END = "</w>"
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=4)
def whole_tokens(tokenizer_file: str) -> frozenset[str]:
    """The words and signs, in lower case, that the tokenizer encodes alone as one token."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    strings = [text_of(s.removesuffix(WORD_END)) for s in tokenizer.get_vocab(with_added_tokens=False)]
    strings = [s for s in strings if s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens for a tokenizer that drops white space, so no token spans two words.

    Counts of words seen lately are remembered, up to `memory` words.
    """

    def __init__(self, tokenizer_file: str, whole: frozenset[str], memory: int = 500_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = WordMerges(tokenizer_file)
        self.whole, self.memory, self.known = whole, memory, {}

    def count_parts(self, word: str) -> int:
        """Tokens of any piece, one for each part that the vocabulary holds whole."""
        if any(s in word for s in self.special):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        plain = self.tokenizer.normalizer.normalize_str(word)
        return sum(1 if plain[start:end] in self.whole else len(self.tokenizer.model.tokenize(part))
                   for part, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def learn(self, words: set[str]) -> None:
        if len(self.known) > self.memory:
            self.known = shortest(self.known, self.memory // 2)
        rest = {}
        for word in words.difference(self.known):
            low, signs = plain_word(word) or ("", word)
            n = (1 if signs in self.whole else self.count_parts(signs)) if signs else 0
            if low and low not in self.whole:
                rest[word] = low, n
            else:
                self.known[word] = n + bool(low)
        for (word, (_, n)), ids in zip(rest.items(), self.merge([low for low, _ in rest.values()])):
            self.known[word] = len(ids) + n

    def count(self, texts: list[str]) -> list[int]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*words))
        return [sum(map(self.known.__getitem__, each)) for each in words]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) of every row.

    The counts are those of the tokenizers library for `tokenizer_file`, a file whose tokenizer
    drops white space, without begin or end tokens; special strings inside a text count as their
    token. Null and empty texts have 0 tokens. Rows stay as they are: repeated rows and ids give a
    row each, and an empty table gives an empty one.
    """
    whole = whole_tokens(tokenizer_file)
    counters: list[TokenCounter] = []

    def work(rows):
        if not counters:
            counters.append(TokenCounter(tokenizer_file, whole))
        for row, n in zip(rows, counters[0].count([row["text"] for row in rows])):
            yield row["doc_id"], len(row["text"].encode()), n

    counted = whole_texts(docs).mapInArrow(by_batch(work, SCHEMA), "doc_id long, n_bytes long, n_tokens long")
    return counted.selectExpr("*", f"n_tokens > {int(limit)} AS over_limit")
