"""Token ids of text pieces, remembered, so that a frequent piece is encoded once."""

from __future__ import annotations

import string
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"
#: Longer pieces are encoded each time and not remembered.
LONGEST = 64


@cache
def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def text_of(symbols: str) -> str | None:
    """The text that a byte-level vocabulary string stands for; None if it is part of a character."""
    try:
        return bytes(byte_symbols()[c] for c in symbols).decode()
    except UnicodeDecodeError:
        return None


def shortest(known: dict, most: int) -> dict:
    """The entries of up to six characters, or none if there are more than `most`."""
    short = {piece: value for piece, value in known.items() if len(piece) <= 6}
    return short if len(short) <= most else {}


class PieceCodes:
    """Ids of pieces that the tokenizer never merges across, as little-endian 32-bit integers.

    New pieces are encoded in one call with a special token between them, which keeps them apart.
    At most `memory` pieces are remembered.
    """

    def __init__(self, tokenizer_file: str, memory: int = 700_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark, self.mark_id = next(iter(self.specials.items()))
        self.memory, self.known = memory, {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def forget(self) -> None:
        """Once the memory is full, only short pieces stay, which are the frequent ones."""
        if len(self.known) > self.memory:
            self.known = shortest(self.known, self.memory // 2)

    def learn(self, pieces: set[str]) -> None:
        self.forget()
        new = [p for p in pieces.difference(self.known)]
        plain = [p for p in new if len(p) <= LONGEST and not any(s in p for s in self.specials)]
        if plain:
            ids = np.frombuffer(self.encode(self.mark.join(plain)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
            start = 0
            for piece, end in zip(plain, ends.tolist()):
                self.known[piece] = ids[start:end].tobytes()
                start = end + 1

    def join(self, pieces: list[str]) -> bytes:
        """The ids of all pieces, one after the other."""
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            self.learn(set(pieces))
            return b"".join(self.known[p] if p in self.known else self.encode(p) for p in pieces)


#: Letters up to here keep their place under normalization and have plain lower-case forms.
LAST_PLAIN = "\u024f"
#: Signs that make one pre-token after a word. An apostrophe may open a contraction.
SIGNS = string.punctuation.replace("'", "")


def plain_word(piece: str) -> tuple[str, str] | None:
    """A Latin word in lower case and the signs that follow it; None for any other piece."""
    word = piece.rstrip(SIGNS)
    if word.isalpha() and max(word) <= LAST_PLAIN:
        low = word.lower()
        return (low, piece[len(word):]) if low.isalpha() else None
    return None


class WordMerges:
    """Merges of whole words for a tokenizer that lower-cases, drops white space and marks word ends.

    The vocabulary's merges are in the order of its ids, so they serve as ranks. A space after each
    word stands for the mark of its end.
    """

    def __init__(self, tokenizer_file: str, word_end: str = "</w>"):
        vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=False)
        ranks = {}
        for token, i in vocabulary.items():
            symbols = bytes(byte_symbols()[c] for c in token.removesuffix(word_end))
            if b" " not in symbols or token == SPACE:
                ranks[symbols + b" " * token.endswith(word_end)] = i
        self.merges = tiktoken.Encoding("words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for s, i in vocabulary.items() if s.endswith(word_end)]] = True

    def __call__(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, as plain_word gives it, from one pass over all of them."""
        if not words:
            return []
        ids = np.array(self.merges.encode_ordinary(" ".join(words) + " "), "<u4")
        return np.split(ids, np.flatnonzero(self.ends[ids])[:-1] + 1)


class WordCodes(PieceCodes):
    """PieceCodes for such a tokenizer: plain words skip the normalizer and the split pattern."""

    def __init__(self, tokenizer_file: str, memory: int = 700_000):
        super().__init__(tokenizer_file, memory)
        self.merges = WordMerges(tokenizer_file)
        self.signs = {"": b""}

    def learn(self, pieces: set[str]) -> None:
        self.forget()
        plain, rest = {}, set()
        for piece in pieces.difference(self.known):
            if parts := plain_word(piece):
                plain[piece] = parts
            else:
                rest.add(piece)
        for (piece, (_, signs)), ids in zip(plain.items(), self.merges([word for word, _ in plain.values()])):
            if signs not in self.signs:
                self.signs = {"": b""} if len(self.signs) > self.memory else self.signs
                self.signs[signs] = self.encode(signs)
            self.known[piece] = ids.tobytes() + self.signs[signs]
        super().learn(rest)
