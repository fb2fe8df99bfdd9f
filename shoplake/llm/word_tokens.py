"""Token ids of whole texts by byte-level BPE with word ends, which never joins text across white space.

For such a tokenizer the ids of a text are those of its words in a row. Words
repeat a lot, so each worker looks most of them up in a table of bounded size and
encodes only new words. Words of common European letters and symbols are split and
merged here by the tokenizer's own pattern and ranks, which is faster; all others go to
the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from shoplake.llm.text import byte_letters

#: Most words whose ids a worker keeps.
KEPT_WORDS = 500_000

#: New words are encoded together, this character between them. Words that hold it are encoded alone.
MARK = "\x1f"

#: How the tokenizer splits a word in lower case.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

#: Words whose lower case, normal form and classes of characters are the same everywhere,
#: without anything like a special token.
COMMON = re.compile(r"(?:[!-;=-~¡-ɏ]|<(?!\|))+").fullmatch

#: What keeps a word of ASCII characters from being common.
_ODD = re.compile(r"[\x00-\x08\x0b-\x1f\x7f]|<\|")

#: Stands for the end of a piece. No common word holds it.
END = "\0"

_SPACES = re.compile(r"[ \t\n\r]+")


class _Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def merger(definition: str) -> tiktoken.Encoding:
    """Merges pieces that are followed by END. Ids are in the order of merging, so they serve as ranks."""
    letters, ranks = byte_letters(), {}
    for token, rank in json.loads(definition)["model"]["vocab"].items():
        body = token.removesuffix("</w>")
        ranks[bytes(letters[c] for c in body) + END.encode() * (body != token)] = rank
    return tiktoken.Encoding("pieces", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})


class WordTokens:
    """Encodes lists of texts into one flat array of ids."""

    def __init__(self, definition: str):
        self.tokenizer, self.merger = Tokenizer.from_str(definition), merger(definition)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.codes = _Codes()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.begin = self.size = np.zeros(0, np.int64)

    def _forget_later_half(self) -> None:
        """Keep the words met first: frequent words are among them."""
        kept = len(self.codes) // 2
        self.codes = _Codes(islice(self.codes.items(), kept))
        self.begin, self.size = self.begin[:kept].copy(), self.size[:kept].copy()

    def _ids_of_common(self, words: list[str]) -> np.ndarray:
        pieces = PIECE.findall(f" {MARK} ".join([*words, ""]).lower())
        return self.merger.encode_to_numpy(END.join([*pieces, ""]), disallowed_special=())

    def _ids_of_others(self, words: list[str]) -> np.ndarray:
        line = f" {MARK} ".join([*words, ""])
        return np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, which have the highest codes."""
        plain = str.isascii if _ODD.search("\n".join(words)) is None else lambda w: False
        common = np.array([plain(w) or COMMON(w) is not None for w in words], bool)
        marked = ~common
        marked[marked] = [MARK in words[i] for i in np.flatnonzero(marked).tolist()]
        known, used = len(self.begin), int((self.begin + self.size).max(initial=0))
        self.begin, self.size = (np.concatenate([x, np.zeros(len(words), np.int64)]) for x in (self.begin, self.size))
        for chosen, encode in ((common, self._ids_of_common), (~common & ~marked, self._ids_of_others)):
            flat = encode([w for w, c in zip(words, chosen.tolist()) if c])
            cuts = np.flatnonzero(flat == self.mark)
            self._keep(known + np.flatnonzero(chosen), np.delete(flat, cuts), np.diff(cuts, prepend=-1) - 1, used)
            used += len(flat) - len(cuts)
        for i in np.flatnonzero(marked).tolist():
            flat = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
            self._keep(np.array([known + i]), flat, np.array([len(flat)]), used)
            used += len(flat)

    def _keep(self, codes: np.ndarray, flat: np.ndarray, sizes: np.ndarray, used: int) -> None:
        """Store the ids of the words with these codes behind those in use."""
        if used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(used + 2 * len(flat), np.uint32)])
        self.ids[used: used + len(flat)] = flat
        self.begin[codes], self.size[codes] = used + np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text starts in them."""
        if len(self.codes) > KEPT_WORDS:
            self._forget_later_half()
        known, code, coded, n_words = len(self.codes), self.codes.__getitem__, [], []
        for text in texts:
            # str.split also splits at four control characters that the tokenizer keeps.
            odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
            words = [w for w in _SPACES.split(text) if w] if odd else text.split()
            n_words.append(len(words))
            coded.append(np.fromiter(map(code, words), np.int64, len(words)))
        if len(self.codes) > known:
            self._learn(list(self.codes)[known:])
        codes = np.concatenate(coded) if coded else np.zeros(0, np.int64)
        begin, size = self.begin[codes], self.size[codes]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_words)]).astype(np.int64)]


@lru_cache(maxsize=1)
def worker_tokens(definition: str) -> WordTokens:
    """The encoder of this Python worker; later tasks go on with the words that it knows."""
    return WordTokens(definition)


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each followed by ``end_id``."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
