"""Byte-pair encoding by merge rounds over whole batches of words, and decoding.

White space never ends up in a token here, so a text's ids are those of the pieces
between its spaces, and a worker remembers the pieces it has seen.  New pieces are split
into words by the tokenizer's own rules.  All their words then lie on end in one array of
symbols, and each round merges, in every word at once, the pair that the tokenizer
learned first; a pair's place in that order comes from a binary search over sorted keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from idweave.llm.arrow_text import map_text

_NEVER = np.iinfo(np.int64).max
_SPACE = re.compile(r"\s")


class MergeTable:
    """Symbols and merges of a byte-pair model, as sorted arrays."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or model["continuing_subword_prefix"] or model["dropout"] or model["ignore_merges"]:
            raise ValueError("only plain byte-pair models are known here")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = [t for t in vocab if len(t) == 1]
        #: Symbol of each character inside a word, and of one that ends it; -1 where the vocabulary has none.
        self.inner, self.final = (np.full(max(map(ord, letters)) + 1, -1, np.int64) for _ in range(2))
        for letter in letters:
            self.inner[ord(letter)], self.final[ord(letter)] = vocab[letter], vocab.get(letter + suffix, -1)
        self.base = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        # Merging all equal pairs of a word at once is right only if no symbol is used before it is made.
        first = np.full(self.base, -1, np.int64)
        first[made[::-1]] = np.arange(len(made))[::-1]
        if (np.maximum(first[keys // self.base], first[keys % self.base]) >= np.arange(len(keys))).any():
            raise ValueError("the merges use a symbol before they make it")
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word (in the model's own letters, none empty) as little-endian 32-bit integers."""
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.inner[letters]
        symbols[ends - 1] = self.final[letters[ends - 1]]
        if len(symbols) and symbols.min() < 0:
            raise ValueError("the vocabulary lacks a letter")
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        merge, rank = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
        changed, done = np.arange(len(word)), []
        while len(symbols):
            # Only pairs next to the last merges are looked up again.
            after = np.minimum(changed + 1, len(word) - 1)
            keys = symbols[changed] * self.base + symbols[after]
            merge[changed] = at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (word[changed] == word[after]) & (changed != after)
            rank[changed] = np.where(known, self.ranks[at], _NEVER)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            gone = lowest == _NEVER
            done.append((word[gone], symbols[gone]))
            left = np.flatnonzero((rank == lowest) & ~gone)
            # Of overlapping pairs, as in "aaaa", every second one merges.
            run = np.flatnonzero(np.diff(left, prepend=-2) != 1)
            left = left[(np.arange(len(left)) - np.repeat(run, np.diff(run, append=len(left)))) % 2 == 0]
            symbols[left] = self.made[merge[left]]
            gone[left + 1] = True
            changed = (np.cumsum(~gone) - 1)[left]
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            symbols, word, merge, rank = (x[~gone] for x in (symbols, word, merge, rank))
        if not done:
            return []
        word, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        ids = symbols[order].astype("<u4").tobytes()
        bounds = (4 * np.searchsorted(word[order], np.arange(len(words) + 1))).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


class WordCodec:
    """Encodes and decodes texts as the tokenizers library does, without added start and end tokens."""

    #: Pieces and words kept at a time, about 150 MB.
    LIMIT = 500_000

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        plan = json.loads(self.tokenizer.to_str())
        self.merges = MergeTable(plan["model"])
        added = plan["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added) or [w for w, _ in self.split(self.normal("a  b\nc"))] != [w for t in "abc" for w, _ in self.split(self.normal(t))]:
            raise ValueError("only tokenizers that drop white space and take added tokens literally are known here")
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in added}
        self.between = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if added else None
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def normal(self, piece: str) -> str:
        return self.tokenizer.normalizer.normalize_str(piece) if self.tokenizer.normalizer else piece

    def split(self, normal: str) -> list[tuple[str, tuple[int, int]]]:
        """Words of a text in normal form, in the model's letters, and where they lie in it."""
        return [found for found in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if found[0]]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before, all their new words together."""
        # Pieces go through the tokenizer's rules as one text; those that hold white space go alone.
        alone = [p for p in pieces if _SPACE.search(p)]
        together = list(pieces.difference(alone, [""]))
        held = [(p, [w for w, _ in self.split(self.normal(p))]) for p in alone]
        normal = self.normal(" ".join(together))
        ends = np.cumsum([len(p) + 1 for p in normal.split(" ")])
        if len(ends) != max(1, len(together)):
            raise ValueError("the tokenizer makes white space of other characters")
        found = self.split(normal)
        bounds = np.searchsorted(np.array([place[0] for _, place in found], np.int64), ends).tolist()
        words = [w for w, _ in found]
        new = list({w for w in words if w not in self.words} | {w for _, own in held for w in own if w not in self.words})
        self.words.update(zip(new, self.merges.encode(new)))
        ids = [self.words[w] for w in words]
        self.pieces.update(zip(together, [ids[a] if b - a == 1 else b"".join(ids[a:b]) for a, b in zip([0, *bounds], bounds)]))
        self.pieces.update((p, b"".join([self.words[w] for w in own])) for p, own in held)
        self.pieces[""] = b""

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null or empty text has none."""
        split = []
        for text in texts:
            parts, start = [], 0
            for token in self.between.finditer(text or "") if self.between else ():
                parts += [text[start:token.start()].replace("\n", " ").split(" "), self.added[token[0]]]
                start = token.end()
            split.append([*parts, (text or "")[start:].replace("\n", " ").split(" ")])
        if len(self.pieces) + len(self.words) > self.LIMIT:
            self.pieces.clear()
            self.words.clear()
        pieces = self.pieces
        new = {p for parts in split for part in parts if isinstance(part, list) for p in part if p not in pieces}
        if new:
            self.learn(new)
        return [b"".join([part if isinstance(part, bytes) else b"".join([pieces[p] for p in part]) for part in parts]) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The library's text for all the ids, added tokens included."""
        tokens = [self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]
        return self.tokenizer.decoder.decode(tokens) if self.tokenizer.decoder else " ".join(tokens)


@cache
def codec(tokenizer_file: str) -> WordCodec:
    """One per Python worker: it serves many tasks and keeps the pieces it has seen."""
    return WordCodec(tokenizer_file)


def encode_words(df: DataFrame, tokenizer_file: str, keep: list[str], text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``ids binary`` (little-endian 32-bit integers), and with ``decode`` also ``decoded``.

    Both are exactly what the tokenizers library gives for ``tokenizer_file``, which must be
    readable on every executor.  A null, empty or blank text has no ids and decodes to an
    empty text.  Very long texts are encoded whole; repeated rows each get their ids.
    """
    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        own = codec(tokenizer_file)

        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            coded = own.encode(block.column(text).to_pylist())
            new = {"ids": pa.array(coded, pa.binary())}
            return new | {"decoded": pa.array([own.decode(ids) for ids in coded], pa.string())} if decode else new
        return columns

    return map_text(df, keep, text, "ids binary" + ", decoded string" * decode, make)
