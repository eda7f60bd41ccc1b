"""SentencePiece encoding and decoding with a table of distinct words.

SentencePiece turns each space into a marker, and when no piece of the model has a
marker after another character, no piece crosses from one marked word to the next.
Each distinct marked word is then segmented once, and a text's ids are those of its
words, joined by position.  Natural text repeats most of its words, so the table saves
most of the segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from idweave.llm.arrow_text import map_text

MARKER = "▁"
_MARKED_WORD = re.compile(" [ ]*[^ ]*")


class WordTable(dict):
    """Ids (as bytes of 32-bit integers) of each marked word, without its first marker, segmented when first asked for."""

    #: Words kept at a time, about 100 MB.
    LIMIT = 400_000

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.processor = processor
        self.separable = not any(re.search(f"[^{MARKER}]{MARKER}", processor.id_to_piece(i))
                                 for i in range(processor.get_piece_size()))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        # An empty word stands for one marker at the end of a text.
        ids = self.processor.encode(word) if word else [self.processor.piece_to_id(MARKER)]
        found = self[word] = np.array(ids, "<i4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.separable:
            return np.array(self.processor.encode(text), "<i4").tobytes()
        text = text.replace(MARKER, " ")
        if "  " in text or text[0] == " ":
            return b"".join([self[w[1:]] for w in _MARKED_WORD.findall(" " + text)])
        return b"".join([self[w] for w in text.split(" ")])


def encode_pieces(df: DataFrame, model_file: str, keep: list[str], text: str = "text", end: bool = True,
                  decode: bool = False) -> DataFrame:
    """Add ``ids array<int>`` exactly as the sentencepiece library gives them, and with ``decode`` also ``decoded``.

    ``model_file`` must be readable on every executor.  ``end`` appends the model's end
    id.  A null or empty text has no ids but the end id.  ``decoded`` is the library's
    text for all the ids.
    """
    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        table = WordTable(processor)
        tail = np.array([processor.eos_id()] if end else [], "<i4").tobytes()

        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            coded = [table.encode(t or "") + tail for t in block.column(text).to_pylist()]
            ends = np.cumsum([0] + [len(c) // 4 for c in coded])
            ids = np.frombuffer(b"".join(coded), "<i4")
            new = {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}
            if decode:
                new["decoded"] = pa.array([processor.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())
            return new
        return columns

    return map_text(df, keep, text, "ids array<int>" + ", decoded string" * decode, make)
