"""Tokenize texts and store their ids in seekable compressed files.

A file holds one zstandard frame per document, then one frame that lists the document
ids (JSON), then a seek table in zstandard's seekable format: a skippable frame with
each frame's compressed size, plain size and checksum (the low 32 bits of XXH64).  A
reader fetches the table from the end of the file and then only the frames it wants;
any zstandard tool can also decompress the whole file.  Ids take two bytes each when the
vocabulary allows, four otherwise.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idweave.llm.arrow_text import map_text
from idweave.session import cut_lineage

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_CHUNK = re.compile("[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class ByteTokens(dict):
    """Ids (as bytes of 32-bit integers) of each distinct word with the white space before it.

    A byte-level tokenizer splits a text before it looks for tokens, always in front of
    white space that follows other characters.  So words can be encoded one by one, and
    each distinct one only once.  Texts with white space other than spaces and line
    feeds, or with a special token, are encoded whole.
    """

    #: Words kept at a time, about 150 MB.
    LIMIT = 700_000

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        plan = json.loads(self.tokenizer.to_str())
        self.by_word = (plan["pre_tokenizer"] or {}).get("type") == "ByteLevel" and not plan["normalizer"]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level models write a byte that isn't printable Latin-1 as a character from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = dict(zip([b for b in range(256) if b not in printable], range(256, 512)))
        self.space, self.model = chr(self.letters[32]), self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = self.segment(word)
        return found

    def segment(self, word: str) -> bytes:
        if word[0] == "\n" and len(word) > 1 and word[1] not in " \n":
            return self["\n"] + self[word[1:]]
        if word[-1] in ".," and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        if word.isalpha() or word[0] == " " and word[1:].isalpha():
            letters = word.replace(" ", self.space) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or _OTHER_SPACE.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self[w] for w in _CHUNK.findall(text)])


@cache
def token_table(tokenizer_file: str) -> ByteTokens:
    """One table per Python worker: it serves many tasks and keeps the words it has seen."""
    return ByteTokens(tokenizer_file)


def open_store(path: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path for a local path or a URI that pyarrow knows (file, s3, gs, hdfs, ...)."""
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_frames(path: str, documents: Iterable[tuple[object, bytes]]) -> tuple[int, int]:
    """Write ``(id, bytes)`` in the given order; return the number of documents and of plain bytes."""
    store, inner = open_store(path)
    compressor, frames, ids = zstandard.ZstdCompressor(level=3), [], []
    with store.open_output_stream(inner, compression=None) as out:
        def add(data: bytes) -> None:
            packed = compressor.compress(data)
            out.write(packed)
            frames.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

        total = 0
        for key, data in documents:
            add(data)
            ids.append(key)
            total += len(data)
        add(json.dumps(ids).encode())
        table = b"".join(frames) + struct.pack("<IBI", len(frames), 0x80, _SEEKABLE)
        out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
    return len(ids), total


def read_frames(path: str, wanted: set | None = None) -> Iterator[tuple[object, int, bytes | None]]:
    """``(id, plain size, bytes)`` of each document in order; only ``wanted`` ones are read, others have no bytes.

    Raises ``ValueError`` when a checksum doesn't match.
    """
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        file.seek(file.size() - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        file.seek(file.size() - 9 - 12 * count)
        frames = list(struct.iter_unpack("<III", file.read(12 * count)))
        starts = np.cumsum([0] + [f[0] for f in frames])
        plain = zstandard.ZstdDecompressor()

        def frame(i: int) -> bytes:
            file.seek(int(starts[i]))
            data = plain.decompress(file.read(frames[i][0]), max_output_size=frames[i][1]) if frames[i][1] else b""
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != frames[i][2]:
                raise ValueError(f"frame {i} of {path} is damaged")
            return data

        for i, key in enumerate(json.loads(frame(count - 1))):
            yield key, frames[i][1], frame(i) if wanted is None or key in wanted else None


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text: str = "text",
                      end_id: int = 0, partitions: int | None = None) -> DataFrame:
    """Encode every text, append ``end_id`` and write files in ascending id order; return the list of files.

    The list has ``part``, ``path``, ``documents``, ``tokens`` and ``width`` (bytes per id); it
    alone says which files count.  A task that runs again writes another file, so lost
    executors and retries never mix up or repeat documents.  Null and empty texts have
    only the end id; null ids come first; repeated rows each have a frame.
    """
    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        table, end = token_table(tokenizer_file), struct.pack("<I", end_id)
        return lambda block: {"ids": pa.array([table.encode(t or "") + end for t in block.column("text").to_pylist()], pa.binary())}

    # The vocabulary decides the width, as the ids to come aren't known when a file is begun.
    width = 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key.as_py(), np.frombuffer(ids.as_buffer(), "<u4").astype(f"<u{width}").tobytes())
                for batch in batches for key, ids in zip(batch.column("id"), batch.column("ids")))
        if (first := next(rows, None)) is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        documents, size = write_frames(path, (row for part_rows in ([first], rows) for row in part_rows))
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": documents, "tokens": size // width, "width": width}])

    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    dealt = source.repartitionByRange(*([partitions] if partitions else []), "id").sortWithinPartitions("id")
    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    return cut_lineage(map_text(dealt, ["id"], "text", "ids binary", make).mapInArrow(
        write, "part long, path string, documents long, tokens long, width long"))


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """``(id, start, n_tokens, ids)`` of every document; ``ids`` are little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it, in this and earlier files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows, size = file["start"], [], 0
                for key, length, data in read_frames(file["path"]):
                    count = length // file["width"]
                    rows.append((key, start, count, np.frombuffer(data, f"<u{file['width']}").astype("<u4").tobytes()))
                    start, size = start + count, size + 4 * count
                    if size > 1 << 22:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (None, pa.int64(), pa.int64(), pa.binary()))],
                                          ["id", "start", "n_tokens", "ids"])

    placed = files.selectExpr("path", "width", "sum(tokens) OVER (ORDER BY part) - tokens AS start")
    return placed.repartition(max(1, files.count())).mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")
