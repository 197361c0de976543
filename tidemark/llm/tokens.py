"""Token files: documents as token ids in independently compressed frames.

A file holds zstandard frames, each with the ids (unsigned 32-bit, little endian) of some
whole documents, then a seek table in a skippable frame, so that any zstandard tool can
decompress the file and a reader can fetch just the frames of the documents it wants:

    frames | 0x184D2A5E, length | table | table length (4 bytes) | b"TOKENS1\\n"

The table: file number (part, piece), numbers of frames and documents, then per frame its
end in the file, checksum and number of documents, and per document its id and end (in
ids, from the start of the file).
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import hash_spans, slices, text_bytes
from tidemark.operators.joins import snapshot

MAGIC = b"TOKENS1\n"
SKIPPABLE = 0x184D2A5E
# Stands for a null document id.
NO_ID = -(1 << 63)
FRAME_IDS = 1 << 16
FILE_IDS = 1 << 23
# Words encoded together.
RUN_WORDS = 1 << 12

# A space before one of these bytes may be part of a longer run of white space.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[*range(0x00, 0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
# Letters, and marks that always end a word (an apostrophe does not).
_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP[list(b".,;:!?")] = True


def token_bytes(tokenizer) -> np.ndarray:
    """The number of text bytes behind each id of a byte-level tokenizer."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    # Byte-level vocabularies write each byte as one character; added tokens are plain text.
    size = {i: len(token) for token, i in vocabulary.items()} | {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    out = np.zeros(max(size, default=0) + 1, np.int64)
    out[list(size)] = list(size.values())
    return out


@lru_cache(1)
def load_tokenizer(source: str) -> tuple:
    """The tokenizer of a JSON text and its ``token_bytes``, made once per Python worker."""
    from tokenizers import Tokenizer

    tool = Tokenizer.from_str(source)
    return tool, token_bytes(tool)


def spans(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of every span, one after another."""
    return values[np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())]


def encode_texts(tokenizer, column: pa.Array, end_id: int, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where each text's ids end; ``end_id`` closes each text.

    Byte-level BPE never joins what stands before a single space with the word after it, nor
    a letter with a punctuation mark, so each distinct word with its space is encoded once.  These words are encoded many at a
    time, and told apart by the bytes behind each id (``sizes``, from ``token_bytes``).
    """
    sizes = token_bytes(tokenizer) if sizes is None else sizes
    data, at = text_bytes(column)
    cut = data == 0x20
    cut[:-1] &= ~_MAY_BE_SPACE[data[1:]]
    cut[-1:] = False
    cut[at[1:-1][at[1:-1] > 0] - 1] = False  # a text's last byte has nothing after it
    spaced = cut.copy()
    cut[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    starts = at[:-1][np.diff(at) > 0]
    cut[starts] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))[: len(start)]
    word = pa.array(hash_spans(data, start, end)).dictionary_encode().indices.to_numpy()
    sample = np.zeros(word.max(initial=-1) + 1, np.int64)
    sample[word] = np.arange(len(word))  # any place of a word will do
    size = (end - start)[sample]
    word_ends = np.cumsum(size)
    raw = spans(data, start[sample], size).tobytes()
    # What has no space before it can only be encoded at the start of a run.
    runs = np.flatnonzero(~spaced[start[sample]] | (np.arange(len(size)) % RUN_WORDS == 0))
    begin = (word_ends - size)[runs].tolist()
    found = tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(begin, [*begin[1:], len(raw)])], add_special_tokens=False)
    flat = np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)
    token_ends = np.cumsum(sizes[flat])
    last = np.searchsorted(token_ends, word_ends, "right")
    if not np.array_equal(token_ends[last - 1], word_ends):
        raise ValueError("the tokenizer is not a byte-level one that splits before words")
    first = np.concatenate([[0], last[:-1]]) if len(last) else last
    length = (last - first)[word]
    out = spans(flat, first[word], length)
    ends = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(start, at[1:])]
    return np.insert(out, ends, end_id), ends + np.arange(1, len(ends) + 1)


def pack(documents: Iterable[tuple[int, np.ndarray]], part: int = 0, piece: int = 0) -> bytes:
    """A token file of (document id, ids)."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=1, write_checksum=True)
    out, frame, frames, docs, total = io.BytesIO(), [], [], [], 0

    def close() -> None:
        body = squeeze.compress(np.concatenate(frame).astype("<u4").tobytes())
        out.write(body)
        frames.append((out.tell(), zlib.crc32(body), len(frame)))
        frame.clear()

    held = 0
    for doc, ids in documents:
        frame.append(ids)
        total, held = total + len(ids), held + len(ids)
        docs.append((doc, total))
        if held >= FRAME_IDS:
            close()
            held = 0
    if frame:
        close()
    table = struct.pack("<IIII", part, piece, len(frames), len(docs)) + b"".join(np.array(c, t).tobytes() for rows, kinds in ((frames, ("<u8", "<u4", "<u4")), (docs, ("<i8", "<u8"))) for c, t in zip(zip(*rows), kinds))
    return out.getvalue() + struct.pack("<II", SKIPPABLE, len(table) + 12) + table + struct.pack("<I", len(table)) + MAGIC


class TokenFile:
    """Reads documents of a token file; only their frames are fetched and decompressed."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - 12)
        tail = file.read(12)
        if tail[4:] != MAGIC:
            raise ValueError("not a token file")
        size = struct.unpack("<I", tail[:4])[0]
        file.seek(end - 12 - size)
        table = file.read(size)
        self.part, self.piece, n, m = struct.unpack_from("<IIII", table)
        at, columns = 16, []
        for kind, count in (("<u8", n), ("<u4", n), ("<u4", n), ("<i8", m), ("<u8", m)):
            columns.append(np.frombuffer(table, kind, count, at))
            at += columns[-1].nbytes
        self.frame_ends, self.checksums, held, self.doc_ids, self.ends = columns
        self.first = np.concatenate([[0], np.cumsum(held)]).astype(int)

    def frame(self, k: int) -> np.ndarray:
        import zstandard

        begin = int(self.frame_ends[k - 1]) if k else 0
        self.file.seek(begin)
        body = self.file.read(int(self.frame_ends[k]) - begin)
        if zlib.crc32(body) != self.checksums[k]:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(body), "<u4")

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(document id, ids) of all or the ``wanted`` documents, in the file's order."""
        for k in range(len(self.frame_ends)):
            rows = range(self.first[k], self.first[k + 1])
            if wanted is not None and not any(int(self.doc_ids[i]) in wanted for i in rows):
                continue
            ids = self.frame(k)
            base = begin = int(self.ends[rows[0] - 1]) if rows[0] else 0
            for i in rows:
                end = int(self.ends[i])
                if wanted is None or int(self.doc_ids[i]) in wanted:
                    yield int(self.doc_ids[i]), ids[begin - base : end - base]
                begin = end


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids to token files under ``path``, in ascending order of id.

    ``tokenizer`` is a byte-level BPE tokenizer as JSON text.  Null texts are empty; null ids
    come first; rows with equal ids are ordered by a hash of their text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        (tool, sizes), part, piece, held, size = load_tokenizer(tokenizer), TaskContext.get().partitionId(), 0, [], 0
        # The writer ends a row with the line break that the format ends with.
        row = lambda: pa.record_batch([pa.array([pack(held, part, piece)[:-1]], pa.binary())], ["file"])
        for batch in slices(batches, most_bytes=12 << 20):
            ids, ends = encode_texts(tool, batch.column("text"), end_id, sizes)
            for doc, some in zip(batch.column("id").fill_null(NO_ID).to_pylist(), np.split(ids, ends[:-1])):
                held.append((doc, some))
                size += len(some)
                if size >= FILE_IDS:
                    yield row()
                    piece, held, size = piece + 1, [], 0
        if held:
            yield row()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).withColumn("tie", F.xxhash64("text"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    files = rows.mapInArrow(encode, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files under ``path``: ``doc_id``, ``start`` (ids before it in
    all files), ``n_tokens`` and ``ids_crc32``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(io.BytesIO(content.as_buffer()))
                docs = [(i if i != NO_ID else None, len(x), zlib.crc32(x.tobytes())) for i, x in file.documents()]
                ids, size, check = zip(*docs)
                n = np.array(size)
                same = lambda x: pa.array(np.full(len(n), x, np.int64))
                yield pa.record_batch([pa.array(ids, pa.int64()), same(file.part), same(file.piece), pa.array(np.cumsum(n) - n), pa.array(n), pa.array(check, pa.int64())], ["doc_id", "part", "piece", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    docs = snapshot(files.mapInArrow(digest, "doc_id long, part long, piece long, start long, n_tokens long, ids_crc32 long"), "token-digests")
    # One row per file.
    order = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    before = docs.groupBy("part", "piece").agg(F.sum("n_tokens").alias("n")).select("part", "piece", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return docs.join(before, ["part", "piece"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
