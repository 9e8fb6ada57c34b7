"""Token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A file is a run of records. Each record is

    length of the data (8 bytes) | masked checksum of those 8 bytes (4) | data | masked checksum of the data (4)

with all numbers little-endian. The data are the token ids as unsigned 16-bit integers, or 32-bit ones
if the vocabulary is larger. A checksum is the CRC-32 of the bytes, rotated right by 15 bits plus a
constant, so that checksums stored inside checked data do no harm. The index is a Parquet table with one
row per record: file, offset, document and number of tokens.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwindow.llm.shared import open_new, open_range_reader, read_at
from tickwindow.work import materialize, run_dir

FRAME = 16  # bytes of a record besides its data
READ_BYTES = 8 << 20
CACHED_PIECES = 600_000
INDEX = "file string, offset long, doc_id long, n_tokens long, id_bytes int"


class NotAPiece(Exception):
    """The text has white space other than single spaces before words, so it is not cut at spaces."""


class PieceIds(dict):
    """Token ids, as bytes, of the pieces between single spaces, found once and kept.

    A byte-level pre-tokenizer that takes a space together with the word after it always starts a new
    token group there, so the pieces of a text can be encoded one by one.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, code: str):
        super().__init__()
        self.split, self.encode, self.lead, self.code = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize, lead, code
        self.marks: dict[str, bytes] = {}

    def found(self, text: str) -> bytes:
        return array(self.code, [token.id for part, _ in self.split(text) for token in self.encode(part)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise NotAPiece
        word = piece.rstrip(".,")
        if word.isascii() and word.isalpha():  # one token group, and the marks after it are another
            ids = array(self.code, [token.id for token in self.encode("Ġ" + word if self.lead else word)]).tobytes()
            if word != piece:
                mark = piece[len(word):]
                if mark not in self.marks and len(mark) < 4:
                    self.marks[mark] = self.found(mark)
                ids += self.marks[mark] if mark in self.marks else self.found(mark)
        else:
            ids = self.found(self.lead + piece)
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts exactly as the tokenizer does, reusing the ids of repeated words."""

    def __init__(self, vocabulary_json: str):
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.id_bytes == 2 else "I"
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.inner, self.first = PieceIds(self.tokenizer, " ", self.code), PieceIds(self.tokenizer, "", self.code)
        # Only a byte-level pre-tokenizer with its own word pattern cuts every text at single spaces.
        probe = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str("a b, c")
        self.by_piece = bool(probe) and [p for p, _ in probe] == ["a", "Ġb", ",", "Ġc"] and self.tokenizer.normalizer is None

    def encode(self, text: str) -> bytes:
        if self.by_piece and text and not any(token in text for token in self.special):
            try:
                head, *rest = text.split(" ")
                return self.first[head] + b"".join(map(self.inner.__getitem__, rest))
            except NotAPiece:
                pass
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary_json: str) -> Encoder:
    """One encoder per Python worker, so its kept pieces serve all tasks of that worker."""
    return Encoder(vocabulary_json)


def masked(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def record(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return length + masked(length) + data + masked(data)


def unframed(frame: bytes) -> bytes:
    """The data of one record; a damaged one raises ValueError."""
    length, data = frame[:8], frame[12:-4]
    if frame[8:12] != masked(length) or int.from_bytes(length, "little") != len(data) or frame[-4:] != masked(data):
        raise ValueError("damaged token record")
    return data


def write_token_records(docs: DataFrame, vocabulary_json: str, end_id: int, folder: str) -> DataFrame:
    """Write every whole text as one record, in ascending ``doc_id`` order over the files; returns the index.

    ``end_id`` closes each document. A null or empty text gives a record of that id alone. Rows with a
    null id come first and repeated rows are each written. An empty table gives an empty index and no
    files. Other columns are ignored. Index columns: ``file, offset, doc_id, n_tokens, id_bytes``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, at = encoder(vocabulary_json), None, 0
        end = array(encode.code, [end_id]).tobytes()
        for batch in batches:
            offsets, counts = [], []
            for text in batch.column(1):
                data = encode.encode(text.as_py() or "") + end
                if out is None:
                    path, out = open_new(folder, ".tokens")
                out.write(record(data))
                offsets.append(at)
                counts.append(len(data) // encode.id_bytes)
                at += len(data) + FRAME
            size = len(counts)
            if size:
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * size), pa.array(offsets, pa.int64()), batch.column(0), pa.array(counts, pa.int64()),
                    pa.array([encode.id_bytes] * size, pa.int32())], ["file", "offset", "doc_id", "n_tokens", "id_bytes"])
        if out is not None:
            out.close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(write, INDEX), f"{folder}/index")


def read_token_records(index: DataFrame) -> DataFrame:
    """``file, offset, doc_id, n_tokens, ids`` for each index row, in whatever order the index is dealt.

    ``ids`` are little-endian unsigned 32-bit integers. Neighbouring records of a file are fetched
    together, and every record's checksums are verified.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = reader = None
        for batch in batches:
            rows = batch.to_pydict()
            sizes = [n * width + FRAME for n, width in zip(rows["n_tokens"], rows["id_bytes"])]
            at = 0
            while at < len(sizes):
                until, size = at + 1, sizes[at]
                while (until < len(sizes) and size + sizes[until] <= READ_BYTES and rows["file"][until] == rows["file"][at]
                       and rows["offset"][until] == rows["offset"][at] + size):
                    size += sizes[until]
                    until += 1
                if rows["file"][at] != path:
                    path = rows["file"][at]
                    reader = open_range_reader(path)
                data, ids, start = read_at(reader, rows["offset"][at], size), [], 0
                for i in range(at, until):
                    ids.append(np.frombuffer(unframed(data[start:start + sizes[i]]), f"<u{rows['id_bytes'][i]}").astype("<u4").tobytes())
                    start += sizes[i]
                part = batch.slice(at, until - at)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(4)] + [pa.array(ids, pa.binary())],
                                                 ["file", "offset", "doc_id", "n_tokens", "ids"])
                at = until

    return index.select("file", "offset", "doc_id", "n_tokens", "id_bytes").mapInArrow(
        read, "file string, offset long, doc_id long, n_tokens long, ids binary")


def with_starts(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``start``: the number of tokens in all records before this one, over all files in order.

    Only the files' totals, one row each, meet in one task.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (records.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(files), "file").withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside"))


def token_records(docs: DataFrame, vocabulary_json: str, end_id: int) -> tuple[DataFrame, DataFrame]:
    """Write ``docs`` to a new folder of the shared storage; returns the index and the records read back."""
    index = write_token_records(docs, vocabulary_json, end_id, run_dir(docs.sparkSession, "token-records"))
    return index, read_token_records(index)
