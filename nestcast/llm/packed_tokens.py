"""Token ids in files of fixed-width bit fields, for training jobs that read at random.

A file holds blocks of ``BLOCK`` ids, each id in the fewest bits that the vocabulary needs,
then the byte offset of every block, then for every document its id and first position,
then a trailer of fixed size. Any run of ids is found from the offsets and unpacked by
numpy without reading the rest.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestcast.llm.encoding import byte_level_encoder, tokenizer_file
from nestcast.llm.texts import scratch_folder, stored, table

BLOCK = 1 << 16
TRAILER = struct.Struct("<8sIIQQQ")  # magic, bits of an id, ids of a block, ids, documents, start of the offsets
MAGIC = b"TOKPACK1"
SLICE = 2_000  # documents that one row of a reading job covers


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each; 64 of them fill ``width`` 64-bit words exactly."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    columns, words = np.ascontiguousarray(rows.T), np.zeros((width, len(rows)), np.uint64)
    for j in range(64):
        k, shift = divmod(j * width, 64)
        words[k] |= columns[j] << np.uint64(shift)
        if shift + width > 64:
            words[k + 1] |= columns[j] >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """The ids of a block, with the zeros that fill it up to a multiple of 64."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, width).T)
    out, mask = np.empty((64, words.shape[1]), np.uint32), np.uint64((1 << width) - 1)
    for j in range(64):
        k, shift = divmod(j * width, 64)
        value = words[k] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[k + 1] << np.uint64(64 - shift)
        out[j] = value & mask
    return out.T.reshape(-1)


class TokenWriter:
    """Writes one file; memory stays at a block of ids plus 17 bytes for each document."""

    def __init__(self, file, width: int):
        self.file, self.width = file, width
        self.held, self.n_held, self.n_ids = [], 0, 0
        self.offsets: list[int] = []
        self.docs: list[int | None] = []
        self.starts: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.n_ids)
        self.held.append(ids)
        self.n_held += len(ids)
        self.n_ids += len(ids)
        if self.n_held >= BLOCK:
            ids = np.concatenate(self.held)
            whole = len(ids) // BLOCK * BLOCK
            for i in range(0, whole, BLOCK):
                self._block(ids[i:i + BLOCK])
            self.held, self.n_held = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.file.tell())
        self.file.write(pack(ids, self.width))

    def close(self) -> None:
        if self.n_held:
            self._block(np.concatenate(self.held))
        at = self.file.tell()
        self.file.write(np.array([*self.offsets, at], "<u8").tobytes())
        self.file.write(np.array([*self.starts, self.n_ids], "<u8").tobytes())
        self.file.write(np.array([x or 0 for x in self.docs], "<i8").tobytes())
        self.file.write(np.array([x is None for x in self.docs], "u1").tobytes())
        self.file.write(TRAILER.pack(MAGIC, self.width, BLOCK, self.n_ids, len(self.docs), at))


class TokenReader:
    """Random access to one file: documents by number, ids by position."""

    def __init__(self, file):
        self.file = file
        file.seek(file.size() - TRAILER.size)
        magic, self.width, self.block, self.n_ids, self.n_docs, at = TRAILER.unpack(file.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of packed tokens")
        n_blocks = -(-self.n_ids // self.block)
        file.seek(at)
        self.offsets = np.frombuffer(file.read(8 * (n_blocks + 1)), "<u8").astype(np.int64)
        self.starts = np.frombuffer(file.read(8 * (self.n_docs + 1)), "<u8").astype(np.int64)
        self.docs = np.frombuffer(file.read(8 * self.n_docs), "<i8")
        self.null = np.frombuffer(file.read(self.n_docs), "u1").astype(bool)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end``, read from the blocks that hold them."""
        if end <= start:
            return np.empty(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        self.file.seek(self.offsets[first])
        data = self.file.read(self.offsets[last + 1] - self.offsets[first])
        cuts = self.offsets[first:last + 2] - self.offsets[first]
        out = np.concatenate([unpack(data[a:b], self.width) for a, b in zip(cuts, cuts[1:], strict=False)])
        return out[start - first * self.block:end - first * self.block]


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, model: bytes, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write all ids under ``folder`` in id order.

    A null text has the end id only; null document ids come first; rows with equal ids are
    kept as documents of their own. Returns the list of files: path, part (their order),
    n_docs and n_ids. A task that runs again writes a new file, and only files that the
    list names count.
    """
    width = max(Tokenizer.from_str(model.decode()).get_vocab_size() - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, writer = byte_level_encoder(model), None
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        for batch in batches:
            if writer is None:
                fs.create_dir(root)
                file = fs.open_output_stream(f"{root}/{name}")
                writer = TokenWriter(file, width)
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.frombuffer(encode(text or ""), "<u4")
                writer.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "part": [TaskContext.get().partitionId()],
                                "n_docs": [len(writer.docs)], "n_ids": [writer.n_ids]})

    rows = docs.select(F.col(id_column).cast("decimal(20,0)").cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    return stored(spark, rows.mapInPandas(write, "path string, part int, n_docs long, n_ids long"), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document from a list of files: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = F.explode(F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(SLICE)))
    parts = files.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).select("path", "base", slices.alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base, first in zip(batch["path"], batch["base"], batch["first"], strict=True):
                fs, name = pyarrow.fs.FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    reader = TokenReader(file)
                    last = min(first + SLICE, reader.n_docs)
                    starts, sums = reader.starts[first:last + 1], []
                    a = 0
                    while a < last - first:  # a few blocks at a time, or one long document
                        b = max(a + 1, int(np.searchsorted(starts, starts[a] + 8 * BLOCK, "right")) - 1)
                        ids = reader.ids(starts[a], starts[b]).astype("<u4")
                        cuts = starts[a:b + 1] - starts[a]
                        sums += [zlib.crc32(ids[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
                        a = b
                    yield pd.DataFrame({"doc_id": pd.Series(reader.docs[first:last]).astype("Int64").mask(reader.null[first:last]),
                                        "start": base + starts[:-1], "n_tokens": np.diff(starts), "ids_crc32": sums})

    return parts.repartition(F.col("path"), F.col("first")).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and read back where each lies, with a checksum."""
    files = write_tokens(spark, table(spark, folder, "documents"), scratch_folder(spark, "tokens"),
                         tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_documents(files)
