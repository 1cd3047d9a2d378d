"""SentencePiece models run by the tokenizers library: ids of whole texts, and texts of ids.

The model file is parsed and its parts rebuilt: normaliser, word marker, unigram scores or
byte-pair merges, and bytes for unknown characters. Every distinct piece of text is also
encoded by the SentencePiece library once, and texts for which the two differ are marked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

from nestcast.llm.encoding import PieceEncoder, as_bytes, tokenizer_file
from nestcast.llm.texts import table

LIMIT = 300_000  # distinct pieces that a worker process remembers, some 60 MB
MARK = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6


def _merges(pieces: list, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs that make a piece, the best-scored piece first."""
    made = sorted((p for p in pieces if p.type not in (UNKNOWN, CONTROL, BYTE)), key=lambda p: -p.score)
    return [(p.piece[:i], p.piece[i:]) for p in made for i in range(1, len(p.piece))
            if p.piece[:i] in ids and p.piece[i:] in ids]


def rebuilt(model: bytes) -> Tokenizer:
    """A tokenizer of the tokenizers library from a SentencePiece model file's content."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, pieces = proto.normalizer_spec, list(proto.pieces)
    unk = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    fallback = any(p.type == BYTE for p in pieces)
    if proto.trainer_spec.model_type == UNIGRAM:
        out = Tokenizer(models.Unigram([(p.piece, p.score) for p in pieces], unk, fallback))
    elif proto.trainer_spec.model_type == BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        out = Tokenizer(models.BPE(ids, _merges(pieces, ids), unk_token=pieces[unk].piece, fuse_unk=True, byte_fallback=fallback))
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if spec.add_dummy_prefix else []
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    out.add_tokens([AddedToken(p.piece, normalized=False) for p in pieces if p.type == USER_DEFINED])
    return out


class PieceCodec:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: bytes):
        self.tokenizer, self.library = rebuilt(model), SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.prefix = spec.add_dummy_prefix
        self.surface = [self._surface(p, proto.trainer_spec.unk_surface) for p in proto.pieces]
        # Texts may be cut at spaces only if no piece reaches over one.
        whole = not self.prefix or any(MARK in p.piece.lstrip(MARK) or p.type == USER_DEFINED for p in proto.pieces)
        mapped = bool(spec.precompiled_charsmap)
        self.begins = np.array([p.piece.startswith(MARK) for p in proto.pieces])
        # A mapped character may become a space or vanish, so that pieces can't be told apart again.
        self.encode = PieceEncoder(lambda t: self.checked([t])[0], self.checked if mapped else self.checked_together,
                                   lambda x: whole or not x or MARK in x or mapped and not x.isascii(), LIMIT)
        self.differing: set[int] = set()

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:-1], 16)])
        return b"" if piece.type == CONTROL else unknown.encode() if piece.type == UNKNOWN else piece.piece.replace(MARK, " ").encode()

    def checked(self, texts: list[str]) -> list[bytes]:
        """Ids of texts; notes those for which the SentencePiece library has others."""
        own = [as_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        theirs = list(map(as_bytes, self.library.encode(texts, num_threads=1)))
        self.differing.update(hash(t) for t, a, b in zip(texts, own, theirs, strict=True) if a != b)
        return own

    def checked_together(self, pieces: list[str]) -> list[bytes]:
        """What ``checked`` gives for pieces without spaces, encoded as one text and cut at its word markers."""
        joined = " ".join(pieces)
        own = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self.begins[own])
        if len(starts) != len(pieces) or starts[0] or not np.array_equal(own, self.library.encode(joined)):
            return self.checked(pieces)
        data, cuts = own.tobytes(), [*(4 * starts).tolist(), 4 * len(own)]
        return [data[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]

    def agrees(self, text: str) -> bool:
        """Whether the library gave the same ids for an encoded text and all its pieces."""
        return not self.differing or self.differing.isdisjoint(map(hash, [text, *text.split(" ")]))

    def decode(self, ids: np.ndarray) -> str:
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data[self.prefix and data[:1] == b" ":].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encoded_pieces(docs: DataFrame, model: bytes, text: str = "text", threads: int = 2) -> DataFrame:
    """``docs`` with ids (array of int), n_tokens, round_trip and as_library added or replaced.

    round_trip tells whether the ids decode to the very same text, as_library whether the
    SentencePiece library gives the same ids. A null text counts as an empty one, which has no
    ids. Each task encodes batches of new pieces on ``threads`` threads.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if threads > 1:
            os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        codec = piece_codec(model)
        for batch in batches:
            parts, same, agreed = [], [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                ids = np.frombuffer(codec.encode(value), "<u4")
                parts.append(ids.astype(np.int32))
                same.append(codec.decode(ids) == value)
                agreed.append(codec.agrees(value))
            sizes = np.array([len(x) for x in parts], np.int32)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate([*parts, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sizes), pa.array(same, pa.bool_()), pa.array(agreed, pa.bool_())],
                                             names=["doc", "ids", "n_tokens", "round_trip", "as_library"])

    new = ("ids", "n_tokens", "round_trip", "as_library")
    kept = [F.col(c) for c in docs.columns if c not in new]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(text).alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, ids array<int>, n_tokens int, round_trip boolean, as_library boolean"
    return rows.mapInArrow(encode, schema).select("doc.*", *new)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary and check that it decodes back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encoded_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")
