"""Fast encoding of whole texts with tokenizers that never merge across a word gap.

Encoding time goes into words seen before, so texts are cut where the tokenizer's result
can't depend on the neighbour, and each distinct piece is encoded once per worker process.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

from nestcast.llm.texts import Remembered

# Spark already runs a task on every core; a job may ask for more threads before it starts.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

LIMIT = 2_000_000  # distinct pieces that a worker process remembers
#: Latin letters, then ASCII punctuation but for the apostrophe, which may belong to the word.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, or from the one that TOKENIZER_DIR names.

    It is read once where the job starts and travels with the job's code, so workers need
    no copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class PieceEncoder:
    """Encodes texts as little-endian 32-bit ids, piece by piece.

    A piece is a space and what follows up to the next one; ``encode_pieces`` encodes many,
    given without that space, and ``encode_text`` a whole text. ``bound`` tells which
    pieces depend on a neighbour; a text with such a piece is encoded whole.

    At most ``limit`` pieces are remembered, in two halves. When the newer one is full it
    replaces the older one, out of which pieces that occur again have moved back.
    """

    def __init__(self, encode_text: Callable[[str], bytes], encode_pieces: Callable[[list[str]], list[bytes]],
                 bound: Callable[[str], bool], limit: int = LIMIT):
        self.encode_text, self.encode_pieces, self.bound, self.limit = encode_text, encode_pieces, bound, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if self.bound(first):
            return self.encode_text(text)
        new = set(rest).difference(self.known)
        if new:
            if any(map(self.bound, new)):
                return self.encode_text(text)
            if len(self.known) > self.limit // 2:
                self.known, self.older = {}, self.known
                new = set(rest)
            again = {x for x in new if x in self.older}
            self.known.update((x, self.older.pop(x)) for x in again)
            new = list(new - again)
            if new:
                self.known.update(zip(new, self.encode_pieces(new), strict=True))
        out = b"".join([self.encode_text(first), *map(self.known.__getitem__, rest)])
        for piece in new:
            if len(piece) > 64:
                del self.known[piece]
        return out


def as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def byte_level_encoder(model: bytes) -> PieceEncoder:
    """For byte-level BPE, whose split pattern takes one space with the word after it.

    Such a space starts a piece of its own, unless it stands before more white space or
    ends the text.
    """
    spec = json.loads(model)
    tokenizer = Tokenizer.from_str(model.decode())
    spec["pre_tokenizer"]["use_regex"] = False
    unsplit = Tokenizer.from_str(json.dumps(spec))
    encode = lambda texts, by=tokenizer: [as_bytes(e.ids) for e in by.encode_batch_fast(texts, add_special_tokens=False)]
    marks = Remembered(lambda mark: encode([mark])[0])

    def pieces(new: list[str]) -> list[bytes]:
        """Encode pieces; in most, a word that may be known and marks after it are apart.

        The pattern would leave such a word whole, so it is not applied to it.
        """
        marks.trim()
        parts = {x: m.groups() for x in new if (m := WORD_AND_MARKS.fullmatch(x))}
        words = list({w for w, _ in parts.values()}.difference(encoder.known))
        found = dict(zip(words, encode([f" {w}" for w in words], unsplit), strict=True))
        encoder.known.update((w, x) for w, x in found.items() if len(w) <= 64)
        others = [x for x in new if x not in parts]
        out = dict(zip(others, encode([f" {x}" for x in others]), strict=True))
        for x, (w, mark) in parts.items():
            out[x] = (found[w] if w in found else encoder.known[w]) + marks[mark]
        return [out[x] for x in new]

    encoder = PieceEncoder(lambda t: encode([t])[0], pieces, lambda piece: not piece or piece[0].isspace())
    return encoder
