"""SentencePiece encoding and decoding with a prefix table.

A byte-pair vocabulary joins neighbouring pieces in the order of their scores.
Simulating those joins costs time for every join; this encoder reads a text once
instead.  Two facts make that possible:

* the encoding of a prefix ends in exactly one piece, and what comes before that
  piece is the encoding of the shorter prefix;
* two pieces can stand side by side exactly if the joins that build them would
  not join across their border first.

So a table stores the last piece of every prefix: an automaton over the
vocabulary lists the pieces that end at a character, and the one that can follow
the last piece of the prefix before it is the answer.  Ids are then read from the
table backwards.  The work grows linearly with the text.

Blanks appear as ``\\u2581``.  If no piece holds a blank after another character, a
text falls apart at its blanks into units that never influence each other; an
executor encodes each distinct unit once and keeps a bounded number of them; the
same holds for line ends and for marks after a letter.
"""

from __future__ import annotations

import os
import re
import string
import struct
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import slabs, text_bytes

BLANK = "▁"
KEPT_UNITS = 400_000
LONGEST_KEPT = 48
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"


class PieceCodec:
    """Encoder and decoder for one byte-pair SentencePiece model without text normalisation."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.begin, self.end, unknown = model.bos_id(), model.eos_id(), model.unk_id()
        named = {i: model.id_to_piece(i) for i in ids}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.of_byte = {int(named[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {p: i for i, p in named.items() if i not in special and not model.is_byte(i)}
        self.rank = {i: (-model.get_score(i), i) for i in self.ids.values()}
        self.text = [b"" if i in special else named[i].replace(BLANK, " ").encode() for i in ids]
        for value, i in self.of_byte.items():
            self.text[i] = bytes([value])
        self.text[unknown] = " ⁇ ".encode()
        self.unknown = unknown
        self.name = named
        probe = "a  b"
        if model.normalize(probe) != BLANK + probe.replace(" ", BLANK):
            raise ValueError("models that change texts before encoding are not supported")
        self.unit = self._unit_pattern()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.found = ahocorasick.Automaton()
        for p, i in self.ids.items():
            if len(p) > 1 and self._halves(i):
                self.found.add_word(p, (len(p), i))
        self.found.make_automaton()
        self.units: dict[str, bytes] = {}

    def _unit_pattern(self) -> re.Pattern | None:
        """Cuts a text at borders that no piece crosses: before blanks, at line ends, between a letter and a mark."""
        inside = {x + y for p in self.ids for x, y in zip(p, p[1:])}
        if any(x != BLANK and y == BLANK or "\n" in x + y for x, y in inside):
            return None
        marks = "".join(c for c in string.punctuation if not any(x.isalpha() and y == c for x, y in inside))
        word = f"{BLANK}*+[{LETTERS}]++(?=[{re.escape(marks)}])|" if marks else ""
        return re.compile(f"{word}{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n+")

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose join makes ``piece`` last; None for single characters and pieces never made."""
        if piece not in self.halves:
            name = self.name[piece]
            parts = [self.ids.get(c, -1) for c in name]
            while len(parts) > 2:
                parts = self._join_best(parts)
                if parts is None:
                    break
            made = parts is not None and len(parts) == 2 and min(parts) >= 0
            self.halves[piece] = (parts[0], parts[1]) if made else None
        return self.halves[piece]

    def _join_best(self, parts: list[int]) -> list[int] | None:
        best = min(((self.rank[j], k) for k in range(len(parts) - 1)
                    if (j := self._joined(parts[k], parts[k + 1])) is not None), default=None)
        if best is None:
            return None
        k = best[1]
        return [*parts[:k], self._joined(parts[k], parts[k + 1]), *parts[k + 2:]]

    def _joined(self, left: int, right: int) -> int | None:
        return self.ids.get(self.name[left] + self.name[right]) if left >= 0 and right >= 0 else None

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their texts are encoded together.

        Joins happen in the order of rank, the leftmost first among equals.  The
        pieces at the border are followed back in time: the one made last is
        taken apart, and the border would have been crossed if the join of the
        pieces beside it comes before the join that used one of them up.
        """
        known = self.fits.get((left, right))
        if known is None:
            a, b, after = left, right, None
            while True:
                joined = self._joined(a, b)
                if joined is not None and (after is None or (self.rank[joined], 1) < after):
                    known = False
                    break
                split_a, split_b = self._halves(a), self._halves(b)
                if split_a is None and split_b is None:
                    known = True
                    break
                # equal ranks: a join to the left of the border comes first, one to the right of it last
                if split_b is None or split_a is not None and (self.rank[a], 0) > (self.rank[b], 2):
                    after, a = (self.rank[a], 0), split_a[1]
                else:
                    after, b = (self.rank[b], 2), split_b[0]
            self.fits[left, right] = known
        return known

    def _encode_unit(self, text: str) -> list[int]:
        last: list[int] = []  # of each prefix: its last piece, or -1 for a character outside the vocabulary
        size: list[int] = []
        fits, test, ids = self.fits, self._side_by_side, self.ids
        for c in text:
            last.append(ids.get(c, -1))
            size.append(1)
        ending: dict[int, list] = {}
        for end, found in self.found.iter(text):
            ending.setdefault(end, []).append(found)
        for end, several in ending.items():
            for length, piece in several:  # the longest first
                before = end - length
                if before < 0 or last[before] < 0 or (
                        fits[last[before], piece] if (last[before], piece) in fits else test(last[before], piece)):
                    last[end], size[end] = piece, length
                    break
        out, end = [], len(text) - 1
        while end >= 0:
            if last[end] >= 0:
                out.append(last[end])
            else:
                out.extend(self.of_byte.get(b, self.unknown) for b in reversed(text[end].encode()))
            end -= size[end]
        return out[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers, with the begin and end ids; null is an empty text."""
        if not text:
            return _packed([self.begin, self.end])
        text = BLANK + text.replace(" ", BLANK)
        units, out = self.units, [_packed([self.begin])]
        for unit in self.unit.findall(text) if self.unit else [text]:
            ids = units.get(unit)
            if ids is None:
                ids = _packed(self._encode_unit(unit))
                if len(unit) <= LONGEST_KEPT:
                    if len(units) >= KEPT_UNITS:
                        units.clear()
                    units[unit] = ids
            out.append(ids)
        out.append(_packed([self.end]))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ids: begin and end ids vanish, and so does the blank put before a text."""
        out = b"".join(map(self.text.__getitem__, ids))
        return (out[1:] if out[:1] == b" " else out).decode("utf-8", "replace")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, built once in each Python process."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id, n_tokens, ids, decoded`` for every row: ``ids`` holds all ids,
    begin and end ids included, as little-endian unsigned 32-bit integers, and
    ``decoded`` the text they stand for.  ``model`` is the model file, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names on the executors.

    A null or empty text gives the begin and end ids alone.  Repeated rows and null
    ids are encoded like any others, other columns are ignored, and an empty table
    gives an empty one.
    """
    def encode(batches):
        own = codec(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in slabs(offsets):
                part = batch.slice(first, last - first)
                ids = [own.encode(text) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([own.decode(memoryview(x).cast("I").tolist()) for x in ids], pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids binary, decoded string")
