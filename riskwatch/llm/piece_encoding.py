"""Exact encoding and decoding with a merge-type SentencePiece model.

A merge model joins the best-scored neighbouring pieces until none can be
joined. The same ids are found here without simulating the merges of whole
words: the longest pieces are taken from left to right, and a neighbour is
accepted only if merging the two pieces' text afresh gives back exactly
these two. Where no piece fits, the last one is taken back and a shorter one
tried; positions that led nowhere are remembered in a bit field, so that the
work stays linear in the length.

Null texts count as empty; an empty text has no ids besides the end id.
Models must be of the merge type with byte fallback and no text
normalisation, which is checked when one is loaded.
"""

from __future__ import annotations

import codecs
import re
import string
from array import array
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from riskwatch.llm.cache import Remembered
from riskwatch.llm.columns import list_column, list_rows, strings

#: How models write a space; the same character in a text counts as one.
SPACE = "▁"
#: Parts and pairs remembered by each Python worker, in at most about 115 MB.
MOST_PARTS, MOST_PAIRS = 380_000, 210_000
#: Longer parts are rare and hardly repeat.
LONGEST_REMEMBERED = 60


class MergeModel:
    """The pieces of one model, with their merge order."""

    def __init__(self, model: bytes):
        described = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = described.normalizer_spec, described.trainer_spec
        if (trained.model_type != trained.BPE or not trained.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("only merge models with byte fallback and without normalisation are supported")
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end = pieces.eos_id()
        self.ids, self.scores, self.bytes = {}, {}, {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(described.pieces):
            text = piece.piece.replace(SPACE, " ")
            if piece.type == piece.NORMAL:
                if " " in text.lstrip():
                    raise ValueError(f"piece {text!r} crosses a word start")
                self.ids[text], self.scores[text] = i, piece.score
                self.automaton.add_word(text, text)
            elif piece.type == piece.BYTE:
                self.bytes[int(text[3:5], 16)] = i
        self.automaton.make_automaton()
        joined = {character for text in self.ids if len(text) > 1 for character in text}
        alone = "".join(re.escape(character) for character in string.printable if character not in joined)
        # pieces have spaces at their start only, or nothing else, so none crosses the start of such a part
        self.cut = re.compile(f"[{alone}]| *[^ {alone}]+| +").findall
        self.characters = {text for text in self.ids if len(text) == 1}
        self.shorter = Remembered(self._shorter, len(self.ids))
        self.fits = Remembered(self._fits, MOST_PAIRS)
        self.parts = Remembered(self._part, MOST_PARTS, LONGEST_REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by joining the best-scored neighbours, the leftmost first among equals."""
        found, score, none = list(text), self.scores.get, -float("inf")
        joined = [score(a + b, none) for a, b in pairwise(found)]
        while joined and (best := max(joined)) > none:
            at = joined.index(best)
            found[at:at + 2] = [found[at] + found[at + 1]]
            del joined[at]
            for i in range(max(0, at - 1), min(at + 1, len(joined))):
                joined[i] = score(found[i] + found[i + 1], none)
        return found

    def _shorter(self, piece: str) -> str | None:
        """The next shorter piece that a piece begins with."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def _fits(self, pair: tuple[str, str]) -> bool:
        return self.merged("".join(pair)) == [piece for piece in pair if piece]

    def _known(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces."""
        fits, shorter, longest = self.fits, self.shorter, self.automaton.iter_long
        taken = [""]
        for _, piece in longest(text):
            if not fits[taken[-1], piece]:
                break
            taken.append(piece)
        else:
            return taken[1:]
        failed, at = 0, len("".join(taken))
        while at < len(text):
            piece = next(longest(text, at))[1]
            while failed >> at + len(piece) & 1 or not fits[taken[-1], piece]:
                piece = shorter[piece]
                while piece is None:  # nothing fits here: take back the last piece and go on with a shorter one
                    failed |= 1 << at
                    last = taken.pop()
                    at -= len(last)
                    piece = shorter[last]
            taken.append(piece)
            at += len(piece)
        return taken[1:]

    def encode_part(self, text: str) -> list[int]:
        """Ids of one part; characters without a piece become their bytes, and nothing merges across them."""
        if self.characters.issuperset(text):
            return list(map(self.ids.__getitem__, self._known(text)))
        found = []
        for known, run in groupby(text, self.characters.__contains__):
            run = "".join(run)
            found += [self.ids[piece] for piece in self._known(run)] if known else [self.bytes[i] for i in run.encode()]
        return found

    def _part(self, text: str) -> bytes:
        return array("i", self.encode_part(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids and the end id as little-endian 32-bit integers."""
        parts = self.cut(" " + text.replace(SPACE, " ")) if text else []
        return b"".join(map(self.parts.__getitem__, parts)) + self.end.to_bytes(4, "little")


class PieceTexts(list):
    """What each id of a model stands for, in UTF-8; control ids stand for nothing."""

    def __init__(self, model: bytes):
        for piece in sentencepiece_model_pb2.ModelProto.FromString(model).pieces:
            text = piece.piece.replace(SPACE, " ").encode()
            self.append({piece.NORMAL: text, piece.USER_DEFINED: text, piece.UNKNOWN: " ⁇ ".encode()}.get(piece.type, b"")
                        if piece.type != piece.BYTE else bytes([int(piece.piece[3:5], 16)]))

    def decode(self, ids: list[int]) -> bytes:
        """The text of some ids in UTF-8; each byte that is part of no character becomes U+FFFD."""
        text = b"".join(map(self.__getitem__, ids)).removeprefix(b" ")
        return text.decode("utf-8", "each_byte_replaced").encode()


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each_byte_replaced", _each_byte)


@lru_cache(maxsize=2)
def merge_model(model: bytes) -> MergeModel:
    """One model for each worker and model file."""
    return MergeModel(model)


@lru_cache(maxsize=2)
def piece_texts(model: bytes) -> PieceTexts:
    """One table for each worker and model file."""
    return PieceTexts(model)


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """The ids (array of int) of a text column, closed by the end id, for the model file's bytes."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return list_column(map(merge_model(model).encode, strings(texts)), "<i4")

    return encode.asNondeterministic()(text)  # else a plan may work it out once for each use


def round_trip(text: Column | str, model: bytes) -> Column:
    """The ``ids`` of a text column and the ``decoded`` text, both from one worker, which holds the model once."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def convert(texts: pa.Array) -> pa.Array:
        ids, found = list_column(map(merge_model(model).encode, strings(texts)), "<i4"), piece_texts(model).decode
        decoded = pa.array((found(row.tolist()) for row in list_rows(ids)), pa.binary())
        return pa.StructArray.from_arrays([ids, decoded.cast(pa.string())], ["ids", "decoded"])

    return convert.asNondeterministic()(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of a column of ids; null and empty lists give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        found = piece_texts(model).decode
        return pa.array([found(row.tolist()) for row in list_rows(rows)], pa.binary()).cast(pa.string())

    return decode.asNondeterministic()(ids)
