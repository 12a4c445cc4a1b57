"""Token ids in compact files that open at any document.

Each file holds documents in ascending id order. A document's ids are one
zstandard frame of its own, compressed with a dictionary that all files
share, so that short documents compress well and are read without their
neighbours. Layout, numbers little-endian:

    frames of ids (unsigned 16 or 32 bits each)
    index: doc_id (int64), end of the frame (uint64), ids (uint32), each as one run
    JSON trailer: documents, width of an id in bytes, SHA-256 of the dictionary
    length of the trailer (uint32), the bytes ``TIDS``

Null texts count as empty. Rows with equal or null ids each stay a document
of their own; nulls come first and read back as null.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskwatch.llm.columns import strings
from riskwatch.llm.storage import new_file, open_file
from riskwatch.session import read_back, run_dir

MARK = b"TIDS"
NULL_ID = -(2**63)
#: Words remembered by each Python worker.
MOST_WORDS = 600_000
#: What the library treats as white space in any case; it never joins text across it.
WORDS = re.compile("[^ \t\n\r]+").findall
#: Letters, and a mark that may follow them.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]?)").fullmatch
LETTERS = [chr(code) for code in range(256) if PLAIN(chr(code))]
#: Text steps that pass a run of letters to the model whole, changed letter by letter, and a mark after it on its own.
LETTERWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None, "truncation": None, "padding": None,
}
TRAILER_ROOM = 4096
#: Characters of a text that the dictionary is trained on at most.
SLICE = 20_000


class WordTokenizer:
    """A tokenizer that drops white space, with the ids of frequent words at hand.

    Plain words go straight to the tokenizer's model if its text steps are
    known to treat them letter by letter; these steps take longer than the model.
    """

    def __init__(self, described: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        self.tokenizer, about = Tokenizer.from_str(described), json.loads(described)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        self.known: dict[str, bytes] = {}
        self.model = None
        if (all(about.get(step) == known for step, known in LETTERWISE.items())
                and all(token["content"].startswith("<") for token in about["added_tokens"])):
            steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
            self.letters = {ord(x): steps[1].pre_tokenize_str(steps[0].normalize_str(x))[0][0] for x in LETTERS}
            self.marks = dict(zip(["", *".,:;!?"], self._by_library(["", *".,:;!?"]), strict=True))
            self.model = self.tokenizer.model

    def _by_library(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, f"<u{self.width}").tobytes() for x in found]

    def _plain(self, letters: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(letters.translate(self.letters))]
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words."""
        others = []
        for word in words:
            if self.model and (plain := PLAIN(word)):
                letters, mark = plain.groups()
                self.known[word] = (self.known.get(letters) or self._plain(letters)) + self.marks[mark]
            else:
                others.append(word)
        self.known.update(zip(others, self._by_library(others), strict=True))

    def encode(self, text: str, end: int) -> bytes:
        """The text's ids, closed by ``end``."""
        words = WORDS(text)
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = list(set(words))
        self._learn(new)
        return b"".join(map(self.known.__getitem__, words)) + end.to_bytes(self.width, "little")


@lru_cache(maxsize=2)
def word_tokenizer(described: str) -> WordTokenizer:
    """One tokenizer for each worker and description."""
    return WordTokenizer(described)


def train_dictionary(documents: DataFrame, tokenizer: str, end: int, most: int = 2000, size: int = 64 << 10) -> bytes:
    """A shared dictionary from the ids of about ``most`` documents, drawn evenly from the whole table.

    Of a text longer than ``SLICE`` characters, a slice of that length is taken
    from anywhere in it. Only compression depends on this sample, never what
    is stored. Too few documents to train on give an empty dictionary.
    """
    share = min(1.0, most / max(1, documents.count()))
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SLICE, F.lit(0)) + 1).cast("int") + 1
    texts = documents.select("text").sample(share, 7).select(F.substring("text", begin, F.lit(SLICE)).alias("text")).collect()
    ids = [word_tokenizer(tokenizer).encode(row.text or "", end) for row in texts]
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)


def write_archive(documents: DataFrame, tokenizer: str, end: int, dictionary: bytes) -> DataFrame:
    """Write ``documents`` (doc_id, text) as token files; return one row per file.

    ``path``, ``documents``, ``n_tokens``, ``part`` (its place in doc_id
    order) and ``start`` (ids in all files before it). Texts are put in order
    once; encoding, compression and writing happen in the same pass.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "token-archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, press = word_tokenizer(tokenizer), _compressor(dictionary)
        ids, ends, counts, at, out = [], [], [], 0, None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), strings(batch["text"]), strict=True):
                if out is None:
                    out, path = new_file(f"{folder}/files", ".tids")
                tokens = coder.encode(text, end)
                at += out.write(frame := press.compress(tokens)) or len(frame)
                ids.append(NULL_ID if doc_id is None else doc_id)
                ends.append(at)
                counts.append(len(tokens) // coder.width)
        if out is None:
            return
        trailer = json.dumps({"documents": len(ids), "width": coder.width,
                              "dictionary": hashlib.sha256(dictionary).hexdigest()}).encode()
        with out:
            for column, kind in ((ids, "<i8"), (ends, "<u8"), (counts, "<u4")):
                out.write(np.array(column, kind).tobytes())
            out.write(trailer + len(trailer).to_bytes(4, "little") + MARK)
        yield pa.RecordBatch.from_pydict({
            "path": [path], "first": [ids[0]], "documents": [len(ids)], "n_tokens": [sum(counts)]})

    parts = (documents.select("doc_id", "text")
             .repartitionByRange("doc_id", F.xxhash64("text"))
             .sortWithinPartitions("doc_id", F.xxhash64("text"))
             .mapInArrow(write, "path string, first long, documents long, n_tokens long")
             .withColumn("part", F.spark_partition_id()))
    parts.write.parquet(f"{folder}/list")
    in_order = Window.orderBy("part")  # one row per file
    return (read_back(spark, f"{folder}/list", parts)
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0).cast("long"))))


class TokenFile:
    """One token file, open for single documents or all of them."""

    def __init__(self, path: str, dictionary: bytes):
        self.file = open_file(path)
        size = self.file.size()
        tail = self.file.read_at(min(size, TRAILER_ROOM), max(0, size - TRAILER_ROOM))
        if tail[-4:] != MARK:
            raise ValueError(f"{path} is no token file")
        length = int.from_bytes(tail[-8:-4], "little")
        about = json.loads(tail[-8 - length:-8])
        if about["dictionary"] != hashlib.sha256(dictionary).hexdigest():
            raise ValueError(f"{path} was written with another dictionary")
        n, self.width = about["documents"], about["width"]
        index = self.file.read_at(20 * n, size - 8 - length - 20 * n)
        self.ids, self.ends = np.frombuffer(index, "<i8", n), np.frombuffer(index, "<u8", n, 8 * n).astype("i8")
        self.counts = np.frombuffer(index, "<u4", n, 16 * n).astype("i8")
        self.press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def tokens(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``."""
        begin = int(self.ends[i - 1]) if i else 0
        frame = self.file.read_at(int(self.ends[i]) - begin, begin)
        return np.frombuffer(self.press.decompress(frame), f"<u{self.width}")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document by its id, or None; only its frame is read."""
        i = int(np.searchsorted(self.ids, doc_id))
        return self.tokens(i) if i < len(self.ids) and self.ids[i] == doc_id else None


def read_archive(files: DataFrame, dictionary: bytes) -> DataFrame:
    """All documents of the listed files, one row each.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                file = TokenFile(path, dictionary)
                starts = start + np.cumsum(file.counts) - file.counts
                for at in range(0, len(file.ids), 1000):
                    ids, rows = file.ids[at:at + 1000], range(at, min(at + 1000, len(file.ids)))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids, mask=ids == NULL_ID), "start": starts[at:at + 1000],
                        "n_tokens": file.counts[at:at + 1000],
                        "ids": [file.tokens(i).astype("<u4").tobytes() for i in rows]})

    spread = files.select("path", "start").repartition(max(1, files.count()), "start")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
