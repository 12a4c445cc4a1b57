"""Web archives whose records open one by one.

Some archives are compressed as one long gzip stream, so that reading any
record means inflating all before it. ``normalise`` inflates each such file
once, writes every record as a gzip member of its own, and puts an index of
the members beside the file (one JSON object a line). ``read_records`` then
reads records by that index.

Records pass through in small pieces, so neither long files nor long records
fill a task's memory. Files that already have several members are taken as
well; empty files give no records. A file that ends inside a record is an
error that names the file.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskwatch.llm.storage import new_file, open_file
from riskwatch.session import read_back, run_dir

PIECE = 1 << 18
LEVEL = 4
GZIP = 31  # zlib's window bits for the gzip format
END = b"\r\n\r\n"


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One archive record; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in (fields | {"Content-Length": str(len(block))}).items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block + END


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or an HTTP message's head, by name in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Inflated:
    """What a gzip file holds, inflated while it is read."""

    def __init__(self, path: str):
        self.path, self.file = path, open_file(path)
        self.stream, self.held, self.packed = zlib.decompressobj(GZIP), b"", b""

    def _more(self) -> bool:
        """Inflate another piece; false at the end of the file."""
        packed = self.packed or self.file.read(PIECE)
        if not packed:
            rest = b"" if self.stream.eof else self.stream.decompress(b"", PIECE)  # output may lag behind the input
            self.held += rest
            return bool(rest)
        if self.stream.eof:
            self.stream = zlib.decompressobj(GZIP)
        self.held += self.stream.decompress(packed, PIECE)
        self.packed = self.stream.unused_data if self.stream.eof else self.stream.unconsumed_tail
        return True

    def head(self) -> bytes | None:
        """Everything up to the next empty line, or None at the end."""
        while END not in self.held:
            if not self._more():
                if self.held.strip():
                    raise ValueError(f"{self.path} ends inside a record")
                return None
        head, _, self.held = self.held.partition(END)
        return head

    def pieces(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, a piece at a time."""
        while length:
            if not self.held and not self._more():
                raise ValueError(f"{self.path} ends inside a record")
            piece, self.held = self.held[:length], self.held[length:]
            length -= len(piece)
            yield piece


def _rewrite(path: str, folder: str) -> tuple[str, str, int]:
    """Write one file's records as members of a new file, and its index."""
    source, at, lines = Inflated(path), 0, []
    out, new_path = new_file(folder, ".warc.gz")
    with out:
        while (head := source.head()) is not None:
            fields, member, start = _fields(head), zlib.compressobj(LEVEL, wbits=GZIP), at
            at += out.write(packed := member.compress(head + END)) or len(packed)
            for piece in source.pieces(int(fields["content-length"]) + len(END)):
                at += out.write(packed := member.compress(piece)) or len(packed)
            at += out.write(packed := member.flush()) or len(packed)
            lines.append(json.dumps({"offset": start, "length": at - start, "id": fields.get("warc-record-id"),
                                     "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri")}))
    index, index_path = new_file(folder, ".cdxj")
    with index:
        index.write("\n".join(lines).encode())
    return new_path, index_path, len(lines)


def normalise(files: DataFrame) -> DataFrame:
    """Rewrite the archives named in ``files`` (path); return the new ones: path, index, records.

    Each file is one task's work. The new files are in the shared folder.
    """
    folder = run_dir(files.sparkSession, "web-archives")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                new_path, index, records = _rewrite(path, f"{folder}/files")
                yield pa.RecordBatch.from_pydict({"path": [new_path], "index": [index], "records": [records]})

    done = _spread(files.select("path")).mapInArrow(rewrite, "path string, index string, records long")
    done.write.parquet(f"{folder}/list")
    return read_back(files.sparkSession, f"{folder}/list", done)


def _spread(files: DataFrame) -> DataFrame:
    """One file for each task; the list has a row per file."""
    return files.repartitionByRange(max(1, files.count()), "path")


def read_member(file: pa.NativeFile, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The fields and the block of one record of an open file."""
    head, _, rest = zlib.decompress(file.read_at(length, offset), GZIP).partition(END)
    return _fields(head), rest[:-len(END)]


def read_records(files: DataFrame) -> DataFrame:
    """The records of normalised archives.

    ``record_id``, ``record_type``, ``refers_to``, ``payload_digest`` (as its
    head states it), ``payload_bytes`` (as the HTTP head states it, also where
    a revisit leaves the payload out) and ``payload``.
    """
    kind = ("record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, "
            "payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch["path"].to_pylist(), batch["index"].to_pylist(), strict=True):
                file, rows, size = open_file(path), [], 0
                for line in open_file(index).read().splitlines():
                    member = json.loads(line)
                    fields, block = read_member(file, member["offset"], member["length"])
                    head, _, payload = block.partition(END)
                    rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
                                 fields.get("warc-payload-digest"), int(_fields(head).get("content-length", len(payload))), payload))
                    size += len(payload)
                    if size > PIECE * 32:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return _spread(files.select("path", "index")).mapInArrow(read, kind)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
