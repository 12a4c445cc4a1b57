"""Archives that were one gzip stream, read record by record."""

import gzip

import pytest

from riskwatch.llm.warc import END, normalise, read_records, record


def test_records_survive_as_members_of_their_own(spark, scratch):
    blocks = [b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(body) + END + body for body in (b"", b"page", b"x\r\n\r\n" * 200_000)]
    written = [record({"WARC-Type": "response", "WARC-Record-ID": f"<{i}>", "WARC-Refers-To": None}, block) for i, block in enumerate(blocks)]
    streams = {"one": gzip.compress(b"".join(written)), "members": b"".join(map(gzip.compress, written)), "empty": gzip.compress(b"")}
    for name, packed in streams.items():
        with open(f"{scratch}/{name}.gz", "wb") as file:
            file.write(packed)
    files = normalise(spark.createDataFrame([(f"{scratch}/{name}.gz",) for name in streams], "path string"))
    assert sorted(row.records for row in files.collect()) == [0, 3, 3]
    found = sorted((row.record_id, row.payload_bytes, bytes(row.payload)) for row in read_records(files).collect())
    assert found == sorted(2 * [(f"<{i}>", len(body), body) for i, body in enumerate(block.partition(END)[2] for block in blocks)])


def test_a_cut_file_is_named(spark, scratch):
    with open(f"{scratch}/cut.gz", "wb") as file:
        file.write(gzip.compress(record({"WARC-Type": "response"}, b"block")[:-8]))
    with pytest.raises(Exception, match="cut.gz ends inside a record"):
        normalise(spark.createDataFrame([(f"{scratch}/cut.gz",)], "path string"))
