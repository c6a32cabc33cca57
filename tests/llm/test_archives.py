"""Archives read back as they were written, whatever the payloads hold."""

import hashlib

import pandas as pd
import pytest

from opsfold.llm import archives as a
from opsfold.sinks.target import shared_folder

SCHEMA = "id long, url string, payload string, block string, digest string"
LURE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def folder(spark, name):
    import uuid

    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@pytest.mark.parametrize("size", [1 << 25, 1000])
def test_round_trip(spark, monkeypatch, size):
    monkeypatch.setattr(a, "RANGE_BYTES", size)
    long = "é" * 600
    rows = [(1, "http://x/a b\r\nc", "", "x", "y"), (2, None, None, "x", "y"), (3, "u", LURE, "x", "y"), (4, "u", LURE * 30, "x", "y"),
            (5, "u", long, "x", "y"), (6, "u", long, "x", "y"), (7, "u", long, None, "y"), (8, "u", "short", "x", "y"), (9, "u", "short", "x", "y"),
            (10, "u", "WARC/1.0\r\n", "x", "y"), (11, "u", "\r\n\r\n", "x", "y"), (12, "u", "long " * 100_000, "x", "y"), (None, "u", long, "x", "y")]
    where = folder(spark, "round")
    a.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), where)
    records = a.read_archives(spark, where)
    got = {(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in a.record_figures(records).collect()}
    want = set()
    for i, _, payload, *_ in rows:
        whole = (payload or "").encode()
        revisit = i in (5, 6)
        want.add((i, len(whole), hashlib.sha1(whole).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None))
    assert records.count() == len(rows) and got == want


def test_chain_of_many_records(spark):
    candidates = [("f", 1000, i * 10, i * 10 + 10) for i in range(100)] + [("f", 1000, 15, 30), ("f", 1000, 25, 35), ("g", 20, 0, 20), ("g", 20, 5, 20)]
    got = a.reachable(spark.createDataFrame(candidates, "path string, size long, start long, next long")).select("path", "start").collect()
    assert sorted(map(tuple, got)) == [("f", i * 10) for i in range(100)] + [("g", 0)]


def test_ranges_give_the_way_out_of_them_and_are_read_in_one_go(tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a").write_bytes(record * 10)
    size, high = 10 * len(record), 4 * len(record) - 1
    ranges = pd.DataFrame([(str(tmp_path / "a"), size, 0, high)], columns=["path", "size", "low", "high"])
    (found,) = a._candidates(iter([ranges]))
    assert len(found) == 4 and set(found["next"]) == {4 * len(record)}
    (read,) = a._payloads(iter([found[found["start"] == 0]]))
    assert list(read["start"]) == [i * len(record) for i in range(4)] and set(read["payload"]) == {b"hello"}


def test_damaged_archive_is_an_error(spark):
    where = folder(spark, "damaged")
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 500\r\n\r\ntoo short"
    spark.createDataFrame([(record,)], "value string").write.option("lineSep", "\r\n\r\n").text(where)
    with pytest.raises(ValueError, match="damaged"):
        a.read_archives(spark, where)


def test_empty_table(spark):
    where = folder(spark, "empty")
    a.write_archives(spark.createDataFrame([], SCHEMA), where)
    assert a.record_figures(a.read_archives(spark, where)).collect() == []
