"""Web archives (WARC 1.0): written from pages, and read back from any number of tasks.

Writing: each page is one record.  Long payloads that occur more than once are stored once;
the other records only refer to it.  Spark's text writer puts the files in place, so a task
that is lost and repeated leaves no half-written archive.

Reading: an archive has no index, and a payload may hold text that looks like a record.
Tasks search byte ranges for every possible record and follow it, from record to record, out of
the range.  Pointer jumping along these leaps from the start of each file then tells where the
first real record of every range begins, and from there the range's records are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsfold.operators.rates import broadcast_if_bounded

END, BLANK = "\r\n", "\r\n\r\n"
RANGE_BYTES = 1 << 25
HEAD_BYTES = 1 << 16
OUTPUT_BYTES = 1 << 23
BROADCAST_ROWS = 1_000_000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_START = re.compile(rb"WARC/1\.[01]\r\n")
_FOUND = "path string, size long, high long, start long, next long"
_READ = "path string, start long, fields map<string,string>, payload binary"


# ------------------------------------------------------------------------------- writing
def _lines(*parts: tuple[str, Column]) -> Column:
    """Header lines; one whose value is NULL is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in parts])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` (``id`` long, ``url``, ``payload`` text) to archives in a new ``folder``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the greatest id
    is a response and the others revisit it.  A NULL payload is empty, a NULL url is left out,
    and white space and control characters in urls are escaped.  A row without an id is always
    a response, with a random record id.
    """
    payload = F.coalesce("payload", F.lit(""))
    rows = pages.select("id", "url", payload.alias("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    same = rows.where((F.col("size") >= least_bytes) & F.col("id").isNotNull()).groupBy("size", F.sha2("payload", 256).alias("whole"))
    same = same.agg(F.max("id").alias("first"), F.min("id").alias("least")).where("least < first").drop("least")
    rows = rows.withColumn("whole", F.when(F.col("id").isNotNull() & (F.col("size") >= least_bytes), F.sha2("payload", 256)))
    rows = rows.join(broadcast_if_bounded(same, BROADCAST_ROWS), ["size", "whole"], "left")

    def name(column: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), column.cast("string"), F.lit(">"))

    revisit = F.coalesce(F.col("id") < F.col("first"), F.lit(False))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))), F.lit(END))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(answer, F.col("payload")))
    head = _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", F.coalesce(name(F.col("id")), name(F.uuid()))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        ("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    record = F.concat(F.lit(f"WARC/1.0{END}"), head, F.lit(END), F.col("block"))
    rows.withColumn("block", block).select(record.alias("record")).write.option("lineSep", BLANK).text(folder)


# ------------------------------------------------------------------------------- reading
def _open(path: str):
    system, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    return system.open_input_file(inner)


def _fields(head: bytes) -> dict[str, str]:
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split(END)[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(data: bytes, at: int) -> tuple[int, int, dict[str, str]] | None:
    """Where the block of the record at ``at`` begins, how long it is, and the header; None if there is no record."""
    end = data.find(BLANK.encode(), at) if _START.match(data, at) else -1
    fields = _fields(data[at:end]) if end >= 0 else {}
    length = fields.get("content-length", "")
    return (end + len(BLANK), int(length), fields) if length.isascii() and length.isdigit() else None


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every place in the given byte ranges where a record might begin, and where its chain leaves the range."""
    for batch in batches:
        for path, size, low, high in zip(*(batch[c] for c in ("path", "size", "low", "high")), strict=True):
            with _open(path) as file:
                data = file.read_at(min(high + HEAD_BYTES, size) - low, low)
            leaps: dict[int, int] = {}
            for at in reversed([match.start() for match in _START.finditer(data)]):
                if low + at < high and (record := _record(data, at)):
                    following = low + record[0] + record[1] + len(BLANK)
                    leaps[low + at] = leaps.get(following, following)
            yield pd.DataFrame([(path, size, high, *leap) for leap in leaps.items()], columns=["path", "size", "high", "start", "next"])


def reachable(candidates: DataFrame) -> DataFrame:
    """Candidates (``path``, ``size``, ``start``, ``next``, ...) on the chain from the start of their file.

    In each round the known records mark those that their pointers reach, and every pointer
    doubles its length, so a chain of n records takes log2(n) rounds.  A file whose chain does
    not end at its last byte is an error.
    """
    jumps = candidates.select("path", "start", "next").checkpoint()
    known, count = candidates.where("start = 0").select("path", "start").checkpoint(), -1
    while (now := known.count()) != count:
        count = now
        ahead = jumps.join(known, ["path", "start"]).select("path", F.col("next").alias("start"))
        known = known.unionByName(ahead).distinct().checkpoint()
        further = jumps.select("path", F.col("start").alias("next"), F.col("next").alias("later"))
        jumps = jumps.join(further, ["path", "next"]).select("path", "start", F.col("later").alias("next")).checkpoint()
    return candidates.join(known, ["path", "start"])


def _payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records from each ``start`` to the end of its byte range."""
    columns = ["path", "start", "fields", "payload"]
    for batch in batches:
        out, held = [], 0
        for path, size, first, high in zip(*(batch[c] for c in ("path", "size", "start", "high")), strict=True):
            with _open(path) as file:
                data, at = file.read_at(min(high + HEAD_BYTES, size) - first, first), 0
                while first + at < min(high, size):
                    body, length, fields = _record(data, at)
                    block = data[body : body + length] if body + length <= len(data) else file.read_at(length, first + body)
                    if fields.get("content-type", "").startswith("application/http"):
                        block = block.partition(BLANK.encode())[2]
                    out.append((path, first + at, fields, block))
                    held += len(block)
                    if held > OUTPUT_BYTES:
                        yield pd.DataFrame(out, columns=columns)
                        out, held = [], 0
                    at = body + length + len(BLANK)
        yield pd.DataFrame(out, columns=columns)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: ``path``, ``start``, ``fields`` (names in lower case), ``payload``.

    The payload of an HTTP answer is its body.  An empty folder or file has no records; an
    archive that is damaged or cut off is an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("size")).where("size > 0")
    ranges = files.withColumn("low", F.explode(F.expr(f"sequence(0, size - 1, {RANGE_BYTES})"))).withColumn("high", F.col("low") + RANGE_BYTES)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = ranges.repartition(tasks, "path", "low").mapInPandas(_candidates, _FOUND).checkpoint()
    entries = reachable(found).checkpoint()
    ends = entries.groupBy("path").agg(F.max("next").alias("end"))
    broken = files.join(ends, "path", "left").where(F.coalesce("end", F.lit(0)) != F.col("size")).select("path").take(5)
    if broken:
        raise ValueError(f"damaged archives: {[row[0] for row in broken]}")
    return entries.repartition(tasks, "path", "start").mapInPandas(_payloads, _READ)


def record_figures(records: DataFrame) -> DataFrame:
    """Id, kind and full payload of every record, that of a revisit taken from the response it refers to.

    Returns ``id``, ``payload_bytes``, ``payload_digest`` (SHA-1, lower-case hex), ``record_type`` and ``refers_to``.
    """
    number = lambda field: F.expr(f"try_cast(regexp_extract(fields['{field}'], '^<urn:record:([0-9-]+)>$', 1) as long)")
    own = records.select(
        number("warc-record-id").alias("id"), F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest"),
        F.col("fields")["warc-type"].alias("record_type"), F.when(F.col("fields")["warc-refers-to"].isNotNull(), number("warc-refers-to")).alias("refers_to"),
        F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha1:", "").alias("stated"),
    ).checkpoint()
    full = own.where("record_type = 'response'").select(F.col("id").alias("refers_to"), F.col("digest").alias("stated"), F.col("bytes").alias("full_bytes"), F.col("digest").alias("full")).distinct()
    return own.join(full, ["refers_to", "stated"], "left").select(
        "id", F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
        F.when(F.col("refers_to").isNull(), F.col("digest")).otherwise(F.col("full")).alias("payload_digest"), "record_type", "refers_to",
    )
