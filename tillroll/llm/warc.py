"""Web archives: pages as WARC records, and one index over all captures.

Spark's text writer makes the archives. A record is text up to its last byte,
and the two line ends that close it are the writer's line end, so archives land
on any file system Spark knows, and a task that is run again leaves no copy.

Each archive read back gives a run of index entries sorted by URL key and time.
The runs are merged externally: every task takes one range of keys from all
runs and merges them with a loser tree.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from hashlib import sha256
from io import BytesIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import stored


#: Smaller payloads are stored each time: a reference would save nothing.
LEAST_SHARED_BYTES = 100
RECORD_END = "\r\n\r\n"
#: The capture time of pages that don't tell theirs.
CAPTURED_AT = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, record_offset long"
)
_KINDS = {"string": pa.string(), "long": pa.int64()}
_FIELDS = [part.split() for part in INDEX.split(", ")]
_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in _FIELDS])


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines for the fields that are not null."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit("")) for name, value in fields))


def write_archives(pages: DataFrame, folder: str, captured_at: str = CAPTURED_AT) -> None:
    """One record for each row of ``page_id``, ``url`` and ``html``, in compressed archives in a new folder.

    Of the pages with the same payload of at least LEAST_SHARED_BYTES, the one
    with the smallest id is a response, and the others are revisits that refer
    to it. A null payload is empty. Rows that repeat the smallest id are all
    responses. Control characters and blanks in a URL are percent-encoded.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = pages.filter(F.octet_length("html") >= LEAST_SHARED_BYTES)
    firsts = shared.groupBy("digest").agg(F.min("page_id").alias("first"))
    joined = pages.join(firsts, "digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    size = F.octet_length("html").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)), F.lit("\r\n"))
    record = joined.select("*", F.concat(http, F.when(again, "").otherwise(F.col("html"))).alias("block"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", page("page_id")),
        ("WARC-Refers-To", F.when(again, page("first"))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Date", captured_at),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    text = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), "block")
    record.select(text).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """A key under which captures of one page, then of one host and domain, lie together: ``org,example)/path?query``."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        query = f"?{parts.query}" if parts.query else ""
        return f"{','.join(reversed(host.split('.')))}){parts.path.rstrip('/') or '/'}{query}".lower()
    except ValueError:
        return url


def _fields(stream: BytesIO) -> dict[str, str]:
    """The header lines up to the next empty one."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Offset (uncompressed), WARC fields, HTTP fields and payload of each record."""
    with gzip.open(BytesIO(archive)) as stream:
        while True:
            offset = stream.tell()
            fields = _fields(stream)
            if not fields:
                return
            block = BytesIO(stream.read(int(fields["Content-Length"])))
            yield offset, fields, _fields(block), block.read()
            stream.read(len(RECORD_END))


def _order(entry: tuple) -> tuple:
    key, time, page = entry[:3]
    return key, time, page is not None, page or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The INDEX entries of all archives, those of an archive sorted. Payloads are measured and digested anew."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                run = []
                for offset, fields, http, payload in records(content.as_py()):
                    number = lambda name: int(n) if (n := fields.get(name, "")[10:-1]) else None
                    whole = fields["WARC-Type"] == "response"
                    size = len(payload) if whole else int(http["Content-Length"])
                    digest = sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    key = url_key(fields.get("WARC-Target-URI", ""))
                    run.append((key, fields["WARC-Date"], number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), path, offset))
                run.sort(key=_order)
                if run:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run), _SCHEMA)], schema=_SCHEMA)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, INDEX)


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Run and place of each entry of some sorted, filled runs, in the order of all.

    Inner nodes of the tree keep the loser of their match. When the winner moves
    on to its next entry, only the matches on its own path are played again.
    """
    count, at = len(runs), [0] * len(runs)
    heads = [(False, run[0]) for run in runs]  # True once a run is at its end, so that it loses to all others
    losers: list[int | None] = [None] * count

    def play(winner: int) -> int | None:
        node = (winner + count) // 2
        while node:
            other = losers[node]
            if other is None:  # its other side is still to come
                losers[node] = winner
                return None
            if (heads[other], other) < (heads[winner], winner):
                losers[node], winner = winner, other
            node //= 2
        return winner

    winner = [play(run) for run in range(count)][-1]
    while winner is not None and not heads[winner][0]:
        yield winner, at[winner]
        at[winner] += 1
        ended = at[winner] == len(runs[winner])
        heads[winner] = (ended, runs[winner][-1 if ended else at[winner]])
        winner = play(winner)


def merge_index(runs: DataFrame) -> DataFrame:
    """All INDEX entries, ordered by URL key, capture time and page over the whole result."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _SCHEMA)
        if not table.num_rows:
            return
        keys = [_order(entry) for entry in zip(*(table[c].to_pylist() for c in _SCHEMA.names[:3]), strict=True)]
        archives = table["archive"].to_pylist()
        begins = [0, *(k for k in range(1, len(archives)) if archives[k] != archives[k - 1])]
        own = [keys[a:b] for a, b in zip(begins, [*begins[1:], len(keys)], strict=True)]
        order = pa.array([begins[run] + place for run, place in merge_runs(own)])
        yield from table.take(order).combine_chunks().to_batches()

    key = ["url_key", "captured_at", "page_id"]
    return runs.repartitionByRange(*key).sortWithinPartitions("archive", *key).mapInArrow(merge, INDEX)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives in a new folder, read these back, and return the merged index."""
    write_archives(pages, folder)
    return merge_index(stored(read_runs(pages.sparkSession, folder), "index-runs"))
