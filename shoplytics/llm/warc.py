"""Web pages as WARC archives, and their capture histories in global order.

Writing: one gzip member per record.  Of equal payloads the page with the largest
id is stored in full; the others become revisit records that name it.

Reading: every archive gives a run of captures sorted by URL key, time and page.
Runs are cut at common key ranges, and each range merges its part of all runs
with a loser tree, so the whole result is in the order of URL key, time and page.

A null page is an empty payload, a null URL an empty one, a null or missing
capture time the given default.  An empty table gives no records.  Columns other
than ``page_id``, ``url``, ``html`` and ``captured_at`` are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.llm.files import open_input, open_output
from shoplytics.session import run_dir

CAPTURE = ("url_key string, captured_at string, page_id long, url string, payload_bytes long, "
           "payload_digest string, record_type string, refers_to string")   # ids with nulls among them travel as text
HEADER_END = b"\r\n\r\n"
RUN_ROWS = 100_000   # captures sorted together by a reading task
DEFAULT_TIME = "1970-01-01T00:00:00Z"


def url_key(url: str) -> str:
    """Host labels from the right, then path and query: pages of one site sort together."""
    try:
        parts = urlsplit(url.strip())
        host = parts.netloc.rpartition("@")[2].partition(":")[0].lower()
    except ValueError:
        return url.lower()
    labels = host.removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + ")" + (parts.path or "/").lower() + (f"?{parts.query}" if parts.query else "")


def record_bytes(page_id: int, url: str, captured_at: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record; a revisit keeps the response's headers (with the full length) but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": "".join(c for c in url if c >= " "),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + HEADER_END


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one gzip member at a time."""
    source, data = open_input(uri), b""
    while data := data or source.read(1 << 16):
        member, parts = zlib.decompressobj(31), []
        while True:
            parts.append(member.decompress(data))
            data = member.unused_data
            if member.eof:
                break
            if not (data := source.read(1 << 16)):
                raise ValueError(f"{uri} ends within a record")
        head, _, rest = b"".join(parts).partition(HEADER_END)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """The capture row of a record; the payload of a response is checked against its digest."""
    http, _, payload = block.partition(HEADER_END)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
    length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    number = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">")
    url = fields["WARC-Target-URI"]
    return (url_key(url), fields["WARC-Date"], int(number("WARC-Record-ID")), url, length, digest,
            fields["WARC-Type"], number("WARC-Refers-To") if revisit else None)


class LoserTree:
    """Merge sorted iterators: each inner node keeps the loser of its match, so a new row replays one path."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)   # losers[0] is the overall winner
        for i in range(len(runs)):
            self._replay(i)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None if x is None or y is None else x <= y

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:   # first round: wait here for the other half
                self.losers[node] = winner
                return
            if not self._before(winner, other):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (row := self.heads[i := self.losers[0]]) is not None:
            yield row
            self.heads[i] = next(self.runs[i], None)
            self._replay(i)


def write_archives(pages: DataFrame, folder: str, default_time: str = DEFAULT_TIME, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page under ``folder``; return one row per archive that counts.

    Payloads shorter than ``min_revisit_bytes`` are always stored in full.
    """
    time = F.date_format(F.to_timestamp("captured_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(None)
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"), F.coalesce(time, F.lit(default_time)).alias("captured_at"))
    # Only digests held by several pages are joined back; a frequent one is summed up before the shuffle.
    repeated = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy(F.sha1("html").alias("digest")) \
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.withColumn("digest", F.sha1("html")).join(repeated, "digest", "left").drop("digest") \
        .withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept").cast("string"))).drop("kept")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, uri, n = None, f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for page_id, url, html, time, refers_to in batch.itertuples(index=False, name=None):
                out = out or open_output(uri)
                record = record_bytes(page_id, url, time, html.encode(), refers_to)
                out.write(gzip.compress(record, 6, mtime=0))
                n += 1
        if out:
            out.close()
            yield pd.DataFrame({"file": [uri], "records": [n]})

    rows.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("file string, records long").parquet(f"{folder}/manifest")


def capture_histories(archives: DataFrame) -> DataFrame:
    """All captures of the archives, ordered by URL key, time and page."""
    names = [f.split()[0] for f in CAPTURE.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["file"]:
                rows: list[tuple] = []
                for record in read_records(uri):
                    rows.append(capture(*record))
                    if len(rows) == RUN_ROWS:
                        yield pd.DataFrame(sorted(rows), columns=names).assign(run=uuid.uuid4().hex)
                        rows = []
                yield pd.DataFrame(sorted(rows, key=itemgetter(0, 1, 2)), columns=names).assign(run=uuid.uuid4().hex)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come run by run, each run in order.
        rows = (row for batch in batches for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None))
        runs = [[row[:-1] for row in run] for _, run in groupby(rows, itemgetter(-1))]
        merged: list[tuple] = []
        for row in LoserTree([iter(run) for run in runs]):
            merged.append(row)
            if len(merged) == RUN_ROWS:
                yield pd.DataFrame(merged, columns=names)
                merged = []
        yield pd.DataFrame(merged, columns=names)

    spark = archives.sparkSession
    table = f"{run_dir(spark, 'capture-runs')}/runs"
    archives.repartition(max(1, archives.count()), "file").mapInPandas(read, CAPTURE + ", run string").write.parquet(table)
    return spark.read.schema(CAPTURE + ", run string").parquet(table) \
        .repartitionByRange("url_key", "captured_at", "page_id") \
        .sortWithinPartitions("run", "url_key", "captured_at", "page_id").mapInPandas(merge, CAPTURE) \
        .withColumn("refers_to", F.col("refers_to").cast("long"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages as archives in the shared folder, read them back and merge their captures."""
    return capture_histories(write_archives(pages, run_dir(pages.sparkSession, "warc")))
