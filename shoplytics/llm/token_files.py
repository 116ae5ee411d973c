"""Token ids of documents in seekable Zstandard files.

Each document is one independent frame, so a reader decompresses only the
documents it asks for.  Layout of a file, in ascending ``doc_id`` order:

* one frame per document: its ids, little-endian, two bytes each when the
  vocabulary allows it, else four;
* one frame with the bytes per id (as 64 bits) and the 64-bit ``doc_id`` of every frame before it;
* the public seek table of the seekable Zstandard format: a skippable frame with
  the compressed and plain size of every frame and the low half of its XXH64.

A null or empty text is a document of the end id alone.  An empty table makes no
document rows.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.llm.files import open_input, open_output
from shoplytics.llm.tokens import text_encoder
from shoplytics.session import run_dir

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1   # numbers of the published format
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
FOOTER = struct.Struct("<IBI")
MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"


class FrameWriter:
    """Appends frames to one file and closes it with the seek table."""

    def __init__(self, uri: str) -> None:
        import zstandard

        self.out = open_output(uri)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.entries: list[tuple[int, int, int]] = []

    def add(self, data: bytes) -> None:
        import xxhash

        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + FOOTER.size) + table
                       + FOOTER.pack(len(self.entries), 0x80, SEEKABLE_MAGIC))
        self.out.close()


class FrameReader:
    """Random access to the frames of one file; a damaged frame raises ``ValueError``."""

    def __init__(self, uri: str) -> None:
        import zstandard

        self.uri, self.source, self.unpacker = uri, open_input(uri), zstandard.ZstdDecompressor()
        end = self.source.seek(0, 2)
        self.source.seek(end - FOOTER.size)
        count, _, magic = FOOTER.unpack(self.source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        self.source.seek(end - FOOTER.size - count * ENTRY.itemsize)
        self.entries = np.frombuffer(self.source.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def frame(self, i: int) -> bytes:
        import xxhash

        self.source.seek(int(self.starts[i]))
        packed, plain, check = (int(x) for x in self.entries[i])
        data = self.unpacker.decompress(self.source.read(packed), max_output_size=max(plain, 1))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {i} of {self.uri} is damaged")
        return data


def read_documents(uri: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(doc_id, ids before it in the file or -1, ids)`` of all or the wanted documents of a file."""
    reader = FrameReader(uri)
    last = np.frombuffer(reader.frame(len(reader.entries) - 1), "<i8")
    width, docs = int(last[0]), last[1:]
    before = np.concatenate([[0], np.cumsum(reader.entries["plain"][:-1] // width, dtype=np.int64)])
    chosen = range(len(docs)) if wanted is None else np.flatnonzero(np.isin(docs, list(wanted)))
    for i in chosen:
        yield int(docs[i]), int(before[i]), np.frombuffer(reader.frame(int(i)), f"<u{width}").astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write all documents under ``folder``; return one row per file that counts.

    A task that is run again writes a new file, and only files named in the
    returned table (itself stored in ``folder``) belong to the result.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        writer, uri, ids, tokens = None, f"{folder}/tokens-{uuid.uuid4().hex}.zst", [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                writer = writer or FrameWriter(uri)
                data = np.append(np.frombuffer(encoder.encode(text), "<u4"), np.uint32(end_id))
                writer.add(data.astype(f"<u{width}").tobytes())
                ids.append(doc_id)
                tokens += len(data)
        if writer:
            writer.add(np.array([width, *ids], "<i8").tobytes())
            writer.close()
            yield pd.DataFrame({"file": [uri], "first_doc": [ids[0]], "n_docs": [len(ids)], "n_tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Read every document back: its place in the whole id stream, its length and the CRC-32 of its ids.

    The driver sees one row per file.
    """
    files, base = [], 0
    for row in manifest.orderBy("first_doc").collect():
        files.append((row["file"], base))
        base += row["n_tokens"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, first in zip(batch["file"], batch["base"]):
                rows = [(doc, first + before, len(ids), zlib.crc32(ids.tobytes()))
                        for doc, before, ids in read_documents(uri)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.createDataFrame(files, "file string, base long").repartition(max(1, len(files))) \
        .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the documents as token files in the shared folder and read them all back."""
    manifest = write_token_files(docs, run_dir(docs.sparkSession, "token-files"), tokenizer, end_id)
    return read_token_files(docs.sparkSession, manifest)
