"""Token-id files that give back any document without reading the others.

A file holds one independent zstandard frame for each document, in ascending doc_id order, and ends
with a seek table and a footer:

    frame ... frame | entries | n_frames: u64, crc32 of the entries: u32, magic: 4 bytes

An entry is a frame's doc_id: i64, offset: u64, length: u32, number of ids: u32, and the crc32 of
its ids: u32. Ids are unsigned 32-bit integers. Everything is little-endian.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.piece_codes import WordCodes
from candela.llm.texts import kept, slices, whole_texts
from candela.session import fresh_path

MAGIC = b"TIDZ"
ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u4"), ("n_ids", "<u4"), ("crc", "<u4")])
FOOTER = np.dtype([("n_frames", "<u8"), ("crc", "<u4"), ("magic", "S4")])
WRITTEN = pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("n_ids", pa.int64())])
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
#: Stands in a file for a null doc_id.
NO_ID = -(1 << 63)


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out, self.entries, self.at = store.open_output_stream(inner), [], 0
        self.pack = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.pack.compress(ids)
        self.out.write(frame)
        self.entries.append((doc_id, self.at, len(frame), len(ids) // 4, zlib.crc32(ids)))
        self.at += len(frame)

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(table + np.array([(len(self.entries), zlib.crc32(table), MAGIC)], FOOTER).tobytes())
        self.out.close()


class TokenFile:
    """Reads the seek table of a file, and then only the frames that are asked for."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self.source = store.open_input_file(inner)
        size = self.source.size()
        footer = np.frombuffer(self.source.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        n = int(footer["n_frames"]) * ENTRY.itemsize
        table = self.source.read_at(n, size - FOOTER.itemsize - n)
        if footer["magic"] != MAGIC or zlib.crc32(table) != footer["crc"]:
            raise ValueError(f"{path} is not a whole token file")
        self.entries = np.frombuffer(table, ENTRY)

    def read(self, place: int) -> np.ndarray:
        """The ids of the document at `place` in the file's order."""
        entry = self.entries[place]
        frame = self.source.read_at(int(entry["length"]), int(entry["offset"]))
        ids = zstandard.ZstdDecompressor().decompress(frame, max_output_size=4 * int(entry["n_ids"]))
        if zlib.crc32(ids) != entry["crc"]:
            raise ValueError(f"the frame of document {entry['doc_id']} is damaged")
        return np.frombuffer(ids, "<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of the first document with this doc_id."""
        place = int(np.searchsorted(self.entries["doc_id"], doc_id))
        found = place < len(self.entries) and self.entries["doc_id"][place] == doc_id
        return self.read(place) if found else None


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 2, file_docs: int = 10_000) -> DataFrame:
    """Writes the ids of all rows below the shared folder and returns one row for each file.

    Columns: file, first_id, n_ids and start (ids in all files before it). Each text is closed by
    `end_id`; the tokenizer must drop white space, so that words are encoded independently. Files hold
    ranges of doc_id of about `file_docs` rows. Each attempt at a file writes under a name of its own,
    and only what finished tasks report is in the result, so a lost executor leaves no broken file in
    it. Null and empty texts have the end id alone, a null doc_id comes first, and repeated doc_ids
    stand side by side.
    """
    folder = fresh_path(docs.sparkSession, "token-files")
    folder = f"file://{folder}" if folder.startswith("/") else folder
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, writer, n_ids = WordCodes(tokenizer_file), None, 0
        for batch in batches:
            for part in slices(batch):
                rows = [(NO_ID if i is None else i, text.replace("\n", " ").split(" "))
                        for i, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())]
                coder.learn(set().union(*(words for _, words in rows)))
                for doc_id, words in rows:
                    if writer is None:
                        path, first = f"{folder}/{uuid.uuid4().hex}.tokens", doc_id
                        writer = TokenFileWriter(path)
                    ids = coder.join(words) + end
                    writer.add(doc_id, ids)
                    n_ids += len(ids) // 4
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"file": path, "first_id": first, "n_ids": n_ids}], WRITTEN)

    n_files = max(1, -(-docs.count() // file_docs))
    written = (whole_texts(docs).repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write, "file string, first_id long, n_ids long"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return kept(written, "token-file-list").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document.

    Takes the rows of `write_token_files`; decompresses each frame and checks it against its checksum.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["file"])
                counts = file.entries["n_ids"].astype(np.int64)
                sums = [zlib.crc32(file.read(i)) for i in range(len(counts))]
                ids = file.entries["doc_id"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(row["start"] + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(sums, pa.int64())], READ.names)

    spread = files.select("file", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
