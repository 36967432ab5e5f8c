"""Tokenized documents in files from which single documents can be read.

A file holds one zstandard frame per document, then one frame with the ids of
these documents, and ends with a seek table: a skippable frame that gives each
frame's sizes and checksum. The layout is that of zstandard's seekable format,
so any zstandard program can decompress a file whole, while a reader that wants
a few documents reads the table, then only their frames.

Frames hold token ids as unsigned 32-bit integers, the lowest byte first. An
index table beside the files tells which documents each file holds. It lists
only files of tasks that were completed; what a lost task left is ignored.

Executors write and read the files with ``pyarrow.fs``, so the folder must be
in a store that it knows, such as a shared disk, HDFS, S3 or GCS."""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together
from ratingfx.llm.tokens import WordTokens, default_tokenizer
from ratingfx.llm.words import BLOCK_BYTES, in_blocks
from ratingfx.session import cut_lineage, new_run_dir, self_cleaning

END_ID = 2
LEVEL = 3

# Numbers that the seekable format sets: the skippable frame's, the table's, and
# the flag for checksums.
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("size", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
FOOTER = "<IBI"
FOOTER_SIZE = struct.calcsize(FOOTER)

INDEX = "file string, part int, first_doc long, last_doc long, n_docs long, n_tokens long"
ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _store(path: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def _checksum(content: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameReader:
    """Reads chosen frames of one file. The last frame lists the documents."""

    def __init__(self, path: str) -> None:
        import zstandard

        store, name = _store(path)
        self.path, self.file = path, store.open_input_file(name)
        self.decompressor = zstandard.ZstdDecompressor()
        end = self.file.size()
        count, _, magic = struct.unpack(FOOTER, self.file.read_at(FOOTER_SIZE, end - FOOTER_SIZE))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        size = count * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(size, end - FOOTER_SIZE - size), ENTRY)
        self.ends = self.entries["size"].cumsum(dtype=np.int64)
        self.docs = np.frombuffer(self.read(count - 1), "<i8")
        self.starts = self.entries["content"][:-1].cumsum(dtype=np.int64) // 4 - self.entries["content"][:-1] // 4

    def read(self, frame: int) -> bytes:
        size, content, checksum = self.entries[frame].tolist()
        packed = self.file.read_at(size, int(self.ends[frame]) - size)
        found = self.decompressor.decompress(packed, max_output_size=content)
        if len(found) != content or _checksum(found) != checksum:
            raise ValueError(f"frame {frame} of {self.path} is damaged")
        return found


def _frames(tokenizer_path: str, end_id: int, level: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        tokens, end = WordTokens(tokenizer_path), struct.pack("<I", end_id)
        compressor = zstandard.ZstdCompressor(level=level)
        for block in in_blocks(batches):
            contents = [ids + end for ids in tokens.encode(block.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                block.column(0), pa.array([compressor.compress(c) for c in contents], pa.binary()),
                pa.array(map(len, contents), pa.int64()), pa.array(map(_checksum, contents), pa.int64())],
                ["doc_id", "frame", "content", "checksum"])
    return pack


def _writer(path: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        out, docs, entries, at = None, [], [], TaskContext.get().partitionId()
        name = f"{path}/files/{at:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, file = _store(name)
                store.create_dir(file.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(file, compression=None)
            frames = batch.column("frame").to_pylist()
            out.write(b"".join(frames))
            docs.append(batch.column("doc_id").to_numpy().astype("<i8"))
            table = np.empty(len(frames), ENTRY)
            table["size"] = [len(f) for f in frames]
            table["content"], table["checksum"] = batch.column("content"), batch.column("checksum")
            entries.append(table)
        if out is None:
            return
        docs, table = np.concatenate(docs), np.concatenate(entries)
        last = zstandard.ZstdCompressor().compress(docs.tobytes())
        out.write(last)
        table = table.tobytes() + struct.pack("<3I", len(last), docs.nbytes, _checksum(docs.tobytes()))
        table += struct.pack(FOOTER, len(docs) + 1, CHECKSUMS, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        out.close()
        yield pa.RecordBatch.from_pydict({
            "file": [name], "part": pa.array([at], pa.int32()), "first_doc": [int(docs[0])],
            "last_doc": [int(docs[-1])], "n_docs": [len(docs)],
            "n_tokens": [sum(int(t["content"].sum(dtype=np.int64)) for t in entries) // 4]})
    return write


@self_cleaning
def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID,
                      level: int = LEVEL) -> None:
    """Writes the ids of every text, each followed by ``end_id``, to files under
    the new folder ``path``, in ascending order of ``doc_id`` over all files.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has only the end id; rows without ``doc_id`` are left out, as
    nobody could ask for them. Documents that share a ``doc_id`` are all kept.
    There are as many files as Spark makes partitions of the sorted frames.

    Frames are made where the texts are read, so that sorting moves only
    compressed ids."""
    few_rows_together(docs)
    frames = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .where("doc_id is not null")
        .mapInArrow(_frames(tokenizer_path, end_id, level), "doc_id long, frame binary, content long, checksum long"))
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
     .mapInArrow(_writer(path), INDEX).write.parquet(f"{path}/index"))


def _reader(wanted: list[int] | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            source = FrameReader(row["file"])
            frames = np.arange(len(source.docs)) if wanted is None else np.flatnonzero(np.isin(source.docs, wanted))
            while len(frames):
                # About a megabyte of ids at a time, a longer document alone.
                sizes = source.entries["content"][frames].cumsum(dtype=np.int64)
                now, frames = np.split(frames, [max(1, int(np.searchsorted(sizes, BLOCK_BYTES)))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(source.docs[now]), pa.array(source.starts[now] + row["before"]),
                    pa.array([source.read(k) for k in now.tolist()], pa.binary())], schema=ROWS)
    return read


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of the documents under ``path``, or of ``doc_ids``
    alone, for which only their own frames are decompressed. ``start`` counts
    the ids of all documents before; ``np.frombuffer(ids, "<u4")`` gives the ids.
    A damaged frame raises an error when its document is read."""
    # One row per file, so one task can number them.
    files = spark.read.parquet(f"{path}/index").withColumn(
        "before", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))
    if doc_ids is not None:
        asked = F.array(*map(F.lit, doc_ids)).cast("array<long>")
        files = files.where(F.exists(asked, lambda d: d.between(F.col("first_doc"), F.col("last_doc"))))
    return (files.select("file", "before").repartition(max(1, files.count()))
            .mapInArrow(_reader(doc_ids), "doc_id long, start long, ids binary"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids stand in files of all documents, how many there
    are, and their checksum, as read back from the files."""
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
