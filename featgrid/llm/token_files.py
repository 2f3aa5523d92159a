"""Token sequences in length-delimited binary files with an offset index.

A record is a 64-bit length, its masked checksum, the serialized sequence and the
masked checksum of that, all little-endian. The layout is that of TFRecord files,
with CRC-32 in place of CRC-32C. A serialized sequence is whether it has a document
id, the id, and the token ids as 16-bit integers. The index is a table of its own:
a reader that wants the documents in shuffled order seeks to each record.
"""

from __future__ import annotations

import struct
import uuid
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featgrid.llm.files import id_frame, opened, shared_url, stored, write_file
from featgrid.llm.packing import VOCABULARY, nullable
from featgrid.llm.text import read_table
from featgrid.llm.tokens import tokenizer_file, word_tokenizer
from featgrid.session import fresh_dir

END_ID = 2
HEAD = struct.Struct("<QI")
KEY = "<?q"


def masked(data: bytes) -> int:
    """A checksum that stays sound where a record holds checksums itself."""
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(file) -> bytes:
    """The payload of the record that starts here; damage raises ValueError."""
    head = file.read(HEAD.size)
    if len(head) < HEAD.size or masked(head[:8]) != HEAD.unpack(head)[1]:
        raise ValueError("damaged record length")
    payload = file.read(HEAD.unpack(head)[0])
    if file.read(4) != struct.pack("<I", masked(payload)):
        raise ValueError("damaged record")
    return payload


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of each ``text``, then ``end_id``, in ascending doc_id order.

    One file per task, named in that order. Returns the index: doc_id, file, offset
    (in bytes), start (ids of all documents before it) and n_tokens. Null texts are
    empty. Null ids come first, and rows with equal ids are ordered by text. An
    empty table gives an empty index.
    """

    def write(batches):
        tokenizer, number = word_tokenizer(definition), TaskContext.get().partitionId()
        # A task that runs twice writes two files: the index knows the one whose rows it holds.
        path, index = f"{url}/tokens-{number:06d}-{uuid.uuid4().hex[:12]}.bin", []

        def records():
            offset = start = 0
            for batch in nullable(batches):
                for doc_id, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"]), strict=True):
                    record = frame(struct.pack(KEY, doc_id is not None, doc_id or 0) + np.append(ids, end_id).astype("<u2").tobytes())
                    index.append((doc_id, path, offset, start, len(ids) + 1))
                    offset, start = offset + len(record), start + len(ids) + 1
                    yield record

        write_file(path, records())
        for at in range(0, len(index), 10_000):
            yield id_frame(index[at : at + 10_000], ["doc_id", "file", "offset", "start", "n_tokens"])

    url = shared_url(docs.sparkSession, folder)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = stored(ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, "doc_id long, file string, offset long, start long, n_tokens long"), "token-index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_files(index: DataFrame) -> DataFrame:
    """The sequences that the rows of an index point to: doc_id, start and ids (little-endian unsigned 32-bit integers)."""

    def read(batches):
        for batch in batches:
            for path, rows in batch.groupby("file"):
                system, name = opened(path)
                found = []
                with system.open_input_file(name) as file:
                    for offset, start in zip(rows["offset"], rows["start"], strict=True):
                        file.seek(offset)
                        payload = read_frame(file)
                        known, doc_id = struct.unpack_from(KEY, payload)
                        found.append((doc_id if known else None, start, np.frombuffer(payload, "<u2", offset=struct.calcsize(KEY)).astype("<u4").tobytes()))
                yield id_frame(found, ["doc_id", "start", "ids"])

    return index.select("file", "offset", "start").mapInPandas(read, "doc_id long, start long, ids binary")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and report each as it is read back."""
    docs = read_table(spark, folder, "documents")
    index = write_token_files(docs, fresh_dir(spark, "token-files"), tokenizer_file(VOCABULARY))
    return read_token_files(index).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
