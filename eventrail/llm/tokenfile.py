"""Token ids of a corpus in ORC files, ordered by document id.

One row per document: its id, its ids (ending with the end id), and where it
starts among the ids that its task wrote. ORC stores the integers run-length encoded, in
stripes that separate tasks can read, with an index of every
``ROWS_PER_INDEX`` rows and a Bloom filter on the document id, so a lookup of
a few documents skips most of a file.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrail.llm.tokens import encoder

ROWS_PER_INDEX = 1_000
STRIPE_BYTES = 16 << 20
END_ID = 0

FILE_COLUMNS = "doc_id long, file_start long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> str:
    """Encode ``docs`` (doc_id, text) and write them to a new ORC folder.

    Files follow each other in ascending doc_id order, as do the rows in each;
    null ids come first and repeated ids stay separate rows, ordered by text.
    Null and empty texts hold the end id alone. Documents are put in order
    before they are encoded, so each is encoded once.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        import numpy as np
        import pyarrow as pa

        enc, start = encoder(tokenizer_file), 0
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, 256):
                rows = [enc.encode(t.as_py()) + end for t in texts.slice(at, 256)]
                sizes = np.array([len(r) // 4 for r in rows], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]),
                                            [None, pa.py_buffer(b"".join(rows))])
                offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, 256), pa.array(start + ends - sizes),
                     pa.array(sizes), pa.ListArray.from_arrays(offsets, ids)],
                    names=["doc_id", "file_start", "n_tokens", "ids"])
                start += int(ends[-1])

    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                 F.xxhash64("text").alias("tie"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text")
     .mapInArrow(encode, FILE_COLUMNS)
     .write.mode("errorifexists")
     .option("orc.compress", "ZSTD")
     .option("orc.stripe.size", str(STRIPE_BYTES))
     .option("orc.row.index.stride", str(ROWS_PER_INDEX))
     .option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", "0.01")
     .orc(path))
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token folder; filters on doc_id skip stripes and row groups."""
    return spark.read.schema(FILE_COLUMNS).orc(path)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token folder: its place in the whole corpus and a checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens, and
    ids_crc32 over its ids as little-endian unsigned 32-bit integers, all
    taken from the files.
    """
    def checksum(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("ids")
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy())).cast("B")
            ends = ids.offsets.to_numpy()
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "doc_id", "file_start")),
                 pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["part", "doc_id", "file_start", "n_tokens", "ids_crc32"])

    # Files follow each other by the number of the task that wrote them; one task may write several.
    rows = read_tokens(spark, path).withColumn(
        "part", F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("part").agg(F.max(F.col("file_start") + F.col("n_tokens")).alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return (rows.select("part", "doc_id", "file_start", "ids")
            .mapInArrow(checksum, "part long, doc_id long, file_start long, "
                                  "n_tokens long, ids_crc32 long")
            .join(parts, "part")
            .select("doc_id", (F.col("before") + F.col("file_start")).alias("start"),
                    "n_tokens", "ids_crc32"))
