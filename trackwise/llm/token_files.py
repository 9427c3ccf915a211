"""Token ids of a corpus as files of compressed byte planes.

Documents are dealt to shards by ascending doc_id and their ids, each
document closed by an end id, form one stream per shard. The stream is cut
into blocks of a fixed number of ids. A block is stored as four byte planes
(all lowest bytes, then the next ones, and so on), each compressed with
zstandard: neighbouring high bytes are nearly all equal, so they shrink to
almost nothing. Beside ``blocks`` lies ``index``, which gives every block's
place in the whole corpus.

Files go through Spark's writer, so they may live in any store and a lost
executor leaves no half-written block. Null texts are encoded as empty ones:
their end id alone. Documents with equal ids follow each other in any order.
"""

from __future__ import annotations

import zlib
from struct import pack

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackwise.llm.bpe import (ChunkCache, has_new_characters, kept, library_ids, split_pieces,
                               vocabulary_path)
from trackwise.llm.common import map_batches, read_table, utf8_view
from trackwise.session import new_run_dir

BLOCK_IDS = 16_384
END_ID = 2


def library_cache(path: str) -> ChunkCache:
    """Ids of text chunks from the ``tokenizers`` library, as little-endian 32-bit integers.

    Words recur, so the library's model sees each only once while it is kept.
    Chunks that may hold a special token or a new character take the library's whole path.
    """
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path).model

    def ids(chunk: bytes) -> bytes:
        if b"<" in chunk or has_new_characters(chunk):
            found = library_ids(path, chunk.decode())
        else:
            found = [t.id for piece in split_pieces(chunk) for t in model.tokenize(piece)]
        return pack(f"<{len(found)}I", *found)

    return ChunkCache(ids)


def to_planes(ids: bytes) -> list[bytes]:
    """Little-endian 32-bit ids as four compressed byte planes."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(p.tobytes()) for p in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> bytes:
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1).tobytes()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write ``blocks`` and ``index`` of all texts under ``path``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    end, size = np.array([end_id], "<u4").tobytes(), 4 * BLOCK_IDS

    def blocks(batches):
        cache = kept("library", vocabulary, lambda: library_cache(vocabulary))
        shard, number = TaskContext.get().partitionId(), 0
        stream, members = bytearray(), []

        def cut(length: int, more: bool) -> pa.RecordBatch:
            nonlocal number, members
            row = {"shard": shard, "block": number, "n_ids": length // 4,
                   "planes": to_planes(bytes(stream[:length])),
                   "doc_ids": [m[0] for m in members], "sizes": [m[1] // 4 for m in members],
                   "open": more}
            number, members = number + 1, []
            del stream[:length]
            return pa.RecordBatch.from_pylist([row], schema=fields)

        for b in batches:
            id_type = b.schema.field("doc_id").type
            fields = pa.schema([("shard", pa.int32()), ("block", pa.int64()),
                                ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
                                ("doc_ids", pa.list_(id_type)), ("sizes", pa.list_(pa.int32())),
                                ("open", pa.bool_())])
            data, starts, ends = utf8_view(b.column("text"))
            for doc, start, stop in zip(b.column("doc_id").to_pylist(), starts.tolist(),
                                        ends.tolist()):
                ids = b"".join(map(cache.__getitem__, data[start:stop].tobytes().split())) + end
                at = 0
                while at < len(ids):
                    taken = min(len(ids) - at, size - len(stream))
                    stream += ids[at:at + taken]
                    members.append((doc, taken))
                    at += taken
                    if len(stream) == size:
                        yield cut(size, at < len(ids))
        if stream:
            yield cut(len(stream), False)

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(rows, blocks, f"shard int, block long, n_ids int, planes array<binary>, "
                f"doc_ids array<{kind}>, sizes array<int>, open boolean"
                ).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("shard", "block", "n_ids")
    # One row per shard is ordered in one place; blocks follow from their number.
    before = (sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("at")))
    sizes.join(before, "shard").select(
        "shard", "block", (F.col("at") + F.col("block") * BLOCK_IDS).alias("start"), "n_ids"
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: start in the corpus, number of ids and their CRC-32."""
    blocks = spark.read.parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/index").select("shard", "block", "start")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches):
        length = crc = start = 0
        for b in batches:
            found = []
            for row in b.to_pylist():
                ids, at = from_planes(row["planes"]), 0
                last = len(row["sizes"]) - 1
                for i, (doc, size) in enumerate(zip(row["doc_ids"], row["sizes"])):
                    if not length:
                        start = row["start"] + at
                    crc = zlib.crc32(ids[4 * at:4 * (at + size)], crc)
                    length, at = length + size, at + size
                    if i < last or not row["open"]:
                        found.append((doc, start, length, crc))
                        length = crc = 0
            columns = list(zip(*found)) or [(), (), (), ()]
            id_type = b.schema.field("doc_ids").type.value_type
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    ordered = (blocks.join(index, ["shard", "block"]).repartition("shard")
               .sortWithinPartitions("shard", "block"))
    return map_batches(ordered, documents,
                       f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, folder: str | None = None
                         ) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      vocabulary_path("word_bpe_49k.json", folder))
    return read_token_files(spark, path)
