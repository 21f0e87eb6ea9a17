"""Read and write binary token files for training, with Elias-Fano encoded document boundaries.

A directory contains `shards/` and a Parquet `manifest/`, written last, with one row per shard.
Ordered by `number`, the shards form a single array of all token IDs in ascending `doc_id` order.
Shard layout (little-endian):

    header       32 bytes: magic, shard number, token count, document count, bytes per token,
                 size of the boundaries in bytes
    ids          uint16 if all token IDs in the shard fit, otherwise uint32
    boundaries   Elias-Fano: each document's start offset, then the last document's end offset
    doc_ids      zlib-compressed: one null-flag byte per document, then 64-bit deltas
    a trailing line feed

Files are committed by Spark's built-in writer, so any file system is supported and executor loss
leaves no partial or duplicate shards. The text writer is used: it passes bytes through unchanged
and gives the files a `.txt` extension.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, shiftright, substring, substring_index

from lullcast.llm.arrays import to_binary_array, to_bytes_and_offsets
from lullcast.llm.documents import limit_arrow_batch_size, to_valid_utf8
from lullcast.llm.elias_fano import EliasFano
from lullcast.llm.tokenizing import END_ID, ID_TYPE, make_batch_tokenizer
from lullcast.operators.prefix import sum_before
from lullcast.operators.reuse import materialize

SHARD_TOKENS = 1 << 22

_MAGIC = b"TKEF"
_HEADER_FORMAT = "<4sQQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MANIFEST_SCHEMA = (
    "file string, number bigint, n_documents bigint, n_tokens bigint, start bigint"
)


@dataclass(frozen=True)
class Shard:
    """A view of one file's bytes, which may be memory-mapped. `shard[i]` is its i-th document."""

    number: int
    ids: np.ndarray
    boundaries: EliasFano
    deflated_doc_ids: bytes | memoryview

    @classmethod
    def of(cls, number: int, doc_ids: pa.Array, ids: pa.Array) -> "Shard":
        """Build a shard from document IDs and binary `ids` as produced by `make_batch_tokenizer`."""
        content, offsets = to_bytes_and_offsets(ids)
        token_ids = content.view(ID_TYPE)
        compact_ids = (
            token_ids.astype("<u2") if token_ids.max(initial=0) < 1 << 16 else token_ids
        )
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).astype("<i8")
        deflated = zlib.compress(null_mask.tobytes() + deltas.tobytes())
        return cls(
            number, compact_ids, EliasFano.encode(offsets // ID_TYPE.itemsize), deflated
        )

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> "Shard":
        """Create a view of a serialized shard without copying or decoding its data."""
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("not a token shard")
        _, number, n_tokens, _, bytes_per_token, boundary_bytes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        ids = np.frombuffer(content, f"<u{bytes_per_token}", n_tokens, _HEADER_BYTES)
        footer = memoryview(content)[_HEADER_BYTES + ids.nbytes :]
        return cls(number, ids, EliasFano.from_bytes(footer), footer[boundary_bytes:])

    def to_bytes(self) -> bytes:
        """Serialize the shard, excluding the trailing line feed."""
        boundaries = self.boundaries.to_bytes()
        sizes = len(self.ids), len(self), self.ids.itemsize, len(boundaries)
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self.number, *sizes)
        return b"".join([header, self.ids, boundaries, self.deflated_doc_ids])

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        start, stop = self.boundaries.select(doc_index, doc_index + 2)
        return self.ids[start:stop]

    def doc_ids(self) -> pa.Array:
        """Decode and return the document IDs."""
        content = zlib.decompress(self.deflated_doc_ids)
        deltas = np.frombuffer(content, "<i8", offset=len(self))
        return pa.array(np.cumsum(deltas), mask=np.frombuffer(content, bool, len(self)))


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token IDs, followed by `end_id`, to an unused output directory.

    Each shard holds about `shard_tokens` tokens. Documents are never split, so a long document
    produces a larger shard. Null or empty text yields only `end_id`. Rows are sorted by `doc_id`
    (nulls first), then by text, and duplicates are preserved. Other columns are dropped. Empty
    input produces no shards.
    """
    if shard_tokens < 1:
        raise ValueError("shard_tokens must be positive")
    spark = documents.sparkSession
    ordered = (
        documents.select(col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokenize = make_batch_tokenizer(spark, tokenizer_path, end_id)

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_number = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(
            _rebatch_into_shards(tokenize(batches), shard_tokens), first_number
        ):
            shard = Shard.of(number, batch["doc_id"], batch["ids"])
            yield pa.record_batch({"content": [shard.to_bytes()]})

    shards = ordered.mapInArrow(serialize_shards, "content binary")
    writer = shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with limit_arrow_batch_size(spark):
        writer.text(f"{output_dir}/shards", compression="none", lineSep="\n")
    _build_manifest(_read_shard_files(spark, output_dir)).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens`, binary `ids`."""

    def deserialize_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"]):
                shard = Shard.from_bytes(memoryview(content.as_buffer()))
                offsets = shard.boundaries.select(0, len(shard) + 1)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(shard.ids.astype(ID_TYPE), offsets).cast(
                            pa.binary()
                        ),
                    }
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    shards = (
        _read_shard_files(spark, input_dir)
        .join(manifest, "file")
        .select("start", "content")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.mapInArrow(deserialize_shards, schema)


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing each time the buffer reaches `shard_tokens` tokens and at the end."""
    target_bytes = shard_tokens * ID_TYPE.itemsize
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while batch.num_rows:
            offsets = to_bytes_and_offsets(batch["ids"])[1]
            n_rows = min(
                int(np.searchsorted(offsets, target_bytes - buffered_bytes)),
                batch.num_rows,
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            buffered_bytes = buffered_bytes + offsets[n_rows]
            if buffered_bytes >= target_bytes:
                shard_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield shard_batch
    if buffer:
        yield pa.concat_batches(buffer)


def _read_shard_files(spark: SparkSession, input_dir: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{input_dir}/shards").filter("length > 0")
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _build_manifest(files: DataFrame) -> DataFrame:
    """Build the manifest from the committed shard headers, adding each shard's token offset."""

    @arrow_udf("number bigint, n_documents bigint, n_tokens bigint")
    def parse_headers(headers: pa.Array) -> pa.Array:
        fields = struct.iter_unpack(_HEADER_FORMAT, to_bytes_and_offsets(headers)[0])
        _, shard_numbers, token_counts, document_counts, _, _ = zip(*fields)
        names = ["number", "n_documents", "n_tokens"]
        return pa.StructArray.from_arrays(
            [shard_numbers, document_counts, token_counts], names
        )

    header = parse_headers(substring("content", 1, _HEADER_BYTES)).alias("header")
    shards = materialize(files.select("file", header).select("file", "header.*"))
    partition_id = shiftright("number", 32)
    return sum_before(shards, col("n_tokens"), "start", [], partition_id, ["number"])
