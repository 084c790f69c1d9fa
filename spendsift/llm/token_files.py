"""Store token ids on disk as compressed byte or bit planes, indexed for random access.

The token ids of all documents are concatenated into one stream in ascending ``doc_id`` order.
The output folder contains:

``planes/*.bin``
    One contiguous range of the stream per file, split into chunks of ``chunk_tokens`` ids; a
    file's last chunk may be shorter. Each chunk is stored as byte or bit planes, least significant
    first, with one checksummed Zstandard frame per plane. The footer holds the chunk index (one
    row of little-endian 64-bit integers per chunk: byte offset, token count, size of each plane)
    followed by the chunk count.
``documents``
    Parquet index with each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens``,
    ``file``, and ``file_start`` offset within that file.
``format.json``
    The token id dtype, chunk size and plane type. Written last.

Each task attempt writes to a uniquely named file, and ``documents`` references only completed
files, so failed or retried tasks cannot corrupt the stream.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, xxhash64

from spendsift import storage
from spendsift.functions.columns import long_array
from spendsift.llm.batches import runs
from spendsift.llm.documents import select_id_and_text_bytes
from spendsift.llm.planes import from_planes, to_planes
from spendsift.llm.scratch import ScratchStore
from spendsift.llm.tokens import TokenEncoder, crc32_of
from spendsift.sources.file_access import FileSystemPool

_WRITE_RESULT_SCHEMA = (
    "doc_id long, n_tokens long, part int, file string, file_start long"
)
_DOCUMENT_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, file_start long"
)
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class TokenFormat:
    """Storage layout of the token files in a folder."""

    id_type: str
    chunk_tokens: int
    bit_planes: bool

    @property
    def dtype(self) -> np.dtype:
        """NumPy dtype of a token id."""
        return np.dtype(self.id_type)

    @property
    def index_width(self) -> int:
        """Number of integers per row of the chunk index."""
        return 2 + self.dtype.itemsize * (8 if self.bit_planes else 1)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TokenEncoder,
    chunk_tokens: int = 2**16,
    bit_planes: bool = False,
) -> None:
    """Tokenize ``docs`` and write the token files to ``folder``.

    The folder must be accessible to all executors and must not already contain token files.
    A single range shuffle sorts the documents, then each task encodes its partition into one file.
    Null or empty text produces only the end token. Every input row is written: null ``doc_id``
    values sort first, and duplicates are ordered by text hash. Empty input writes no plane files.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/documents"):
        raise FileExistsError(f"{folder} already holds token files.")
    layout = TokenFormat(encoder.dtype.str, chunk_tokens, bit_planes)
    file_system, path = storage.hadoop_path(spark, f"{folder}/planes")
    file_system.mkdirs(path)
    planes_folder = storage.resolve_task_path(spark, f"{folder}/planes")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06}-{uuid.uuid4().hex}.bin"
        with FileSystemPool().create(f"{planes_folder}/{file_name}") as stream:
            writer = ChunkWriter(stream, layout)
            for batch, ids, offsets in encoder.encode(chain([first_batch], batches)):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "part": np.full(len(batch), partition_id, np.int32),
                        "file": pa.repeat(file_name, len(batch)),
                        "file_start": writer.append(ids) + offsets[:-1],
                    }
                )
            writer.finish()

    with ScratchStore(spark) as scratch:
        sorted_docs = select_id_and_text_bytes(docs).orderBy("doc_id", xxhash64("text"))
        write_results = scratch.store(
            sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        token_counts = dict(write_results.groupBy("part").sum("n_tokens").collect())
        partition_sizes = (
            token_counts.get(i, 0) for i in range(max(token_counts, default=0))
        )
        start = long_array(accumulate(partition_sizes, initial=0))[col("part")] + col(
            "file_start"
        )
        index = write_results.select(
            "doc_id", start.alias("start"), "n_tokens", "file", "file_start"
        )
        index.write.parquet(f"{folder}/documents")
    storage.write_text_atomically(
        spark, f"{folder}/format.json", json.dumps(asdict(layout))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``token_ids``."""
    layout = read_format(spark, folder)
    planes_folder = storage.resolve_task_path(spark, f"{folder}/planes")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystemPool()
        for batch in batches:
            files = batch["file"].to_numpy(zero_copy_only=False)
            starts, sizes = batch["file_start"].to_numpy(), batch["n_tokens"].to_numpy()
            for rows in runs(files, starts // _TOKENS_PER_READ):
                with file_systems.open(
                    f"{planes_folder}/{files[rows.start]}"
                ) as stream:
                    reader = ChunkReader(stream, layout)
                    ids_per_doc = [
                        reader.read(*span) for span in zip(starts[rows], sizes[rows])
                    ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "start": batch["start"][rows],
                        "n_tokens": pa.array(map(len, ids_per_doc), pa.int64()),
                        "ids_crc32": pa.array(map(crc32_of, ids_per_doc), pa.int64()),
                        "token_ids": pa.array(
                            [ids.tobytes() for ids in ids_per_doc], pa.binary()
                        ),
                    }
                )

    index = spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(
        storage.literal(f"{folder}/documents")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = index.repartition(
        num_partitions, "file", floor(col("file_start") / _TOKENS_PER_READ)
    )
    return partitioned.sortWithinPartitions("start").mapInArrow(
        read_partition,
        "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids binary",
    )


def read_format(spark: SparkSession, folder: str) -> TokenFormat:
    """Read the storage layout of a fully written token folder."""
    return TokenFormat(**json.loads(storage.read_text(spark, f"{folder}/format.json")))


class ChunkWriter:
    """Writer for a single token file that buffers less than one chunk between calls."""

    def __init__(self, stream: pa.NativeFile, layout: TokenFormat):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, layout.dtype)
        self._index: list[list[int]] = []

    def append(self, ids: np.ndarray) -> int:
        """Append token ids and return their starting token offset in the file."""
        chunk_size = self._layout.chunk_tokens
        start_offset = len(self._index) * chunk_size + len(self._pending)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= chunk_size:
            self._write_chunk(self._pending[:chunk_size])
            self._pending = self._pending[chunk_size:]
        return start_offset

    def finish(self) -> None:
        """Flush the last chunk and write the chunk index."""
        if len(self._pending):
            self._write_chunk(self._pending)
        self._stream.write(
            np.array([*chain(*self._index), len(self._index)], "<i8").tobytes()
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        frames = list(
            map(self._compressor.compress, to_planes(ids, self._layout.bit_planes))
        )
        self._index.append([self._stream.tell(), len(ids), *map(len, frames)])
        self._stream.write(b"".join(frames))


class ChunkReader:
    """Random-access reader for a single token file that decodes only the required chunks."""

    def __init__(self, stream: pa.NativeFile, layout: TokenFormat):
        self._stream, self._layout = stream, layout
        index_end = stream.size() - 8
        index_size = (
            int.from_bytes(stream.read_at(8, index_end), "little")
            * layout.index_width
            * 8
        )
        index_bytes = stream.read_at(index_size, index_end - index_size)
        self._index = np.frombuffer(index_bytes, "<i8").reshape(-1, layout.index_width)
        self._latest: dict[int, np.ndarray] = {}

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` token ids (at least one) from token offset ``start`` in the file."""
        size = self._layout.chunk_tokens
        chunk_ids = range(start // size, (start + count - 1) // size + 1)
        return np.concatenate(
            [
                self._chunk(n)[max(start - n * size, 0) : start + count - n * size]
                for n in chunk_ids
            ]
        )

    def _chunk(self, chunk_id: int) -> np.ndarray:
        if chunk_id not in self._latest:
            offset, count, *plane_sizes = self._index[chunk_id].tolist()
            self._stream.seek(offset)
            data = b"".join(
                zstandard.decompress(self._stream.read(size)) for size in plane_sizes
            )
            ids = from_planes(data, self._layout.dtype, count, self._layout.bit_planes)
            self._latest = {chunk_id: ids}
        return self._latest[chunk_id]
