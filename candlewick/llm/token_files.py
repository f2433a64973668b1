"""Token ids in compact binary files, written and read by Spark tasks.

A file holds the ids of consecutive documents.  They are cut into blocks of BLOCK ids; in
each block the first bytes of all ids come first, then the second bytes and so on, and each
of these planes is compressed with zstandard.  After the blocks lie two compressed lists of
64-bit integers, document ids and their token counts, and then the index: for each block
the place and length of its planes.  The last 32 bytes give the lengths of these parts.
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

from candlewick.llm import tokens
from candlewick.llm.storage import settled
from candlewick.llm.tasks import column
from candlewick.llm.words import slices

BLOCK = 1 << 16
PLANES = 4
MAGIC = 0x53454E414C50  # "PLANES"
NO_ID = -2**63  # stands for a null id in the files


class Writer:
    def __init__(self, path: str):
        store, self.path = fs.FileSystem.from_uri(path)
        store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(self.path)
        self.left = np.zeros(0, "<u4")
        self.packer = zstandard.ZstdCompressor(level=1)
        self.index: list[list[int]] = []
        self.ids: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.at = 0

    def _put(self, data: bytes) -> int:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.at += len(packed)
        return len(packed)

    def _block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, PLANES).T)
        self.index.append([self.at, *[self._put(p.tobytes()) for p in planes]])

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.ids.append(doc_ids)
        self.counts.append(counts)
        ids = np.concatenate([self.left, ids.astype("<u4")])
        whole = len(ids) // BLOCK * BLOCK
        for i in range(0, whole, BLOCK):
            self._block(ids[i:i + BLOCK])
        self.left = ids[whole:]

    def close(self) -> None:
        if len(self.left):
            self._block(self.left)
        lists = [self._put(np.concatenate(x).astype("<i8").tobytes()) for x in (self.ids, self.counts)]
        index = np.array(self.index, "<i8").tobytes()
        self.out.write(index + np.array([*lists, len(index), MAGIC], "<i8").tobytes())
        self.out.close()


def read_file(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and token ids, in the file's order, one block in memory at a time."""
    store, path = fs.FileSystem.from_uri(path)
    unpack = zstandard.ZstdDecompressor().decompress
    with store.open_input_file(path) as f:
        size = f.size()
        n_ids, n_counts, n_index, magic = np.frombuffer(f.read_at(32, size - 32), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = np.frombuffer(f.read_at(n_index, size - 32 - n_index), "<i8").reshape(-1, PLANES + 1)
        at = size - 32 - n_index - n_counts - n_ids
        doc_ids = np.frombuffer(unpack(f.read_at(n_ids, at)), "<i8")
        counts = np.frombuffer(unpack(f.read_at(n_counts, at + n_ids)), "<i8")
        blocks = iter(index.tolist())
        ready = np.zeros(0, "<u4")
        for doc_id, count in zip(doc_ids.tolist(), counts.tolist()):
            parts, have = [ready], len(ready)
            while have < count:
                begin, *lengths = next(blocks)
                data, planes = memoryview(f.read_at(sum(lengths), begin)), []
                for n in lengths:
                    planes.append(np.frombuffer(unpack(data[:n]), np.uint8))
                    data = data[n:]
                parts.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
                have += len(parts[-1])
            ready = np.concatenate(parts) if len(parts) > 1 else ready
            yield doc_id, ready[:count]
            ready = ready[count:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 1,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write their ids to files in ``folder``, in ascending order of ``id``.

    ``folder`` must be a place that all executors reach.  Returns the stored list of files:
    part (their order), file and n_tokens.  Only files on this list count: a task that runs
    twice leaves a second file that no list names.  A null id is written as NO_ID and comes
    first; a null text is empty.
    """
    source = (docs.select(F.coalesce(column(id).cast("long"), F.lit(NO_ID)).alias("id"),
                          column(text).cast("string").alias("text"), F.monotonically_increasing_id().alias("row_id"))
              .repartitionByRange("id", "row_id").sortWithinPartitions("id", "row_id")
              .select("id", "text", F.spark_partition_id().alias("part")))

    def write(batches):
        writer, total, part = None, 0, None
        for batch in batches:
            for piece in slices(batch, "text", tokens.SLICE_BYTES):
                if writer is None:
                    part, file = piece["part"][0].as_py(), f"{folder}/tokens-{uuid.uuid4().hex}.bin"
                    writer = Writer(file)
                ids, bounds = tokens.encode(piece["text"], tokenizer, end)
                writer.add(piece["id"].to_numpy(), np.diff(bounds), ids)
                total += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [file], "n_tokens": [total]})

    return settled(source.mapInArrow(write, "part int, file string, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the listed files: id, start (ids before it in all files), n_tokens, ids_crc32."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, ids in read_file(file):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    # One task for each file: a given number of partitions is not merged.
    return (placed.repartition(max(1, files.count())).mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("id", F.when(F.col("id") != NO_ID, F.col("id"))))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    values = np.array(rows, np.int64).T
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["id", "start", "n_tokens", "ids_crc32"])
