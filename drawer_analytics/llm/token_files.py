"""Token ids of a corpus in Arrow files of equal-length sequences.

A file is in the Arrow IPC file format.  Each row is one sequence:

``tokens``      fixed-size list of unsigned ids, padded with zero; 16 bits wide if
                the vocabulary allows, else 32
``mask``        fixed-size list of booleans, true where ``tokens`` holds an id
``doc_ids``     the documents that begin in the sequence
``doc_starts``  where in the sequence each of them begins

Documents follow each other without gaps and run on from one sequence to the
next; only the last sequence of a file is padded.  All batches of a file but
the last hold the same number of rows, so a sequence is found by its number
and its ids are read from a memory-mapped file without copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawer_analytics.session import new_work_dir

from .tables import read, stored
from .tokens import default_vocabulary, text_encoder

ROWS_PER_BATCH = 64


def sequence_schema(length: int, vocabulary_size: int) -> pa.Schema:
    return pa.schema([
        ("tokens", pa.list_(pa.uint16() if vocabulary_size <= 1 << 16 else pa.uint32(), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int32())),
    ])


class SequenceWriter:
    """Writes documents to one file, holding one batch of sequences at a time."""

    def __init__(self, sink, length: int, vocabulary_size: int):
        self._length = length
        self._schema = sequence_schema(length, vocabulary_size)
        self._file = pa.ipc.new_file(sink, self._schema)
        self._room = ROWS_PER_BATCH * length
        self._ids = np.zeros(self._room, self._schema.field("tokens").type.value_type.to_pandas_dtype())
        self._filled = 0
        self._begun: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document of at least one id."""
        self._begun.append((doc_id, self._filled))
        while len(ids):
            part = ids[: self._room - self._filled]
            self._ids[self._filled: self._filled + len(part)] = part
            self._filled += len(part)
            ids = ids[len(part):]
            if self._filled == self._room:
                self._flush()

    def _flush(self) -> None:
        rows = -(-self._filled // self._length)
        size = rows * self._length
        self._ids[self._filled: size] = 0
        mask = np.arange(size) < self._filled
        starts = np.array([at for _, at in self._begun], "i8")
        cuts = pa.array(np.searchsorted(starts, np.arange(rows + 1) * self._length), pa.int32())
        docs = pa.array([d for d, _ in self._begun], pa.int64())
        self._file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(self._ids[:size]), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            pa.ListArray.from_arrays(cuts, docs),
            pa.ListArray.from_arrays(cuts, pa.array((starts % self._length).astype("i4"))),
        ], schema=self._schema))
        self._filled, self._begun = 0, []

    def close(self) -> None:
        if self._filled:
            self._flush()
        self._file.close()


class SequenceFile:
    """Random access to the sequences of one file.

    A local file is memory-mapped: the ids returned are views of it.
    """

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        local = isinstance(system, fs.LocalFileSystem)
        source = pa.memory_map(path) if local else system.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        self.length = self._file.schema.field("tokens").type.list_size

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._file.get_batch, range(self._file.num_record_batches))

    def __len__(self) -> int:
        n = self._file.num_record_batches
        return (n - 1) * ROWS_PER_BATCH + self._file.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and mask of one sequence."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch = self._file.get_batch(number // ROWS_PER_BATCH)
        row = batch.slice(number % ROWS_PER_BATCH, 1)
        return (row.column("tokens").flatten().to_numpy(zero_copy_only=True),
                row.column("mask").flatten().to_numpy(zero_copy_only=False))

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its start in the file and its token ids, in order."""
        base, open_doc, parts = 0, None, []
        for batch in self.batches():
            ids = batch.column("tokens").flatten().to_numpy()
            ids = ids[: batch.column("mask").flatten().true_count].astype("<u4")
            rows = np.repeat(np.arange(batch.num_rows), batch.column("doc_ids").value_lengths())
            starts = rows * self.length + batch.column("doc_starts").flatten().to_numpy()
            edges = [*starts.tolist(), len(ids)]
            if open_doc:
                parts.append(ids[: edges[0]])
            for doc_id, at, end in zip(batch.column("doc_ids").flatten().to_pylist(),
                                       edges[:-1], edges[1:]):
                if open_doc:
                    yield *open_doc, np.concatenate(parts)
                open_doc, parts = (doc_id, base + at), [ids[at:end]]
            base += len(ids)
        if open_doc:
            yield *open_doc, np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, length: int = 2048, end_id: int = 2,
                      vocabulary: str | None = None) -> DataFrame:
    """Write the corpus in ascending ``doc_id`` order; one row per file written.

    Returns ``part`` (files in corpus order), ``file``, ``n_docs``, ``n_tokens``
    and ``before`` (ids in earlier files).  ``end_id`` closes each document.  A
    null text counts as empty, null ids come first, rows that repeat an id are
    all written.  A repeated task writes a new file; only files listed here
    belong to the result.  Columns other than ``doc_id`` and ``text`` are unused.
    """
    vocabulary = vocabulary or default_vocabulary()

    def write(batches):
        part = TaskContext.get().partitionId()
        encoder = text_encoder(vocabulary)
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        writer, sink, n_docs, n_tokens = None, None, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    sink = system.open_output_stream(f"{path}/{name}")
                    writer = SequenceWriter(sink, length, encoder.size)
                ids = np.append(encoder.ids(text.as_py()), np.uint32(end_id))
                writer.add(doc_id, ids)
                n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}",
                                               "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    files = stored(ordered.mapInArrow(
        write, "part long, file string, n_docs long, n_tokens long"), "token-files")
    # One row per file, so one task can number them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                for doc_id, at, ids in SequenceFile(row["file"]).documents():
                    rows.append((doc_id, row["before"] + at, len(ids), zlib.crc32(ids)))
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    def _batch(rows):
        columns = list(zip(*rows)) or [()] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                               ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.select("file", "before").repartition(max(1, files.count())).mapInArrow(
        scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back."""
    folder = new_work_dir(spark, "token-sequences")
    return read_token_files(write_token_files(read(spark, data_dir, "documents"), folder))
