"""Pack documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the plan, so it is made
from a histogram of at most ``capacity`` rows however large the corpus is:

1. lengths above ``capacity // SMALL`` are cut, in descending order, into
   groups of equally many pieces, and each is rounded up to its group's longest;
2. for these few sizes, sequences are composed to leave the least room, each
   composition used as often as its sizes allow;
3. the actual lengths take the places of the rounded ones;
4. the short pieces go where they leave the least room (best fit).

A piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, stored
from .tokens import default_vocabulary, text_encoder

SMALL = 8
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 0,
                 vocabulary: str | None = None) -> DataFrame:
    """Each document's tokens, closed by ``end_id``, as pieces that fit a sequence.

    Documents longer than ``capacity`` are cut into full pieces with the rest
    first.  Null texts count as empty; a repeated row gives its pieces again.
    """
    vocabulary = vocabulary or default_vocabulary()

    def cut(batches):
        encoder = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(end_id))
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b]))
                         for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
            doc_ids, piece, *rest = zip(*rows) if rows else [()] * 5
            yield pa.record_batch(
                [pa.array(doc_ids, pa.int64()), pa.array(piece, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in rest)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def compose(sizes: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of ``sizes`` with the largest one in it that leaves least room.

    ``sizes`` maps a size to how many there are.  Sums that can be reached are
    the bits of one integer, kept per size to trace the best sum back.
    """
    largest = max(sizes)
    room = capacity - largest
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for size, n in sizes.items():
        before = reached
        for _ in range(min(n - (size == largest), room // size)):
            grown = reached | reached << size & within
            if grown == reached:
                break
            reached = grown
        steps.append((size, before))
        if reached >> room & 1:
            break
    best, chosen = reached.bit_length() - 1, {largest: 1}
    for size, before in reversed(steps):
        while not before >> best & 1:
            best -= size
            chosen[size] = chosen.get(size, 0) + 1
    return chosen


class Plan:
    """Places for the pieces of each length, in order of their rank.

    A run of places reads: from rank ``low`` on, ``each`` pieces of the length
    per sequence, side by side from ``offset``, in sequences from ``first`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int):
        self.capacity, self.sequences = capacity, 0
        self._runs: list[tuple[int, int, int, int, int]] = []
        self._used = dict.fromkeys(counts, 0)
        large = {n: c for n, c in counts.items() if n > capacity // SMALL}
        small = {n: c for n, c in counts.items() if n <= capacity // SMALL}
        gaps = self._place_large(large, groups)
        self._place_small(small, gaps)
        runs = np.array(sorted(self._runs), "i8").reshape(-1, 5).T
        self.length, self.low, self.each, self.first, self.offset = runs

    def _run(self, length: int, each: int, bins: int, first: int, offset: int) -> None:
        self._runs.append((length, self._used[length], each, first, offset))
        self._used[length] += each * bins

    def _place_large(self, counts: dict[int, int], groups: int) -> list[tuple[int, int, int]]:
        """Returns the sequences begun, as (room left, first, number of them)."""
        share = max(1, -(-sum(counts.values()) // groups))
        actual: dict[int, list[list[int]]] = {}
        taken = 0
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                if taken % share == 0:
                    top = length
                n = min(left, share - taken % share)
                actual.setdefault(top, []).append([length, n])
                taken, left = taken + n, left - n
        sizes = {top: sum(n for _, n in runs) for top, runs in actual.items()}
        gaps = []
        while sizes:
            chosen = compose(sizes, self.capacity)
            times = min(sizes[s] // m for s, m in chosen.items())
            for s, m in chosen.items():
                sizes[s] -= m * times
                if not sizes[s]:
                    del sizes[s]
            slots = [s for s, m in chosen.items() for _ in range(m)]
            while times:
                # Sequences whose slots hold the same actual lengths form one run.
                bins = min([times, *(actual[s][0][1] // m or 1 for s, m in chosen.items())])
                offset = 0
                for s in slots:
                    length = actual[s][0][0]
                    self._run(length, 1, bins, self.sequences, offset)
                    offset += length
                    actual[s][0][1] -= bins
                    if not actual[s][0][1]:
                        actual[s].pop(0)
                gaps.append((self.capacity - offset, self.sequences, bins))
                self.sequences += bins
                times -= bins
        return gaps

    def _place_small(self, counts: dict[int, int], gaps: list[tuple[int, int, int]]) -> None:
        gaps.sort()
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                at = bisect_left(gaps, (length,))
                if at == len(gaps):
                    bins = -(-left // (self.capacity // length))
                    insort(gaps, (self.capacity, self.sequences, bins))
                    self.sequences += bins
                    continue
                room, first, bins = gaps.pop(at)
                each = min(room // length, left)
                used = min(bins, left // each)
                self._run(length, each, used, first, self.capacity - room)
                insort(gaps, (room - each * length, first, used))
                if used < bins:
                    insort(gaps, (room, first + used, bins - used))
                left -= each * used

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the pieces of these lengths and ranks."""
        wide = np.int64(1) << 48
        at = np.searchsorted(self.length * wide + self.low, length * wide + rank, "right") - 1
        beyond = rank - self.low[at]
        return (self.first[at] + beyond // self.each[at],
                self.offset[at] + beyond % self.each[at] * length)


def pack(pieces: DataFrame, capacity: int = 2048, groups: int = 256,
         rows_per_rank: int = 2_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are filled from offset 0 without gaps.  ``pieces`` should be a
    stored table, since it is read three times.  Ranks within a length are
    counted in random parts of about ``rows_per_rank`` pieces, so a length that
    many copies share is spread over tasks.  An empty table gives no rows.
    """
    whole = (pieces.where(F.col("length") == capacity)
             .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(),
                           "offset": F.lit(0).cast("long")}))
    rest = pieces.where(F.col("length") < capacity)
    # One row per length: at most ``capacity`` of them reach the driver.
    counts = {r["length"]: r["count"] for r in rest.groupBy("length").count().collect()}
    plan = Plan(counts, capacity, groups)
    parts = max(1, max(counts.values(), default=0) // rows_per_rank)
    rest = rest.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    in_part = Window.partitionBy("length", "_part")
    earlier = Window.partitionBy("length").orderBy("_part")
    before = (rest.groupBy("length", "_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(earlier) - F.col("_n")).drop("_n"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        sequence, offset = plan.places(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = (rest.withColumn("_rank", F.row_number().over(in_part.orderBy("doc_id", "piece")))
              .join(before, ["length", "_part"])
              .withColumn("_place", place("length", F.col("_rank") - 1 + F.col("_before"))))
    placed = ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")
    return whole.unionByName(placed)


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` and place every piece; columns besides id and text are unused."""
    return pack(stored(token_pieces(docs, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"))
