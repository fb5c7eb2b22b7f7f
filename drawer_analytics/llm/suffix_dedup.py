"""Cut byte passages of some length that occur anywhere else in the corpus.

A suffix array of every position would be many times the corpus, so it is
sampled: of each stretch of ``WINDOW`` positions, the one whose next eight bytes
hash lowest is kept.  The choice depends on nearby bytes alone, so equal
passages keep the same positions.  Suffixes are ordered by the hash of their
first bytes, since only equal ones have to meet.

New batches of documents become sorted arrays of their own.  Each is scanned
side by side with the arrays already there, which finds the suffixes it shares
with them.  Then, as in a binary counter, two arrays of equal rank are merged into
one of the next rank, so a corpus of n batches is held in about log n arrays.

All starts of a passage that share a sampled suffix form a run.  Runs whose whole
text occurs twice are settled at once.  Where runs share the suffix but differ
further out, parts of ``PART`` starts are compared in the same way, and only
those that differ again start by start.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, closing
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawer_analytics.session import held

from .tables import read, stored

WINDOW = 256
LOW = np.uint64((1 << 32) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
STRETCH = 1 << 20
PART = 16
PLACE = "text_key long, low int, high int, suffix int"


def sampled_runs(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs (``low``, ``high``, ``suffix``) of the starts of all passages in ``data``.

    The passages that start from ``low`` to ``high`` all hold the sampled position
    ``suffix`` and the ``length - WINDOW + 1`` bytes from there.
    """
    for base in range(0, len(data) - length + 1, STRETCH):
        starts = min(STRETCH, len(data) - length + 1 - base)
        n = starts + WINDOW - 1
        words = np.ndarray((n,), "<u8", data, base, (1,))
        # Hash above, position below and reversed: the last of equal hashes is the lowest.
        lowest = words * MIX & ~LOW | LOW - np.arange(n, dtype="u8")
        width = 1
        while width < WINDOW:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        cuts = np.flatnonzero(np.diff(lowest)) + 1
        lows = np.concatenate([[0], cuts])
        suffixes = LOW - (lowest[lows] & LOW)
        yield from zip((base + lows).tolist(), (base + np.append(cuts, starts) - 1).tolist(),
                       (base + suffixes.astype("i8")).tolist())


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data)


def _table(hashes: dict[str, list[int]], places: list[tuple], **more: pa.Array) -> pa.RecordBatch:
    """Columns of unsigned hashes and of places (text key, low, high, suffix)."""
    columns = {name: pa.array(np.array(values, "u8").view("i8")) for name, values in hashes.items()}
    key, *at = zip(*places) if places else [()] * 4
    columns["text_key"] = pa.array(key, pa.int64())
    columns |= {n: pa.array(v, pa.int32()) for n, v in zip(("low", "high", "suffix"), at)}
    return pa.RecordBatch.from_pydict(columns | more)


def suffix_array(texts: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes of ``texts`` (``text_key``, ``text``) with their runs, in order."""
    def sample(batches):
        for batch in batches:
            near, run, places = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                for low, high, at in sampled_runs(data, length):
                    near.append(_hash(data[at:at + length - WINDOW + 1]))
                    run.append(_hash(data[low:high + length]))
                    places.append((key, low, high, at))
            yield _table({"near": near, "whole": run}, places)

    return texts.mapInArrow(sample, f"near long, whole long, {PLACE}").sortWithinPartitions(
        "near", "whole")


def settle(rows: DataFrame, *shared: str) -> tuple[DataFrame, DataFrame]:
    """Split rows with equal ``shared`` hashes by whether their ``whole`` text recurs.

    Returns the ranges of starts that are repeated, and the places still open:
    where texts differ and one is single, one place of each text.
    """
    text = [*shared, "whole"]
    # Stored tables on both sides let Spark split a join at a text with very many places.
    kinds = stored(rows.groupBy(text).agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "low", "high", "suffix")).alias("one")),
        "text-kinds")
    repeated = rows.join(kinds.where("n > 1").select(text), text).select("text_key", "low", "high")
    mixed = (kinds.groupBy(*shared).agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1").select(*shared))
    return repeated, kinds.join(mixed, [*shared]).select("near", "one.*")


class SuffixIndex:
    """Suffix arrays of the documents seen so far, in levels of doubling size.

    ``close`` removes the arrays; results of ``repeated_starts`` stay readable.
    """

    def __init__(self, length: int = 400):
        self.length = length
        self.levels: list[tuple[DataFrame, ExitStack] | None] = []
        self.matches: list[DataFrame] = []

    def add(self, texts: DataFrame) -> None:
        """Index a batch (``text_key``, ``text``); batches should be of similar size."""
        array = _held_array(suffix_array(texts, self.length))
        self.matches.append(stored(self._matches(array[0]), "matched-suffixes"))
        rank = 0
        while rank < len(self.levels) and (equal := self.levels[rank]) is not None:
            # Places break ties, so a suffix found very often spreads over several tasks.
            merged = _held_array(array[0].unionByName(equal[0])
                                 .repartitionByRange("near", "whole", "text_key", "low")
                                 .sortWithinPartitions("near", "whole"))
            array[1].close()
            equal[1].close()
            self.levels[rank] = None
            array, rank = merged, rank + 1
        self.levels[rank:rank + 1] = [array]

    def _matches(self, array: DataFrame) -> DataFrame:
        """``near`` of the suffixes that ``array`` holds twice or shares with a level."""
        found, scan = F.col("n") > 1, array.groupBy("near").agg(F.count("*").alias("n"))
        for rank, level in enumerate(self.levels):
            if level is not None:
                # Each side has a suffix once, so the scan meets no crowded key.
                own = level[0].groupBy("near").agg(F.count("*").alias(f"n_{rank}"))
                scan = scan.join(own.hint("merge"), "near", "left")
                found |= F.col(f"n_{rank}").isNotNull()
        return scan.where(found).select("near")

    def suffixes(self) -> DataFrame:
        first, *others = (level[0] for level in self.levels if level is not None)
        for level in others:
            first = first.unionByName(level)
        return first

    def close(self) -> None:
        for level in self.levels:
            if level is not None:
                level[1].close()
        self.levels, self.matches = [], []

    def repeated_starts(self, texts: DataFrame) -> DataFrame:
        """Where passages start that occur elsewhere: ``text_key``, ``low`` to ``high``.

        ``texts`` holds all documents that were added.
        """
        length = self.length
        shared = self.matches[0]
        for more in self.matches[1:]:
            shared = shared.unionByName(more)
        shared = stored(shared.distinct(), "shared-keys")
        whole, unsettled = settle(stored(self.suffixes().join(shared, "near"), "shared-suffixes"),
                                  "near")

        def cut_out(batches):
            for batch in batches:
                near, places, found = [], [], []
                for key, text, runs in zip(*(batch.column(i) for i in range(3))):
                    if runs.is_valid:
                        data = text.as_py().encode()
                        for run in runs.as_py():
                            low, high = run["low"], run["high"]
                            near.append(run["near"] % (1 << 64))
                            places.append((key.as_py(), low, high, run["suffix"]))
                            found.append(data[low:high + length])
                yield _table({"near": near}, places, found=pa.array(found, pa.binary()))

        def parts(batches):
            for near, (key, low, high, at), found in _places(batches):
                for first in range(at - (at - low) // PART * PART, high + PART, PART):
                    # ``first`` is the last start that the part can hold.
                    a, b = max(low, first - PART + 1), min(high, first)
                    core = found[first - low:first - PART + 1 + length - low]
                    yield (near, _hash(core), _hash(found[a - low:b + length - low])), (key, a, b, at)

        def starts(batches):
            for near, (key, low, high, at), found in _places(batches):
                for i in range(high - low + 1):
                    yield (near, _hash(found[i:i + length])), (key, low + i, low + i, at)

        runs = unsettled.groupBy("text_key").agg(
            F.collect_list(F.struct("near", "low", "high", "suffix")).alias("runs"))
        texts_of_runs = stored(_with(texts, runs).mapInArrow(
            cut_out, f"near long, {PLACE}, found binary"), "open-runs")
        some, unsettled = settle(stored(_hashed(texts_of_runs, parts, "near", "core", "whole"),
                                        "run-parts"), "near", "core")
        inside = F.col("p.low").between(F.col("r.low"), F.col("r.high"))
        texts_of_parts = unsettled.alias("p").join(
            texts_of_runs.alias("r"), (F.col("p.text_key") == F.col("r.text_key"))
            & (F.col("p.suffix") == F.col("r.suffix")) & inside).select(
            "p.*", F.substring("r.found", F.col("p.low") - F.col("r.low") + 1,
                               F.col("p.high") - F.col("p.low") + length).alias("found"))
        single, _ = settle(stored(_hashed(texts_of_parts, starts, "near", "whole"),
                                  "single-starts"), "near")
        return whole.unionByName(some).unionByName(single)


def _held_array(array: DataFrame) -> tuple[DataFrame, ExitStack]:
    """``array`` as a stored table, and what removes its files when closed."""
    files = ExitStack()
    return files.enter_context(held(array, "suffixes")), files


def _places(batches) -> Iterator[tuple[int, tuple[int, int, int, int], bytes]]:
    for batch in batches:
        near, *place, found = (c.to_pylist() for c in batch.columns)
        yield from zip((n % (1 << 64) for n in near), zip(*place), found)


def _hashed(found: DataFrame, split, *names: str) -> DataFrame:
    """Rows of hashes and places that ``split`` makes of texts, a bounded number at a time."""
    def scan(batches):
        for rows in batched(split(batches), 100_000):
            hashes, places = zip(*rows)
            yield _table(dict(zip(names, zip(*hashes))), places)

    return found.select("near", "text_key", "low", "high", "suffix", "found").mapInArrow(
        scan, ", ".join(f"{n} long" for n in names) + f", {PLACE}")


def _with(texts: DataFrame, found: DataFrame) -> DataFrame:
    return texts.join(found, "text_key", "left")


def cut_repeats(docs: DataFrame, length: int = 400, batches: int = 1) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    Every byte inside a passage of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed; texts are judged as given.
    ``kept`` is binary, as a cut may fall inside a character.  A null text is
    empty.  A repeated row is a copy, so both lose all that is long enough.
    Other columns stay, save any named like the four added ones.  The result is the
    same for any number of ``batches`` in which the texts are indexed.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    # Rows are told apart by id and text together, as ids may repeat.
    key = F.xxhash64("doc_id", "text").alias("text_key")
    texts = docs.select(key, "text")
    with closing(SuffixIndex(length)) as index:
        for batch in range(batches):
            index.add(texts.where(F.pmod("text_key", F.lit(batches)) == batch))
        starts = index.repeated_starts(texts).groupBy("text_key").agg(
            F.collect_list(F.struct("low", "high")).alias("_starts"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts, starts):
        import pandas as pd

        rows = []
        for text, found in zip(texts, starts):
            data, parts, at, spans = (text or "").encode(), [], 0, 0
            for low, high in sorted((s["low"], s["high"] + length) for s in found) \
                    if found is not None else ():
                if low > at or not spans:
                    parts.append(data[at:low])
                    spans += 1
                at = max(at, high)
            parts.append(data[at:])
            kept = b"".join(parts)
            rows.append((len(data), len(data) - len(kept), spans, kept))
        return pd.DataFrame(rows, columns=list(added))

    own = [c for c in docs.columns if c not in added]
    rows = docs.select(key, F.struct(*own).alias("_row"))
    return _with(rows, starts).withColumn("_cut", cut("_row.text", "_starts")).select(
        "_row.*", "_cut.*")


def unique_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without passages of 400 bytes found elsewhere.

    The corpus is indexed in three batches, so that two arrays are merged and the
    last batch is scanned against a larger one.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, batches=3).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                    F.sha2("kept", 256).alias("kept_sha256"))
