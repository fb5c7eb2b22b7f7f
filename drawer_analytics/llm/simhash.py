"""Group documents whose 64-bit SimHash fingerprints differ in few bits.

Fingerprints are cut into blocks.  With ``distance`` bits changed at most that
many blocks differ, so two close fingerprints agree in all the others.  They
meet under a key made of those blocks, where the remaining bits are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read, stored

FEW = 1 << 16
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    set_bits, n = np.zeros(64, "i8"), max(1, len(words) - shingle + 1)
    for start in range(0, n, FEW):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
             for i in range(start, min(n, start + FEW))), ">u8")
        set_bits += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row of ``docs``."""
    def scan(batches):
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], "u8")
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(bits.view("i8"))],
                                  ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, fingerprint long")


def block_masks(blocks: int, distance: int, within: int = ALL_BITS) -> list[int]:
    """Masks that keep all but ``distance`` of the blocks that the bits ``within`` form."""
    bits = [1 << i for i in range(64) if within >> i & 1]
    parts = [sum(bits[i * len(bits) // blocks: (i + 1) * len(bits) // blocks])
             for i in range(blocks)]
    return [sum(kept) for kept in combinations(parts, blocks - distance)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_block(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint of a block, the place of the smallest one reachable in it.

    A fingerprint found close to another leaves the search, so a group of near
    copies takes a few passes rather than one per pair.
    """
    root = np.arange(len(bits))
    left = root
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            close = np.bitwise_count(bits[left] ^ bits[reached.pop()]) <= distance
            found, left = left[close], left[~close]
            root[found] = start
            reached += found.tolist()
    return root


def fingerprint_links(nodes: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that join all ids whose fingerprints are close, directly or not.

    ``nodes`` holds distinct ``fingerprint`` values, each with an ``id``.  A key
    under which over ``FEW`` fingerprints meet is split by blocks of its free
    bits; two splits leave too few free bits for that many, so a task never
    holds more than ``FEW`` numbers.
    """
    schema = "a long, b long, id long, fingerprint long, mask long"

    def compare(batches):
        key, held = None, []

        def close_group():
            if len(held) < 2:
                return
            ids = np.array([h[0] for h in held])
            root = link_block(np.array([h[1] for h in held], "i8").view("u8"), distance)
            out.extend((a, b, None, None, None) for a, b in
                       zip(ids.tolist(), ids[root].tolist()) if a != b)

        for batch in batches:
            out = []
            for node, bits, mask, masked in zip(*(c.to_pylist() for c in batch.columns)):
                if (mask, masked) != key:
                    close_group()
                    key, held, crowded = (mask, masked), [], False
                if not crowded and len(held) == FEW:
                    out.extend((None, None, *h, mask) for h in held)
                    held, crowded = [], True
                if crowded:
                    out.append((None, None, node, bits, mask))
                else:
                    held.append((node, bits))
            yield _links_batch(out)
        out = []
        close_group()
        yield _links_batch(out)

    def meet(keyed):
        return stored(keyed.select("id", "fingerprint", "mask",
                                   F.col("fingerprint").bitwiseAND(F.col("mask")).alias("masked"))
                      .repartition("mask", "masked").sortWithinPartitions("mask", "masked")
                      .mapInArrow(compare, schema), "fingerprint-links")

    found = meet(nodes.withColumn("mask", F.explode(F.array(
        *(F.lit(signed(m)) for m in block_masks(blocks, distance))))))
    links = found.where("a is not null").select("a", "b")
    while crowded := [r["mask"] for r in
                      found.where("mask is not null").select("mask").distinct().collect()]:
        finer = F.create_map(*(x for m in crowded for x in (F.lit(m), F.array(*(
            F.lit(signed(m % (1 << 64) | k))
            for k in block_masks(blocks, distance, ALL_BITS ^ m % (1 << 64)))))))
        found = meet(found.where("mask is not null").select(
            "id", "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")))
        links = links.unionByName(found.where("a is not null").select("a", "b"))
    return links


def _links_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                           ["a", "b", "id", "fingerprint", "mask"])


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``distance`` bits.  Texts without words share fingerprint 0.  Rows
    with a null id are grouped too but never name a component; one of null ids
    alone is null.  Equal fingerprints are one node, so copies are never paired.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(nodes.where("id is not null"), distance))
    named = (nodes.join(groups, nodes.id == groups.node, "left")
             .select(F.col("fingerprint").alias("_bits"),
                     F.coalesce("component", "id").alias("component_id")))
    return marked.join(named, F.col("fingerprint") == F.col("_bits")).drop("_bits")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
