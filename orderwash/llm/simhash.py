"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.components import connected_components
from orderwash.llm.frames import saved

SEED = 42
#: Most fingerprints that are compared with each other in one bucket; fuller buckets go by midpoints.
BUCKET = 20_000


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lowered, words end at ASCII white space, and each run of ``words`` words
    counts as often as it occurs (a shorter text as a whole).  A bit is set if
    it is set in more than half of the hashes.  Without words all bits are 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    n = max(1, len(parts) - words + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        octets = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, fingerprint long")


def _block_masks(blocks: int, distance: int) -> list[int]:
    """Masks that keep all but ``distance`` of the blocks, as signed numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(each, blocks - distance)]


def _blocks_for(count: int, distance: int) -> int:
    """Fewest blocks whose buckets hold about one unrelated fingerprint each at most."""
    return next((b for b in range(distance + 2, 65) if 2 ** ((b - distance) * (64 // b)) >= count), 64)


def _links_in_bucket(found: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all close pairs of a bucket do, one for each at most."""
    left = np.unique(found)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            a = queue.pop()
            near = np.bitwise_count((left ^ a).view(np.uint64)) <= distance
            if near.any():
                queue.extend(left[near])
                yield from ((int(a), int(b)) for b in left[near])
                left = left[~near]


def close_links(prints: DataFrame, distance: int, bucket: int = BUCKET) -> DataFrame:
    """Links between distinct ``fingerprint`` values that join all pairs up to ``distance`` bits apart.

    Two such values agree in all but ``distance`` of the blocks that they are split into, so they
    meet in a bucket of at least one choice of blocks, and are compared there.
    A value in a bucket with more than ``bucket`` others is compared by midpoints
    instead: two values are close just if some value is within half the distance of
    both (rounded up for the lower one), so each is listed under all values that near, in a number of rows that doesn't
    depend on the size of the bucket.
    """
    prints = saved(prints.select("fingerprint").distinct())
    masks = _block_masks(_blocks_for(prints.count(), distance), distance)
    keys = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bits"))
    sizes = keys.groupBy("choice", "bits").count().where("count > 1")
    shared = saved(keys.join(sizes, ["choice", "bits"]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for found in batch["found"] for x in _links_in_bucket(found, distance)], columns=["a", "b"], dtype="int64")

    small = (shared.where(F.col("count") <= bucket).groupBy("choice", "bits")
             .agg(F.collect_list("fingerprint").alias("found")).select("found").mapInPandas(compare, "a long, b long"))

    def around(most: int) -> list[int]:
        return [sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(64), n)]

    def midpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Both halves are listed; for an odd distance one of the two values may be a bit further from the middle.
        near, far = (np.array(around(n), np.uint64).view(np.int64) for n in (distance // 2, distance - distance // 2))
        for batch in batches:
            for value in batch["fingerprint"]:
                yield pd.DataFrame({"middle": value ^ far, "near": np.isin(far, near), "a": value})

    crowded = shared.where(F.col("count") > bucket).select("fingerprint").distinct()
    middle = Window.partitionBy("middle")
    large = (crowded.mapInPandas(midpoints, "middle long, near boolean, a long")
             .withColumn("b", F.min(F.when(F.col("near"), F.col("a"))).over(middle)).where("a != b").select("a", "b"))
    return small.union(large)


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, bucket: int = BUCKET,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by fingerprints up to ``distance`` bits apart.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links lead to.  Texts
    without words have fingerprint 0 and are linked like any other.  Equal
    fingerprints are compared once, however many documents have them.
    """
    rows = saved(fingerprints(docs, words, id_col, text_col))
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    joined = connected_components(close_links(prints, distance, bucket))
    prints = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = prints.groupBy("component").agg(F.min("first").alias("component_id"))
    prints = prints.select("fingerprint", "component").join(firsts, "component")
    return (rows.join(prints, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
