"""Put rows into storage shards by walking down a weighted tree.

Shards hang below racks, racks below regions.  At each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the row's key and the child's name,
and the lowest draw wins.  A child's draw doesn't depend on its siblings, so a
weight that grows pulls rows into that subtree only, one that shrinks pushes
rows out of it only, and all other rows stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import saved


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def layout(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards, filled region by region and rack by rack.

    When the last region is full, one more shard opens a region of its own and
    therefore takes rows only into itself.
    """
    return [Shard(i // (racks * per_rack), i // per_rack, i) for i in range(shards)]


def _draw(key: Column, level: str, child: Column, weight: Column) -> Column:
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child), 11) + 1) / F.lit(float(2**53))
    return -F.log(u) / weight


def _pick(key: Column, level: str, children: Column) -> Column:
    """Id of the child with the lowest draw; equal draws go to the smaller id."""
    draws = F.transform(children, lambda c: F.struct(
        _draw(key, level, c["id"], c["weight"]).alias("draw"), c["id"].alias("id")))
    return F.array_min(draws)["id"]


def _children(pairs: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight"))
                     for i, w in sorted(pairs.items())])


def _below(tree: list[Shard], parent: str, child: str) -> Column:
    """A map from each parent's id to its children and the weights they hold."""
    nodes: dict[int, dict[int, float]] = {}
    for leaf in tree:
        own = nodes.setdefault(getattr(leaf, parent), {})
        own[getattr(leaf, child)] = own.get(getattr(leaf, child), 0.0) + leaf.weight
    return F.create_map(*[x for i, pairs in sorted(nodes.items()) for x in (F.lit(i), _children(pairs))])


def place(rows: DataFrame, key: str, tree: list[Shard], prefix: str = "") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` (each with ``prefix``) to every row.

    Only the key and the tree decide.  Shards without weight get no rows.  Rows
    without a key share one shard.  Columns of the same names are replaced.
    """
    live = [leaf for leaf in tree if leaf.weight > 0]
    if not live:
        raise ValueError("no shard has any weight")
    regions: dict[int, float] = {}
    for leaf in live:
        regions[leaf.region] = regions.get(leaf.region, 0.0) + leaf.weight
    region, rack, shard = prefix + "region", prefix + "rack", prefix + "shard"
    k = F.col(key)
    return (rows.withColumn(region, _pick(k, "region", _children(regions)))
            .withColumn(rack, _pick(k, "rack", F.element_at(_below(live, "region", "rack"), F.col(region))))
            .withColumn(shard, _pick(k, "shard", F.element_at(_below(live, "rack", "shard"), F.col(rack)))))


def number_slots(rows: DataFrame, shard: str, order: list[str], blocks: int = 256) -> DataFrame:
    """Add ``slot``, counting the rows of each shard from 0 without gaps.

    Each shard is dealt into ``blocks`` by a hash of the ``order`` columns.  Rows
    are numbered within their block and start where the blocks before it end,
    so no task has to hold a whole shard.
    """
    dealt = saved(rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks))))
    counts = dealt.groupBy(shard, "_block").count()
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(shard).alias("_shard"), F.col("_block").alias("_at"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return (dealt.withColumn("_row", within)
            .join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_block") == F.col("_at")))
            .withColumn("slot", F.col("_start") + F.col("_row") - 1)
            .drop("_block", "_shard", "_at", "_start", "_row"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document goes among ``shards``, and where it would go with one more.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text plus
    16 for the row), ``text_crc32``, ``region``, ``rack``, ``shard``, ``slot``
    and ``grown_shard``.  A null text has no bytes.  Equal rows get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = place(place(rows, id_col, layout(shards)), id_col, layout(shards + 1), "grown_")
    return number_slots(rows.drop("grown_region", "grown_rack"), "shard", [id_col, "text_crc32", "size"])
