"""How much the words of sources differ, over the terms that enough documents of their language hold.

Terms that few documents hold are never counted one by one.  Documents are first counted for a hash of
each term, its key.  Only terms whose keys enough documents hold are then counted by name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import saved
from orderwash.llm.words import PrefixHashes, in_chunks, mixed

#: Letters are those of ASCII, in lower case, and all other characters above ASCII.  Everything else parts terms.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Bits of the filter that tells tasks which keys are frequent, 8 MB whatever the corpus.
FILTER_BITS = 2**26
#: Terms that a task adds up before it passes them on.
TALLIED = 400_000
#: Keys that a task holds before it passes them on.
KEYS_HELD = 4_000_000
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000


def _terms(text: bytes) -> list[bytes]:
    return text.translate(_LOWER).split()


def _keys(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each term of lower-case text with spaces between terms, and where it starts."""
    octets = np.frombuffer(b" " + data + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(octets != 32)) + 1
    return PrefixHashes(octets).of(edges[::2], edges[1::2]) >> np.uint64(64 - bits), edges[::2] - 1


def _in_lang(keys: np.ndarray, lang: np.ndarray | int, bits: int) -> np.ndarray:
    return (mixed(keys + np.uint64(1) + (np.asarray(lang, np.uint64) << np.uint64(32))) >> np.uint64(64 - bits)).view(np.int64)


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def frequent_keys(docs: DataFrame, least_docs: int, bits: int = 64) -> DataFrame:
    """``key`` of all terms of a language that at least ``least_docs`` documents of it hold, and perhaps of a few others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            langs = np.array([crc32(lang.encode()) for lang in batch["lang"].to_pylist()], np.uint64)
            for at, texts in in_chunks(batch["text"].to_pylist(), b""):
                keys, starts = _keys(b" ".join(texts).translate(_LOWER), bits)
                doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
                keys = _in_lang(keys, langs[at + doc], bits)
                order = np.argsort(keys, kind="stable")
                keys, doc = keys[order], doc[order]
                once = np.concatenate([[True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])])[:len(keys)]
                found.append(_sums(keys[once], np.ones(once.sum(), np.int64)))
                held += len(found[-1][0])
                if held > KEYS_HELD:
                    found = [_sums(*map(np.concatenate, zip(*found)))]
                    held = len(found[0][0])
                    if held > KEYS_HELD // 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, found[0])], names=["key", "docs"])
                        found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _sums(*map(np.concatenate, zip(*found))))], names=["key", "docs"])

    rows = docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(counted, "key long, docs long")
    return rows.groupBy("key").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("key")


class TermFilter:
    """A fixed number of bits that are set where a term of a language may have its key in a table; it never misses one."""

    def __init__(self, table: DataFrame, bits: int = 64):
        self.key_bits = bits
        place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
        blocks = table.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        marks = bytearray(FILTER_BITS // 8)
        for block, part in blocks.toLocalIterator():
            marks[(block - 1) * len(part):block * len(part)] = part
        self.marks = bytes(marks)

    def select(self, lang: str, terms: Iterable[bytes]) -> list[bytes]:
        """The terms whose keys may be in the table."""
        terms = list(terms)
        place = _in_lang(_keys(b" ".join(terms), self.key_bits)[0], crc32(lang.encode()), self.key_bits) & (FILTER_BITS - 1)
        return list(compress(terms, (np.frombuffer(self.marks, np.uint8)[place >> 3] >> (place & 7) & 1).tolist()))


def count_terms(docs: DataFrame, wanted: TermFilter, once: bool = False) -> DataFrame:
    """``n``, how often each ``lang`` and ``source`` has each term that the filter lets through, or in how many documents if ``once``."""
    names = ["lang", "source", "term", "n"]

    def tallies(found: dict[tuple[str, str], Counter]) -> pa.RecordBatch:
        langs, sources, terms, counts = [], [], [], []
        for (lang, source), counter in found.items():
            some = wanted.select(lang, counter)
            langs += [lang] * len(some)
            sources += [source] * len(some)
            terms += some
            counts += map(counter.__getitem__, some)
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()), pa.array(counts, pa.int64())], names=names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                found[lang, source].update(set(_terms(text)) if once else _terms(text))
            if sum(map(len, found.values())) > TALLIED:
                yield tallies(found)
                found.clear()
        yield tallies(found)

    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(counted, "lang string, source string, term binary, n long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def frequent_terms(docs: DataFrame, counts: DataFrame, frequent: DataFrame, least_docs: int, bits: int = 64) -> DataFrame:
    """``lang`` and ``term`` of all terms that at least ``least_docs`` documents of the language hold.

    ``counts`` has all terms whose keys are ``frequent``.  A key that belongs to one term only tells how many documents
    hold it.  Terms that share a key are counted by themselves.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([crc32(lang.encode()) for lang in batch["lang"].to_pylist()], np.uint64)
            keys = _in_lang(_keys(b" ".join(batch["term"].to_pylist()), bits)[0], langs, bits)
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["term"], pa.array(keys)], names=["lang", "term", "key"])

    terms = counts.select("lang", "term").distinct().mapInArrow(keyed, "lang string, term binary, key long")
    terms = saved(terms.join(frequent, "key", "left_semi").withColumn("sharing", F.count("*").over(Window.partitionBy("key"))))
    kept, shared = terms.where("sharing = 1").select("lang", "term"), terms.where("sharing > 1")
    if shared.isEmpty():
        return kept
    held = count_terms(docs, TermFilter(shared, bits), once=True).groupBy("lang", "term").agg(F.sum("n").alias("docs"))
    return kept.union(held.where(F.col("docs") >= least_docs).join(shared, ["lang", "term"], "left_semi").select("lang", "term"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 plus the smoothed share of a term, in whole parts of UNIT."""
    part = (count + 5).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", part, (total + 5 * terms).cast("decimal(38,0)"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, key_bits: int = 64) -> DataFrame:
    """How far each source of a language is from each other one, and the terms that set it apart from its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the item is another source, and the
    value sums the differences of all terms' shares.  In part ``term`` it is one of the ``top_terms`` terms whose share is
    furthest above that in the whole language.  Null languages, sources and texts count as empty ones; each row is a document.
    The documents are read several times, so they should come from a table.  With fewer ``key_bits``, more terms share a key; the result is the same.

    Sources are compared in blocks of terms, with a task's memory bounded by the square of a language's sources, as its result is.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    frequent = saved(frequent_keys(docs, least_docs, key_bits))
    counts = saved(count_terms(docs, TermFilter(frequent, key_bits)))
    kept = saved(frequent_terms(docs, counts, frequent, least_docs, key_bits))
    counts = counts.join(kept, ["lang", "term"], "left_semi")
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct()
    groups = saved(groups.join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0, ["total", "terms"]))

    in_lang = Window.partitionBy("lang", "term")
    shares = (counts.withColumn("all", F.sum("n").over(in_lang)).join(groups, ["lang", "source"])
              .join(groups.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
              .select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                      _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual")))
    telling = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                                   (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    # A term that a source lacks has the same share as all others that it lacks.
    rare = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    members = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", rare.alias("rare")))).alias("m"))
    of_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("has")).drop("term")
    rows = of_term.join(members, "lang").select("lang", F.col("m.source").alias("sources"), F.col("m.rare").alias("rare"),
                                                F.col("has.source").alias("in"), F.col("has.share").alias("shares"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, names = {}, {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                if lang not in names:
                    names[lang] = part["sources"].iloc[0]
                    sums[lang] = np.zeros((len(names[lang]),) * 2, np.int64)
                place = {source: i for i, source in enumerate(names[lang])}
                table = np.stack(part["rare"].to_list())
                for row, sources, shares in zip(table, part["in"], part["shares"]):
                    row[[place[s] for s in sources]] = shares
                for i in range(len(place)):
                    sums[lang][i] += abs(table - table[:, i:i + 1]).sum(0)
        for lang, total in sums.items():
            for i, source in enumerate(names[lang]):
                yield pd.DataFrame({"lang": lang, "source": source, "item": names[lang], "value": total[i]})

    distances = rows.mapInPandas(compared, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(telling)
