"""Find documents that contain items of a benchmark."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.words import in_chunks, run_hashes, split_words, word_hashes

#: Bytes of benchmark text that are sent to every task at once; more goes in several passes.
AT_ONCE = 16_000_000


def shingles(text: str, words: int) -> set[str]:
    parts = split_words(text)
    return {" ".join(parts[i:i + words]) for i in range(len(parts) - words + 1)}


def signature(hashes: np.ndarray, containment: float) -> np.ndarray:
    """The smallest hashes of an item, enough that a text holding ``containment`` of all holds one of them."""
    return np.unique(hashes)[: max(0, _may_miss(len(np.unique(hashes)), containment) + 1)]


def _may_miss(size: int, containment: float) -> int:
    return size - math.ceil(size * containment - 1e-9)


class _SizeClass:
    """Signatures of items of about one size in one sorted array, ready to be looked up."""

    def __init__(self, signatures: list[tuple[int, np.ndarray]]):
        hashes = np.concatenate([x for _, x in signatures])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], np.repeat([i for i, _ in signatures], [len(x) for _, x in signatures])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Place of the hash and number of the item for every hash that is in a signature."""
        places = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.hashes, hashes[places], side) for side in ("left", "right"))
        for place, a, b in zip(places[low < high], low[low < high], high[low < high]):
            for item in self.owner[a:b]:
                yield int(place), int(item)


class _Items:
    """Items by size: each class holds those with up to twice as many runs as the one before."""

    def __init__(self, rows: list[tuple[int, str]], words: int, least_words: int, containment: float):
        self.ids, self.texts = [i for i, _ in rows], [t for _, t in rows]
        self.run_length = []
        sizes = defaultdict(list)
        for n, text in enumerate(self.texts):
            own = word_hashes([text])[0]
            length = min(words, len(own))
            self.run_length.append(length)
            if length >= min(words, least_words):
                runs = np.unique(run_hashes(own, length))
                sizes[length, len(runs).bit_length()].append((n, signature(runs, containment)))
        self.classes = defaultdict(list)
        for (length, _), signatures in sorted(sizes.items()):
            self.classes[length].append(_SizeClass(signatures))

    def candidates(self, word_hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Place and number of the item for every run of words that is in an item's signature."""
        for length, classes in self.classes.items():
            runs = run_hashes(word_hashes, length)
            for one in classes:
                yield from one.candidates(runs)


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8, at_once: int = AT_ONCE, least_words: int = 3,
                    id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    Items are short and documents may be very long, so the share counts against the item's distinct runs of
    ``words`` words alone.  Items are partitioned by that number, and each size class has its own lookup table.  An item of
    n runs may miss some of them; its MinHash signature has one more than that of its smallest
    hashes, so that every document to be found holds one of the signature, however long it is.
    Documents that do are checked by comparing the runs as text.

    Returns the document's id, the item's id, ``shared`` and ``containment``, a row for each pair.
    Items with fewer than ``words`` words must be held as a whole; those with fewer than ``least_words``
    can't be told from common phrases and match nothing.  In scripts without spaces each character is a word.  Null texts count as empty.  The documents are read once for each ``at_once`` bytes of items.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t")).where("t is not null").distinct()
    passes = 1 + (rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // at_once
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item long, shared long, containment double"

    def search(part: int) -> DataFrame:
        own = rows.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == part).collect()
        sent = spark.sparkContext.broadcast(_Items([(r.i, r.t) for r in own], words, least_words, containment))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = sent.value
            for batch in batches:
                found = []
                for at, part_texts in in_chunks(batch["text"].tolist()):
                    hashes, starts = word_hashes(part_texts)
                    pairs = defaultdict(set)
                    for place, item in known.candidates(hashes):
                        pairs[int(np.searchsorted(starts, place, "right")) - 1].add(item)
                    for n, wanted in pairs.items():
                        of_text = {length: shingles(part_texts[n], length) for length in {known.run_length[item] for item in wanted}}
                        for item in wanted:
                            length = known.run_length[item]
                            of_item = shingles(known.texts[item], length)
                            shared = len(of_item & of_text[length])
                            if of_item and len(of_item) - shared <= _may_miss(len(of_item), containment):
                                found.append((batch["id"].iloc[at + n], known.ids[item], shared, shared / len(of_item)))
                yield pd.DataFrame(found, columns=["id", "item", "shared", "containment"])

        return texts.mapInPandas(run, schema)

    result = search(0)
    for part in range(1, passes):
        result = result.union(search(part))
    return result.select(F.col("id").alias(id_col), F.col("item").alias(item_id), "shared", "containment")
