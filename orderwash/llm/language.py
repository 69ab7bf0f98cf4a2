"""Tell the language of a text by comparing long random vectors.

Every letter has a random vector of signs.  A run of three letters is the
product of their vectors, each shifted by its place in the run.  A text is the
sum of its runs, a language the sum of its texts, and the language whose vector
has the smallest angle to the text's is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH, RUN = 1024, 3
#: Most texts that each language's vector is made of.
TRAIN_TEXTS = 1000
#: Characters of a text that are counted at once.
PART = 1_000_000
_NOT_LETTERS = regex.compile(r"\P{L}+")


@lru_cache(maxsize=1 << 14)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, WIDTH, dtype=np.int8) * 2 - 1


class _RunVectors:
    """Vectors of runs that were met so far, in one table that is begun anew when it is full."""

    def __init__(self, rows: int = 1 << 15):
        self.table, self.places = np.empty((rows, WIDTH), np.int8), {}

    def of(self, runs: list[int]) -> np.ndarray:
        if len(self.places) + len(runs) > len(self.table):
            self.__init__(max(len(self.table), 2 * len(runs)))
        for run in runs:
            if run not in self.places:
                row = self.places[run] = len(self.places)
                letters = (_letter(run >> (21 * place) & 0x1FFFFF) for place in range(RUN))
                self.table[row] = np.prod([np.roll(v, place) for place, v in enumerate(letters)], axis=0, dtype=np.int8)
        return self.table[[self.places[run] for run in runs]]


_vectors = _RunVectors()


def text_vector(text: str | None) -> np.ndarray | None:
    """Sum of the vectors of all runs of three letters; words are parted by one space.  None without letters."""
    counts: dict[int, int] = {}
    text = text or ""
    for at in range(0, len(text), PART):
        letters = _NOT_LETTERS.sub(" ", text[max(0, at - RUN + 1):at + PART].lower()).strip()
        if letters:
            codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            runs, n = np.unique(codes[:-2] | codes[1:-1] << 21 | codes[2:] << 42, return_counts=True)
            for run, times in zip(runs.tolist(), n.tolist()):
                counts[run] = counts.get(run, 0) + times
    if not counts:
        return None
    # Frequent runs would drown the others, so they count by their root.
    return np.sqrt(np.fromiter(counts.values(), np.float32, len(counts))) @ _vectors.of(list(counts)).astype(np.float32)


def prototypes(docs: DataFrame, train_texts: int = TRAIN_TEXTS) -> dict[str, np.ndarray]:
    """A vector for each language of ``lang``, from at most ``train_texts`` texts of each.

    ``docs`` has ``id``, ``text`` and ``lang``.  The texts are drawn by a hash of the id.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                vector = text_vector(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector / np.linalg.norm(vector).clip(1e-9)
        yield pd.DataFrame([(lang, i, float(x)) for lang, v in sums.items() for i, x in enumerate(v)], columns=["lang", "i", "x"])

    known = docs.where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    # Draws are even, so the lowest of a language lie below a bound that follows from its size; only those are ranked, however
    # many tasks have texts of it.
    drawn = known.select("lang", "id", F.xxhash64("id").alias("draw"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    # One row for each language, of which the result holds a whole vector, so that all other draws are dropped before the shuffle.
    low = drawn.join(F.broadcast(sizes), "lang").where((F.col("draw") / F.lit(2.0**64) + 0.5) * F.col("n") <= 2 * train_texts + 100)
    chosen = low.withColumn("rank", rank).where(F.col("rank") <= train_texts)
    # At most train_texts ids of each language, so that the texts stay where they are.
    sums = (known.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"], "left_semi").select("lang", "text")
            .mapInPandas(bundle, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x")))
    found: dict[str, np.ndarray] = {}
    for r in sums.toLocalIterator():
        found.setdefault(r.lang, np.zeros(WIDTH))[r.i] = r.x
    return {lang: v / np.linalg.norm(v).clip(1e-9) for lang, v in sorted(found.items())}


def identify_languages(docs: DataFrame, learn_from: Column | None = None, train_texts: int = TRAIN_TEXTS,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every text, learned from the rows where ``learn_from`` holds (all by default).

    Returns one row per input row: the id, ``lang_pred`` and ``score``, the cosine (0 where negative).  Texts that are null or have
    no letter get ``und`` and 0, as do all texts if no language could be learned.  Equal
    cosines go to the language that is first in code point order.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       (F.lit(True) if learn_from is None else learn_from).alias("_learn"))
    known = prototypes(rows.where("_learn").drop("_learn"), train_texts)
    names, vectors = list(known), np.array(list(known.values()))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                vector = text_vector(text) if names else None
                if vector is None:
                    out.append(("und", 0.0))
                    continue
                cosines = vectors @ vector / np.linalg.norm(vector).clip(1e-9)
                best = int(cosines.argmax())
                out.append((names[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [x[0] for x in out], "score": np.array([x[1] for x in out], float)})

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.select("id", "text").mapInPandas(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
