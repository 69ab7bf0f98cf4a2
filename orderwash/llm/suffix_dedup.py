"""Remove long strings that an earlier document holds too.

Suffixes are sorted by hashes instead of letters: with polynomial hashes of all
prefixes of a text at hand, the hash of any piece takes one subtraction.  Only the
first ``length`` bytes of a suffix matter here, so one hash stands for each in the sort,
and neighbours with one hash are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.frames import saved
from orderwash.llm.words import PrefixHashes, lowest, mixed
from orderwash.session import conf_scope

#: Bytes of the short string by which longer ones find each other.
ANCHOR = 16
#: Bytes that are hashed at once, and bytes of text that one group of strings is made for.
CHUNK, GROUP = 1 << 20, 1 << 20
#: Passes over the documents, each with its share of the strings, so that the disk holds one share at a time.
PASSES = 2


def blocks(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, text, first start and number of starts for each run of strings with one anchor.

    A string's anchor is the lowest hash of the ANCHOR-byte pieces in it.  Equal strings have equal anchors.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(data) < length:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    ends = np.cumsum(sizes)
    anchors = lowest(PrefixHashes(data).of_all(ANCHOR), length - ANCHOR + 1)
    new = np.ones(len(data) + 1, bool)
    new[1:len(anchors)] = anchors[1:] != anchors[:-1]
    new[ends - sizes] = new[(ends - length + 1)[sizes >= length]] = True
    first = np.flatnonzero(new)
    first, count = first[:-1], np.diff(first)
    text = np.searchsorted(ends, first, "right")
    inside = first + length <= ends[text]
    first, text = first[inside], text[inside]
    return anchors[first], text, first - (ends - sizes)[text], count[inside]


def held_twice(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the key of each row has rows of more than one id."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(keys)])
    out = np.zeros(len(keys), bool)
    if len(keys):
        several = np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first)
        out[order] = np.repeat(several, np.diff(np.append(first, len(keys))))
    return out


def repeated_strings(ids: np.ndarray, starts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes, as ids, starts and ends, whose strings of ``length`` bytes a smaller id holds too.

    Pieces must come in the order of their ids.  The suffixes at all places where a string may start are sorted by the
    hash of their first ``length`` bytes.  Each is compared with the first of its equals in full.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[owner] + offset
    hashes = PrefixHashes(data).of_all(length)[places]
    order = np.argsort(hashes)
    new = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
    first = np.repeat(np.minimum.reduceat(order, new), np.diff(np.append(new, len(order))))
    later = ids[owner[order]] > ids[owner[first]]
    order, first = order[later], first[later]

    same = np.ones(len(order), bool)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    for at in range(0, len(order), 100_000):
        part = slice(at, at + 100_000)
        same[part] = (strings[places[order[part]]] == strings[places[first[part]]]).all(axis=1)
    covered = np.zeros(len(places), bool)
    covered[order[same]] = True
    for clash in np.unique(hashes[order[~same]]):  # different strings with one hash
        held: dict[bytes, int] = {}
        for i in np.flatnonzero(hashes == clash):
            covered[i] = held.setdefault(strings[places[i]].tobytes(), ids[owner[i]]) < ids[owner[i]]

    begin = covered & ~(np.concatenate([[False], covered[:-1]]) & (offset > 0))
    after = np.concatenate([covered[1:] & (offset[1:] > 0), [False]])
    a, b = np.flatnonzero(begin), np.flatnonzero(covered & ~after)
    return ids[owner[a]], starts[owner[a]] + offset[a], starts[owner[b]] + offset[b] + length


def repeated_spans(docs: DataFrame, length: int = 50, passes: int = PASSES) -> DataFrame:
    """``id``, ``start`` and ``end`` of bytes covered by strings that a smaller id holds too; spans may overlap.

    Strings meet by their anchors.  A run of neighbouring strings with one anchor
    travels as one piece of text.  A run that a smaller id in the same batch holds as a whole is settled on
    the spot, so that texts with very many copies don't pile up.  Where runs meet, those that are alone with their anchor
    are dropped and whole copies are settled first, so that only the edges of repeats are compared string by string.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // (GROUP * passes)

    def cut(part: int):
        def rows(texts: list[tuple[int, int, bytes]], seen: dict[bytes, int]) -> pa.RecordBatch:
            anchors, text, first, count = blocks([t[2] for t in texts], length)
            own = anchors % np.uint64(passes) == part
            anchors, text, first, sizes = anchors[own], text[own], first[own], count[own] + length - 1
            ids, begins = (np.array([t[k] for t in texts], np.int64)[text] for k in (0, 1))
            pieces = [texts[t][2][a:b] for t, a, b in zip(text.tolist(), first.tolist(), (first + sizes).tolist())]
            pieces = [None if seen.setdefault(piece, i) < i else piece for i, piece in zip(ids.tolist(), pieces)]
            return pa.RecordBatch.from_arrays(
                [pa.array((anchors // np.uint64(passes) % np.uint64(groups)).astype(np.int64)), pa.array(mixed(anchors).astype(np.int32)),
                 pa.array(ids), pa.array(begins + first), pa.array(sizes.astype(np.int32)), pa.array(pieces, pa.binary())],
                names=["group", "anchor", "id", "start", "size", "piece"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, held, seen = [], 0, {}
                for i, octets in sorted(zip(batch["id"].to_pylist(), batch["text"].to_pylist())):
                    for at in range(0, len(octets) - length + 1, CHUNK):
                        texts.append((i, at, octets[at:at + CHUNK + length - 1]))
                        held += len(texts[-1][2])
                        if held >= CHUNK:
                            yield rows(texts, seen)
                            texts, held = [], 0
                if texts:
                    yield rows(texts, seen)
        return run

    def compare(found: pa.Table) -> pa.Table:
        anchors, ids, starts, sizes = (found[c].to_numpy() for c in ("anchor", "id", "start", "size"))
        settled = found["piece"].is_null().to_numpy()
        open_ = np.flatnonzero(~settled)
        open_ = open_[held_twice(anchors[open_], ids[open_])]
        open_ = open_[np.argsort(ids[open_], kind="stable")]
        pieces, seen = found["piece"].take(pa.array(open_)).to_pylist(), {}
        copies = np.array([seen.setdefault(piece, i) < i for i, piece in zip(ids[open_].tolist(), pieces)], bool)
        settled[open_[copies]] = True
        edges = np.flatnonzero(~copies)
        edges = edges[held_twice(anchors[open_[edges]], ids[open_[edges]])]
        spans = [(ids[settled], starts[settled], starts[settled] + sizes[settled])]
        if len(edges):
            spans.append(repeated_strings(ids[open_[edges]], starts[open_[edges]], [pieces[i] for i in edges.tolist()], length))
        return pa.table([np.concatenate(column) for column in zip(*spans)], names=["id", "start", "end"])

    out = None
    octets = docs.select("id", F.col("text").cast("binary").alias("text"))
    # Each pass ends in written spans, after which nothing needs its shuffled pieces any more.
    with conf_scope(docs.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        for part in range(passes):
            pieces = octets.mapInArrow(cut(part), "group long, anchor int, id long, start long, size int, piece binary")
            spans = saved(pieces.groupBy("group").applyInArrow(compare, "id long, start long, end long"))
            out = spans if out is None else out.union(spans)
    return out


def remove_repeats(docs: DataFrame, length: int = 50, passes: int = PASSES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without the bytes covered by a ``length``-byte string that a smaller id holds too.

    Returns one row per input row: the id, ``n_bytes`` before, ``removed`` (an array of ``start`` and
    ``end``, which don't touch) and ``kept``, the remaining bytes in order.  All strings are judged on the texts as they
    came.  Null counts as empty.  Ids tell documents apart: repeats within one are no repeats, and a row without an id is left as it is.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = (repeated_spans(texts.where("id is not null"), length, passes).groupBy("id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, text, starts, ends in zip(batch["id"], batch["text"], batch["starts"], batch["ends"]):
                octets, removed, kept, at = text.encode("utf-8", "surrogatepass"), [], [], 0
                for a, b in sorted(zip(starts, ends)) if starts is not None else ():
                    if removed and a <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], int(b))
                    else:
                        removed.append({"start": int(a), "end": int(b)})
                for span in removed:
                    kept.append(octets[at:span["start"]])
                    at = span["end"]
                out.append((i, len(octets), removed, b"".join([*kept, octets[at:]])))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "removed", "kept"])

    return (texts.join(spans, "id", "left").mapInPandas(clean, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
            .withColumnRenamed("id", id_col))
