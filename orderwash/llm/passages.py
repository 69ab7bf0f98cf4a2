"""Find passages that repeat nearly word for word across documents.

Under a hash function, all stretches of a text whose lowest token hash is at one
token make up a compact window: they start between its left end and that token, and end
between the token and its right end.  Two stretches with much the same tokens share their lowest one
for most hash functions, so repeated passages lie in windows that meet by several hashes.
Tokens are runs of five words; where a script has no spaces, each character is a word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import saved, scratch_table
from orderwash.llm.words import in_chunks, lowest, mixed, run_hashes, word_hashes
from orderwash.session import conf_scope

#: Tokens of one text whose windows are found together; longer texts are cut, with some overlap.
STEP = 100_000


def _first_lower(values: np.ndarray, step: int, or_equal: bool) -> np.ndarray:
    """Index of the next lower value for each value, forwards or backwards; zeros, which must stand at both ends, stop all searches.

    What a value has passed is higher than it, so whoever passes that value may jump to where it has got to.
    """
    at = (np.arange(len(values)) + step).clip(0, len(values) - 1)
    passes = np.greater if or_equal else np.greater_equal
    open_ = np.flatnonzero(values)
    while len(open_ := open_[passes(values[at[open_]], values[open_])]):
        at[open_] = at[at[open_]]
    return at


def compact_windows(hashes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left ends, lowest tokens and right ends of the windows that hold a stretch of ``shortest`` tokens.

    ``hashes`` begins and ends with a zero; zeros are borders that no window crosses.
    The windows are the nodes of the Cartesian tree over the hashes.  A node's window lies in its
    parent's, so the tree of those that are wide enough can be built from the tokens that are the lowest of some stretch
    of ``shortest``, without the others.
    """
    floor = np.pad(~lowest(hashes, shortest), shortest - 1, constant_values=np.uint64(2**64 - 1))
    places = np.flatnonzero((hashes == ~lowest(floor, shortest)) | (hashes == 0))
    values = hashes[places]
    left, right = places[_first_lower(values, -1, True)] + 1, places[_first_lower(values, 1, False)] - 1
    real = values > 0
    return left[real], places[real], right[real]


def _best_stretch(gains: np.ndarray, shortest: int) -> tuple[int, int] | None:
    """Start and end of the stretch of at least ``shortest`` with the highest sum, if that is not negative."""
    if len(gains) < shortest:
        return None
    sums = np.concatenate([[0.0], np.cumsum(gains)])
    rise = sums[shortest:] - np.minimum.accumulate(sums[:len(sums) - shortest])
    last = int(rise.argmax())
    return (int(sums[:last + 1].argmin()), last + shortest) if rise[last] > -1e-6 else None


def _in_order(places: np.ndarray) -> np.ndarray:
    """Indexes of a longest rising subsequence."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    tails, ends, before = [], [], []
    for n, place in enumerate(places.tolist()):
        at = bisect_left(tails, place)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1], ends[at:at + 1] = [place], [n]
    chain = [ends[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def _aligned_stretch(at: np.ndarray, places: np.ndarray, size: int, shortest: int, similarity: float) -> tuple[int, int, int, int] | None:
    """The most similar stretches when tokens ``at`` of one sequence of ``size`` are matched, in order, with ``places`` of the other.

    Similarity is reached where (1 + similarity) * matches - similarity * (both lengths) isn't negative, and that sum
    can be taken from running totals.
    """
    n = np.arange(len(at))
    ends = (1 + similarity) * (n + 1) - similarity * (at + places + 2)
    starts = (1 + similarity) * n - similarity * (at + places)
    best = (-1e-6, 0, 0)
    far = np.searchsorted(at, at - shortest + 1, "right") - 1  # the last start that is far enough from each end
    if (far >= 0).any():
        low = np.minimum.accumulate(starts)
        rise = np.where(far >= 0, ends - low[far], -np.inf)
        last = int(rise.argmax())
        best = max(best, (float(rise[last]), int(starts[:far[last] + 1].argmin()), last))
    # Matches that span less than the shortest length reach it with unmatched tokens beside them.
    for many in range(max(1, int(similarity * shortest)), min(shortest, len(at) + 1)):
        a, b = n[:len(n) - many + 1], n[many - 1:]
        total = (1 + similarity) * many - similarity * (np.maximum(at[b] - at[a] + 1, shortest) + places[b] - places[a] + 1)
        top = int(total.argmax())
        best = max(best, (float(total[top]), top, top + many - 1))
    _, a, b = best
    if best[0] == -1e-6:
        return None
    start = max(0, min(int(at[a]), size - shortest))
    return start, max(int(at[b]) + 1, start + shortest), int(places[a]), int(places[b]) + 1


def common_passages(mine: np.ndarray, other: np.ndarray, shortest: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Stretches of two token sequences that are at least so long and so similar, with their Jaccard similarity.

    Each part is first searched for the stretch with most tokens that the other sequence has anywhere, so that
    sentences may change places, then for stretches that match in order, and last for those that are the same word for word.
    """
    if np.array_equal(mine, other):
        return [(0, len(mine), 0, len(mine), 1.0)] if len(mine) >= shortest else []
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    low, high = np.searchsorted(ranked, mine), np.searchsorted(ranked, mine, "right")
    known, once = high > low, high - low == 1
    place = order[low.clip(max=len(other) - 1)]
    if (high - low > 1).any() and once.any():
        # Of several places, take the one that best continues from the last token with a single one.
        near = np.maximum.accumulate(np.where(once, np.arange(len(mine)), -1))
        near = np.where(near < 0, once.argmax(), near)
        wanted = (place[near] + np.arange(len(mine)) - near).clip(0, len(other) - 1)
        keys = np.searchsorted(ranked, ranked) * len(other) + order
        after = np.searchsorted(keys, low * len(other) + wanted)
        a, b = (order[np.clip(x, low, np.maximum(high - 1, low)).clip(max=len(other) - 1)] for x in (after - 1, after))
        place = np.where(abs(a - wanted) < abs(b - wanted), a, b)

    names = np.unique(np.concatenate([mine, other]), return_inverse=True)[1]
    last, seen, count = np.zeros(len(names), np.int64), np.zeros(len(names), bool), np.arange(len(names))

    def distinct(tokens: np.ndarray) -> int:
        last[tokens] = count[:len(tokens)]
        return np.count_nonzero(last[tokens] == count[:len(tokens)])

    def jaccard(a: int, b: int, c: int, d: int) -> float:
        x, y = names[a:b], names[len(mine) + c:len(mine) + d]
        seen[x] = True
        both = distinct(y[seen[y]])
        seen[x] = False
        return both / (distinct(x) + distinct(y) - both)

    # If both stretches have as many tokens of their own, this share of known ones makes them similar enough.
    share = 2 * similarity / (1 + similarity)
    found, parts, others = [], [(0, len(mine))], None
    while parts:
        a, b = parts.pop()
        # No stretch is more similar than its share of known tokens.
        if _best_stretch(known[a:b] - similarity, shortest) is None:
            continue
        hit = None
        if best := _best_stretch(known[a:b] - share, shortest):
            start, end = a + best[0], a + best[1]
            places = place[start:end][known[start:end]]
            places = places[abs(places - int(np.sort(places)[len(places) // 2])) <= end - start]
            hit = (start, end, int(places.min()), int(places.max()) + 1)
        if hit is None or jaccard(*hit) < similarity:
            at = np.flatnonzero(known[a:b])
            at = at[_in_order(place[a:b][at])]
            best = _aligned_stretch(at, place[a:b][at], b - a, shortest, similarity)
            hit = best and (a + best[0], a + best[1], *best[2:])
        if hit is None or jaccard(*hit) < similarity:
            if np.diff(np.flatnonzero(~known[a:b]), prepend=-1, append=b - a).max() <= shortest:
                continue
            others = run_hashes(other, shortest) if others is None else others
            runs = run_hashes(mine[a:b], shortest)
            same = np.flatnonzero(np.isin(runs, others))
            if not len(same):
                continue
            start, first = a + int(same[0]), int(np.flatnonzero(others == runs[same[0]])[0])
            most = min(b - start, len(other) - first)
            differ = np.flatnonzero(mine[start:start + most] != other[first:first + most])
            size = int(differ[0]) if len(differ) else most
            hit = (start, start + size, first, first + size)
        found.append((*hit, jaccard(*hit)))
        parts += [(a, hit[0]), (hit[1], b)]
    return found


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8, words: int = 5, hashes: int = 5, agree: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that a document with a smaller id holds too.

    For each of ``hashes`` hash functions every text is cut into compact windows.  A window is first compared with the first document
    that has one with the same lowest token, not with all others, so that a
    passage in very many documents gives one link for each.  Windows whose lowest token is in no passage found so far go on to the
    first of those left, as long as that settles many of them.  The rest are compared with all earlier
    documents that have their lowest token, ever more at a time, until a passage holds it.  Most of them only share a common line with others, so windows in which no stretch has enough
    tokens from other documents are dropped before; they can't hold a passage.  Where overlapping windows of at least ``agree``
    hash functions link the same two documents, or of any for the rest, the passages' tokens are compared.

    Returns a row for each passage: the id, ``first_id``, ``start`` and ``end`` (words; the end isn't
    included), ``first_start``, ``first_end`` and ``similarity`` (Jaccard, of runs of ``words`` words).  Texts that are null or
    shorter than a passage have none, nor do rows without an id.
    """
    shortest = least_words - words + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    odd = np.random.default_rng(5).integers(1, 2**63, hashes, dtype=np.uint64) | np.uint64(1)

    def tokens(texts: list[str]) -> Iterator[np.ndarray]:
        for _, part in in_chunks(texts):
            # Links of one document stand together, so its text often comes several times.
            place = {text: n for n, text in enumerate(dict.fromkeys(part))}
            all_words, starts = word_hashes(list(place))
            runs, starts = run_hashes(all_words, words), starts.tolist()
            for n in map(place.get, part):
                yield runs[starts[n]:max(starts[n], starts[n + 1] - words + 1)]

    def windows_of(pieces: list[tuple[int, int, np.ndarray]]) -> pd.DataFrame:
        """All windows of pieces of texts, each with its id and its place in the text."""
        border = np.zeros(1, np.uint64)
        joined = np.concatenate([border, *[x for _, _, own in pieces for x in (own, border)]])
        sizes = np.array([len(own) + 1 for _, _, own in pieces], np.int64)
        begins = np.cumsum(sizes) - sizes + 1
        ids, offsets = np.array([i for i, _, _ in pieces], np.int64), np.array([at for _, at, _ in pieces], np.int64) - begins
        found = []
        for n in range(hashes):
            values = mixed(joined * odd[n])
            values[begins - 1] = values[-1] = 0
            left, low, right = compact_windows(values, shortest)
            piece = np.searchsorted(begins, low, "right") - 1
            found.append(pd.DataFrame({"key": values[low].view(np.int64) ^ n, "id": ids[piece], "hash": np.int32(n), "left": (left + offsets[piece]).astype(np.int32),
                                       "low": (low + offsets[piece]).astype(np.int32), "right": (right + offsets[piece]).astype(np.int32)}))
        return pd.concat(found)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces, size = [], 0
            for i, own in zip(batch["id"].tolist(), tokens(batch["text"].tolist())):
                for at in range(0, len(own) - shortest + 1, STEP):
                    pieces.append((i, at, own[at:at + STEP + 2 * shortest]))
                    size += len(pieces[-1][2])
                    if size >= STEP:
                        yield windows_of(pieces)
                        pieces, size = [], 0
            if pieces:
                yield windows_of(pieces)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [t[a:b + 1].tobytes() for t, a, b in zip(tokens(batch["text"].tolist()), batch["first_left"], batch["first_right"])]
            yield batch[["id", "first_id", "left", "right", "first_left"]].assign(other=own)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, r in zip(tokens(batch["text"].tolist()), batch.itertuples()):
                for a, b, c, d, share in common_passages(own[r.left:r.right + 1], np.frombuffer(r.other, np.uint64), shortest, similarity):
                    rows.append((r.id, r.first_id, r.left + a, r.left + b + words - 1, r.first_left + c, r.first_left + d + words - 1, share))
            yield pd.DataFrame(rows, columns=["id", "first_id", "start", "end", "first_start", "first_end", "similarity"])

    def linked(met: DataFrame, least: int) -> DataFrame:
        """Stretches in which enough hash functions link two documents."""
        pair = Window.partitionBy("id", "first_id").orderBy("left", "right")
        reached = F.max("right").over(pair.rowsBetween(Window.unboundedPreceding, -1))
        return (met.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("left")).cast("int"))
                 .withColumn("part", F.sum("new").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("id", "first_id", "part").agg(
                     F.bit_count(F.bit_or(F.expr("shiftleft(1L, hash)"))).alias("n"), F.min("left").alias("left"), F.max("right").alias("right"),
                     F.min("first_left").alias("first_left"), F.max("first_right").alias("first_right"))
                 .where(F.col("n") >= least).drop("n", "part"))

    def compared(links: DataFrame, before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """The stretches that were not compared before, and the passages in them."""
        links = saved(links if before is None else links.join(before, links.columns, "left_anti"))
        schema = "id long, first_id long, left int, right int, first_left int"
        others = links.join(texts.withColumnRenamed("id", "first_id"), "first_id").mapInPandas(take, schema + ", other binary")
        return links, saved(others.join(texts, "id").mapInPandas(
            verify, "id long, first_id long, start long, end long, first_start long, first_end long, similarity double"))

    def unsettled(rows: DataFrame, found: DataFrame) -> DataFrame:
        """Windows whose lowest token is in none of the passages."""
        spans = found.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        inside = F.exists("spans", lambda x: (x["start"] <= F.col("low")) & (F.col("low") <= x["end"] - words))
        return rows.join(spans, "id", "left").where(~F.coalesce(inside, F.lit(False))).drop("spans")

    def search(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Compare windows with the first holder of their key, as long as that settles many; returns the unsettled ones, and all links and passages."""
        left, open_, links, found = rows, None, None, None
        while True:
            # Numbers of fixed size can be grouped without sorting, which a struct can't.
            order = F.col("id").cast("decimal(19,0)") * F.lit(2**31).cast("decimal(10,0)") + F.col("left")
            ends = F.col("left").cast("long") * 2**31 + F.col("right")
            first = saved(left.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last"), F.min_by(ends, order).alias("ends"))
                          .where("first_id < last").selectExpr("key", "first_id", "int(ends div 2147483648) first_left", "int(ends % 2147483648) first_right"))
            with scratch_table(left.join(first, "key").where("id > first_id")) as met:
                new_links, new = compared(linked(met, agree), links)
                links, found = (new_links, new) if links is None else (links.union(new_links), found.union(new))
                left = saved(unsettled(met.select(rows.columns), new))
                few = left.count() >= 0.9 * met.count()
            # Later rounds drop the first of those left, which may still be like a document that was settled before.
            open_ = left if open_ is None else open_
            if few:
                return saved(unsettled(open_, found)), links, found

    def covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Distinct tokens in the windows of each text."""
        for batch in batches:
            ids, parts = batch["id"].tolist(), []
            for own, spans in zip(tokens(batch["text"].tolist()), batch["spans"]):
                depth = np.zeros(len(own) + 1, np.int64)
                np.add.at(depth, spans >> 32, 1)
                np.add.at(depth, (spans & 0xFFFFFFFF) + 1, -1)
                parts.append(np.unique(own[np.cumsum(depth[:-1]) > 0]).view(np.int64))
            if parts:
                yield pd.DataFrame({"token": np.concatenate(parts), "id": np.repeat(np.array(ids, np.int64), list(map(len, parts)))})

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Windows with a stretch that has enough of the known tokens."""
        for batch in batches:
            rows = []
            for i, own, spans, known in zip(batch["id"].tolist(), tokens(batch["text"].tolist()), batch["spans"], batch["known"]):
                gains = np.isin(own.view(np.int64), known) - similarity
                rows += [(i, a, b) for a, b in zip((spans >> 32).tolist(), (spans & 0xFFFFFFFF).tolist())
                         if _best_stretch(gains[a:b + 1], shortest) is not None]
            yield pd.DataFrame(rows, columns=["id", "left", "right"])

    def able(rows: DataFrame) -> DataFrame:
        """Windows that may hold a passage, judged by how many of their tokens are in windows of other documents."""
        spans = saved(rows.groupBy("id").agg(F.collect_set(F.expr("shiftleft(bigint(left), 32) + right")).alias("spans")).join(texts, "id"))
        inside = saved(spans.mapInPandas(covered, "token long, id long"))
        shared = inside.groupBy("token").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("token")
        known = inside.join(shared, "token").groupBy("id").agg(F.collect_list("token").alias("known"))
        return rows.join(spans.join(known, "id").mapInPandas(promising, "id long, left int, right int"), ["id", "left", "right"], "left_semi")

    # Each step ends in written rows, after which its shuffled windows can go.
    with (conf_scope(docs.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}),
          scratch_table(texts.mapInPandas(cut, "key long, id long, hash int, left int, low int, right int")) as windows):
        rest, links, found = search(windows)
        # A copy that is the same word for word has nothing to offer that its original has not.
        holders = able(saved(unsettled(windows.join(rest.select("key").distinct(), "key", "left_semi"), found.where("similarity = 1"))))
        holders = saved(holders.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("id", "left"))))
        # Each step compares with four times as many holders as the one before, so very common keys need few steps.
        earlier = holders.selectExpr("key", "id first_id", "left first_left", "right first_right", "place first_place")
        open_, done, more = saved(unsettled(holders.where("place > 1"), found)), 0, 1
        while not open_.isEmpty():
            met = open_.join(earlier.where(F.col("first_place").between(done + 1, done + more)), "key").where("id > first_id")
            new_links, new = compared(linked(met, 1), links)
            links, found = links.union(new_links), found.union(new)
            done, more = done + more, more * 4
            open_ = saved(unsettled(open_.where(F.col("place") > done + 1), new))
    return found.distinct().withColumnRenamed("id", id_col)
