"""Score documents by their text and by the sites that they come from."""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.llm.frames import saved
from orderwash.llm.words import WORD, run_hashes, word_hashes
from orderwash.operators.dedup import keep_first

#: Most labelled documents that the text model learns from, and most features that it keeps.
TRAIN_ROWS, MOST_FEATURES = 20_000, 20_000
#: A feature counts if it is in so many documents and its share among bad ones is so many standard errors off.
LEAST_DOCS, LEAST_Z = 5, 3.5
#: A text is judged by so many of its most telling features; the many common words of a long text would outvote a few bad ones.
JUDGED_BY = 10
_MARKS = re.compile(r"[^\w\s]{2,}|\|")


def features(text: str) -> set[str]:
    """Distinct words, runs of punctuation, and coarse shares of new and doubled words, capitals and such runs."""
    words, marks = WORD.findall(text.lower()), _MARKS.findall(text)
    found, n = set(words), max(1, len(words))
    capitals = sum(map(str.isupper, text))
    shares = (("new", len(found) / n), ("capitals", capitals / max(1, len(text))), ("marks", min(1.0, len(marks) / n)))
    # A share of new words means little in long texts, which repeat common words, so the length goes with it.
    size = int(math.log2(n)) // 2
    doubled = f"<doubled {int(sum(map(operator.eq, words, words[1:])) / n * 5)} of 5>"
    return found | set(marks) | {doubled} | {f"<{name} {int(share * 5)} of 5, size {size}>" for name, share in shares}


def evidence(text: str, odds: dict[str, float]) -> float:
    """Log odds that the most telling features of a text add up to."""
    return math.fsum(sorted((odds[f] for f in features(text) if f in odds), key=lambda x: (-abs(x), x))[:JUDGED_BY])


def _family(text: str) -> tuple[int, int]:
    """Two MinHashes over runs of five words; near copies share them nearly always."""
    hashes = word_hashes([text])[0]
    runs = run_hashes(hashes, min(5, max(1, len(hashes))))
    return (int(runs.min().view(np.int64)), int((~runs).min().view(np.int64))) if len(runs) else (0, 0)


def learn(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> tuple[dict[str, float], float]:
    """Log odds of being bad that each telling feature adds, and those that a document starts with.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``bad``.  Learns from at most ``train_rows``
    documents, drawn by a hash of the id, and counts near copies once, so that
    a text that was copied a thousand times doesn't make its words telling.
    """
    def families(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = zip(*map(_family, batch["text"])) if len(batch) else ((), ())
            yield batch.assign(a=np.array(a, np.int64), b=np.array(b, np.int64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {kind: Counter() for kind in (True, False)}
            for text, kind in zip(batch["text"], batch["bad"]):
                seen[bool(kind)].update(features(text))
                seen[bool(kind)][""] += 1
            names = list(seen[True] | seen[False])
            yield pd.DataFrame({"feature": names, "bad": [seen[True][x] for x in names], "good": [seen[False][x] for x in names]})

    known = labels.where("bad is not null").join(docs.select("id"), "id", "left_semi")
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(train_rows))
    sample = docs.join(chosen, "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "bad")
    sample = sample.mapInPandas(families, "id long, text string, bad boolean, a long, b long")
    for family in ("a", "b"):
        sample = keep_first(sample, [family], ["id"])
    counts = saved(sample.mapInPandas(count, "feature string, bad long, good long")
                   .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    total = counts.where("feature = ''").first()
    if total is None or not total.bad or not total.good:
        return {}, math.log((1 + (total.bad if total else 0)) / (1 + (total.good if total else 0)))
    both, n = F.col("bad") + F.col("good"), total.bad + total.good
    share = total.bad / n
    z = (F.col("bad") - both * share) / F.sqrt(both * (1 - both / n) * share * (1 - share) + 1e-9)
    odds = F.log((F.col("bad") + 0.5) / (total.bad + 1)) - F.log((F.col("good") + 0.5) / (total.good + 1))
    told = counts.where((both >= LEAST_DOCS) & (F.abs(z) >= LEAST_Z) & (F.col("feature") != "")).orderBy(F.abs(z).desc(), "feature")
    return ({r.feature: r.odds for r in told.select("feature", odds.alias("odds")).limit(MOST_FEATURES).collect()},
            math.log(total.bad / total.good))


def _strength(groups: DataFrame) -> float:
    """Documents that a group's own mean needs to weigh as much as its parent's, from the variances within and between groups."""
    r = groups.agg(F.count("*").alias("g"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("nn"), F.sum("p").alias("p"),
                   F.sum("pp").alias("pp"), F.sum(F.col("p") ** 2 / F.col("n")).alias("between")).first()
    if not r.n or r.g < 2 or r.n <= r.g:
        return math.inf
    within = max(0.0, (r.pp - r.between) / (r.n - r.g))
    size = (r.n - r.nn / r.n) / (r.g - 1)
    apart = ((r.between - r.p**2 / r.n) / (r.g - 1) - within) / size
    return within / apart if apart > 0 else math.inf


def _shrunk(parent: Column, strength: float) -> Column:
    return parent if math.isinf(strength) else (F.col("p") + F.lit(strength) * parent) / (F.col("n") + F.lit(strength))


def score_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", threshold: float = 0.75,
                    train_rows: int = TRAIN_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each document is bad, from its text, its host and its path on the host.

    ``labels`` has the id with ``quality`` and ``toxic``, each 0 or 1; a document of no quality or with
    toxic words is bad.  A text model gives every document its evidence.  The mean of that evidence is taken for each host and each path,
    over all documents.  A host's mean is drawn towards the mean of all, a path's towards its host's, the
    more the fewer documents it has; how much follows from the data.  The evidence then starts from the path's mean instead of that of all.

    Returns one row per input row: the id, ``text_score``, ``site_score``, ``score`` (all probabilities of being bad) and
    ``accepted`` (``score`` below ``threshold``).  Null texts count as empty, null hosts and
    paths as one of their own.  Without labels of both kinds all texts get the same evidence.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max((F.col("quality") == 0) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))
    odds, start = learn(rows.select("id", "text"), marks, train_rows)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [start + evidence(t or "", odds) for t in batch["text"]]
            yield batch[["id", "host", "path"]].assign(odds=np.clip(np.array(sums, float), -10, 10))

    scored = saved(rows.mapInPandas(score, "id long, host string, path string, odds double"))
    p = 1 / (1 + F.exp(-F.col("odds")))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(p).alias("p"), F.sum(p * p).alias("pp"))
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "p", "pp")])
    everything = hosts.agg(F.sum("p") / F.sum("n")).first()[0] or 0.5
    hosts_mean = hosts.select("host", _shrunk(F.lit(everything), _strength(hosts)).alias("host_mean"))
    sites = paths.join(hosts_mean, "host").select("host", "path", _shrunk(F.col("host_mean"), _strength(paths)).alias("site_score"))
    shift = F.log(F.col("site_score") / (1 - F.col("site_score"))) - math.log(everything / (1 - everything))
    return (scored.join(sites, ["host", "path"])
            .select(F.col("id").alias(id_col), p.alias("text_score"), "site_score", (1 / (1 + F.exp(-F.col("odds") - shift))).alias("score"))
            .withColumn("accepted", F.col("score") < threshold))
