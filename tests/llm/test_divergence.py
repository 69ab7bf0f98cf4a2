"""Divergence of sources against a plain count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderwash.llm import divergence


def brute_force(rows, least, top):
    docs = [(lang or "", source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))))
            for lang, source, text in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        held = Counter(t for d in docs if d[0] == lang for t in d[2])
        kept = [t for t, n in held.items() if n >= least]

        def shares(some):
            count = Counter()
            for d in some:
                count.update({t: n for t, n in d[2].items() if t in kept})
            total = sum(count.values())
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}, count

        usual, _ = shares([d for d in docs if d[0] == lang])
        own = {s: shares([d for d in docs if d[:2] == (lang, s)]) for s in {d[1] for d in docs if d[0] == lang}}
        for source, (p, count) in own.items():
            pairs = {s: sum(abs(p[t] - q[t]) for t in kept) for s, (q, _) in own.items() if s != source}
            terms = {t: p[t] - usual[t] for t in kept if count[t] and p[t] > usual[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
                out |= {(lang, source, part, item, value, n) for n, (item, value) in enumerate(ranked, 1)}
    return out


def test_divergence_is_exact(spark):
    draw = random.Random(3)
    words = ["a", "An", "ant", "ante", "antelope", "antelopes", "antelope's", "İ", "é", "éa", "中文字", "中文", "ab1cd", "x" * 500, "x" * 501, "_", "№", "\u0085"]
    rows = [(draw.choice(["en", "de", None, ""]), draw.choice(["s", "t", "u", None]),
             " ".join(draw.choices(words, k=draw.randint(0, 12)))) for _ in range(300)]
    rows += [("en", "quiet", None), ("fr", "s", "rare words"), ("fr", "t", ""), ("it", "alone", "ciao")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, rank int, term string")
    got = [tuple(r) for r in divergence.source_divergence(frame, least_docs=20, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 20, 4)
    assert divergence.source_divergence(frame.limit(0)).count() == 0
    shared = [tuple(r) for r in divergence.source_divergence(frame, least_docs=20, top_terms=4, key_bits=4).collect()]
    assert sorted(shared) == sorted(got)


def test_long_terms_take_no_more_passes_than_short_ones(spark):
    def rows_read(term):
        reads = spark.sparkContext.accumulator(0)

        def read(batches):
            for batch in batches:
                reads.add(batch.num_rows)
                yield batch

        frame = spark.createDataFrame([("en", "s", "a " + term)] * 5, "lang string, source string, text string")
        assert divergence.source_divergence(frame.mapInArrow(read, frame.schema), least_docs=5).count() == 0
        return reads.value

    assert rows_read("b" * 400) == rows_read("b")
