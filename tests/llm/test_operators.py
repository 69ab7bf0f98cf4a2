"""The text operators against brute force on small made-up texts, with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from orderwash.llm import (components, decontamination, exact_dedup, language, mixing, passages, personal_data, quality, queries, sharding,
                           simhash, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, id string, size string, shard string"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 120)
    words = long.split()
    return {1: long, 2: long, 3: " ".join([*words[:60], "changed", *words[61:]]), 4: prose(2, 90) + " " + " ".join(words[20:80]),
            5: prose(3, 150), 6: "", 7: None, 8: "é" * 40, 9: "x" * 300, 10: "x" * 120}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns have names that operators use themselves.
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty, monkeypatch):
    for most in (1000, 1):  # the second sorts every repeated text in pieces
        monkeypatch.setattr(exact_dedup, "HOT_ROWS", most)
        for keep, best in (("smallest", min), ("largest", max)):
            for r in exact_dedup.exact_copies(docs, keep=keep).collect():
                group = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
                assert (r.keep_id, r.group_size, r.kept) == (best(group), len(group), r.doc_id == best(group))
                assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact_dedup.exact_copies(empty).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark, docs, empty):
    rows = spark.range(3000).selectExpr("id doc_id", "'t' text", "'x' shard")
    placed = sharding.shard_documents(rows, 40).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in placed) and any(r.grown_shard == 40 for r in placed)
    for shard in range(40):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 30 < len(slots) < 130
    assert sharding.shard_documents(docs, 3).count() == 10 and sharding.shard_documents(empty, 3).count() == 0


def test_changed_weight_moves_rows_only_in_its_subtree(spark):
    tree = sharding.layout(16)
    heavier = [sharding.Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 5 else 1.0) for s in tree]
    rows = spark.range(3000)
    moved = sharding.place(sharding.place(rows, "id", tree), "id", heavier, "new_").where("shard != new_shard").collect()
    assert moved and all(r.new_region == 0 for r in moved)


def test_mix_meets_the_targets(spark, empty):
    rows = [(i, prose(i, i % 50), "en", (None, "a", "b", "c", "c", "c")[i % 6], "", "", "") for i in range(400)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, weights = {}, {"a": 1, "b": 2, "c": 3, None: 1}
    for _, text, _, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets, open_ = {}, set(sizes)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    targets |= {s: weights[s] * level for s in open_}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = rows[r.doc_id][3]
        assert r.target == pytest.approx(targets[source]) and r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert mixing.mix(empty).count() == 0


def near_classes(prints: dict[int, int], distance: int) -> dict[int, int]:
    out = {}
    for i in sorted(prints):
        if i not in out:
            queue = [i]
            while queue:
                a = queue.pop()
                if a not in out:
                    out[a] = i
                    queue += [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance]
    return out


def simple_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts, empty):
    want = {i: simple_fingerprint(t) for i, t in texts.items()}
    classes = near_classes(want, 4)
    for r in simhash.near_duplicates(docs).collect():
        assert (r.fingerprint, r.component_id) == (f"{want[r.doc_id]:016x}", classes[r.doc_id])
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket", [1, 20_000])
def test_close_fingerprints_are_linked_in_full_and_crowded_buckets(spark, bucket):
    draw = random.Random(4)
    values = [0]
    for _ in range(14):
        values.append(values[-1] ^ sum(1 << b for b in draw.sample(range(63), draw.choice([3, 4, 5]))))
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, bucket)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    classes = near_classes(dict(enumerate(values)), 4)
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            assert (found.get(a, a) == found.get(b, b)) == (classes[i] == classes[j])


def test_contained_items(spark, docs, texts, empty):
    words = texts[5].split()
    items = [(1, " ".join(words[30:60])), (2, " ".join(words[30:50]) + " " + prose(77, 12)), (3, words[0]), (4, None), (5, texts[5].upper())]
    table = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (10**7, 100):  # the second takes several passes
        assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table, at_once=at_once).collect()} == {(5, 1), (5, 5)}
    assert decontamination.contained_items(empty, table).count() == 0 == decontamination.contained_items(docs, table.limit(0)).count()


def test_short_items_and_items_without_spaces(spark):
    # Made-up texts: random characters stand in for Chinese prose.
    draw = random.Random(6)
    chinese = "".join(chr(draw.randint(0x4E00, 0x9FA0)) for _ in range(300))
    docs = spark.createDataFrame([(1, chinese), (2, "So the green heron flies."), (3, "green, then heron flies"), (4, f"{chinese[:40]}x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, chinese[100:130] + "。"), (2, "Green heron flies"), (3, "heron flies"), (4, chinese[30:70])], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(1, 1, 1.0), (2, 2, 1.0), (1, 4, 1.0)}


def test_passages_without_spaces(spark):
    # Made-up texts: random characters stand in for Chinese prose, with a comma in one of them.
    draw = random.Random(8)
    own = ["".join(chr(draw.randint(0x4E00, 0x9FA0)) for _ in range(n)) for n in (100, 100, 300)]
    docs = spark.createDataFrame([(1, own[0] + own[2]), (2, own[2][:150] + "，" + own[2][150:] + own[1])], "doc_id long, text string")
    assert [(r.doc_id, r.first_id, r.start, r.end, r.first_start) for r in passages.repeated_passages(docs).collect()] == [(2, 1, 0, 300, 100)]


def test_compact_windows_are_those_of_lowest_tokens():
    draw = np.random.default_rng(1)
    for most in (5, 50, 10**9) * 20:
        hashes = draw.integers(1, most, 60).astype(np.uint64)
        hashes[[0, draw.integers(10, 50), -1]] = 0
        want = set()
        for low in np.flatnonzero(hashes):
            left, right = low, low
            while hashes[left - 1] > hashes[low]:
                left -= 1
            while hashes[right + 1] >= hashes[low]:
                right += 1
            want.add((left, low, right))
        got = set(zip(*passages.compact_windows(hashes, 6)))
        assert got <= want and {w for w in want if w[2] - w[0] >= 5} <= got


def test_repeated_strings_are_removed(docs, texts, empty):
    first, want = {}, {}
    for i in sorted(texts):
        octets = (texts[i] or "").encode()
        gone = [False] * len(octets)
        for s in range(len(octets) - 49):
            if first.setdefault(octets[s:s + 50], i) < i:
                gone[s:s + 50] = [True] * 50
        want[i] = bytes(b for b, g in zip(octets, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()} == want
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_strings_of_many_texts_get_the_anchors_they_have_alone():
    draw = np.random.default_rng(5)
    texts = [bytes(draw.integers(97, 100, n, dtype=np.uint8)) for n in (0, 200, 49, 50, 0, 3, 51, 400, 0)]

    def found(some):
        return [(int(a), t, s) for a, t, first, n in zip(*suffix_dedup.blocks(some, 50)) for s in range(first, first + n)]

    together = found(texts)
    assert together == [(a, t, s) for t, text in enumerate(texts) for a, _, s in found([text])]
    assert [(t, s) for _, t, s in together] == [(t, s) for t, text in enumerate(texts) for s in range(len(text) - 49)]


def test_only_anchors_of_several_texts_are_compared():
    keys, ids = np.array([7, 3, 7, 3, 5, 9]), np.array([1, 2, 4, 2, 1, 3])
    assert suffix_dedup.held_twice(keys, ids).tolist() == [True, False, True, False, False, False]
    assert suffix_dedup.held_twice(keys[:0], ids[:0]).tolist() == []


def test_repeated_passages(docs, empty):
    got = {(r.doc_id, r.first_id) for r in passages.repeated_passages(docs).collect()}
    assert {i for i, _ in got} == {2, 3, 4} and all(b < a for a, b in got)
    assert passages.repeated_passages(empty).count() == 0


def test_passages_behind_an_earlier_version(spark):
    # Made-up texts: the first of three differs too much from the passage that the others share, but has most of its runs.
    rows = []
    for n in range(0, 60, 3):
        words = prose(500 + n, 60).split()
        for k, own in enumerate(([*words[:20], "changed", *words[21:40], "changed", *words[41:]], words, words)):
            rows.append((n + k, " ".join([prose(800 + n + k, 30), *own, prose(900 + n + k, 30)])))
    got = {(r.doc_id, r.first_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(n + 2, n + 1) for n in range(0, 60, 3)}


def test_passages_in_a_chain_of_versions(spark):
    # Made-up texts: each version changes one more word, so that the third is like the second, but no longer like the first.
    rows = []
    for n in range(0, 60, 3):
        words = prose(600 + n, 60).split()
        second = [*words[:20], "changed", *words[21:]]
        for k, own in enumerate((words, second, [*second[:40], "changed", *second[41:]])):
            rows.append((n + k, " ".join([prose(1800 + n + k, 30), *own, prose(1900 + n + k, 30)])))
    got = {(r.doc_id, r.first_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(n + k, n + k - 1) for n in range(0, 60, 3) for k in (1, 2)}


def test_passages_around_a_very_common_line(spark):
    # Made-up texts: all have the same line; some pairs also share what stands around it, a third of them with one word changed.
    line, rows = prose(7, 20), [(n, " ".join([prose(2000 + n, 40), prose(7, 20), prose(5000 + n, 40)])) for n in range(200)]
    for n in range(0, 120, 2):
        passage = f"{prose(8000 + n, 24)} {line} {prose(9000 + n, 24)}".split()
        changed = [*passage[:6], "changed", *passage[7:]] if n % 3 == 0 else passage
        rows += [(1000 + n + k, " ".join([prose(3000 + n + k, 30), *own, prose(4000 + n + k, 30)])) for k, own in enumerate((passage, changed))]
    got = {(r.doc_id, r.first_id) for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    true = {(1001 + n, 1000 + n) for n in range(0, 120, 2)}
    assert got <= true and len(got) >= 0.9 * len(true), len(got)


def test_short_passages_with_an_edit_in_the_middle():
    words, more = prose(40, 60).split(), prose(41, 70).split()
    texts = {"changed": (words, [*words[:30], "changed", *words[31:]]), "put in": (more, [*more[:35], *prose(42, 6).split(), *more[35:]]),
             "last word": (words[:50], [*words[:49], "changed"])}
    for name, (first, later) in texts.items():
        for a, b in ((first, later), (later, first)):
            sides = [passages.run_hashes(passages.word_hashes([prose(43, 80) + " " + " ".join(x) + " " + prose(n, 80)])[0], 5) for n, x in ((44, a), (45, b))]
            assert [x[-1] >= 0.8 for x in passages.common_passages(*sides, 46, 0.8)] == [True], name


def test_personal_data(spark, empty):
    # All addresses and numbers are made up for this test.
    cases = {"mail a.b@c.de or x@y.z_q@r.st": "email:5:13,email:17:22,email:22:29", "é 10.0.0.255 and 10.0.0.256": "ip:2:12",
             "4111 1111 1111 1111 and 4111 1111 1111 1112": "card:0:19", "+1 (212) 555-0123.": "phone:0:17", "+1-2-3-4-5-6-7-8-9-0": "phone:0:20", "": "", None: "", "a." * 5000: ""}
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = personal_data.find_personal_data(rows).select("doc_id", personal_data.as_text(personal_data.F.col("base")).alias("base")).collect()
    assert {r.doc_id: r.base for r in got} == dict(enumerate(cases.values()))
    assert personal_data.find_personal_data(empty).count() == 0


def test_many_matches_and_many_sources_take_linear_time(spark):
    # Made-up addresses, all in one text, and as many sources as rows.
    rows = spark.createDataFrame([(1, "a1@b.cd, " * 20_000)], "doc_id long, text string")
    found = personal_data.find_personal_data(rows).select(personal_data.count_of(personal_data.F.col("base"), "email")).first()[0]
    assert found == 20_000
    sources = spark.range(60_000).selectExpr("string(id) source", "id % 100 + 1 source_size", "double(id % 3 + 1) weight")
    targets = mixing.water_fill(sources, 3.0).selectExpr("sum(target)", "max(target / source_size)", "sum(source_size)").first()
    assert abs(targets[0] - targets[2]) < 1 and targets[1] <= 3.0


def test_numerals_have_no_language():
    assert language.text_vector("½ ² ³ ¼ Ⅷ 12_ ") is None and language.text_vector("½ a") is not None


def test_personal_data_is_counted_by_kind(spark, scratch):
    # The addresses and the number are made up for this test.
    rows = [(1, "1.2.3.4 then a@b.cd and e@f.gh, +1 212 555 0123"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data_spans(spark, scratch).collect()}
    assert got == {1: (2, 1, 0, 1), 2: (0, 0, 0, 0)}


@pytest.mark.parametrize("words", [["call {} after noon", "part {} in stock"], ["part {} in stock"], ["Tel. {}"]])
def test_numbers_are_phones_by_what_stands_around_them(spark, words):
    # All numbers are made up for this test.
    rows = [(i, words[i % len(words)].format(f"{212 + i}-{300 + i}-{1000 + i * 37}")) for i in range(60)]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.spans for r in got.select("doc_id", personal_data.as_text(personal_data.F.col("spans")).alias("spans")).collect()}
    assert found == {i: "" if "part" in text else "phone:5:17" for i, text in rows}


def test_votes_tell_good_labelers_from_bad():
    draw, seen = random.Random(1), {}
    for _ in range(4000):
        true = draw.random() < 0.4
        votes = tuple(int(true if draw.random() < p else not true) for p in (0.95, 0.9, 0.6))
        seen[votes] = seen.get(votes, 0) + 1
    found = personal_data.estimate([(dict(zip(personal_data.LABELERS, v)), n) for v, n in seen.items()])
    yes = [found.yes[name][0] for name in personal_data.LABELERS]
    assert yes[0] > 0.85 and yes[1] > 0.8 and yes[2] < 0.75 and abs(found.share - 0.4) < 0.1


def test_languages_on_held_out_texts(spark, empty):
    rows = [(i, prose(i, 30, "abcde" if i % 2 else "defgh"), "ab" if i % 2 else "gh", "", "", "", "") for i in range(80)]
    rows += [(100, None, "ab", "", "", "", ""), (101, "12 !", None, "", "", "", "")]
    got = language.identify_languages(spark.createDataFrame(rows, SCHEMA), learn_from=language.F.col("doc_id") < 40).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 100 else "ab" if r.doc_id % 2 else "gh") and 0 <= r.score <= 1 for r in got)
    assert language.identify_languages(empty).count() == 0


def test_share_of_capitals_does_not_depend_on_length():
    for n in (10, 900, 1000, 5000):
        assert any(f.startswith("<capitals 2 of 5") for f in quality.features("aB" * n)), n


def test_few_bad_words_outweigh_many_common_ones():
    odds = {f"common{i}": -0.5 for i in range(200)} | {"vile": 6.0, "awful": 6.0}
    common = " ".join(f"common{i}" for i in range(200))
    assert quality.evidence(f"vile {common} awful", odds) > 0 > quality.evidence(common, odds)


def test_quality_scores_do_not_depend_on_partitions(spark):
    # Made-up texts with many near copies, of which one is learned from.
    rows = [(i, " ".join([prose(i % 40, 60), f"own{i}", "vile" if i % 4 == 0 else ""]), "en", "s") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    one, other = ({r.doc_id: r.text_score for r in quality.score_documents(d, labels).collect()} for d in (docs.coalesce(1), docs.repartition(7, "text")))
    assert one == other


def test_quality_scores_on_held_out_texts(spark, empty):
    # "vile" stands in for a toxic word; the texts are made up.
    rows = [(i, prose(i, 60) + (" vile" if i % 4 == 0 else ""), "en", f"s{i % 3}", "", "", "") for i in range(400)] + [(999, None, None, None, "", "", "")]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)] + [(5000, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.accepted for r in quality.score_documents(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert len(got) == 401 and all(got[i] == (i % 4 != 0) for i in range(400))
    assert quality.score_documents(empty, labels).count() == 0
    assert quality.score_documents(spark.createDataFrame(rows, SCHEMA), labels.limit(0)).count() == 401
