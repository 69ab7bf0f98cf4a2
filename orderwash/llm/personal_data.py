"""Find personal data in texts.

Four kinds have a format that settles the matter: e-mail and IP addresses, card
numbers and international phone numbers.  Other spans only look like one of
them.  On those several weak labelers vote, and expectation-maximisation finds out how far
each can be trusted, from how they agree and from the matches that a format has settled.  The labels that it arrives at train a
classifier of spans, which decides what is added.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import saved

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats, and a start only where a run starts or the last match ended, keep long runs of characters linear.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
FORMATS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms that people use for the same data, which may also be something else.
LOOSE = {
    "email": _LOCAL + r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: A text without a match of this has none of the pattern either.
_HINT = {"email": "[@\\[(]", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]", "phone": r"\+[0-9]|[0-9][0-9]"}

#: Words near a span that speak for its kind, and ones that speak against any.
CUES = {"email": "e-?mail|contact|write|reach|address", "ip": "ip|host|server|address|login|client",
        "card": "card|visa|mastercard|amex|credit|debit|payment", "phone": "phone|call|tel|mobile|fax|contact|reach|cell"}
AGAINST = "version|release|section|isbn|issn|order|invoice|part|serial|item|build|figure|chapter"
#: Known beginnings or ends: common top-level domains, issuers' first digits, area codes and exchanges that exist.
GAZETTEER = {"email": r"(?i)(com|org|net|edu|gov|io|de|fr|es|uk|info)$", "ip": r"^(?!0|127|22[4-9]|23\d|24\d|25\d)",
             "card": "^(4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^\+|^\(?[2-9][0-8][0-9]\)?[\x20.-]{1,2}[2-9]"}
#: Parts what stands before a span from what stands after it.
_HERE = "\x00"


def _matches(text: Column, kind: str, pattern: str, loose: bool) -> Column:
    """All matches with the length of the text between each and the one before, and with what stands around them."""
    parts, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Zipped, so that the text is split for all matches at once.
    each = F.arrays_zip(values.alias("value"), parts.alias("gap"), F.slice(parts, F.lit(2), F.size(parts)).alias("after"))
    found = F.transform(F.filter(each, lambda x: x["value"].isNotNull()), lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.lit(loose).alias("loose"), i.alias("n"), x["value"].alias("value"),
        F.char_length(x["gap"]).alias("gap"),
        F.lower(F.concat(F.right(x["gap"], F.lit(30)), F.lit(_HERE), F.left(x["after"], F.lit(15)))).alias("around")))
    return F.when(text.rlike(_HINT[kind]), found)


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _settled(kind: Column, value: Column, digits: Column) -> Column:
    """Whether a match of a format is what it seems."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    n = F.length(digits)
    return (F.when(kind == 0, True).when(kind == 1, value.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(kind == 2, F.when(n.between(14, 19), _luhn(digits)).otherwise(False)).otherwise(n.between(10, 15)))


def _by_kind(kind: Column, value: Column, patterns: dict[str, str]) -> Column:
    out = F.lit(False)
    for i, name in enumerate(KINDS):
        out = F.when(kind == i, value.rlike(patterns[name])).otherwise(out)
    return out


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each span that may be personal data, and one with a null ``kind`` for each document without any.

    ``row`` tells apart documents with equal ids.  ``base`` marks spans whose format
    settles the matter.  ``start`` and ``end`` count code points; the end is not included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    all_of = [_matches(text, k, p, False) for k, p in FORMATS.items()] + [_matches(text, k, p, True) for k, p in LOOSE.items()]
    found = F.flatten(F.filter(F.array(*all_of), lambda x: x.isNotNull()))
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), found.alias("found")))
    spans = rows.repartition("row").select("row", "id", F.explode_outer("found").alias("x")).select("row", "id", "x.*")
    so_far = Window.partitionBy("row", "kind", "loose").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    spans = (spans.withColumn("end", F.sum(F.col("gap") + F.char_length("value")).over(so_far))
             .withColumn("start", F.col("end") - F.char_length("value"))
             .withColumn("digits", F.regexp_replace("value", "[^0-9]", "")))
    spans = spans.withColumn("base", ~F.col("loose") & _settled(F.col("kind"), F.col("value"), F.col("digits")))
    # Base spans that start earlier and end inside, or start inside; both frames grow from the front, so each is summed up once.
    forward = Window.partitionBy("row").orderBy("start", F.col("base").desc(), "end").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy("row").orderBy(F.col("start").desc(), "base", F.col("end").desc()).rowsBetween(Window.unboundedPreceding, -1)
    covered = (F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(forward) > F.col("start"), F.lit(False))
               | F.coalesce(F.min(F.when(F.col("base"), F.col("start"))).over(backward) < F.col("end"), F.lit(False)))
    return spans.withColumn("covered", covered)


def _nearest_word(kind: Column, around: Column) -> Column:
    """Of the words that speak for or against a span's kind, the last one before it, or else the first one after it."""
    out = F.lit("")
    for i, name in enumerate(KINDS):
        words = rf"\b({CUES[name]}|{AGAINST})\b"
        before = F.regexp_extract(around, rf"(?s)^[^{_HERE}]*{words}[^{_HERE}]*{_HERE}", 1)
        after = F.regexp_extract(around, rf"(?s){_HERE}.*?{words}", 1)
        out = F.when(kind == i, F.when(before != "", before).otherwise(after)).otherwise(out)
    return out


def with_votes(spans: DataFrame) -> DataFrame:
    """Add what each labeler says: 1 for personal data, 0 against it, -1 for nothing."""
    kind, word = F.col("kind"), _nearest_word(F.col("kind"), F.col("around"))
    context = F.when(word == "", -1).when(word.rlike(f"^({AGAINST})$"), 0).otherwise(1)
    # All loose matches have the same form, which says nothing about them.
    return (spans.withColumn("by_format", F.when(F.col("loose"), -1).otherwise(F.col("base").cast("int")))
            .withColumn("by_list", _by_kind(kind, F.col("value"), GAZETTEER).cast("int")).withColumn("by_context", context))


LABELERS = ("by_format", "by_list", "by_context")


@dataclass
class Reliabilities:
    """How often each labeler says yes to personal data and to other spans, and the share of personal data."""

    share: float
    yes: dict[str, tuple[float, float]]

    def probability(self, votes: dict[str, int]) -> float:
        odds = math.log(self.share / (1 - self.share))
        for name, (true, false) in self.yes.items():
            if votes[name] >= 0:
                odds += math.log(true / false) if votes[name] else math.log((1 - true) / (1 - false))
        return 1 / (1 + math.exp(-odds))


def estimate(patterns: list[tuple[dict[str, int], int]], settled: list[tuple[dict[str, int], int, float]] = [], turns: int = 50) -> Reliabilities:
    """Expectation-maximisation over how often each combination of votes occurs.

    ``settled`` has combinations of spans known to be personal data (1.0) or not (0.0).  They tell how reliable
    the labelers are, but not how common personal data is among the other spans.  Votes that always agree fit any
    reliability, so rates are drawn towards those of a fair labeler, and the share towards a half.
    """
    found = Reliabilities(0.5, dict.fromkeys(LABELERS, (0.8, 0.2)))
    for _ in range(turns):
        weighed = [(votes, n, found.probability(votes)) for votes, n in patterns]
        total, true = sum(n for _, n, _ in weighed), sum(n * p for _, n, p in weighed)
        yes = {}
        for name in LABELERS:
            own = [(v[name], n * p, n * (1 - p)) for v, n, p in [*weighed, *settled] if v[name] >= 0]
            fair = 2 + total / 4
            yes[name] = ((0.8 * fair + sum(t for v, t, _ in own if v)) / (fair + sum(t for _, t, _ in own)),
                         (0.2 * fair + sum(f for v, _, f in own if v)) / (fair + sum(f for _, _, f in own)))
        found = Reliabilities((true + (total + 2) / 2) / (2 * total + 2), yes)
    return found


def _features() -> dict[str, Column]:
    """What the classifier sees of a span; each has few values."""
    marks = F.regexp_replace("value", "[A-Za-z0-9]", "")
    separators = (F.when(marks == "", "none").when(marks.rlike("^-+$"), "dashes").when(marks.rlike("^ +$"), "spaces")
                  .when(marks.rlike(r"^\.+$"), "dots").otherwise("mixed"))
    return {"separators": separators, "context": F.col("by_context").cast("string"), "list": F.col("by_list").cast("string")}


def _classifier(seen: list, names: list[str]) -> Column:
    """Log odds that a loose match is personal data, learned for each kind from all spans' votes."""
    odds = F.lit(-math.inf)
    for kind in sorted({r["kind"] for r in seen if r["loose"]}):
        own = [({name: r[name] for name in LABELERS}, r) for r in seen if r["kind"] == kind]
        open_ = [(votes, r) for votes, r in own if r["loose"]]
        trust = estimate([(votes, r["count"]) for votes, r in open_],
                         [(votes, r["count"], float(votes["by_format"])) for votes, r in own if not r["loose"]])
        totals, sums = [1.0, 1.0], {}
        for votes, r in open_:
            p = trust.probability(votes)
            for i, weight in enumerate((r["count"] * p, r["count"] * (1 - p))):
                totals[i] += weight
                for name in names:
                    sums.setdefault((name, r["f_" + name]), [0.5, 0.5])[i] += weight
        score = F.lit(math.log(totals[0] / totals[1]))
        for name in names:
            told = [(value, math.log(t / totals[0]) - math.log(f / totals[1])) for (of, value), (t, f) in sorted(sums.items()) if of == name]
            score = score + F.coalesce(F.create_map(*[F.lit(x) for pair in told for x in pair])[_features()[name]], F.lit(0.0))
        odds = F.when(F.col("kind") == kind, score).otherwise(odds)
    return odds


def find_personal_data(docs: DataFrame, sure: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data of every document.

    Returns one row per input row: the id, ``base`` and ``spans``.  Both are arrays of ``start``,
    ``kind`` (its place in KINDS) and ``end``, in this order; ``base`` has the spans that their format settles, ``spans``
    also those that the classifier gives a probability of ``sure`` at least and
    that overlap none of the former.  Null texts count as empty.
    """
    spans = saved(with_votes(candidates(docs, id_col, text_col)))
    names = list(_features())
    shown = spans.where("kind is not null").select("kind", "loose", *LABELERS, *[c.alias(f"f_{name}") for name, c in _features().items()])
    # Kinds, votes and features have few values each, so this table is small however many spans there are.
    odds = _classifier(shown.groupBy(*shown.columns).count().collect(), names)

    span = F.struct("start", "kind", "end")
    added = F.col("loose") & ~F.col("covered") & (1 / (1 + F.exp(-odds)) >= sure)
    return (spans.groupBy("row").agg(F.first("id").alias(id_col), F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
                                     F.array_sort(F.collect_list(F.when(F.col("base") | added, span))).alias("spans")).drop("row"))


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    wanted = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == wanted)).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
