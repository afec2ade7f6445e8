"""Personal data in texts: fixed shapes, and a span classifier trained from weak labelers.

Everything runs in built-in functions. Patterns mark their matches with a private character,
and splitting at the mark gives each match with its place and the words before it.

E-mail addresses, IP addresses, payment cards and international phone numbers are taken by
their shape. For other candidates (number groups, spelled-out addresses, names after a title)
three labelers vote: strict patterns, a gazetteer and the context. Expectation-maximisation
estimates how reliable each labeler is, and a naive Bayes classifier over the votes and the span's own
features learns from the resulting probabilities. Votes that no training span had count as much as their
labeler is reliable.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.arrays import before, let, running

MARK, INSTEAD = "\ue000", "\ue001"  # private-use characters; a text's own marks are read as INSTEAD
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
ADDED = "personal"

CANDIDATE = (
    r"(?<![\p{L}0-9+])[0-9](?:[\x20./-]?[0-9]){5,}+(?!\p{L})"
    r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9.-]++"
    r"|\b(?:Mr|Mrs|Ms|Dr|Prof)\b\.?\x20\p{Lu}\p{L}++(?:\x20\p{Lu}\p{L}++)?"
)
BEFORE = 32  # characters of context
STRICT_YES = r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|.*[\[(]at[\])].*\..*)$"
STRICT_NO = r"^(?:[0-9]+|(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})$"
# Common given names and mail domains.
GAZETTEER = (r"(?i)\b(?:james|mary|john|anna|robert|maria|michael|linda|david|laura|thomas|julia|peter|sarah|carlos|sofia"
             r"|pierre|claire|hans|petra|gmail|outlook|yahoo|hotmail|icloud|proton)\b")
CONTEXT_YES = r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|ssn|social security|passport|licen[cs]e|tax id|born|birth|contact|e-?mail|mail|name|patient|account|iban|address)\b[^\p{L}]{0,6}(?:me|is|at|no|number|nr)?[^\p{L}]{0,4}$"
CONTEXT_NO = r"(?i)\b(?:order|invoice|version|isbn|page|chapter|model|serial|ticket|total|price|sum|build)\b[^\p{L}]{0,6}(?:no|number|nr)?[^\p{L}]{0,4}$"
FOUND = "array<struct<start:int,rank:int,kind:string,end:int,found:string,before:string>>"


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Matches of a pattern, left to right, with places in code points and the text before them."""
    def located(parts: Column) -> Column:
        # Every second part is a match.
        ends = running(F.transform(parts, lambda part: F.length(part)), lambda a, b: a + b, F.lit(0))
        return let(ends, lambda ends: F.transform(F.sequence(F.lit(2), F.size(parts), F.lit(2)), lambda i: F.struct(
            F.element_at(ends, i - 1).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.element_at(ends, i).alias("end"),
            F.element_at(parts, i).alias("found"), F.right(F.element_at(parts, i - 1), F.lit(BEFORE)).alias("before"))))

    marked = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)
    return let(marked, lambda parts: F.when(F.size(parts) > 1, located(parts)).otherwise(F.from_json(F.lit("[]"), FOUND)))


def _passes_luhn(found: Column) -> Column:
    digits = F.reverse(F.regexp_replace(found, "[^0-9]", ""))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.length(digits).between(12, 19) & (F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0)


def fixed_shapes(text: Column) -> Column:
    """E-mail and IP addresses, payment cards and phone numbers, unsorted."""
    none = F.from_json(F.lit("[]"), FOUND)
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    digits = lambda s: F.length(F.regexp_replace(s["found"], "[^0-9]", ""))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL, "email", 0)).otherwise(none),
        F.filter(_matches(text, IP, "ip", 1), lambda s: s["found"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        F.filter(_matches(text, CARD, "card", 2), lambda s: _passes_luhn(s["found"])),
        F.when(F.contains(text, F.lit("+")), F.filter(_matches(text, PHONE, "phone", 3), lambda s: digits(s).between(9, 15)))
        .otherwise(none))


def _votes(span: Column) -> Column:
    """One character per labeler: y (personal), n (not) or - (no opinion)."""
    vote = lambda yes, no: F.when(yes, "y").when(no, "n").otherwise("-")
    fixed = span["rank"] < len(KINDS)
    return F.concat(
        vote(fixed | span["found"].rlike(STRICT_YES), span["found"].rlike(STRICT_NO)),
        vote(F.concat_ws(" ", span["before"], span["found"]).rlike(GAZETTEER), F.lit(False)),
        vote(span["before"].rlike(CONTEXT_YES), span["before"].rlike(CONTEXT_NO)))


def _features(span: Column) -> list[Column]:
    """What the final classifier sees of a span beside the votes: its characters and its length."""
    found = span["found"]
    shape = (F.when(found.rlike(r"[\[(@]"), "address").when(found.rlike(r"\p{L}"), "words")
             .when(found.rlike("^[0-9]+$"), "digits").when(found.rlike(r"^[0-9]{3}\D"), "threes").otherwise("groups"))
    size = F.when(F.length(found) < 9, "short").when(F.length(found) < 13, "medium").otherwise("long")
    return [F.concat(F.lit("shape:"), shape), F.concat(F.lit("size:"), size)]


LABELERS = ("strict", "gazetteer", "context")  # in the order of their votes
TRUST = 5.0  # training spans that a labeler's reliability weighs as much as


@dataclass(frozen=True)
class SpanModel:
    """Log odds of a span being personal: a prior and one weight per feature value."""

    prior: float
    weights: dict[str, float]
    reliabilities: tuple[float, ...] = ()

    def odds(self, span: Column) -> Column:
        if not self.weights:
            return F.lit(self.prior)
        table = F.create_map(*[F.lit(x) for pair in self.weights.items() for x in pair])
        weight = lambda feature: F.coalesce(F.element_at(table, feature), F.lit(0.0))
        voted = let(_votes(span), lambda votes: sum(
            (weight(F.concat(F.lit(f"{name}:"), F.substring(votes, i, 1))) for i, name in enumerate(LABELERS, 1)), F.lit(0.0)))
        return sum(map(weight, _features(span)), F.lit(self.prior) + voted)


def estimate(rows: list[tuple[str, tuple[str, ...], int]], rounds: int = 50) -> SpanModel:
    """Fit from counts of (votes, features): labeler reliabilities first, then the classifier.

    The start trusts each labeler at 0.8 and takes three in ten spans as personal. Rows without
    features are fixed shapes, which are known to be personal.
    """
    right, prior = [0.8] * len(LABELERS), 0.3
    open_total = sum(n for _, features, n in rows if features)
    chance: list[float] = []
    for _ in range(rounds):
        chance = []
        for votes, features, _ in rows:
            yes, no = (prior, 1 - prior) if features else (1.0, 0.0)
            for vote, r in zip(votes, right):
                if vote != "-":
                    yes, no = (yes * r, no * (1 - r)) if vote == "y" else (yes * (1 - r), no * r)
            chance.append(yes / (yes + no))
        prior = (sum(p * n for p, (_, features, n) in zip(chance, rows) if features) + 3) / (open_total + 10)
        for i in range(len(LABELERS)):
            agreed, voted = 0.8 * TRUST, TRUST
            for p, (votes, _, n) in zip(chance, rows):
                if votes[i] != "-":
                    agreed += n * (p if votes[i] == "y" else 1 - p)
                    voted += n
            right[i] = min(0.99, max(0.51, agreed / voted))

    yes, no, voted_yes, voted_no = (defaultdict(float) for _ in range(4))
    for p, (votes, features, n) in zip(chance, rows):
        if features:
            yes["all"], no["all"] = yes["all"] + n * p, no["all"] + n * (1 - p)
            for name, vote in zip(LABELERS, votes):
                if vote != "-":
                    yes[f"{name}:{vote}"], no[f"{name}:{vote}"] = yes[f"{name}:{vote}"] + n * p, no[f"{name}:{vote}"] + n * (1 - p)
                    voted_yes[name], voted_no[name] = voted_yes[name] + n * p, voted_no[name] + n * (1 - p)
            for f in features:
                yes[f], no[f] = yes[f] + n * p, no[f] + n * (1 - p)

    def weight(f: str, yes_total: float, no_total: float, if_yes: float, if_no: float) -> float:
        """Log odds that a feature adds, from what was seen of it and from TRUST spans as expected."""
        return (math.log((yes[f] + TRUST * if_yes) / (yes_total + TRUST)) - math.log((no[f] + TRUST * if_no) / (no_total + TRUST)))

    weights = {}
    for name, r in zip(LABELERS, right):
        weights[f"{name}:y"] = weight(f"{name}:y", voted_yes[name], voted_no[name], r, 1 - r)
        weights[f"{name}:n"] = weight(f"{name}:n", voted_yes[name], voted_no[name], 1 - r, r)
    for f in sorted({f for _, features, _ in rows for f in features}):
        usual = (yes[f] + no[f]) / (yes["all"] + no["all"])
        weights[f] = weight(f, yes["all"], no["all"], usual, usual)
    return SpanModel(math.log((yes["all"] + 3) / (no["all"] + 7)), weights, tuple(right))


def _clean(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), MARK, INSTEAD)


def _candidates(clean: Column, base: Column) -> Column:
    """Candidate spans that overlap none of the ``base`` spans."""
    fixed = lambda s: s["rank"] < len(KINDS)
    far = F.lit(2 ** 31 - 1)

    def free(spans: Column) -> Column:
        # In the order of starts, a span is free if all earlier ones have ended and the next one begins after it.
        ended = before(running(F.transform(spans, lambda s: F.when(fixed(s), s["end"]).otherwise(0)), F.greatest, F.lit(0)), F.lit(0))
        begun = F.transform(F.reverse(spans), lambda s: F.when(fixed(s), s["start"]).otherwise(far))
        coming = F.reverse(before(running(begun, F.least, far), far))
        return let(F.struct(ended.alias("ended"), coming.alias("coming")), lambda near: F.filter(spans, lambda s, i: (
            ~fixed(s) & (F.get(near["ended"], i) <= s["start"]) & (F.get(near["coming"], i) >= s["end"]))))

    found = _matches(clean, CANDIDATE, ADDED, len(KINDS))
    return let(found, lambda c: F.when((F.size(c) > 0) & (F.size(base) > 0), let(F.sort_array(F.concat(base, c)), free)).otherwise(c))


def fit(documents: DataFrame, text: str = "text") -> SpanModel:
    """Learn the span classifier from all fixed shapes of all texts, and all other candidates that overlap none.

    Only counts per combination of votes and feature values reach the driver; there are at
    most a few hundred combinations, whatever the number of documents.
    """
    clean = documents.select(_clean(F.col(text)).alias("clean"))
    spans = clean.select(F.explode(let(fixed_shapes(F.col("clean")), lambda base: F.concat(base, _candidates(F.col("clean"), base)))).alias("span"))
    # Fixed shapes teach how reliable the labelers are; what other spans look like is learned from these alone.
    features = F.when(F.col("span.rank") < len(KINDS), F.array().cast("array<string>")).otherwise(F.array(*_features(F.col("span"))))
    counted = spans.groupBy(_votes(F.col("span")).alias("votes"), features.alias("features")).count()
    return estimate(sorted((r["votes"], tuple(r["features"]), r["count"]) for r in counted.collect()))


def personal_spans(text: Column, model: SpanModel | None = None) -> Column:
    """Personal data as an array of kind, start and end (code points), by start and then kind.

    Null and empty texts have none. Without a model only the fixed shapes are returned;
    a model adds the candidates it finds likely that overlap none of those.
    """
    def added(clean: Column, base: Column) -> Column:
        return base if model is None else F.concat(base, F.filter(_candidates(clean, base), lambda s: model.odds(s) >= 0))

    spans = let(_clean(text), lambda clean: let(fixed_shapes(clean), lambda base: added(clean, base)))
    return F.transform(F.sort_array(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
