"""Personal data found by weak supervision, with DataFrame functions only.

Certain forms (e-mail and network addresses, payment cards, international phone numbers) are
always reported.  Weaker forms become candidates.  Three kinds of labelers vote on every span: its
format, a gazetteer and the words in front of it.  Expectation-maximisation over the few distinct
vote patterns estimates how reliable each labeler is; the resulting soft labels train a naive Bayes
classifier on the spans' own shape, which decides about the candidates.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from winback.llm.spans import apart_from, bound, find_spans, in_groups, no_spans, running, written
from winback.llm.texts import id_and_text, kept_apart, read_documents

# Each run of characters is tried from its first character only, so that a long run without a
# match costs one pass.  \G: an address may begin right behind the last one.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
    r"[A-Za-z0-9.-]+?(?=\.\.|\.?(?![A-Za-z0-9.-]))"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: common given names that are no ordinary words
GIVEN_NAMES = """
Aaron Adam Ahmed Alan Albert Alexander Ali Alice Amanda Amy Andrea Andreas Andrew Angela Anna Anthony Antonio Barbara Benjamin
Brian Carlos Carol Caroline Catherine Charles Chen Christine Christopher Claudia Daniel David Deborah Dennis Diana Donald Dorothy
Edward Elena Elizabeth Emily Emma Eric Fatima Francesca Franz George Giovanni Giulia Gregory Hannah Hans Heather Helen Henry
Isabella Jacob James Jason Javier Jean Jennifer Jeremy Jessica Johann John Jonathan Jose Joseph Joshua Juan Julia Karen Katharina
Kenneth Kevin Kimberly Klaus Larry Laura Linda Lisa Lucia Luis Margaret Maria Marie Martin Mary Matthew Melissa Michael Michelle
Miguel Mohammed Nancy Nicholas Nicole Olivia Pamela Patricia Patrick Paul Pedro Peter Philip Pierre Priya Rachel Raymond Rebecca
Richard Robert Ronald Ryan Samuel Sandra Sarah Scott Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Ursula Wei
William Wolfgang Yusuf
""".split()
#: words behind a name that make it a place or an institution
PLACES = "Avenue|Bridge|Church|College|County|Drive|Hospital|Institute|Lane|Library|Museum|Park|River|Road|School|Square|Street|University"
_NAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
_SURNAME = rf"(?!(?:{PLACES})\b)(?:(?:de|van|von)\x20)?{_NAME}(?!\x20(?:{PLACES})\b)"

#: weaker forms: kind, pattern
CANDIDATES = {
    "local_phone": r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # a known given name with a surname, or whatever name follows a title
    "person": (
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{'|'.join(GIVEN_NAMES)})(?:\x20\p{{Lu}}\.)?\x20{_SURNAME}"
        rf"|(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20){_NAME}(?:\x20{_SURNAME})?)"
    ),
    # 12 Long Hill Road, Lange Straße 12, Bergstraße 12
    "street_address": (
        rf"(?<![0-9.,-])[0-9]{{1,5}}[A-Za-z]?\x20(?:{_NAME}\x20){{1,3}}(?:Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way)\b"
        r"|(?=\p{Lu})(?<!\p{L})\p{Lu}\p{Ll}{0,30}(?:\x20S|s)tra(?:ß|ss)e\x20[0-9]{1,4}[a-z]?(?![\p{L}0-9])"
    ),
}
#: mail domains, card issuers' first digits, calling codes, countries with account numbers, names, street words written in full
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|de|fr|es|uk|eu)$", "card": r"^[3-6]", "phone": r"^\+(?:1|3[0-9]|4[0-9])",
    "ip": r"^(?!0|127\.|10\.|192\.168\.)", "local_phone": r"^\(?[2-9]", "national_id": r"^(?!000|666|9)",
    "iban": r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)",
    "person": rf"^(?:{'|'.join(GIVEN_NAMES)})\b", "street_address": r"(?:Avenue|Boulevard|Drive|Lane|Road|Street|tra(?:ß|ss)e\x20[0-9]+[a-z]?)$",
}
#: words that announce personal data, and words that announce other numbers
ANNOUNCES = r"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|card|visa|ssn|social|iban|account|address|ip)\b"
DENIES = r"(?i)\b(?:version|page|chapter|isbn|order|invoice|total|figure|section|build)\b"
#: names and postal addresses: learned apart from numbers, and left alone where an organisation is spoken of
NAMED = ("person", "street_address")
ANNOUNCES_NAMED = r"(?i)\b(?:name|mrs?|ms|dr|prof|dear|regards|sincerely|signed|contact|lives?|living|resident|home|address|born|patient)\b"
ORGANISATION = r"(?i)\b(?:inc|ltd|llc|gmbh|corp|corporation|company|foundation|university|institute|museum|copyright|office|store)\b"
VOTERS = ("form", "gazetteer", "context")


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment cards over a string of digits."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def certain_spans(text: Column) -> dict[str, Column]:
    """The spans that are always reported, by kind."""
    return {
        "email": find_spans(text, "email", EMAIL, needs="@"),
        "ip": F.filter(
            find_spans(text, "ip", IP), lambda s: s["value"].rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
        ),
        "card": F.filter(find_spans(text, "card", CARD), lambda s: passes_luhn(digits_of(s["value"]))),
        "phone": F.filter(
            find_spans(text, "phone", PHONE, needs="+"), lambda s: F.length(digits_of(s["value"])).between(9, 15)
        ),
    }


def _context(span: Column) -> Column:
    """What the words in front of a span say about it."""
    before, named = span["before"], span["kind"].isin(*NAMED)
    return (
        F.when(named, F.when(before.rlike(ANNOUNCES_NAMED), 1).otherwise(0))
        .when(before.rlike(ANNOUNCES), 1).when(before.rlike(DENIES), -1).otherwise(0)
    )


def _votes(span: Column) -> dict[str, Column]:
    """1 for personal data, -1 against, 0 for no opinion."""
    digits = F.length(digits_of(span["value"]))
    known = reduce(
        lambda rest, kind: rest.when(span["kind"] == kind, span["value"].rlike(GAZETTEER[kind])),
        list(GAZETTEER)[1:], F.when(span["kind"] == "email", span["value"].rlike(GAZETTEER["email"])),
    )
    return {
        "form": F.when(span["kind"].isin("email", "card", "ip", "phone"), 1).when(digits.isin(9, 10), 1)
        .when(span["kind"].isin(*NAMED) & span["value"].contains(" "), 1).otherwise(0),
        "gazetteer": F.when(known, 1).otherwise(-1),
        "context": _context(span),
    }


def _shape(span: Column) -> dict[str, Column]:
    """What the final classifier sees of a span."""
    return {
        "kind": span["kind"],
        "marks": F.regexp_replace(F.regexp_replace(span["value"], "[A-Za-z0-9]+", "x"), "(.{8}).*", "$1"),
        "ahead": F.coalesce(F.nullif(F.regexp_extract(span["before"], r"([:=(#]|[a-z,.])\s*$", 1), F.lit("")), F.lit("-")),
    }


def estimate_reliability(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    ``patterns`` holds distinct votes and how many spans cast them.  Labelers are taken to err
    independently; the start assumes that most of them are right three times in four.
    """
    believed = {
        votes: 1 / (1 + math.exp(-sum(votes) * math.log(3))) for votes, _ in patterns
    }
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (sum(believed[v] * n for v, n in patterns) + 1) / (total + 2)

        def rate(voter: int, vote: int, personal: bool) -> float:
            weight = [(n * (believed[v] if personal else 1 - believed[v]), v[voter]) for v, n in patterns]
            # a mild prior towards honest labelers keeps the two classes from changing places
            prior = 6.0 if vote == (1 if personal else -1) else 2.0
            return (sum(w for w, x in weight if x == vote) + prior) / (sum(w for w, _ in weight) + 10)

        rates = {
            (i, vote, personal): rate(i, vote, personal)
            for i in range(len(VOTERS)) for vote in (-1, 0, 1) for personal in (True, False)
        }
        believed = {
            votes: 1 / (1 + (1 - share) / share * math.prod(
                rates[i, vote, False] / rates[i, vote, True] for i, vote in enumerate(votes)
            )) for votes, _ in patterns
        }
    return believed


def train_span_classifier(found: DataFrame) -> dict[str, float]:
    """Log-odds of each ``family:feature=value`` of a span's shape, and of any span of a family under ``family:``.

    ``found`` has the ``certain`` and ``possible`` spans of each text.  Numbers are one family, names and postal addresses the other:
    their labelers err in other ways.  A rare value says little, so it is drawn towards the odds of its family.

    Only counts of distinct vote patterns and shapes reach the driver.
    """
    span = F.col("span")
    votes, shape = _votes(span), _shape(span)
    spans = found.select(F.explode(F.concat("certain", "possible")).alias("span"))
    counts = spans.groupBy(
        *(v.alias(f"vote_{k}") for k, v in votes.items()), *(v.alias(f"shape_{k}") for k, v in shape.items())
    ).count().collect()
    odds: dict[str, float] = {}
    for family in ("number", "named"):
        odds |= _family_odds(family, [r for r in counts if (r.shape_kind in NAMED) == (family == "named")], list(shape))
    return odds


def _family_odds(family: str, counts: list[Row], features: list[str]) -> dict[str, float]:
    patterns: dict[tuple[int, ...], float] = {}
    for row in counts:
        key = tuple(row[f"vote_{k}"] for k in VOTERS)
        patterns[key] = patterns.get(key, 0) + row["count"]
    believed = estimate_reliability(list(patterns.items()))
    seen: dict[str, tuple[float, float]] = {}
    for row in counts:
        p = believed[tuple(row[f"vote_{k}"] for k in VOTERS)]
        for name in ["", *(f"{k}={row[f'shape_{k}']}" for k in features)]:
            yes, no = seen.get(name, (0.0, 0.0))
            seen[name] = yes + p * row["count"], no + (1 - p) * row["count"]
    yes, no = seen.pop("", (0.0, 0.0))
    share = (yes + 1) / (yes + no + 2)
    overall = math.log(share / (1 - share))
    return {f"{family}:": overall} | {
        f"{family}:{k}": math.log((yes + 2 * share) / (no + 2 * (1 - share))) - overall for k, (yes, no) in seen.items()
    }


def candidate_spans(text: Column) -> Column:
    """Spans of the weaker forms; the name or address of an organisation is none."""
    return F.concat(*(
        F.filter(spans, lambda s: ~s["before"].rlike(ORGANISATION)) if kind in NAMED else spans
        for kind, spans in ((kind, find_spans(text, kind, pattern)) for kind, pattern in CANDIDATES.items())
    ))


def accepted_spans(possible: Column, odds: dict[str, float]) -> Column:
    """The ``possible`` spans that the trained classifier takes for personal data."""
    table = F.create_map(*(F.lit(x) for pair in odds.items() for x in pair))

    def accepted(span: Column) -> Column:
        family = F.when(span["kind"].isin(*NAMED), "named:").otherwise("number:")
        parts = [F.coalesce(table[F.concat(family, F.lit(f"{k}="), v)], F.lit(0.0)) for k, v in _shape(span).items()]
        return reduce(Column.__add__, parts, table[family]) > 0

    return F.filter(possible, accepted)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``certain`` and ``spans`` (certain and accepted ones) for every whole text.

    Both are arrays of structs with ``kind``, ``start`` and ``end`` in code points, in the order of
    kinds, then starts; accepted spans never overlap certain ones.  A null text has no spans;
    repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    text, certain, possible = F.col("text"), F.col("certain"), F.col("possible")
    found = kept_apart(id_and_text(docs).select(
        "doc_id", F.concat(*certain_spans(text).values()).alias("certain"), candidate_spans(text).alias("possible")
    ))
    odds = train_span_classifier(found)
    return found.select("doc_id", "certain", F.concat(certain, apart_from(accepted_spans(possible, odds), certain)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced together, by the kind of the first.  All columns and rows stay; a null text stays null.
    """
    text = F.col("text")
    found = kept_apart(docs.select(  # texts are searched once, for training and masking
        F.struct(*docs.columns).alias("row"), F.concat(*certain_spans(text).values()).alias("certain"), candidate_spans(text).alias("possible")
    ))
    odds = train_span_classifier(found)
    spans = F.concat(  # accepted ones that overlap certain ones too
        F.coalesce("certain", no_spans()), accepted_spans(F.coalesce("possible", no_spans()), odds)
    )
    chosen = found.select("row", spans.alias("spans"))
    text = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("spans")))
    return chosen.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


#: spans whose stretch of text is cut out together before it is masked: a cut takes time in proportion to the text before it
_STRETCHES = (4096, 64)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or group of overlapping spans, replaced by the kind of the first in brackets."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), s["kind"].alias("kind"))))

    def apart(every: Column) -> Column:
        """Where each group of overlapping spans starts, with its kind and its end."""
        reach = running(F.transform(every, lambda s: -s["last"]), 0, F.greatest)
        starts = F.filter(
            F.arrays_zip(every.alias("span"), reach.alias("reach")), lambda x: (x["span"]["start"] >= x["reach"])
        )
        last = F.array_max(F.transform(every, lambda s: -s["last"]))
        return bound(starts, lambda first: F.zip_with(
            first, F.concat(F.transform(F.slice(first, 2, F.size(first)), lambda x: x["reach"]), F.array(last)),
            lambda x, end: F.struct(x["span"]["start"].alias("start"), end.alias("end"), x["span"]["kind"].alias("kind")),
        ))

    def replaced(part: Column, offset: Column, mine: Column, sizes: tuple[int, ...]) -> Column:
        """A stretch of text, which starts at ``offset`` and runs to the end of its last span."""
        if not sizes:
            ends = F.concat(F.array(offset), F.transform(mine, lambda s: s["end"]))
            return F.array_join(F.zip_with(mine, F.slice(ends, 1, F.size(mine)), lambda s, at: F.concat(
                F.substring(part, at - offset + 1, s["start"] - at), F.lit("["), F.upper(s["kind"]), F.lit("]")
            )), "")
        return bound(in_groups(mine, sizes[0]), lambda groups: F.array_join(F.transform(groups, lambda g, i: bound(
            F.when(i == 0, offset).otherwise(F.element_at(F.get(groups, i - 1), -1)["end"]),
            lambda at: bound(
                F.substring(part, at - offset + 1, F.element_at(g, -1)["end"] - at), lambda inner: replaced(inner, at, g, sizes[1:])
            ),
        )), ""))

    return bound(bound(ordered, apart), lambda groups: F.concat(
        replaced(text, F.lit(0), groups, _STRETCHES), F.substring(text, F.element_at(groups, -1)["end"] + 1, F.length(text))
    ))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = find_personal_data(read_documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("email", "ip", "card", "phone"))
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("certain")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
