"""Secrets in texts, linked from the parts of a credential, with DataFrame functions only.

Assignments to secret names, access keys and long hexadecimal keys are always reported.  Weaker
candidates (a login name, a random-looking string, an address of a service) say little alone.  They
are joined to the other parts that lie within the same scope, an interval of characters around
them, and reported only when an identifier and a secret occur there together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.llm.spans import apart_from, find_spans, no_spans, written
from winback.llm.texts import id_and_text, kept_apart, read_documents

_NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
ASSIGN = _NAMED + "++"
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: weaker parts of a credential: kind, the part it plays, pattern
CANDIDATES = {
    "login": ("identifier", r"""(?i:\b(?:user(?:name)?|login|client_?id|account_?id))["']?\x20?[:=]\x20?["']?[A-Za-z0-9@._-]{3,}+"""),
    "random": (
        "secret",
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])"
        r"[A-Za-z0-9+/_=-]{20,}+",
    ),
    "endpoint": ("endpoint", r"(?i:\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://)[^\s\"'<>]{4,}+"),
}
#: the part that a certain find plays
PARTS = {"assign": "secret", "access": "identifier", "hex": "secret"}
#: characters on either side of a part in which its complements may lie
SCOPE = 300


def certain_secrets(text: Column) -> Column:
    """Spans that are always reported, by start, then kind."""
    spans = F.concat(
        F.filter(find_spans(text, "assign", ASSIGN), lambda s: s["value"].rlike(f"^{_NAMED}{{6,}}$")),
        find_spans(text, "access", ACCESS, needs="AKIA"),
        find_spans(text, "hex", HEX),
    )
    rank = F.create_map(F.lit("assign"), F.lit(0), F.lit("access"), F.lit(1), F.lit("hex"), F.lit(2))
    return F.array_sort(spans, lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]
    ).otherwise(rank[a["kind"]] - rank[b["kind"]]))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Join every part with the parts around it in the same text.

    ``parts`` has ``row`` (the text), ``part`` and a ``span``.  Adds whether identifiers, secrets and
    endpoints lie at most ``scope`` characters from the span, itself included.  Of the parts that
    start earlier the one that ends last is nearest, and of the later ones the first, so the join
    returns one row per part however many lie close together.
    """
    start, end = F.col("span.start"), F.col("span.end")
    earlier, later = (Window.partitionBy("row").orderBy(order) for order in (start.asc(), start.desc()))

    def near(part: str) -> Column:
        same = F.col("part") == part
        last_end, next_start = F.max(F.when(same, end)).over(earlier), F.min(F.when(same, start)).over(later)
        return F.coalesce(last_end >= start - scope, F.lit(False)) | F.coalesce(next_start <= end + scope, F.lit(False))

    return parts.select("*", *(near(part).alias(f"near_{part}") for part in ("identifier", "secret", "endpoint")))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id``, ``certain`` and ``spans`` (certain and linked ones) for every whole text.

    Both are arrays of structs with ``kind``, ``start`` and ``end`` in code points, by start.  A null
    text has no spans; repeated rows stay repeated, each linked by itself; other columns of ``docs``
    are ignored.
    """
    text = F.col("text")
    weak = [find_spans(text, kind, pattern) for kind, (_, pattern) in CANDIDATES.items()]
    found = kept_apart(
        id_and_text(docs).select("doc_id", certain_secrets(text).alias("certain"), F.concat(*weak).alias("weak"))
        .withColumn("weak", apart_from(F.col("weak"), F.col("certain")))
        .withColumn("row", F.monotonically_increasing_id())
    )
    roles = PARTS | {kind: part for kind, (part, _) in CANDIDATES.items()}
    role = F.create_map(*(F.lit(x) for pair in roles.items() for x in pair))
    parts = found.where(F.size("weak") > 0).select("row", F.explode(F.concat("certain", "weak")).alias("span"))
    linked = link_parts(parts.withColumn("part", role[F.col("span.kind")]), scope).where(
        F.col("span.kind").isin(*CANDIDATES) & F.col("near_identifier") & F.col("near_secret")
    )
    reported = linked.groupBy("row").agg(F.collect_list("span").alias("linked"))
    every = F.concat("certain", F.coalesce("linked", no_spans()))
    return found.join(reported, "row", "left").select(
        "doc_id", "certain", F.array_sort(every, lambda a, b: F.when(
            a["start"] != b["start"], a["start"] - b["start"]
        ).when(a["kind"] < b["kind"], -1).when(a["kind"] > b["kind"], 1).otherwise(0)).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = find_secrets(read_documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(written(F.col("certain")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
