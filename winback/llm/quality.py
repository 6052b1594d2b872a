"""Quality rules judged per document and per host.

Every text is measured once.  Rule failures are added up by host, and each host's failure
rates are drawn towards what is usual for hosts by an empirical beta prior, so that a host with
three documents is not condemned for one of them.  The host verdicts then return to the
documents: where a kind of failure is common, a document that shows it is rejected; elsewhere
the same failure is forgiven.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.texts import SPACES, kept_apart, map_texts, read_documents

SYMBOLS = b"#*$%&|<>"
#: rules whose failures only count on hosts where they are common
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars > 12 * n_words OR word_chars < 2 * n_words",
}
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in ``words``, first ones included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    starts = [counts[w] > 1 for w in windows]
    edge = [False, False]
    return sum(map(any, zip([*starts, *edge], [False, *starts, False], [*edge, *starts], strict=True)))


def measure(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The figures of ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def host_verdicts(measured: DataFrame, usual: float) -> DataFrame:
    """One row per host with ``strict_<rule>``: its shrunken failure rate is above ``usual``.

    The beta prior of a rule has the mean of the hosts' rates, and their variance less what chance adds to it:
    the rates of small hosts scatter even if all are alike.  Where nothing is left, as with a single host or with hosts of
    one document each, the prior weighs as much as a thousand documents.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.col(f"fails_{r}").cast("long")).alias(r) for r in HOST_RULES)
    )
    moments = hosts.agg(
        F.avg(1 / F.col("n")).alias("chance"),
        *(F.coalesce(F.avg(F.col(r) / F.col("n")), F.lit(0.0)).alias(f"mean_{r}") for r in HOST_RULES),
        *(F.coalesce(F.var_pop(F.col(r) / F.col("n")), F.lit(0.0)).alias(f"var_{r}") for r in HOST_RULES),
    )

    def shrunken(rule: str):
        mean, chance = F.col(f"mean_{rule}"), F.col("chance")
        spread = F.when(chance < 1, (F.col(f"var_{rule}") - mean * (1 - mean) * chance) / (1 - chance))
        weight = F.when(spread > 0, F.least(F.lit(1000.0), mean * (1 - mean) / spread - 1)).otherwise(1000.0)
        weight = F.greatest(weight, F.lit(0.0))
        return (F.col(rule) + weight * mean) / (F.col("n") + weight)

    return hosts.crossJoin(F.broadcast(moments)).select(  # one row
        "host", *((shrunken(r) > usual).alias(f"strict_{r}") for r in HOST_RULES)
    )


def judge_documents(
    docs: DataFrame, host: str = "source", fewest_words: int = 50, most_repeated: int = 50, usual: float = 0.02
) -> DataFrame:
    """Measure every whole text and decide which documents to keep.

    A document fails outright (``base_failed``) with fewer than ``fewest_words`` words or with more
    than ``most_repeated`` percent of them in repeated three-word windows.  Otherwise it is rejected
    if it fails a rule of ``HOST_RULES`` that its host breaks at a shrunken rate above ``usual``.
    A null text has no words.  Rows with a null host form one host of their own; repeated rows count
    each time; other columns of ``docs`` are ignored.
    """
    measured = map_texts(docs, lambda: lambda texts: list(map(measure, texts)), MEASURES, carry={"host": F.col(host).cast("string")})
    measured = kept_apart(measured.select("*", *(F.expr(e).alias(f"fails_{r}") for r, e in HOST_RULES.items())))
    judged = measured.join(
        host_verdicts(measured, usual).withColumnRenamed("host", "of_host"),
        F.col("host").eqNullSafe(F.col("of_host")), "left",
    )
    rejected = F.lit(False)
    for rule in HOST_RULES:
        rejected = rejected | (F.col(f"fails_{rule}") & F.coalesce(f"strict_{rule}", F.lit(False)))
    base = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~rejected).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document, with its source as the host."""
    return judge_documents(read_documents(spark, folder))
