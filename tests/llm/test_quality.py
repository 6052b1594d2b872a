"""Quality rules by brute force, host verdicts and the learned classifier."""

import random
from collections import Counter

import numpy as np

from tests.llm.rows import odd_rows, ordered, table
from winback.llm import classifier, quality


def measured(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines, seen, copies = (text or "").split("\n"), set(), 0
    for line in lines:
        copies += line in seen and bool(line.strip())
        seen.add(line)
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), copies, len(repeated)


def test_measures(spark):
    rows = odd_rows() + [(50, "a b c a b c d"), (51, "#* x |\n#* x |\n\n\n y"), (52, "é à\x0bü")]
    got = quality.judge_documents(table(spark, rows)).collect()
    want = [(i, *measured(t)) for i, t in rows]
    assert ordered(tuple(r)[:6] for r in got) == ordered(want)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.judge_documents(table(spark, [])).count() == 0


def test_host_decides_about_common_failures(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    marked = plain + " #" * 20  # fails the rule on symbols
    rows = [(i, marked if i < 30 or i == 100 else plain) for i in range(400)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(table(spark, rows, lambda i: "bad" if i < 40 else "good")).collect()}
    assert not any(kept[i] for i in range(30))
    assert all(kept[i] for i in range(30, 400))  # clean documents of the bad host, one lapse on the good one


def test_single_lapses_on_tiny_hosts_are_forgiven(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    marked = plain + " #" * 20  # fails the rule on symbols
    rows = [(i, marked if i < 5 or i >= 1000 and i % 3 == 0 else plain) for i in range(1300)]
    hosts = table(spark, rows, lambda i: f"host{i}" if i < 1000 else "large")
    kept = {r.doc_id: r.kept for r in quality.judge_documents(hosts).collect()}
    assert all(kept[i] for i in range(1000))  # one document each, rare failures
    assert not any(kept[i] for i in range(1000, 1300) if i % 3 == 0)


def test_repeated_lines_count_in_short_texts(spark):
    lines = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(4)]
    rows = [(i, "\n".join([*lines, *["more"] * 5])) for i in range(5)]
    assert [(r.base_failed, r.kept) for r in quality.judge_documents(table(spark, rows)).collect()] == [(False, False)] * 5


def test_classifier_separates_held_out_rows(spark):
    draw = random.Random(3)

    def prose():
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(40, 120))) + "."

    def junk():
        word = prose().split()[0]
        return draw.choice([f"{word} " * 60, prose().replace(" ", "### "), prose().upper().replace(" ", "!! ")])

    rows = [(i, prose() if i % 4 else junk()) for i in range(600)] + [(None, None), (601, "")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(1000, None)], "doc_id long, quality int")
    model = classifier.train(table(spark, rows), labels)
    scored = classifier.score(table(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scored)
    right = [r.predicted == int(r.doc_id % 4 > 0) for r in scored if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert np.mean(right) > 0.95
    assert classifier.keep_good(table(spark, rows), labels).columns == table(spark, rows).columns
    untrained = classifier.train(table(spark, rows), labels.where("false"))
    assert {r.score for r in classifier.score(table(spark, rows), untrained).collect()} == {0.5}
