"""Small document tables that the tests build; all texts, names and credentials are made up."""

import random

SCHEMA = (
    "doc_id long, text string, source string, n_words string, block string, size long, code string, row string, "
    "score string, hits string, spans string, key string"
)


def table(spark, rows, source=lambda i: "a"):
    """Documents with further columns whose names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, source(i), *["x"] * 2, 7, *["x"] * 6) for i, t in rows], SCHEMA)


def odd_rows(seed=0, n=80):
    """Texts put together from few pieces, with repeated rows, repeated and null ids, null and empty texts."""
    draw = random.Random(seed)
    pieces = ["".join(draw.choices("ab \n", k=draw.randint(5, 160))) for _ in range(9)] + ["a " * 60, "é" * 60, " The end.\n"]
    rows = [(draw.choice([None, *range(40)]), "".join(draw.choices(pieces, k=draw.randint(0, 5)))) for _ in range(n)]
    return [*rows, rows[0], (1, None), (None, None), (2, ""), (3, " \n "), (4, "long " * 30_000)]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, *map(str, r)))
