"""SimHash components equal those of all pairs."""

import numpy as np
import xxhash

from tests.llm.rows import odd_rows, table
from winback.llm import simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes):
    root = list(range(len(codes)))
    for _ in codes:
        before = list(root)
        for i in range(len(codes)):
            near = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 3)
            low = min(root[j] for j in near)
            for j in near:
                root[j] = min(root[j], low)
        if root == before:
            return root
    return root


def test_index_finds_every_link():
    draw = np.random.default_rng(1)
    codes = []
    for centre in draw.integers(0, 2**63, 12).tolist():
        for _ in range(25):  # chains of codes a few bits apart
            centre ^= sum(1 << b for b in draw.choice(64, draw.integers(0, 5), replace=False).tolist())
            codes.append(centre)
    codes = np.unique(np.array(codes, np.uint64))
    parent = np.arange(len(codes))
    for turn in (0, 16, 32, 48):
        turned = codes if not turn else codes << np.uint64(turn) | codes >> np.uint64(64 - turn)
        order, linked = simhash.link_near(turned, 3, 16)
        parent = simhash._hook(parent, order, order[linked])
    assert parent.tolist() == components(codes)


def test_documents(spark):
    rows = [r for r in odd_rows(n=50) if len(r[1] or "") < 10_000]
    got = simhash.near_duplicates(table(spark, rows)).collect()
    codes = np.array([slow_fingerprint(t) for _, t in rows], np.uint64)
    root = components(codes)
    least = {}
    for (i, _), r in zip(rows, root, strict=True):
        least[r] = min(least.get(r, float("inf")), float("inf") if i is None else i)
    want = [(str(i), f"{int(c):016x}", str(least[r]).removesuffix(".0")) for (i, _), c, r in zip(rows, codes, root, strict=True)]
    assert sorted((str(r.doc_id), r.fingerprint, "inf" if r.component_id is None else str(r.component_id)) for r in got) == sorted(want)
    kept = simhash.keep_one_of_each(table(spark, rows))
    assert kept.columns == table(spark, rows).columns and kept.count() == len(set(root))
    assert simhash.near_duplicates(table(spark, [])).count() == 0
