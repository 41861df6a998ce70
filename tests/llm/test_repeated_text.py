from __future__ import annotations

import hashlib
import random

from civicflow.llm.repeated_text import covered, maximal_repeats, without_repeats


def _brute(texts: list[bytes], length: int) -> list[bytes]:
    starts: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - length + 1):
            starts[t[k:k + length]] = starts.get(t[k:k + length], 0) + 1
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if starts[t[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


def test_maximal_repeats_have_all_occurrences():
    found = {(n, tuple(sorted(s.tolist()))) for n, s in maximal_repeats([b"xabcy", b"zabcw", b"abcab"], 2)}
    assert found == {(3, (1, 7, 12)), (2, (1, 7, 12, 15))}


def test_covered_ranges_equal_brute_force():
    random.seed(5)
    for _ in range(200):
        texts = [bytes(random.choice(b"ab") for _ in range(random.randint(0, 30))) for _ in range(random.randint(1, 6))]
        left = []
        for t, ranges in zip(texts, covered(texts, 6)):
            edges = [0, *(x for r in ranges for x in r), len(t)]
            left.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
        assert left == _brute(texts, 6)


def test_corpus_equals_brute_force(spark):
    random.seed(8)
    shared = ["".join(random.choice("abcdé ") for _ in range(90)) for _ in range(4)]
    rows = [(i, "".join(random.choice([*shared, str(random.random()), "ab" * 40, "é"]) for _ in range(random.randint(0, 6))))
            for i in range(60)] + [(60, None), (61, ""), (61, ""), (62, shared[0] * 3)]
    want = sorted((i, hashlib.sha256(t).hexdigest()) for (i, _), t in zip(rows, _brute([(t or "").encode() for _, t in rows], 40)))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, key int")
    for most in (2000, 1):  # suffix arrays, and counts of windows for every larger group
        got = without_repeats(docs, 40, most).collect()
        assert sorted((r["doc_id"], hashlib.sha256(r["kept"]).hexdigest()) for r in got) == want


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
