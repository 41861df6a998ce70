"""Token alignment against a plain version that compares byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from civicflow.llm import alignment, bpe

SCHEMA = "doc_id long, text string, block string, pair int, planes int"


def _files() -> tuple[str, str]:
    return bpe.default_vocabulary(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _plain(texts: list[str | None]) -> list[tuple]:
    first, second = _files()
    a, b = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    table = bpe.Vocabulary(first)
    found, total = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [table.bytes[table.start[i]:table.start[i] + table.size[i]].tobytes() for i in ids_a]
        bytes_b = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {f" {text}".encode()}:
            found.append((0, 0, 0, [], ""))
            continue
        ends_a, ends_b = (np.cumsum([0, *map(len, x)]).tolist() for x in (bytes_a, bytes_b))
        links = [(i, j) for k, i in enumerate(ids_a) for m, j in enumerate(ids_b) if ends_a[k] < ends_b[m + 1] and ends_b[m] < ends_a[k + 1]]
        cuts = sorted({*ends_a} & {*ends_b})
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends[1:]) if low < e <= high) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
                  for low, high in zip(cuts, cuts[1:])]
        total.update(links)
        found.append((len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most: dict[int, int] = {}
    for (_, j), n in total.items():
        most[j] = max(most.get(j, 0), n)
    return [(na, nb, g, len(links), sum(total[x] == most[x[1]] for x in links), sum(total[x] for x in links), sha)
            for na, nb, g, links, sha in found]


def test_alignment_equals_plain_version(spark):
    random.seed(6)
    parts = ["the ", "unusual ", "é", "中文 ", "  ", "\n", "<|endoftext|>", "<s>", "▁", "naïve ", "1234 ", "ab" * 9, "😀", "\x00", "ﬁ", "."]
    texts = ["".join(random.choice(parts[:8] if i % 3 else parts) for _ in range(random.randint(1, 25))) for i in range(150)]
    texts += [None, "", " ", texts[0], texts[0], "the " * 400]
    docs = spark.createDataFrame([(i % 154, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = alignment.aligned(docs, *_files()).collect()
    want = [(i % 154, *row) for i, row in enumerate(_plain(texts))]
    assert sorted(map(tuple, got)) == sorted(want)
    assert alignment.aligned(docs.filter("doc_id < 0"), *_files()).count() == 0


def test_bitmaps_give_back_their_members():
    rng = np.random.default_rng(2)
    pairs = np.concatenate([np.full(4000, 7), np.full(512, 9 << 32 | 1), rng.integers(0, 900, 3000) << 32])
    places = np.concatenate([rng.permutation(alignment.BLOCK)[:4000], np.arange(512), rng.integers(0, alignment.BLOCK, 3000)])
    keys = np.unique(pairs << 13 | places)
    links = rng.integers(1, 40, len(keys))
    found, n_docs, n_links, planes = alignment.bitmaps(rng.permutation(keys), np.ones(len(keys), np.int64))
    assert (n_docs == n_links).all() and n_docs.sum() == len(keys)
    found, n_docs, n_links, planes = alignment.bitmaps(keys, links)
    row, place, weight = alignment.members(planes)
    back = Counter()
    for pair, at, w in zip(found[row].tolist(), place.tolist(), weight.tolist()):
        back[pair << 13 | at] += w
    assert back == dict(zip(keys.tolist(), links.tolist()))


@pytest.mark.parametrize("rows", [3, 8000])
def test_pair_counts(spark, monkeypatch, rows):
    monkeypatch.setattr(alignment, "_ENTRIES", rows)
    docs = spark.createDataFrame([(i, "so it is so" if i % 2 else "so", "x", 1, 2) for i in range(40)], SCHEMA)
    found = {(r.a, r.b): (r.n_docs, r.n_links, r.best) for r in alignment.pair_counts(alignment.stored(alignment.indexed(docs, *_files()), "test")).collect()}
    assert (40, 60, True) in found.values() and (20, 20, True) in found.values()
