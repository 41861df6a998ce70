"""The text operators on small tables that hold nulls, empty and long texts,
repeated rows and columns with clashing names.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from civicflow.llm import bpe, exact_dedup, language, licenses, mixing, near_duplicates, quality_model, quality_rules, secret_scan
from civicflow.llm.text import stored

SCHEMA = "doc_id long, text string, lang string, source string, node long, hash string, score int"
PLAIN = {"en": "the river and the house of stone were with her that morning", "de": "der fluss und das haus waren nicht für die über grün",
         "fr": "la rivière et les maisons étaient avec une été pour qui"}


def _texts() -> list[tuple]:
    random.seed(2)
    rows = []
    for i in range(60):
        lang = ("en", "de", "fr")[i % 3]
        words = [random.choice(PLAIN[lang].split()) + random.choice(("", "", "s", ".")) for _ in range(random.randint(20, 90))]
        rows.append((i, " ".join(words), lang))
    base = rows[0][1].split()
    rows += [(100 + i, " ".join([*base[:i], "new", *base[i + 1:]]), "en") for i in range(12)]  # near copies
    rows += [(120, rows[5][1].replace(" ", "\n  "), "fr"), (121, None, "en"), (122, "", None), (123, " \t", None), (124, "12 %% 7", "en"),
             (125, "a b", "en"), (126, "A  b", "en"), (127, "word " * 30_000, "en"), (7, rows[7][1], "de"), (None, "no id here", None)]
    return [(i, t, lang, "s", 1, "h", 2) for i, t, lang in rows]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs, rows):
    groups: dict[str, list] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    least = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, least[t], len(ids), i == least[t], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect()), key=str) == sorted(want, key=str)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r[0]) for r in kept.collect()) == sorted(map(str, least.values()))


def _similar(rows) -> dict:
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group, links = {i: i for i in sets}, {i: 0 for i in sets}
    texts = [(i, sets[i]) for i, *_ in rows]
    for a, x in texts:
        links[a] = sum(bool(x) and 100 * len(x & y) >= 75 * len(x | y) for _, y in texts) - bool(x)
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i], links[i]) for i, s in sets.items()}


def test_near_duplicates(docs, rows):
    got = near_duplicates.similar_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r[0]: (r[1], r[2], r[3]) for r in got} == _similar(rows)
    kept = {r[0] for r in near_duplicates.keep_one_of_each_group(docs).select("doc_id").collect()}
    assert kept == {i for i, (_, group, _) in _similar(rows).items() if i == group}


def test_sketches_never_bound_too_low():
    rng = np.random.default_rng(5)
    for sizes in ((3, 4), (900, 1000), (90, 70_000)):
        pool = rng.integers(0, 2**63, sum(sizes), dtype=np.uint64)
        a, b = pool[:sizes[0]], pool[sizes[0] // 3:][:sizes[1]]
        assert near_duplicates.most_shared(near_duplicates.sketch(a), near_duplicates.sketch(b)) >= len(np.intersect1d(a, b))
    far = [near_duplicates.sketch(rng.integers(0, 2**63, 20_000, dtype=np.uint64)) for _ in range(2)]
    assert near_duplicates.most_shared(*far) < 0.8 * 20_000


def test_near_duplicates_in_small_blocks(docs, rows, monkeypatch):
    for name, size in (("_BLOCK", 3), ("_BLOCK_SHINGLES", 100), ("_PAIRS", 5)):
        monkeypatch.setattr(near_duplicates, name, size)
    assert {r[0]: (r[1], r[2], r[3]) for r in near_duplicates.similar_groups(docs).collect()} == _similar(rows)


def test_quality_measures(docs, rows):
    got = {r[0]: r for r in quality_rules.judged(docs).collect()}
    for i, t, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        if len(words) > 1000:
            continue
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert got[127].n_repeat_words == 30_000 and got[127].base_failed and not got[121].kept


def test_bpe_equals_library_and_round_trips(docs, rows):
    path = bpe.default_vocabulary()
    codec = bpe.corpus_codec(docs, path, 50)
    coded = stored(docs.select("doc_id", "text", bpe.encoded(docs["text"], codec).alias("ids")), "test-ids")
    library = Tokenizer.from_file(path)
    for r in coded.select("text", "ids", bpe.decoded(coded["ids"], codec).alias("back")).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_bpe_on_odd_strings():
    random.seed(4)
    parts = ["'s", "'ll", "'re", "'", "l", " ", "  ", "\n", "\xa0", "é", "1", "²", "中", "😀", "!", "<|endoftext|>", "<|endof", "the", "\x1c", "\x85"]
    texts = ["".join(random.choice(parts) for _ in range(random.randint(0, 12))) for _ in range(3000)] + ["ab!" * 900]
    codec, library = bpe.Codec(bpe.Vocabulary(bpe.default_vocabulary())), Tokenizer.from_file(bpe.default_vocabulary())
    got = [ids[a:b].tolist() for ids, o in codec.encode(pa.array(texts)) for a, b in zip(o, o[1:])]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    found = language.document_languages(spark, root).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    scored = quality_model.quality_scores(spark, root).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.quality == r.predicted for r in scored) > 0.9 * len(scored)


def test_texts_without_a_language(docs):
    kept = {r[0] for r in language.keep_identified(docs).select("doc_id").collect()}
    assert not kept & {121, 122, 123, 124} and {0, 1, 2} <= kept


def test_mixing_reaches_its_targets(spark, docs):
    labels = spark.createDataFrame([(i, None if i == 9 else ("en" if i % 3 == 0 else "other")) for i in range(60)], "doc_id long, domain string")
    short = docs.filter("doc_id <> 127 or doc_id is null")
    fitted = mixing.rates(short, labels, {"en": 0.6, "other": 0.4}).collect()
    total = sum(r.n_words for r in fitted)
    assert len(fitted) == short.count() and min(r.rate for r in fitted) >= 0
    assert abs(sum(r.rate * r.n_words * r.domains["en"] for r in fitted) / total - 0.6) < 0.03
    assert mixing.mixed(short, labels, {"en": 0.6, "other": 0.4}).columns == docs.columns


def _skewed(n: int = 300) -> list[tuple]:
    """Texts of three domains, of which the last has one in a hundred words."""
    return [(i, " ".join(f"{d}{(i + k) % 7}" for k in range(30)), d) for i in range(n) for d in ["toxic" if i % 100 == 0 else "poor" if i % 100 < 3 else "good"]]


def test_mixing_reaches_targets_of_rare_domains(spark):
    rows = spark.createDataFrame(_skewed(), "doc_id long, text string, domain string")
    fitted = mixing.rates(rows.select("doc_id", "text"), rows.select("doc_id", "domain")).collect()
    total = sum(r.n_words for r in fitted)
    assert abs(sum(r.rate * r.n_words for r in fitted) / total - 1) < 1e-5
    for domain, target in mixing.TARGETS.items():
        assert abs(sum(r.rate * r.n_words * r.domains[domain] for r in fitted) / total - target) < 1e-5


def test_mixing_decides_each_row_by_itself(spark):
    rows = _skewed()
    others = [(i, f"{text} {n}", domain) for n, (i, text, domain) in enumerate(
        (i, text, domain) for i in (None, 1000) for _, text, domain in rows[:10])]
    docs = spark.createDataFrame(rows + others, "doc_id long, text string, domain string").drop("domain")
    labels = spark.createDataFrame([(i, d) for i, _, d in rows], "doc_id long, domain string")
    kept = {(r.doc_id, r.text) for r in mixing.mixed(docs, labels, {"good": 0.98, "poor": 0.02, "toxic": 0.0}).collect()}
    assert {(i, t) for i, t, d in rows + others if d == "good"} <= kept
    assert not {(i, t) for i, t, d in rows + others if d == "toxic"} & kept


def test_licences(spark):
    docs = spark.createDataFrame([(1, "Some text.\nReleased under the MIT License."), (2, None), (3, ""), (4, "the permission was public"),
                                  (5, "plain words\nLicensed under the terms of the Foo license, see the copy.")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.licences(docs).collect()}
    assert (found[1].family, found[1].line) == ("mit", 1)
    assert found[5].family == "unknown" and not {2, 3} & set(found)
    assert 4 not in found


def test_licences_in_tags_wrapped_texts_and_other_words(spark):
    texts = {"SPDX-License-Identifier: Apache-2.0": "apache", "Licensed under GPLv3.": "gpl", "License: LGPL-2.1": "gpl", "Licensed under MPL 2.0.": "mozilla",
             "All rights reserved.": "proprietary", "words before it.\n\nReleased under the Umbrella license.": "unknown",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met": "bsd",
             "the public copy of the terms was released in march": None, "She had a license to drive and a copy of the map.": None, "\n \n": None,
             "and so on. " * 20_000: None}
    plain = [("the river and the house of stone were with her that morning " * (1 + i % 4)).strip() + ".\nno more came of it" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "x", [1.0]) for i, t in enumerate([*texts, *plain, "All rights reserved."])],
                                 "doc_id long, text string, line int, words string, probability array<double>")
    found = {r.doc_id: (r.line, r.family) for r in licenses.licences(docs).collect()}
    want = {i: (2 if "Umbrella" in t else 0, family) for i, (t, family) in enumerate(texts.items()) if family}
    assert found == want | {len(texts) + len(plain): (0, "proprietary")}
    assert licenses.licences(docs.limit(0)).count() == 0


def test_secrets(spark):
    # Hashes made up for the test; none is a real credential.
    code = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(200)]
    findings = spark.createDataFrame([(c, "a", 'token = "' if i % 2 else "commit ", '"' if i % 2 else " ", bool(i % 2)) for i, c in enumerate(code)],
                                     "candidate string, path string, before string, after string, is_secret boolean")
    docs = spark.createDataFrame([(1, f'x token = "{code[0]}" and commit {code[1]} y'), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.secret) for r in secret_scan.secrets(docs, findings).collect()] == [(1, code[0])]


def test_no_secrets_without_findings_or_documents(spark):
    findings = spark.createDataFrame([], "candidate string, path string, before string, after string, is_secret boolean")
    docs = spark.createDataFrame([(1, "token = 'abcdefgh12345678'")], "doc_id long, text string")  # made up
    assert secret_scan.secrets(docs, findings).count() == 0
    assert secret_scan.secrets(docs.limit(0), findings).count() == 0


def test_exact_duplicates_keep_a_column_named_as_the_hash(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y"), (1, "a  b", "x", "y"), (2, "c", "x", "y")], "doc_id long, text string, _sha string, row string")
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_a_second_codec_in_one_application_uses_the_same_file(docs):
    first, second = (bpe.corpus_codec(docs, bpe.default_vocabulary(), 50) for _ in range(2))
    assert first.files == second.files and first.files
    plain = bpe.Vocabulary(bpe.default_vocabulary(), special=False)
    assert bpe.SharedCodec(docs.sparkSession, plain).key != bpe.SharedCodec(docs.sparkSession, first.vocabulary.value).key


def test_secrets_at_the_start_and_without_quotes(spark):
    # Hashes made up for the test; none is a real credential.
    code = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(300)]
    padded = "QUJDREVGR0hJSktMTU5PUFFSUw1=="
    docs = spark.createDataFrame([(1, code[0]), (2, f"password={code[1]}"), (3, f"{code[2]} is first, then {padded}"),
                                  (4, f"SERVICE_PASSWORD_2={code[3]}\nb")], "doc_id long, text string")
    found = {(r.doc_id, r.place): (r.before, r.candidate, r.after) for r in secret_scan.candidates(docs).collect()}
    assert found == {(1, 1): ("", code[0], ""), (2, 1): ("password=", code[1], ""), (3, 1): ("", code[2], " is first, then " + padded[:24]),
                     (3, 2): ((code[2] + " is first, then ")[-40:], padded, ""), (4, 1): ("", "SERVICE_PASSWORD_2", ("=" + code[3])[:40]),
                     (4, 2): ("SERVICE_PASSWORD_2=", code[3], "\nb")}
    forms = ("password={}", "{}", "commit {} of", "see {} of")
    texts = spark.createDataFrame([(i, forms[i % 4].format(c), i % 4 < 2) for i, c in enumerate(code[4:])], "doc_id long, text string, is_secret boolean")
    findings = secret_scan.candidates(texts, None, "is_secret")
    assert {(r.doc_id, r.secret) for r in secret_scan.secrets(docs.filter("doc_id < 3"), findings).collect()} == {(1, code[0]), (2, code[1])}


def test_empty_table(spark, docs):
    none = stored(docs.limit(0), "test-none")
    labels = spark.createDataFrame([], "doc_id long, quality int, domain string")
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert near_duplicates.similar_groups(none).count() == 0
    assert quality_rules.judged(none).count() == 0
    assert language.keep_identified(none).count() == 0
    assert mixing.rates(none, labels).count() == 0
    assert bpe.round_trip(none, bpe.corpus_codec(none, bpe.default_vocabulary())).count() == 0
    assert quality_model.learn(none, labels).temperature == 1.0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "exact_duplicates", "near_duplicates", "mixing", "tokens"]
    out = corpus_pipeline.run(spark, root)
    assert out.count() > 150 and out.filter("token_ids is null").count() == 0
