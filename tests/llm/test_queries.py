"""The ready-made jobs' own columns (digests, marks, texts of numbers) on whole tables."""

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from roadlake.llm import queries
from roadlake.llm.tokens import VOCABULARY, encoder


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def rows(df):
    found = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_passages(spark, root, texts):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        windows = [b" ".join(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        seen.update(windows)
        expected[doc_id] = len(words), len(gone), sha(b" ".join(w for i, w in enumerate(words) if i not in gone))
    assert rows(queries.corpus_passage_dedup(spark, root)) == expected


def test_lines(spark, root, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, text in texts.items():
        own = (text or "").split("\n")
        kept = [x for x in own if len(k := key(x)) < 40 or len(holders[k]) < 5 or max(holders[k]) == doc_id]
        expected[doc_id] = len(own), len(own) - len(kept), sha("\n".join(kept).encode())
    assert rows(queries.corpus_line_dedup(spark, root)) == expected


def test_fingerprints(spark, root, texts):
    from xxhash import xxh64_intdigest

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return "%016x" % sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = rows(queries.corpus_near_duplicates(spark, root))
    assert {i: f for i, (f, _) in found.items()} == {i: fingerprint(t) for i, t in texts.items()}
    assert all(found[c][1] == c <= i for i, (_, c) in found.items())


def test_token_ids_and_what_they_decode_to(spark, root, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        encode = encoder(f.read())
    expected = {i: (len(ids := encode(t or "")), sha(" ".join(map(str, ids)).encode()), sha((t or "").encode())) for i, t in texts.items()}
    assert rows(queries.corpus_byte_pairs(spark, root)) == expected


def test_toxicity_marks_what_it_did_not_learn_from(spark, root, texts):
    found = rows(queries.corpus_toxicity(spark, root))
    assert found.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == int(score >= 0.3)
