"""BPE ids against the library that defines them, and back to the texts."""

import os

import numpy as np
import pytest

from roadlake.llm import byte_pairs, tokens
from tests.llm.texts import SCHEMA, documents, odd_texts

ODD = ["ababab" * 40, " " * 3000 + "x", "\n \t\n word", "é字🙂\x85　\x1c", "<|endoftext|> it's 12345", "'S 've", "á"]


@pytest.fixture(scope="module")
def coding():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    return tiktoken.Encoding("test", pat_str=tokens.UNITS, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, coding):
    texts = odd_texts(6) + ODD
    encoded = byte_pairs.encode(documents(spark, texts).withColumnRenamed("score", "ids"))
    assert encoded.columns == [c for c in SCHEMA.replace(",", "").split()[::2] if c not in ("text", "score")] + ["ids"]
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: coding.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in byte_pairs.decode(encoded).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    cut = encoded.selectExpr("if(doc_id % 2 = 0, slice(ids, 2, 1), null) as ids").distinct()
    assert {r.text for r in byte_pairs.decode(cut).collect()} == {None, b""} | {
        coding.decode_single_token_bytes(ids[1]) for i, t in enumerate(texts) if i % 2 == 0 and len(ids := coding.encode_ordinary(t or "")) > 1}
    assert byte_pairs.decode(byte_pairs.encode(documents(spark, ["a"]).limit(0))).count() == 0


def test_the_leftmost_pair_of_lowest_rank_merges_first():
    merger = byte_pairs.Merger({b"a": 0, b"b": 1, b"aa": 2, b"ab": 3, b"aab": 4})
    found = merger.ids([b"aaaab", b"aaab", b"", b"aab", b"aaa"])
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == [[2, 4], [2, 3], [], [4], [2, 0]]
    assert byte_pairs.Merger({b"a": 0}).ids([b"aa"]) == [bytes(8)]


def test_very_long_units_are_encoded_whole(coding):
    units = ["x" * 20_000, "ab" * 10_000, "abc"]
    assert list(map(list, byte_pairs.encoder(coding._mergeable_ranks)(units))) == list(map(coding.encode_ordinary, units))
