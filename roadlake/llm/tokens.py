"""Token ids of whole texts by a byte-level BPE vocabulary.

The vocabulary is read from its file of ranks, whose ids equal those that the same
vocabulary's ``tokenizers`` file gives, at about three times the speed.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}  # the vocabulary's tokens that have no rank
# How byte-level BPE cuts a text into the units that it merges bytes within.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A run of white space too long for the pattern's matcher; it is one unit, but for its last
# character before a word.
WIDE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}(?!\S)")


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file at ``path`` (default: the 50k vocabulary in the folder that
    TOKENIZER_DIR names) as broadcast bytes: one vocabulary, under 1 MB."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(ranks: bytes, special: dict[str, int] | None = None) -> Callable[[str], array]:
    """A function from a text to its ids (unsigned 32-bit).  Strings of ``special`` tokens in a
    text become those tokens; without it they are ordinary text."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coding = tiktoken.Encoding("ranks", pat_str=UNITS, mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> array:
        ids, at = array("I"), 0
        for run in WIDE.finditer(text):
            ids.extend(coding.encode_ordinary(text[at:run.start()]))
            ids.extend(coding._encode_single_piece(run[0]))
            at = run.end()
        ids.extend(coding.encode_ordinary(text[at:]))
        return ids

    def encode_special(text: str) -> array:
        ids = array("I")
        for part in re.split(f"({'|'.join(map(re.escape, special))})", text):
            ids.extend([special[part]] if part in special else encode(part))
        return ids

    return encode_special if special else encode


def with_token_counts(docs: DataFrame, name: str = "n_tokens", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with a column ``name`` (long): the tokens of its ``text`` (null: none)."""
    ranks = vocabulary(docs.sparkSession, vocabulary_path)
    keep = [c for c in docs.columns if c != name]
    schema = docs.select(*keep, F.lit(0).cast("long").alias(name)).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        for batch in batches:
            counts = [len(encode(t)) if t else 0 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*keep, name])

    return docs.select(*keep).mapInArrow(count, schema)
