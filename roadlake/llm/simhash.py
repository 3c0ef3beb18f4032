"""Groups of near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved
from roadlake.operators.graphs import connected_components

SEED = 42


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long, 64 bits): each bit is set if it is set in over half of
    the hashes of the document's word shingles, repeats included.  A document of fewer words
    has one shingle; one without words (or a null text) has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            prints = np.zeros(batch.num_rows, np.int64)
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                # On bytes, both are about ASCII characters only.
                words = text.lower().split() if text else []
                if not words:
                    continue
                joined = b" ".join(words)
                ends = np.cumsum([len(w) + 1 for w in words]) - 1
                starts = np.append(0, ends[:-1] + 1)
                last = ends[min(shingle, len(words)) - 1:].tolist()
                hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], "<u8")
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                prints[row] = np.packbits(bits * 2 > len(hashes)).view("<i8")[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.select("doc_id", "text").mapInArrow(compute, schema)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values that connect all those that
    differ in at most ``max_bits`` (even) bits.

    Every fingerprint goes to all values within half that distance.  Two fingerprints that
    are near enough meet at the values between them; all that meet at one value are near each
    other, and there are at most as many as values within half the distance.  So it is enough
    to link each to the smallest there.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    around = prints.select("fingerprint", F.explode(F.transform(
        masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("meet"))
    met = around.groupBy("meet").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    links = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row: documents whose fingerprints differ in at
    most ``max_bits`` bits are linked, and ``component_id`` is the smallest ``doc_id`` that links
    reach (null if all reached lack one).  Repeated rows stay; an empty table gives none.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    # Copies share a fingerprint, so links are sought between distinct ones only.
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("vertex", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with all their columns but only one row of each near-duplicate group: the one
    with the smallest ``doc_id``.  Rows without ``doc_id`` stay."""
    first = near_duplicates(docs, shingle, max_bits).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    numbered = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return numbered.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
