"""Near-duplicate documents by SimHash fingerprints, matched through Golay-code keys.

A 64-bit fingerprint is cut into three segments. Of two fingerprints that differ in at most two bits,
one segment has no error (pigeonhole), and the next one has at most two, so both are near a common
codeword of the Golay code. A key is therefore one whole segment plus the index of a codeword near
the next: some sixteen keys for a fingerprint. Fingerprints with a common key are joined and their
differing bits counted.

Keys shared by many fingerprints (large groups of near copies) are not joined pair by pair. Their
fingerprints are linked through the 65 words within one bit of each: two fingerprints differ in at
most two bits exactly if they have such a word in common, and no word has more than 65 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.golay import near_codewords
from cohortkit.llm.scratch import rewritten
from cohortkit.llm.text import space_words

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: The keys find every pair up to this many differing bits.
MOST_BITS = 2
#: Fingerprints under one key that are compared pair by pair.
PAIRWISE = 32
SEED = 42

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the shingles of ``shingle`` words, as a signed 64-bit integer; 0 without words."""
    words = space_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size, hash_of = min(shingle, len(words)), xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(dtype=np.int64)
        parts = [prints >> low & ((1 << width) - 1) for low, width in SEGMENTS]
        for i, exact in enumerate(parts):
            at, codeword = near_codewords(parts[(i + 1) % len(parts)])
            yield pd.DataFrame({"key": (i << 34) | (exact[at] << 12) | codeword, "fingerprint": prints[at]})


def near_links(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints up to ``max_bits`` (at most 2) differing bits.

    ``prints`` has distinct values in ``fingerprint``. Every link is within the distance; of the pairs
    in a crowded neighbourhood there are as many links as it takes to connect them.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MOST_BITS}")
    keys = rewritten(prints.mapInPandas(_keys, "key long, fingerprint long"), "simhash-keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = rewritten(keys.join(shared, "key"), "simhash-members")
    few = members.where(F.col("n") <= PAIRWISE)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where("a < b").where(near)
        .select("a", "b")
    )
    # One bit to a common word on either side makes two bits, so the shortcut serves that distance alone.
    crowded = members.where(F.col("n") > PAIRWISE).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    words = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word")
    )
    groups = words.groupBy("word").agg(F.sort_array(F.collect_list("fingerprint")).alias("group")).where(F.size("group") > 1)
    if max_bits == MOST_BITS:
        linked = groups.select(F.col("group")[0].alias("a"), F.explode("group").alias("b")).where("a != b")
    else:
        each = groups.select("group", F.explode("group").alias("a"))
        linked = each.select("a", F.explode("group").alias("b")).where("a < b").where(near)
    return pairs.unionByName(linked).distinct()


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, max_bits: int = MOST_BITS
) -> DataFrame:
    """``docs`` without ``text``, with ``fingerprint``, ``row_hash`` and ``component``.

    Words are split at ASCII white space, with A-Z lower-cased; a text with fewer words than
    ``shingle`` is one shingle, and texts without words (null too) have fingerprint 0 and are linked
    like any other. ``component`` is the smallest ``doc_id`` that can be reached over links of at
    most ``max_bits`` differing bits; null ids count only if there is no other. Every row gives one
    row, repeated rows included. Extra columns stay; those with the three names are replaced.
    """
    def of_text(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: fingerprint(x, shingle)).astype("int64")

    kept = [F.col(c) for c in docs.columns if c not in (text, "fingerprint", "row_hash", "component")]
    printed = rewritten(
        docs.select(*kept, F.pandas_udf(of_text, "long")(F.col(text)).alias("fingerprint"), F.xxhash64(doc_id, text).alias("row_hash")),
        "simhash-fingerprints",
    )
    distinct = rewritten(printed.groupBy("fingerprint").agg(F.min(doc_id).alias("smallest")), "simhash-distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = members.groupBy("root").agg(F.min("smallest").alias("component"))
    named = rewritten(members.join(smallest, "root").select("fingerprint", "component"), "simhash-components")
    return printed.join(named, "fingerprint")


def keep_one_of_each(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, max_bits: int = MOST_BITS
) -> DataFrame:
    """One row of ``docs`` for each group of :func:`near_duplicates`: that with the smallest id.

    Of equal rows one stays. Documents without an id form a group for each fingerprint.
    """
    found = near_duplicates(docs.select(text, doc_id), text, doc_id, shingle, max_bits)
    first = F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), "row_hash"))
    without_id = F.when(F.col("component").isNull(), F.col("fingerprint"))
    stays = found.groupBy("component", without_id).agg(first.alias("first")).select("first.row_hash")
    rows = docs.withColumn("row_hash", F.xxhash64(doc_id, text))
    return rows.join(rewritten(stays, "simhash-kept"), "row_hash").dropDuplicates(["row_hash"]).drop("row_hash")
