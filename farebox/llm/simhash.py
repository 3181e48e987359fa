"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits: each is the majority of that bit in the
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form one group.

Equal fingerprints are first reduced to one.  The rest is compared only where
fingerprints agree on two of ``max_bits + 2`` parts of their bits, as any two
within ``max_bits`` must.  Inside such a block the comparison is bit-sliced: bit
k of 64 fingerprints lies in one machine word, so one exclusive-or and a few
carry-save additions update 64 distances at once, and words in which every
distance has passed the limit are dropped before their other bits are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from farebox.operators.graph import connected_components
from farebox.session import checkpoint_dir

BLOCK = 4096  # fingerprints of one hot key compared in one task's step


def text_fingerprint(text: bytes | None, shingle: int, seed: int) -> int:
    """The fingerprint of UTF-8 text as an unsigned number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    total, counts = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        some = words[at:at + (1 << 16) + shingle - 1]
        rows = zip(*(some[i:] for i in range(shingle))) if len(words) >= shingle else [some]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), seed) for r in rows), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = 3, seed: int = 42) -> Column:
    """A pandas UDF: UTF-8 bytes to the fingerprint's 64 bits as a long."""
    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle, seed) for t in texts],
                                  np.uint64).view(np.int64))
    return fingerprint


def _close(planes: np.ndarray, by: int, max_bits: int) -> np.ndarray:
    """Lanes whose fingerprint is within ``max_bits`` of the one ``by`` lanes further on."""
    width = planes.shape[1] - 1 - by // 64
    alive = np.arange(width)
    counter = [np.zeros(width, np.uint64) for _ in range(max_bits.bit_length())]
    over = np.zeros(width, np.uint64)
    word, bit = by // 64, np.uint64(by % 64)
    for k, plane in enumerate(planes):
        further = plane[alive + word]
        if bit:
            further = (further >> bit) | (plane[alive + word + 1] << (np.uint64(64) - bit))
        carry = plane[alive] ^ further
        for i, digit in enumerate(counter):
            counter[i], carry = digit ^ carry, digit & carry
        over |= carry
        if k % 8 == 7:
            beyond, equal = over.copy(), ~over
            for i in reversed(range(len(counter))):  # counter > max_bits, from the highest digit
                if max_bits >> i & 1:
                    equal &= counter[i]
                else:
                    beyond |= equal & counter[i]
                    equal &= ~counter[i]
            left = ~beyond != 0
            if not left.all():
                alive, over, beyond = alive[left], over[left], beyond[left]
                counter = [c[left] for c in counter]
            if not len(alive):
                return alive
    lanes = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(lanes)
    return alive[row] * 64 + lane


def linked(blocks: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each block, all fingerprints connected by close pairs.

    Larger blocks come first, so comparing every lane with the one r further on
    reads only the lanes of blocks longer than r.
    """
    blocks = sorted(blocks, key=len, reverse=True)
    sizes = np.array([len(b) for b in blocks])
    flat, ends = np.concatenate(blocks).view(np.uint64), np.cumsum(sizes)
    last = np.repeat(ends, sizes)  # where each lane's block ends
    padded = np.zeros((len(flat) // 64 + 3) * 64, np.uint64)
    padded[:len(flat)] = flat
    planes = np.stack([np.packbits((padded >> np.uint64(k) & np.uint64(1)).astype(np.uint8),
                                   bitorder="little").view("<u8") for k in range(64)])
    root = np.arange(len(flat))
    for by in range(1, sizes[0]):
        lanes = ends[np.searchsorted(-sizes, -by, "left") - 1]
        near = _close(planes[:, :lanes // 64 + 2 + by // 64 + 1][:, :planes.shape[1]], by, max_bits)
        near = near[near < lanes]
        near = near[near + by < last[near]]
        while len(near := near[root[near] != root[near + by]]):
            x, y = root[near], root[near + by]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    joined = root != np.arange(len(flat))
    return flat[joined].view(np.int64), flat[root[joined]].view(np.int64)


def _agreeing(fingerprint: str, max_bits: int) -> Column:
    """For every pair of parts, the fingerprint with all other bits cleared."""
    parts = max_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << b for p in pair for b in range(edges[p], edges[p + 1]))
             for pair in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("pair"), F.col(fingerprint).bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def near_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                max_bits: int = 2, seed: int = 42) -> DataFrame:
    """key, fingerprint (long) and component_id, the smallest key of the document's group.

    One row per row of ``documents``.  Texts without words, NULL included, have
    fingerprint 0 and are linked like any other.  Texts shorter than a shingle
    are one shingle.  A key that only NULLs share gives a NULL component.
    """
    checkpoint_dir(documents.sparkSession)
    hashed = documents.select(F.col(key).alias("key"), fingerprints(shingle, seed)(
        F.col(text).cast("binary")).alias("fingerprint")).checkpoint()
    first = hashed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    keyed = first.select("fingerprint", F.explode(_agreeing("fingerprint", max_bits)).alias("k")).select(
        "fingerprint", "k.*")
    shared = (keyed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int")))
    # A key with many fingerprints is cut into parts, and each pair of parts is a block of its own.
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    blocks = (keyed.join(shared, ["pair", "bits"])
              .select("pair", "bits", "fingerprint", own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .groupBy("pair", "bits", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
              .agg(F.collect_list("fingerprint").alias("block")).select("block"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(full := [np.asarray(b, np.int64) for b in batch["block"] if len(b) > 1]):
                a, b = linked(full, max_bits)
                yield pd.DataFrame({"a": a, "b": b})

    groups = connected_components(blocks.mapInPandas(compare, "a long, b long"))
    member = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def document_near_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return near_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
