"""Finding passages of test sets in training documents.

Spaced seeds find them: a mask reads some of the words in a short window and
ignores the others, so a changed word under an ignored position doesn't hide
the match.  The hashes of all masked windows of the test items form a table.
Documents are scanned once; only hash and place of windows that may be in that
table leave the scan and are joined to it.  Each match fixes how document and
item line up.  A second pass over the matched documents takes the words on those
lines, and they are compared one by one to confirm an overlap that tolerates
substituted words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from farebox.llm.membership import bitmap_of, filter_bits, may_hold
from farebox.session import checkpoint_dir

# Which words of a window each mask reads.
MASKS = ("11011011", "1110010111", "1100110101", "101101111")
# ASCII letters in lower case; a space for everything else in ASCII but digits.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
TOGETHER = 256  # documents hashed at once
EXACT = 8  # items of fewer words count only where they fill whole lines
SHORT = 20  # items of fewer words are found wherever one word in five is substituted
MISMATCH = 4  # matching words that outweigh one substituted word: four in five must match


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").translate(PLAIN).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def line_ends(text: bytes | None) -> np.ndarray:
    """0 and the number of words up to the end of each line."""
    return np.cumsum([0] + [len(line.translate(PLAIN).split()) for line in (text or b"").split(b"\n")])


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of every window under one mask."""
    total = np.full(max(0, len(words) - len(mask) + 1), int(mask, 2), np.uint64)
    for at, read in enumerate(mask):
        if read == "1":
            total = (total ^ words[at:at + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def short_item_masks(size: int) -> Iterator[tuple[str, int]]:
    """Masks with their places in an item of ``size`` words, of which one fits whichever word in five is substituted.

    The first 8, 10 or 15 words are cut into five pieces.  Each substituted word
    spoils one piece, and a mask reads the others, six words at least.
    """
    pieces = np.array_split(np.ones(max(EXACT, size // 5 * 5), int), 5)
    for spoilt in combinations(range(5), size // 5):
        mask = "".join(("0" if i in spoilt else "1") * len(piece) for i, piece in enumerate(pieces))
        yield mask.strip("0"), mask.index("1")


def item_seeds(words: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Mask, hashes and places of the windows that find a test item."""
    if 0 < len(words) < EXACT:
        yield (mask := "1" * len(words)), masked_hashes(words, mask), np.zeros(1, np.int64)
    if len(words) < EXACT:
        return
    for mask in MASKS:
        found = masked_hashes(words, mask)
        yield mask, found, np.arange(len(found))
    if len(words) < SHORT:
        for mask, at in short_item_masks(len(words)):
            yield mask, masked_hashes(words, mask)[at:at + 1], np.array([at])


def candidate_windows(texts: list[np.ndarray], masks: list[str], present,
                      lines: list[np.ndarray] | None = None) -> Iterator[tuple]:
    """Text number, hash, place and whole of the texts' windows that a test item may have.

    ``whole`` tells whether a window that reads all its words fills whole lines,
    whose ends ``lines`` gives for each text.
    """
    starts = np.cumsum([0] + [len(t) for t in texts])
    words, ends = np.concatenate(texts), starts[1:]
    for mask in masks:
        found = masked_hashes(words, mask)
        at = np.flatnonzero(may_hold(present, found))
        at = at[may_hold(present, found[at] >> np.uint64(32))]
        text = np.searchsorted(ends, at, "right")
        within = at + len(mask) <= ends[text]  # not across two texts
        at, text = at[within], text[within]
        whole = np.zeros(len(at), bool)
        if "0" not in mask and len(mask) < EXACT and lines:
            cuts = np.concatenate([line + start for line, start in zip(lines, starts)])
            whole = np.isin(at, cuts) & np.isin(at + len(mask), cuts)
        if len(mask) < 6:  # only whole items are this short, and one place in a text is enough
            at, text = at[whole], text[whole]
            once = ~pd.DataFrame({"text": text, "hash": found[at]}).duplicated().to_numpy()
            at, text, whole = at[once], text[once], np.ones(int(once.sum()), bool)
        yield text, found[at].view(np.int64), at - starts[text], whole


def matching_words(same: np.ndarray, size: int, min_words: int) -> int:
    """How many words match in the whole item or else in the best run, or 0 if they are too few for an overlap.

    ``same`` tells for each word of an item of ``size`` words that meets one whether they are equal.
    """
    if (whole := int(same.sum())) * (MISMATCH + 1) >= size * MISMATCH:
        return whole
    height = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH))])
    end = int((height - np.minimum.accumulate(height)).argmax())
    start = int(height[:end + 1].argmin())
    matching = int(same[start:end].sum())
    return matching if matching >= min_words else 0


def find_leaks(documents: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", min_words: int = 13) -> DataFrame:
    """key, item and words: the longest overlap of each document with each test item it shares one with.

    An overlap counts from ``min_words`` matching words, or from four fifths of
    all the item's words; at most one word in five is substituted.  Items of fewer
    than eight words, such as "yes", say nothing inside a sentence: they count only
    unchanged and where they fill whole lines.  ASCII case and punctuation don't
    matter.  Items without words, NULL texts and documents without overlap give no
    row.  Repeated rows give one row per key and item.
    """
    checkpoint_dir(documents.sparkSession)
    kinds = {c: df.schema[c].dataType.simpleString() for c, df in ((key, documents), (item, tests))}

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, said in zip(batch["item"], batch["text"]):
                words = word_hashes(said)
                for mask, found, places in item_seeds(words):
                    yield pd.DataFrame({"item": [item_id] * len(found), "mask": mask, "hash": found.view(np.int64),
                                        "item_at": places, "size": len(words)})

    items = tests.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("text")).where(
        "item is not null and text is not null").distinct()
    table = items.mapInPandas(seeds, f"item {kinds[item]}, mask string, hash long, item_at long, size long").checkpoint()
    masks = sorted(row["mask"] for row in table.select("mask").distinct().collect())
    short = not table.where(F.col("size") < EXACT).isEmpty()
    # Two bits for each hash, from its lower and its upper half.
    present = bitmap_of(table.select(F.explode(F.array("hash", F.shiftright("hash", 32))).alias("hash")),
                        "hash", filter_bits(table.count()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for top in range(0, len(batch), TOGETHER):
                some = batch.iloc[top:top + TOGETHER]
                rows, texts = some["row"].to_numpy(), [word_hashes(t) for t in some["text"]]
                lines = [line_ends(t) for t in some["text"]] if short else None
                for number, found, places, whole in candidate_windows(texts, masks, present, lines):
                    yield pd.DataFrame({"row": rows[number], "hash": found, "place": places, "whole": whole})

    # Rows that share a number by chance are told apart when the words are compared.
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).where(
        "key is not null and text is not null").withColumn("row", F.xxhash64("key", "text"))
    lined_up = (texts.select("row", "text").mapInPandas(scan, "row long, hash long, place long, whole boolean").join(table, "hash")
                .where((F.col("size") >= EXACT) | F.col("whole"))
                .select("row", "item", (F.col("place") - F.col("item_at")).alias("shift"), "size").distinct()
                .groupBy("row").agg(F.collect_list(F.struct("item", "shift", "size")).alias("lines")).checkpoint())
    matched = bitmap_of(lined_up, "row", filter_bits(lined_up.count()))

    @pandas_udf("boolean")
    def may_match(rows: pd.Series) -> pd.Series:
        return pd.Series(may_hold(matched, rows.to_numpy().view(np.uint64)))

    def take_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The document's words that meet the item's, from the item's word ``first`` on."""
        for batch in batches:
            for doc, said, lines in zip(batch["key"], batch["text"], batch["lines"]):
                words = word_hashes(said).view(np.int64)
                for top in range(0, len(lines), 1000):
                    yield pd.DataFrame([(doc, x["item"], max(0, -x["shift"]), words[max(0, x["shift"]):max(
                        0, x["shift"] + x["size"])]) for x in lines[top:top + 1000]], columns=["key", "item", "first", "words"])

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, item_id, first, words, said in zip(*(batch[c] for c in ("key", "item", "first", "words", "text"))):
                wanted = word_hashes(said)
                met = wanted[first:first + len(words)]
                matching = matching_words(met == np.asarray(words, np.int64)[:len(met)].view(np.uint64), len(wanted), min_words)
                if matching:
                    out.append((doc, item_id, matching))
            yield pd.DataFrame(out, columns=["key", "item", "words"])

    lines = texts.where(may_match("row")).join(lined_up, "row").select("key", "text", "lines").mapInPandas(
        take_lines, f"key {kinds[key]}, item {kinds[item]}, first long, words array<long>")
    confirmed = lines.join(items, "item").mapInPandas(
        confirm, f"key {kinds[key]}, item {kinds[item]}, words long")
    return confirmed.groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.max("words").alias("words"))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(documents, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
