"""Identifying a text's language by compression.

For each language a raw-content dictionary is cut from a few labelled texts.
A text is compressed against every dictionary, and the one that makes it
smallest names the language: text in the dictionary's language repeats more of
it.  A narrow margin means that no dictionary fits well, and the guess is then
marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from farebox.session import checkpoint_dir

UNKNOWN = "und"
CHUNK = 4096            # characters compressed at a time, so all parts of a long text count alike
LEVEL = 3
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-case letter runs with one space between them."""
    return NOT_LETTERS.sub(" ", text.lower()).strip()


def language_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                          texts_per_language: int = 64, sample_chars: int = 4096, max_languages: int = 500) -> dict[str, bytes]:
    """One dictionary per language from a bounded sample.

    At most ``texts_per_language`` different texts, chosen by the hash of their content,
    give at most ``sample_chars`` characters each.  Rows without text or
    language teach nothing.  Of more than ``max_languages`` values, as misspelt
    labels may leave, those with most such texts are learned, equal ones by name.
    """
    def lowest(hashes: DataFrame, *group: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", *group).orderBy("h"))
        return hashes.withColumn("n", place).where(F.col("n") <= texts_per_language)

    checkpoint_dir(labelled.sparkSession)
    texts = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
             .select(F.col(lang).alias("lang"), F.xxhash64(F.col(text)).alias("h"),
                     F.substring(F.col(text), 1, sample_chars).alias("text")))
    # Copies are removed among the hashes alone, so the texts needn't be shuffled for it.
    # A language's hashes are dealt into shares first, so no task ranks all of them.
    shares = texts.select("lang", "h").distinct().withColumn("share", F.pmod("h", F.lit(64)))
    chosen = lowest(lowest(shares, "share").drop("n", "share")).checkpoint()
    learned = chosen.groupBy("lang").agg(F.count("*").alias("texts")).orderBy(F.desc("texts"), "lang").limit(max_languages)
    chosen = chosen.join(F.broadcast(learned.select("lang")), "lang")
    rows = (texts.join(F.broadcast(chosen), ["lang", "h"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
            .orderBy("lang", "n").collect())
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {name: content for name, texts in found.items()
            if len(content := " ".join(texts).encode()) >= 8}


def identify(dictionaries: dict[str, bytes], min_margin: float = 0.02) -> Column:
    """A pandas UDF: text to (lang, score, accepted).

    ``lang`` is ``und`` with score 0 for NULL, for texts without a letter and
    when there are no dictionaries.  ``accepted`` asks that the runner-up needs
    at least ``min_margin`` more bytes.  Equal sizes go to the first name.
    """
    @pandas_udf("lang string, score double, accepted boolean")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for name in sorted(dictionaries):
            content = zstandard.ZstdCompressionDict(dictionaries[name],
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append((name, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)))

        def one(text: str | None) -> tuple[str, float, bool]:
            letters = letters_only(text or "")
            if not coders or not any(map(str.isalpha, letters)):  # number signs such as ½ are left in, too
                return UNKNOWN, 0.0, False
            chunks = [letters[i:i + CHUNK].encode() for i in range(0, len(letters), CHUNK)]
            sizes = sorted((sum(len(coder.compress(c)) for c in chunks), name) for name, coder in coders)
            best = sizes[0][0]
            score = 1 / sum(2.0 ** max((best - size) / 4, -1000) for size, _ in sizes)
            accepted = len(sizes) == 1 or sizes[1][0] >= best * (1 + min_margin)
            return sizes[0][1], score, accepted

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "accepted"])
    return guess


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    guess = identify(language_dictionaries(documents.where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"), guess("text").alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score",
                    "guess.accepted"))
