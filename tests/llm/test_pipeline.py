"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# The last columns clash with names that the operators use for their own.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "pii string, mix string, toxic string, words string, component_id string")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


PASSAGE = prose(1, 30)
DOCS = [
    (1, prose(2, 300)), (2, prose(2, 300) + " more"), (2, prose(2, 300) + " more"),  # near copies, one row repeated
    (3, f"{prose(3, 80)} {PASSAGE}"), (3, prose(4, 80)),                             # one key, two texts
    (None, prose(5, 80)), (None, f"{prose(6, 80)} {PASSAGE}"),
    (7, None), (8, ""), (9, prose(7, 60_000)), (10, "write to a.b@c.org")]            # an invented address


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, 0), (9, 0), (9, None), (None, 1)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (None, PASSAGE), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "web" if i == 9 else None, None, *"abcde") for i, t in DOCS], SCHEMA)


def kept(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in result.collect()), key=str)


def without(*gone: int):
    return sorted((d for i, d in enumerate(DOCS) if i not in gone), key=str)


def test_clean_documents_pass_the_toxicity_stage(spark, docs, folder):
    assert kept(corpus_pipeline.drop_toxic, spark, docs, folder) == without()


def test_one_document_of_each_group_stays(spark, docs, folder):
    # The empty texts 7 and 8 form a group as well.
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, docs, folder) == without(1, 2, 8)


def test_only_texts_with_benchmark_passages_go(spark, docs, folder):
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, folder) == without(3, 6)


def test_personal_data_is_masked(spark, docs, folder):
    masked = kept(corpus_pipeline.mask_personal_data, spark, docs, folder)
    assert masked == sorted(without(10) + [(10, "write to <email>")], key=str)


def test_mix_draws_only_whole_documents(spark, docs, folder):
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, folder).collect()
    assert mixed and {(r["doc_id"], r["text"]) for r in mixed} <= set(DOCS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_documents(spark, docs, folder, name, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_turn(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    text = [r["text"] for r in corpus_pipeline.run(spark, folder).collect()]
    assert text and not any(PASSAGE in t or "@" in t for t in text)
