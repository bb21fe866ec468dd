"""The pipeline and the jobs over a folder of small tables with nulls, empty and repeated rows."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from openorders.llm import (bin_packing, exact_dedup, lm_scoring, packing, personal_data, phrase_mining, secret_scan,
                            substring_dedup)


def text(seed: int, words: int = 120) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghijklmnop", k=dice.randint(3, 9))) for _ in range(words))


#: Made-up texts. 3 repeats 2, 5 is 4 with one more word, 7 holds the benchmark's passage.
TEXTS = {0: None, 1: "", 2: text(2), 3: text(2), 4: text(4, 3000), 5: text(4, 3000) + " more", 6: text(6),
         7: text(7) + " " + text(99, 20), **{k: text(k) for k in range(10, 40)}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en" if k % 2 else None, "s", len(t or "")) for k, t in TEXTS.items()]
    spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(10, 40)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", text(99, 20)), ("none", None)], "item_id string, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_keeps_one_clean_copy_of_everything(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    # Of the empty texts 0 and 1 and of the equal ones 2 and 3 the larger identifier stays, of near ones the smaller.
    assert set(packed.doc_id) == set(TEXTS) - {0, 2, 5, 7}
    assert packed.groupby("doc_id").length.sum().eq(packed.groupby("doc_id").doc_tokens.first()).all()


@pytest.mark.parametrize("job", [
    bin_packing.fewest_sequences_job, exact_dedup.exact_duplicates_job, lm_scoring.lm_scoring_job, packing.packing_job,
    personal_data.personal_data_job, secret_scan.secret_scan_job, substring_dedup.substring_dedup_job])
def test_jobs_return_every_document(spark, folder, job):
    assert {r.doc_id for r in job(spark, folder).select("doc_id").collect()} == set(TEXTS)


def test_digests_of_jobs(spark, folder):
    none = hashlib.sha256(b"").hexdigest()
    assert {r.base_sha256 for r in secret_scan.secret_scan_job(spark, folder).collect()} == {none}
    assert {r.base_sha256 for r in personal_data.personal_data_job(spark, folder).collect()} == {none}
    kept = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.substring_dedup_job(spark, folder).collect()}
    assert kept[2] == (120, 0, hashlib.sha256(TEXTS[2].encode()).hexdigest())
    assert kept[3] == (120, 120, none) and kept[5][:2] == (3001, 3000)
    assert phrase_mining.collocations_job(spark, folder).count() == 0
