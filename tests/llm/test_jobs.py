"""The jobs on odd tables: digests by the plain definitions, and results for every document."""

import hashlib
import re

import pytest

from billwise.llm import jobs

SPACE = "[\x20\x09-\x0D]+"
ROWS = [(0, None), (1, ""), (2, "  "), (3, "Ärger a@b.cc  now\n"), (4, "word " * 70), (5, "x\nword\n" * 70), (6, "word " * 70 + "end")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(3, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages(spark, folder):
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).collect()}
    assert [got[i].n_words for i in range(7)] == [len(re.findall("[^\x20\x09-\x0D]+", t or "")) for _, t in ROWS]
    assert [got[i].n_removed for i in range(7)] == [0, 0, 0, 0, 0, 0, 70]
    assert got[3].kept_sha256 == digest("Ärger a@b.cc now") and got[6].kept_sha256 == digest("end") and got[0].kept_sha256 == digest("")


def test_tokens_and_personal_data(spark, folder):
    got = {r.doc_id: r for r in jobs.token_round_trip(spark, folder).collect()}
    assert {i: r.decoded_sha256 for i, r in got.items()} == {i: digest(t or "") for i, t in ROWS}
    assert got[0].ids_sha256 == digest("") and got[0].n_tokens == 0
    found = {r.doc_id: r for r in jobs.personal_data(spark, folder).collect()}
    assert (found[3].n_email, found[3].spans, found[3].base_sha256) == (1, "email:6:12", digest("email:6:12"))
    assert found[0].base_sha256 == digest("")


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.toxicity_scores, jobs.quality_scores, jobs.near_duplicate_groups])
def test_every_document_has_a_row(spark, folder, job):
    got = job(spark, folder).toPandas()
    assert sorted(got.doc_id) == list(range(7)) and not got.isna().any().any()
