from hashlib import sha256

import pytest

import corpus_pipeline
from shelfrank.staging import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import rows


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_documents_df(
        spark, [(1, generate_text(99, 20)), (2, None)]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, folder):
    # The email address is synthetic.
    texts = [
        generate_text(0, 80),
        "1234 !!",
        None,
        generate_text(0, 79),
        f"{generate_text(1, 50)} {generate_text(99, 19)}",
        f"{generate_text(2, 9)} a@b.org",
    ]
    records = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    make_documents_df(spark, [*records, records[0]], "lang").write.parquet(
        str(folder / "documents.parquet")
    )
    expected = [(0, texts[0]), (5, f"{generate_text(2, 9)} [EMAIL]")]
    result = corpus_pipeline.run(spark, str(folder))
    assert rows(result, "doc_id", "decoded_sha256") == [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]


@pytest.mark.parametrize(
    ("records", "kept"),
    [([], [0] * 5), ([(*row, None) for row in EDGE_CASE_ROWS], [8, 11, 12, 12, 12])],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, records, kept):
    docs_df = make_documents_df(spark, records, "lang")
    results = [
        stage(transform(spark, docs_df, str(folder)))
        for _, transform in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == kept
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
