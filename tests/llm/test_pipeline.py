import pytest

import corpus_pipeline
from haulwatch.llm.secret_scan import scan_secrets
from haulwatch.session import checkpoint
from tests.llm.builders import documents, generate_text, collect_sorted_rows


def collect_pipeline_outputs(spark, docs, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = checkpoint(stage(spark, docs, data_dir))
    return outputs


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unlabelled")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, unlabelled):
    # The insult and the password are synthetic test data.
    texts = [
        f"{generate_text(1, 200)}. You idiot",
        generate_text(1, 200),
        generate_text(1, 199),
        f"{generate_text(2, 50)} password=madeUp42",
        generate_text(3, 9),
    ]
    docs = documents(spark, texts)
    outputs = collect_pipeline_outputs(spark, docs, unlabelled)
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(output, "doc_id")]
        for output in outputs.values()
    ] == [[1, 2, 3, 4]] + [[1, 3, 4]] * 4
    assert all(output.dtypes == docs.dtypes for output in list(outputs.values())[:-1])
    redacted = f"{generate_text(2, 50)} password=[SECRET]"
    assert collect_sorted_rows(outputs["mixing"], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text))
        for doc_id, text in ((1, texts[1]), (3, redacted), (4, texts[4]))
    ]
    assert all(
        row.n_tokens == len(row.token_ids) > 0 for row in outputs["bpe"].collect()
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, odd_docs, unlabelled):
    outputs = collect_pipeline_outputs(spark, odd_docs, unlabelled)
    assert [output.count() for output in outputs.values()][:3] == [
        9,
        8,
        8,
    ] and not outputs["bpe"].isEmpty()
    assert outputs["mixing"].columns == odd_docs.columns
    assert collect_sorted_rows(outputs["secrets"]) == collect_sorted_rows(
        outputs["near_duplicates"]
    )
    assert collect_pipeline_outputs(spark, odd_docs.limit(0), unlabelled)[
        "bpe"
    ].isEmpty()


def test_pipeline_removes_toxic_and_duplicate_documents(spark, small_corpus):
    retained_df = small_corpus.table("documents").join(
        corpus_pipeline.run(spark, small_corpus.path), "doc_id", "semi"
    )
    assert retained_df.count() == retained_df.select("text").distinct().count() > 100
    assert (
        retained_df.join(
            small_corpus.training_labels().filter("toxic = 1"), "doc_id"
        ).count()
        <= 1
    )


def test_redaction_removes_all_secrets_from_sample(spark, corpus):
    docs = corpus.table("documents")
    count_before, count_after = (
        scan_secrets(df).filter("size(secrets) > 0").count()
        for df in (docs, corpus_pipeline.redact_secrets(spark, docs, corpus.path))
    )
    assert count_before > 0 == count_after
