"""Test each pipeline stage against expected results derived from that stage's input."""

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from skyledger.llm.support.runtime import store
from skyledger.llm.tables import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    expected_near_duplicate_rows,
    get_bytes_outside_spans,
    generate_text,
    find_repeated_spans,
    with_clashing_columns,
)
from tests.llm.test_packing import validate_and_count_sequences, expected_pieces


def collect_texts_by_id(docs: DataFrame) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


@pytest.fixture(scope="module")
def steps(spark, sample_dir) -> list[DataFrame]:
    stage_dfs = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], sample_dir)))
    return stage_dfs


@pytest.fixture
def unlabelled_dir(spark, tmp_path) -> str:
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_intermediate_stages_preserve_document_schema(steps):
    assert all(df.dtypes == steps[0].dtypes for df in steps[:-1])


def test_quality_filter_agrees_with_labels(spark, sample_dir, steps):
    retained = collect_texts_by_id(steps[1])
    labels = read_corpus_table(spark, sample_dir, "labels").collect()
    assert retained.items() <= collect_texts_by_id(steps[0]).items()
    assert sum((row.doc_id in retained) != row.quality for row in labels) <= 0.02 * len(
        labels
    )


def test_keeps_one_document_per_near_duplicate_group(steps):
    groups = expected_near_duplicate_rows(collect_texts_by_id(steps[1]), 5)
    assert collect_texts_by_id(steps[2]).keys() == {
        doc_id for doc_id, *_, is_canonical in groups if is_canonical
    }


def test_removes_repeated_spans(steps):
    texts = collect_texts_by_id(steps[2])
    expected = []
    for doc_id, spans in find_repeated_spans(texts, 50).items():
        remaining = "".join(
            part.decode(errors="ignore")
            for part in get_bytes_outside_spans(texts[doc_id], spans)
        )
        expected += [(doc_id, remaining, len(remaining))] * bool(remaining)
    assert_rows_equal(steps[3].select("doc_id", "text", "n_chars"), expected)


def test_packs_deduplicated_documents(steps):
    pieces_df = steps[4].select("doc_id", "piece", "start", "length", "ids_crc32")
    assert_rows_equal(pieces_df, expected_pieces(collect_texts_by_id(steps[3])))
    validate_and_count_sequences(steps[4].collect(), 1024)


def test_edge_case_rows_pass_through_every_stage(spark, unlabelled_dir):
    passage = generate_text("passage", 40)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, passage), *[(20, passage)] * 2]
    docs = with_clashing_columns(
        documents(spark, [*rows, (21, passage), (22, passage[:99])])
    )
    docs.write.parquet(f"{unlabelled_dir}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, unlabelled_dir)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id, _ in rows],
    )


def test_empty_corpus_produces_no_sequences(spark, unlabelled_dir):
    documents(spark, []).write.parquet(f"{unlabelled_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch, capsys):
    data_dir = f"{tmp_path}/the corpus"
    output_dir = f"{tmp_path}/the output"
    applied_filters = []
    documents(spark, enumerate("abcdef")).write.parquet(f"{data_dir}/documents.parquet")

    def patch_stages(**conditions: str) -> None:
        def make_filter_stage(condition: str):
            return lambda spark, docs, input_dir: applied_filters.append(
                condition
            ) or docs.filter(condition)

        stages = [
            (name, make_filter_stage(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_filter = "assert_true(doc_id < 5, 'machine lost') IS NULL"
    patch_stages(first="doc_id > 0", second=failing_filter)
    with pytest.raises(Exception, match="machine lost"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    patch_stages(first="doc_id > 0", second="doc_id < 3", third="false")
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    checkpoints = corpus_pipeline.run_with_checkpoints(
        spark, f"{data_dir}/", output_dir
    )
    assert applied_filters == ["doc_id > 0", failing_filter, "doc_id < 3", "false"]
    assert [checkpoint.rows for checkpoint in checkpoints] == [5, 2, 0]
    assert_rows_equal(spark.read.parquet(checkpoints[1].table), [(1, "b"), (2, "c")])
    assert "second: 2 rows" in capsys.readouterr().out

    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), output_dir)
