"""Tests for the corpus query CLI."""

import pytest

from skyledger.llm.__main__ import main


def test_saves_all_query_rows(spark, sample_dir, sample_texts, tmp_path):
    main(["license_scan", "--data", sample_dir, "--save-to", f"{tmp_path}/scan"])
    assert spark.read.parquet(f"{tmp_path}/scan").count() == len(sample_texts)


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["in_fold", "--data", "anywhere"])
    assert "suffix_array_dedup" in capsys.readouterr().err
