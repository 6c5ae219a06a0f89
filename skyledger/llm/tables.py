"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns:

    - `documents`: `doc_id`, `text`
    - `labels`: `doc_id`, `quality`
    - `pages`: `page_id`, `url`, `html`
    - `embeddings`: `vec_id`, `embedding`, `label`
    """
    return spark.read.parquet(get_table_path(data_dir, table_name))
