"""The airport feed: headerless CSV with fourteen fields.

Parsing is permissive: short records are padded with nulls, extra fields are ignored, and an
unparseable number becomes null without dropping the record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from skyledger.functions.basic import is_blank
from skyledger.schemas import AIRPORT_RECORD

# The feed's marker for a missing value.
NULL_TOKEN = "\\N"

_CSV_OPTIONS = {"header": "false", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}


def read_airport_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into one typed record per non-blank line."""
    return spark.read.schema(AIRPORT_RECORD).options(**_CSV_OPTIONS).csv(path)


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse each `raw_line` into fourteen additional typed columns."""
    fields = from_csv("raw_line", AIRPORT_RECORD.simpleString(), _CSV_OPTIONS)
    return lines.filter(~is_blank("raw_line")).select("*", inline(array(fields)))
