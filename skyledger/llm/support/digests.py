"""Digests that Spark's built-in functions cannot compute."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def ids_sha256(ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of an array of IDs encoded as little-endian uint32."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        packed = (id_list.values.to_numpy().astype("<u4") for id_list in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return digest(ids)
