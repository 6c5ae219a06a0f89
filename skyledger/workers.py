"""Make the library importable on executors for the few jobs that use Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from skyledger.filesystem import qualify_path, resolve, write_bytes
from skyledger.workspace import make_unique_path

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors via the shared directory, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_unique_path(spark, 'library')}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    fs, hadoop_path = resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    sc.addPyFile(qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)
