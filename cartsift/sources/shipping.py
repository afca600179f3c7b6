"""Distribute this library to executors for jobs that run Python code in their tasks."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import cartsift
from cartsift.sources.files import write_bytes
from cartsift.sources.scratch import new_scratch_path

_contexts_with_library = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Zip this library to the shared directory and add it to the executors' Python path."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(cartsift.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_path = new_scratch_path(spark, "library") + ".zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)
