"""Make this package importable in the executors' Python workers."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from laudaria.plans.workspace import locate, new_temp_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package via shared storage, once per application, so executors need no local install.

    Skipped if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    fs, path = locate(spark, f"{new_temp_path(spark, 'library')}.zip")
    stream = fs.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path.toUri().toString())
    _shipped_contexts.add(context)
