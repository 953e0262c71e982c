"""Set up a Spark session's Python workers to run this package's operators."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import quotelake
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.scratch import new_scratch_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size unless already configured.

    The operators need tens of bytes of working memory for each byte of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    with _lock:
        if spark.sparkContext not in _initialized_contexts:
            path = new_scratch_path(spark, "quotelake") + ".zip"
            HadoopFileSystem(spark, path).write_bytes(path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _initialized_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    """Zip the package's source files.

    The archive is empty if the library was imported from a zip, which Spark has already shipped.
    """
    package_dir = Path(quotelake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
