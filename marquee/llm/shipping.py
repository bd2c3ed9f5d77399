"""Making this package importable in the Python workers of every executor."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Sends the package's modules to the executors, once per Spark application.

    Functions that run in tasks are found by module name there. Spark distributes the archive,
    so nothing needs to be installed on the machines.
    """
    application = spark.sparkContext.applicationId
    if application in _shared:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="marquee-package-"), f"{_PACKAGE.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(_PACKAGE.rglob("*.py")):
            out.write(path, path.relative_to(_PACKAGE.parent))
    spark.sparkContext.addPyFile(archive)
    _shared.add(application)
