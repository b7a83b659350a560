"""Making this package importable in Python workers, wherever the executors run."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import fleetlake


@lru_cache(maxsize=8)
def _ship(application: str) -> None:
    top = Path(fleetlake.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetlake-package-"), "fleetlake_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(top.rglob("*.py")):
            out.write(file, file.relative_to(top.parent))
    SparkSession.active().sparkContext.addPyFile(archive)  # served to the executors by Spark


def ship_package() -> None:
    """Sends this package's source to the executors, once for each application.

    Functions that run in Python workers import their helpers there. On a cluster where the package
    is not installed, and in a session started from another folder, the workers would not find it.
    """
    _ship(SparkSession.active().sparkContext.applicationId)
