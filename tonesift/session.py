"""Spark session setup and distribution of this package to the executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tonesift.sources import filesystem, scratch

ARCHIVE_NAME = "tonesift.zip"

# Applied only to keys not already set by the cluster or on the command line.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "tonesift") -> SparkSession:
    """Return the active session, or create one with ``SESSION_DEFAULTS`` applied."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Does nothing if the package was already supplied as an archive through ``--py-files``.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(f"/{ARCHIVE_NAME}") for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch.work_folder(spark, 'code')}/{ARCHIVE_NAME}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(filesystem.qualified_uri(spark, path))
