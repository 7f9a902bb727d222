"""Helpers for creating a Spark session and distributing this package to its executors."""

import io
import threading
import zipfile
from collections.abc import Mapping
from importlib import resources
from weakref import WeakSet

from pyspark.sql import SparkSession

from pagequarry.sources import filesystem
from pagequarry.sources.scratch import create_scratch_folder

PACKAGE = "pagequarry"

# Defaults that `build_session` applies to any key the deployment has not set. They do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every page seen, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def build_session(
    name: str = PACKAGE,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `settings` and the deployment's configuration override the recommended settings."""
    builder = SparkSession.builder.appName(name).config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            _add_modules_to_zip(zip_file, resources.files(PACKAGE), PACKAGE)
        path = filesystem.join(
            create_scratch_folder(spark, "library"), f"{PACKAGE}-modules.zip"
        )
        filesystem.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _add_modules_to_zip(zip_file: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules_to_zip(zip_file, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
