"""Runtime settings and the shared working area of a job.

The library never builds its own SparkSession: jobs receive one and apply the
few settings they rely on at run time.  Tables that a job produces live in a
catalog database; jobs that are run end to end create a fresh database under
the cluster's shared checkpoint folder so that reruns and parallel runs never
collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  All are runtime SQL settings.
RUNTIME_SETTINGS = {
    # Re-plan joins and shuffles with real sizes; split skewed shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps in the hospital tables carry no zone; keep conversions neutral.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a key keeps the last value, as JSON loaders do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Legacy single-byte encodings such as windows-1251 in decode().
    "spark.sql.legacy.javaCharsets": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.  Only
    when it is unset (a bare local session, as in tests) is a private folder
    created and registered as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = tempfile.mkdtemp(prefix="wardline-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """Compute `rows` now and cut their lineage; for small results on the way to another.

    Two executors each keep a copy on disk, so the loss of one loses nothing.  A checkpoint
    would write a file for each partition to the shared folder instead, and on a local file
    system the JVM starts a process for each file to set its permissions.
    """
    return rows.localCheckpoint(storageLevel=StorageLevel.DISK_ONLY_2)


class Workspace:
    """A catalog database that holds the tables and files of one job run."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Workspace":
        """Create a new, uniquely named database under the shared folder."""
        configure(spark)
        root = shared_dir(spark)
        database = f"{label}_{uuid.uuid4().hex[:10]}"
        location = f"{root}/wardline/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        return cls(spark, database, location)

    def table(self, name: str) -> str:
        """Qualified name of a table in this workspace."""
        return f"`{self.database}`.`{name}`"

    def folder(self, name: str) -> str:
        """A folder for file outputs (exports, stream checkpoints) of this run."""
        return f"{self.location}/files/{name}"

    def use(self) -> "Workspace":
        """Make this database the session's current one, so bare table names resolve here."""
        self.spark.catalog.setCurrentDatabase(self.database)
        return self

    def drop(self) -> None:
        """Drop the database and every table in it (for workspaces this run created)."""
        if self.spark.catalog.currentDatabase() == self.database:
            self.spark.catalog.setCurrentDatabase("default")
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
