"""The storage location for all job output."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from churnmill.session import new_scratch_path
from churnmill.sources.logs import Log
from churnmill.sources.tables import Table

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class Workspace:
    """A shared directory for tables, logs and stream checkpoints, plus a catalog database for the tables.

    All state is stored in the directory, so another session can open the same workspace and resume.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "churn"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _validate_identifier(database)

    @staticmethod
    def scratch(spark: SparkSession) -> "ScratchWorkspace":
        """Create an empty workspace in the session's shared directory."""
        return ScratchWorkspace(
            spark, new_scratch_path(spark), f"scratch_{uuid.uuid4().hex}"
        )

    def table(self, name: str) -> Table:
        """Return the named versioned table, which need not exist yet."""
        # Tables are stored outside the database directory, so dropping the database deletes no table data.
        sql_args = {"path": f"{self.root}/databases/{self.database}"}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path", sql_args
        )
        return Table(
            self.spark,
            f"{self.database}.{_validate_identifier(name)}",
            f"{self.root}/tables/{name}",
        )

    def log(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> Log:
        """Return the named append-only or upsert table, which need not exist yet."""
        return Log(
            self.spark, self.path("logs", name), schema, keys, sorted_by=sorted_by
        )

    def path(self, subdir: str, name: str) -> str:
        """Return the path of the named resource in a workspace subdirectory."""
        return f"{self.root}/{subdir}/{_validate_identifier(name)}"


class ScratchWorkspace(Workspace):
    """A temporary workspace that drops its database on context exit. DataFrames read from it remain valid."""

    def __enter__(self) -> "ScratchWorkspace":
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores.")
    return name
