"""Versioned Parquet catalog tables in which every overwrite creates a new version."""

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from churnmill.operators.versions import UnknownVersionError
from churnmill.schema import TABLE_VERSION
from churnmill.sources.folders import CommitStore, Folder

_METADATA_FILE = "_details.json"


class SchemaMismatchError(ValueError):
    """Raised when an overwrite would change the table's schema and ``replace_schema`` is not set."""


class Table:
    """A catalog table that points to the latest of its immutable version directories.

    ``spark.table(table.name)`` therefore reads the current rows and never a partially written version,
    and a job can overwrite a table that it is reading from.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self._commits = CommitStore(spark, path, TABLE_VERSION)

    def versions(self) -> list[int]:
        """Return the version numbers in ascending order."""
        return self._commits.numbers()

    def version_for(self, request_id: str) -> int | None:
        """Return the version published for the request ID, or None if there is none."""
        return self._commits.find(request_id)

    def description(self) -> str | None:
        """Return the table's catalog comment, falling back to the latest version's description."""
        versions = self.versions()
        comment = (
            self.spark.catalog.getTable(self.name).description
            if self._listed_location()
            else None
        )
        return comment or (
            self._details(versions[-1])["description"] if versions else None
        )

    def resume(self, request_id: str) -> bool:
        """Return whether the request ID is already published and, if so, sync the catalog entry."""
        is_published = self.version_for(request_id) is not None
        if is_published:
            self.register()
        return is_published

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version with the schema it was written with. Defaults to the latest version."""
        versions = self.versions()
        if version is None and versions:
            version = versions[-1]
        if version not in versions:
            raise UnknownVersionError(
                f"{self.name} has no version {version}; it has {versions}."
            )
        return self._read(version)

    def history(self, last: int | None = None) -> DataFrame:
        """Read all versions, or the ``last`` N, with a ``table_version`` column. Missing columns are null.

        Versions are partitions of a single scan, so filtering on the version benefits from partition pruning.
        Only versions that conflict on a column's type or name casing need separate scans.
        """
        schema_groups: list[tuple[dict[str, StructField], list[int]]] = []
        for version in self.versions()[-last if last else 0 :]:
            fields = {
                field.name.lower(): StructField(field.name, field.dataType)
                for field in self._schema(version)
            }
            fields.pop(TABLE_VERSION, None)
            for group_fields, versions in schema_groups:
                if group_fields | fields == fields | group_fields:
                    group_fields.update(fields)
                    versions.append(version)
                    break
            else:
                schema_groups.append((fields, [version]))
        if not schema_groups:
            raise UnknownVersionError(f"{self.name} has no versions.")
        scans = (
            self._scan(list(group_fields.values()), versions)
            for group_fields, versions in schema_groups
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)

    def overwrite(
        self,
        df: DataFrame,
        request_id: str,
        *,
        replace_schema: bool = False,
        description: str | None = None,
    ) -> int:
        """Publish ``df`` as the next version, once per request ID, and return the version number.

        The table keeps its description unless a new one is given.
        """
        if self.resume(request_id):
            return self.version_for(request_id)
        versions = self.versions()
        if versions:
            current_dtypes = self._read(versions[-1]).dtypes
            if not replace_schema and current_dtypes != df.dtypes:
                raise SchemaMismatchError(
                    f"{self.name} has the columns {current_dtypes}, not {df.dtypes}."
                )
            description = description or self.description()
        staging = self._commits.stage()
        df.write.parquet(staging.path)
        _write_metadata(staging, df.schema, description)
        version = self._commits.publish(staging, request_id)
        self.register()
        return version

    def import_history(
        self, history_df: DataFrame, description: str | None = None
    ) -> None:
        """Import externally stored versions in a single pass, preserving their version numbers."""
        staging = CommitStore(self.spark, self._commits.stage().path, TABLE_VERSION)
        history_df.write.partitionBy(TABLE_VERSION).parquet(staging.folder.path)
        for version in sorted(set(staging.numbers()) - set(self.versions())):
            folder = Folder(self.spark, staging.path(version))
            _write_metadata(folder, history_df.drop(TABLE_VERSION).schema, description)
            self._commits.publish(folder, f"import {version}", version)
        self.register()

    def register(self) -> None:
        """Point the catalog entry at the latest version, creating the entry if needed.

        The entry is altered in place, including when columns are appended. Spark can't apply other schema
        changes to a Parquet table, so those drop and recreate the entry, leaving it briefly unavailable.
        """
        versions = self.versions()
        if not versions:
            return
        spark = self.spark
        metadata = self._details(versions[-1])
        schema = StructType.fromJson(metadata["schema"])
        path = self._commits.path(versions[-1])
        location = self._listed_location()
        exists = bool(location)
        is_current = location.endswith(f"/{self._commits.name(versions[-1])}")
        old_dtypes = spark.table(self.name).dtypes if exists else []
        if (
            exists
            and old_dtypes
            == [(field.name, field.dataType.simpleString()) for field in schema][
                : len(old_dtypes)
            ]
        ):
            if new_fields := schema[len(old_dtypes) :]:
                spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
                )
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION :path", {"path": path})
        else:
            if exists:
                # The table is external, so dropping it removes the catalog entry but no data files.
                spark.sql(f"DROP TABLE {self.name}")
            spark.catalog.createTable(self.name, path, "parquet", schema)
        if metadata["description"] and not (
            is_current and spark.catalog.getTable(self.name).description
        ):
            spark.sql(
                f"COMMENT ON TABLE {self.name} IS :text",
                {"text": metadata["description"]},
            )

    def _listed_location(self) -> str:
        """Return the table's catalog location, or an empty string if it is not registered.

        Raises ValueError if the name belongs to a table stored elsewhere, so that table is never modified.
        """
        if not self.spark.catalog.tableExists(self.name):
            return ""
        location = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        ).get("location", "")
        if not self._commits.is_commit(location):
            raise ValueError(
                f"The name {self.name} is taken by a table that lives elsewhere."
            )
        return location

    def _read(self, version: int) -> DataFrame:
        return self.spark.read.schema(self._schema(version)).parquet(
            self._commits.path(version)
        )

    def _scan(self, fields: list[StructField], versions: list[int]) -> DataFrame:
        reader = self.spark.read.schema(StructType(fields).add(TABLE_VERSION, "long"))
        return reader.option("basePath", self._commits.folder.path).parquet(
            *map(self._commits.path, versions)
        )

    def _schema(self, version: int) -> StructType:
        return StructType.fromJson(self._details(version)["schema"]).toNullable()

    def _details(self, version: int) -> dict:
        return json.loads(
            self._commits.folder.read_text(
                f"{self._commits.name(version)}/{_METADATA_FILE}"
            )
        )


def _write_metadata(
    version_dir: Folder, schema: StructType, description: str | None
) -> None:
    version_dir.write_text(
        _METADATA_FILE,
        json.dumps({"schema": schema.jsonValue(), "description": description}),
    )
