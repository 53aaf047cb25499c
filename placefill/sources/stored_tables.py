"""Parquet tables with atomic batch commits, which stay readable if a job fails mid-write.

Each table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from placefill.errors import InputError
from placefill.functions import columns
from placefill.operators.ordered import last_per_key
from placefill.sources.filesystem import HadoopPath


class _CommittedTable:
    """A table of immutable data folders that become visible only once a versioned commit file references them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._known_version = 0

    @property
    def version(self) -> int:
        """The number of commits so far, found by exponential search over the commit files."""
        step = 1
        while self._commit_file(self._known_version + step).exists():
            self._known_version, step = self._known_version + step, 2 * step
        candidates = range(self._known_version + 1, self._known_version + step)
        self._known_version += bisect_left(
            candidates,
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )
        return self._known_version

    @property
    def note(self) -> dict[str, Any]:
        """The metadata recorded with the latest commit, such as the writer's progress."""
        return self._commit(self.version)["note"] if self.version else {}

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._path}/commits/{version:010d}.json")

    def _commit(self, version: int) -> dict[str, Any]:
        if version == 0:
            raise InputError(f"Nothing has been stored in {self._path} yet")
        return json.loads(self._commit_file(version).read_text())

    def _new_folder(self) -> str:
        return f"{self.version + 1:010d}-{uuid.uuid4().hex}"

    def _publish(
        self, folders: list | dict, schema: StructType, note: dict[str, Any]
    ) -> dict[str, Any]:
        commit = {"folders": folders, "schema": schema.jsonValue(), "note": note}
        self._commit_file(self.version + 1).publish_text(json.dumps(commit))
        return commit

    def _scan(self, commit: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        paths = [f"{self._path}/data/{folder}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)


class AppendTable(_CommittedTable):
    """An append-only table that commits each batch ID at most once.

    Each commit lists the last 2**k folders, where 2**k is the largest power of two dividing its version,
    so only a few commits must be read to find all folders.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless this or a later batch ID has already been committed."""
        version, folder = self.version, self._new_folder()
        if version == 0 or batch_id > self.note["batch_id"]:
            df.write.parquet(f"{self._path}/data/{folder}")
            previous_folders = self._folders(version, after=version & (version + 1))
            self._publish(
                [*previous_folders, folder], df.schema, {"batch_id": batch_id}
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        version = self.version
        return self._scan(self._commit(version), self._folders(version, after=0))

    def _folders(self, version: int, after: int) -> list[str]:
        folders = []
        while version - len(folders) > after:
            folders = self._commit(version - len(folders))["folders"] + folders
        return folders


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per non-null key, where a batch reads and writes only affected partitions.

    ``partition`` is an integer expression derived from the key. Changed rows are stored as deltas and merged with
    the partition's base snapshot on read. After ``compact_after`` deltas, the partition is compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *key: str,
        partition: Column | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self._key = list(key)
        self._partition = lit(0) if partition is None else partition.cast("bigint")
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, note: dict[str, Any] | None = None) -> DataFrame:
        """Idempotently insert or replace rows and return them as stored. Keys must be unique within ``df``."""
        partition_folders = (
            self._commit(self.version)["folders"] if self.version else {}
        )
        if to_compact := [
            part
            for part, folders in partition_folders.items()
            if len(folders) > self._compact_after
        ]:
            self._store(
                self._read(to_compact),
                {
                    part: partition_folders[part]
                    for part in partition_folders
                    if part not in to_compact
                },
                self.note,
            )
            partition_folders = self._commit(self.version)["folders"]
        return self._store(df, partition_folders, note or {})

    def read(self) -> DataFrame:
        """Read a snapshot of the table as of the latest commit, unaffected by later commits."""
        return self._read(None)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Like :meth:`read`, but pruned to the partitions that ``keys`` map to."""
        return self._read(
            keys.agg(collect_set(self._partition.cast("string"))).first()[0]
        )

    def unused_folders(self) -> list[str]:
        """List data folders superseded by compaction, which can be deleted once no reader needs them."""
        in_use = {
            folder.split("/")[0]
            for folders in self._commit(self.version)["folders"].values()
            for folder in folders
        }
        entries = HadoopPath(self._spark, f"{self._path}/data").entries()
        latest_folder = max(in_use, default="")
        return [
            entry.path
            for entry in entries
            if entry.name < latest_folder and entry.name not in in_use
        ]

    def _read(self, partitions: Collection[str] | None) -> DataFrame:
        commit = self._commit(self.version)
        partition_folders = [
            folders
            for part, folders in commit["folders"].items()
            if partitions is None or part in partitions
        ]
        df = self._scan(commit, (folders[0] for folders in partition_folders))
        if delta_folders := [
            folder for folders in partition_folders for folder in folders[1:]
        ]:
            changes = self._scan(commit, delta_folders)
            unchanged = df.join(changes, self._key, "left_anti").select(
                *map(columns.named, df.columns)
            )
            df = unchanged.unionByName(last_per_key(changes, self._key, ["_version"]))
        return df.drop("_version")

    def _store(
        self,
        df: DataFrame,
        retained_folders: dict[str, list[str]],
        note: dict[str, Any],
    ) -> DataFrame:
        folder = self._new_folder()
        versioned_df = df.withColumn("_version", lit(self.version + 1).cast("bigint"))
        versioned_df.withColumn("_part", self._partition).write.partitionBy(
            "_part"
        ).parquet(f"{self._path}/data/{folder}")
        entries = HadoopPath(self._spark, f"{self._path}/data/{folder}").entries(
            "_part=*"
        )
        new_folders = {
            entry.name.removeprefix("_part="): f"{folder}/{entry.name}"
            for entry in entries
        }
        partition_folders = retained_folders | {
            part: [*retained_folders.get(part, []), subfolder]
            for part, subfolder in new_folders.items()
        }
        return self._scan(
            self._publish(partition_folders, versioned_df.schema, note),
            new_folders.values(),
        ).drop("_version")
