"""Parquet tables for job output, partitioned by run and versioned through a pointer file.

    current.json                   points to the current version directory
    LABEL-ID/rows/run_no=N/        rows appended by run N; visible once the _COMPLETE marker exists
    LABEL-ID/state/run_no=N/       small per-series state saved by run N for the next run, such as a high-water mark

An append adds a partition, and an overwrite writes a new version directory and then updates the pointer.
A job that fails midway therefore leaves the table unchanged. Concurrent writers are not supported. Nothing is deleted:
:meth:`VersionPointer.retired_folders` lists the directories that a retention policy can remove.
"""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fridaycast.functions.names import quoted
from fridaycast.reporting import log
from fridaycast.sources.storage import Storage

COMMIT_MARKER = "_COMPLETE"

# Derives a run's state from the rows it has just written.
StateSelector = Callable[[DataFrame], DataFrame]


class VersionPointer:
    """Tracks which version directory under ``path`` is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._storage = Storage(spark)

    def exists(self) -> bool:
        return self._storage.exists(f"{self.path}/current.json")

    def folder(self) -> str:
        """Return the name of the current version directory."""
        return self._current()["folder"]

    def new_folder(self, label: str) -> str:
        return f"{label}-{uuid4().hex}"

    def point_to(self, folder: str, **metadata) -> None:
        """Make ``folder`` the current version. It must already be fully written."""
        self._storage.write_bytes(
            f"{self.path}/current.json",
            json.dumps({"folder": folder} | metadata).encode(),
            True,
        )
        log.info("%s is now in %s", self.path, folder)

    def retired_folders(self) -> list[str]:
        """List unused directories: superseded versions and the output of unfinished jobs."""
        in_use = ("current.json", self.folder())
        return [
            f"{self.path}/{name}"
            for name in self._storage.list_names(self.path)
            if name not in in_use
        ]

    def _current(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return json.loads(self._storage.read_bytes(f"{self.path}/current.json"))


class StoredTable(VersionPointer):
    """A versioned table at ``path``, partitioned by run and then by the ``partition_by`` columns.

    A run can record a ``note`` so that a restarted job can detect its own commits. The note persists until replaced.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self._partition_by = list(partition_by)

    def runs(self) -> list[str]:
        """Return the paths of the committed runs, oldest first."""
        return self._runs(self.folder()) if self.exists() else []

    def note(self) -> str:
        return self._marker(run_paths[-1])["note"] if (run_paths := self.runs()) else ""

    def read(self) -> DataFrame:
        """Read a snapshot of all committed runs. Later runs do not affect the result."""
        metadata = self._current()
        return self._scan(metadata["schema"], self._runs(metadata["folder"]))

    def read_with_state(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the committed rows and the state saved by the latest committed run, if any."""
        metadata = self._current()
        run_paths = self._runs(metadata["folder"])
        state_schema = self._marker(run_paths[-1])["state_schema"]
        return self._scan(metadata["schema"], run_paths), state_schema and self._scan(
            state_schema, [_state_path(run_paths[-1])]
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "rows",
        state: StateSelector | None = None,
        note: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``, in a new version directory prefixed with ``label``."""
        folder = self.new_folder(label)
        schema_json = df.schema.toNullable().jsonValue()
        run_path = self._write(df, folder)
        self._finish(
            run_path, state and state(self._scan(schema_json, [run_path])), note
        )
        self.point_to(folder, schema=schema_json)

    def append(
        self,
        df: DataFrame,
        state: StateSelector | None = None,
        note: str | None = None,
        unless_empty: bool = False,
    ) -> None:
        """Append ``df`` as a new run, conformed to the table schema. Existing rows are not read or rewritten."""
        if not self.exists():
            return self.replace(df, state=state, note=note)
        metadata = self._current()
        run_path = self._write(
            df.to(StructType.fromJson(metadata["schema"])), metadata["folder"]
        )
        written_df = self._scan(metadata["schema"], [run_path])
        if not (unless_empty and written_df.isEmpty()):
            self._finish(run_path, state and state(written_df), note)

    def _write(self, df: DataFrame, folder: str) -> str:
        """Write a run and return its path. Run numbers are never reused, so uncommitted files need no cleanup."""
        existing_names = self._storage.list_names(f"{self.path}/{folder}/rows")
        run_no = 1 + max(
            (
                int(name.partition("=")[2])
                for name in existing_names
                if name.startswith("run_no=")
            ),
            default=0,
        )
        run_path = f"{self.path}/{folder}/rows/run_no={run_no:09d}"
        df.write.parquet(run_path, partitionBy=self._partition_by)
        return run_path

    def _finish(self, run_path: str, state: DataFrame | None, note: str | None) -> None:
        marker = {"note": self.note() if note is None else note, "state_schema": None}
        if state is not None:
            state.write.parquet(_state_path(run_path))
            marker["state_schema"] = state.schema.toNullable().jsonValue()
        self._storage.write_bytes(
            f"{run_path}/{COMMIT_MARKER}", json.dumps(marker).encode()
        )

    def _marker(self, run_path: str) -> dict:
        return json.loads(self._storage.read_bytes(f"{run_path}/{COMMIT_MARKER}"))

    def _runs(self, folder: str) -> list[str]:
        rows_path = f"{self.path}/{folder}/rows"
        return [
            f"{rows_path}/{marker.partition('/')[0]}"
            for marker in self._storage.matches(rows_path, f"run_no=*/{COMMIT_MARKER}")
        ]

    def _scan(self, schema_json: dict, run_paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema).option(
            "basePath", run_paths[0].rpartition("/")[0]
        )
        return reader.parquet(*run_paths).selectExpr(*map(quoted, schema.names))


class LedgerTable(StoredTable):
    """A table whose reads include its state: pending rows that the next run may replace."""

    def read(self) -> DataFrame:
        finalized_df, pending_df = self.read_with_state()
        return (
            finalized_df if pending_df is None else finalized_df.unionByName(pending_df)
        )


def _state_path(run_path: str) -> str:
    folder, _, partition = run_path.rpartition("/rows/")
    return f"{folder}/state/{partition}"
