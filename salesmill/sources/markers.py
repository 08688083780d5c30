"""Marker files that persist state across runs, and datasets that use them to switch versions atomically."""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmill.session import run_concurrently
from salesmill.sources.parquet import ParquetTable, locate

# Exceptions that a read may raise when the file's write is in progress or was interrupted.
_INCOMPLETE_WRITE_ERRORS = (
    "FileNotFoundException",
    "ChecksumException",
    "EOFException",
)
_MAX_READ_ATTEMPTS = 3


@dataclass(frozen=True)
class Marker:
    """JSON key-value state. Writes alternate between two files, so an interrupted write keeps the previous state."""

    spark: SparkSession
    path: str

    def read(self) -> dict:
        """Return the latest complete state. Both files appear incomplete only if two writes race with the read."""
        for _ in range(_MAX_READ_ATTEMPTS):
            if valid_states := list(filter(None, map(self._read_file, (0, 1)))):
                return max(valid_states, key=lambda state: state["version"])
        raise OSError(f"Both files of {self.path} are damaged.")

    def update(self, **changes: object) -> None:
        self.write(self.read() | changes)

    def write(self, state: dict) -> None:
        """Persist ``state``, incrementing the version it was read at."""
        state = state | {"version": state["version"] + 1}
        fs, file_path = locate(self.spark, f"{self.path}/{state['version'] % 2}.json")
        with closing(fs.create(file_path, True)) as stream:
            stream.write(json.dumps(state).encode())

    def _read_file(self, file_index: int) -> dict | None:
        fs, file_path = locate(self.spark, f"{self.path}/{file_index}.json")
        if not fs.exists(file_path):
            return {"version": 0}
        try:
            with closing(fs.open(file_path)) as stream:
                return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                in _INCOMPLETE_WRITE_ERRORS
            ):
                return None
            raise


@dataclass(frozen=True)
class VersionedDatasets:
    """A group of datasets that are replaced atomically, with no downtime for readers.

    Each new version is written to the inactive one of two directories, and the marker is switched once
    all writes complete. Until then, or if a write fails, readers see the previous version.
    """

    spark: SparkSession
    path: str

    @property
    def marker(self) -> Marker:
        return Marker(self.spark, f"{self.path}/current")

    def exists(self) -> bool:
        return "folder" in self.marker.read()

    def replace(self, datasets: Mapping[str, DataFrame], **metadata: object) -> None:
        """Publish ``datasets``, which may derive from the current version, and record ``metadata`` in the marker."""
        target_dir = "b" if self.marker.read().get("folder") == "a" else "a"
        writes = [
            partial(self._table(target_dir, name, df.schema).overwrite, df)
            for name, df in datasets.items()
        ]
        run_concurrently(self.spark, writes)
        schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
        self.marker.update(folder=target_dir, schemas=schemas, **metadata)

    def read(self) -> dict[str, DataFrame]:
        """Return the current version of each dataset, keyed by name."""
        state = self.marker.read()
        if "folder" not in state:
            raise FileNotFoundError(f"Nothing has been published in {self.path} yet.")
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in state["schemas"].items()
        }
        return {
            name: self._table(state["folder"], name, schema).read()
            for name, schema in schemas.items()
        }

    def _table(self, version_dir: str, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/{version_dir}/{name}", schema)
