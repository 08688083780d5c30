"""Concurrent access to the sales fact table: a writer lock, a shared ID sequence and an append log.

Streams cannot read the fact table's files directly because compaction rewrites them. Every append
is therefore also written to an append-only log.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from salesmill.functions.money import stored_amount_columns
from salesmill.session import run_concurrently
from salesmill.sources.markers import Marker
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.star import with_derived_columns

LOCK_TIMEOUT_SECONDS = 600
_POLL_SECONDS, _SETTLING_SECONDS = 0.2, 0.05
_WRITER_LOCK = Lock()
_NO_WRITER = {"writer": None, "appends": False, "failed": False}


class SalesLockedError(RuntimeError):
    """Raised when another job holds the writer lock on the sales table."""


@dataclass
class AppendTransaction:
    """An append made under the writer lock. Its ``number`` is written to each sale's ``arrival`` column.

    If it is ``resumed`` after an interruption, ``earlier`` holds the sales written by previous attempts.
    """

    number: int
    last_sale_id: int
    resumed: bool
    earlier: DataFrame
    tables: tuple[ParquetTable, ParquetTable]

    def add(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Append sales that already have a ``sale_id`` and return them as stored. Evaluates ``df`` three times.

        If ``gather`` is false, each task writes its own rows without first shuffling by month.
        """
        sales_df = self.tables[0].conform(
            with_derived_columns(df).withColumn(
                "arrival", lit(self.number).cast("long")
            )
        )
        writes = (
            partial(replace(table, gather=gather).append, sales_df)
            for table in self.tables
        )
        (max_sale_id,), *_ = run_concurrently(
            sales_df.sparkSession, [sales_df.select(F.max("sale_id")).first, *writes]
        )
        if max_sale_id is not None:
            self.last_sale_id = max(self.last_sale_id, max_sale_id)
        return sales_df


@dataclass(frozen=True)
class SalesStore:
    """The sales fact table and its state: the current ``build``, the last ``arrival`` number and the lock holder."""

    facts: ParquetTable

    @property
    def marker(self) -> Marker:
        return Marker(self.facts.spark, f"{self.facts.path}.state")

    def state(self) -> dict:
        defaults = {
            "build": 0,
            "arrival": 0,
            "last_sale_id": None,
            "torn": [],
            "unfinished": {},
        }
        return defaults | _NO_WRITER | self.marker.read()

    @contextmanager
    def turn(self, job_name: str, appends: bool = False) -> Iterator[dict]:
        """Wait for the exclusive writer lock and hold it for the duration of the block.

        Yields the state and persists changes to it on success. After a failed append, any job may take
        the lock. A job that failed in another way, or was killed, holds the lock until it is rerun.
        """
        deadline = time.monotonic() + LOCK_TIMEOUT_SECONDS
        while not self._claim(job_name, appends):
            lock_state = self.state()
            if time.monotonic() >= deadline or (
                lock_state["failed"] and not lock_state["appends"]
            ):
                raise SalesLockedError(
                    f"The job '{lock_state['writer']}' is writing the sales. If it has stopped, run it again."
                )
            time.sleep(_POLL_SECONDS)
        state, updates = self.state(), {"failed": True}
        try:
            self._mend(state)
            yield state
            updates = {
                key: value for key, value in state.items() if key != "version"
            } | _NO_WRITER
        finally:
            with _WRITER_LOCK:
                self.marker.update(**updates)

    @contextmanager
    def appending(self, job_name: str) -> Iterator[AppendTransaction]:
        """Acquire the writer lock and yield a transaction for appending sales."""
        with self.turn(job_name, appends=True) as state:
            failed_txn_ids = state["unfinished"].pop(job_name, [])
            recovered_df = (
                self.facts.read().filter(col("arrival").isin(failed_txn_ids))
                if failed_txn_ids
                else self.facts.empty()
            )
            last_sale_id = (
                self.facts.highest("sale_id")
                if state["last_sale_id"] is None
                else state["last_sale_id"]
            )
            txn = AppendTransaction(
                state["arrival"] + 1,
                last_sale_id,
                bool(failed_txn_ids),
                recovered_df,
                self._appended_to(state),
            )
            yield txn
            state.update(arrival=txn.number, last_sale_id=txn.last_sale_id)

    @contextmanager
    def rewriting(self, sales_df: DataFrame) -> Iterator[DataFrame]:
        """Acquire the writer lock for a full rewrite and yield the sales to write.

        If ``sales_df`` is the stored table, it is re-read under the lock to pick up recent writes.
        Any other input starts a new build with an empty log, from which streams restart.
        """
        is_stored = self.facts.exists() and with_derived_columns(
            sales_df
        ).sameSemantics(with_derived_columns(self.facts.read()))
        with self.turn("rewrite") as state:
            if not is_stored:
                state.update(build=state["build"] + 1, last_sale_id=None)
            yield self.facts.read() if is_stored else sales_df.drop("arrival")

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream existing and new sales exactly once. The first call snapshots the build's initial sales to the log.

        A build derives its amounts from other columns, so the snapshot omits them and the stream recomputes them.
        """
        state = self.state()
        amount_exprs = stored_amount_columns()
        snapshot_marker = Marker(self.facts.spark, self._log(state, "copied").path)
        if "history" not in snapshot_marker.read():
            snapshot_name = f"history-{uuid.uuid4().hex}"
            history_df = self.facts.read().filter(col("arrival").isNull())
            self._log(state, snapshot_name).create(
                self.facts.conform(history_df.drop(*amount_exprs))
            )
            if "history" not in snapshot_marker.read():
                snapshot_marker.update(history=snapshot_name)
        log_df = self._log(
            state, f"{{{snapshot_marker.read()['history']},appended}}"
        ).stream(max_bytes)
        return log_df.withColumns(
            {column: coalesce(column, expr) for column, expr in amount_exprs.items()}
        )

    def _claim(self, job_name: str, appends: bool) -> bool:
        """Try to acquire the writer lock and return whether it succeeded. If two jobs race, the last write wins."""
        with _WRITER_LOCK:
            state = self.state()
            if state["writer"] not in (None, job_name) and not (
                state["failed"] and state["appends"]
            ):
                return False
            if state["appends"]:
                state.update(arrival=state["arrival"] + 1, last_sale_id=None)
                state["torn"].append(state["arrival"])
                state["unfinished"].setdefault(state["writer"], []).append(
                    state["arrival"]
                )
            self.marker.write(
                state | {"writer": job_name, "appends": appends, "failed": False}
            )
        time.sleep(_SETTLING_SECONDS)
        return self.state()["writer"] == job_name

    def _mend(self, state: dict) -> None:
        """Reconcile the fact table and the log by copying rows that interrupted appends wrote to only one of them."""
        if not state["torn"]:
            return
        tables = self._appended_to(state)
        partial_writes = [
            materialize(table.read().filter(col("arrival").isin(state["torn"])))
            for table in tables
        ]
        for table, target_df, source_df in zip(
            tables, partial_writes, reversed(partial_writes)
        ):
            table.append(source_df.join(target_df, "sale_id", "left_anti"))
        state["torn"] = []
        self.marker.update(torn=[])

    def _appended_to(self, state: dict) -> tuple[ParquetTable, ParquetTable]:
        return self.facts, self._log(state, "appended")

    def _log(self, state: dict, subdir: str) -> ParquetTable:
        path = f"{self.facts.path}.arrivals/build-{state['build']}/{subdir}"
        return ParquetTable(self.facts.spark, path, self.facts.schema)
