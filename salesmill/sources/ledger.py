"""Deduplication ledger of processed feed lines, partitioned so that per-batch cost does not grow over the day."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, floor, hour, minute, to_date, when

from salesmill.sources.parquet import ParquetTable, glob_paths
from salesmill.sources.warehouse import Warehouse

SLOT_MINUTES = 5
# A batch spanning more slots than this in one day goes to the whole-day partition, to limit the file count.
_MAX_SLOTS = 12
_WHOLE_DAY_SLOT = "all"


def ledger_table(warehouse: Warehouse, name: str, columns_ddl: str) -> ParquetTable:
    """Return a table of feed lines, partitioned by the day and time slot in which they were sent."""
    table = warehouse.table(
        name, f"{columns_ddl}, sent_day date, slot string", "sent_day"
    )
    return replace(table, order_by=("slot",), subdivide_by="slot")


@dataclass(frozen=True)
class LedgerPages:
    """The ``ledger_table`` partitions that one batch touches. ``slots`` maps each day to the batch's time slots.

    A duplicate has the same ``sent_at`` as its original, so only these partitions need to be checked.
    Their number is bounded by the batch's time range, and a live batch reads only one or two slots.
    """

    table: ParquetTable
    slot_minutes: int
    slots: dict[str, list[str]]

    @classmethod
    def of(
        cls, table: ParquetTable, batch_df: DataFrame, slot_minutes: int = SLOT_MINUTES
    ) -> "LedgerPages":
        slots_df = batch_df.groupBy(_day_partition().cast("string")).agg(
            collect_set(_slot_partition(slot_minutes))
        )
        return cls(table, slot_minutes, dict(slots_df.collect()))

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.table.empty()
        paths = []
        for day, slots in self.slots.items():
            slot_glob = (
                "*"
                if len(slots) > _MAX_SLOTS
                else f"{{{','.join([*slots, _WHOLE_DAY_SLOT])}}}"
            )
            paths += glob_paths(
                self.table.spark, f"{self.table.partition(day).path}/slot={slot_glob}"
            )
        return self.table.read_folders(paths)

    def filed(self, batch_df: DataFrame) -> DataFrame:
        """Add the ``sent_day`` and ``slot`` partition columns to rows from this batch."""
        whole_days = [
            day for day, slots in self.slots.items() if len(slots) > _MAX_SLOTS
        ]
        slot = when(
            _day_partition().cast("string").isin(whole_days), _WHOLE_DAY_SLOT
        ).otherwise(_slot_partition(self.slot_minutes))
        return batch_df.withColumns({"sent_day": _day_partition(), "slot": slot})


def _day_partition() -> Column:
    return to_date("sent_at")


def _slot_partition(slot_minutes: int) -> Column:
    return floor((hour("sent_at") * 60 + minute("sent_at")) / slot_minutes).cast(
        "string"
    )
