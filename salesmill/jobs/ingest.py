"""Ingest new sales from live feed bursts and individual JSON messages."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmill.operators import feed, validation
from salesmill.operators.messages import validate_messages
from salesmill.operators.sizing import prefilter_by_batch_keys
from salesmill.operators.validation import VIOLATIONS_COLUMN
from salesmill.schema import SALE_FEED, SALE_MESSAGES, SALES, TableSpec
from salesmill.session import run_concurrently
from salesmill.sources.ledger import LedgerPages, ledger_table
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.sales_book import AppendTransaction
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema

LINE_KEY_COLUMNS = SALE_FEED.key_columns


class BurstWriter:
    """Appends bursts to the sales table. Each burst is all-or-nothing, and each line is written exactly once.

    A ledger tracks processed lines, so duplicates are detected however late they arrive.
    Concurrent writers are serialized and must use distinct ``job`` names.
    ``last_arrival`` is the sequence number of this writer's latest append.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dimensions: StarSchema,
        look_up_prices: bool = False,
        job: str = "load bursts",
    ):
        self._warehouse = warehouse
        self._dimensions = dimensions
        self._look_up_prices = look_up_prices
        self._job = job
        self._quarantine = rejected_lines_table(warehouse)
        self._ledger = feed_ledger(warehouse)
        self.last_arrival: int | None = None

    def append(self, batch_df: DataFrame) -> DataFrame:
        """Append the valid new bursts in ``batch_df``, quarantine the invalid ones, and return the new sales."""
        ledger_pages = LedgerPages.of(self._ledger, batch_df)
        with self._warehouse.book.appending(self._job) as txn:
            if txn.resumed:
                self._ledger.append(
                    LedgerPages.of(self._ledger, txn.earlier).filed(txn.earlier)
                )
            processed_df = prefilter_by_batch_keys(
                ledger_pages.read(), batch_df, "burst_id"
            )
            # Deduplicate after the anti join, so that any shuffle for the join also co-locates duplicate lines.
            new_lines_df = feed.deduplicate_deliveries(
                batch_df.join(processed_df, LINE_KEY_COLUMNS, "left_anti")
            )
            checked_df = self._check(
                new_lines_df, self._dimensions.for_batch(batch_df), like=batch_df
            )
            valid_df, rejected_df = feed.split_bursts(checked_df)
            if txn.resumed:
                valid_df = self._quarantine.missing(valid_df, ["burst_id"])
                rejected_df = self._quarantine.missing(rejected_df, LINE_KEY_COLUMNS)
            writes = [
                partial(_append_with_new_ids, txn, valid_df, LINE_KEY_COLUMNS),
                partial(self._quarantine.append, rejected_df),
            ]
            sales, _ = run_concurrently(self._warehouse.spark, writes)
            self._ledger.append(ledger_pages.filed(checked_df))
        self.last_arrival = txn.number
        return sales

    def retry_quarantine(self) -> DataFrame:
        """Append quarantined bursts that now pass validation, e.g. after their missing customers were loaded.

        Returns the new sales. The other bursts stay in quarantine with updated rejection reasons.
        """
        with self._warehouse.book.appending("retry bursts") as txn:
            quarantined_df = feed.deduplicate_deliveries(
                self._quarantine.read().drop("reason")
            )
            valid_df, rejected_df = feed.split_bursts(
                self._check(quarantined_df, self._dimensions)
            )
            sales = _append_with_new_ids(
                txn,
                valid_df.join(txn.earlier, LINE_KEY_COLUMNS, "left_anti"),
                LINE_KEY_COLUMNS,
            )
            self._quarantine.rewrite(rejected_df)
        return sales

    def _check(
        self, lines: DataFrame, dimensions: StarSchema, like: DataFrame | None = None
    ) -> DataFrame:
        if self._look_up_prices:
            lines = feed.fill_catalogue_prices(lines, dimensions.products).select(
                lines.columns
            )
        return materialize(feed.check_sales(lines, dimensions, like))


def load_late_rows_and_retry(
    late_dimensions: Mapping[TableSpec, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Insert late-arriving dimension rows with their source ids, retry quarantined bursts and return the new sales.

    Rows whose id already exists are skipped. Missing prices are filled from the updated catalogue.
    """
    loads = [
        partial(warehouse.stored(spec).append_missing, df, spec.key_columns)
        for spec, df in late_dimensions.items()
    ]
    run_concurrently(warehouse.spark, loads)
    return BurstWriter(
        warehouse, warehouse.star(), look_up_prices=True
    ).retry_quarantine()


def feed_ledger(warehouse: Warehouse) -> ParquetTable:
    """Return the ledger of feed lines that have been stored or quarantined."""
    return ledger_table(warehouse, "feed_ledger", "burst_id bigint, line_no int")


def rejected_lines_table(warehouse: Warehouse) -> ParquetTable:
    """Return the quarantine table holding every line of each rejected burst, with the burst's rejection reason."""
    return warehouse.quarantine(SALE_FEED.name, SALE_FEED.schema)


def read_feed_sales(warehouse: Warehouse) -> DataFrame:
    """Read the sales ingested from the live feed, with their burst id and line number."""
    return _read_sales_with_source_key(warehouse, LINE_KEY_COLUMNS)


def ingest_messages(
    messages: DataFrame, warehouse: Warehouse, dimensions: StarSchema
) -> DataFrame:
    """Append valid messages to the sales table, quarantine the invalid ones, and return the new sales.

    Malformed payloads never fail the job, and previously ingested messages are skipped.
    """
    key_cols = SALE_MESSAGES.key_columns
    checked_df = materialize(
        validate_messages(
            feed.deduplicate_deliveries(messages), dimensions
        ).withColumnRenamed(VIOLATIONS_COLUMN, "reason")
    )

    def append_valid() -> DataFrame:
        with warehouse.book.appending("load messages") as txn:
            new_messages_df = warehouse.stored(SALES).missing(
                checked_df.filter(col("reason").isNull()), key_cols
            )
            return _append_with_new_ids(txn, new_messages_df, key_cols)

    quarantine_invalid = partial(
        rejected_messages_table(warehouse).append_missing,
        checked_df.dropna(subset="reason"),
        key_cols,
    )
    return run_concurrently(warehouse.spark, [append_valid, quarantine_invalid])[0]


def message_sales(warehouse: Warehouse) -> DataFrame:
    """Read the sales ingested from messages."""
    return _read_sales_with_source_key(warehouse, SALE_MESSAGES.key_columns)


def rejected_messages_table(warehouse: Warehouse) -> ParquetTable:
    """Return the quarantine table of invalid messages, with their payloads and rejection reasons."""
    return warehouse.quarantine(SALE_MESSAGES.name, SALE_MESSAGES.schema)


def _append_with_new_ids(
    arrival: AppendTransaction, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    # Key assignment has already partitioned the rows in arrival order, so each task writes to few month partitions.
    return arrival.add(
        validation.assign_surrogate_keys(
            rows, "sale_id", order_by, arrival.last_sale_id
        ),
        gather=False,
    )


def _read_sales_with_source_key(
    warehouse: Warehouse, source_key: Sequence[str]
) -> DataFrame:
    sales = warehouse.stored(SALES).read().filter(col(source_key[0]).isNotNull())
    return sales.select(*source_key, *SALES.columns, "revenue", "profit")
