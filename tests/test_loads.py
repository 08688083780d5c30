"""Tests for warehouse load jobs: stored rows, rejected rows and idempotency."""

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from salesmill.jobs import ingest, loads
from salesmill.jobs.build import compact_sales
from salesmill.jobs.ingest import BurstWriter
from salesmill.schema import (
    CUSTOMER_EDITS,
    CUSTOMERS,
    NEW_CUSTOMERS,
    NEW_PRODUCTS,
    PRODUCTS,
    REPS,
    SALE_FEED,
    SALE_MESSAGES,
    SALES,
)
from salesmill.session import run_concurrently
from salesmill.sources import sales_book
from salesmill.sources.ledger import SLOT_MINUTES, LedgerPages
from salesmill.sources.markers import Marker
from salesmill.sources.parquet import ParquetTable
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.samples import DEFAULT_CUSTOMER, DEFAULT_SALE, make_feed_line, make_df

NOW = datetime(2024, 3, 5, 12)

FEED = [
    make_feed_line(2, 2, quantity=-3, sale_date="2024-01-15 08:00:00"),
    make_feed_line(2, 1, product_id=3, rep_id=3),
    make_feed_line(2, 1, product_id=3, rep_id=3),
    make_feed_line(3, 1),
    make_feed_line(3, 2, product_id=99, status="x" * 21),
    make_feed_line(3, 3, quantity=None),
]


def make_customer_edit(
    edit_id: int, customer_id: int, edited_at: str, **overrides
) -> dict:
    return {
        "edit_id": edit_id,
        "customer_id": customer_id,
        "edited_at": edited_at,
        **DEFAULT_CUSTOMER,
        **overrides,
    }


def test_invalid_line_quarantines_entire_load_with_raw_values(spark, star, stocked):
    lines = [
        (1, 1, "Rug", "Home", None, "5", "2"),
        (2, 1, "Mat", "Home", None, "on request", "2"),
    ]
    lines += [(3, 2, "Pan", "Home", None, " 7.005 ", "-1")]
    loaded = loads.load_table(
        make_df(spark, NEW_PRODUCTS, lines), stocked, PRODUCTS, NOW
    )

    assert to_sorted_tuples(loaded) == [
        (3, 4, "Pan", "Home", None, Decimal("7.01"), -1, True, NOW)
    ]
    assert_same_rows(
        stocked.star().products, star.products.union(loaded.drop("line_id"))
    )
    assert to_sorted_tuples(
        stocked.quarantine("products", NEW_PRODUCTS.schema).read(),
        "unit_price",
        "reason",
    ) == [
        ("5", "line 2: unit_price: type"),
        ("on request", "line 2: unit_price: type"),
    ]


def test_surrogate_keys_start_at_one_and_continue_across_loads(spark, warehouse):
    lines = spark.sql(
        "SELECT id line_id, 1 load_id, 'Ann' rep_name, 'Field' department, 'West' region FROM range(2)"
    )
    loads.load_table(lines, warehouse, REPS, NOW)
    loads.load_table(lines, warehouse, REPS, NOW)
    stored = to_sorted_tuples(
        warehouse.star().reps, "rep_id", "manager_name", "is_active"
    )
    assert stored == [(rep_id, None, True) for rep_id in (1, 2, 3, 4)]


def test_merge_is_idempotent_and_ignores_stale_edits(spark, stocked):
    edit_rows = [
        make_customer_edit(5, 1, "2024-03-02"),
        make_customer_edit(6, 9, "2024-03-02"),
        make_customer_edit(7, 2, "2024-03-03", city=None),
    ]
    edits = make_df(spark, CUSTOMER_EDITS, edit_rows)
    actions = to_sorted_tuples(
        loads.merge_customer_edits(edits, stocked), "customer_id", "merge_action"
    )
    assert actions == [(1, "update"), (2, "keep"), (9, "insert")]
    merged = to_sorted_tuples(stocked.star().customers)

    stale_edits = make_df(
        spark, CUSTOMER_EDITS, [make_customer_edit(8, 1, "2024-03-01", city="Earlier")]
    )
    for batch in (edits, stale_edits):
        assert set(
            to_sorted_tuples(loads.merge_customer_edits(batch, stocked), "merge_action")
        ) == {("keep",)}
    assert to_sorted_tuples(stocked.star().customers) == merged
    quarantine = stocked.quarantine(CUSTOMER_EDITS.name, CUSTOMER_EDITS.schema)
    assert to_sorted_tuples(quarantine.read(), "edit_id", "reason") == [
        (7, "city: null")
    ]


def test_interrupted_rewrite_preserves_all_customers(spark, star, stocked, monkeypatch):
    table = stocked.stored(CUSTOMERS)
    original_overwrite = ParquetTable.overwrite

    def fail_main_table_overwrite(target, df, arranged=False):
        failing_df = df.withColumn("email", raise_error("stopped").cast("string"))
        original_overwrite(target, failing_df if target == table else df, arranged)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(ParquetTable, "overwrite", fail_main_table_overwrite)
        table.rewrite(table.read())
    assert not table.is_complete()
    assert_same_rows(table.read(), star.customers)

    table.append(star.customers.withColumn("customer_id", col("customer_id") + 2))
    assert to_sorted_tuples(table.read(), "customer_id") == [(1,), (2,), (3,), (4,)]


def test_burst_appends_are_all_or_nothing_and_deduplicated(spark, star, stocked):
    writer = BurstWriter(stocked, star)
    assert writer.append(make_df(spark, SALE_FEED, FEED)).count() == 2
    assert (
        writer.append(
            make_df(spark, SALE_FEED, [FEED[0], FEED[3], make_feed_line(1, 1)])
        ).count()
        == 1
    )

    assert to_sorted_tuples(
        ingest.read_feed_sales(stocked), "sale_id", "burst_id", "line_no", "revenue"
    ) == [
        (8, 2, 1, 10),
        (9, 2, 2, -30),
        (10, 1, 1, 10),
    ]
    assert to_sorted_tuples(
        ingest.rejected_lines_table(stocked).read(), "burst_id", "line_no", "reason"
    ) == [
        (3, line_no, "line 2: status: length; product_id: unknown")
        for line_no in (1, 2, 3)
    ]
    stored = stocked.star().sales
    assert to_sorted_tuples(stored.filter("sale_id = 9"), "sale_month") == [
        (date(2024, 1, 1),)
    ]
    assert_same_rows(
        stored.filter("burst_id IS NULL").select(star.sales.columns), star.sales
    )


@pytest.mark.parametrize("failing_table", [SALES.name, "appended", "feed_ledger"])
def test_retry_completes_append_interrupted_between_writes(
    spark, star, stocked, monkeypatch, failing_table
):
    original_append = ParquetTable.append

    def append_or_fail(table, df):
        if table.path.endswith(failing_table):
            raise OSError("stopped")
        original_append(table, df)

    feed = make_df(spark, SALE_FEED, FEED)
    writer = BurstWriter(stocked, star)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ParquetTable, "append", append_or_fail)
        writer.append(feed)
    compact_sales(stocked)
    writer.append(feed)
    assert to_sorted_tuples(ingest.read_feed_sales(stocked), "sale_id", "line_no") == [
        (8, 1),
        (9, 2),
    ]
    assert ingest.rejected_lines_table(stocked).read().count() == 3
    append_log = spark.read.parquet(f"{stocked.stored(SALES).path}.arrivals/*/appended")
    assert to_sorted_tuples(append_log, "sale_id", "line_no") == [(8, 1), (9, 2)]


def test_sale_ids_are_unique_across_concurrent_writers(spark, star, stocked):
    feed_writer = BurstWriter(stocked, star)
    feed_writer.append(
        make_df(
            spark,
            SALE_FEED,
            [make_feed_line(1, 1), make_feed_line(2, 1, unit_price=None)],
        )
    )
    messages = make_df(spark, SALE_MESSAGES, [(1, NOW, json.dumps(DEFAULT_SALE))])
    concurrent_jobs = [
        BurstWriter(stocked, star, look_up_prices=True).retry_quarantine,
        partial(ingest.ingest_messages, messages, stocked, star),
        partial(feed_writer.append, make_df(spark, SALE_FEED, [make_feed_line(3, 1)])),
    ]
    run_concurrently(spark, concurrent_jobs)
    feed_writer.append(make_df(spark, SALE_FEED, [make_feed_line(4, 1)]))
    assert to_sorted_tuples(stocked.star().sales, "sale_id") == [
        (sale_id,) for sale_id in range(1, 13)
    ]


def test_interrupted_compaction_blocks_other_writers(spark, star, stocked):
    with pytest.raises(OSError), stocked.book.turn("compact"):
        raise OSError("stopped")
    with pytest.raises(sales_book.SalesLockedError, match="'compact'"):
        BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, FEED))


def test_truncated_marker_falls_back_to_previous_values(spark, tmp_path):
    marker = Marker(spark, str(tmp_path))
    marker.update(folder="a")
    marker.update(folder="b")
    # Corrupt the file to simulate a crash during the second write.
    (tmp_path / "0.json").write_text('{"fol')
    assert marker.read()["folder"] == "a"


def test_ledger_read_prunes_partitions_to_burst_time_slots(spark, star, stocked):
    ledger = ingest.feed_ledger(stocked)
    writer = BurstWriter(stocked, star)
    writer.append(make_df(spark, SALE_FEED, [make_feed_line(1, 1)]))
    (file,) = Path(ledger.path).glob("*/*/*.parquet")
    for second in range(0, 24 * 3600, 5):
        partition_dir = file.parent.with_name(f"slot={second // (60 * SLOT_MINUTES)}")
        partition_dir.mkdir(exist_ok=True)
        (partition_dir / f"{second}.parquet").hardlink_to(file)

    batch = make_df(
        spark,
        SALE_FEED,
        [make_feed_line(1, 1), make_feed_line(2, 1, sent_at="2024-03-05 23:59:55")],
    )
    assert len(LedgerPages.of(ledger, batch).read().inputFiles()) == 2 * 60 + 1
    assert to_sorted_tuples(writer.append(batch), "burst_id") == [(2,)]


def test_append_does_not_commit_orphaned_files_from_killed_job(star, stocked):
    table = stocked.stored(CUSTOMERS)
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_202403051200_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        star.customers.toArrow(), orphaned_task_dir / "part-left-behind.parquet"
    )
    table.append(star.customers.withColumn("customer_id", col("customer_id") + 2))
    assert to_sorted_tuples(table.read(), "customer_id") == [(1,), (2,), (3,), (4,)]


def test_retry_ingests_quarantined_burst_after_customer_is_loaded(spark, star, stocked):
    feed = [
        make_feed_line(1, 1),
        make_feed_line(1, 2, customer_id=3),
        make_feed_line(2, 1, customer_id=3, channel=None),
    ]
    BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, feed))
    loads.load_table(
        make_df(
            spark, NEW_CUSTOMERS, [{"line_id": 1, "load_id": 1, **DEFAULT_CUSTOMER}]
        ),
        stocked,
        CUSTOMERS,
        NOW,
    )

    writer = BurstWriter(stocked, stocked.star())
    assert [writer.retry_quarantine().count() for _ in range(2)] == [2, 0]
    assert to_sorted_tuples(ingest.read_feed_sales(stocked), "sale_id", "burst_id") == [
        (8, 1),
        (9, 1),
    ]
    assert to_sorted_tuples(
        ingest.rejected_lines_table(stocked).read(), "burst_id", "reason"
    ) == [(2, "line 1: channel: null")]


def test_ingest_messages_deduplicates_and_quarantines_malformed_payloads(
    spark, star, warehouse
):
    # The second payload is intentionally malformed.
    messages = make_df(
        spark,
        SALE_MESSAGES,
        [(1, NOW, json.dumps(DEFAULT_SALE)), (2, NOW, "no carrier")] * 2,
    )
    for _ in range(2):
        ingest.ingest_messages(messages, warehouse, star)
    assert to_sorted_tuples(
        ingest.message_sales(warehouse), "message_id", "sale_id", "revenue", "profit"
    ) == [(1, 1, 10, 6)]
    assert to_sorted_tuples(ingest.rejected_messages_table(warehouse).read()) == [
        (2, NOW, "no carrier", "payload: malformed")
    ]
