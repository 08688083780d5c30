"""Write web pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    transform,
    translate,
    when,
)

from salesmill.llm.documents import text_or_empty
from salesmill.llm.warc_source import read_warc, write_warc
from salesmill.operators.skew import lookup_join, salted_join
from salesmill.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC records, without the ``sha1:`` prefix."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), passing ``options`` to ``write_warc``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response record, and the others as
    revisit records that refer to it.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Null ids sort first.
    Rows that tie for the largest id are all written as responses. Other columns are ignored. Pages
    are never truncated, and empty input produces an empty directory.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("sum", sha2("payload", 256))
    by_digest = payloads.filter(length("payload") >= min_revisit_bytes).groupBy("sum")
    duplicates = by_digest.agg(
        F.max("page_id").alias("owner"), count("*").alias("pages")
    ).filter(col("pages") > 1)
    with_owner = lookup_join(
        payloads, materialize(duplicates.drop("pages")), ["sum"], "page_id", "left"
    )

    is_revisit = col("owner").isNotNull() & ~col("page_id").eqNullSafe(col("owner"))
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    records = with_owner.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("owner")).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        "page_id",
        format_string(_HTTP_HEAD, length("payload")).cast("binary").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path, **options)


def restore_pages(
    spark: SparkSession,
    path: str,
    extract: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content`` for each archived page.

    For a revisit, ``refers_to`` and ``content`` are the page id and content of the original response;
    both are null if that response is not in the archives. The content is ``extract`` applied to the
    payload. It is computed once per response at read time, so only the extracted data is shuffled.
    """
    base_schema = "record_type string, page_id long, target_uri string"
    raw_responses = read_warc(
        spark, path, f"{base_schema}, record_id string, payload binary"
    ).filter("record_type = 'response'")
    responses = materialize(
        raw_responses.withColumn("content", extract(col("payload"))).drop("payload")
    )
    revisits = materialize(
        read_warc(spark, path, f"{base_schema}, refers_to string").filter(
            "record_type = 'revisit'"
        )
    )
    originals = responses.select(
        col("record_id").alias("refers_to"), col("page_id").alias("original"), "content"
    )
    resolved = salted_join(
        revisits,
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "page_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("target_uri").alias("url"),
        "record_type",
        col("original").alias("refers_to"),
        "content",
    )


def _record_id(id_column: str) -> Column:
    """Build a deterministic UUID from page id and payload hash, so task retries and revisits derive the same id."""
    digest = md5(concat_ws(":", id_column, "sum"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
