"""The ``warc`` Spark data source, which reads and writes web archives on any file system PyArrow supports.

The schema determines what is read. In addition to the ``RECORD_SCHEMA`` columns, any header can be read
as a string or bigint column of the same name with underscores for hyphens, such as ``warc_ip_address``.
Predicates on all header columns are pushed down and evaluated before a record's content block is read.
If the schema has neither ``http_head`` nor ``payload``, content blocks are skipped entirely.
"""

import io
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from salesmill.llm.warc_records import WarcRecord, encode_record, read_records

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, content_type string, "
    "content_length long, payload_digest string, refers_to string, profile string, "
    "headers map<string, string>, http_head binary, payload binary, path string, offset long"
)

# Maps column names to standard WARC header names.
_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
_BLOCK_COLUMNS = {"http_head", "payload"}
_OTHER_COLUMNS = _BLOCK_COLUMNS | {"headers", "path", "offset"}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, values: value in values or (None if None in values else False),
}
# Some servers end their header lines with a bare line feed.
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n|\Z")
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_CONCURRENT_FILE_OPERATIONS = 32
_FILE_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**18


def read_warc(
    spark: SparkSession, path: str, schema: str = RECORD_SCHEMA, **options: object
) -> DataFrame:
    """Read records from one archive, or recursively from all ``.warc`` and ``.warc.gz`` files in a directory.

    Files are packed into partitions of up to ``partition_bytes`` and are never split. A corrupt file
    fails the read. Missing headers are read as null.

    Call this separately for each branch of a query: Spark keeps one set of pushed-down predicates per
    load, so branches with different filters would otherwise share the same predicates.
    """
    _register_data_source(spark)
    output_schema = StructType.fromDDL(schema)
    read_schema = (
        output_schema
        if "offset" in output_schema.names
        else StructType([*output_schema]).add("offset", LongType())
    )
    reader = (
        spark.read.format("warc")
        .schema(read_schema)
        .option("min_partitions", spark.sparkContext.defaultParallelism)
    )
    # Always add a filter: a query without one would inherit the previous query's pushed-down predicates.
    return (
        reader.options(**options)
        .load(path)
        .where("offset IS NOT NULL")
        .select(*output_schema.names)
    )


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append ``records`` to a directory as archives of about ``file_bytes``, compressed at ``gzip_level`` (0 for none).

    ``record_type``, ``record_id`` and ``date`` must not be null; other headers are omitted when null.
    Tasks write hidden files that are only renamed on job commit, so retries do not create duplicates.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(path)


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path (Hadoop scheme, no percent-encoding) to a URI or absolute path that PyArrow can open."""
    if ":/" not in path:
        return os.path.abspath(path)
    scheme, _, rest = path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@?=&')}"


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead."
            )
        return WarcWriter(self.options)


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self._schema = schema
        self._location = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", _FILE_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._headers = {
            name: _header_name(name).lower()
            for name in schema.names
            if name not in _OTHER_COLUMNS
        }
        self._numbers = {field.name for field in schema if field.dataType == LongType()}
        self._predicates: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._predicates = [
            predicate for predicate in filters if self._can_decide(predicate)
        ]
        return [predicate for predicate in filters if not self._can_decide(predicate)]

    def partitions(self) -> Sequence[FileGroup]:
        archives = sorted(
            _list_archives(self._location), key=lambda file: (-file.size, file.path)
        )
        max_bytes = min(
            self._partition_bytes,
            sum(file.size for file in archives) / self._min_partitions,
        )
        partitions, current_bytes = [FileGroup([])], 0
        for file in archives:
            if current_bytes and current_bytes + file.size > max_bytes:
                partitions.append(FileGroup([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for path in partition.paths:
            for record in self._records(path):
                rows.append(self._row(path, record))
                buffered_bytes += len(record.block or b"") + 2**10
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, path: str) -> Iterator[WarcRecord]:
        def matches_predicates(headers: dict[str, str]) -> bool:
            return all(
                self._holds(predicate, headers) for predicate in self._predicates
            )

        filesystem, _ = _file_system(self._location)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                yield from read_records(
                    file,
                    matches_predicates,
                    not _BLOCK_COLUMNS.isdisjoint(self._schema.names),
                )
            except ValueError as error:
                raise ValueError(f"{path} is no sound archive: {error}") from error

    def _row(self, path: str, record: WarcRecord) -> dict:
        http_head, payload = None, record.block
        if payload is not None and record.headers.get(
            "content-type", ""
        ).lower().startswith("application/http"):
            body_offset = _END_OF_HTTP_HEAD.search(payload).end()
            http_head = payload[:body_offset]
            payload = payload[body_offset:]
        header_values = {
            column: self._value(column, record.headers) for column in self._headers
        }
        return dict(
            header_values,
            headers=record.headers,
            http_head=http_head,
            payload=payload,
            path=path,
            offset=record.offset,
        )

    def _value(self, column: str, headers: dict[str, str]) -> str | int | None:
        value = headers.get(self._headers[column])
        return int(value) if value is not None and column in self._numbers else value

    def _can_decide(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._can_decide(predicate.child)
        is_supported = isinstance(
            predicate, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, *_COMPARISONS)
        )
        return is_supported and predicate.attribute[0] in self._headers

    def _holds(self, predicate: ds.Filter, headers: dict[str, str]) -> bool | None:
        """Evaluate the predicate using SQL three-valued logic, where a comparison with null is unknown (``None``)."""
        if isinstance(predicate, ds.Not):
            child_result = self._holds(predicate.child, headers)
            return None if child_result is None else not child_result
        value = self._value(predicate.attribute[0], headers)
        if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
            return (value is None) == isinstance(predicate, ds.IsNull)
        if isinstance(predicate, ds.EqualNullSafe):
            return value == predicate.value
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict):
        self._location = options["path"]
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self._gzip_level = int(options.get("gzip_level", 3)) or None

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        filesystem, output_dir = _file_system(self._location)
        filesystem.create_dir(output_dir)
        slices = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        written_files = FileGroup([])
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc{'.gz' if self._gzip_level else ''}"
            written_files.paths.append(name)
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return written_files

    def commit(self, messages: list[FileGroup | None]) -> None:
        filesystem, output_dir = _file_system(self._location)
        filesystem.create_dir(output_dir)
        _for_each_file(
            messages,
            lambda name: filesystem.move(
                f"{output_dir}/_{name}", f"{output_dir}/{name}"
            ),
        )

    def abort(self, messages: list[FileGroup | None]) -> None:
        filesystem, output_dir = _file_system(self._location)
        _for_each_file(
            messages, lambda name: filesystem.delete_file(f"{output_dir}/_{name}")
        )

    def _encode(self, row: dict) -> bytes:
        if any(row.get(column) is None for column in _REQUIRED_COLUMNS):
            raise ValueError(f"Every record needs {', '.join(_REQUIRED_COLUMNS)}.")
        header_values = {
            _header_name(column): value
            for column, value in row.items()
            if column not in _OTHER_COLUMNS
        }
        existing_names = {name.lower() for name in header_values}
        header_values |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in existing_names
        }
        headers = {
            name: str(value)
            for name, value in header_values.items()
            if value is not None and name != "content-length"
        }
        return encode_record(
            headers,
            (row.get("http_head") or b"") + (row.get("payload") or b""),
            self._gzip_level,
        )


def _for_each_file(
    messages: list[FileGroup | None], action: Callable[[str], None]
) -> None:
    """Apply ``action`` to each written file concurrently, since every object store call waits for a round trip."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILE_OPERATIONS) as pool:
        list(
            pool.map(
                action,
                (name for message in filter(None, messages) for name in message.paths),
            )
        )


def _header_name(column: str) -> str:
    return _HEADER_NAMES.get(column) or column.replace("_", "-")


def _file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(to_arrow_uri(location))


def _list_archives(location: str) -> list[fs.FileInfo]:
    filesystem, path = _file_system(location)
    if (path_info := filesystem.get_file_info(path)).is_file:
        return [path_info]

    def is_archive(file: fs.FileInfo) -> bool:
        is_hidden = any(
            part.startswith(("_", ".")) for part in file.path[len(path) :].split("/")
        )
        return (
            file.is_file and file.path.endswith((".warc", ".warc.gz")) and not is_hidden
        )

    return list(
        filter(
            is_archive, filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        )
    )
