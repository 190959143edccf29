"""Write web archives as ZIP packages in the WACZ layout, and read them without extraction.

A package stores WARC files without ZIP compression under ``archive/`` and CDXJ indexes under
``indexes/``. Reading has three distributed steps: list each package's members, join its index
entries to the members they reference, and fetch the records by byte range. A package of any size
can therefore be split across tasks, and filtering the index avoids reading unneeded records.
"""

import hashlib
import json
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.corpus import Batches, Columns, map_batches, text_or_empty
from tastemesh.llm.files import (
    create_file,
    resolve_empty_folder,
    open_file,
    resolve_shared_folder,
    unique_file_name,
)
from tastemesh.llm.warc_records import (
    Capture,
    format_record,
    format_index_line,
    parse_record,
)
from tastemesh.llm.zip_directory import STORED, Member, member_lines, read_directory
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.operators.tiles import choose_num_partitions
from tastemesh.sources.scratch import materialize, materialize_and_measure

MIN_REVISIT_BYTES = 100

# Roll over to a new package at either limit. The record limit bounds the writer's in-memory index.
PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000

# Reads are grouped into package splits of RANGE_READ_BYTES, and each task handles a few splits.
RANGE_READ_BYTES = 2 << 20
TASK_BYTES = 32 << 20

_PACKAGES_PER_TASK = 8
_WARC_NAME = "data.warc.gz"
_MEMBERS_SCHEMA = (
    "package string, name string, method int, position bigint, stored_size bigint, size bigint,"
    " crc32 bigint"
)
_RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, page_id bigint, original_id string,"
    " payload binary, payload_bytes bigint, payload_digest string"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    package_records: int = PACKAGE_RECORDS,
) -> None:
    """Archive the ``html`` of every page, and list the packages in a Parquet ``manifest``.

    Payloads of at least 100 bytes are deduplicated: the lowest ``page_id`` stores the payload and
    the other pages become revisit records. Null html is written as an empty payload, and a null or
    empty url becomes ``urn:page:<id>``. Rows with a null id are skipped, and duplicate rows are
    written as identical records. Other columns are ignored. Empty input produces no packages.
    """
    folder = resolve_empty_folder(pages.sparkSession, folder)
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    hashed_pages = (
        pages.where(F.isnotnull("page_id"))
        .select("page_id", "url", text_or_empty("html").cast("binary").alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
    )
    captures = hashed_pages.join(
        broadcast_if_small(_find_revisits(hashed_pages)), ["page_id", "digest"], "left"
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        pending = (Capture(**row) for row in _rows(batches))
        for first in pending:
            file = unique_file_name("packages", "wacz")
            with create_file(f"{folder}/{file}") as stream:
                _write_package_contents(
                    stream, chain([first], pending), timestamp, package_records
                )
            yield [[file]]

    map_batches(captures, write_partition, "file string").write.parquet(
        f"{folder}/manifest"
    )


def read_package_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path of each ``package`` that ``write_packages`` wrote to ``folder``."""
    package_path = F.concat(F.lit(f"{resolve_shared_folder(spark, folder)}/"), "file")
    return spark.read.parquet(f"{folder}/manifest").select(
        package_path.alias("package")
    )


def list_members(packages: DataFrame) -> DataFrame:
    """Return each ZIP member's ``package``, name, compression method, position, sizes and CRC."""

    def read_members(batches: Batches) -> Iterator[Columns]:
        for row in _rows(batches):
            with open_file(row["package"]) as source:
                for members in batched(read_directory(source), 10_000):
                    yield [row["package"]] * len(members), *zip(*members)

    num_partitions = choose_num_partitions(
        packages.sparkSession, packages.count(), _PACKAGES_PER_TASK, fewest_rows=1
    )
    return map_batches(
        packages.select("package").dropna().repartition(num_partitions),
        read_members,
        _MEMBERS_SCHEMA,
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``url``, and its ``position`` and ``size`` in its ``package``.

    An entry that points outside a stored member raises an error instead of being silently dropped.
    """

    def read_lines(batches: Batches) -> Iterator[Columns]:
        for row in _rows(batches):
            package = row.pop("package")
            with open_file(package) as source:
                for lines in batched(member_lines(source, Member(**row)), 10_000):
                    yield [package] * len(lines), lines

    members = materialize(list_members(packages))
    indexes = members.where(F.col("name").rlike(r"^indexes/.*\.cdxj?(\.gz)?$"))
    num_partitions = choose_num_partitions(
        packages.sparkSession, indexes.count(), _PACKAGES_PER_TASK, fewest_rows=1
    )
    fields = ("url", "filename", "offset", "length")
    entry = F.json_tuple(F.regexp_extract("line", r" (\{.*)", 1), *fields)
    entries = (
        map_batches(
            indexes.repartition(num_partitions),
            read_lines,
            "package string, line string",
        )
        .where(F.col("line").rlike(r"^[^!\s]"))
        .select("package", entry.alias(*fields))
        .withColumn("name", F.concat(F.lit("archive/"), "filename"))
    )
    offset = F.col("offset").cast("bigint")
    size = F.col("length").cast("bigint")
    is_valid = (
        (F.col("method") == STORED)
        & (offset >= 0)
        & (offset + size <= F.col("stored_size"))
    )
    error_msg = F.format_string(
        "%s has no stored member for a record in %s", "package", "name"
    )
    position = F.when(is_valid, F.col("position") + offset).otherwise(
        F.raise_error(error_msg)
    )
    return entries.join(members, ["package", "name"], "left").select(
        "package", "url", position.alias("position"), size.alias("size")
    )


def read_records(index: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Fetch the records for any subset of the rows returned by ``read_index``.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id``, the ``original_id`` that a revisit
    refers to, and for all other records the ``payload`` with its size and SHA-256. If
    ``with_payloads`` is false, ``payload`` is null but its size and digest are still computed.
    """

    def fetch_record(source: pa.NativeFile, entry: dict) -> tuple:
        record = parse_record(source.read_at(entry["size"], entry["position"]))
        if (payload := record.payload) is None:
            return *record, None, None
        output_record = record if with_payloads else record._replace(payload=None)
        return *output_record, len(payload), hashlib.sha256(payload).hexdigest()

    def read_splits(batches: Batches) -> Iterator[Columns]:
        for (package, _), entries in groupby(
            _rows(batches), itemgetter("package", "stretch")
        ):
            with open_file(package) as source:
                yield list(zip(*(fetch_record(source, entry) for entry in entries)))

    split_id = F.floor(F.col("position") / RANGE_READ_BYTES).alias("stretch")
    ranges, metrics = materialize_and_measure(
        index.select("package", split_id, "position", "size"), size=F.sum("size")
    )
    num_partitions = choose_num_partitions(
        index.sparkSession, metrics["size"] or 0, TASK_BYTES, RANGE_READ_BYTES
    )
    partitioned = ranges.repartition(num_partitions, "package", "stretch")
    return map_batches(
        partitioned.sortWithinPartitions("package", "position"),
        read_splits,
        _RECORDS_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich revisits with their original's payload size, digest and page id (``refers_to``)."""
    metadata = materialize(records.drop("payload"))
    original_fields = F.min(F.struct("page_id", "payload_bytes", "payload_digest"))
    originals = (
        metadata.where(F.isnotnull("payload_digest"))
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(original_fields.alias("original"))
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = (
        metadata.where(is_revisit)
        .join(materialize(originals), "original_id", "left")
        .withColumn("payload_bytes", F.col("original.payload_bytes"))
        .withColumn("payload_digest", F.col("original.payload_digest"))
        .select(*metadata.columns, F.col("original.page_id").alias("refers_to"))
    )
    return metadata.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages that duplicate an ``original`` with a lower id, without shuffling payloads."""
    eligible_pages = pages.where(F.length("payload") >= MIN_REVISIT_BYTES)
    digests = materialize(eligible_pages.select("page_id", "digest"))
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where(F.col("last") > F.col("original"))
    )
    return (
        digests.join(materialize(duplicate_digests), "digest")
        .where(F.col("page_id") > F.col("original"))
        .select("page_id", "digest", "original")
        .distinct()
    )


def _write_package_contents(
    stream: pa.NativeFile,
    captures: Iterator[Capture],
    captured_at: datetime,
    max_records: int,
) -> None:
    """Write captures until the package is full, then the CDXJ index and ``datapackage.json``."""
    index_lines = []
    offset = 0
    warc_hasher = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for capture in captures:
                warc_hasher.update(record := format_record(capture, captured_at))
                location = {
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(format_index_line(capture, captured_at, **location))
                offset += warc.write(record)
                if offset >= PACKAGE_BYTES or len(index_lines) >= max_records:
                    break
        package.writestr(
            "indexes/index.cdxj", index := "".join(sorted(index_lines)).encode()
        )
        resources = [
            {
                "path": info.filename,
                "bytes": info.file_size,
                "hash": f"sha256:{hasher.hexdigest()}",
            }
            for info, hasher in zip(
                package.infolist(), (warc_hasher, hashlib.sha256(index))
            )
        ]
        descriptor = {"profile": "data-package", "resources": resources}
        package.writestr("datapackage.json", json.dumps(descriptor))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()
