"""Write web pages as WARC records in ZIP packages (WACZ) and read them without extraction.

A package stores its WARC members without ZIP compression, alongside an index of their records. The
reader parses the ZIP central directory, converts the index to byte ranges within the package, and
fetches only those ranges. The index is a DataFrame, so filtering it prunes what is read, and the
records of one large package are distributed across many tasks.
"""

import hashlib
import json
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from rental_lake.llm import warc
from rental_lake.llm.batches import SLICE_BYTES, slice_batches
from rental_lake.llm.runtime import (
    map_to_rows,
    open_file,
    publish_file,
    releasing_shuffles,
    unique_column_name,
    resolve_task_path,
    to_valid_utf8,
)
from rental_lake.llm.zip_directory import (
    GZIP_WBITS,
    STORED,
    BadArchiveError,
    inflate,
    read_central_directory,
)
from rental_lake.sources.files import Folder
from rental_lake.sources.scratch import materialize, scratch_scope

_PACKAGES_SCHEMA = "path string, records bigint"
_INDEX_SCHEMA = "path string, url string, timestamp string, mime string, offset bigint, length bigint"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)
_INDEX_NAME_PATTERN = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_BYTES_PER_READER = 8 << 20


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in a new ``output_dir`` and return (path, records).

    Each row becomes one record. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is stored as a response and the others as revisits
    of it. The returned package list is saved in ``output_dir/packages``. Use it to find the
    packages, because a failed task may leave an orphaned package that is not listed.

    Null HTML is stored as an empty payload, and a null or empty URL as ``about:blank``. A null id
    sorts lowest. Rows that tie for the largest id, such as duplicate rows, are all responses. Empty
    input produces no packages. Payload bytes are preserved even if they are not valid UTF-8.
    """
    spark = pages.sparkSession
    output_dir = resolve_task_path(Folder(spark, output_dir))
    if Folder(spark, output_dir).children(""):
        raise FileExistsError(f"{output_dir} is not empty.")
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(expr("bigint(page_id) page_id"), to_valid_utf8("url").alias("url"))
    hashed_pages = pages.select(page, payload, sha2(payload, 256)).toDF(
        "page", "payload", "key"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            path = f"{output_dir}/{uuid4().hex}.wacz"
            yield path, _write_package(
                path, chain([first_row], rows), warc_date, package_bytes
            )

    with scratch_scope(), releasing_shuffles(spark):
        originals = materialize(
            hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("key")
            .agg(F.max("page").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        original = expr(
            "if(page.page_id <=> original.page_id, NULL, original) AS original"
        )
        records = hashed_pages.join(originals, "key", "left").select(
            "page", "payload", original
        )
        map_to_rows(records, write_partition, _PACKAGES_SCHEMA).write.parquet(
            f"{output_dir}/packages"
        )
    return spark.read.schema(_PACKAGES_SCHEMA).parquet(f"{output_dir}/packages")


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries of ``packages`` (path): url, timestamp, mime, offset and length.

    Null and duplicate paths are skipped. Raises ``BadArchiveError`` if a package is corrupt, has no
    CDXJ index or applies ZIP compression to its WARC members.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                try:
                    yield from ((path, *entry) for entry in _read_index_entries(file))
                except BadArchiveError as error:
                    raise BadArchiveError(f"{path}: {error}") from error

    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    return map_to_rows(
        packages.select("path").dropna().distinct().repartition(num_partitions),
        read_partition,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each row of ``index``, with the fields of ``warc.WarcRecord`` as columns.

    Adjacent byte ranges are merged into one read. Duplicate rows produce duplicate records, and
    rows with a null path, offset or length are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[warc.WarcRecord]:
        entries = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for path, package_entries in groupby(entries, itemgetter(0)):
            with open_file(path) as file:
                for ranges in _group_adjacent_ranges(
                    (offset, length) for _, offset, length in package_entries
                ):
                    start = ranges[0][0]
                    content = file.read_at(sum(ranges[-1]) - start, start)
                    for offset, length in ranges:
                        yield warc.decode(
                            content[offset - start : offset - start + length]
                        )

    sorted_ranges = (
        index.select("path", "offset", "length")
        .dropna()
        .repartition(
            int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "path",
            expr(f"offset div {_BYTES_PER_READER}"),
        )
        .sortWithinPartitions("path", "offset")
    )
    return map_to_rows(sorted_ranges, read_partition, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from a response with the same digest; null if none matches."""
    payload_col = unique_column_name(records, "stored")
    payloads = (
        records.where(col("payload").isNotNull())
        .select("payload_digest", col("payload").alias(payload_col))
        .dropDuplicates(["payload_digest"])
    )
    # Materialize the payloads so Spark can split join partitions skewed by a heavily revisited one.
    revisits = records.where(col("payload").isNull())
    resolved = revisits.join(materialize(payloads), "payload_digest", "left")
    return records.where(col("payload").isNotNull()).unionByName(
        resolved.withColumn("payload", col(payload_col)).drop(payload_col)
    )


def _write_package(
    path: str, rows: Iterator[dict], warc_date: str, package_bytes: int
) -> int:
    """Write rows until the WARC data reaches ``package_bytes``, and return the record count."""
    timestamp = "".join(filter(str.isdigit, warc_date))
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    with publish_file(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
            for row in rows:
                page = warc.Capture(**row["page"])
                original = row["original"] and warc.Capture(**row["original"])
                record = warc.encode(page, row["payload"], warc_date, original)
                entry = {
                    "url": page.uri,
                    "mime": "warc/revisit" if original else "text/html",
                    "status": 200,
                    "digest": warc.compute_labelled_digest(row["payload"]),
                    "filename": "data.warc.gz",
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    f"{warc.to_surt_key(page.uri)} {timestamp} {json.dumps(entry)}"
                )
                page_lines.append(json.dumps({"url": page.uri, "ts": warc_date}))
                digest.update(record)
                size += archive.write(record)
                if size >= package_bytes:
                    break
        resources = [
            _build_resource_entry("archive/data.warc.gz", size, digest.hexdigest())
        ]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index_lines)),
            ("pages/pages.jsonl", page_lines),
        ):
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
            resources.append(
                _build_resource_entry(
                    name, len(content), hashlib.sha256(content).hexdigest()
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(
            zipfile.ZipInfo("datapackage.json"), json.dumps(manifest, indent=2)
        )
    return len(index_lines)


def _build_resource_entry(name: str, size: int, sha256: str) -> dict:
    return dict(
        name=posixpath.basename(name), path=name, hash=f"sha256:{sha256}", bytes=size
    )


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    members = read_central_directory(file)
    archive_ranges = {
        member.name.removeprefix("archive/"): (member.start(file), member.stored_bytes)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
    ]
    if not indexes:
        raise BadArchiveError("The package has no index.")
    for index in indexes:
        content = index.content(file)
        for line in _iter_lines(
            inflate(content, GZIP_WBITS) if index.name.endswith(".gz") else content
        ):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            offset = int(entry["offset"])
            length = int(entry["length"])
            start, size = archive_ranges.get(entry["filename"], (0, 0))
            if not 0 <= offset < offset + length <= size:
                raise BadArchiveError(
                    f"A record lies outside the stored member {entry['filename']}."
                )
            yield entry.get("url"), timestamp, entry.get("mime"), start + offset, length


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _group_adjacent_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Yield size-bounded groups of contiguous (offset, length) ranges."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset != sum(group[-1]) or offset - group[0][0] >= SLICE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    yield group
