"""All pages in these tests are synthetic, and any archive corruption is intentional."""

import gzip
import io
import json
import os
import zipfile
from datetime import UTC, datetime
from hashlib import sha1, sha256

import pyarrow as pa
import pytest

from rental_lake.llm import queries, warc
from rental_lake.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from rental_lake.llm.zip_directory import BadArchiveError, read_central_directory
from tests.llm.corpus import read_sample_table, add_conflicting_columns
from tests.support import get_data_dir, make_df, sort_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
CAPTURED_AT = datetime(2026, 6, 15, tzinfo=UTC)


def expected_records(rows):
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (i for i, _, other_html in rows if other_html == html and i is not None),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    return sort_rows(expected)


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    contents = {
        "empty": b"",
        "dir/é.txt": b"stored" * 50,
        "deflated": b"again " * 200_000,
    }
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as package:
        package.comment = b"PK\x05\x06 only looks like the end of the directory"
        for name, content in contents.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name == "deflated" else None
            )
    assert (b"PK\x06\x06" in stream.getvalue()) == zip64
    file = pa.BufferReader(stream.getvalue())
    assert {
        m.name: b"".join(m.content(file)) for m in read_central_directory(file)
    } == contents
    for corrupt_bytes in (b"", stream.getvalue()[:-60], stream.getvalue()[40:]):
        with pytest.raises(BadArchiveError):
            read_central_directory(pa.BufferReader(corrupt_bytes))


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    # Seeking creates a sparse file, so the gap uses no disk space.
    with open(tmp_path / "wide.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "wide.zip")) as file:
        (member,) = read_central_directory(file)
        assert member.start(file) > 5 << 30 and list(member.content(file)) == [b"away"]


def write_third_party_package(path, compression):
    """Write a WACZ with a block-gzipped index and two WARC files valid only in their indexed ranges."""
    with zipfile.ZipFile(path, "w") as package:
        index = gzip.compress(b'!meta 0 {"format": "cdxj-gzip-1.0"}\n')
        for name, unpack in (("a.warc.gz", bytes), ("b.warc", gzip.decompress)):
            record = unpack(
                warc.encode(warc.Capture(None, name), name.encode(), "2026", None)
            )
            package.writestr(f"archive/{name}", b"junk" + record + b"junk", compression)
            entry = {
                "url": name,
                "filename": name,
                "offset": "4",
                "length": str(len(record)),
            }
            index += gzip.compress(f"key 2026 {json.dumps(entry)}\n".encode())
        package.writestr("indexes/index.cdx.gz", index)
    return str(path)


def test_reads_only_indexed_ranges_of_third_party_package(spark, tmp_path):
    path = write_third_party_package(tmp_path / "good.wacz", zipfile.ZIP_STORED)
    index = read_index(make_df(spark, "path string", [(path,), (path,), (None,)]))
    assert collect_tuples(read_records(index), "payload") == [
        (b"a.warc.gz",),
        (b"b.warc",),
    ]
    assert collect_tuples(read_records(index.where("url = 'b.warc'")), "url") == [
        ("b.warc",)
    ]

    path = write_third_party_package(tmp_path / "compressed.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(
        Exception, match="compressed.wacz: A record lies outside the stored member"
    ):
        read_index(make_df(spark, "path string", [(path,)])).count()


def test_edge_case_pages_round_trip(spark, many_tasks, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    rows = [
        (i, f"http://www.example.org/{i}", large_html if i % 3 else small_html)
        for i in range(30)
    ]
    rows += [
        (29, None, large_html),
        (None, "", large_html),
        (30, "http://a b\r\nPage-ID: 1", None),
        rows[1],
    ]
    rows += [
        (31, "u", ""),
        (32, "u", "\r\n\r\nWARC/1.1\r\n" * 300_000),
        (None, "u", "x" * 1000),
    ]
    pages = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "payload", "key", "original", "page"
    )
    packages = write_packages(
        pages, os.path.relpath(tmp_path), CAPTURED_AT, package_bytes=3000
    )
    records = read_records(read_index(packages))
    assert collect_tuples(records, *RESULT_COLUMNS) == expected_records(rows)
    assert collect_tuples(resolve_revisits(records), "page_id", "payload") == sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )

    assert (
        sum(count for _, count in collect_tuples(packages))
        == len(rows)
        > packages.count()
        > 4
    )
    for path, _ in collect_tuples(packages):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert resource["hash"] == f"sha256:{sha256(content).hexdigest()}"
    with pytest.raises(FileExistsError):
        write_packages(pages, str(tmp_path), CAPTURED_AT)


def test_empty_input_returns_no_records(spark, tmp_path):
    packages = write_packages(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT
    )
    assert read_records(read_index(packages)).count() == 0


def test_sample_pages_round_trip(spark):
    expected = expected_records(
        [tuple(page.values()) for page in read_sample_table("pages")]
    )
    assert (
        collect_tuples(queries.archived_pages(spark, get_data_dir("sf0.01")))
        == expected
    )
