"""Tests for ARC parsing and WARC conversion. All archives, even corrupt ones, are synthetic."""

import gzip
import io
from datetime import UTC, datetime

import pytest

from shelfspan.llm.archive_formats import (
    ArchiveFormatError,
    read_arc,
    read_warc,
    encode_warc_record,
)
from shelfspan.llm.archives import convert_arc_files, read_warc_files
from shelfspan.llm.files import list_files
from shelfspan.sources.small import create_local_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics a record boundary.
ADVERSARIAL_PAYLOAD = b"\r\n\r\n\nhttp://a.example/ 192.0.2.9 20010101000000 text/html 5\nWARC/1.1\r\n\xff"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def record(version, url, date, block, media_type="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_archive_records(version, *captures):
    file_header = "filedesc://old.arc", "19960923142103", b"%d 0 Test\nURL\n" % version
    return [record(version, *fields) for fields in (file_header, *captures)]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_headers_for_each_arc_version(version, pack):
    members = make_archive_records(
        version,
        (
            "http://a.example/a b 12",
            "199611041421",
            ADVERSARIAL_PAYLOAD,
            "text/html; charset=latin 1",
        ),
        ("dns:a.example", "19961104142103123", b"", ""),
    )
    _, first, second = read_arc(io.BytesIO(b"".join(map(pack, members))))
    assert (first.url, first.block) == ("http://a.example/a b 12", ADVERSARIAL_PAYLOAD)
    assert first.fields["media_type"] == "text/html; charset=latin 1"
    assert first.fields.get("status") == {1: None, 2: "200"}[version]
    assert first.date == datetime(1996, 11, 4, 14, 21, tzinfo=UTC)
    assert (second.url, second.date.second, second.block) == ("dns:a.example", 3, b"")


@pytest.mark.parametrize(
    "members",
    [
        make_archive_records(3),
        make_archive_records(1, ("http://a.example/", "19961399000000", b"")),
        [record(1, "http://a.example/", "19961104142103", b"")],
        [
            *make_archive_records(2),
            record(1, "http://a.example/", "19961104142103", b""),
        ],
        [
            *make_archive_records(1),
            record(1, "http://a.example/", "19961104142103", b"payload")[:-3],
        ],
    ],
)
def test_rejects_malformed_archives(members):
    with pytest.raises(ArchiveFormatError):
        list(read_arc(io.BytesIO(b"".join(members))))


def test_detects_warc_block_digest_mismatch():
    corrupted = gzip.decompress(encode_warc_record({}, b"payload", 1)).replace(
        b"payload", b"paylOad"
    )
    with pytest.raises(ArchiveFormatError, match="digest"):
        list(read_warc(io.BytesIO(corrupted)))


@pytest.fixture
def source(tmp_path):
    newer_records = make_archive_records(
        1,
        ("http://copy.example/", "20020101000000", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        ("http://empty.example/1", "20020101000000", HTTP_HEADERS),
        ("http://empty.example/2", "20020101000000", HTTP_HEADERS),
        ("http://long.example/a b", "20020101000000", HTTP_HEADERS + b"x" * 20_000_000),
        ("dns:a.example", "20020101000000", ADVERSARIAL_PAYLOAD, "text/dns"),
    )
    older_records = make_archive_records(
        2,
        ("http://first.example/", "20010101000000", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        ("http://cut.example/", "20010101000000", HTTP_HEADERS + b"cut short"),
    )
    source_dir = tmp_path / "arc files"
    source_dir.mkdir()
    (source_dir / "a 1.arc.gz").write_bytes(b"".join(map(gzip.compress, newer_records)))
    (source_dir / "b.arc").write_bytes(b"".join(older_records)[:-5])
    (source_dir / "empty.arc").touch()
    return str(source_dir)


@pytest.mark.usefixtures("attempts")
def test_conversion_deduplicates_payloads(spark, source, tmp_path):
    extra_files_df = create_local_df(
        spark, [[None], ["b.arc"], ["empty.arc"]], "file string"
    )
    files_df = (
        list_files(spark, source, "*.arc*")
        .union(extra_files_df)
        .selectExpr("file", "1 AS revisits")
    )
    manifest_df = convert_arc_files(files_df, source, f"{tmp_path}/warc")
    summary_df = manifest_df.selectExpr(
        "source", "n_records", "n_revisits", "damage IS NOT NULL"
    )
    expected = [
        ("a 1.arc.gz", 6, 2, False),
        ("b.arc", 2, 0, True),
        ("empty.arc", 0, 0, False),
    ]
    assert sorted(summary_df.collect()) == expected

    rows = read_warc_files(spark, f"{tmp_path}/warc").toArrow().to_pylist()
    by_url = {row["url"]: row for row in rows}
    original = by_url["http://first.example/"]
    duplicate = by_url["http://copy.example/"]
    assert (original["record_type"], original["payload"]) == (
        "response",
        ADVERSARIAL_PAYLOAD,
    )
    assert original["date"] == datetime(2001, 1, 1, tzinfo=UTC)
    assert (duplicate["record_type"], duplicate["refers_to"]) == (
        "revisit",
        original["record_id"],
    )
    assert (duplicate["payload"], duplicate["payload_bytes"]) == (
        b"",
        len(ADVERSARIAL_PAYLOAD),
    )
    assert duplicate["payload_digest"] == original["payload_digest"]
    assert by_url["http://empty.example/2"]["record_type"] == "revisit"
    assert by_url["http://empty.example/2"]["payload_digest"] == EMPTY_DIGEST
    assert by_url["http://long.example/a%20b"]["payload_bytes"] == 20_000_000
    assert by_url["dns:a.example"]["record_type"] == "resource"
    assert by_url[None]["record_type"] == "warcinfo"

    convert_arc_files(files_df, source, f"{tmp_path}/again", min_revisit_bytes=1)
    rerun_rows = (
        read_warc_files(spark, f"{tmp_path}/again")
        .select("record_id", "record_type")
        .collect()
    )
    assert sorted(row["record_id"] for row in rerun_rows) == sorted(
        {row["record_id"] for row in rows}
    )
    assert [row["record_type"] for row in rerun_rows].count("revisit") == 1


def test_empty_file_list_produces_no_records(spark, source, tmp_path):
    convert_arc_files(
        create_local_df(spark, [], "file string"), source, f"{tmp_path}/warc"
    )
    assert read_warc_files(spark, f"{tmp_path}/warc").collect() == []
