"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

Conversion reads the archives twice to avoid shuffling payloads. The first pass computes each
payload's digest. Spark then finds the first capture per digest and groups the duplicates by file.
The second pass writes one WARC file per ARC file, storing the duplicates as revisit records.
"""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, struct

from shelfspan.llm.archive_formats import (
    CORRUPTION_ERRORS,
    DESCRIPTION_SCHEME,
    ArcRecord,
    digest,
    read_arc,
    read_warc,
    split_http,
    encode_warc_record,
)
from shelfspan.llm.files import (
    create_file,
    resolve_uri,
    open_file,
    publish,
    read_manifest,
    iter_rows,
    spread,
    make_unique_filename,
)
from shelfspan.llm.inputs import find_exact_duplicates
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize
from shelfspan.sources.scratch import discarding_stages

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_CAPTURE_SCHEMA = (
    "file string, number bigint, record_id string, url string, date string, payload_digest string,"
    " payload_bytes bigint, http_headers string"
)
_MANIFEST_SCHEMA = (
    "file string, source string, n_records bigint, n_revisits bigint, damage string"
)
_RECORD_SCHEMA = (
    "file string, record_type string, record_id string, url string, date timestamp,"
    " refers_to string, payload_bytes bigint, payload_digest string, http_headers string,"
    " payload binary"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


@discarding_stages()
def convert_arc_files(
    files: DataFrame,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> DataFrame:
    """Convert the ARC files listed in the `file` column from `source` to WARC files in `target`.

    A `filedesc` record becomes a `warcinfo` record, an HTTP capture a `response` and any other
    capture a `resource`. Record IDs are derived from the file name, record index and content, so
    they are stable across reruns. HTTP captures with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the first stays a `response` and the rest become
    `revisit` records that refer to it.

    `precedence` is the sort key that picks the first capture. It may reference `url`, `date` and
    `http_headers`, and defaults to the date; ties are broken by file and position. Null and
    duplicate file names are ignored, as are other columns. An empty input file produces an empty
    output file, and an empty list produces no files. A corrupt file is converted up to the point
    of corruption, and the error is reported in the `damage` column of the returned manifest.
    """
    spark = files.sparkSession
    folder_uris = resolve_uri(spark, source), resolve_uri(spark, target)
    filenames_df = files.select("file").dropna().distinct()
    n_files = filenames_df.count()
    captures_df = map_batches(
        spread(filenames_df, n_files),
        partial(_list_captures, folder_uris[0]),
        _CAPTURE_SCHEMA,
    )
    captures_df = materialize(
        captures_df.filter(col("payload_bytes") >= min_revisit_bytes), "captures"
    )

    rank = (col("date") if precedence is None else precedence).alias("rank")
    sort_key = struct(rank, "file", "number", "record_id", "url", "date")
    revisit_struct = struct("number", "first.record_id", "first.url", "first.date")
    revisits_by_file = find_exact_duplicates(
        captures_df, "payload_digest", sort_key
    ).groupBy("file")
    plans_df = filenames_df.join(
        revisits_by_file.agg(collect_list(revisit_struct).alias("revisits")),
        "file",
        "left",
    )
    manifest_df = map_batches(
        spread(plans_df, n_files),
        partial(_convert_arc_files, *folder_uris, level),
        _MANIFEST_SCHEMA,
    )
    return publish(manifest_df, target)


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the WARC files published at `location` into a DataFrame with one row per record.

    `payload_bytes` and `payload_digest` always describe the full payload. For a revisit, `payload`
    is empty and `refers_to` holds the ID of the record that stores it.
    """
    folder = resolve_uri(spark, location)
    manifest_df = read_manifest(spark, location)

    def iter_records(filename: str) -> Iterator[tuple]:
        with open_file(folder, filename) as file:
            for fields, block in read_warc(file):
                headers, payload = split_http(block)
                yield (
                    filename,
                    *map(
                        fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
                    ),
                    datetime.fromisoformat(fields["warc-date"]),
                    fields.get("warc-refers-to"),
                    int(fields.get("payload-length", len(payload))),
                    fields.get("warc-payload-digest"),
                    headers.decode("latin-1"),
                    payload,
                )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for row in iter_rows(batches):
            yield from _rows_to_column_batches(iter_records(row["file"]))

    return map_batches(
        spread(manifest_df.select("file"), manifest_df.count()),
        read_partition,
        _RECORD_SCHEMA,
    )


def _list_captures(folder: str, batches: Batches) -> Iterator[Columns]:
    def iter_captures(filename: str) -> Iterator[tuple]:
        for record_index, record in enumerate(
            _read_valid_records(folder, filename, [])
        ):
            headers, payload = split_http(record.block)
            if headers:
                identity_values = _build_identity_headers(
                    filename, record_index, record, payload
                ).values()
                yield filename, record_index, *identity_values, len(
                    payload
                ), headers.decode("latin-1")

    for row in iter_rows(batches):
        yield from _rows_to_column_batches(iter_captures(row["file"]))


def _convert_arc_files(
    source: str, target: str, level: int, batches: Batches
) -> Iterator[Columns]:
    for row in iter_rows(batches):
        originals_by_index = {
            revisit["number"]: revisit for revisit in row["revisits"] or []
        }
        stem = re.sub(r"^.*/|\.arc(\.gz)?$", "", row["file"])
        warc_filename = make_unique_filename(stem, ".warc.gz")
        errors = []
        n_records = 0
        warcinfo_id = None
        with create_file(target, warc_filename) as stream:
            for record_index, record in enumerate(
                _read_valid_records(source, row["file"], errors)
            ):
                fields, block = _to_warc_record(
                    row["file"],
                    record_index,
                    record,
                    originals_by_index.get(record_index),
                )
                if fields["WARC-Type"] == "warcinfo":
                    warcinfo_id, fields["WARC-Filename"] = (
                        fields["WARC-Record-ID"],
                        warc_filename,
                    )
                else:
                    fields["WARC-Warcinfo-ID"] = warcinfo_id
                stream.write(encode_warc_record(fields, block, level))
                n_records += 1
        yield [warc_filename], [row["file"]], [n_records], [
            len(originals_by_index)
        ], errors or [None]


def _to_warc_record(
    filename: str, record_index: int, record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to WARC header fields and a content block."""
    headers, payload = split_http(record.block)
    media_type = record.fields["media_type"]
    ip_address = record.fields["ip"]
    fields = {
        "WARC-Type": "response" if headers else "resource",
        **_build_identity_headers(filename, record_index, record, payload),
        "WARC-IP-Address": None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        "Content-Type": (
            HTTP_RESPONSE if headers else media_type if "/" in media_type else None
        ),
    }
    if record.url.startswith(DESCRIPTION_SCHEME):
        omitted_fields = dict.fromkeys(
            ["WARC-Target-URI", "WARC-Payload-Digest", "WARC-IP-Address"]
        )
        return fields | omitted_fields | {"WARC-Type": "warcinfo"}, record.block
    if original is None:
        return fields, record.block
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
            "Payload-Length": str(len(payload)),
        },
        headers,
    )


def _build_identity_headers(
    filename: str, record_index: int, record: ArcRecord, payload: bytes
) -> dict[str, str]:
    payload_digest = digest(payload)
    record_key = f"{filename}#{record_index} {record.url} {record.fields['date']} {payload_digest}"
    return {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), record.url
        ),
        "WARC-Date": record.date.isoformat().replace("+00:00", "Z"),
        "WARC-Payload-Digest": payload_digest,
    }


def _read_valid_records(
    folder: str, filename: str, errors: list[str]
) -> Iterator[ArcRecord]:
    """Yield an ARC file's records up to any corruption, appending the error message to `errors`."""
    with open_file(folder, filename) as file:
        try:
            yield from read_arc(file)
        except CORRUPTION_ERRORS as error:
            errors.append(str(error))


def _rows_to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Transpose rows into columnar batches, kept small because rows may contain payloads."""
    return (list(zip(*batch)) for batch in itertools.batched(rows, 256))
