"""WARC parsing and revisit tests. Archives, URLs and cookies are synthetic; some records are intentionally corrupt."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows, settings
from tillcast.llm import jobs
from tillcast.llm.revisits import resolve_revisits
from tillcast.llm.warc import canonical_url, parse_records, read_archives

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_type, record_id, url, minute, block, *fields):
    timestamp = datetime(2024, 3, 31) + timedelta(minutes=minute)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    lines += [f"WARC-Date: {timestamp.isoformat()}Z", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id, url, minute, *headers, body=b"page", status=200, fields=()):
    http_header = "\r\n".join([f"HTTP/1.1 {status} OK", *headers, "", ""]).encode()
    return record("response", record_id, url, minute, http_header + body, *fields)


def revisit(record_id, url, minute, *headers, fields=()):
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record("revisit", record_id, url, minute, http_header, NOT_MODIFIED, *fields)


def parse_raw_records(spark, records):
    return parse_records(
        create_df(spark, [(raw_record,) for raw_record in records], "record binary")
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.com:443/A/b?z=1&utm_source=x&a=2#top": "example.com/A/b?a=2&z=1",
        "http://example.com": "example.com/",
        " http://example.com.:80/?gclid=1 ": "example.com/",
        "ftp://example.com:8080/x": "ftp://example.com:8080/x",
        " ": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in cases], "url string")
    assert dict(collect_rows(urls_df.select("url", canonical_url("url")))) == cases


def test_read_archives_preserves_bytes_and_reports_truncated_records(spark, tmp_path):
    body = bytes(range(256)) * 4000 + b"\r\n\r\nWARC/1.1\r\n"
    response_record = response(
        "a", "http://example.com/é", 0, "X-Folded: one\r\n  two", "X-Name: é", body=body
    )
    metadata_record = record("metadata", "b", "http://example.com", 1, b"note")
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(response_record) + gzip.compress(metadata_record)
    )
    (tmp_path / "cut.warc").write_bytes(metadata_record + response_record[:400])
    raw_df = read_archives(spark, str(tmp_path))
    assert collect_rows(raw_df.select("error").dropna()) == [
        ("the last record is cut off",)
    ]
    expected = [
        ("a", 200, ["one two", "é"], body),
        *[("b", None, None, b"note")] * 2,
        (None,) * 4,
    ]
    assert_same_rows(
        parse_records(raw_df).select("record_id", "status", "headers.value", "payload"),
        expected,
    )


def test_resolve_revisits_checks_validators_and_merges_headers(spark):
    original_headers = [
        'ETag: "1"',
        "Last-Modified: Mon",
        "Content-Length: 4",
        "Set-Cookie: old",
        "X-Hop: kept",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Set-Cookie: a",
        "Set-Cookie: b",
    ]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: no"]
    records = [
        *[
            response(
                "r1",
                "http://a.example/",
                1,
                *original_headers,
                fields=["WARC-Payload-Digest: d1"],
            )
        ]
        * 2,
        response("r0", "http://a.example/", 1, 'ETag: "0"'),
        response("missing", "http://a.example/", 2, status=404),
        response("partial", "http://a.example/", 2, fields=["WARC-Truncated: length"]),
        response("later", "http://a.example/", 9, 'ETag: "2"'),
        revisit("weak", "https://www.a.example#x", 3, *revisit_headers),
        *[revisit("date", "http://a.example/", 3, "Last-Modified: Mon")] * 2,
        record(
            "revisit",
            "no block",
            "http://a.example/",
            3,
            b"",
            NOT_MODIFIED,
            'WARC-Etag: "1"',
        ),
        revisit("other tag", "http://a.example/", 9, 'ETag: "2"', "Last-Modified: Mon"),
        revisit(
            "other digest",
            "http://a.example/",
            3,
            'ETag: "1"',
            fields=["WARC-Payload-Digest: d2"],
        ),
        revisit("bare", "http://a.example/", 3),
        revisit("too early", "http://a.example/", 1, 'ETag: "1"'),
        revisit("no url", "", 5, 'ETag: "1"'),
        record(
            "revisit",
            "by digest",
            "http://a.example/",
            3,
            b"",
            "WARC-Profile: identical-payload-digest",
        ),
        *(None, b"", b"\xff not a record"),
    ]
    conflicting_columns = {"part": F.lit("x"), "original": F.lit(1)}
    resolved = resolve_revisits(
        parse_raw_records(spark, records).withColumns(conflicting_columns)
    ).toArrow()
    expected = [
        (record_id, "r1", "resolved", b"page")
        for record_id in ("weak", "date", "date", "no block")
    ]
    expected += [
        (record_id, "r1", "validator_mismatch", None)
        for record_id in ("other tag", "other digest")
    ]
    expected += [("bare", "r1", "no_validator", None)]
    expected += [
        (record_id, None, "no_earlier_response", None)
        for record_id in ("too early", "no url")
    ]
    assert_same_rows(
        resolved.select(["record_id", "original_id", "resolution", "payload"]), expected
    )
    headers = {
        row["record_id"]: [": ".join(h.values()) for h in row["headers"] or ()]
        for row in resolved.to_pylist()
    }
    unchanged_headers = ["last-modified: Mon", "content-length: 4", "x-hop: kept"]
    assert headers["weak"] == [
        *unchanged_headers,
        'etag: W/"1"',
        "set-cookie: a",
        "set-cookie: b",
    ]
    assert len(headers["no block"]) == len(original_headers)


def test_skewed_url_across_range_partitions_matches_brute_force(spark):
    rng = random.Random(0)
    urls = [f"http://{host}.example/" for host in "hhhhhhabcxyz"]
    visits = [(f"{n:04}", rng.choice(urls), rng.randrange(200)) for n in range(900)]
    responses, revisits = visits[:12], visits[12:]
    records = [response(*visit) for visit in responses] + [
        revisit(*visit) for visit in revisits
    ]

    def find_original_id(url, minute):
        return max(
            (
                (ts, rec_id)
                for rec_id, uri, ts in responses
                if uri == url and ts < minute
            ),
            default=(0, None),
        )[1]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = resolve_revisits(parse_raw_records(spark, records)).select(
            "record_id", "original_id"
        )
    assert_same_rows(
        result_df,
        [
            (record_id, find_original_id(url, minute))
            for record_id, url, minute in revisits
        ],
    )


def test_job_resolves_revisits_across_files(spark, tmp_path):
    (tmp_path / "march.warc.gz").write_bytes(
        gzip.compress(response("first", "http://a.example/", 1, 'ETag: "1"'))
    )
    (tmp_path / "april.warc").write_bytes(
        revisit("again", "http://a.example/", 2000, 'ETag: "1"')
    )
    result_df = jobs.archive_revisits(spark, str(tmp_path)).select(
        "record_id", "original_id", "payload"
    )
    assert collect_rows(result_df) == [("again", "first", b"page")]


def test_handles_empty_input(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).count() == 0
