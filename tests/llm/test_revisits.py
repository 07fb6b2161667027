"""Tests for WARC parsing and revisit resolution. All archives, URLs and corrupt records are synthetic."""

import gzip
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from ledgercast.llm.revisits import canonicalize_url, resolve_revisits
from ledgercast.llm.warc import parse_archives, read_archives
from ledgercast.sources.tables import create_local_dataframe
from tests.llm.corpora import sort_rows

PAGE_URL = "http://example.org/page"
NOT_MODIFIED_PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def make_warc_record(record_type, record_id, timestamp, url, message, *fields):
    date = (
        "unknown"
        if timestamp is None
        else f"{datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        *fields,
    ]
    header_lines += [f"WARC-Target-URI: {url}"] * bool(url) + [
        f"Content-Length: {len(message)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + message + b"\r\n\r\n"


def make_response_record(
    record_id, timestamp, *headers, url=PAGE_URL, body=b"body", status=200, fields=()
):
    message = "\r\n".join([f"HTTP/1.1 {status} OK", *headers, "", ""]).encode() + body
    return make_warc_record("response", record_id, timestamp, url, message, *fields)


def make_revisit_record(
    record_id, timestamp, *headers, url=PAGE_URL, fields=(NOT_MODIFIED_PROFILE,)
):
    return make_warc_record(
        "revisit",
        record_id,
        timestamp,
        url,
        "\r\n".join(["HTTP/1.1 304", *headers, "", ""]).encode(),
        *fields,
    )


def parse_warc_records(spark, archives):
    return parse_archives(
        create_local_dataframe(
            spark, [(archive,) for archive in archives], "content binary"
        )
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.ORG:443/a/B/?z=1&utm_source=x&a=2#top": "example.org/a/B?a=2&z=1",
        "<http://example.org./a/B?a=2&&z=1>": "example.org/a/B?a=2&z=1",
        "http://example.org": "example.org",
        "http://example.org:80/?utm_medium=feed": "example.org",
        "http://example.org:8080/#a?b": "example.org:8080",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    urls_df = create_local_dataframe(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.withColumn("page", canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_reads_payloads_up_to_first_corrupt_record(spark, tmp_path):
    bodies = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\xff\x00",
        random.Random(0).randbytes(5_000_000),
    ]
    records = [
        make_response_record(str(i), 1, body=body) for i, body in enumerate(bodies)
    ]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-100])
    (tmp_path / "other.txt").write_bytes(b"no archive")
    rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in rows if not row.problem) == sorted(
        bodies + bodies[:2]
    )
    assert {row.problem for row in rows} == {
        None,
        "a record is cut off",
        "a record does not start with WARC/",
    }


def test_updates_only_allowed_headers(spark):
    old_headers = (
        'etag: "1"',
        "Content-Length: 4",
        "Vary: A",
        "Vary: B",
        "Link: <x>;\r\n rel=next",
    )
    new_headers = (
        'ETag: W/"1"',
        "Content-Length: 0",
        "Connection: close",
        "VARY: C",
        "Expires: Thu, 01 Jan 2099 00:00:00 GMT",
    )
    (row,) = resolve_revisits(
        parse_warc_records(
            spark,
            [
                make_response_record("full", 1, *old_headers),
                make_revisit_record("again", 2, *new_headers),
            ],
        )
    ).collect()
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "full", b"body")
    expected = [
        "Content-Length: 4",
        "Link: <x>; rel=next",
        new_headers[0],
        *new_headers[3:],
    ]
    assert [": ".join(header) for header in row.headers] == expected


def test_assigns_outcomes_to_edge_case_records(spark):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Mon, 01 Jan 2001 00:00:00 GMT"
    digest = "WARC-Payload-Digest: sha1:A"
    revisits_by_outcome = {
        "resolved": [make_revisit_record("tag", 50, etag)] * 2
        + [
            make_revisit_record("date", 50, last_modified),
            make_revisit_record("digest", 50, fields=(NOT_MODIFIED_PROFILE, digest)),
        ],
        "validators_differ": [
            make_revisit_record("other tag", 50, 'ETag: "2"', last_modified),
            make_revisit_record(
                "other digest", 50, etag, fields=(NOT_MODIFIED_PROFILE, digest + "B")
            ),
        ],
        "unvalidated": [
            make_revisit_record("bare", 50),
            make_warc_record(
                "revisit", "empty", 50, PAGE_URL, b"", NOT_MODIFIED_PROFILE
            ),
        ],
        "no_original": [
            make_revisit_record("same time", 10, etag),
            make_revisit_record("undated", None, etag),
            make_revisit_record("lost", 50, url=None),
        ],
    }
    other_records = [
        *[make_response_record("full", 10, etag, last_modified, fields=[digest])] * 2,
        make_response_record("earlier id", 10),
        make_response_record("error", 20, status=404),
        make_response_record("cut", 30, fields=["WARC-Truncated: length"]),
        make_response_record("undated", None, etag),
        make_response_record("nowhere", 5, etag, url=None),
        make_revisit_record("other profile", 40, etag, fields=()),
        make_warc_record("request", "request", 40, PAGE_URL, b"GET / HTTP/1.1"),
    ]
    records_df = parse_warc_records(
        spark,
        [
            None,
            b"",
            *other_records,
            *(record for group in revisits_by_outcome.values() for record in group),
        ],
    )
    rows = resolve_revisits(
        records_df.withColumns(dict.fromkeys(("visit", "outcome", "old"), F.lit(0)))
    ).collect()
    assert sorted(row.outcome for row in rows) == sorted(
        outcome for outcome, group in revisits_by_outcome.items() for _ in group
    )
    for row in rows:
        assert any(
            f"ID: {row.record_id}\r".encode() in record
            for record in revisits_by_outcome[row.outcome]
        )
        assert row.original_id == (None if row.outcome == "no_original" else "full")
        assert (
            (row.payload == b"body")
            == (row.headers is not None)
            == (row.outcome == "resolved")
        )


def test_matches_latest_prior_response_across_hour_boundaries(spark, no_broadcast):
    rng = random.Random(0)
    visits = [
        (f"{n:04}", rng.randrange(600) * 300, f"{PAGE_URL}{rng.choice([0, n % 40])}")
        for n in range(2_000)
    ]
    responses, revisits = visits[:300], visits[300:]
    archives = [
        make_response_record(record_id, ts, url=url) for record_id, ts, url in responses
    ]
    archives += [
        make_revisit_record(record_id, ts, url=f"{url}/#again")
        for record_id, ts, url in revisits
    ]
    expected = [
        (
            record_id,
            max(
                [
                    (-1, None),
                    *(
                        (resp_ts, resp_id)
                        for resp_id, resp_ts, resp_url in responses
                        if resp_url == url and resp_ts < ts
                    ),
                ]
            )[1],
        )
        for record_id, ts, url in revisits
    ]
    result = resolve_revisits(parse_warc_records(spark, archives)).select(
        "record_id", "original_id"
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_frequently_revisited_response_does_not_skew_partitions(
    spark, no_broadcast, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    archives = [
        make_response_record("full", 0, "ETag: 1"),
        *(make_revisit_record(str(n), 1 + n % 3, "ETag: 1") for n in range(2_000)),
    ]
    resolved_df = resolve_revisits(parse_warc_records(spark, archives)).filter(
        F.col("payload") == b"body"
    )
    partition_sizes = [
        count
        for _, count in resolved_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 700


def test_handles_empty_input(spark):
    assert resolve_revisits(parse_warc_records(spark, [])).collect() == []
