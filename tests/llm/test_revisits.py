"""All WARC records in these tests are synthetic, and some are intentionally corrupt."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from roadpulse.llm import revisits
from tests.llm.corpus import frame, sorted_tuples, with_conflicting_columns

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_warc_record(
    record_id, url, epoch_seconds, status, *headers, body=b"", fields=()
):
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1") + body
    )
    date = (
        "never"
        if epoch_seconds is None
        else f"{datetime.fromtimestamp(epoch_seconds, UTC):%FT%TZ}"
    )
    type_fields = (
        ["WARC-Type: revisit", f"WARC-Profile: {PROFILE}"]
        if status == 304
        else ["WARC-Type: response"]
    )
    common_fields = [
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
    ]
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *fields,
            *type_fields,
            *common_fields,
            f"Content-Length: {len(http_block)}",
            "",
            "",
        ]
    )
    return warc_header.encode() + http_block + b"\r\n\r\n"


def parse_and_resolve(spark, records, **options):
    parsed_df = revisits.parse_records(
        with_conflicting_columns(frame(spark, zip(records), "record binary"))
    )
    return revisits.resolve_revisits(
        with_conflicting_columns(parsed_df, "url", "outcome"), **options
    ).collect()


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://me@WWW.Example.org:80?b=2&utm_source=x&a=1#top": "example.org/?a=1&b=2",
        "https://example.org:8443/A/b/?": "example.org:8443/A/b/",
        "dns:example.org": None,
        None: None,
    }
    urls = frame(spark, zip(cases), "url string")
    assert (
        dict(urls.select("url", revisits.canonical_url(col("url"))).collect()) == cases
    )


def test_checks_validators_merges_headers_and_handles_malformed_records(spark):
    body = bytes(range(256)) * 9000 + b"\r\n\r\nend"
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Monday"
    digest = ["WARC-Payload-Digest: sha1:A"]
    original = make_warc_record(
        "full",
        "http://a/",
        10,
        200,
        etag,
        last_modified,
        "Vary: x",
        "vary: y",
        "Server: é",
        body=body,
    )
    weak_etag_revisit = make_warc_record(
        "weak",
        "https://www.a#x",
        20,
        304,
        'etag: W/"1"',
        "VARY: p,\r\n q",
        "Server: new",
    )
    records = [
        *(
            original,
            original,
            weak_etag_revisit,
            weak_etag_revisit,
            None,
            b"",
            b"\xff\xfe junk",
        ),
        make_warc_record("earlier-id", "http://a/", 10, 200, 'ETag: "0"'),
        make_warc_record("error", "http://a/", 11, 500, 'ETag: "2"'),
        make_warc_record("cut", "http://a/", 12, 200, 'ETag: "2"', body=b"0123456789")[
            :-9
        ],
        make_warc_record("by-date", "http://a/", 9999, 304, last_modified),
        make_warc_record("other-tag", "http://a/", 20, 304, 'ETag: "2"', last_modified),
        make_warc_record("bare", "http://a/", 20, 304),
        make_warc_record("same-instant", "http://a/", 10, 304, etag),
        make_warc_record("undated", "http://a/", None, 304, etag),
        make_warc_record("no-url", "", 20, 304, etag),
        make_warc_record(
            "other-profile", "http://a/", 20, 304, etag, fields=["WARC-Profile: digest"]
        ),
        make_warc_record("plain", "http://b/", 1, 200, body=b"b", fields=digest),
        make_warc_record("by-digest", "http://b/", 2, 304, fields=digest),
    ]
    rows = parse_and_resolve(spark, records)
    assert sorted_tuples(
        (row.record_id, row.outcome, row.payload) for row in rows
    ) == sorted_tuples(
        [
            *(
                (record_id, "resolved", body)
                for record_id in ("weak", "weak", "by-date")
            ),
            ("by-digest", "resolved", b"b"),
            ("other-tag", "changed", None),
            ("bare", "unverifiable", None),
            *(
                (record_id, "no_original", None)
                for record_id in ("same-instant", "undated", "no-url")
            ),
        ]
    )
    headers = next(row.http_headers for row in rows if row.record_id == "weak")
    assert headers == [
        ("last-modified", "Monday"),
        ("server", "é"),
        ("etag", 'W/"1"'),
        ("vary", "p, q"),
    ]
    assert parse_and_resolve(spark, []) == []


@pytest.mark.parametrize("period_seconds", [7, 600])
def test_resolved_originals_match_brute_force(spark, period_seconds):
    rng = random.Random(8)
    visits = [
        (
            f"r{n}",
            f"http://{rng.choice('aaaabcdef')}/",
            rng.randrange(900),
            rng.choice([200, 304, 304, 404]),
        )
        for n in range(600)
    ]
    expected = {}
    for record_id, url, epoch_seconds, status in visits:
        if status == 304:
            candidates = [
                (ts, id_)
                for id_, uri, ts, code in visits
                if (uri, code) == (url, 200) and ts < epoch_seconds
            ]
            expected[record_id] = max(candidates)[1].encode() if candidates else None
    records = [
        make_warc_record(*visit, 'ETag: "1"', body=visit[0].encode())
        for visit in visits
    ]
    rows = parse_and_resolve(spark, records, period_seconds=period_seconds)
    assert {row.record_id: row.payload for row in rows} == expected
