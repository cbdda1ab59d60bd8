"""Resolve a web archive's "server not modified" revisit records to content (WARC 1.1, 6.7.3).

A crawler stores no payload for a 304 response. The page is reconstructed from the latest earlier
full response for the same URL, provided that their validators match, with its headers updated from
the revisit. The as-of join shuffles only headers; payloads are joined last. It all runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    exists,
    floor,
    get,
    greatest,
    instr,
    last,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_add,
    unix_seconds,
    when,
    xxhash64,
)

from roadpulse.operators.columns import with_columns_no_pushdown
from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 may update. Headers that describe the stored payload are excluded.
UPDATABLE_HEADERS = (
    *("age", "cache-control", "content-location", "date"),
    *("etag", "expires", "last-modified", "vary"),
)
# Query parameters that track visitors and do not affect the content.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"^(?i:https?)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
_HEADER_TERMINATOR = "\r\n\r\n"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the ``record`` column, which holds the bytes of one uncompressed WARC record.

    Missing or unparseable fields are null, and a record shorter than its declared length is marked
    ``truncated``. Header names are lower-cased. Other columns are ignored.
    """
    record = col("record").cast("binary")
    # Casting to string searches the raw bytes, regardless of their encoding.
    prefixes = [
        substring_index(record.cast("string"), _HEADER_TERMINATOR, n) for n in (1, 2)
    ]
    block_offset, payload_offset = (
        octet_length(prefix) + len(_HEADER_TERMINATOR) for prefix in prefixes
    )
    df = raw_df.select(
        record.alias("record"),
        block_offset.alias("block"),
        payload_offset.alias("body"),
    )
    block_start = col("block")
    body_start = col("body")
    df = with_columns_no_pushdown(
        df,
        warc=_parse_headers(
            make_valid_utf8(substring("record", 1, block_start).cast("string"))
        ),
        http=decode(
            substring("record", block_start + 1, body_start - block_start), "ISO-8859-1"
        ),
    )

    def get_warc_header(name: str) -> Column:
        return get_header(col("warc"), name)

    block_end = try_add(block_start, get_warc_header("content-length").try_cast("int"))
    is_complete = coalesce(block_end <= length("record"), lit(False))
    return df.select(
        get_warc_header("warc-record-id").alias("record_id"),
        get_warc_header("warc-type").alias("warc_type"),
        btrim(get_warc_header("warc-target-uri"), lit("<>")).alias("target_uri"),
        get_warc_header("warc-date").try_cast("timestamp").alias("warc_date"),
        get_warc_header("warc-profile").alias("profile"),
        get_warc_header("warc-payload-digest").alias("payload_digest"),
        (get_warc_header("warc-truncated").isNotNull() | ~is_complete).alias(
            "truncated"
        ),
        regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        _parse_headers(col("http")).alias("http_headers"),
        substring(
            "record", body_start + 1, greatest(block_end, body_start) - body_start
        ).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header whose lower-cased name is ``name``; null if absent."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def canonical_url(url: Column) -> Column:
    """Normalize a URL; return null if it is not an HTTP(S) URL.

    The scheme, user info, ``www.``, default port, fragment and tracking parameters are removed.
    The host is lower-cased and the remaining parameters are sorted.
    """
    host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(lower(host), r"^www\.|\.?:(80|443)$|\.$", "")
    params = array_remove(split(query, "&"), "")
    content_params = F.filter(params, lambda param: ~param.rlike(TRACKING_PARAMETER))
    query = nullif(array_join(sort_array(content_params), "&"), lit(""))
    path = coalesce(nullif(path, lit("")), lit("/"))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def resolve_revisits(
    records: DataFrame,
    updatable_headers: Sequence[str] = UPDATABLE_HEADERS,
    period_seconds: int = 600,
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, as produced by ``parse_records``.

    Its original is the latest complete 200 response for its canonical ``url`` that is strictly
    earlier, with ties broken by the greatest record id. The ``outcome`` is

    - ``resolved``: the strongest validator that both have matches. In order of precedence these are
      the ETag (weak comparison), ``Last-Modified``, and the payload digest. Only then are
      ``payload`` and ``http_headers`` set, with the revisit's values for ``updatable_headers``.
    - ``changed``: that validator differs, so the archive lacks the version the server referred to.
    - ``unverifiable``: they have no validator in common.
    - ``no_original``: no original was found; always the case if the URL or date is null or invalid.

    Duplicate revisits are preserved; duplicate responses count once. Other columns are ignored.
    To limit skew, each URL is partitioned into periods of ``period_seconds``.
    """
    has_date = col("warc_date").isNotNull()
    is_complete = (col("http_status") == 200) & ~col("truncated").eqNullSafe(True)
    is_full = coalesce(
        (col("warc_type") == "response") & is_complete & has_date, lit(False)
    )
    is_revisit = (col("warc_type") == "revisit") & col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    payload_key = struct("record_id", xxhash64("payload").alias("content")).alias(
        "payload_key"
    )
    capture = struct("warc_date", payload_key, "payload_digest", "http_headers")
    captures = records.filter(is_full | is_revisit).select(
        canonical_url(col("target_uri")).alias("url"),
        is_full.alias("is_full"),
        capture.alias("capture"),
    )
    joined = _join_originals_as_of(materialize(captures), period_seconds)
    original_headers = col("original.http_headers")
    revisit_headers = col("capture.http_headers")
    is_resolved = col("outcome") == "resolved"
    classified = with_columns_no_pushdown(
        joined, outcome=_classify_revisit(col("capture"), col("original"))
    ).select(
        col("capture.payload_key.record_id"),
        "url",
        "capture.warc_date",
        "outcome",
        col("original.payload_key.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        when(
            is_resolved,
            _merge_headers(original_headers, revisit_headers, updatable_headers),
        ).alias("http_headers"),
        when(is_resolved, col("original.payload_key")).alias("payload_key"),
    )
    classified = materialize(classified)
    payloads = (
        records.filter(is_full)
        .select(payload_key, "payload")
        .join(classified.select("payload_key").distinct(), "payload_key", "left_semi")
        .dropDuplicates(["payload_key"])
    )
    salt_columns = ["record_id", "url", "warc_date"]
    with_payloads = salted_join(
        classified, payloads, ["payload_key"], "left", spread_by=salt_columns
    )
    return with_payloads.drop("payload_key")


def _join_originals_as_of(captures: DataFrame, period_seconds: int) -> DataFrame:
    """As-of join each revisit to its ``original`` from the same period or an earlier one."""
    period = floor(unix_seconds("capture.warc_date") / period_seconds)
    with_period = captures.withColumn("period", period)
    has_join_keys = col("url").isNotNull() & col("period").isNotNull()
    full_response = when(col("is_full"), col("capture"))
    preceding_rows = Window.unboundedPreceding, -1

    prior_periods_window = (
        Window.partitionBy("url").orderBy("period").rowsBetween(*preceding_rows)
    )
    prior_responses = (
        with_period.filter(has_join_keys)
        .groupBy("url", "period")
        .agg(F.max(full_response).alias("last"))
        .select(
            "url",
            "period",
            last("last", True).over(prior_periods_window).alias("carried"),
        )
    )
    # Revisits sort before responses with the same timestamp, so only strictly earlier ones match.
    sort_columns = "capture.warc_date", "is_full", "capture"
    period_window = (
        Window.partitionBy("url", "period")
        .orderBy(*sort_columns)
        .rowsBetween(*preceding_rows)
    )
    revisits = (
        with_period.filter(has_join_keys)
        .withColumn("nearby", last(full_response, True).over(period_window))
        .filter(~col("is_full"))
        .join(prior_responses, ["url", "period"])
        .select("url", "capture", coalesce("nearby", "carried").alias("original"))
    )
    null_key_revisits = with_period.filter(~has_join_keys & ~col("is_full")).select(
        "url", "capture"
    )
    return revisits.unionByName(null_key_revisits, allowMissingColumns=True)


def _classify_revisit(revisit: Column, original: Column) -> Column:
    def get_validators(capture: Column) -> list[Column]:
        etag = regexp_replace(get_header(capture["http_headers"], "etag"), "^W/", "")
        return [
            etag,
            get_header(capture["http_headers"], "last-modified"),
            capture["payload_digest"],
        ]

    is_match = coalesce(
        *(a == b for a, b in zip(get_validators(revisit), get_validators(original)))
    )
    return (
        when(original.isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "changed")
        .otherwise("unverifiable")
    )


def _merge_headers(
    stored: Column, updates: Column, updatable_headers: Sequence[str]
) -> Column:
    """Return the stored headers that are not overridden, then the allowed updates, each in order."""
    updatable_names = [name.lower() for name in updatable_headers]
    stored, updates = coalesce(stored, array()), coalesce(updates, array())

    def is_updatable(header: Column) -> Column:
        return coalesce(lower(header["name"]).isin(updatable_names), lit(False))

    def should_keep(header: Column) -> Column:
        has_update = exists(
            updates,
            lambda update: lower(update["name"]).eqNullSafe(lower(header["name"])),
        )
        return ~(is_updatable(header) & has_update)

    return concat(F.filter(stored, should_keep), F.filter(updates, is_updatable))


def _parse_headers(header_text: Column) -> Column:
    """Parse each header line into its ``name`` and ``value``, joining folded lines."""
    unfolded = regexp_replace(header_text, r"\r\n[ \t]+", " ")

    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        name = lower(substring_index(line, ":", 1))
        return struct(name.alias("name"), value.alias("value"))

    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_line
    )
