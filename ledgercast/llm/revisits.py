"""Resolve a crawl's "not modified" revisit records into full responses.

When a server returns 304, the crawler stores a revisit record without a payload. Its content is that of the latest
prior full response for the same page, provided that their validators match. That response is found with an as-of
join on URLs and dates only. Payloads are joined last, so they are shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.frames import let, lookup_join, salted_join, materialize

# Headers that a 304 response may update in a stored response (RFC 9110, section 15.4.5).
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"
_URL_PATTERN = (
    r"(?is)\A[\s<]*https?://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]+?)\.?(?::(?:80|443)?)?"
    r"(?:(/[^?#]*?)??/?)(?:\?([^#]*?))?(?:#.*)?[\s>]*\z"
)
_SECONDS_PER_PERIOD = 3_600


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an HTTP(S) URL.

    Scheme, credentials, ``www``, default ports, a trailing slash, tracking parameters and the fragment are dropped.
    The host is lowercased, and the remaining query parameters are sorted.
    """

    def build_url(parts: Column) -> Column:
        params = F.filter(
            F.split(parts[2], "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
        query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
        return F.concat_ws("?", F.concat(F.lower(parts[0]), parts[1]), query)

    return F.when(
        url.rlike(_URL_PATTERN),
        let(F.split(F.regexp_replace(url, _URL_PATTERN, "$1#$2#$3"), "#"), build_url),
    )


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_archives`` output schema.

    Returns ``record_id``, ``url``, ``date``, ``outcome``, and the ``original_id`` and ``original_date`` of the latest
    strictly earlier, untruncated response with status 200. Ties are broken by the greatest id.
    ``outcome`` is ``resolved``, ``no_original``, ``validators_differ``, or ``unvalidated`` if the two records have
    no validator in common. Only resolved revisits have a ``payload`` and ``headers``: the original's headers, with
    any ``updatable_headers`` overridden by the revisit's. Records without an HTTP(S) URL or a date never match on
    either side of the join. Duplicate revisits are preserved, while duplicate responses are deduplicated.
    """
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").rlike(
        r"/server-not-modified>?\z"
    )
    is_full_response = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & F.col("truncated").isNull()
    )
    captures = materialize(
        records.filter(is_revisit | is_full_response).select(
            (F.col("record_type") == "revisit").alias("is_revisit"),
            F.struct(canonicalize_url(F.col("url")).alias("page"), "date").alias(
                "visit"
            ),
            *("record_id", "url", "payload_digest", "http_headers", "payload"),
        ),
        "captures",
    )
    revisits = captures.filter("is_revisit").select(
        "record_id", "url", "visit", "payload_digest", "http_headers"
    )
    as_of = lookup_join(
        revisits,
        materialize(_find_latest_prior_responses(captures), "as-of"),
        ["visit"],
        "record_id",
        "left",
    )
    original_key = F.struct(F.col("visit.page"), F.col("original_date").alias("date"))

    responses = captures.filter(
        "NOT is_revisit AND visit.page IS NOT NULL AND visit.date IS NOT NULL"
    )
    responses = responses.withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index")
    )
    metadata = F.struct("record_id", "payload_digest", "http_headers", "place")
    originals = materialize(
        responses.groupBy(F.col("visit").alias("source")).agg(
            F.max(metadata).alias("original")
        ),
        "heads",
    )
    joined = lookup_join(
        as_of.withColumn("source", original_key),
        originals,
        ["source"],
        "record_id",
        "left",
    ).withColumns(
        {
            "old": _parse_headers(F.col("original.http_headers")),
            "new": _parse_headers(F.col("http_headers")),
        }
    )
    is_resolved = F.col("outcome") == "resolved"
    classified = joined.withColumn("outcome", _classify_revisit()).select(
        *("record_id", "url", "visit.date", "outcome"),
        F.col("original.record_id").alias("original_id"),
        "original_date",
        F.when(
            is_resolved, _merge_headers(F.col("old"), F.col("new"), updatable_headers)
        ).alias("headers"),
        "original.place",
    )
    classified = materialize(classified, "revisits")
    resolved = salted_join(
        classified.filter(is_resolved),
        responses.select("place", "payload"),
        ["place"],
        "record_id",
    )
    return (
        classified.filter(~is_resolved)
        .unionByName(resolved, allowMissingColumns=True)
        .drop("place")
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the ``original_date`` for each revisit's ``visit`` key, omitting those without a prior response.

    Captures are deduplicated by page and timestamp, then windowed by page and hour so that a heavily crawled page
    does not skew a single task. The latest response from earlier hours is carried forward into each hour.
    """
    response_date = F.when(~F.col("is_revisit"), F.col("visit.date"))
    visits = (
        captures.filter("visit.page IS NOT NULL AND visit.date IS NOT NULL")
        .groupBy("visit.page", "visit.date")
        .agg(
            F.max(response_date).alias("response_date"),
            F.max("is_revisit").alias("asks"),
        )
        .withColumn("period", F.floor(F.unix_seconds("date") / _SECONDS_PER_PERIOD))
    )

    def latest_prior_date(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response_date").over(window)

    periods = visits.groupBy("page", "period").agg(
        F.max("response_date").alias("response_date")
    )
    carryover = periods.select(
        "page", "period", latest_prior_date("period", "page").alias("response_date")
    ).dropna()
    return (
        visits.unionByName(
            carryover.withColumns(
                {"date": F.col("response_date"), "asks": F.lit(False)}
            )
        )
        .withColumn("original_date", latest_prior_date("date", "page", "period"))
        .filter("asks AND original_date IS NOT NULL")
        .select(F.struct("page", "date").alias("visit"), "original_date")
    )


def _classify_revisit() -> Column:
    """Compare ETags, falling back to Last-Modified if either is missing. Payload digests must match if both exist."""
    old, new = F.col("old"), F.col("new")
    old_etag, new_etag = (
        F.regexp_replace(_get_header(headers, "etag"), r"\AW/", "")
        for headers in (old, new)
    )
    same_version = F.coalesce(
        old_etag == new_etag,
        _get_header(old, "last-modified") == _get_header(new, "last-modified"),
    )
    is_match = F.least(
        same_version, F.lower("payload_digest") == F.lower("original.payload_digest")
    )
    outcome = let(
        is_match,
        lambda is_match: F.when(is_match, "resolved").when(
            ~is_match, "validators_differ"
        ),
    )
    return F.when(F.col("original").isNull(), "no_original").otherwise(
        F.coalesce(outcome, F.lit("unvalidated"))
    )


def _parse_headers(text: Column) -> Column:
    """Parse header text into an ordered array of ``name``/``value`` structs, joining folded lines."""
    lines = F.split(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\r?\n[ \t]+", " "), "\n"
    )
    pairs = F.filter(
        F.transform(lines, lambda line: F.split(line, ":", 2)),
        lambda pair: F.size(pair) == 2,
    )
    whitespace = F.lit(" \t\r")
    return F.transform(
        pairs,
        lambda pair: F.struct(
            pair[0].alias("name"), F.btrim(pair[1], whitespace).alias("value")
        ),
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _merge_headers(
    old: Column, new: Column, updatable_headers: Sequence[str]
) -> Column:
    def apply_updates(updates: Column) -> Column:
        names = F.transform(updates, lambda header: F.lower(header["name"]))
        return F.concat(
            F.filter(
                old, lambda header: ~F.array_contains(names, F.lower(header["name"]))
            ),
            updates,
        )

    return let(
        F.filter(
            new,
            lambda header: F.lower(header["name"]).isin(
                *map(str.lower, updatable_headers)
            ),
        ),
        apply_updates,
    )
