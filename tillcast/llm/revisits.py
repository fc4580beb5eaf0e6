"""Resolve "not modified" revisit records in web archives to their original responses.

A crawler that receives 304 Not Modified stores the headers but no payload. The payload is taken from the latest
prior full response for the same URL, provided the validators match. That response's headers are then updated as
an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.frames import once, deduplicate_by_key
from tillcast.llm.warc import canonical_url, header
from tillcast.operators.joins import salted_lookup_join
from tillcast.session import checkpoint

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored body.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
BODY_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def _with_latest_prior_response(events: DataFrame) -> DataFrame:
    """Add ``latest``, the most recent prior ``response`` for the same URL, to each event.

    Events are range-partitioned by URL and time, so a frequently crawled URL is spread across many tasks. The only
    state a partition needs from earlier partitions is the last response for its first URL.
    """
    order = [F.col("captured_at"), F.col("response").isNotNull(), F.col("record_id")]
    ranged = events.repartitionByRange("canonical_url", *order, "spread").withColumn(
        "part", F.spark_partition_id()
    )
    ranged = checkpoint(ranged)

    last = F.max(F.struct("canonical_url", "response"))
    boundaries = ranged.groupBy("part").agg(
        F.min("canonical_url").alias("canonical_url"), last.alias("last")
    )
    prior = F.max("last").over(
        Window.partitionBy(F.lit(0))
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.when(
        prior["canonical_url"] == F.col("canonical_url"), prior["response"]
    )
    carryovers = F.broadcast(
        boundaries.select("part", "canonical_url", carryover.alias("carried"))
    )

    window = (
        Window.partitionBy("part", "canonical_url")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = F.greatest(F.max("response").over(window), "carried")
    return ranged.join(carryovers, ["part", "canonical_url"], "left").withColumn(
        "latest", latest
    )


def _etags_match(new: Column, stored: Column) -> Column:
    """Check whether ``new`` matches ``stored``. A strong ETag must be equal; a weak one may match its strong form."""
    return (new == stored) | (new == F.concat(F.lit("W/"), stored))


def _resolution_status(revisit: Column, original: Column) -> Column:
    etags = (
        F.coalesce(header(record["headers"], "etag"), record["etag"])
        for record in (revisit, original)
    )
    dates_match = header(revisit["headers"], "last-modified") == header(
        original["headers"], "last-modified"
    )
    # Each check is null unless both records have the compared field. ETag takes precedence over Last-Modified.
    all_match = F.least(
        F.coalesce(_etags_match(*etags), dates_match),
        revisit["payload_digest"] == original["payload_digest"],
        revisit["refers_to"] == F.col("original_id"),
    )
    status = once(
        all_match,
        lambda is_match: F.when(is_match, "resolved").when(
            ~is_match, "validator_mismatch"
        ),
    )
    return F.when(original.isNull(), "no_earlier_response").otherwise(
        F.coalesce(status, F.lit("no_validator"))
    )


def merge_headers(stored: Column, new: Column) -> Column:
    """Merge the updatable headers of ``new`` into ``stored``, replacing all stored values for each updated name."""
    connection_options = F.lower(F.replace(header(new, "connection"), F.lit(" ")))
    excluded = F.split(
        F.concat_ws(
            ",", F.lit(",".join(CONNECTION_HEADERS + BODY_HEADERS)), connection_options
        ),
        ",",
    )

    def filter_updatable(excluded_names: Column) -> Column:
        return F.filter(
            F.coalesce(new, F.array()),
            lambda field: ~F.array_contains(excluded_names, field["name"]),
        )

    def merge(updates: Column) -> Column:
        unchanged = F.filter(
            stored, lambda field: ~F.array_contains(updates["name"], field["name"])
        )
        return F.concat(F.coalesce(unchanged, F.array()), updates)

    return once(once(excluded, filter_updatable), merge)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``warc.parse_records`` schema.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``, plus ``original_id`` and
    ``original_captured_at`` of the latest strictly earlier, untruncated 200 response for that canonical URL.
    Timestamp ties are broken by the greatest id. ``resolution`` is one of:

    - ``resolved``: the validators match. Only these rows have merged ``headers`` and the original ``payload``.
    - ``validator_mismatch``: the ETag (or Last-Modified as a fallback), the digest or the referenced record differs.
    - ``no_validator``: none of these validators is present on both records.
    - ``no_earlier_response``: no prior response exists, or the revisit has no URL or timestamp.

    Duplicate revisits each produce a row, while responses are deduplicated. Responses without an id, URL or timestamp
    are ignored, as are extra columns. Payloads are shuffled once, in a join that salts hot keys.
    """
    has_keys = (
        F.col("record_id").isNotNull()
        & F.col("captured_at").isNotNull()
        & (F.trim("url") != "")
    )
    is_complete = (F.col("status") == 200) & ~F.coalesce("truncated", F.lit(False))
    is_response = (F.col("record_type") == "response") & is_complete & has_keys
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )

    events = records.select(
        "record_id",
        "captured_at",
        canonical_url("url").alias("canonical_url"),
        F.when(is_response, F.struct("captured_at", "record_id")).alias("response"),
        F.when(
            is_revisit,
            F.struct("url", "headers", "etag", "payload_digest", "refers_to"),
        ).alias("revisit"),
        # Tiebreaker that lets identical records go to different range partitions. The checkpoint keeps it stable.
        F.monotonically_increasing_id().alias("spread"),
    )
    events = checkpoint(events).filter(
        F.col("response").isNotNull() | F.col("revisit").isNotNull()
    )
    matched = _with_latest_prior_response(events).filter(F.col("revisit").isNotNull())
    revisits = checkpoint(matched.withColumn("original_id", F.col("latest.record_id")))

    original = F.struct("headers", "etag", "payload_digest", "payload").alias(
        "original"
    )
    responses = records.filter(is_response).select(
        F.col("record_id").alias("original_id"), original
    )
    response_ids = events.select(F.col("response.record_id").alias("original_id"))
    responses = deduplicate_by_key(responses, "original_id", "original", response_ids)
    joined = salted_lookup_join(revisits, responses, "original_id", ["spread"])

    with_status = joined.withColumn(
        "resolution", _resolution_status(F.col("revisit"), F.col("original"))
    )
    is_resolved = F.col("resolution") == "resolved"
    return with_status.select(
        "record_id",
        "revisit.url",
        "canonical_url",
        "captured_at",
        "original_id",
        F.col("latest.captured_at").alias("original_captured_at"),
        "resolution",
        F.when(
            is_resolved,
            merge_headers(F.col("original.headers"), F.col("revisit.headers")),
        ).alias("headers"),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )
