"""Derive metadata and plain-text records from WARC responses.

Each derived record references its response by id and copies its target URI, date and payload
digest. The metadata record keeps every WARC and HTTP header and references the matching conversion
record. Records are converted within their input partition, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sha1,
    split_part,
    struct,
    substring,
    to_json,
    when,
)

from tickflow.llm import warc
from tickflow.llm.payloads import parse_payload

METADATA, CONVERSION = "metadata", "conversion"

_MEDIA_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}


def derive_records(records: DataFrame) -> DataFrame:
    """Emit a ``metadata`` record per response in ``record``, and a ``conversion`` if it has text.

    The columns are ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``date``,
    ``source_digest`` (of the response's payload), ``block_digest`` (of the new content),
    ``problem``, and the record itself as ``head`` and ``content``. ``problem`` is the first of
    ``truncated``, ``digest_mismatch``, ``not_http``, ``not_text`` and ``undecodable`` to apply.
    Declared digests are preserved, and verified if they are SHA-1; missing ones are computed.

    Null, empty, malformed and non-response records are skipped. A missing field becomes null, and
    an empty page produces an empty conversion. Bodies are never truncated. Duplicate records
    produce duplicate output, extra columns are ignored, and empty input returns an empty result.
    """
    responses = _with_response_metadata(_parse_responses(records))

    def build_record(record_type: str, content: Column, related_id: Column) -> Column:
        return struct(
            lit(record_type).alias("record_type"),
            col(f"{record_type}_id").alias("record_id"),
            related_id.alias("partner"),
            lit(_MEDIA_TYPES[record_type]).alias("media_type"),
            content.alias("content"),
        )

    record_pair = array(
        build_record(METADATA, _build_metadata_json(), col("conversion_id")),
        build_record(CONVERSION, col("text"), col("metadata_id")),
    )
    output_records = F.slice(
        record_pair, 1, when(col("conversion_id").isNull(), 1).otherwise(2)
    )
    inherited_columns = ["refers_to", "target_uri", "date", "source_digest"]
    derived = responses.select(*inherited_columns, "problem", inline(output_records))
    derived = derived.withColumn("sha1", sha1("content"))
    derived = derived.withColumn("block_digest", warc.format_sha1_digest("sha1"))
    header_fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": when(col("record_type") == METADATA, col("partner")),
        "WARC-Source-Payload-Digest": col("source_digest"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("media_type"),
        "Content-Length": octet_length("content"),
    }
    return derived.withColumn(
        "head", warc.build_header(warc.VERSION, header_fields)
    ).select(
        "record_type",
        "record_id",
        *inherited_columns,
        "block_digest",
        "problem",
        "head",
        "content",
    )


def write_derivatives(derived: DataFrame, path: str) -> None:
    """Write the records to a new directory as gzipped WARC files, partitioned by record type."""
    records = derived.select("record_type", concat("head", "content"))
    records.write.partitionBy("record_type").text(path, "gzip", lineSep=warc.BLANK_LINE)


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse responses into unfolded ``warc`` and ``http`` headers, ``block`` and ``payload``."""
    with_header = records.select(col("record").cast("binary")).withColumn(
        "head", warc.extract_header(col("record"))
    )
    unfolded = with_header.withColumn("warc", warc.unfold_header("head"))
    is_response = col("warc").rlike(r"(?s)\AWARC/.*?\n(?i:WARC-Type:[ \t]*response)\b")
    # Use explode instead of a filter: predicate pushdown would repeat the header parsing above.
    body = explode(when(is_response, array(warc.extract_body("record", "head")))).alias(
        "rest"
    )
    content_length = warc.get_header_field("warc", "Content-Length").try_cast("int")
    blocks = unfolded.select("warc", body).select(
        "warc",
        (content_length > length("rest")).alias("is_short"),
        substring("rest", 1, coalesce(content_length, length("rest"))).alias("block"),
    )
    block = col("block")
    messages = blocks.withColumn(
        "head",
        when(block.cast("string").startswith("HTTP/"), warc.extract_header(block)),
    )
    payload = coalesce(warc.extract_body(block, "head"), block).alias("payload")
    return messages.select(
        *blocks.columns, warc.unfold_header("head").alias("http"), payload
    )


def _with_response_metadata(responses: DataFrame) -> DataFrame:
    encodings = (
        warc.get_header_field("http", f"{layer}-Encoding")
        for layer in ("Content", "Transfer")
    )
    media_type = when(col("http").isNull(), "application/octet-stream").otherwise(
        warc.get_header_field("http", "Content-Type")
    )
    parsed = responses.select(
        "warc",
        "http",
        "is_short",
        sha1("block").alias("block_sha1"),
        sha1("payload").alias("payload_sha1"),
        length("payload").alias("payload_length"),
        warc.get_header_field("warc", "WARC-Record-ID").alias("refers_to"),
        warc.get_header_field("warc", "WARC-Target-URI").alias("target_uri"),
        warc.get_header_field("warc", "WARC-Date").alias("date"),
        warc.get_header_field("warc", "WARC-Block-Digest").alias("block_stated"),
        warc.get_header_field("warc", "WARC-Payload-Digest").alias("payload_stated"),
        parse_payload(col("payload"), media_type, concat_ws(",", *encodings)).alias(
            "page"
        ),
    )
    problem = (
        when(
            col("is_short")
            | warc.get_header_field("warc", "WARC-Truncated").isNotNull(),
            "truncated",
        )
        .when(
            _has_digest_mismatch("block") | _has_digest_mismatch("payload"),
            "digest_mismatch",
        )
        .when(col("http").isNull(), "not_http")
        .otherwise(col("page.problem"))
    )

    def build_record_id(record_type: str) -> Column:
        return warc.record_id(concat_ws(" ", lit(record_type), "block_sha1", "warc"))

    return parsed.select("*", "page.text", "page.title", "page.links").withColumns(
        {
            "problem": problem,
            "source_digest": coalesce(
                "payload_stated", warc.format_sha1_digest("payload_sha1")
            ),
            "metadata_id": build_record_id(METADATA),
            "conversion_id": when(
                col("page.text").isNotNull(), build_record_id(CONVERSION)
            ),
        }
    )


def _has_digest_mismatch(part: str) -> Column:
    """Check whether the declared block or payload digest is an incorrect SHA-1 (base32 or hex)."""
    declared = lower(f"{part}_stated")
    actual = col(f"{part}_sha1")
    valid_digests = lower(warc.format_sha1_digest(actual)), concat(lit("sha1:"), actual)
    return declared.startswith("sha1:") & ~declared.isin(*valid_digests)


def _build_metadata_json() -> Column:
    status_line = regexp_extract("http", r"\A[^\r\n]*", 0)
    return to_json(
        struct(
            col("refers_to").alias("response_id"),
            "conversion_id",
            "problem",
            warc.parse_header_fields("warc").alias("warc_headers"),
            status_line.alias("status_line"),
            split_part(status_line, lit(" "), lit(2)).try_cast("int").alias("status"),
            warc.parse_header_fields("http").alias("http_headers"),
            coalesce("block_stated", warc.format_sha1_digest("block_sha1")).alias(
                "block_digest"
            ),
            col("source_digest").alias("payload_digest"),
            "payload_length",
            "title",
            "links",
        )
    )
