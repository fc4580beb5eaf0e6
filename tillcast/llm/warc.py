"""Read WARC web archives (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.llm.frames import once

HEADER_TERMINATOR = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
BATCH_BYTES = 8 << 20

URL_PATTERN = r"(?s)^(?:([a-zA-Z][a-zA-Z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(utm_\w+|gclid|fbclid|msclkid|jsessionid|phpsessid)(=|$)"
)


def split_archive(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped archive. Raises ``ValueError`` on reaching corrupt data."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            header_lines = [line]
            while line.strip():
                header_lines.append(line := stream.readline())
            length_match = CONTENT_LENGTH_PATTERN.search(b"".join(header_lines))
            if not header_lines[0].startswith(b"WARC/") or not length_match:
                raise ValueError("no WARC header where a record should start")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise ValueError("the last record is cut off")
            yield b"".join([*header_lines, block, HEADER_TERMINATOR.encode()])
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"damaged compression: {error}") from error


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives under ``path`` into one row per ``record``, with its ``file``. Each task reads whole files.

    A corrupt file yields the records before the corruption, followed by a row with a null record and an ``error``.
    """
    schema = pa.schema(
        {"file": pa.string(), "record": pa.binary(), "error": pa.string()}
    )

    def batch_records(file: str, content: bytes) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        try:
            for record in split_archive(content):
                rows.append({"file": file, "record": record})
                if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except ValueError as error:
            rows.append({"file": file, "error": str(error)})
        yield pa.RecordBatch.from_pylist(rows, schema)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                yield from batch_records(file.as_py(), content.as_py())

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(split_files, "file string, record binary, error string")


def _extract_header_block(message_col: str) -> Column:
    """Return a binary message up to its first blank line, preserving the raw bytes."""
    return F.substring_index(F.col(message_col).cast("string"), HEADER_TERMINATOR, 1)


def _extract_body(message_col: str, header_col: str, length: Column) -> Column:
    return F.substring(
        F.col(message_col),
        F.octet_length(header_col) + len(HEADER_TERMINATOR) + 1,
        length,
    )


def _parse_headers(header_col: str) -> Column:
    """Parse the headers after the start line into an ordered array of lowercase ``name`` and ``value`` structs."""
    lines = F.split(
        F.regexp_replace(F.make_valid_utf8(header_col), r"\r\n[ \t]+", " "), "\n"
    )

    def parse_line(line: Column) -> Column:
        value = F.substr(line, F.instr(line, ":") + 1)
        name = F.lower(F.substring_index(line, ":", 1))
        return F.struct(
            name.alias("name"), F.btrim(value, F.lit(" \t\r")).alias("value")
        )

    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def header(headers: ColumnOrName, name: str) -> Column:
    """Return the first value of the header with the given lowercase name, or null if it is absent."""
    return F.get(F.filter(headers, lambda entry: entry["name"] == name), 0)["value"]


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into one column per field. All other input columns are dropped.

    The output has ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``refers_to``,
    ``payload_digest``, ``etag``, ``truncated``, ``status``, ``headers`` and ``payload``. The last three come from
    the record's HTTP response; for other records, the payload is the whole content block. Missing or malformed
    values become null, and each input row produces exactly one output row.
    """
    warc_df = records_df.select("record", _extract_header_block("record").alias("head"))
    # Using a generator (explode) parses the headers only once, however many predicates on them are pushed down.
    fields_df = warc_df.select(
        "*", F.explode(F.array(_parse_headers("head"))).alias("fields")
    )

    def get_field(name: str) -> Column:
        return F.when(F.col("head").startswith("WARC/"), header("fields", name))

    blocks_df = fields_df.select(
        get_field("warc-record-id").alias("record_id"),
        F.lower(get_field("warc-type")).alias("record_type"),
        F.btrim(get_field("warc-target-uri"), F.lit("<>")).alias("url"),
        get_field("warc-date").try_cast("timestamp").alias("captured_at"),
        F.btrim(get_field("warc-profile"), F.lit("<>")).alias("profile"),
        get_field("warc-refers-to").alias("refers_to"),
        get_field("warc-payload-digest").alias("payload_digest"),
        get_field("warc-etag").alias("etag"),
        get_field("warc-truncated").isNotNull().alias("truncated"),
        _extract_body(
            "record", "head", get_field("content-length").try_cast("int")
        ).alias("block"),
    )
    is_http = F.col("block").startswith(F.lit(b"HTTP/"))
    http_df = blocks_df.withColumn(
        "head", F.when(is_http, _extract_header_block("block"))
    )
    http_columns = {
        "status": F.regexp_extract(
            F.make_valid_utf8("head"), r"^\S+ +(\d{3})", 1
        ).try_cast("int"),
        "headers": _parse_headers("head"),
        "payload": F.when(
            is_http, _extract_body("block", "head", F.octet_length("block"))
        ).otherwise(F.col("block")),
    }
    return http_df.withColumns(http_columns).drop("block", "head")


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL into its archive lookup key. Returns null for a null or blank URL.

    Strips the http or https scheme, user info, ``www.``, default ports, the fragment and tracking parameters. The
    host is lowercased, an empty path becomes ``/``, and the remaining query parameters are sorted.
    """

    def canonicalize(text: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(text, URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        scheme_prefix = F.when(
            ~F.lower(scheme).isin("", "http", "https"),
            F.concat(F.lower(scheme), F.lit("://")),
        )
        normalized_host = F.regexp_replace(F.lower(host), r"^www\.|\.?(:80|:443)?$", "")
        params = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        )
        base_url = F.concat_ws(
            "", scheme_prefix, normalized_host, F.lit("/"), F.substr(path, F.lit(2))
        )
        full_url = F.concat_ws("?", base_url, F.array_join(F.sort_array(params), "&"))
        return F.when(text != "", F.rtrim(full_url, F.lit("?")))

    return once(F.trim(url), canonicalize)
