"""Content-addressed storage for WARC records (ISO 28500).

A record consists of a *head* (the raw bytes of its WARC and HTTP headers), a payload and two CRLFs.
The archive stores heads in one table and deduplicated payloads in another, keyed by SHA-256.
Joining the two reconstructs every record byte for byte, while header-only queries never read a
payload.
"""

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.tasks import Batches, Columns, map_batches, to_utf8_bytes
from varve.operators.joins import with_group_totals
from varve.sources.files import Location
from varve.sources.workspace import materialize, releasing_shuffles

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that hold join keys to the pages table.
PAGE_FIELD = "WARC-Page-ID"
REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"
RECORDS_PER_BATCH = 256

# The base32 alphabet used by ``conv``, and the standard RFC 4648 alphabet.
BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class WarcRecords:
    """WARC records split into heads and payloads.

    ``heads`` has one row per record: its ``head``, the content ``address`` of its payload, and
    whether the payload is ``embedded`` in the record or only referenced. ``payloads`` has a
    ``payload`` column, which may contain duplicates.
    """

    heads: DataFrame
    payloads: DataFrame


class WarcArchive:
    """The ``heads`` and ``payloads`` tables under ``path``. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)

    def heads(self) -> DataFrame:
        return self._read("heads", "head binary, address binary, embedded boolean")

    def payloads(self) -> DataFrame:
        return self._read("payloads", "address binary, payload binary")

    def add(self, records: WarcRecords) -> None:
        """Append ``records``, skipping payloads that are already stored.

        Payloads are committed first, so a head never references a missing payload and an
        interrupted call can be retried.
        """
        new_payloads = (
            records.payloads.select(
                content_address(F.col("payload")).alias("address"), "payload"
            )
            .dropDuplicates(["address"])
            .join(self.payloads().select("address"), "address", "left_anti")
        )
        with releasing_shuffles(self._spark):
            for name, df in (("payloads", new_payloads), ("heads", records.heads)):
                df.write.parquet(
                    (self._folder / name).path, "append", compression="zstd"
                )

    def records(self) -> DataFrame:
        """Reconstruct each original ``record``, with its full ``payload`` even for revisits.

        The job fails if a payload is missing or its digest does not match its content address.
        """
        digest_matches = content_address(F.col("payload")).eqNullSafe(F.col("address"))
        error_message = F.concat(F.lit("missing or damaged payload "), F.hex("address"))
        verified = F.when(digest_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        body = F.when(F.col("embedded"), F.col("payload")).otherwise(F.lit(b""))
        return (
            self.heads()
            .join(self.payloads(), "address", "left")
            .withColumn("payload", verified)
            .select(
                F.concat("head", body, F.lit(BLANK_LINE.encode())).alias("record"),
                "payload",
            )
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        table = self._folder / name
        return self._spark.read.schema(schema).parquet(*[table.path] * table.exists())


def pages_to_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 0
) -> WarcRecords:
    """Build one record per ``(page_id, url, html)`` row, dated ``captured_at`` (ISO 8601).

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the smallest id
    becomes a response and the rest become revisits of it. Smaller payloads are always responses.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. CR, LF and
    spaces in URLs are percent-encoded. Null ids sort last, and rows that tie for the smallest id
    are all responses. Other columns are dropped, and empty input produces no records.
    """
    payload = to_utf8_bytes("html")
    uri = F.coalesce("url", F.lit("about:blank"))
    for char in "\r\n ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    page_metadata = pages.select(
        "page_id",
        uri.alias("uri"),
        content_address(payload).alias("address"),
        sha1_base32(payload).alias("digest"),
        F.length(payload).alias("bytes"),
    )
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "uri")
    with_first_page = with_group_totals(
        materialize(page_metadata), ["address"], {"first": (F.min, sort_key)}, "page_id"
    )
    is_response = F.col("page_id").eqNullSafe(F.col("first.page_id")) | (
        F.col("bytes") < min_revisit_bytes
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("bytes"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("first.page_id"), F.col("first.uri")),
        "WARC-Refers-To-Target-URI": F.col("first.uri"),
        "WARC-Refers-To-Date": F.lit(captured_at),
        REFERRED_PAGE_FIELD: F.col("first.page_id"),
    }
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
            "WARC-Record-ID": _record_id(F.col("page_id"), F.col("uri")),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("uri"),
            PAGE_FIELD: F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            **{
                name: F.when(~is_response, value)
                for name, value in revisit_fields.items()
            },
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_response, F.col("bytes")).otherwise(0),
        },
    )
    heads = with_first_page.withColumn("captured_at", F.lit(captured_at)).select(
        F.concat(warc_header, http_header).cast("binary").alias("head"),
        "address",
        is_response.alias("embedded"),
    )
    return WarcRecords(heads, pages.select(payload.alias("payload")))


def split_records(records: DataFrame) -> WarcRecords:
    """Split a binary ``record`` column of complete records of any type into heads and payloads.

    The payload follows the HTTP header, or the WARC header if there is no HTTP header. Revisit
    records have no payload and are stored with an empty one.
    """
    record = F.col("record")
    delimiter_len = len(BLANK_LINE)
    content = F.substr(record, F.lit(1), F.length(record) - delimiter_len)
    has_http = F.lower(get_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    text = content.cast("string")
    headers = F.when(has_http, F.substring_index(text, BLANK_LINE, 2)).otherwise(
        F.substring_index(text, BLANK_LINE, 1)
    )
    head_bytes = F.octet_length(headers) + delimiter_len
    parts = records.select(
        F.substr(content, F.lit(1), head_bytes).alias("head"),
        F.substr(content, head_bytes + 1).alias("payload"),
    )
    heads = parts.select(
        "head",
        content_address(F.col("payload")).alias("address"),
        F.lit(True).alias("embedded"),
    )
    return WarcRecords(heads, parts.select("payload"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. Tasks load files in full."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, _parse_files, "record binary")


def write_files(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write the ``record`` column as gzipped WARC files to a new directory at ``path``."""
    content = F.substr("record", F.lit(1), F.length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    writer = records.select(content).write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE)


def get_header_field(record: Column, name: str) -> Column:
    """Extract a field from a record's WARC header, or null if it is missing or empty."""
    header = F.substring_index(record.cast("string"), BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def sha1_base32(payload: Column) -> Column:
    """Return the base32 SHA-1 digest used by WARC tools. Ten hex digits map to eight in base32."""
    groups = F.transform(
        F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0),
        lambda digits: F.lpad(F.conv(digits, 16, 32), 8, "0"),
    )
    return F.translate(F.array_join(groups, ""), BASE32HEX_DIGITS, BASE32_DIGITS)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _record_id(page_id: Column, uri: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    name = F.concat_ws(
        " ", page_id.cast("string"), uri, "captured_at", F.hex("address")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_files(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for records in batched(
                _parse_records(path, content.as_py()), RECORDS_PER_BATCH
            ):
                yield {"record": records}


def _parse_records(path: str, content: bytes) -> Iterator[bytes]:
    """Split a file into records by ``Content-Length``, since payloads may contain delimiters."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        lines, length = [version], None
        while lines[-1].strip():
            lines.append(stream.readline())
            name, _, value = lines[-1].partition(b":")
            if name.lower() == b"content-length":
                length = int(value) + len(BLANK_LINE)
        block = stream.read(length or 0)
        is_complete = len(block) == length and block.endswith(BLANK_LINE.encode())
        if not version.startswith(b"WARC/") or not is_complete:
            raise ValueError(f"{path}: malformed record before byte {stream.tell()}")
        yield b"".join([*lines, block])
