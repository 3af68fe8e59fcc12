"""Write deduplicated web archives, read archives, and resolve their revisit records.

Only headers are shuffled by payload digest. Each digest is first reduced to its original record
map-side, and heavily skewed digests are salted when the original is joined back.
"""

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.columns import as_column
from riskloom.llm.buffers import BATCH_BYTES, rebatch_by_size
from riskloom.llm.warc_format import (
    PAGE_ID_FIELD,
    compute_digest,
    format_record,
    parse_records,
)
from riskloom.operators.relational import join_rollup_salted, broadcast_if_small
from riskloom.sources.storage import (
    join_path,
    list_folder,
    materialize,
    move,
    write_table,
)

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, date string, url string, page_id long, "
    "refers_to_record string, payload_digest string, intact boolean, payload_bytes long, payload binary"
)

_MEMBER_BYTES = 8 << 20
_TYPICAL_HEADER_BYTES = 512


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record independently, as random-access readers expect, and drop the final byte.

    Spark's text writer provides file system support and a safe commit protocol, but always appends a
    line separator. A gzip member under 16 MiB ends in a zero byte, so a zero separator restores it.
    """
    offsets = range(0, len(record), _MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[offset : offset + _MEMBER_BYTES], level, mtime=0)
        for offset in offsets
    )[:-1]


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_file: int = 20_000,
    compression_level: int = 3,
) -> None:
    """Write one record per page, with newly generated headers, to ``.warc.gz`` files under ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then
    URL) is the response and the others are revisits of it. Smaller payloads are always responses. A
    null payload is treated as empty, a null URL becomes ``about:blank``, and a null id sorts lowest.
    Rows with identical id, URL and payload are written as copies of the same record. Empty input
    produces no records.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    record_hash = md5(
        to_json(struct("page_id", "url", "digest", lit(date).alias("date")))
    )
    records = (
        pages.select(
            as_column(id_column).cast("long").alias("page_id"),
            make_valid_utf8(as_column(url_column)).alias("url"),
            coalesce(as_column(payload_column).cast("binary"), lit(b"")).alias(
                "payload"
            ),
        )
        .withColumn("digest", sha1("payload"))
        .withColumn(
            "record_id",
            regexp_replace(
                record_hash,
                "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                "<urn:uuid:$1-$2-3$3-8$4-$5>",
            ),
        )
    )
    dedup_candidates = records.where(octet_length("payload") >= min_revisit_bytes)
    headers = materialize(dedup_candidates.drop("payload"), "warc-headers")
    originals = headers.groupBy("digest").agg(
        F.max(struct("page_id", "url", "record_id")).alias("original")
    )
    revisits = join_rollup_salted(headers, "digest", originals, ["record_id"])
    revisits = (
        revisits.where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )

    def serialize_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "payload"):
            members = [
                _compress_record(format_record(**row, date=date), compression_level)
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    with_originals = records.drop("digest").join(
        broadcast_if_small(revisits), "record_id", "left"
    )
    members = with_originals.mapInArrow(serialize_records, "member binary").select(
        col("member").cast("string")
    )
    write_table(
        members,
        path,
        "text",
        lineSep="\0",
        compression="none",
        maxRecordsPerFile=records_per_file,
    )
    for file in list_folder(pages.sparkSession, path):
        if file.endswith(".txt"):
            move(
                pages.sparkSession,
                join_path(path, file),
                join_path(path, file.removesuffix(".txt") + ".warc.gz"),
            )


def _record_to_row(
    archive_path: str, fields: dict[str, str], payload: bytes, payloads: bool
) -> dict:
    is_revisit = fields.get("warc-type") == "revisit"
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    actual_digest = None if is_revisit else compute_digest(payload)
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return {
        "archive": archive_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if page_id else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": declared_digest.upper() or actual_digest,
        "intact": (
            declared_digest.upper() == actual_digest
            if actual_digest and algorithm.lower() == "sha1"
            else None
        ),
        "payload_bytes": None if is_revisit else len(payload),
        "payload": payload if payloads and not is_revisit else None,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record.

    A revisit has no payload until it is resolved, and ``intact`` indicates whether a payload matches
    the SHA-1 in its header. A task loads a whole file as stored, so each file must be under 2 GB.
    A truncated or malformed file fails the job with an error that names the file.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_file(archive_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for fields, payload in parse_records(content):
            rows.append(_record_to_row(archive_path, fields, payload, payloads))
            buffered_bytes += len(payload) + _TYPICAL_HEADER_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                try:
                    yield from parse_file(archive_path, content.as_py())
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"{archive_path} is not a sound archive: {error}"
                    ) from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(path))
    )
    return files.select("path", "content").mapInArrow(parse_batches, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, filling each revisit's payload from the response with the same digest.

    ``refers_to`` is that response's ``page_id``; if several match, the largest id is used. It is null
    for responses. For a revisit whose original is missing, it is null along with the payload and size.
    """
    records = materialize(
        records.where(col("record_type").isin("response", "revisit")), "warc-records"
    )
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisit_digests = broadcast_if_small(revisits.select("payload_digest").distinct())
    originals = (
        responses.join(revisit_digests, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(
            F.max(
                struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
            ).alias("original")
        )
        .select("payload_digest", "original.*")
    )
    resolved = join_rollup_salted(
        revisits.drop("payload_bytes", "payload"),
        "payload_digest",
        originals,
        ["record_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
