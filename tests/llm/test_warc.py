import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from riskloom.llm import queries
from riskloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import (
    data_folder,
    create_partitioned_df,
    read_rows,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"


def reference_warc_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {}
    for page_id, payload in sorted(
        payloads, key=lambda page: (page[0] is not None, page[0] or 0)
    ):
        max_id_by_payload[payload] = page_id
    return Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("revisit", max_id_by_payload[payload])
            if page_id != max_id_by_payload[payload]
            and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        for page_id, payload in payloads
    )


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip_with_skewed_payloads_and_edge_case_rows(
    spark, many_tasks, tmp_path, least
):
    rows = [
        (
            n,
            f"https://example.com/{n}",
            "<p>hot</p>" if n % 3 == 0 else f"<p>{n % 70}</p>",
        )
        for n in range(200)
    ]
    rows += [
        (300, None, None),
        (301, "https://example.com/é a\r\nWARC-Type: revisit", ""),
        (302, "", "WARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00\r\n\r\n"),
        (303, "https://example.com/long", "0123456789" * 1_800_000),
        (None, "https://example.com/no-id", "<p>hot</p>"),
        rows[0],
        rows[198],
    ]
    path = str(tmp_path / "archives")
    pages_df = with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    write_archives(pages_df, path, min_revisit_bytes=least, records_per_file=50)
    records = resolve_revisits(read_archives(spark, path)).collect()
    summary = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )
    assert summary == reference_warc_records(rows, least)
    assert {r.page_id: bytes(r.payload).decode() for r in records} == {
        n: html or "" for n, _, html in rows
    }
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    assert all(response.intact for response in responses.values())
    assert all(
        responses[r.refers_to_record].page_id == r.refers_to
        for r in records
        if r.record_type == "revisit"
    )


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    rows = [(n, "https://example.com", "<p>same</p>") for n in range(3)]
    write_archives(create_partitioned_df(spark, rows, SCHEMA, 1), tmp_path / "a")
    (archive_path,) = (tmp_path / "a").glob("*.warc.gz")
    remaining, records = archive_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [record[:10] + record[-4:] for record in records] == [
        b"WARC/1.1\r\n\r\n\r\n"
    ] * 3
    assert b"".join(records).count(b"<p>same</p>") == 1


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    # Both archives are synthetic; the second is deliberately truncated.
    orphan_revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nNote: folded\r\n  line\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + orphan_revisit)
    (record,) = resolve_revisits(read_archives(spark, tmp_path)).collect()
    assert (record.payload_digest, record.payload, record.refers_to) == (
        "ABC",
        None,
        None,
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(warcinfo[:-6]))
    with pytest.raises(PythonException, match="cut.warc.gz is not a sound archive"):
        read_archives(spark, tmp_path).collect()


def test_round_trip_with_empty_input(spark, tmp_path):
    write_archives(create_partitioned_df(spark, [], SCHEMA), tmp_path / "none")
    assert resolve_revisits(read_archives(spark, tmp_path / "none")).count() == 0


def test_archived_pages_match_reference(spark):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows("sf0.01", "pages")
    ]
    assert Counter(
        map(tuple, queries.archived_pages(spark, data_folder("sf0.01")).collect())
    ) == reference_warc_records(rows)
