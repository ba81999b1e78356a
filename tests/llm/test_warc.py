import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lodeworks.llm.warc import ArchiveLayout, read_warc, write_warc
from lodeworks.llm.warc_records import build_page_record, read_records
from lodeworks.sources.tables import SCHEMAS, create_local_table
from tests.llm.corpus import generate_text
from tests.support import rows

SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=10_000, split_bytes=3000)


def make_pages(spark, input_rows):
    return create_local_table(spark, input_rows, SCHEMAS["pages"])


@pytest.fixture(scope="module")
def site():
    rng = random.Random(0)
    return [
        (
            page_id,
            f"https://h{page_id % 3}.example/{page_id % 50}",
            generate_text(rng, 100),
        )
        for page_id in range(200)
    ]


def test_pages_round_trip_through_sorted_files_of_bounded_size(spark, tmp_path, site):
    manifest = sorted(
        write_warc(
            make_pages(spark, site), str(tmp_path / "a b"), SMALL_LAYOUT
        ).collect()
    )
    stored_rows = rows(
        read_warc(spark, str(tmp_path / "a b")), "page_id", "url", "payload"
    )
    assert stored_rows == [(page_id, url, html.encode()) for page_id, url, html in site]

    files = [(tmp_path / "a b" / entry.file).read_bytes() for entry in manifest]
    assert len(files) > len({entry.shard for entry in manifest}) > 1
    assert max(map(len, files)) < SMALL_LAYOUT.file_bytes + 1000
    assert [hashlib.sha256(file).hexdigest() for file in files] == [
        entry.sha256 for entry in manifest
    ]
    assert all(
        gzip.decompress(file).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for file in files
    )
    in_file_order = [
        (record.url, record.page_id) for file in files for record in read_records(file)
    ]
    assert in_file_order == sorted((url, page_id) for page_id, url, _ in site)
    assert not list(tmp_path.glob("*/.*.open"))


def test_output_files_are_independent_of_input_order_and_partitioning(
    spark, tmp_path, site
):
    first = write_warc(make_pages(spark, site), str(tmp_path / "first"), SMALL_LAYOUT)
    second = write_warc(
        make_pages(spark, site[::-1]).repartition(5),
        str(tmp_path / "second"),
        SMALL_LAYOUT,
    )
    assert rows(first) == rows(second)


def test_large_duplicate_payloads_refer_to_max_id_and_edge_case_rows_are_preserved(
    spark, tmp_path, no_broadcast
):
    large = "é" * 500
    small = "x" * 999
    framing = "\r\n\r\nWARC/1.1\r\n\0"
    huge = "y" * 6_000_000
    input_rows = [
        *[(1, "u", large), (9, None, large), (9, None, large), (None, "u", large)],
        *[
            (2, "a b\r\nc", small),
            (3, "", small),
            (4, "u", None),
            (5, "ü", framing),
            (6, "u", huge),
        ],
    ]
    write_warc(
        make_pages(spark, input_rows).withColumn("payload", F.lit(0)),
        str(tmp_path / "out"),
    )
    records = read_warc(spark, str(tmp_path / "out"))
    assert rows(
        records, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "u", "response", None, 1000),
        (1, "u", "revisit", 9, 1000),
        (2, "a%20b%0D%0Ac", "response", None, 999),
        (3, None, "response", None, 999),
        (4, "u", "response", None, 0),
        (5, "ü", "response", None, len(framing)),
        (6, "u", "response", None, len(huge)),
        *[(9, None, "response", None, 1000)] * 2,
    ]
    digest = hashlib.sha1(large.encode()).hexdigest()
    assert rows(records.filter("page_id = 1"), "payload", "payload_digest") == [
        (None, digest)
    ]


def test_reads_only_committed_archives_and_rejects_overwrite(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert rows(write_warc(make_pages(spark, []), str(tmp_path / "out"))) == []
    (tmp_path / "out" / "shard-00000-00000.warc.gz").write_bytes(b"left by a lost task")
    assert rows(read_warc(spark, str(tmp_path / "out"))) == []
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, []), str(tmp_path / "out"))


def test_raises_on_corrupt_record_or_truncated_file(spark, tmp_path):
    # The record and the file are corrupted on purpose.
    record = gzip.decompress(
        build_page_record(1, "u", b"payload", None, ArchiveLayout.date)
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(gzip.compress(record.replace(b"payload", b"paylord"))))

    (entry,) = write_warc(
        make_pages(spark, [(1, "u", "text")]), str(tmp_path / "out")
    ).collect()
    file = tmp_path / "out" / entry.file
    file.write_bytes(file.read_bytes()[:-10])
    with pytest.raises(PythonException, match="shorter than the manifest"):
        read_warc(spark, str(tmp_path / "out")).collect()
