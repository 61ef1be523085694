"""Archives read back whole, and around damage that the tests make on purpose. Pages are made up."""

import base64
import gzip
import hashlib
from pathlib import Path

from cohort_analytics.llm.archives import read_archives, resolve_revisits, salvage, write_archives

PAGES = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://c d", ""), (5, "u", "é\r\n\r\nWARC/1.0\r\n"),
         (6, "u", "x" * 99_999), (7, "u", "same"), (None, "u", "lost")]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    for least, again in ((0, {1: 7, 2: 7, 3: 4}), (1, {1: 7, 2: 7}), (5, {})):
        write_archives(pages, f"{tmp_path}/{least}", least, records_per_file=3)
        found = {r.page_id: r for r in resolve_revisits(read_archives(spark, f"{tmp_path}/{least}")).collect()}
        assert len(found) == 7
        for i, _, html in PAGES[:-1]:
            assert (found[i].payload_bytes, found[i].payload_digest) == (len((html or "").encode()), digest(html))
            assert found[i].refers_to == again.get(i)
            assert found[i].record_type == ("revisit" if i in again else "response")
            assert i in again or bytes(found[i].payload) == (html or "").encode()
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_archives_are_bounded_in_bytes(spark, tmp_path):
    sizes = [10] * 300 + [2_000] * 30 + [50_000] * 3 + [900_000]
    pages = spark.createDataFrame([(i, "u", str(i % 10) * n) for i, n in enumerate(sizes)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_path}/a", 1 << 30, records_per_file=100, file_bytes=100_000)
    found = read_archives(spark, f"{tmp_path}/a").collect()
    assert sorted(r.payload_bytes for r in found) == sorted(sizes)
    files = {}
    for r in found:
        files.setdefault(r.file, []).append(r.payload_bytes)
    assert all(len(f) == 1 or (len(f) <= 100 and sum(f) <= 100_000) for f in files.values())
    assert len(files) < 20


def test_damage_costs_only_the_damaged_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 20) for i in range(6)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_path}/plain")
    data = next(Path(f"{tmp_path}/plain").glob("part-*")).read_bytes()
    records = [(a, b) for a, b, _, _ in salvage(data)]
    parts = [data[a:b] for a, b in records]
    members = [gzip.compress(p) for p in parts]
    for pieces in (parts, members):
        whole = b"".join(pieces)
        starts = [sum(map(len, pieces[:i])) for i in range(7)]
        assert [(a, b) for a, b, h, _ in salvage(whole) if h] == list(zip(starts, starts[1:]))
        bad = bytearray(whole)
        bad[starts[2] - 40] ^= 1  # inside the second record
        bad[starts[4]] ^= 1  # the first byte of the fifth
        found = list(salvage(bytes(bad[:-9])))  # and a torn end
        assert [(a, b) for a, b, h, _ in found if h is None] == [
            (starts[1], starts[2]), (starts[4], len(whole) - 9)]
        assert [(a, b) for a, b, h, _ in found if h] == [(starts[i], starts[i + 1]) for i in (0, 2, 3)]
    one = gzip.compress(b"".join([*parts[:2], b"damaged", *parts[2:]]))  # all records in one member
    found = list(salvage(one))
    assert [h and h["warc-record-id"] for _, _, h, _ in found] == [
        f"<urn:page:{i}>" if i is not None else None for i in (0, 1, None, 2, 3, 4, 5)]
    assert {(a, b) for a, b, _, _ in found} == {(0, len(one))}
    assert [h for _, _, h, _ in salvage(b"junk")] == [None] and not list(salvage(b""))
