"""Archives of made-up pages: exact round trips, equal files on every run, and writes that stop halfway."""

import gzip
import hashlib
import tempfile
from pathlib import Path

import pytest

from seriesops.llm import warc

PAGES = "page_id long, url string, html string, id long, digest string"


@pytest.fixture(scope="module")
def pages():
    """Invented pages: copies of long and short payloads, nulls, repeated rows, and headers inside the text."""
    body = lambda i: f"<p>{i}</p>\r\n\r\nWARC/1.1\r\né" + "text " * (i % 7 * 80)
    rows = [(i * 10, f"https://example.com/{i} a\n", body(i % 40 if i % 3 else 6)) for i in range(200)]
    rows += [(5000, None, None), (5001, "x", ""), (None, "y", body(6)), (7, "z", "w" * 999), (8, "z", "w" * 999), (9, "z", "v" * 3_000_000), (70, *rows[7][1:]), (70, *rows[7][1:])]
    return [(*r, 1, "other") for r in rows]


def archive(spark, pages, **settings):
    folder = "file://" + tempfile.mkdtemp(prefix="archives-") + "/new"
    return folder, warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(5), folder, **settings)


def test_pages_come_back_from_their_archives(spark, pages):
    folder, files = archive(spark, pages, shards=4, file_bytes=4_000)
    got = sorted((-1 if r["id"] is None else r["id"], r["url"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in warc.read_archives(spark, folder).collect())
    last = {}
    for key, _, html, *_ in pages:
        last[html] = max(last.get(html, -1), -1 if key is None else key)
    want = []
    for key, url, html, *_ in pages:
        data = (html or "").encode()
        first = last[html] if len(data) >= 1000 and key is not None and last[html] != key else None
        kept = None if first is not None else data
        want.append((-1 if key is None else key, url and url.replace(" ", "%20").replace("\n", "%0A"), "response" if first is None else "revisit", len(data), hashlib.sha1(data).hexdigest(), first, kept))
    key = lambda r: tuple((x is None, x) for x in r[:6])
    assert (sorted(got, key=key) == sorted(want, key=key)) and sum(r[2] == "revisit" for r in want) > 50
    listed = sorted(files.collect(), key=lambda r: r["file"])
    assert len(listed) > 8 and sum(r["records"] for r in listed) == len(pages)
    spans = [(r["first_id"], r["last_id"]) for r in listed if r["first_id"] is not None]
    assert all(a <= b for a, b in spans) and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_same_pages_give_same_files(spark, pages):
    runs = [archive(spark, rows, shards=3) for rows in (pages, pages[::-1])]
    assert len({tuple(sorted(map(tuple, files.collect()))) for _, files in runs}) == 1
    for folder, files in runs:
        for r in files.collect():
            data = (Path(folder.removeprefix("file://")) / "archive" / r["file"]).read_bytes()
            assert hashlib.sha256(data).hexdigest() == r["sha256"] and gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_unlisted_files_are_not_read(spark, pages):
    folder, _ = archive(spark, pages[:9], shards=2)
    stray = Path(folder.removeprefix("file://")) / "archive" / "pages-000009-00000.warc.gz"
    stray.write_bytes(b"left by a task that was lost")
    assert warc.read_archives(spark, folder).count() == 9
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame(pages, PAGES), folder)


def test_no_pages_give_no_archives(spark):
    folder, files = archive(spark, [])
    assert files.count() == 0 and warc.read_archives(spark, folder).count() == 0
