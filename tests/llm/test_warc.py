"""Archives are read back as written, and are the same files whatever the cluster does."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os
import random

import pytest

from dryline.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, shard string"


def made_pages(n: int) -> list[tuple]:
    """Made-up pages: copies, empty ones, a long one, and texts that look like parts of an archive."""
    draw = random.Random(5)
    bodies = ["<p>copy</p>", "", None, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "é" * 70_000,
              *(f"<p>{draw.random()}</p>" * draw.randint(1, 40) for _ in range(n))]
    return [(k * 3, f"http://example.org/{k}\r\nX: y" if k % 7 else None,
             bodies[0] if k % 3 == 0 else draw.choice(bodies), "x", "x") for k in range(n)]


def sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip(spark, scratch_dir, monkeypatch, least):
    monkeypatch.setattr(warc, "SHARD_PAGES", 40)
    pages = made_pages(300)
    frame = spark.createDataFrame(random.Random(1).sample(pages, len(pages)), SCHEMA)
    manifest = warc.write_archive(frame, f"{scratch_dir}/archive", least, file_bytes=2000).collect()
    found = {r.page_id: r for r in warc.read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert len(found) == len(pages) == sum(f.n_records for f in manifest)
    first: dict[str, int] = {}
    for page_id, _, html, *_ in pages:
        first.setdefault(html or "", page_id)
    for page_id, url, html, *_ in pages:
        row, payload = found[page_id], (html or "").encode()
        copy = first[html or ""] != page_id and len(payload) >= least
        assert (row.record_type, row.refers_to) == (("revisit", first[html or ""]) if copy else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), sha1(html))
        assert row.payload is None if copy else bytes(row.payload) == payload
        assert row.url == (url and url.replace("\r\n", "%0D%0A"))
    files = sorted(glob.glob(f"{scratch_dir}/archive/*"))
    assert [os.path.basename(f) for f in files] == ["manifest", *sorted(f.file for f in manifest)]
    assert len(manifest) > 8
    for file in manifest:
        data = open(f"{scratch_dir}/archive/{file.file}", "rb").read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (file.n_bytes, file.sha256)
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")

    again = warc.write_archive(frame.repartition(3), f"{scratch_dir}/again", least, file_bytes=2000)
    assert sorted(again.collect()) == sorted(manifest)
    with pytest.raises(FileExistsError):
        warc.write_archive(frame, f"{scratch_dir}/archive")


def test_repeated_rows_and_rows_without_id(spark, scratch_dir):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "c", "x"), (2, "c", "x"), (None, "d", "x"), (None, "e", "y"),
            (None, "f", "y"), (1, "g", "z")]
    frame = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    warc.write_archive(frame, f"{scratch_dir}/archive")
    found = warc.read_archive(spark, f"{scratch_dir}/archive").collect()
    assert sorted((r.url, r.page_id, r.record_type, r.refers_to) for r in found) == [
        ("a", 1, "response", None), ("b", 1, "revisit", 1), ("c", 2, "revisit", 1), ("c", 2, "revisit", 1),
        ("d", None, "revisit", 1), ("e", None, "response", None), ("f", None, "revisit", None),
        ("g", 1, "response", None)]
    assert len({r.record_id for r in found}) == len(found)


def test_no_pages(spark, scratch_dir):
    empty = spark.createDataFrame([], SCHEMA)
    assert warc.write_archive(empty, f"{scratch_dir}/archive").count() == 0
    assert warc.read_archive(spark, f"{scratch_dir}/archive").count() == 0
