"""Web archives and their merged index, on invented pages."""

from __future__ import annotations

import random
from hashlib import sha256

from tillroll.llm import warc


def test_index_of_archived_pages(spark, tmp_path):
    long, other = "<p>ä</p>\r\n\r\n" * 20, "<b>WARC/1.1\r\n</b>" * 20
    rows = [
        (5, "http://www.b.example/x?q=1", long), (3, "https://a.example/", long), (9, None, long), (4, "http://[bad", other),
        (6, "http://b.example/x y\n", "short"), (7, "http://b.example/", "short"), (8, "http://b.example/", None), (None, "http://c.example", other),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    found = warc.archive_pages(pages.repartition(3), str(tmp_path / "all")).collect()
    firsts = {long: 3, other: 4}
    wanted = set()
    for page, _, html in rows:
        payload, first = (html or "").encode(), firsts.get(html)
        again = None if page is None or first in (None, page) else first
        wanted.add((page, len(payload), sha256(payload).hexdigest(), "revisit" if again else "response", again))
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found} == wanted
    keys = [(r["url_key"], r["captured_at"]) for r in found]
    assert len(found) == len(rows) and keys == sorted(keys)
    assert warc.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_runs_merge_in_order():
    pick = random.Random(4)
    for count in range(1, 12):
        runs = [sorted(pick.randrange(50) for _ in range(pick.randrange(1, 9))) for _ in range(count)]
        assert [runs[run][place] for run, place in warc.merge_runs(runs)] == sorted(sum(runs, []))
