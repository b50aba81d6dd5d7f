"""Web archives: exact round trip, revisits, and reading single records."""

import tempfile
from hashlib import sha1

from sortfloor.llm import warc

#: Made up for the test: repeated, empty, null, long and non-ASCII pages, and addresses that need quoting.
LONG = "<p>é</p>" * 400
PAGES = [(1, "http://a/1", LONG), (2, "http://a/2", LONG), (7, None, LONG), (3, "http://a/\r\nX: 3", "short"),
         (4, "http://a/4", "short"), (5, "http://a/5", None), (6, "http://a/6", ""), (8, "http://a/8", "\r\n\r\nx" * 90_000),
         (None, "http://a/9", "no id"), (10, "http://a/10", LONG + "!")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, refers_to string")
    index = warc.write_bundles(pages, tempfile.mkdtemp(prefix="warc-"), frame_bytes=5000)
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert len(found) == index.count() == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == sha1(payload).hexdigest()
        revisit = page_id in (1, 2)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (7 if revisit else None)
        assert row["payload"] == (None if revisit else payload)
    assert found[3]["url"] == "http://a/%0D%0AX:%203"
    one = warc.read_records(index.where("page_id = 8")).collect()
    assert len(one) == 1 and bytes(one[0]["payload"]).decode() == PAGES[7][2]


def test_frames_can_be_read_by_any_zstandard_reader(spark):
    import zstandard

    folder = tempfile.mkdtemp(prefix="warc-")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    path = warc.write_bundles(pages, folder, frame_bytes=3000).first()["path"]
    with open(path, "rb") as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as reader:
        assert reader.read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_bundles(pages, tempfile.mkdtemp(prefix="warc-"))).count() == 0
