"""Pages through archives and back."""

import gzip
import hashlib

from basketlens.llm import warc


def test_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a/", long), (7, None, long), (3, "http://b/ \r\nx", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (8, "u", "a\r\n\r\nWARC/1.1\r\n\r\n" * 99), (None, "u", "x")]
    rows = warc.records(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    whole = warc.write_archives(rows)
    for row in whole.collect():
        assert gzip.decompress(row.content).startswith(b"WARC/1.1\r\n")
    seekable = warc.normalise(whole)
    for row in seekable.collect():
        assert all(gzip.decompress(row.content[m.offset : m.offset + m.length]).startswith(b"WARC/1.1\r\n") for m in row["index"])
    assert warc.read_records(warc.normalise(seekable)).count() == len(pages)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_records(seekable).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = 7 if page_id in (1, 3) else None
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers)
    assert warc.read_records(warc.normalise(warc.write_archives(rows.limit(0)))).count() == 0
