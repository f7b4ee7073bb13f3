"""Vector search and web archives against brute force and round trips."""

import hashlib
import math
import random

from playmart.llm.vector_search import top_k
from playmart.llm.warc import look_up, read_records, url_key, write_archives
from playmart.session import work_dir


def test_search_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 0.2), 2) for _ in range(24)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(40)] + [rows[0], rows[50], rows[50]]
    odd = [(None, rows[1][1]), (900, None), (950, []), (1000, [float("nan")] * 24), (1001, [None] * 24),
           (1002, [float("inf")] + [0.0] * 23), (1050, [0.5, 0.25]), (1051, [0.5, 0.5]), (1100, [1.0]),
           # Components beyond 32 bits, and scores that differ in digits a double doesn't hold.
           *[(1150 + i, [1e7, 3.0 + i % 3, -2.0e6]) for i in range(9)]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    used = [(i, [math.floor(256 * x) for x in v]) for i, v in
            [(r.vec_id, r.embedding) for r in frame.collect()]
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (query, wanted) in enumerate(used):
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(wanted, v)), i) for k, (i, v) in enumerate(used) if k != at and len(v) == len(wanted))
            expected += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, top_k(frame, "id % 50 = 0").collect())) == sorted(expected)
    assert top_k(frame.limit(0), "id % 50 = 0").count() == 0


def test_archives_round_trip(spark):
    long, other = "<p>" + "ä" * 600, "<i>" + "b" * 999
    html = [long, "short", None, long, other, "short", long, ""]
    urls = ["http://www.Example.org/a?x=1", "https://example.org:8080/", None, "http://example.org/a?x=1", "http://b.example.org",
            "http://user@example.org/a b\r\n#f", "http://example.net?q", ""]
    rows = [(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))] + [(None, "http://c.org/", long, "x"), (4, "http://b.example.org", other, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    folder = work_dir(spark, "test_archives")
    write_archives(pages, folder)
    found = read_records(look_up(pages, folder)).collect()
    key = lambda r: tuple(map(str, r))
    expected = []
    for page_id, _, text, _ in rows:
        payload = (text or "").encode()
        original = 6 if text == long and page_id is not None and page_id != 6 else None
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if original else "response", original,
                         None if original else payload))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=key) == sorted(expected, key=key)
    one = spark.createDataFrame([("HTTPS://EXAMPLE.org/a?x=1",), ("http://unknown.org/",)], "url string")
    assert sorted(r.page_id for r in look_up(one, folder).collect()) == [0, 3]
    write_archives(pages.limit(0), f"{folder}/none")
    assert read_records(look_up(pages, f"{folder}/none")).count() == 0


def test_keys_put_a_site_side_by_side():
    keys = sorted(map(url_key, ["http://b.org/", "http://a.b.org/z", "http://c.org", "https://www.b.org/a"]))
    assert keys == ["org,b)/", "org,b)/a", "org,b,a)/z", "org,c)/"]
