import base64
import gzip
import hashlib
import io
import random

from tidemark.llm import warc
from tidemark.llm.warc import pack_page, read_archives, read_records, write_archives

DATE = "2024-01-01T00:00:00Z"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2_000)
    rng = random.Random(2)
    html = ["<p>one</p>", "", None, "é\r\n\r\n😀", "WARC/1.1\r\n\r\n", "long " * 200_000] + [f"<p>{rng.random()}</p>" for _ in range(60)]
    urls = ["http://a.example/", None, "", "http://é.example/a b\r\nX-Other: 1"]
    rows = [(i, rng.choice(urls), rng.choice(html), "x") for i in rng.sample(range(-50, 950), 300)]
    rows += [(None, None, "<p>one</p>", "x"), (None, None, "no key", "x")]
    df = spark.createDataFrame(rows, "id long, url string, html string, first string").repartition(3)
    archives = write_archives(df, "id", "url", "html", str(tmp_path / "archives"))
    assert archives.count() > 3 and archives.selectExpr("sum(records)").first()[0] == len(rows)

    first = {}
    for i, _, h, _ in rows:
        if i is not None:
            first[h or ""] = min(i, first.get(h or "", i))
    want = []
    for i, url, h, _ in rows:
        body, f = (h or "").encode(), first.get(h or "")
        later = f is not None and (i is None or i > f)
        link = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        want.append((None if i is None else str(i), link or None, len(body), digest(body), "revisit" if later else "response",
                     str(f) if later else None, None if later else body, None))
    out = [r for r in read_archives(archives).collect() if r["record_type"] != "warcinfo"]
    got = [(r["key"], r["url"] or None, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
            None if r["payload"] is None else bytes(r["payload"]), r["problem"]) for r in out]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")], "id int, url string, html string")
    out = read_archives(write_archives(df, "id", "url", "html", str(tmp_path / "a"), revisit_bytes=4), payloads=False)
    assert {r["key"]: r["refers_to"] for r in out.where("key is not null and record_type <> 'warcinfo'").collect()} == {"1": None, "2": None, "3": None, "4": "3"}


def test_members_are_plain_gzip_with_one_record_each():
    packed = pack_page("1", "u", b"body", None, DATE)
    text = gzip.decompress(packed)
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"\r\n\r\nbody\r\n\r\n")
    assert [r["payload"] for r in read_records(io.BytesIO(packed * 3))] == [b"body"] * 3


def test_damage_is_reported():
    good, other = pack_page("1", "u", b"body" * 100, None, DATE), pack_page("2", "u", b"next", None, DATE)
    problems = lambda data: [r["problem"] for r in read_records(io.BytesIO(data))]
    assert problems(good + other[:-9]) == [None, "the archive breaks off within a record"]
    assert problems(good + b"not gzip")[0] is None and problems(good + b"not gzip")[1]
    changed = gzip.compress(gzip.decompress(good).replace(b"bodybody", b"bodyBODY", 1))
    assert problems(changed + other) == ["wrong block and payload digest", None]
    longer = gzip.compress(gzip.decompress(good) + b"more")
    assert problems(longer + other) == ["a record's length differs from the stated one"]
    assert problems(b"") == []


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "id int, url string, html string")
    assert read_archives(write_archives(none, "id", "url", "html", str(tmp_path / "a"))).count() == 0
