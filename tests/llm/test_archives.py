import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
from groundtrack.llm import archives
from groundtrack.session import fresh_dir


def test_archives_give_pages_back(spark):
    # Made-up pages: null, empty, repeated and very long ones, addresses that could break a header, and a repeated id.
    long = "<p>ü" * 300_000
    pages = [(1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/x y\r\nWARC-Type: fake", "<p>one</p>"), (3, None, None), (4, "", ""),
             (5, "http://ä.example", long), (6, "http://b.example", "WARC/1.1\r\n\r\nPK\x05\x06"), (7, "u", "<p>one</p>"), (7, "u", "<p>one</p>"), (None, "u", "<p>one</p>"),
             (None, "u", "alone")]
    table = spark.createDataFrame([(*x, "x") for x in pages], "page_id long, url string, html string, payload string").repartition(3)
    written = archives.write_archives(table, fresh_dir(spark, "archives"), most_bytes=100)
    assert written.agg({"records": "sum"}).first()[0] == len(pages) and written.count() > 3
    records = archives.read_archives(written, payloads=True).collect()
    found = sorted((x["record_id"], x["record_type"], x["refers_to"] or "", x["payload_bytes"], x["payload_digest"]) for x in records)

    def line(page_id, html, refers_to=None):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        return (f"urn:page:{page_id or ''}", "revisit" if refers_to else "response", f"urn:page:{refers_to}" if refers_to else "", len(data), digest)

    keepers = {1: 7, 2: 7, 3: 4}
    wanted = [line(i, html, keepers.get(i) or (7 if i is None and html != "alone" else None)) for i, _, html in pages]
    assert found == sorted(wanted)
    assert {x["payload"].decode() for x in records if x["record_type"] == "response"} == {"<p>one</p>", "", long, pages[5][2], "alone"}
    assert {x["url"] for x in records if x["record_id"] == "urn:page:2"} == {"http://a.example/x%20y%0D%0AWARC-Type:%20fake"}
    short = archives.read_archives(archives.write_archives(table, fresh_dir(spark, "archives"), least_bytes=1))
    assert short.where("record_type = 'revisit' and payload_bytes = 0").count() == 0
    assert archives.read_archives(archives.write_archives(table.limit(0), fresh_dir(spark, "archives"))).count() == 0


def test_full_archives_leave_no_page_out(spark):
    """One task fills several archives of several records each."""
    pages = spark.range(100).selectExpr("id as page_id", "concat('http://a.example/', id) as url", "concat('page ', id) as html").coalesce(1)
    written = archives.write_archives(pages, fresh_dir(spark, "archives"), most_bytes=2_000)
    found = written.collect()
    assert len(found) > 3 and max(x["records"] for x in found) > 1 and sum(x["records"] for x in found) == 100
    assert {x["record_id"] for x in archives.read_archives(written).collect()} == {f"urn:page:{i}" for i in range(100)}


def test_archives_open_in_other_tools(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"page {i}") for i in range(20)], "page_id long, url string, html string").coalesce(1)
    path = archives.write_archives(pages, fresh_dir(spark, "archives")).first()["path"]
    with zipfile.ZipFile(path.removeprefix("file:")) as file:
        assert file.testzip() is None
        assert gzip.decompress(file.read(archives.WARC_MEMBER)).count(b"WARC-Type: response") == 20
        assert len(file.read(archives.INDEX_MEMBER).splitlines()) == 20


def test_directories_with_large_values():
    """A large directory (ZIP64), members with comments, and a compressed member that cannot be read by range."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        with file.open("archive/a.warc", "w", force_zip64=True) as member:
            member.write(b"first")
        info = zipfile.ZipInfo("indexes/ü.cdx")
        info.comment = b"a comment"
        file.writestr(info, b"second")
        file.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        file.comment = b"the end"
        before, zipfile.ZIP64_LIMIT = zipfile.ZIP64_LIMIT, 50
        try:
            file.close()
        finally:
            zipfile.ZIP64_LIMIT = before
    content = data.getvalue()
    assert b"PK\x06\x06" in content and b"PK\x06\x07" in content
    members = archives.archive_members(pa.PythonFile(io.BytesIO(content), "r"), len(content))
    assert {name: content[at: at + size] for name, (at, size) in members.items()} == {"archive/a.warc": b"first", "indexes/ü.cdx": b"second"}
