"""ARC files of both versions, converted and read back. The pages are made up."""

import gzip

from newslens.llm import archives
from tests.llm import plain


def arc(version, pages):
    rest = " 200 - - 0 -" if version == "2" else ""
    block = f"{version} 0 test\nURL IP-address\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain{rest} {len(block)}\n".encode() + block + b"\n"
    for number, url, payload in pages:
        body = f"HTTP/1.0 200 OK\r\nX-Page-Id: {number}\r\n\r\n".encode() + payload
        out += f"{url} 1.2.3.4 20200102030405 text/html{rest} {len(body)}\n".encode() + body + b"\n"
    return out


def test_round_trip(spark, tmp_path):
    same = "é\r\n\r\nWARC/1.1\r\n".encode() * 3
    first = [(5, "http://a/x y", same), (6, "http://b", b""), (7, "http://c", b"\x00\xff\n\n")]
    second = [(2, "http://d", same), (9, "http://e", b"")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(arc("1", first))
    (tmp_path / "arc/2.arc.gz").write_bytes(gzip.compress(arc("2", second)))
    archives.arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = {r.target_uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == 5 and all(r.intact for r in rows.values())
    for _, url, payload in first + second:
        assert (rows[url].payload_bytes, rows[url].payload_digest) == (len(payload), plain.base32_sha1(payload))
        assert rows[url].date == "2020-01-02T03:04:05Z"
    assert {u for u, r in rows.items() if r.record_type == "revisit"} == {"http://a/x y", "http://e"}
    assert rows["http://a/x y"].refers_to == rows["http://d"].record_id
