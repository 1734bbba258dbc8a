import hashlib

import pytest

from claimflow.llm.archives import arc_records, convert_archives


def arc(version: int, pages: list[tuple[int | None, bytes]]) -> bytes:
    """An ARC file made up for the test; its pages share one URL with a space in it."""
    head = b"%d 0 test\nURL ...\n" % version
    parts = [b"filedesc://test.arc 0.0.0.0 20240101000000 text/plain %d\n%s\n" % (len(head), head)]
    for key, payload in pages:
        body = b"HTTP/1.1 200 OK\r\n" + (b"X-Record-Key: %d\r\n" % key if key is not None else b"") + b"A: b\r\n\r\n" + payload
        more = b" 200 - - 0 test.arc" if version == 2 else b""
        parts.append(b"http://a.example/x y 192.0.2.1 20240203040506 text/html%s %d\n%s\n" % (more, len(body), body))
    return b"".join(parts)


def test_conversion(spark):
    long, other = b"a\r\n\r\nWARC/1.1\r\n\xff" * 100, b"z" * 1000
    files = [arc(1, [(1, long), (2, b""), (3, b"short"), (4, other)]), arc(2, [(9, long), (5, b"short"), (None, long)]), b"", None]
    found = convert_archives(spark.createDataFrame([(f,) for f in files], "content binary")).collect()
    sha = lambda payload: hashlib.sha1(payload).hexdigest()
    assert {(r.key, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == {
        (1, "revisit", len(long), sha(long), 9),
        (9, "response", len(long), sha(long), None),
        (None, "revisit", len(long), sha(long), 9),
        (2, "response", 0, sha(b""), None),
        (3, "response", 5, sha(b"short"), None),
        (5, "response", 5, sha(b"short"), None),
        (4, "response", 1000, sha(other), None),
    }
    assert {r.url for r in found} == {"http://a.example/x y"}


def test_wrong_length_is_an_error():
    with pytest.raises(ValueError, match="length"):
        list(arc_records(arc(1, [(1, b"x" * 50)])[:-20]))
