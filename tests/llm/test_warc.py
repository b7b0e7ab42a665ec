import base64
import hashlib

from chirpflow.llm.warc import measured_payloads, payload_digest, read_archive, remove_chunks, write_archive
from chirpflow.session import fresh_dir

PAGES = "page_id long, url string, html string"


def test_round_trip(spark):
    quoted = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    bodies = ["<p>é</p>", "", None, "é🙂" * 60_000, quoted, "\r\nWARC/1.1\r\n" + quoted * 900, "same",
              "same", "same", "0\r\n\r\n", "\n", "WARC/"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x" if i % 3 else None, b)
                                   for i, b in enumerate(bodies)], PAGES)
    folder = fresh_dir(spark, "archive")
    write_archive(pages, folder)
    rows = {r.page_id: r for r in read_archive(spark, folder)
            .withColumn("own", payload_digest("payload")).collect()}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        data, first = (body or "").encode(), [b or "" for b in bodies].index(body or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        r = rows[i]
        assert (r.payload_digest, r.payload_bytes) == (digest, len(data))
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.own == (digest if first == i else None)
        assert first != i or bytes(r.payload) == data


def test_repeated_rows_and_empty_table(spark):
    for rows in ([(1, "u", "a"), (1, "u", "a"), (None, None, "a")], []):
        folder = fresh_dir(spark, "archive")
        write_archive(spark.createDataFrame(rows, PAGES), folder)
        assert read_archive(spark, folder).count() == len(rows)


def test_broken_framing_gives_nothing():
    assert remove_chunks(b"3;x=y\r\nabc\r\n0\r\n\r\n") == b"abc"
    for broken in (b"", b"5\r\nabc", b"zz\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        assert remove_chunks(broken) is None


def test_unreadable_response_has_no_size_or_digest(spark, tmp_path):
    # Made-up records; the framing of the first body is deliberately cut short.
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: {}\r\nPage-ID: {}\r\nPayload-Length: 3\r\n" \
           "WARC-Payload-Digest: sha1:STATED\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    http = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    bodies = [("response", http + "3\r\nab"), ("revisit", http), ("response", http + "2\r\nab\r\n0\r\n\r\n")]
    (tmp_path / "a.warc").write_bytes("".join(
        head.format(kind, i, i, len(b), b) for i, (kind, b) in enumerate(bodies)).encode())
    rows = sorted(measured_payloads(read_archive(spark, str(tmp_path))).collect())
    digest = base64.b32encode(hashlib.sha1(b"ab").digest()).decode()
    assert [(r.payload_bytes, r.payload_digest) for r in rows] == [(None, None), (3, "STATED"), (2, digest)]
