"""Tests for derived WARC records. All archives, including the corrupt ones, are synthetic."""

import gzip
import io
import json
import uuid
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark import TaskContext

from tests.comparison import assert_same_rows
from tests.llm.corpora import make_text, collect_records, with_conflicting_columns
from tickflow.llm.derivatives import derive_records, write_derivatives
from tickflow.llm.warc import open_with_arrow, read_archives, stream_archives

HTML_PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute;</title><script>var t="</p>";</script></head>
<body><!-- <p>hidden --><p>One <b>bo</b>ld &amp; 1 < 2 😀<br>Two
<a title="a > b" HREF='/next?a=1&amp;b=2'>lines</a></body>""".encode()


def sha1_digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def record(
    name: str, block: bytes, *extra_headers: str, kind: str = "response"
) -> bytes:
    headers = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *extra_headers]
    lines = ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def make_response_record(
    name: str, body: bytes, *http_headers: str, stated: str | None = None
) -> bytes:
    block = (
        "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode("latin-1") + body
    )
    warc_headers = [
        "WARC-Date: 2025-03-10T00:00:00Z",
        f"WARC-Target-URI: http://example.org/{name}",
    ]
    return record(
        name,
        block,
        *warc_headers,
        f"WARC-Payload-Digest: {stated or sha1_digest(body)}",
    )


def derive_from_archive(spark, records):
    records_df = spark.createDataFrame([(data,) for data in records], "record binary")
    return derive_records(with_conflicting_columns(records_df))


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    http_headers = [
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2;\r\n\tpath=/",
    ]
    response = make_response_record("page", HTML_PAGE, *http_headers) + b"\r\n\r\n"
    conversion, metadata = collect_records(
        derive_from_archive(spark, [response]).orderBy("record_type")
    )
    assert conversion["content"] == "Café\nOne bold & 1 < 2 😀\nTwo lines"
    for derived in (conversion, metadata):
        warc_headers = dict(
            line.split(": ", 1) for line in derived["head"].split("\r\n")[1:-2]
        )
        assert warc_headers["WARC-Refers-To"] == derived["refers_to"] == "<page>"
        assert warc_headers["WARC-Target-URI"] == "http://example.org/page"
        assert warc_headers["WARC-Date"] == "2025-03-10T00:00:00Z"
        assert warc_headers["WARC-Source-Payload-Digest"] == sha1_digest(HTML_PAGE)
        assert warc_headers["WARC-Block-Digest"] == sha1_digest(
            derived["content"].encode()
        )
        assert int(warc_headers["Content-Length"]) == len(derived["content"].encode())
        assert uuid.UUID(warc_headers["WARC-Record-ID"].strip("<>")).version == 5

    envelope = json.loads(metadata["content"])
    assert envelope["conversion_id"] == conversion["record_id"] != metadata["record_id"]
    assert [header["value"] for header in envelope["http_headers"]][1:] == [
        "a=1",
        "b=2; path=/",
    ]
    assert {"name": "WARC-Type", "value": "response"} in envelope["warc_headers"]
    assert (envelope["status"], envelope["title"]) == (200, "Café")
    assert envelope["links"] == ["/next?a=1&b=2"]


def test_handles_encoded_long_corrupt_and_unsupported_records(spark):
    compressed = gzip.compress(b"<p>packed")
    long_text = make_text("long", 300_000)
    chunked = b"3\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    records = [
        make_response_record(
            "chunked", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            "latin",
            b"<\xe9>",
            "Via: \xe9",
            "Content-Type: text/plain; charset=ISO-8859-1",
        ),
        make_response_record(
            "meta",
            b"<meta charset=latin1>\xe9",
            "Content-Type: text/html; charset=none",
        ),
        make_response_record(
            "long", f"<p>{long_text}<script>{'<a ' * 50_000}".encode()
        ),
        *[make_response_record("empty", b"")] * 2,
        make_response_record(
            "image", b"\x89PNG\xff\r\n\r\n", "Content-Type: image/png"
        ),
        make_response_record("broken", b"not gzip", "Content-Encoding: gzip"),
        make_response_record("altered", b"new", stated=sha1_digest(b"old")),
        make_response_record("other digest", b"text", stated="sha256:00"),
        make_response_record("cut", b"first second")[:-7],
        record("lookup", b"192.0.2.1"),
        record("request", b"GET / HTTP/1.1\r\n\r\n", kind="request"),
        *(b"\xff\xfe", b"", None),
    ]
    expected = [
        ("<chunked>", None, "packed"),
        ("<latin>", None, "<é>"),
        ("<meta>", None, "é"),
        ("<long>", None, long_text),
        *[("<empty>", None, "")] * 2,
        ("<image>", "not_text", None),
        ("<broken>", "undecodable", None),
        ("<altered>", "digest_mismatch", "new"),
        ("<other digest>", None, "text"),
        ("<cut>", "truncated", "first"),
        ("<lookup>", "not_http", None),
    ]
    derived_df = derive_from_archive(spark, records)
    metadata_df = derived_df.filter("record_type = 'metadata'").select(
        "refers_to", "problem"
    )
    assert_same_rows(metadata_df, [row[:2] for row in expected])
    conversions_df = derived_df.filter("record_type = 'conversion'").select(
        "refers_to", "problem", "content"
    )
    assert_same_rows(conversions_df, [row for row in expected if row[2] is not None])


@pytest.mark.parametrize("read", [read_archives, stream_archives])
def test_reads_archives_and_round_trips_derived_records(spark, tmp_path, read):
    responses = [
        make_response_record(str(count), HTML_PAGE + b"\r\n\r\nWARC/1.0\r\n" * count)
        for count in range(4)
    ]
    gzip_members = [gzip.compress(response + b"\r\n\r\n") for response in responses]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(
        b"\r\n\r\nstray bytes\r\n".join(responses[:2])
    )
    (tmp_path / "in/cut.warc.gz").write_bytes(
        b"".join(gzip_members[2:]) + gzip_members[0][:12]
    )
    records_df = read(spark, str(tmp_path / "in"))
    assert_same_rows(
        records_df.select("record"), [(response,) for response in responses]
    )

    derived_df = derive_records(records_df)
    write_derivatives(derived_df, str(tmp_path / "out"))
    expected = [
        ((row["head"] + row["content"]).encode(),)
        for row in collect_records(derived_df)
    ]
    assert len(expected) == 8
    assert_same_rows(read(spark, str(tmp_path / "out")).select("record"), expected)


def test_stream_archives_handles_connection_reset_and_special_characters_in_path(
    spark, tmp_path
):
    class FlakyStream(io.BytesIO):
        def readinto(self, buffer) -> int:
            if self.tell() and TaskContext.get().attemptNumber() == 0:
                raise ConnectionResetError("made-up loss of the connection")
            return super().readinto(buffer)

    def open_flaky_stream(uri: str) -> FlakyStream:
        return FlakyStream(open_with_arrow(uri).read())

    responses = [
        make_response_record(str(seed), make_text(seed, 2000).encode())
        for seed in range(30)
    ]
    (tmp_path / "crawl #1+é 100%.warc.gz").write_bytes(
        b"".join(map(gzip.compress, responses))
    )
    (tmp_path / "empty.warc").touch()
    records_df = stream_archives(spark, str(tmp_path), open_flaky_stream)
    assert_same_rows(
        records_df.select("record"), [(response,) for response in responses]
    )
    assert_same_rows(records_df, read_archives(spark, str(tmp_path)))


def test_empty_input_returns_no_rows(spark):
    assert derive_from_archive(spark, []).isEmpty()
