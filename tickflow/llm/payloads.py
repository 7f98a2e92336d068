"""Extract the text, title and links from HTTP response bodies."""

import codecs
import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bodies that decompress beyond this limit are reported as undecodable to protect task memory.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024

_PARSED_PAYLOAD_TYPE = pa.struct(
    {
        "text": pa.string(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# Unclosed markup matches to the end of the input, so no pattern rescans the same text.
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+(?:>|\Z)"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<(/?[a-zA-Z][^\s/>]*+|[!?])({_ATTRIBUTES})")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)

# Elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = """address article aside blockquote body br dd div dl dt figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section table td th title tr ul"""
_LINE_BREAK_TAGS = {slash + name for name in _BLOCK_TAGS.split() for slash in ("", "/")}


def parse_payload(body: Column, media_type: Column, codings: Column) -> Column:
    """Parse a body into a struct of ``text``, ``title`` and ``links``, or set ``problem`` on failure.

    ``codings`` lists the content and transfer codings in the order in which they were applied.
    """
    return_type = "text string, title string, links array<string>, problem string"
    return arrow_udf(_parse_batch, return_type)(body, media_type, codings)


def _parse_batch(
    bodies: pa.Array, media_types: pa.Array, codings: pa.Array
) -> pa.Array:
    columns = (column.to_pylist() for column in (bodies, media_types, codings))
    return pa.array(list(map(_read, *columns)), _PARSED_PAYLOAD_TYPE)


def _read(body: bytes, media_type: str | None, codings: str) -> dict:
    media_type = (media_type or "text/html").lower()
    is_html = media_type.startswith(("text/html", "application/xhtml"))
    if not is_html and not media_type.startswith("text/plain"):
        return {"problem": "not_text"}
    try:
        for coding in reversed(re.findall(r"[\w-]+", codings.lower())):
            body = _decode_http_coding(coding, body)
    except (ValueError, zlib.error):
        return {"problem": "undecodable"}
    text = _decode_text(body, media_type)
    return _parse_html(text) if is_html else {"text": text}


def _decode_http_coding(coding: str, body: bytes) -> bytes:
    if coding == "identity":
        return body
    if coding == "chunked":
        return _decode_chunked(body)
    if coding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown coding {coding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    decompressed = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError("the body unpacks without end")
    return decompressed


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while offset < len(body):
        start = body.index(b"\r\n", offset) + 2
        size = int(body[offset:start].split(b";")[0], 16)
        if size <= 0:
            break
        chunks.append(body[start : start + size])
        offset = start + size + 2
    return b"".join(chunks)


def _decode_text(body: bytes, media_type: str) -> str:
    """Decode using the UTF-8 BOM, header charset or in-page charset, in that order, else UTF-8."""
    if not body.startswith(codecs.BOM_UTF8):
        for charset in _CHARSET.findall(
            f"{media_type} {body[:1024].decode('latin-1')}"
        ):
            try:
                text = body.decode(charset, "replace")
                # Some charsets can decode to lone surrogates, which are invalid in UTF-8.
                return text.encode(errors="replace").decode()
            except (LookupError, UnicodeError):
                continue
    return body.decode("utf-8-sig", "replace")


def _parse_html(page: str) -> dict:
    parts = _TAG.split(_HIDDEN.sub("", page))
    lines, links, title = [[parts[0]]], [], None
    for tag, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        tag = tag.lower()
        if tag in _LINE_BREAK_TAGS:
            lines.append([])
        if tag == "title" and title is None:
            title = _normalize_text(text)
        elif tag == "a" and (href_match := _HREF.search(attributes)):
            links.append(_normalize_text(href_match[href_match.lastindex]))
        if text:
            lines[-1].append(text)
    normalized_lines = (_normalize_text("".join(line)) for line in lines if line)
    return {
        "text": "\n".join(filter(None, normalized_lines)),
        "title": title,
        "links": links,
    }


def _normalize_text(markup: str) -> str:
    try:
        return " ".join(html.unescape(markup).split())
    except ValueError:
        # A numeric character reference exceeds Python's digit limit for integer conversion.
        return " ".join(markup.split())
