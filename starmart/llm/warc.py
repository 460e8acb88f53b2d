"""WARC archives: writing, giving each record its own gzip member, and reading by offset.

Archives are files in a shared folder that tasks open with ``pyarrow.fs``.  A task writes under a
name of its own and reports it; only reported files are read, so repeated or lost tasks leave no
trace in the results.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import utf8
from starmart.sources.sinks import materialize, new_run_folder

CHUNK = 1 << 20
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(uri: str, how: str):
    store, path = fs.FileSystem.from_uri(uri)
    if how == "write":
        store.create_dir(path.rpartition("/")[0])
        return store.open_output_stream(path, compression=None)
    return store.open_input_file(path)


def _header(text: str | None) -> str:
    """A header value on one line."""
    return " ".join((text or "").split())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload that names the response.

    A page without an id gets a record id that no other record has.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>",
             f"WARC-Target-URI: {_header(url)}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + END + block + END


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Complete records of an uncompressed stream, each with its closing line breaks."""
    buffer = bytearray()
    need = None
    for chunk in chunks:
        buffer += chunk
        while True:
            if need is None:
                at = buffer.find(END)
                if at < 0:
                    break
                need = at + 4 + int(_headers(bytes(buffer[:at]))["content-length"]) + 4
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = None
    if buffer.strip():
        raise ValueError("the archive ends within a record")


def inflated(source) -> Iterator[bytes]:
    """The contents of a gzip file in chunks of bounded size, be it one member or many."""
    stream = zlib.decompressobj(31)
    while chunk := source.read(CHUNK):
        while chunk:
            yield stream.decompress(chunk, CHUNK)
            chunk = stream.unconsumed_tail
            if stream.eof:
                chunk = stream.unused_data
                stream = zlib.decompressobj(31)
    # What the stream still holds once all input is in.
    while part := stream.decompress(stream.unconsumed_tail, CHUNK):
        yield part


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes (page_id, url, html, digest, refers_to) as one gzip stream per partition; returns ``archive``."""
    def run(batches):
        uri, out, zipped = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, wbits=31)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                out = out or _open(uri, "write")
                for page_id, url, html, digest, refers_to in zip(
                        part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2)),
                        part.column(3).to_pylist(), part.column(4).to_pylist()):
                    out.write(zipped.compress(record(page_id, url, html or b"", digest, refers_to)))
        if out:
            out.write(zipped.flush())
            out.close()
            yield pa.record_batch([pa.array([uri])], names=["archive"])

    return records.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "archive string")


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each ``archive`` with one gzip member per record, and an index file beside it.

    The input is inflated once, front to back.  Returns archive, offset, length and record_id of
    every member; the sidecar ``.idx`` file holds the same lines.
    """
    def run(batches):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                offset, index = 0, []
                with _open(source, "read") as old, _open(uri, "write") as new:
                    for one in split_records(inflated(old)):
                        zipped = zlib.compressobj(6, wbits=31)
                        member = zipped.compress(one) + zipped.flush()
                        new.write(member)
                        index.append((offset, len(member), _headers(one[:one.find(END)])["warc-record-id"]))
                        offset += len(member)
                with _open(uri.removesuffix(".warc.gz") + ".idx", "write") as sidecar:
                    sidecar.write("".join(f"{a} {b} {c}\n" for a, b, c in index).encode())
                offsets, lengths, names = zip(*index)
                yield pa.record_batch([pa.array([uri] * len(index)), pa.array(offsets, pa.int64()),
                                       pa.array(lengths, pa.int64()), pa.array(names)],
                                      names=["archive", "offset", "length", "record_id"])

    return archives.select("archive").mapInArrow(run, "archive string, offset long, length long, record_id string")


def read_records(index: DataFrame) -> DataFrame:
    """Reads each indexed member on its own and parses it; a response's payload is checked.

    Returns page_id (null if the page had none), url, payload (null for revisits), payload_bytes, payload_digest, record_type
    and refers_to.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    number = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn.startswith("<urn:page:") else None

    def parsed(member: bytes) -> tuple:
        head, _, block = zlib.decompress(member, 31).partition(END)
        head, (http, _, payload) = _headers(head), block[:-4].partition(END)
        size, digest, kind = int(_headers(http)["content-length"]), head["warc-payload-digest"][5:], head["warc-type"]
        if kind == "revisit":
            return number(head["warc-record-id"]), head["warc-target-uri"], None, size, digest, kind, number(head["warc-refers-to"])
        if (len(payload), payload_digest(payload)) != (size, digest):
            raise ValueError(f"record {head['warc-record-id']} doesn't match its digest")
        return number(head["warc-record-id"]), head["warc-target-uri"], payload, size, digest, kind, None

    def run(batches):
        opened = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for uri, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if uri not in opened:
                        for file in opened.values():
                            file.close()
                        opened = {uri: _open(uri, "read")}
                    opened[uri].seek(offset)
                    rows.append(parsed(opened[uri].read(length)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return index.select("archive", "offset", "length").mapInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long")


def revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest`` and ``refers_to``: of equal payloads the largest id is stored."""
    html = F.coalesce("html", F.lit(""))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.record_batch([part.column(0), part.column(1), part.column(2),
                                       pa.array([payload_digest(x) for x in utf8(part.column(2))])],
                                      names=["page_id", "url", "html", "digest"])

    digested = pages.select("page_id", "url", html.alias("html")).mapInArrow(
        run, "page_id long, url string, html string, digest string")
    digests = materialize(digested.select("page_id", "digest"), "digests")
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    # Pages meet their verdicts by digest and id, so that the copies of one payload don't gather in one task.
    older = digests.join(newest, "digest").where("page_id < refers_to").distinct()
    return digested.join(older, ["digest", "page_id"], "left").select("page_id", "url", "html", "digest", "refers_to")


def archived(pages: DataFrame) -> DataFrame:
    """Writes pages as WARC records, normalises the archives and reads them back.

    ``pages`` needs page_id, url and html; a null html is an empty payload.  Of equal payloads the
    page with the largest id is a response and the others revisit it.  Rows without a page_id
    are responses, too, as are all rows that repeat the largest id.
    """
    folder = new_run_folder(pages.sparkSession, "warc")
    written = materialize(write_archives(revisits(pages), f"{folder}/raw"), "archives")
    many = max(1, written.count())
    return read_records(materialize(normalize_archives(written.repartition(many), f"{folder}/records"), "index"))
