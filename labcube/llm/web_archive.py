"""WARC archives: writing pages, normalising whole-file gzip, reading by offset.

Many archives are one gzip stream from end to end, which can only be read from
the start.  ``normalise`` inflates such a stream once, writes every record as a
gzip member of its own and returns an index of the members, which ``save``d beside
the archives lets any record be read by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.llm.common import new_folder, read_table, saved
from labcube.llm.files import opened, written

# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
END = b"\r\n\r\n"
CHUNK = 1 << 20
INDEX = "archive string, offset long, length long, record_id string, record_type string"


def records(pages: DataFrame) -> DataFrame:
    """One WARC record as text for each row of ``page_id, url, html``.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest
    page_id is stored and the others are revisits of it.  A null page counts as empty.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    repeated = saved(
        pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-pages")
    joined = pages.join(repeated, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    # White space and control characters would end a header line early.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page("page_id")), F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page("original"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return joined.select(F.concat(header, F.lit(END.decode()), block).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Archives of one gzip stream each; the text writer's line separator is the end of a record."""
    records(pages).write.option("compression", "gzip").option("lineSep", END.decode()).text(folder)


def inflated(content: bytes) -> Iterator[bytes]:
    """The data of a gzip file of one or more members, piece by piece."""
    view, at = memoryview(content), 0
    stream = zlib.decompressobj(31)
    while at < len(view):
        data = view[at : at + CHUNK]
        at += len(data)
        while len(data):
            yield stream.decompress(data, CHUNK)
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream = stream.unused_data, zlib.decompressobj(31)


def parsed(header: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(b":") for line in header.split(b"\r\n")[1:])
    return {name.strip().lower().decode(): value.strip().decode() for name, _, value in lines}


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: header fields, and the whole record without its end mark."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while (end := held.find(END)) >= 0:
            fields = parsed(bytes(held[:end]))
            size = end + len(END) + int(fields["content-length"])
            if len(held) < size + len(END):
                break
            yield fields, bytes(held[:size])
            del held[: size + len(END)]
    if held.strip():
        raise ValueError(f"the archive ends within a record of {len(held)} bytes")


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites every ``.gz`` archive in ``source`` to ``target``, one member a record; returns their index."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                archive = f"{target}/{path.rsplit('/', 1)[-1].split('.')[0]}.warc.gz"
                index, offset = [], 0
                with written(archive) as out:
                    for fields, record in split_records(inflated(content.as_buffer())):
                        press = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = press.compress(record + END) + press.flush()
                        out.write(member)
                        index.append((archive, offset, len(member), fields["warc-record-id"], fields["warc-type"]))
                        offset += len(member)
                for i in range(0, len(index), 10_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*index[i : i + 10_000])], ["archive", "offset", "length", "record_id", "record_type"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    return files.select("path", "content").mapInArrow(rewrite, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """``header map, payload binary`` of each indexed record, read by its offset; a revisit has no payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            headers, payloads = [], []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, source = archive, opened(archive)
                source.seek(offset)
                header, _, block = zlib.decompress(source.read(length), 31)[: -len(END)].partition(END)
                http, _, payload = block.partition(END)
                fields = parsed(header)
                headers.append([*fields.items(), ("payload-length", parsed(http)["content-length"])])
                payloads.append(None if fields["warc-type"] == "revisit" else payload)
                if len(headers) == 200:
                    yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(payloads, pa.binary())], ["header", "payload"])
                    headers, payloads = [], []
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(payloads, pa.binary())], ["header", "payload"])

    return index.select("archive", "offset", "length").mapInArrow(read, "header map<string,string>, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, normalises the archives and lists what they hold."""
    raw, folder = new_folder(spark, "warc-raw"), new_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), raw)
    found = read_records(saved(normalise(spark, raw, folder), "warc-index"))
    page = lambda name: F.regexp_extract(F.col("header")[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return found.select(
        page("warc-record-id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("header")["payload-length"].cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index(F.col("header")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        F.col("header")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))
