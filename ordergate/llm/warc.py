"""Web archives whose records are compressed one by one with a shared dictionary.

A Zstandard dictionary is trained on a bounded sample of the pages.  Every archive
file begins with a skippable frame that holds it; then each WARC record is a frame
of its own, so a reader can start at any record.

Spark's text writer writes the files, so they can lie in any store that Spark
reaches.  It puts a separator after every row; here that is an empty skippable
frame, which all its bytes allow, so each file is a valid Zstandard stream.

A page whose payload equals that of a page with a larger id becomes a revisit
record, which holds no payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm.texts import checkpointed, slices

#: Frames with these first four bytes are skipped by Zstandard readers; the first one holds a dictionary.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
#: Payloads of fewer bytes are always written whole.
REVISIT_BYTES = 1000
#: Payload of one archive file, about; readers take a file whole, and none of 2 GB.
FILE_BYTES = 1 << 30
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 65_536
#: Record ids carry the page's id in their lower 64 bits; those of pages without an id are of another UUID version.
_RECORDS = 0x6F72_6465_7267_4174 << 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_RECORDS | (page_id & (1 << 64) - 1))}>"


def _derived_id(url: str | None, digest: str) -> str:
    """Record id of a page without an id, from its url and payload digest."""
    name = f"{digest} {url or ''}".encode("utf-8", "surrogatepass")
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha1(name).digest()[:16], version=5)}>"


def _page_id(record_id: str) -> int | None:
    whole = uuid.UUID(record_id[10:-1]).int
    low = whole & (1 << 64) - 1
    if whole - low != _RECORDS:
        return None
    return low - (1 << 64) if low >> 63 else low


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit with its HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id = _derived_id(url, digest) if page_id is None else _record_id(page_id)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {''.join((url or (record_id[1:-1] if page_id is None else f'urn:page:{page_id}')).split())}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def train(samples: list[bytes]) -> bytes:
    """A dictionary, or nothing if there is too little to learn from."""
    import zstandard

    if len(samples) < 20:
        return b""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write(pages: DataFrame, folder: str) -> None:
    """Archive ``pages`` (page_id, url, html) into files in ``folder``, which must not exist.

    A null html is an empty payload.  Of rows that share the largest page_id of a
    payload, each is a response.  So is each row without a page_id; its record id
    is derived from its url and payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    known = pages.filter("page_id IS NOT NULL").withColumn("digest", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.col("html").cast("binary"))))
    payloads = checkpointed(known.filter("digest IS NOT NULL").select("page_id", "digest"))
    last = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = payloads.join(last, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    n, size = pages.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("html").cast("long")), F.lit(0))).first()
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = pages.sample(min(1.0, SAMPLE_PAGES / max(1, n)), seed=0).select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS)).collect()
    dictionary = train([record(i, url, text.encode("utf-8", "surrogatepass"), None, date) for i, url, text in sample])

    def frames(batches):
        import zstandard

        packed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        number = lambda text: None if text is None else int(text)
        begun = False
        for rows in slices(batches, "html", 4_000_000):
            out = [packed.compress(record(number(i), url, text.encode("utf-8", "surrogatepass"), number(to), date))
                   for i, url, text, to in zip(rows["page_id"], rows["url"], rows["html"], rows["refers_to"])]
            if not begun:
                out.insert(0, DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary)
                begun = True
            yield pd.DataFrame({"frame": out})

    files = max(-(-size // FILE_BYTES), pages.sparkSession.sparkContext.defaultParallelism)
    placed = known.repartition(files, "page_id", "digest").join(revisits, ["page_id", "digest"], "left").drop("digest").unionByName(pages.filter("page_id IS NULL").withColumn("refers_to", F.lit(None).cast("long")))
    # As text, since pandas turns a column of numbers with nulls into floats, which can't hold every id.
    archived = placed.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")}).mapInPandas(frames, "frame binary")
    archived.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def records(archive: bytes):
    """Headers and block of each record of one archive file."""
    import zstandard

    size, = struct.unpack("<I", archive[4:8])
    dictionary = archive[8:8 + size]
    unpacked = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    with unpacked.stream_reader(archive[8 + size:], read_across_frames=True) as stream:
        waiting = b""
        def more(least: int) -> None:
            nonlocal waiting
            parts, have = [waiting], len(waiting)
            while have < least and (part := stream.read(max(1 << 20, least - have))):
                parts.append(part)
                have += len(part)
            waiting = b"".join(parts)
        while True:
            while (end := waiting.find(b"\r\n\r\n")) < 0:
                before = len(waiting)
                more(before + 1)
                if len(waiting) == before:
                    if waiting:
                        raise ValueError("the archive ends inside a record")
                    return
            head = dict(line.split(": ", 1) for line in waiting[:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
            stop = end + 4 + int(head["Content-Length"])
            if len(waiting) < stop + 4:
                more(stop + 4)
            yield head, waiting[end + 4:stop]
            waiting = waiting[stop + 4:]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type and refers_to of each record."""
    def parse(batches):
        for files in batches:
            for archive in files["content"]:
                out = []
                for head, block in records(archive):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest = base64.b32decode(head["WARC-Payload-Digest"][5:]).hex()
                    whole = head["WARC-Type"] == "response"
                    if whole and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                    n = int(http.rsplit(b"Content-Length: ", 1)[1])
                    out.append((_page_id(head["WARC-Record-ID"]), head["WARC-Target-URI"], payload if whole else None, n, digest, head["WARC-Type"],
                                None if whole else _page_id(head["WARC-Refers-To"])))
                    if len(out) == 1000:
                        yield _rows(out)
                        out = []
                yield _rows(out)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(
        parse, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _rows(found: list[tuple]) -> pd.DataFrame:
    rows = pd.DataFrame(found, columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)
    return rows.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder under spark.checkpoint.dir, then list the records that the archives hold."""
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    archives = f"{shared}/archives-{uuid.uuid4().hex}"
    write(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read(spark, archives).drop("url", "payload")
