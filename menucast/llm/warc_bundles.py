"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into independent frames, and a bundle ends with the seek
table of the Zstandard seekable format: a skippable frame that lists each
frame's compressed and decompressed size. An index table maps each record to its
bundle, frame and offset within the frame, so a reader decompresses only the
frames that it needs; any Zstandard tool can still read a bundle as one stream.

Pages with equal payloads are stored once: one record is the response, the
others are revisit records that name it and keep only headers.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import open_folder, read_table, text_slices
from menucast.sources.store import new_run_id, run_path, store_root

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
LEVEL = 3
# Magic numbers of the seekable format: the skippable frame and the end of its table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, decompressed) bytes, without checksums."""
    table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table


def read_seek_table(file) -> list[tuple[int, int]]:
    """(offset, compressed bytes) of each frame of an open bundle."""
    size = file.seek(0, 2)
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", file.read(8 * count))[::2]
    offsets, at = [], 0
    for n in sizes:
        offsets.append((at, n))
        at += n
    return offsets


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or without its payload a revisit of the page ``refers_to``.

    The stored HTTP headers keep the length of the full payload for both.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c not in "\r\n")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", f"Page-ID: {page_id}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: memoryview, at: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of the record that starts at ``at``."""
    def headers(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    raw = data.obj
    end = raw.index(b"\r\n\r\n", at)
    warc = headers(raw[at:end])
    block = bytes(data[end + 4:end + 4 + int(warc["Content-Length"])])
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, headers(http), payload


def write_bundles(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) into bundles under ``path``, and their index beside them.

    A null html is an empty payload. Of the pages with equal payloads, the one
    with the largest page_id is the response. A task that is run again writes
    new bundles; the index names only those of the tasks that Spark committed.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha1("html"))
    responses = keyed.groupBy("digest").agg(F.max("page_id").alias("response"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, folder = open_folder(f"{path}/bundles")
        store.create_dir(folder, recursive=True)
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        out, name, frames, records, held, size = None, "", [], [], [], 0

        def close_frame() -> None:
            nonlocal held, size
            if held:
                data = compressor.compress(b"".join(held))
                out.write(data)
                frames.append((len(data), size))
                held, size = [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal out, frames, records
            close_frame()
            out.write(seek_table(frames))
            out.close()
            ids, numbers, offsets = zip(*records, strict=True)
            rows = pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([name] * len(ids)), pa.array(numbers, pa.int32()), pa.array(offsets)],
                ["page_id", "bundle", "frame", "offset"])
            out, frames, records = None, [], []
            return rows

        for batch in batches:
            for rows, texts in text_slices(batch, "html"):
                for page_id, url, response, html in zip(
                        *(rows.column(c).to_pylist() for c in ("page_id", "url", "response")), texts, strict=True):
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.zst"
                        out = store.open_output_stream(f"{folder}/{name}", compression=None)
                    payload = html.encode()
                    record = warc_record(page_id, url, date, payload, payload_digest(payload),
                                         None if response == page_id else response)
                    if size and size + len(record) > FRAME_BYTES:
                        close_frame()
                    records.append((page_id, len(frames), size))
                    held.append(record)
                    size += len(record)
                    if out.tell() > BUNDLE_BYTES:
                        yield close_bundle()
        if out is not None:
            yield close_bundle()

    (keyed.join(responses, "digest").select("page_id", "url", "html", "response")
     .mapInArrow(bundle, "page_id long, bundle string, frame int, offset long")
     .write.parquet(f"{path}/index"))


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of an index back: their ids, headers and payloads (null for revisits).

    Filter ``<path>/index`` to read single records; each task opens a bundle once
    and decompresses only frames that hold wanted records.
    """
    return read_records(spark.read.parquet(f"{path}/index"), path)


def read_records(index: DataFrame, path: str) -> DataFrame:
    """As ``read_bundles``, for the rows of ``index`` (page_id, bundle, frame, offset)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, folder = open_folder(f"{path}/bundles")
        decompressor = zstandard.ZstdDecompressor()
        current, file, frames, data = None, None, [], memoryview(b"")
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(start, 200).to_pylist():
                    if current is None or current[0] != row["bundle"]:
                        if file:
                            file.close()
                        file = store.open_input_file(f"{folder}/{row['bundle']}")
                        frames, current = read_seek_table(file), (row["bundle"], -1)
                    if current[1] != row["frame"]:
                        offset, size = frames[row["frame"]]
                        file.seek(offset)
                        data = memoryview(decompressor.decompress(file.read(size)))
                        current = row["bundle"], row["frame"]
                    warc, http, payload = parse_record(data, row["offset"])
                    full = warc["WARC-Type"] == "response"
                    refers = warc.get("Refers-To-Page-ID")
                    out.append((row["page_id"], warc["WARC-Type"], int(http["Content-Length"]),
                                warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                None if refers is None else int(refers), warc["WARC-Target-URI"], payload if full else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                        pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()), strict=True)],
                    ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "url", "payload"])

    # A fixed number of tasks: the index is small, but what it points to is not.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read, "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, url string, payload binary"))


def page_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into bundles and return what their records say, one row per page."""
    path = run_path(store_root(spark), "tables/page_bundles", new_run_id())
    write_bundles(read_table(spark, data_dir, "pages"), path)
    return read_bundles(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
