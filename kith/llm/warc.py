"""Write web pages as WARC records and read WARC archives back in parallel.

Reading does not trust the words that begin a record, as a page may contain them. Tasks cut an archive
at every such place and note, for each, where the record would end if it were one: its successor.
Only places that a chain of successors reaches from the start of the file are records. Chains are
followed to the end of each split inside its task; pointer jumping then joins the splits, doubling
the distance with every step.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kith.session import write_scratch

#: What a record begins with; the rest of its first line is the minor version.
MAGIC = b"WARC/1."
_VERSIONS = (b"0\r\n", b"1\r\n")
_END = b"\r\n\r\n"
_LENGTH = re.compile(rb"(?:^|\r\n)content-length:[ \t]*(\d+)[ \t]*(?:\r\n|$)", re.IGNORECASE)
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

#: Repeated payloads, of about 100 bytes each, that may be broadcast to the pages.
BROADCAST_PAYLOADS = 1_000_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string or binary in upper-case base32, five hex digits at a time."""

    def spelled(digest: Column) -> Column:
        parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
        return F.translate(F.concat(*parts), _DIGITS, _BASE32)

    # As the variable of a transform, the digest is computed once and not once for each part.
    return F.element_at(F.transform(F.array(F.sha1(payload)), spelled), 1)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write a record per page to archives in the folder ``path``, which may not exist yet.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload. Of pages with the
    same payload of at least ``least_bytes`` bytes, that with the largest id becomes a response and
    the others revisit it; rows that repeat this id are responses too.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    original = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1 and original is not null").drop("copies")
    # Sent to the pages if few payloads repeat, so that no page is shuffled; else both are shuffled by digest.
    original = write_scratch(original, "repeated-payloads")
    few = original.count() <= BROADCAST_PAYLOADS
    rows = rows.join(F.broadcast(original) if few else original.hint("merge"), "digest", "left")
    revisit = (F.col("size") >= least_bytes) & F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    body = F.when(revisit, "").otherwise(F.col("html"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    profile = F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    header = [
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        field("WARC-Date", F.date_format(F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Profile", F.when(revisit, profile)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Payload-Length", F.col("size")),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "original", F.lit(">")))),
        field("Content-Length", F.octet_length(body)),
    ]
    record = F.concat(F.lit("WARC/1.0\r\n"), *header, F.lit("\r\n"), body, F.lit("\r\n\r"))
    rows.select(record.alias("value")).write.option("lineSep", "\n").option("compression", compression).text(path)


class _Split:
    """Walks through the pieces of one split of a file, cut at the magic words."""

    def __init__(self, file: str, block: int):
        self.file, self.block, self.at = file, block, 0

    def next(self, piece: bytes) -> int:
        """Where the magic words of this piece begin, relative to the split; the first piece of a file has none."""
        start = self.at - len(MAGIC)
        self.at += len(piece) + len(MAGIC)
        return start


def _head(piece: bytes) -> tuple[int, int] | None:
    """Where the payload begins in a piece and its length; None if this is no record's head."""
    end = piece.find(_END) if piece.startswith(_VERSIONS) else -1
    found = _LENGTH.search(piece, 0, end + 2) if end >= 0 else None
    return (end + len(_END), int(found[1])) if found else None


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Split, int, bytes]]:
    split = None
    for batch in batches:
        for file, block, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if split is None or (split.file, split.block) != (file, block):
                split = _Split(file, block)
            yield split, split.next(piece), piece


_CHAINS = "file string, block long, size long, start long, leaves long"


def _follow_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per candidate record, where its chain leaves the split; and a row for the split with its size."""
    successors: dict[tuple[str, int], dict[int, int]] = defaultdict(dict)
    sizes: dict[tuple[str, int], int] = {}
    for split, start, piece in _pieces(batches):
        name = split.file, split.block
        sizes[name] = split.at
        if head := _head(piece):
            successors[name][start] = start + len(MAGIC) + sum(head) + len(_END)
    for (file, block), size in sizes.items():
        rows = [(file, block, size, None, None)]
        end = size - len(MAGIC)
        chains: dict[int, int] = {}
        for start, after in sorted(successors[file, block].items(), reverse=True):
            if after >= end:
                chains[start] = after
            elif after in chains:
                chains[start] = chains[after]
        rows += [(file, block, size, *chain) for chain in chains.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, r, strict=True)) for r in rows], schema=_SCHEMA)


_NAMES = ["file", "block", "size", "start", "leaves"]
_SCHEMA = pa.schema([("file", pa.string()), *((n, pa.int64()) for n in _NAMES[1:])])


def _first_records(chains: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
    """For every split of a file that has several: where it begins in its file, and where its first record begins.

    The second is -1 if a record from an earlier split fills the whole split. Files that are read in
    one split need no entry, so the result grows only with the splits of large plain archives.
    """
    in_file = Window.partitionBy("file")
    before = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = chains.where("start is null").select(
        "file", "block",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"),
        F.count("*").over(in_file).alias("splits"),
    ).where("splits > 1").checkpoint()
    most = splits.agg(F.max("splits")).first()[0]
    if most is None:
        return {}
    records = chains.where("start is not null").join(splits, ["file", "block"]).select(
        "file", "block", (F.col("begin") + F.col("start")).alias("at"), (F.col("begin") + F.col("leaves")).alias("to")
    ).checkpoint()
    jumps = records.drop("block")
    reached = jumps.where("at = 0").select("file", "at")
    for _ in range((most - 1).bit_length()):
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = reached.unionByName(further).distinct().checkpoint()
        beyond = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = jumps.join(beyond, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")).checkpoint()
    first = records.join(reached, ["file", "at"]).groupBy("file", "block").agg(F.min("at").alias("first"))
    found = splits.join(first, ["file", "block"], "left").select("file", "block", "begin", F.coalesce("first", F.lit(-1)))
    return {(file, block): (begin, at) for file, block, begin, at in found.collect()}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in ``path``: ``file``, ``offset`` (in the uncompressed file), ``header``
    (its fields as text) and ``payload``.

    Versions 1.0 and 1.1 are read. Plain archives are read in splits, compressed ones by a task each. Whatever no chain of records
    reaches from the start of its file is no record. A folder without records gives an empty table.
    """
    text = spark.read.option("lineSep", MAGIC.decode()).text(path)
    pieces = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"),
    )
    chains = pieces.mapInArrow(_follow_chains, _CHAINS).checkpoint()
    if chains.isEmpty():
        return pieces.where("false").select("file", F.col("block").alias("offset"), F.lit("").alias("header"), F.col("piece").alias("payload"))
    firsts = _first_records(chains)
    shared = spark.sparkContext.broadcast(firsts)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records, and pieces (without header) of records that began in an earlier split."""
        split, held, wanted = None, None, -1
        for now, start, piece in _pieces(batches):
            if now is not split:
                if held:
                    yield _row(*held)
                split, held = now, None
                begins, wanted = shared.value.get((now.file, now.block), (0, 0))
                inside = True
            start += begins
            if start == wanted and (head := _head(piece)):
                if held:
                    yield _row(*held)
                header, length = piece[len(_VERSIONS[0]) : head[0] - len(_END)], head[1]
                held = [split.file, start, header, [piece[head[0] :]], length]
                wanted, inside = start + len(MAGIC) + sum(head) + len(_END), False
            elif held:
                held[3] += [MAGIC, piece]
            elif inside and begins:
                yield _row(split.file, start, None, [MAGIC, piece], 0)
        if held:
            yield _row(*held)

    made = pieces.mapInArrow(records, "file string, offset long, header string, payload binary, missing long")
    whole = made.where("header is not null and missing = 0").drop("missing")
    if all(begin == 0 or first == begin - len(MAGIC) for begin, first in firsts.values()):
        return whole
    parts = made.where("header is null or missing > 0")
    began = F.last(F.when(F.col("header").isNotNull(), F.col("offset")), ignorenulls=True)
    parts = parts.withColumn("began", began.over(Window.partitionBy("file").orderBy("offset"))).where("began is not null")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "payload")))
    joined = parts.groupBy("file", F.col("began").alias("offset")).agg(
        F.max("header").alias("header"),
        ordered.alias("parts"),
        F.max(F.when(F.col("header").isNotNull(), F.octet_length("payload") + F.col("missing"))).alias("length"),
    )
    payload = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["payload"]))
    joined = joined.withColumn("payload", F.substring(payload, F.lit(1), F.col("length").cast("int")))
    return whole.unionByName(joined.select("file", "offset", "header", "payload"))


def _row(file: str, offset: int, header: bytes | None, parts: list[bytes], length: int) -> pa.RecordBatch:
    """One record; ``missing`` bytes of its payload lie in later splits."""
    payload = b"".join(parts)
    missing = max(0, length - len(payload)) if header is not None else 0
    text = None if header is None else header.decode("utf-8", "replace")
    columns = [[file], [offset], [text], [payload if header is None else payload[:length]], [missing]]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["file", "offset", "header", "payload", "missing"]
    )


def header_field(name: str) -> Column:
    """The value of a field of ``header``, null if it has none."""
    return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def describe_pages(records: DataFrame) -> DataFrame:
    """Per record that ``write_warc`` made: page id, size and digest of the full payload, type, and
    the page that a revisit refers to. Digests and sizes of responses are taken from their payload."""
    kind = header_field("WARC-Type")
    page = lambda field: F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    response = kind == "response"
    return records.select(
        number(page("WARC-Record-ID")).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(number(header_field("WARC-Payload-Length"))).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.substring(header_field("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        kind.alias("record_type"),
        number(page("WARC-Refers-To")).alias("refers_to"),
    )
