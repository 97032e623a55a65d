"""Rows of CSV members inside downloaded ZIP archives."""

from __future__ import annotations

import csv
import io
import itertools
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import ship_with_tasks

ship_with_tasks(__name__)

# Rows handed to Spark per Arrow batch while a member is read.
_CHUNK_ROWS = 20_000
# What the zipfile and zlib modules raise for files that are damaged, cut off or no archives at all.
_DAMAGED = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, NotImplementedError, RuntimeError, OSError, ValueError)
_MEMBERS = "archive string, member string, packed binary, deflated boolean"


def _members(batches: Iterator[pa.RecordBatch], member: str) -> Iterator[pa.RecordBatch]:
    """The wanted members of complete archives, still compressed."""
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = memoryview(content.as_buffer() or b"")
            try:
                with zipfile.ZipFile(io.BytesIO(data)) as zf:
                    found = zf.infolist() if zf.testzip() is None else []
                for info in found:
                    if member not in info.filename or info.is_dir():
                        continue
                    # A local header of 30 bytes, a name and an extra field stand before the data.
                    start = info.header_offset + 30 + sum(struct.unpack_from("<HH", data, info.header_offset + 26))
                    packed, deflated = data[start : start + info.compress_size], info.compress_type == zipfile.ZIP_DEFLATED
                    if not deflated and info.compress_type != zipfile.ZIP_STORED:
                        with zipfile.ZipFile(io.BytesIO(data)) as zf:
                            packed = zf.read(info)
                    yield pa.RecordBatch.from_pydict({"archive": [name], "member": [info.filename], "packed": pa.array([bytes(packed)], pa.binary()), "deflated": [deflated]})
            except _DAMAGED:
                continue


class _Inflated(io.RawIOBase):
    """Reads compressed data piece by piece."""

    def __init__(self, packed: bytes, deflated: bool):
        self.rest, self.inflate = memoryview(packed), zlib.decompressobj(-15) if deflated else None
        self.ahead = b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while not self.ahead and (self.rest or self.inflate and self.inflate.unconsumed_tail):
            if self.inflate:
                held = self.inflate.unconsumed_tail or bytes(self.rest[:65536])
                self.rest = self.rest if self.inflate.unconsumed_tail else self.rest[65536:]
                self.ahead = self.inflate.decompress(held, 1 << 20)
            else:
                self.ahead, self.rest = bytes(self.rest[:65536]), self.rest[65536:]
        n = min(len(target), len(self.ahead))
        target[:n], self.ahead = self.ahead[:n], self.ahead[n:]
        return n


def _rows(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)  # conclusions can be longer than the module's default limit
    for batch in batches:
        for archive, member, packed, deflated in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            text = io.TextIOWrapper(io.BufferedReader(_Inflated(packed, deflated)), encoding="utf-8-sig", errors="replace", newline="")
            records = filter(None, csv.reader(text))
            where = {name: i for i, name in reversed(list(enumerate(next(records, []))))}
            places = [where.get(c) for c in columns]
            while some := list(itertools.islice(records, _CHUNK_ROWS)):
                values = [[None if i is None or i >= len(r) else r[i] for r in some] for i in places]
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in ([archive] * len(some), [member] * len(some), *values)], names=["archive", "member", *columns])


def read_archives(files: DataFrame, columns: Sequence[str], member: str = "PLV", archive_pattern: str = "dis-", skip: str = "crdownload") -> DataFrame:
    """Rows ``(archive, member, *columns)`` of the CSV members of ZIP files held in ``files(file_name, content)``.

    Only files whose name contains ``archive_pattern`` and not ``skip`` are opened, and only members
    whose path contains ``member`` (case-sensitive). A file that isn't a complete archive gives no
    rows and stops nothing. Columns are found by their name in the header line, after a byte-order
    mark or not; one that a member lacks is NULL, unknown ones are ignored. Text stays as it is.

    Members are dealt over all tasks while still compressed, so the members of a large archive are
    read side by side, and each is inflated piece by piece.
    """
    name = F.col("file_name")
    wanted = files.where(name.contains(archive_pattern) & ~name.contains(skip)).select("file_name", "content")
    members = wanted.mapInArrow(lambda batches: _members(batches, member), _MEMBERS)
    dealt = members.repartition(F.xxhash64("archive", "member", F.length("packed")))
    schema = ", ".join(["archive string", "member string", *[f"`{c}` string" for c in columns]])
    return dealt.mapInArrow(lambda batches: _rows(batches, columns), schema)


def read_zipped_csv(spark: SparkSession, path: str, columns: Sequence[str], **options: str) -> DataFrame:
    """:func:`read_archives` over the files of a folder and the folders in it."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return read_archives(files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "content"), columns, **options)
