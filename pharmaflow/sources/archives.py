"""Quarterly zip archives decoded into text lines on the executors.

``binaryFile`` gives one row per archive with its compressed bytes; ``mapInPandas`` opens each
archive in a Python worker, lists its members, and unpacks the chosen ones piece by piece into
Arrow batches of bounded size, so a member may be much larger than a worker's memory. Zips are
not splittable, so parallelism is one task per archive, and the binary file source takes archives
of up to 2 GB. Land the lines to Parquet once and run the analytic jobs on that table.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"
MEMBERS_SCHEMA = "archive string, member string, size bigint"
BATCH_LINES = 50_000
BATCH_CHARS = 8_000_000


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")


def list_archive_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive member: archive file name, member name and uncompressed size."""
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for p, content in zip(b["path"], b["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    rows.extend((os.path.basename(p), i.filename, i.file_size) for i in z.infolist() if not i.is_dir())
            yield pd.DataFrame(rows, columns=["archive", "member", "size"])

    return _archives(spark, path).mapInPandas(members, MEMBERS_SCHEMA)


def archive_lines(spark: SparkSession, path: str, member_contains: tuple[str, ...] = (),
                  encoding: str = "utf-8") -> DataFrame:
    """Text lines of archive members, numbered from 1 within each member.

    Only members whose lower-cased name contains every string of ``member_contains`` are
    decoded (empty: all members), so the member choice happens inside the decoder instead of
    after it. Line ends are split on newline only; a carriage return before it is kept, as in
    the file. Output rows stream out in batches of at most ``BATCH_LINES``.
    """
    wanted = tuple(s.lower() for s in member_contains)

    def batch(archive: str, member: str, last: int, texts: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"archive": archive, "member": member,
                             "line_no": range(last - len(texts) + 1, last + 1), "line": texts})

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p, content in zip(b["path"], b["content"]):
                name = os.path.basename(p)
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if info.is_dir() or not all(w in info.filename.lower() for w in wanted):
                            continue
                        texts, chars, no = [], 0, 0
                        with io.TextIOWrapper(z.open(info), encoding, errors="replace", newline="\n") as unpacked:
                            for no, line in enumerate(unpacked, start=1):
                                texts.append(line.removesuffix("\n"))
                                chars += len(line)
                                if len(texts) == BATCH_LINES or chars > BATCH_CHARS:
                                    yield batch(name, info.filename, no, texts)
                                    texts, chars = [], 0
                        if texts:
                            yield batch(name, info.filename, no, texts)

    return _archives(spark, path).mapInPandas(lines, LINES_SCHEMA)


def land_archive_lines(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Decode every archive under ``path`` once into a Parquet table partitioned by archive."""
    archive_lines(spark, path).write.mode("overwrite").partitionBy("archive").parquet(out_path)
    return spark.read.parquet(out_path).select("archive", "member", F.col("line_no"), "line")
