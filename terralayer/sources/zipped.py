"""CSV lines inside ZIP-compressed delivery archives, read in parallel across archives.

Spark has no ZIP codec, so archives are read with the ``binaryFile`` source (one row per archive,
spread over tasks) and opened in ``mapInArrow``: each task unpacks its own archives and emits one
row per line. Archives must each stay under the 2 GB limit of a binary column.
"""

from __future__ import annotations

import io
import os
import zipfile
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "delivery_id string, line_no long, line string"
_ARROW_SCHEMA = pa.schema([("delivery_id", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


#: Lines handed on at a time, so a large archive is never held as text in whole.
CHUNK_LINES = 50_000


def _archive_lines(path: str, content: bytes):
    stem = os.path.basename(path)
    if stem.lower().endswith(".zip"):
        stem = stem[:-4]
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for name in sorted(n for n in archive.namelist() if not n.endswith("/")):
            with io.TextIOWrapper(archive.open(name), encoding="utf-8", newline="\n") as lines:
                for i, line in enumerate(lines, start=1):
                    yield stem, i, line.removesuffix("\n").removesuffix("\r")


def _unpack(batches):
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            lines = _archive_lines(path, content.as_py())
            while chunk := list(islice(lines, CHUNK_LINES)):
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*chunk), _ARROW_SCHEMA.types)], schema=_ARROW_SCHEMA)


def read_zipped_lines(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per line of every archive under ``path``: delivery_id (archive name without
    extension), line_no (1-based position in the file) and the line without its line ending."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInArrow(_unpack, LINES_SCHEMA)
