"""Small-file I/O and directory listings through the Hadoop FileSystem API (local, HDFS or an object store)."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` for a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the paths in ``folder`` whose names start with ``prefix``; numbered names sort in numeric order."""
    fs, hadoop_path = resolve_path(spark, folder)
    paths = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
    return sorted(
        (p for p in paths if p.rpartition("/")[2].startswith(prefix)),
        key=lambda path: (len(path), path),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single file, creating parent directories and overwriting any existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def replace_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Like ``write_bytes``, but write a temporary file and rename it so that readers never see a partial write."""
    write_bytes(spark, f"{path}.new", content)
    _rename_with_overwrite(spark, f"{path}.new", path)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def concatenate_files(
    spark: SparkSession, part_files: Sequence[str], path: str
) -> None:
    """Concatenate ``part_files`` into ``path``. The inputs may be consumed, so pass only files written by this run.

    HDFS only relinks their blocks. On other file systems the bytes are streamed through a small buffer.
    """
    fs, first_part = resolve_path(spark, part_files[0])
    other_parts = [resolve_path(spark, file)[1] for file in part_files[1:]]
    merged_path = first_part
    if other_parts and first_part.toUri().getScheme() == "hdfs":
        sibling_paths = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(other_parts)
        )
        for i, part_path in enumerate(other_parts):
            sibling_paths[i] = first_part.suffix(f".{i}")
            fs.rename(part_path, sibling_paths[i])
        fs.concat(first_part, sibling_paths)
    elif other_parts:
        with closing(
            fs.create(merged_path := first_part.suffix(".joined"))
        ) as output_stream:
            for file in (first_part, *other_parts):
                with closing(fs.open(file)) as input_stream:
                    input_stream.transferTo(output_stream)
    _rename_with_overwrite(spark, merged_path.toString(), path)


@contextmanager
def parts_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique temporary directory path next to ``path`` for its part files, and delete it on exit."""
    folder = f"{path}.parts-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def serialize_json(document: Any, indent: int | None = 2) -> str:
    """Serialize to strictly valid JSON, encoding NaN and infinities as strings that Spark parses as doubles."""
    return json.dumps(_encode_non_finite(document), indent=indent, allow_nan=False)


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    write_bytes(spark, path, serialize_json(document, indent).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def _rename_with_overwrite(spark: SparkSession, source_path: str, path: str) -> None:
    hadoop, (_, source), (_, target) = (
        spark._jvm.org.apache.hadoop.fs,
        resolve_path(spark, source_path),
        resolve_path(spark, path),
    )
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, rename_options)


def _encode_non_finite(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _encode_non_finite(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_encode_non_finite(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value
