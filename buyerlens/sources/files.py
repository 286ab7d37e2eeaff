"""File operations built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition directory names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: object) -> str:
    """Return the Hive-style directory name that Spark uses for a partition value."""
    return f"{column}={_escape_partition_value(value) or _EMPTY_PARTITION}"


def plain_folder(value: object) -> str:
    """Escape a value for use as a directory name, preventing path traversal and hidden names."""
    return re.sub(r"^[._]", _percent_encode, _escape_partition_value(value)) or "%"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted names matching the glob ``pattern`` in ``folder``, or [] if it is missing."""
    return sorted(
        entry.getPath().getName() for entry in _list_entries(spark, folder, pattern)
    )


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of ``column`` under ``folder`` as strings."""
    values = [
        name.split("=", 1)[1] for name in list_names(spark, folder, f"{column}=*")
    ]
    return ["" if value == _EMPTY_PARTITION else unquote(value) for value in values]


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any name in ``folder`` matches. Cheap even with many thousands of entries."""
    return len(_list_entries(spark, folder, pattern)) > 0


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _get_hadoop_class(spark, "Path")(target)):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def _list_entries(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern))


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}")


def _escape_partition_value(value: object) -> str:
    return _RESERVED_CHARS.sub(_percent_encode, str(value))


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match.group()):02X}"
