"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as required by a catalog."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def file_size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes, or 0 for a folder."""
    fs, path = resolve_path(spark, location)
    status = fs.getFileStatus(path)
    return status.getLen() if status.isFile() else 0


def read_bytes(spark: SparkSession, location: str, offset: int, count: int) -> bytes:
    """Read up to ``count`` bytes from a file, starting at ``offset``."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths in a folder that match a glob, or an empty list if the folder is missing."""
    depth = pattern.count("/") + 1
    return [
        "/".join(match.getPath().toString().split("/")[-depth:])
        for match in _glob_status(spark, folder, pattern)
    ]


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last name in sort order that matches a glob, or None if nothing matches or the folder is missing."""
    matches = _glob_status(spark, folder, pattern)
    return matches[-1].getPath().getName() if matches else None


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, path = resolve_path(spark, join_path(folder, pattern))
    return fs.globStatus(path) or []


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file. An interrupted write may leave it empty."""
    fs, path = resolve_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, location: str, text: str, *, draft: str
) -> None:
    """Create a small file atomically by writing to the temporary path ``draft`` and renaming it."""
    write_text(spark, draft, text)
    fs, path = resolve_path(spark, location)
    if fs.exists(path) or not fs.rename(resolve_path(spark, draft)[1], path):
        raise FileExistsError(f"{location} was created by another writer")
