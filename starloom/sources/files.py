"""File-system access from Python, through the Hadoop file systems that Spark itself uses.

So every address that Spark can read or write works here as well.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, uri: str):
    """The Hadoop file system and path of ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists."""
    fs, path = _opened(spark, uri)
    return fs.exists(path)


def is_folder(spark: SparkSession, uri: str) -> bool:
    fs, path = _opened(spark, uri)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def remove_tree(spark: SparkSession, uri: str) -> None:
    """Delete a folder this run created; an error if it is still there afterwards."""
    fs, path = _opened(spark, uri)
    if not fs.delete(path, True) and fs.exists(path):
        raise OSError(f"could not remove {uri}")


def first_line(spark: SparkSession, uri: str) -> bytes:
    """The first line of a text file, without its line break."""
    fs, path = _opened(spark, uri)
    stream = fs.open(path)
    try:
        return (stream.readLine() or "").encode("latin-1")  # the stream gives each byte as one character
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, path = _opened(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def read_text(spark: SparkSession, uri: str) -> str:
    """A whole small text file."""
    fs, path = _opened(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, uri: str, text: str) -> bool:
    """Write a small text file unless it exists; of several writers at the same time only one gets True."""
    fs, path = _opened(spark, uri)
    draft = spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        local = fs.resolvePath(draft).toUri()
        if local.getScheme() != "file":
            return fs.rename(draft, path)
        # A local rename would replace the file; a link can't.
        os.link(local.getPath(), os.path.join(os.path.dirname(local.getPath()), path.getName()))
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)
