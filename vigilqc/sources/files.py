"""Reading whole files from a file system, names starting with '_' or '.' included.

Spark's file sources skip names starting with '_' or '.', but a landing folder's
'_x.csv' is a real drop. So Spark tasks list the folders and read the files through
``pyarrow.fs``, which speaks to local, HDFS and S3 file systems alike. Each file is read
whole, and a task holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(path: str) -> tuple[pafs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri("s3:" + rest if scheme in ("s3a", "s3n") else path)
    return pafs.LocalFileSystem(), path


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for folder in batch["folder"]:
            fs, root = _fs(folder)
            names = [e.base_name for e in fs.get_file_info(pafs.FileSelector(root, recursive=False))
                     if e.type == pafs.FileType.File]
            yield pd.DataFrame({"folder": folder, "file_name": names,
                                "path": [folder.rstrip("/") + "/" + n for n in names]})


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i, path in enumerate(batch["path"]):
            fs, p = _fs(path)
            with fs.open_input_stream(p) as f:
                yield batch.iloc[[i]].assign(content=[f.read()])


def folder_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """(folder, file_name, path) of every file directly inside each folder.

    A folder that does not exist is an error; subfolders are not entered.
    """
    for folder in folders:
        fs, root = _fs(folder)
        if fs.get_file_info(root).type != pafs.FileType.Directory:
            raise FileNotFoundError(f"not a folder: {folder}")
    return (_spread(spark.createDataFrame([(f,) for f in folders], "folder string"))
            .mapInPandas(_list_folders, "folder string, file_name string, path string"))


def with_content(files: DataFrame) -> DataFrame:
    """``files`` plus ``content``, the bytes at each row's ``path``; a missing file is an error."""
    schema = T.StructType([*files.schema.fields, T.StructField("content", T.BinaryType())])
    return _spread(files).mapInPandas(_read_batches, schema)


def _spread(names: DataFrame) -> DataFrame:
    """Names are small but stand for much work, so they go to many tasks."""
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism * 4)
