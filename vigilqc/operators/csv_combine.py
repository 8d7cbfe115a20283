"""Combining landing folders of CSV drops under one header, by column position.

Each file is one row ``(file_id, folder, file_name, body)``. Folders are combined
separately:

* A file is read when its name ends in ``.csv`` exactly, does not start with ``.``,
  and is not ``combined.csv`` (earlier output). Names starting with ``_`` count.
* Each file's first record is its header. The folder header is the header of the
  first read file, in code-point order of name, that holds a record; other headers
  are skipped unread, so reordered columns stay misaligned by position.
* Every later record is one row, even one equal to the header. ``col_1``..``col_7``
  hold cells 1-7 (NULL beyond a short record); further cells go to ``extra_cells``.

Parsing a body is per-file Python (the ``csv`` module) inside Arrow-batched tasks;
everything else (selection, header choice, positional columns, the combined write) is
Spark. A file is never split; input batches are bounded by Spark's Arrow batch size in
bytes (``spark.sql.execution.arrow.maxBytesPerBatch``) and output batches by rows and
characters, so a 6k-row file or a folder holding a third of all files only changes the
amount of work per task, not the memory a batch needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilqc.functions.batches import each_row, small_batches
from vigilqc.functions.csvtext import each_record

POSITIONAL_COLUMNS = 7
EARLIER_OUTPUT = "combined.csv"

RECORD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("rec_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_ARROW = pa.schema([("file_id", pa.int64()), ("folder", pa.string()), ("file_name", pa.string()), ("rec_idx", pa.int32()),
                    ("cells", pa.list_(pa.string()))])


def name_status(file_name: Column | str) -> Column:
    """'earlier_output', 'hidden', 'not_csv' from the name alone, else NULL (a read candidate)."""
    n = F.col(file_name) if isinstance(file_name, str) else file_name
    return (F.when(n == F.lit(EARLIER_OUTPUT), F.lit("earlier_output"))
            .when(n.startswith("."), F.lit("hidden"))
            .when(~n.endswith(".csv"), F.lit("not_csv")))


def readable_files(files: DataFrame) -> DataFrame:
    return files.where(name_status("file_name").isNull())


def _file_records(file_id: int, folder: str, file_name: str, body: str | None) -> Iterator[tuple]:
    return ((file_id, folder, file_name, idx, rec) for idx, rec in enumerate(each_record(body)))


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return small_batches(((len(row[-1] or ""), _file_records(*row)) for row in each_row(batches)), _ARROW)


def csv_file_records(files: DataFrame) -> DataFrame:
    """Every record of every read file: (file_id, folder, file_name, rec_idx, cells)."""
    src = readable_files(files).select("file_id", "folder", "file_name", "body")
    return src.mapInArrow(_parse_batches, RECORD_SCHEMA)


def folder_headers(records: DataFrame) -> DataFrame:
    """Per folder: the file supplying the header and its header cells."""
    return (records.where(F.col("rec_idx") == 0)
            .groupBy("folder")
            .agg(F.min("file_name").alias("header_file"),
                 F.min_by("cells", "file_name").alias("folder_header")))


def combined_rows(records: DataFrame) -> DataFrame:
    """The combined rows of every folder, by position."""
    data = records.where(F.col("rec_idx") >= 1)
    cols = [F.get(F.col("cells"), i).alias(f"col_{i + 1}") for i in range(POSITIONAL_COLUMNS)]
    extra = F.when(F.size("cells") > POSITIONAL_COLUMNS,
                   F.slice("cells", POSITIONAL_COLUMNS + 1, F.size("cells"))) \
             .otherwise(F.array().cast("array<string>"))
    return data.select("folder", "file_name", F.col("rec_idx").alias("record_no"), *cols,
                       extra.alias("extra_cells"))


def csv_line(cells: Column | str) -> Column:
    """One CSV record: cells quoted only when needed (comma, quote, CR or LF), quotes doubled."""
    c = F.col(cells) if isinstance(cells, str) else cells
    quoted = F.transform(c, lambda x: F.when(
        x.rlike('[",\r\n]'), F.concat(F.lit('"'), F.regexp_replace(x, '"', '""'), F.lit('"')))
        .otherwise(x))
    single_empty = (F.size(c) == 1) & (F.get(c, 0) == F.lit(""))
    return F.when(single_empty, F.lit('""')).otherwise(F.array_join(quoted, ","))


def write_combined(records: DataFrame, headers: DataFrame, out_dir: str) -> None:
    """Write one combined CSV per folder: its header once, then every row in file order.

    Rows are ranged by folder, header first, then file name and record number. A large
    folder thus gets several part files, which hold its lines in order when read by name.
    """
    head = headers.select("folder", F.lit("").alias("file_name"), F.lit(-1).alias("rec_idx"),
                          csv_line("folder_header").alias("line"))
    body = (records.where(F.col("rec_idx") >= 1)
            .select("folder", "file_name", "rec_idx", csv_line("cells").alias("line")))
    lines = head.unionByName(body)
    order = ["folder", F.when(F.col("rec_idx") < 0, 0).otherwise(1), "file_name", "rec_idx"]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("folder", "line")
     .write.mode("overwrite").partitionBy("folder").text(out_dir))


def file_record_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))


def folder_inventory(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per dropped file: read or why not, whether it supplies the header, rows added."""
    counts = file_record_counts(records)
    headers = folder_headers(records)
    f = (files.select("file_id", "folder", "file_name")
         .join(counts, "file_id", "left")
         .join(headers.select("folder", "header_file"), "folder", "left"))
    n = F.coalesce(F.col("n_records"), F.lit(0))
    status = F.coalesce(name_status("file_name"),
                        F.when(n == 0, F.lit("empty"))
                        .when(n == 1, F.lit("header_only"))
                        .otherwise(F.lit("read")))
    return f.select(
        "file_id", "folder", "file_name", status.alias("status"),
        (name_status("file_name").isNull() & (n > 0)
         & (F.col("file_name") == F.col("header_file"))).alias("is_header_source"),
        F.when(status == "read", n - 1).otherwise(F.lit(0)).cast("long").alias("data_records"))


def header_mismatches(records: DataFrame) -> DataFrame:
    """Read files whose own header differs from their folder's header."""
    headers = folder_headers(records)
    own = records.where(F.col("rec_idx") == 0).select("folder", "file_name", F.col("cells").alias("header"))
    return (own.join(headers, "folder")
            .where((F.col("file_name") != F.col("header_file"))
                   & (F.col("header") != F.col("folder_header")))
            .select("folder", "file_name", "header", "folder_header"))


def ragged_rows(records: DataFrame) -> DataFrame:
    """Data records whose cell count differs from their folder header's."""
    headers = folder_headers(records).select("folder", F.size("folder_header").alias("header_cells"))
    data = records.where(F.col("rec_idx") >= 1)
    return (data.join(headers, "folder")
            .where(F.size("cells") != F.col("header_cells"))
            .select("folder", "file_name", F.col("rec_idx").alias("record_no"),
                    F.size("cells").alias("n_cells"), F.col("header_cells").cast("int")))
