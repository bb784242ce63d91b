"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchledger.operators.grouping import attach_summary
from pitchledger.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Lines end with CRLF, LF or CR. Large files are read in splits and numbered using cumulative line counts per split.
    """
    lines_df = spark.read.text(str(path), recursiveFileLookup=True).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines_df = materialize(lines_df, "text")
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    splits_df = splits_df.withColumn(
        "last_line",
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("split")),
    )
    joined_df = attach_summary(lines_df, splits_df, ["file_name", "split"], "lines")
    return joined_df.selectExpr(
        "file_name", "last_line - (last_place - place) AS line_no", "line_text"
    )
