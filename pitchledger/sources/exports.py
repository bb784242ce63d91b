"""Exports for external tools: CSV backups of player records, and Parquet partitioned by season.

Overwrites are atomic: each version is written to its own folder and becomes the current version only once
it is complete. A failed write therefore leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from pitchledger.functions.csv_lines import SEPARATOR, split_records
from pitchledger.operators import restore
from pitchledger.schemas import PLAYER_RECORD, RECORD_COLUMNS
from pitchledger.sources import files

# Spark's defaults would trim fields, escape quotes with a backslash, drop NUL characters and quote empty strings.
_CSV_DIALECT = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain line breaks, so files are not splittable and must stay small. This is about 25 MB per file.
_RECORDS_PER_CSV_FILE = 100_000


def write_backup(records_df: DataFrame, location: str) -> str:
    """Overwrite the backup at ``location`` with the 26 record columns, and return the folder of CSV files."""
    writer = records_df.selectExpr(*RECORD_COLUMNS).write.format("csv")
    writer = writer.options(**_CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_CSV_FILE)
    return _overwrite(records_df.sparkSession, location, writer, PLAYER_RECORD)


def read_backup(spark: SparkSession, location: str) -> DataFrame:
    """Read the records that ``check_backup`` validates. A corrupt record fails evaluation instead of losing values.

    Nulls and empty strings are written identically, so both are read back as null, including in name columns.
    """
    error_types = [
        error_type
        for error_type in restore.BACKUP_ERRORS
        if error_type != "missing_name"
    ]
    return restore.parse_records_strict(
        restore.validate_lines(_backup_records(spark, location), error_types)
    ).select(*RECORD_COLUMNS)


def check_backup(spark: SparkSession, location: str) -> DataFrame:
    """Run ``restore.validate_lines`` on the current backup at ``location``, or its ``.csv`` files if none is published.

    Each file starts with a header, and ``line_no`` counts CSV records. An unterminated record is treated as truncated.
    """
    return restore.validate_lines(
        _backup_records(spark, location), restore.BACKUP_ERRORS
    )


def _backup_records(spark: SparkSession, location: str) -> DataFrame:
    csv_glob = files.join_path(location, "*.csv")
    is_unversioned = not files.latest_version(spark, location) and files.has_files(
        spark, csv_glob
    )
    contents_df = spark.read.text(
        csv_glob if is_unversioned else current_folder(spark, location), wholetext=True
    )
    records = explode(array(split_records(col("value"), len(RECORD_COLUMNS))))
    return (
        contents_df.select("_metadata.file_name", records.alias("records"))
        .selectExpr("file_name", "size(records) AS last", "records")
        .selectExpr("file_name", "last", "posexplode(records)")
        .selectExpr(
            "file_name",
            "pos + 1L AS line_no",
            "col AS line_text",
            "pos + 1 = last AS is_cut_off",
        )
    )


def write_by_season(df: DataFrame, location: str) -> str:
    """Overwrite the export at ``location``, and return the folder containing the ``season=<label>`` partitions."""
    return _overwrite(
        df.sparkSession,
        location,
        df.write.format("parquet").partitionBy("season"),
        df.schema,
    )


def read_by_season(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of the season-partitioned export."""
    manifest = _current(spark, location)
    schema = StructType.fromJson(manifest["schema"])
    # Partition paths do not distinguish empty strings from nulls, and season labels are never null.
    return (
        spark.read.schema(schema)
        .parquet(manifest["path"])
        .fillna({"season": ""})
        .selectExpr(*schema.names)
    )


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the data folder of the current backup or export at ``location``."""
    return _current(spark, location)["path"]


def _current(spark: SparkSession, location: str) -> dict:
    version = files.latest_version(spark, location)
    if version == 0:
        raise FileNotFoundError(f"nothing has been written to {location}")
    return files.read_version(spark, location, version)


def _overwrite(
    spark: SparkSession, location: str, writer: DataFrameWriter, schema: StructType
) -> str:
    version = files.latest_version(spark, location) + 1
    path = files.unique_path(files.absolute_path(spark, location), f"v{version}")
    writer.save(path)
    files.publish_version(
        spark, location, version, {"path": path, "schema": schema.jsonValue()}
    )
    return path
