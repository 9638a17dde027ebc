"""Read and write UTF-8 TSV files with a header row, compatible with spreadsheets and pandas.

Fields containing a tab, double quote or line break are quoted, with inner quotes doubled.
Backslashes are literal. Nulls are written as empty fields, so empty strings are read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from formline.sources.storage import ALWAYS_MARK_SUCCESS

# Set to false if no field contains a line break, so that files can be split across tasks. A file
# that does contain a multiline field then fails the job.
LINE_BREAKS_SETTING = "spark.formline.tsvLineBreaks"

_DIALECT = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    **ALWAYS_MARK_SUCCESS,
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with one TSV file per partition, each with a header row."""
    df.write.mode("overwrite").options(**_DIALECT, **_WRITE_OPTIONS).csv(path)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a TSV file or folder. Without a schema, all columns are strings named by the header.

    A header that doesn't match the schema, or a value that can't be parsed as its type, fails the
    job instead of producing nulls.
    """
    # Only string columns can contain line breaks, so files without them are always splittable.
    has_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    is_multiline = (
        has_strings and spark.conf.get(LINE_BREAKS_SETTING, "true").lower() != "false"
    )
    # Partial rows are detected by field count, which Spark checks only without column pruning.
    reader = spark.read.options(
        **_DIALECT,
        multiLine=is_multiline,
        columnPruning=not has_strings,
        enforceSchema=False,
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")


def read_numeric_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_tsv`, but accept integers formatted as ``1.0``.

    pandas writes integer columns this way when they contain nulls.
    """
    widened_fields = [
        (
            StructField(field.name, DoubleType())
            if field.dataType == IntegerType()
            else field
        )
        for field in schema
    ]
    return read_tsv(spark, path, StructType(widened_fields)).to(schema)


def export_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as TSV and read it back with the same schema."""
    write_tsv(df, path)
    return read_tsv(df.sparkSession, path, df.schema)
