"""CSV options and reader for the dialect used by SQL databases and spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    when,
)

from rollbook.functions.parsing import TIME_OF_DAY, strict_cast
from rollbook.model.tables import TIME_OF_DAY_COLUMNS, Table

# RFC 4180 quoting with no whitespace trimming. An explicit line separator stops the reader from
# normalizing line breaks inside a value. Multiline CSV isn't splittable, so cap the rows per file.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def read_csv_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a database table export from a CSV file or, for a large table, a directory of files.

    The header must list the declared columns in order. An unquoted empty field is null and a quoted
    one is an empty string; times of day are ``HH:MM:SS``. A value that can't be cast to its column
    type fails the job.
    """
    # Spark reads any field equal to nullValue as null, even if quoted, so use an unused sentinel.
    raw_df = (
        spark.read.schema(", ".join(f"{column} string" for column in table.columns))
        .options(
            **LOSSLESS_CSV_OPTIONS,
            nullValue="\0",
            enforceSchema="false",
            mode="FAILFAST",
        )
        .csv(path)
    )
    return raw_df.select(
        *(
            _cast_or_raise(name, sql_type).alias(name)
            for name, sql_type in table.columns.items()
        )
    )


def _cast_or_raise(column: str, sql_type: str) -> Column:
    if sql_type == "timestamp_ntz":
        # Unlike timestamps in dumps, exported timestamps include fractional seconds.
        value = col(column).try_cast(sql_type)
    else:
        value = strict_cast(
            column, TIME_OF_DAY if column in TIME_OF_DAY_COLUMNS else sql_type
        )
    cast_error = raise_error(concat(lit(f"bad value for {column}: "), column))
    return when(isnotnull(column), coalesce(value, cast_error))
