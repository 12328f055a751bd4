"""CSV I/O for user uploads, which may contain quoted fields, multiline values and invalid rows."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marginflow.sources.schemas import TEXT, struct
from marginflow.sources.scratch import stage

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write a DataFrame to a new folder of CSV files that round-trip through `read_csv`.

    Multiline CSV files cannot be split across tasks when read, so files are kept small.
    """
    df.write.options(**DIALECT, maxRecordsPerFile=rows_per_file).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Collection[str] = (),
    line_sep: str = "\n",
) -> tuple[DataFrame, DataFrame]:
    """Read and validate CSV files against a schema, returning (valid rows, rejected rows).

    Both include a `source_file` column. A row is rejected if it has the wrong number of fields, a
    value that cannot be cast to its column's type, or a null in a required column. Rejected rows
    keep their raw strings and include a `reason`. The read fails if a header differs from the schema.
    """
    raw_schema = struct(**dict.fromkeys(schema.names, TEXT), malformed_row=TEXT)
    raw_df = spark.read.options(**DIALECT).csv(
        path,
        raw_schema,
        multiLine=True,
        lineSep=line_sep,
        enforceSchema=False,
        columnNameOfCorruptRecord="malformed_row",
    )
    errors = [_validation_error(field, field.name in required) for field in schema]
    malformed = F.when(F.col("malformed_row").isNotNull(), "wrong number of fields")
    checked_df = raw_df.withColumns(
        {
            "source_file": F.col("_metadata.file_name"),
            "reason": F.coalesce(malformed, *errors),
        }
    )
    checked_df = stage(checked_df, "csv-rows")
    typed_cols = (
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    )
    valid_df = checked_df.filter("reason IS NULL").select(*typed_cols, "source_file")
    return valid_df, checked_df.filter("reason IS NOT NULL")


def _validation_error(field: StructField, required: bool) -> Column:
    raw_value = F.col(field.name)
    cast_failed = raw_value.isNotNull() & raw_value.try_cast(field.dataType).isNull()
    error = F.when(
        cast_failed, f"{field.name} is not a valid {field.dataType.simpleString()}"
    )
    return (
        error.when(raw_value.isNull(), f"{field.name} is missing")
        if required
        else error
    )
