"""Read and write CSV files with one header line and doubled quotes as the only escape sequence.

Fields are read as strings and mapped by position. :mod:`rowferry.operators.records` casts them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.layouts import Field

# Holds the raw text of a record with the wrong number of fields.
CORRUPT_RECORD_COLUMN = "misshapen"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Matches a raw field: either a quoted string or everything up to the next comma.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,]*+'

# Readers skip blank lines, so an empty record is written as a single quoted empty field.
_EMPTY_RECORD = '""'

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def read_csv_files(
    spark: SparkSession, path: str, fields: Sequence[Field], *, multi_line: bool = True
) -> DataFrame:
    """Read CSV records with their source ``file_name``, skipping blank lines.

    Supporting line breaks in quoted fields limits Spark to one task per file. If there are none,
    pass ``multi_line=False`` so that Spark can split large files.
    """
    reader = spark.read.schema(_text_schema(fields)).options(**_READ_OPTIONS)
    df = reader.csv(path, header=True, multiLine=multi_line)
    corrupt_record = F.when(
        F.col(CORRUPT_RECORD_COLUMN) == _EMPTY_RECORD, ""
    ).otherwise(F.col(CORRUPT_RECORD_COLUMN))
    return df.select("_metadata.file_name", "*").withColumn(
        CORRUPT_RECORD_COLUMN, corrupt_record
    )


def split_csv_records(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the CSV record in each row's ``record_text`` and add its fields as columns.

    Uses a regex because ``from_csv`` treats U+FFFF as the end of its input.
    """
    text = F.col("record_text")

    # Wrap the result in a generator so a later filter cannot make Spark reparse it for every field.
    matches = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(f",({_FIELD_PATTERN})")
    )
    split_df = df.withColumn("_written", F.explode(F.array(matches)))
    raw_fields = F.col("_written")
    values = {
        field.name: _unquote_field(F.get(raw_fields, i))
        for i, field in enumerate(fields)
    }
    corrupt_record = F.when(
        text != "", F.when(F.size(raw_fields) != len(fields), text)
    ).otherwise("")
    parsed = F.struct(*(value.alias(name) for name, value in values.items()))
    return split_df.select(
        *df.columns,
        F.inline(F.array(parsed)),
        corrupt_record.alias(CORRUPT_RECORD_COLUMN),
    )


def extract_first_field(record: Column) -> Column:
    """Extract the first field of a CSV record, even if the rest is malformed."""
    return _unquote_field(F.regexp_extract(record, rf"\A({_FIELD_PATTERN})", 1))


def record_text(struct_column: str, fields: Sequence[Field]) -> Column:
    """Rebuild a CSV record from a struct of string fields, or return its raw text if corrupt."""
    csv_text = F.to_csv(
        F.struct(*(f"{struct_column}.{field.name}" for field in fields)), _DIALECT
    )
    return F.coalesce(f"{struct_column}.{CORRUPT_RECORD_COLUMN}", csv_text)


def write_csv_files(df: DataFrame, path: str, fields: Sequence[Field]) -> None:
    """Write each row's ``record_text`` verbatim, to one file per partition, each with a header."""
    header = ",".join(field.name for field in fields) + "\n"
    text = F.when(F.col("record_text") != "", F.col("record_text")).otherwise(
        _EMPTY_RECORD
    )
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines_df = df.select(F.concat(F.when(is_first_row, header).otherwise(""), text))
    lines_df.write.option("maxRecordsPerFile", 0).text(path)


def _unquote_field(raw_field: Column) -> Column:
    """Unquote a raw field. Empty fields, quoted or not, become null to match the file reader."""
    unquoted = F.replace(
        F.substring(raw_field, 2, F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    return F.when(~raw_field.isin("", '""'), value)


def _text_schema(fields: Sequence[Field]) -> str:
    return ", ".join(
        f"{name} string"
        for name in (*(field.name for field in fields), CORRUPT_RECORD_COLUMN)
    )
