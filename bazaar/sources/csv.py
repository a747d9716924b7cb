"""Reading raw CSV exports as all-text tables.

Exports have a header row, UTF-8 text (a byte-order mark is skipped), commas
between fields and double quotes around fields that need them, with a quote
inside a field written twice. Fields may hold commas, quotes, backslashes and
line breaks. Every column is read as text; empty fields and the usual NA tokens
become NULL, and every other value is kept exactly as written (leading zeros,
surrounding spaces, tabs, accents). A row with too many or too few fields fails
the read.

Rows should end with LF: a CR LF inside a quoted field is then kept as is. With
CR LF row endings, line breaks inside quoted fields come back as LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that means "no value" in an export: the default NA token list of the
# pandas CSV reader, so files written by common tools round-trip.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quoted line break may stand anywhere, so one task reads each file. Exports are cut into
# files of so many rows, some 50 MB of usual text, for several tasks to share a table.
ROWS_PER_FILE = 250_000

# File streams forget files, and skip unseen ones, past an age of a week unless told otherwise.
# Exports may be late by any time, so no file is ever too old.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NA tokens with NULL in every column."""
    tokens = list(NA_TOKENS)
    return df.select(
        *[F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def read_export_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read one CSV export (a file or a folder of files) as an all-text table.

    Columns are named by the header unless ``schema`` declares them. With
    ``multi_line`` (the default) quoted line breaks are supported, and each file
    is read by one task; for very large exports split into many files, or pass
    ``multi_line=False`` when no field holds a line break so files are split.
    A missing path raises ``AnalysisException`` before anything is read.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return null_tokens_to_null(reader.csv(path))


def write_export_csv(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, partition_by: str | None = None
) -> str:
    """Write ``df`` as CSV exports readable by :func:`read_export_csv` (a folder of part files).

    No file holds more than ``rows_per_file`` rows, and each has the header. With ``partition_by``
    each value of that column gets a folder of its own and is left out of the files. NULL is written
    as an empty field and an empty string as ``""``; spaces are kept and rows end with LF.
    """
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "inferSchema")})
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*([partition_by] if partition_by else []))
        .csv(path)
    )
    return path
