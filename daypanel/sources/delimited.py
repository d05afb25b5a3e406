"""Readers for delimited text files landed from the public sources.

Files are read with every column as text (no inference), so zero-padded
codes keep their zeros and dirty counts can be parsed deliberately later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.parse import parse_decimal, parse_int, parse_iso_date

# Encoding names accepted for the landed files, mapped to the Java names.
ENCODINGS = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1", "utf-8": "UTF-8", "utf8": "UTF-8"}

# One field of a record and the comma before it.  A quoted field ends at its
# closing quote, or with the line if it has none.
FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*|$)|[^,]*)'
QUOTED = r'^"((?:[^"]++|"")*+)'
# How the text of a field becomes a value of a declared type; what doesn't parse is NULL.
PARSERS = {"string": lambda c: c, "date": parse_iso_date, "bigint": parse_int, "double": parse_decimal}


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    sep: str = ",",
    encoding: str = "utf-8",
    glob: str | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Read CSV or TSV files with a header, all columns as strings.

    Only empty fields become NULL.  ``glob`` filters the files of a folder
    (for example ``*.csv.gz``), and ``with_file_name`` adds the source file's
    name as ``source_file``.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("encoding", ENCODINGS.get(encoding.lower(), encoding))
        .option("mode", "PERMISSIVE")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(paths)
    if with_file_name:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A list of names, one per line, as a one-column DataFrame ``name``."""
    return spark.read.text(path).select(F.trim("value").alias("name")).where(F.col("name") != "")


def split_record(line: Column | str) -> Column:
    """The fields of a comma-separated line, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)
    unquoted = lambda f: F.replace(F.regexp_extract(f, QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(F.startswith(f, F.lit('"')), unquoted(f)).otherwise(f))


def bind_records(lines: DataFrame, schema: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed records of delivered files whose columns differ in order and number.

    ``lines``: (file_name, line_no, line), where line 1 of a file names its
    columns.  ``schema``: for each output column the name in the files and its
    type (string, date, bigint or double).  A column that a file lacks, a field
    missing at a line's end and a value that doesn't parse are NULL.

    Returns file_name, line_no, the columns of ``schema``, and ``reason`` with
    the ``line`` itself where it is rejected: 'header' if its file has none,
    'fields' if it has more fields than the header.  Empty lines are skipped.
    """
    named = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(split_record(F.max("line")).alias("_names"))
    # Where each wanted column stands is worked out once for a file.
    places = named.select("file_name", F.size("_names").alias("_width"), *[F.array_position("_names", name).cast("int").alias(f"_{c}") for c, (name, _) in schema.items()])
    records = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).withColumn("_fields", split_record("line"))
    joined = records.join(places, "file_name", "left")
    reason = F.when(F.col("_width").isNull(), F.lit("header")).when(F.size("_fields") > F.col("_width"), F.lit("fields"))

    def value(column: str, kind: str) -> Column:
        place = F.col(f"_{column}")
        return PARSERS[kind](F.when(reason.isNull() & (place > 0), F.get("_fields", place - 1))).alias(column)

    return joined.select("file_name", "line_no", *[value(c, kind) for c, (_, kind) in schema.items()], reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"))
