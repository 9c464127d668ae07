"""Readers for the raw export files of the applicant-tracking system.

* Job postings, education and applications arrive as CSV with a header.
  Every column is read as text, by header name, with RFC-4180 quoting
  (quoted commas and line breaks, doubled quotes).  Empty fields are NULL.
* Candidates arrive as JSON documents, each a top-level array of objects.
  A document cannot be split, so this source scales by file count.
* Status events arrive as JSON Lines, one object per line (splittable).

JSON sources are read with a declared schema: no inference pass over the
data, and types do not drift between runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.functions.text import empty_to_null
from talentflow.sources.lake import run_concurrently

# Text layout of timestamps in exported JSON and CSV: microsecond precision.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Columns for what doesn't fit the declared schema: whole records, and keys that it lacks.
CORRUPT_RECORD, OTHER_FIELDS = "_corrupt_record", "_other_fields"

JOBS_COLUMNS = ("job_id", "title", "department", "posted_date", "status",
                "location", "description", "updated_at")
EDUCATION_COLUMNS = ("candidate_id", "institution", "degree", "field_of_study",
                     "graduation_year", "gpa")
APPLICATIONS_COLUMNS = ("application_id", "job_id", "candidate_id", "apply_date",
                        "source", "cover_letter", "loaded_at")

PROFILE_TYPE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("years_experience", T.IntegerType()),
    T.StructField("open_to_remote", T.BooleanType()),
])

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("profile", PROFILE_TYPE),
    T.StructField("created_at", T.TimestampNTZType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("application_id", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, unpacked if it is compressed; None for an empty file."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files at ``path`` and in its subfolders by their header line. Empty files are left out."""
    files = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where("length > 0").select("path").orderBy("path").collect()]
    groups: dict[str, list[str]] = {}
    for file, header in zip(files, run_concurrently([lambda f=f: _first_line(spark, f) for f in files], max_parallel=16)):
        groups.setdefault(header, []).append(file)
    return groups


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  multi_line: bool = True) -> DataFrame:
    """Read header CSV files with every column as text: ``columns`` first, then any others by name.

    Files may have different columns, or the same ones in another order. Values go
    to the column that the file's own header names; a column that a file lacks is
    NULL for its rows. A column of ``columns`` that no file has is an error.

    ``multi_line`` keeps quoted line breaks inside a field; it makes each
    file one split, so large exports should arrive as many files.
    """
    groups = files_by_header(spark, path)
    if not groups:
        if columns is None:
            raise ValueError(f"no CSV file with a header at {path}")
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    reader = (spark.read
              .option("header", True)
              .option("inferSchema", False)
              .option("enforceSchema", False)
              .option("multiLine", multi_line)
              .option("quote", '"')
              .option("escape", '"')
              .option("mode", "PERMISSIVE"))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [reader.csv(files) for _, files in sorted(groups.items())])
    df = empty_to_null(df)
    missing = [c for c in columns or () if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}; the headers have {df.columns}")
    return df.select(*columns or (), *sorted(c for c in df.columns if c not in (columns or ())))


def read_json_document(spark: SparkSession, path: str,
                       schema: T.StructType = CANDIDATES_SCHEMA) -> DataFrame:
    """Read JSON documents that each hold an array of objects, one row per element.

    A document that can't be read to its end has one row, with its text in ``_corrupt_record``.
    """
    return (spark.read.schema(T.StructType([*schema, T.StructField(CORRUPT_RECORD, T.StringType())]))
            .option("multiLine", True)
            .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
            .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
            .option("mode", "PERMISSIVE")
            .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = EVENTS_SCHEMA,
                    mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON Lines files, one object per line, without losing keys that ``schema`` lacks.

    Such keys are kept with their values in ``_other_fields``, one JSON object.
    PERMISSIVE keeps the text of a line that is malformed or has a value of the wrong
    type in ``_corrupt_record``, DROPMALFORMED leaves such lines out, FAILFAST raises.
    """
    lines = spark.read.text(path).where(~F.col("value").rlike(r"\A\s*\z"))
    whole = T.StructType([*schema, T.StructField(CORRUPT_RECORD, T.StringType())])
    options = {"timestampNTZFormat": TIMESTAMP_TEXT_FORMAT, "columnNameOfCorruptRecord": CORRUPT_RECORD,
               "mode": "FAILFAST" if mode == "FAILFAST" else "PERMISSIVE"}
    others = F.map_filter(F.from_json("value", "map<string,variant>"), lambda key, _: ~key.isin(*schema.names))
    read = (lines.select(F.from_json("value", whole, options).alias("_row"), F.when(F.size(others) > 0, F.to_json(others)).alias(OTHER_FIELDS))
            .select("_row.*", OTHER_FIELDS))
    return read if mode == "PERMISSIVE" else read.where(F.col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)


def json_text_of_rows(df: DataFrame) -> DataFrame:
    """One JSON object text per row (column ``value``), timestamps in microseconds."""
    return df.select(F.to_json(F.struct(*df.columns),
                               {"timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
                                "ignoreNullFields": "true"}).alias("value"))
