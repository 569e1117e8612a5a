"""LibSVM text: writing labelled sparse vectors and reading them back.

A line is ``label i:v i:v ...`` with 1-based ascending indices. Writing and parsing are column
expressions over text lines, so both run in the JVM and scale with the number of lines; the
only global value, the inferred width, is a one-row aggregate joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parsing import NUMBER_PATTERN, strip_space

# A feature token: a 1-based index, a colon and a decimal number.
_TOKEN = r"^[1-9][0-9]*:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def libsvm_text(vectors: DataFrame) -> DataFrame:
    """One LibSVM line per vector (label, indices, values columns): ``line``.

    Indices are written 1-based; explicit zero values are written. Doubles use Spark's
    shortest round-trip text, so every value reads back as the same double.
    """
    entries = F.transform(
        F.arrays_zip("indices", "values"),
        lambda e: F.concat((e["indices"] + 1).cast("string"), F.lit(":"), e["values"].cast("string")),
    )
    line = F.concat_ws(" ", F.array(F.col("label").cast("string")), entries)
    return vectors.select(line.alias("line"))


def write_libsvm(vectors: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the feature folder ``path`` with LibSVM part files.

    Returns the written lines, read back from the folder.
    """
    libsvm_text(vectors).write.mode("overwrite").text(path)
    return vectors.sparkSession.read.text(path).select(F.col("value").alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse LibSVM lines (file_path, line_no, line) into sparse vectors.

    Output: file_path, line_no, label, line_width, indices (0-based ascending), values.
    Blank lines are skipped, zero values dropped, and ``line_width`` is the line's largest 1-based
    index, 0 without one. A malformed line stops the job with an error.
    """
    text = strip_space(F.col("line"))
    tokens = F.split(text, r"\s+")
    parsed = lines.where(text != F.lit("")).select(
        "file_path",
        "line_no",
        F.when(tokens.getItem(0).rlike(NUMBER_PATTERN), tokens.getItem(0).cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed LibSVM label: "), tokens.getItem(0))).cast("double"))
        .alias("label"),
        # A line with only a label has one token, so the slice of feature tokens is empty.
        F.transform(
            F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1))),
            lambda t: F.when(
                t.rlike(_TOKEN),
                F.struct(
                    (F.substring_index(t, ":", 1).cast("int") - 1).alias("index"),
                    F.substring_index(t, ":", -1).cast("double").alias("value"),
                ),
            ).otherwise(F.raise_error(F.concat(F.lit("malformed LibSVM token: "), t)).cast(
                "struct<index:int,value:double>"
            )),
        ).alias("entries"),
    )
    kept = F.array_sort(F.filter("entries", lambda e: e["value"] != 0.0))
    return parsed.select(
        "file_path",
        "line_no",
        "label",
        F.coalesce(F.array_max("entries.index") + 1, F.lit(0)).alias("line_width"),
        kept.getField("index").alias("indices"),
        kept.getField("value").alias("values"),
    )


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """The vectors of :func:`parse_lines` with one width: file_path, line_no, label, num_features, indices, values."""
    vectors = parse_lines(lines)
    width = vectors.agg(F.coalesce(F.max("line_width"), F.lit(0)).alias("num_features"))
    return vectors.crossJoin(F.broadcast(width)).select("file_path", "line_no", "label", "num_features", "indices", "values")
