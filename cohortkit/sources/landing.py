"""Landing-folder CSV files delivered as text lines, parsed by each file's own header.

Input rows are (file_path, line_no, line). Line 1 of a file is its header; names are matched
ignoring case after dropping a leading byte-order mark, so column order may vary and extra
columns are ignored. A file whose header names all event columns is an events file; else one
naming the outcome columns is an outcomes file; any other file is rejected whole.

Fields follow CSV quoting: comma separator, double-quoted fields, a doubled quote inside quotes.
A line with broken quoting or a field count different from its header's is rejected. An
unquoted empty field is null, a quoted empty field is ''. Nothing is trimmed.

Plan: headers are one row per file; data lines join their header on ``file_path`` with the
salted join of ``cohortkit.operators.skew`` (a single file may hold a large share of all lines),
and every line is split with column expressions, never grouped per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parsing import view_name
from cohortkit.operators.skew import hot_keys, salted_join

EVENT_HEADER = ["patient_id", "event_id", "event_description", "timestamp", "value"]
OUTCOME_HEADER = ["patient_id", "timestamp", "label"]
OUTPUT_FIELDS = ["patient_id", "event_id", "event_description", "timestamp", "value", "label"]

# One CSV field: a quoted field (doubled quotes inside) or an unquoted run without comma or quote.
# Possessive, so that a long field needs no stack.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
# A whole line made of such fields separated by commas.
_LINE_SHAPE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# One field with the comma before it, applied to ',' || line so every field has one.
_FIELD_AFTER_COMMA = rf",({_FIELD})"

REJECT_NO_HEADER = "no_header"
REJECT_UNKNOWN_HEADER = "unknown_header"
REJECT_BAD_QUOTING = "bad_quoting"
REJECT_FIELD_COUNT = "field_count"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def csv_tokens(line: Column) -> Column:
    """Raw CSV fields of a well-formed line (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def unquote(token: Column) -> Column:
    """Field value of a raw token: null when empty and unquoted, else the text with quotes removed."""
    inner = F.regexp_replace(F.substring(token, 2, 1 << 30), '"\\z', "")
    inner = F.regexp_replace(inner, '""', '"')
    return F.when(token == F.lit(""), F.lit(None).cast("string")).when(token.startswith('"'), inner).otherwise(token)


@dataclass
class ParsedLanding:
    rows: DataFrame            # file_path, line_no, kind, patient_id ... label
    rejected_files: DataFrame  # file_path, reason
    rejected_lines: DataFrame  # file_path, line_no, line, reason


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: file_path, kind, width and each field's position.

    Positions are 1-based into the header's fields, 0 when absent; kind is null for a header
    that names neither the event nor the outcome columns.
    """
    text = F.regexp_replace(strip_cr(F.col("line")), "^\ufeff", "")
    names = F.transform(csv_tokens(text), lambda t: F.lower(unquote(t)))
    h = lines.where(F.col("line_no") == 1).select("file_path", names.alias("names"))
    events = F.forall(F.array(*[F.lit(c) for c in EVENT_HEADER]), lambda c: F.array_contains(F.col("names"), c))
    outcomes = F.forall(F.array(*[F.lit(c) for c in OUTCOME_HEADER]), lambda c: F.array_contains(F.col("names"), c))
    kind = F.when(events, F.lit("events")).when(outcomes, F.lit("outcomes"))
    def position(name: str) -> Column:
        found = F.array_position(F.col("names"), name).cast("int")
        in_events = found if name in EVENT_HEADER else F.lit(0)
        in_outcomes = found if name in OUTCOME_HEADER else F.lit(0)
        return F.when(kind == "events", in_events).when(kind == "outcomes", in_outcomes) \
            .otherwise(F.lit(0)).alias(f"pos_{name}")

    positions = [position(name) for name in OUTPUT_FIELDS]
    return h.select("file_path", kind.alias("kind"), F.size("names").alias("width"), *positions)


def parse_landing(lines: DataFrame, rows_per_salt: int | None = None) -> ParsedLanding:
    """Parse landing lines into raw event and outcome rows (see the module docstring)."""
    hdr = headers(lines)
    files = lines.select("file_path").distinct()
    no_header = files.join(hdr, "file_path", "left_anti").select("file_path", F.lit(REJECT_NO_HEADER).alias("reason"))
    unknown = hdr.where(F.col("kind").isNull()).select("file_path", F.lit(REJECT_UNKNOWN_HEADER).alias("reason"))
    rejected_files = no_header.unionByName(unknown)

    data = lines.where(F.col("line_no") > 1).select("file_path", "line_no", strip_cr(F.col("line")).alias("line")) \
        .where(F.col("line") != F.lit(""))
    counts = data.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    hot = hot_keys(counts, "file_path", "lines", **({"rows_per_salt": rows_per_salt} if rows_per_salt else {}))
    joined = salted_join(data, hdr.where(F.col("kind").isNotNull()), "file_path", hot, ["line_no"])

    tokens = csv_tokens(F.col("line"))
    shaped = F.col("line").rlike(_LINE_SHAPE)
    reason = F.when(~shaped, F.lit(REJECT_BAD_QUOTING)).when(F.size(tokens) != F.col("width"), F.lit(REJECT_FIELD_COUNT))
    checked = joined.withColumn("reason", reason)
    rejected_lines = checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")

    good = checked.where(F.col("reason").isNull()).withColumn("tokens", tokens)
    fields = [
        F.when(F.col(f"pos_{name}") > 0, unquote(F.element_at(F.col("tokens"), F.col(f"pos_{name}"))))
        .otherwise(F.lit(None).cast("string")).alias(name)
        for name in OUTPUT_FIELDS
    ]
    rows = good.select("file_path", "line_no", "kind", *fields)
    return ParsedLanding(rows=rows, rejected_files=rejected_files, rejected_lines=rejected_lines)


def view_names(lines: DataFrame) -> DataFrame:
    """Each distinct file path with the view name a loader gives it by default."""
    return lines.select("file_path").distinct().select("file_path", view_name(F.col("file_path")).alias("view_name"))
