"""Delivered loan files: CSV text lines to typed raw rows.

Files arrive as text lines (``file_name``, ``line_no``, ``line``,
``delivered_at``). A file may be delivered again; only its latest delivery
counts, and a line listed twice in one delivery counts once.

Parsing is done with built-in expressions only, so it runs inside whole-stage
code generation on the executors:

* each line gets a leading comma, and every field is matched as a comma
  followed by either a quoted field (quotes doubled inside) or a run of
  characters that are neither commas nor quotes;
* a line is well formed when its matches cover it exactly and there are 40
  of them, so a stray quote, a truncated quoted field or a wrong number of
  fields all send the line to the quarantine;
* fields bind to the 40 raw columns by position; an empty field is NULL and
  a numeric field that does not read as a number is NULL ('NaN' reads as NaN).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.schemas import RAW_LOAN_COLUMNS
from loanlens.sources.storage import run_concurrently, write_parquet

FIELD_COUNT = len(RAW_LOAN_COLUMNS)

# One CSV field preceded by its comma. Possessive quantifiers keep the regex
# engine from backtracking (or recursing) over long quoted text.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'


LINE_KEY = ["file_name", "line_no", "delivered_at"]


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, copies included.

    The latest delivery per file is a small aggregate (one row per file) that
    adaptive execution broadcasts into the semi join, so the lines are not shuffled.
    """
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, on=["file_name", "delivered_at"], how="left_semi")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, copies removed."""
    return current_lines(lines).dropDuplicates(LINE_KEY)


def csv_tokens(line: Column) -> Column:
    """The raw field texts of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; an empty field is NULL."""
    inner = F.substring(token, 2, F.length(token) - 2)
    return (
        F.when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(token == "", F.lit(None).cast("string"))
        .otherwise(token)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their field texts and a well-formed flag.

    Line 1 of each file is the header and blank lines carry no data; both are
    left out here.
    """
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    tokens = csv_tokens(F.col("line"))
    with_tokens = data.select("file_name", "line_no", "line", "delivered_at", tokens.alias("tokens"))
    covered = F.aggregate("tokens", F.lit(0), lambda acc, t: acc + F.length(t) + 1)
    field_count = F.size("tokens")
    well_formed = (covered == F.length("line") + 1) & (field_count == FIELD_COUNT)
    return with_tokens.select(
        "file_name", "line_no", "line", "delivered_at",
        F.when(covered == F.length("line") + 1, field_count).alias("field_count"),
        F.transform("tokens", unquote).alias("fields"),
        well_formed.alias("well_formed"),
    )


def typed_rows(parsed: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Well-formed lines bound by position to the 40 raw columns and their types."""
    columns = []
    for position, (name, kind) in enumerate(RAW_LOAN_COLUMNS):
        text = F.get(F.col("fields"), position)
        columns.append((text.try_cast(kind) if kind != "string" else text).alias(name))
    return parsed.where("well_formed").select(*keep, *columns)


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Lines set aside: their file, line number, text, and the fields found."""
    return parsed.where(~F.col("well_formed")).select(
        "file_name", "line_no", "delivered_at", "line", "field_count",
        F.when(F.col("field_count").isNull(), F.lit("unbalanced quotes"))
        .otherwise(F.format_string("%d fields, expected %d", F.col("field_count"), F.lit(FIELD_COUNT)))
        .alias("reason"),
    )


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of the latest delivery of every file."""
    malformed = malformed_rows(parse_lines(current_lines(lines)))
    return typed_rows(parse_lines(latest_deliveries(lines))), malformed.dropDuplicates(LINE_KEY)


def ingest_to(lines: DataFrame, rows_path: str, quarantine_path: str) -> DataFrame:
    """Parse the latest deliveries, write good rows and quarantined lines, return the rows.

    Each output is one pass over the lines; nothing is kept on the executors,
    so a lost one costs only its running tasks.
    """
    parsed = parse_lines(latest_deliveries(lines))
    run_concurrently([
        lambda: write_parquet(typed_rows(parsed), rows_path),
        lambda: write_parquet(malformed_rows(parsed), quarantine_path),
    ])
    return lines.sparkSession.read.parquet(rows_path)


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines per delivered file and reason, with the first and last line numbers."""
    return quarantined.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
