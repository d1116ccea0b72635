"""Landed officer extract files, given as their lines: parse, type and validate.

Each line is handled on its own with built-in expressions (a regular
expression splits the CSV fields), so parsing is a narrow, codegen'd
projection with no shuffle. Rules for a line:

* line 1 of each file is its header and is skipped; so are blank lines;
* one trailing carriage return is dropped;
* fields split on commas; a double-quoted field may hold commas and doubled quotes;
* a record is valid with exactly 15 fields in officers order, where ``id`` and
  the eight codes are empty or an optional minus and digits, optionally
  followed by ``.0``, within 64-bit (``id``) or 32-bit range, and dates are
  empty or real ``YYYY-MM-DD`` dates;
* empty fields are null and all other text is kept exactly.

An invalid line gets the first failing reason of ``field_count``,
``bad_integer`` and ``bad_date``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterstar.sources.tables import spread_if_few_partitions
from rosterstar.specs import OFFICER_COLUMNS, OFFICERS_SCHEMA

HEADER = ",".join(OFFICER_COLUMNS)
# One CSV field after its leading comma (the line gets one prepended): a quoted
# field ("" is a quote) up to the next comma, or else a run of non-commas, which
# keeps text after a closing quote together with the quotes. Every match holds its comma, so
# no match is empty and an empty first field is not skipped.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
INTEGER_PATTERN = r"^-?[0-9]+(\.0)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_one_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """CSV fields of one line, unquoted, with empty fields as null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def clean(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, clean)


def _integer_value(f: Column, dtype: T.DataType) -> Column:
    digits = F.regexp_replace(f, r"\.0\z", "")
    return F.when(f.rlike(INTEGER_PATTERN), digits.try_cast(dtype))


def _date_value(f: Column) -> Column:
    return F.when(f.rlike(DATE_PATTERN), F.try_to_date(f, "yyyy-MM-dd"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with ``kind`` (header, blank, valid, invalid), ``reason`` and typed fields.

    Keeps the input columns (``file``, ``line_no``, ``line``, ``landed_at``) and
    adds the 15 officers columns, typed, which are meaningful for valid lines.
    """
    text = strip_one_cr(F.col("line"))
    # The split runs once per line inside a generator (one output row per
    # line): the optimizer cannot copy a generator's output into the later
    # filters and projections, which would otherwise repeat the split once
    # per field reference.
    staged = lines.withColumn("__text", text).select(
        "*", F.explode(F.array(split_fields(F.col("__text")))).alias("__f")
    )
    fields = {name: F.col("__f")[i] for i, name in enumerate(OFFICER_COLUMNS)}
    typed, int_ok, date_ok = {}, [], []
    for field in OFFICERS_SCHEMA.fields:
        raw = fields[field.name]
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            typed[field.name] = _integer_value(raw, field.dataType)
            int_ok.append(raw.isNull() | typed[field.name].isNotNull())
        elif isinstance(field.dataType, T.DateType):
            typed[field.name] = _date_value(raw)
            date_ok.append(raw.isNull() | typed[field.name].isNotNull())
        else:
            typed[field.name] = raw
    count_ok = F.size("__f") == len(OFFICER_COLUMNS)
    all_ints = reduce(lambda a, b: a & b, int_ok)
    all_dates = reduce(lambda a, b: a & b, date_ok)
    is_header = F.col("line_no") == 1
    is_blank = F.col("__text") == ""
    reason = (
        F.when(is_header | is_blank, F.lit(None).cast("string"))
        .when(~count_ok, F.lit("field_count"))
        .when(~all_ints, F.lit("bad_integer"))
        .when(~all_dates, F.lit("bad_date"))
    )
    kind = (
        F.when(is_header, "header")
        .when(is_blank, "blank")
        .when(reason.isNull(), "valid")
        .otherwise("invalid")
    )
    return staged.select(
        *lines.columns,
        kind.alias("kind"),
        reason.alias("reason"),
        (is_header & (F.col("__text") == HEADER)).alias("header_ok"),
        *[F.when(count_ok, typed[c]).alias(c) for c in OFFICER_COLUMNS],
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread landed lines over the cores when they arrive as few large files."""
    return spread_if_few_partitions(lines)


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid records typed as officers, with ``file``, ``line_no`` and ``landed_at``."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind") == "valid").select(*OFFICER_COLUMNS, "file", "line_no", "landed_at")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-blank lines that are not valid records, with the reason."""
    classified = classify_lines(lines)
    return classified.where(F.col("kind") == "invalid").select("file", "line_no", "reason", "line", "landed_at")


def extract_date(file: Column) -> Column:
    """The date after ``extract_date=`` in a landed file's path."""
    return F.to_date(F.regexp_extract(file, r"extract_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
