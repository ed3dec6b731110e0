"""Column-level parsing of the raw daily summary feed (one row per text line).

Every decision is made from a line's own text, so the same functions serve the
batch ingest and the streaming ingest, and the outcome never depends on the
order in which lines arrive or how they are cut into batches.  All of it is
built-in Spark expressions (regular expressions, ``split``, ``try_cast``, no
lambdas), so it runs inside whole-stage code generation.

Patterns end in ``\\z``, not ``$``: in Java ``$`` also matches before a final line
break or carriage return, which would cut or accept one character too many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.operators.relational import bounded_broadcast
from doseflow.session import ensure_checkpoint_dir

# Header line of the daily summary feed, as written by the reporting offices.
FEED_HEADER = "report_day,area_code,total,male,female,first_doses,second_doses,office_id,area_name"
FIELD_NAMES = FEED_HEADER.split(",")
NUMERIC_FIELDS = ["total", "male", "female", "first_doses", "second_doses", "office_id"]
# Rejection reasons, in the order they are tested.
REASONS = ["bad_field_count", "bad_date", "bad_number", "inconsistent_total"]

# A comma outside double quotes: followed by an even number of quotes up to the end.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_bom_and_cr(line: Column | str) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(_c(line), "^\ufeff", ""), r"\r\z", "")


def _has_quote(text: Column) -> Column:
    return F.instr(text, '"') > 0


def split_fields(text: Column | str) -> Column:
    """Drop one trailing comma and split on commas outside double quotes.

    Lines without a quote take Java's single-character split; only lines
    that contain a quote pay for the quote-aware pattern.  Fields keep their
    quotes here; :func:`unquote` removes them.
    """
    body = F.regexp_replace(_c(text), r",\z", "")
    return F.when(_has_quote(body), F.split(body, _UNQUOTED_COMMA, -1)) \
        .otherwise(F.split(body, ",", -1))


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner ones."""
    return F.when(_has_quote(field), F.regexp_replace(
        F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1"), '""', '"')).otherwise(field)


def strict_long(text: Column | str) -> Column:
    """A base-10 integer that fits 64 bits, else null (no spaces, no decimals)."""
    t = _c(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("long"))


def strict_iso_date(text: Column | str) -> Column:
    """yyyy-MM-dd with a four-digit year that forms a real calendar date, else null."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def computed_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    A later filter on these columns would normally be pushed below the
    projection and re-evaluate their expressions once per reference; a
    one-element ``inline`` generator is a boundary filters cannot cross.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank / header / data), parsed fields and ``reason`` (null = accepted).

    Input columns: source_file, line_no, line.
    """
    split = computed_once(lines, {"_t": strip_bom_and_cr("line")})
    split = computed_once(split, {
        "kind": F.when(F.col("_t") == "", "blank").when(F.col("_t") == FEED_HEADER, "header")
        .otherwise("data"),
        "_f": F.when((F.col("_t") != "") & (F.col("_t") != FEED_HEADER), split_fields("_t"))})
    field = {name: unquote(F.try_element_at("_f", F.lit(i + 1)))
             for i, name in enumerate(FIELD_NAMES)}
    typed = {"_n": F.size("_f"), "report_day": strict_iso_date(field["report_day"]),
             **{name: strict_long(field[name]) for name in NUMERIC_FIELDS},
             "area_code": field["area_code"], "area_name": field["area_name"]}
    df = computed_once(split, typed)
    numbers_ok = F.lit(True)
    for name in NUMERIC_FIELDS:
        numbers_ok = numbers_ok & F.col(name).isNotNull()
    consistent = F.coalesce(
        (F.col("total") == F.try_add("male", "female"))
        & (F.col("total") == F.try_add("first_doses", "second_doses")), F.lit(False))
    reason = (F.when(F.col("kind") != "data", F.lit(None).cast("string"))
              .when(F.col("_n") != len(FIELD_NAMES), "bad_field_count")
              .when(F.col("report_day").isNull(), "bad_date")
              .when(~numbers_ok, "bad_number")
              .when(~consistent, "inconsistent_total"))
    return computed_once(df, {"reason": reason}).drop("_t", "_f", "_n")


ACCEPTED_COLUMNS = ["source_file", "line_no", "report_day", "area_code", "total", "male", "female",
                    "first_doses", "second_doses", "office_id", "area_name"]


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the data lines that pass every check, fields in header order."""
    return (classified.where((F.col("kind") == "data") & F.col("reason").isNull())
            .select(*ACCEPTED_COLUMNS))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """(source_file, line_no, line, reason) of the data lines that fail a check."""
    return (classified.where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "line", "reason"))


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its file's first line (smallest line_no), wherever it is.

    The first lines form a small table (one row per file, stored once) that is joined
    back on the file name; while it is small the lines are not shuffled.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    firsts = lines.groupBy("source_file").agg(F.min_by("line", "line_no").alias("_first"))
    return (lines.join(bounded_broadcast(firsts.checkpoint()), "source_file", "left")
            .where(~F.col("line").eqNullSafe(F.col("_first")))
            .select("source_file", "line_no", "line"))


def project_positions(lines: DataFrame) -> DataFrame:
    """Pick day text, area code, total and area name by position, ignoring quotes.

    One trailing carriage return and all trailing commas are removed; lines
    then empty are dropped.  Missing positions give null; text is not trimmed.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    df = lines.withColumn("_t", text).where(F.col("_t") != "")
    df = df.withColumn("_p", F.split(F.regexp_replace("_t", r",+\z", ""), ",", -1))
    return df.select(
        "source_file", "line_no",
        F.try_element_at("_p", F.lit(1)).alias("day_text"),
        F.try_element_at("_p", F.lit(2)).alias("area_code"),
        strict_long(F.try_element_at("_p", F.lit(3))).alias("total"),
        F.try_element_at("_p", F.lit(-1)).alias("area_name"))
