"""Order exports of the older shop system: raw CSV lines to typed order rows.

The exports arrive as text lines (file name, line number, line). Parsing runs
as column expressions on every line independently, so it is a map-only stage;
only the final de-duplication by order id shuffles.

Rules:
* line 1 of each file is the header; a leading byte-order mark and one trailing
  carriage return are ignored on every line; empty lines are skipped;
* fields are split on commas outside double quotes; quoted fields lose their
  quotes and doubled quotes inside become one;
* a whole field equal to one of the null tokens is null;
* a line is valid with exactly 14 fields, an integer order id, a real day-first
  ``dd-MM-yyyy HH:mm`` time and numbers that parse; otherwise it is quarantined
  with the first failing check as its reason;
* one row per order id: the valid line with the greatest (file, line number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.schemas import ORDERS360

# Field texts that stand for a missing value in the exports.
NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "nan", "NaN", "None")
# Commas between fields are turned into line feeds for splitting; a line holds none of its own.
FIELD_BREAK = "\n"
# Export times are day-first, dd-MM-yyyy HH:mm, with two-digit fields and a four-digit year.
EXPORT_DATE_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}\z"
INTEGER_SHAPE = r"^[+-]?\d+\z"
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

FIELD_COUNT = len(ORDERS360.fields)
INTEGER_FIELDS = ("user_id", "website_session_id", "items_purchased", "is_repeat_session")
DECIMAL_FIELDS = ("price_usd", "cogs_usd", "refund_amount_usd")

REASONS = ("field_count", "bad_order_id", "bad_date", "bad_number")


def _clean_text(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def _split_fields(text: Column) -> Column:
    """The fields of a line: its parts between commas that lie outside double quotes.

    A comma is outside when an even number of quotes follows it. Cut at the quotes
    and counted from the line's end, the commas of every other part are. This takes
    time in line with the length, whatever the line holds.
    """
    from_end = F.reverse(F.split(text, '"', -1))
    marked = F.transform(from_end, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", FIELD_BREAK)).otherwise(part))
    return F.split(F.array_join(F.reverse(marked), '"'), FIELD_BREAK, -1)


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.rlike('^".*"$') & (F.length(f) >= 2),
                  F.regexp_replace(inner, '""', '"')).otherwise(f)


def _null_token(f: Column) -> Column:
    return F.when(f.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(f)


def _export_time(d: Column) -> Column:
    """Zone-less time from a ``dd-MM-yyyy HH:mm`` text, or null when it is not a real time.

    The digits are taken by position after a shape check and the time is built
    from them, so the result depends neither on date parser settings nor on the
    session time zone; impossible days or hours (31 February, hour 25) give null.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(d, start, length).cast("int")

    return F.when(d.rlike(EXPORT_DATE_SHAPE), F.try_make_timestamp_ntz(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0)))


def _int_ok(f: Column, type_name: str) -> Column:
    return f.isNull() | (f.rlike(INTEGER_SHAPE) & f.try_cast(type_name).isNotNull())


def _decimal_ok(f: Column) -> Column:
    return f.isNull() | (f.rlike(DECIMAL_SHAPE) & f.try_cast("decimal(18,2)").isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, typed values and the first failing check (or null)."""
    text = _clean_text(F.col("line_text"))
    data = (lines.select("export_file", "line_number", "line_text", text.alias("text"))
            .where((F.col("line_number") != 1) & (F.col("text") != "")))
    fields = F.transform(_split_fields(F.col("text")), lambda f: _null_token(_unquote(f)))
    data = data.withColumn("fields", fields)
    names = [f.name for f in ORDERS360.fields]
    field = {name: F.col("fields")[i] for i, name in enumerate(names)}
    date = field["order_date"]
    date_ok = date.isNotNull() & _export_time(date).isNotNull()
    numbers_ok = F.lit(True)
    for name in INTEGER_FIELDS:
        numbers_ok = numbers_ok & _int_ok(field[name], "int" if name == "is_repeat_session"
                                          else "bigint")
    for name in DECIMAL_FIELDS:
        numbers_ok = numbers_ok & _decimal_ok(field[name])
    id_ok = field["order_id"].isNotNull() & _int_ok(field["order_id"], "bigint")
    reason = (F.when(F.size("fields") != FIELD_COUNT, F.lit("field_count"))
              .when(~id_ok, F.lit("bad_order_id"))
              .when(~date_ok, F.lit("bad_date"))
              .when(~numbers_ok, F.lit("bad_number")))
    return data.withColumn("reason", reason)


def _typed(field: dict[str, Column]) -> list[Column]:
    stamp = _export_time(field["order_date"])
    out = []
    for f in ORDERS360.fields:
        c = field[f.name]
        if f.name == "order_date":
            out.append(stamp.alias(f.name))
        elif f.dataType.typeName() == "string":
            out.append(c.alias(f.name))
        else:
            out.append(c.try_cast(f.dataType.simpleString()).alias(f.name))
    return out


def parsed_orders(classified: DataFrame) -> DataFrame:
    """One typed row per order id from the valid lines; the latest (file, line) wins."""
    valid = classified.where(F.col("reason").isNull())
    names = [f.name for f in ORDERS360.fields]
    field = {name: F.col("fields")[i] for i, name in enumerate(names)}
    typed = valid.select("export_file", "line_number", *_typed(field))
    latest = (typed.groupBy("order_id")
              .agg(F.max_by(F.struct(*[c for c in names if c != "order_id"]),
                            F.struct("export_file", "line_number")).alias("r")))
    return latest.select("order_id", *[F.col(f"r.{c}").alias(c) for c in names if c != "order_id"])


def rejected_lines(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("export_file", "line_number", "reason", "line_text"))


def export_lines_from_files(spark, path: str) -> DataFrame:
    """Lines of CSV export files under ``path`` as (export_file, line_number, line_text).

    Large files are read in splits by several tasks. A line's number is its place
    in its split plus the lines of the splits before it, which are counted first.
    The result feeds ``classify_lines`` like the stored line table does.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("export_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line_text"))
    # Places grow by one from line to line of a split, and both reads of the files see the same splits.
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(splits, ["file", "split"]).select(
        "export_file", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_number"), "line_text")


def load_order_exports(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines; write the orders and the quarantined lines under ``out_dir``.

    Writes ``out_dir/orders`` and ``out_dir/rejects`` as new table versions and
    returns the written orders.
    """
    from shoplens.sources.sinks import write_table
    classified = classify_lines(lines)
    write_table(rejected_lines(classified), f"{out_dir.rstrip('/')}/rejects")
    return write_table(parsed_orders(classified), f"{out_dir.rstrip('/')}/orders")


def load_order_export_files(spark, files_path: str, out_dir: str) -> DataFrame:
    """Like ``load_order_exports``, reading the CSV export files under ``files_path``."""
    return load_order_exports(export_lines_from_files(spark, files_path), out_dir)
