"""CSV export parsing checked against a line-by-line parser built on Python's csv module."""

import csv
import datetime as dt
import re
import tempfile
from decimal import Decimal, InvalidOperation

import pytest

from compare import data_root
from shoplens.sources import csv_exports
from shoplens.sources.tables import read_table

NULLS = {"", "NULL", "null", "NA", "N/A", "nan", "NaN", "None"}
INT_FIELDS = (0, 1, 2, 6, 13)
DEC_FIELDS = (4, 5, 7)


def line_parse(lines):
    """Return (orders by id, rejects by (file, line)) following the export rules."""
    rejects, best = {}, {}
    for file, number, text in lines:
        if number == 1:
            continue
        text = text[1:] if text.startswith("\ufeff") else text
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        fields = next(csv.reader([text]))
        fields = [None if f in NULLS else f for f in fields]
        reason = None
        if len(fields) != 14:
            reason = "field_count"
        elif fields[0] is None or not re.fullmatch(r"[+-]?\d+", fields[0]):
            reason = "bad_order_id"
        else:
            try:
                if fields[3] is None or not re.fullmatch(r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}", fields[3]):
                    raise ValueError
                stamp = dt.datetime.strptime(fields[3], "%d-%m-%Y %H:%M")
            except ValueError:
                reason = "bad_date"
        if reason is None:
            ok = all(fields[i] is None or re.fullmatch(r"[+-]?\d+", fields[i]) for i in INT_FIELDS)
            for i in DEC_FIELDS:
                if fields[i] is not None:
                    try:
                        ok = ok and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", fields[i]) is not None
                        Decimal(fields[i])
                    except InvalidOperation:
                        ok = False
            if not ok:
                reason = "bad_number"
        if reason:
            rejects[(file, number)] = reason
            continue
        key = int(fields[0])
        if key not in best or (file, number) > best[key][0]:
            best[key] = ((file, number), fields, stamp)
    return best, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exports_match_line_parser(spark, scale):
    lines_df = read_table(spark, data_root(scale), "csv_export_lines")
    lines = [(r.export_file, r.line_number, r.line_text) for r in lines_df.collect()]
    best, rejects = line_parse(lines)

    classified = csv_exports.classify_lines(lines_df)
    got_rejects = {(r.export_file, r.line_number): r.reason
                   for r in csv_exports.rejected_lines(classified).collect()}
    assert got_rejects == rejects

    parsed = {r.order_id: r for r in csv_exports.parsed_orders(classified).collect()}
    assert set(parsed) == set(best)
    for key, (_, fields, stamp) in best.items():
        row = parsed[key]
        assert row.order_date == stamp
        assert row.product_name == fields[8] and row.utm_source == fields[9]
        assert row.device_type == fields[12]
        expected_price = None if fields[4] is None else Decimal(fields[4]).quantize(Decimal("0.01"))
        assert row.price_usd == expected_price
        assert row.is_repeat_session == (None if fields[13] is None else int(fields[13]))


def test_made_up_edge_lines(spark):
    # Invented export lines covering each rule; none of these orders exist.
    header = ("order_id,user_id,website_session_id,order_date,price_usd,cogs_usd,items_purchased,"
              "refund_amount_usd,product_name,utm_source,utm_campaign,utm_content,device_type,"
              "is_repeat_session")
    good = '5,6,7,05-02-2014 10:00,19.99,8.00,1,NULL,"Fox, ""Duo"" Pack",gsearch,,N/A,mobile,0'
    lines = [
        ("a.csv", 1, "\ufeff" + header),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "8,6,7,31-02-2014 10:00,1,1,1,0,x,g,c,d,mobile,0"),
        ("a.csv", 5, "9,6,7,05-02-2014 10:00,$45.99,1,1,0,x,g,c,d,mobile,0"),
        ("a.csv", 6, "x9,6,7,05-02-2014 10:00,1,1,1,0,x,g,c,d,mobile,0"),
        ("a.csv", 7, "10,6,7,05-02-2014 10:00,1,1"),
        ("a.csv", 8, good),
        ("b.csv", 1, header),
        ("b.csv", 2, "5,6,7,06-02-2014 11:30,29.99,8.00,1,0,Fox,gsearch,,,mobile,1"),
    ]
    df = spark.createDataFrame(lines, "export_file string, line_number bigint, line_text string")
    classified = csv_exports.classify_lines(df)
    reasons = {r.line_number: r.reason for r in csv_exports.rejected_lines(classified).collect()}
    assert reasons == {4: "bad_date", 5: "bad_number", 6: "bad_order_id", 7: "field_count"}
    rows = csv_exports.parsed_orders(classified).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.order_date == dt.datetime(2014, 2, 6, 11, 30) and r.is_repeat_session == 1
    assert str(r.price_usd) == "29.99"

    first_only = classified.where("export_file = 'a.csv'")
    r = csv_exports.parsed_orders(first_only).collect()[0]
    assert r.order_date == dt.datetime(2014, 2, 5, 10, 0)
    assert r.product_name == 'Fox, "Duo" Pack'
    assert r.refund_amount_usd is None and r.utm_campaign is None and r.utm_content is None


def test_export_files_round_trip_to_the_line_table(spark, tmp_path):
    lines_df = read_table(spark, data_root("sf0.01"), "csv_export_lines")
    by_file = {}
    for r in lines_df.collect():
        by_file.setdefault(r.export_file, []).append((r.line_number, r.line_text))
    for name, lines in by_file.items():
        text = "\n".join(t for _, t in sorted(lines)) + "\n"
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    from_files = csv_exports.export_lines_from_files(spark, str(tmp_path))
    loaded = csv_exports.load_order_export_files(spark, str(tmp_path),
                                                 tempfile.mkdtemp(prefix="shoplens-exports-"))
    assert loaded.count() == csv_exports.parsed_orders(csv_exports.classify_lines(lines_df)).count()
    a = csv_exports.classify_lines(from_files)
    b = csv_exports.classify_lines(lines_df)
    assert sorted(map(tuple, csv_exports.rejected_lines(a).collect())) == \
        sorted(map(tuple, csv_exports.rejected_lines(b).collect()))
    assert sorted(map(tuple, csv_exports.parsed_orders(a).collect())) == \
        sorted(map(tuple, csv_exports.parsed_orders(b).collect()))


def test_files_read_in_splits_keep_their_line_numbers(spark, tmp_path):
    # Made-up lines of uneven length; the second file ends without a line break.
    files = {"a.csv": [f"{i},{'x' * (i % 37)}" for i in range(1, 2001)], "b.csv": ["head", "", "one\r", "two"]}
    (tmp_path / "a.csv").write_text("\n".join(files["a.csv"]) + "\n")
    (tmp_path / "b.csv").write_bytes("\n".join(files["b.csv"]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = csv_exports.export_lines_from_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted(
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_lines_full_of_quotes_are_rejected_and_the_others_load(spark):
    # Made up: a broken export that quotes every character, in several forms.
    good = '7,1,2,05-03-2022 10:00,"1.50",1.00,1,,"Otter, small",,,,desktop,0'
    broken = ['"' * 100_000, '"a",' * 50_000, '"' * 99_999 + ",", "," * 100_000]
    lines = [("a.csv", i + 2, line) for i, line in enumerate([*broken, good])]
    found = csv_exports.classify_lines(spark.createDataFrame(
        lines, "export_file string, line_number bigint, line_text string"))
    assert {(r.line_number, r.reason) for r in csv_exports.rejected_lines(found).collect()} == {
        (i + 2, "field_count") for i in range(len(broken))}
    orders = csv_exports.parsed_orders(found).collect()
    assert [(o.order_id, o.price_usd, o.product_name) for o in orders] == [(7, Decimal("1.50"), "Otter, small")]
