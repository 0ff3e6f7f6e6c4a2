import csv
import datetime as dt
import os
import re

import pytest

from tabstudy.schema import REPORT_COLUMNS, REPORT_NAMES
from tabstudy.sources.landed_csv import (
    LINES_SCHEMA, good_report_rows, parse_landed_lines, quarantined_lines, scan_reports,
)
from pyspark.sql import types as T

TS = dt.datetime(2023, 5, 1, 12, 0)


def _line(values: dict, order: list[str]) -> str:
    out = []
    for n in order:
        v = values.get(n, "")
        if any(ch in v for ch in ',"'):
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return ",".join(out)


def _good_values(i: int) -> dict:
    v = {n: "" for n in REPORT_NAMES}
    v.update({
        "ID": f"A-{i}", "Source": "Source1", "Severity": "2", "Start_Time": "2022-01-02 03:04:05.5",
        "End_Time": "2022-01-02 03:34:05", "Start_Lat": "35.5", "Start_Lng": "-100.25", "Distance_mi": "0",
        "Description": f'Lane blocked, "exit {i}" closed', "State": "CA", "Country": "US",
        "Temperature_F": "NaN", "Amenity": "True", "Bump": "False", "Sunrise_Sunset": "Day",
    })
    for flag in ("Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout", "Station", "Stop",
                 "Traffic_Calming", "Traffic_Signal", "Turning_Loop"):
        v[flag] = "False"
    return v


def _lines_frame(spark, files):
    rows, lid = [], 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            rows.append((lid, name, no, TS, text))
            lid += 1
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_reasons_and_header_mapping(spark):
    order_a = REPORT_NAMES
    order_b = list(reversed(REPORT_NAMES))
    bad = {
        "empty": "   ",
        "field_count": _line(_good_values(90), order_a)[:40] + ',"unclosed',
        "missing_id": _line({**_good_values(91), "ID": ""}, order_a),
        "bad_severity": _line({**_good_values(92), "Severity": "high"}, order_a),
        "bad_number": _line({**_good_values(93), "Temperature_F": "N/A"}, order_a),
        "bad_boolean": _line({**_good_values(94), "Bump": "yes"}, order_a),
        "bad_timestamp": _line({**_good_values(95), "Start_Time": "2022-02-30 10:00:00"}, order_a),
    }
    files = {
        "f_a.csv": [",".join(order_a) + "\r", _line(_good_values(1), order_a) + "\r",
                    _line(_good_values(1), order_a) + "\r"] + [b + "\r" for b in bad.values()],
        "f_b.csv": [",".join(order_b), _line(_good_values(2), order_b), "#### marker ####"],
    }
    parsed = parse_landed_lines(_lines_frame(spark, files))
    q = {r.line_no: r.reason for r in quarantined_lines(parsed).where("file_name = 'f_a.csv'").collect()}
    assert list(q.values()) == list(bad.keys())
    assert quarantined_lines(parsed).where("file_name = 'f_b.csv'").first().reason == "field_count"
    good = good_report_rows(parsed)
    assert good.count() == 3
    a = good.where("file_name = 'f_a.csv'").first()
    b = good.where("file_name = 'f_b.csv'").first()
    assert a.Description == 'Lane blocked, "exit 1" closed'
    assert b.Description == 'Lane blocked, "exit 2" closed'
    assert a.Start_Time == dt.datetime(2022, 1, 2, 3, 4, 5, 500000)
    assert a.Temperature_F != a.Temperature_F
    assert a.Amenity is True and a.Bump is False and a.Street is None
    assert a.Severity == 2 and b.Start_Lng == -100.25
    assert scan_reports(parsed).columns == REPORT_NAMES
    assert parsed.count() == 11


def _python_reason(text, header):
    if re.fullmatch(r"\s*", text):
        return "empty"
    try:
        fields = next(csv.reader([text], strict=True))
    except (csv.Error, StopIteration):
        return "field_count"
    if len(fields) != len(header):
        return "field_count"
    row = dict(zip(header, fields))
    if row["ID"] == "":
        return "missing_id"
    types = dict(REPORT_COLUMNS)
    checks = [
        ("bad_severity", lambda n, v: isinstance(types[n], T.IntegerType) and not re.fullmatch(r"[+-]?\d+", v)),
        ("bad_number", lambda n, v: isinstance(types[n], T.DoubleType)
         and not re.fullmatch(r"NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v)),
        ("bad_boolean", lambda n, v: isinstance(types[n], T.BooleanType) and v not in ("True", "False")),
        ("bad_timestamp", lambda n, v: isinstance(types[n], T.TimestampNTZType) and not _is_ts(v)),
    ]
    for reason, bad in checks:
        if any(v != "" and bad(n, v) for n, v in row.items() if n in types):
            return reason
    return None


def _is_ts(v):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", v):
        return False
    try:
        dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_reasons_match_python_csv_on_landed_tables(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "report_csv_lines.parquet"))
    pdf = lines.toPandas()
    headers = {}
    for r in pdf.itertuples():
        if r.line_no == 1:
            headers[r.file_name] = next(csv.reader([r.line[:-1] if r.line.endswith("\r") else r.line]))
    expected = {}
    for r in pdf.itertuples():
        if r.line_no > 1:
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            expected[r.line_id] = _python_reason(text, headers[r.file_name])
    got = {r.line_id: r.reason for r in parse_landed_lines(lines).select("line_id", "reason").collect()}
    assert got == expected
