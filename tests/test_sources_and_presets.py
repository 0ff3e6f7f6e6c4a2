import os
from tabstudy.schema import REPORT_NAMES
from tabstudy.sources.report_csv import normalise_name, read_report_csv


def test_names_are_normalised():
    assert normalise_name("Distance(mi)") == "Distance_mi"
    assert normalise_name("Humidity(%)") == "Humidity_pct"
    assert normalise_name("Wind_Chill(F)") == "Wind_Chill_F"
    assert normalise_name("ID") == "ID"


def test_csv_files_in_either_column_order_give_the_same_rows(spark, scratch):
    raw = ["ID", "Severity", "Start_Time", "Distance(mi)", "Humidity(%)", "Bump", "Description"]
    rows = [["A-1", "2", "2022-01-01 00:00:00.5", "0.5", "80", "True", '"x, ""quoted"""'],
            ["A-2", "3", "2022-01-02 00:00:00", "", "NaN", "False", "plain"]]
    for name, order in (("a", raw), ("b", list(reversed(raw)))):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.csv"), "w") as f:
            f.write(",".join(order) + "\n")
            for r in rows:
                f.write(",".join(dict(zip(raw, r))[c] for c in order) + "\n")
    a = read_report_csv(spark, os.path.join(scratch, "a"))
    b = read_report_csv(spark, os.path.join(scratch, "b"))
    assert a.columns == REPORT_NAMES
    assert a.exceptAll(b).count() == 0 and a.count() == 2
    r = a.orderBy("ID").first()
    assert (r.Severity, r.Distance_mi, r.Humidity_pct, r.Bump, r.Description) == (2, 0.5, 80.0, True, 'x, "quoted"')
    assert r.Street is None
