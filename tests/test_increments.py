import datetime as dt
import os

from tillroll import schemas
from tillroll.plans import increments as I
from tillroll.plans import visits as V
from tillroll.sources.increments import read_increment_folder
from tillroll.storage import Warehouse

T0 = dt.datetime(2024, 1, 1, 10)
H = "product_id,visit_date,line_size,employer_id,shop_id"


def _lines(spark, files):
    rows = []
    for name, at, lines in files:
        for i, line in enumerate(lines, 1):
            rows.append((name, at, i, line))
    return spark.createDataFrame(rows, schemas.VISIT_INCR_LINES)


FILES = [
    ("a.csv", T0, [H, "1,2023-01-01,2.5,3,4", "5,2023-01-02,,7,8\r"]),
    ("b.csv", T0 + dt.timedelta(hours=1), [H, "1,2023-01-01,2.5,3,4", "1,2023-02-30,1,1,1", "x,2023-01-01,1,1,1"]),
    ("c.csv", T0 + dt.timedelta(hours=2), [H, "1,2023-01-01,2.5,3"]),
    ("a.csv", T0 + dt.timedelta(hours=3), [H, "1,2023-01-01,2.5,3,4", "5,2023-01-02,,7,8\r"]),
    ("d.csv", T0 + dt.timedelta(hours=4), [H]),
    ("e.csv", T0 + dt.timedelta(hours=5), [H, "9,2023-03-01,1e1,1,1,"]),
]


def test_file_status(spark):
    got = {(r.file_name, r.arrived_at): (r.status, r.data_lines, r.bad_line)
           for r in I.file_status(_lines(spark, FILES)).collect()}
    assert got == {
        ("a.csv", T0): ("loaded", 2, None),
        ("b.csv", T0 + dt.timedelta(hours=1)): ("rejected", 3, 3),
        ("c.csv", T0 + dt.timedelta(hours=2)): ("rejected", 1, 2),
        ("a.csv", T0 + dt.timedelta(hours=3)): ("repeat", 2, None),
        ("d.csv", T0 + dt.timedelta(hours=4)): ("loaded", 0, None),
        ("e.csv", T0 + dt.timedelta(hours=5)): ("rejected", 1, 2),
    }


def test_append_whole_files_once(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    V.init_visits(wh, spark.createDataFrame([(10, 1, dt.date(2020, 1, 1), 1.0, 1, 1)], schemas.VISITS))
    out = I.csv_append_job(wh, _lines(spark, FILES)).collect()
    assert sorted((r.file_name, r.line_no, r.id) for r in out) == [("a.csv", 2, 11), ("a.csv", 3, 12)]
    assert [r.line_size for r in out if r.line_no == 3] == [None]
    assert I.csv_append_job(wh, _lines(spark, FILES)).count() == 0
    assert V.current_visits(wh).count() == 3


def test_export_round_trip(spark, warehouse_root):
    day = dt.date(2023, 1, 1)
    rows = [(1, 1, day, 0.1 + 0.2, 1, 1), (2, 1, day, 0.1 + 0.2, 1, 1), (3, None, day, None, 2, None),
            (4, 5, dt.date(2023, 1, 2), 1.0, 1, 1)]
    visits = spark.createDataFrame(rows, schemas.VISITS)
    back = I.csv_export_job(spark, visits, day, warehouse_root + "/export")
    got = sorted(repr(tuple(r)) for r in back.collect())
    want = sorted(repr((p, d, ls, e, s)) for _, p, d, ls, e, s in rows[:3])
    assert got == want


def test_folder_reader_numbers_lines(spark, tmp_path):
    sub = tmp_path / "gen-00"
    sub.mkdir()
    (sub / "x.csv").write_text(H + "\n1,2023-01-01,1,1,1\r\n2,2023-01-01,1,1,1\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_increment_folder(spark, str(tmp_path)).collect())
    assert got == [("gen-00/x.csv", 1, H), ("gen-00/x.csv", 2, "1,2023-01-01,1,1,1\r"),
                   ("gen-00/x.csv", 3, "2,2023-01-01,1,1,1")]
    assert os.path.exists(sub / "x.csv")
