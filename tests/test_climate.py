import os

from helpers import assert_same_rows
from tessera.plans import climate

COLUMNS = ["source_file", "lon", "lat", "station_name", "climate_id", "date_time", "year",
           "month", "day", "data_quality", "max_temp", "max_temp_flag", "min_temp",
           "min_temp_flag", "mean_temp", "mean_temp_flag", "heat_deg_days", "total_precip"]


def rows(spark, data):
    full = [tuple(d.get(c) for c in COLUMNS) for d in data]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLUMNS))


def test_station_daily_matches_sql(spark, small, odd):
    for root in (small, odd):
        assert assert_same_rows(climate.station_daily_report(spark, root),
                                climate.STATION_DAILY_SQL, root) > 0


def test_keyed_load_one_row_per_key_and_later_load_wins(spark, scratch):
    first = rows(spark, [
        {"source_file": "f", "climate_id": "A", "date_time": "2021-03-01", "year": "2021",
         "max_temp": "1.0"},
        {"source_file": "f", "climate_id": "B", "date_time": "2021-03-01", "year": "2021",
         "max_temp": "2.0"},
        {"source_file": "f", "climate_id": "A", "date_time": "2021-03-02", "year": " 2021"},
        {"source_file": "f", "climate_id": "A", "date_time": "2020-03-02", "year": "2020"},
    ])
    path = f"{scratch}/keyed"
    climate.keyed_load(spark, first, path, "2021", load_seq="1")
    table = climate.read_keyed(spark, path).collect()
    assert sorted((r.year, r.date) for r in table) == [(" 2021", "2021-03-02"),
                                                       ("2021", "2021-03-01")]
    picked = [r for r in table if r.date == "2021-03-01"][0]
    assert picked.climateid in ("A", "B") and picked.lon == ""
    later = rows(spark, [{"source_file": "g", "climate_id": "C", "date_time": "2021-03-01",
                          "year": "2021", "max_temp": "9.9"}])
    climate.keyed_load(spark, later, path, "2021", load_seq="2")
    table = {(r.year, r.date): r for r in climate.read_keyed(spark, path).collect()}
    assert table[("2021", "2021-03-01")].climateid == "C" and len(table) == 2


def test_range_query_numbers_rows_by_date(spark, scratch):
    data = [{"source_file": "f", "climate_id": "A", "date_time": f"2021-0{m}-1{d}",
             "year": "2021"} for m in (2, 3, 4, 5, 6) for d in (0, 5)]
    path = f"{scratch}/keyed"
    climate.keyed_load(spark, rows(spark, data), path, "2021")
    got = climate.range_query(climate.read_keyed(spark, path), "2021", "2021-03-10",
                              "2021-05-15").orderBy("index").collect()
    assert [r.date for r in got] == ["2021-03-10", "2021-03-15", "2021-04-10", "2021-04-15",
                                     "2021-05-10", "2021-05-15"]
    assert [r["index"] for r in got] == list(range(6))
    part = climate.export_with_index(spark.createDataFrame(got), f"{scratch}/out.csv",
                                     f"{scratch}/bucket/out.csv")
    with open(f"{scratch}/bucket/out.csv") as fh:
        header = fh.readline().rstrip("\n")
    assert header.startswith('"",year,date') and part


def test_combine_aligns_columns_by_name(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    # Made-up files: reordered columns, a missing column, a quoted comma, a header-only file.
    files = {
        "a.csv": "x,y,z\n1,2,3\n4,,6\n",
        "b.csv": "z,x,y\n9,7,8\n",
        "c.csv": 'x,y\n"10,5",11\n"say ""hi""",12\n"say ""hi""",12\n',
        "d.csv": "x,y,z\n",
        "notes.txt": "ignored\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    out = climate.combine_csv_folder(spark, folder, f"{scratch}/out", f"{scratch}/bucket/all.csv")
    got = [tuple(r) for r in out.orderBy("row_index").collect()]
    assert got == [(0, "1", "2", "3"), (1, "4", None, "6"), (2, "7", "8", "9"),
                   (3, "10,5", "11", None), (4, 'say "hi"', "12", None),
                   (5, 'say "hi"', "12", None)]
    assert os.path.exists(f"{scratch}/bucket/all.csv")


def test_keyed_load_from_csv_by_position(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    # A made-up daily file: 14 fields, the kept ones picked by position.
    header = "Lon,Lat,Station,ClimateID,Date,Year,Month,Day,Q,Max,MaxF,Min,MinF,Mean"
    lines = ['-79.40,43.60,"NORTH, RIDGE",61X0H07,2021-03-01,2021,03,01,,5.0,,-1.0,,2.0',
             "-79.40,43.60,NORTH RIDGE,61X0H07,2021-03-02, 2021,03,02,,,M,,M,",
             "-79.40,43.60,NORTH RIDGE,61X0H07,2020-03-02,2020,03,02,,1,,1,,1"]
    with open(f"{scratch}/csv/d.csv", "w") as fh:
        fh.write(header + "\n" + "\n".join(lines) + "\n")
    climate.keyed_load_from_csv(spark, f"{scratch}/csv", f"{scratch}/keyed", "2021")
    got = {(r.year, r.date): r for r in climate.read_keyed(spark, f"{scratch}/keyed").collect()}
    assert sorted(got) == [(" 2021", "2021-03-02"), ("2021", "2021-03-01")]
    first = got[("2021", "2021-03-01")]
    assert (first.station_name, first.max_temp, first.min_temp, first.mean_temp) == \
        ("NORTH, RIDGE", "5.0", "-1.0", "2.0")
    assert got[(" 2021", "2021-03-02")].max_temp == ""
