"""Large CSV files are shared among tasks, and rows keep their place."""

import os

import pytest

from tessera.plans import climate
from tessera.sources.csv_files import csv_folder_scan, ordinal_csv_scan, unsplittable_files


@pytest.fixture()
def small_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    yield
    spark.conf.set(key, before)


@pytest.fixture()
def folder(scratch):
    # Made-up files: a large plain one, one with quoted commas and quotes, one with a
    # line break inside a field, one with a stray quote, one whose values are blanks.
    texts = {
        "a%20 b+.csv": "x,y\n" + "".join(f"{i},{i * 2}\n" for i in range(5000)),
        "b.csv": "x,y\n" + "".join(f'"{i},",""""\n' for i in range(5000)),
        "c d.csv": "x,y\n" + "".join(f'{i},"two\nlines"\n' for i in range(500)),
        "d.csv": 'x,y\n1,5" pipe\n2,"3"\n',
        "e.csv": "x\n  \n1\n",
    }
    os.makedirs(f"{scratch}/in")
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
    return f"{scratch}/in"


WANT = {
    "a%20 b+.csv": [(str(i), str(i * 2)) for i in range(5000)],
    "b.csv": [(f"{i},", '"') for i in range(5000)],
    "c d.csv": [(str(i), "two\nlines") for i in range(500)],
    "d.csv": [("1", '5" pipe'), ("2", "3")],
    "e.csv": [("  ", None), ("1", None)],
}


def test_files_are_split_unless_a_field_may_hold_a_line_break(spark, folder, small_splits):
    paths = [f"{folder}/{name}" for name in WANT]
    assert {os.path.basename(p) for p in unsplittable_files(spark, paths)} == {"c d.csv", "d.csv", "e.csv"}
    rows = csv_folder_scan(spark, folder)
    tasks = {name: set() for name in WANT}
    for name, start in rows.select("__source_file", "__split_start").distinct().collect():
        tasks[name].add(start)
    assert {name: len(starts) > 1 for name, starts in tasks.items()} == {
        "a%20 b+.csv": True, "b.csv": True, "c d.csv": False, "d.csv": False, "e.csv": False}


def test_rows_keep_file_order(spark, folder, scratch, small_splits):
    got = climate.combine_csv_folder(spark, folder, f"{scratch}/out").orderBy("row_index").collect()
    assert [(r.x, r.y) for r in got] == [row for name in sorted(WANT) for row in WANT[name]]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16le"])
def test_scan_by_position_reads_a_file_in_several_tasks(spark, scratch, small_splits, encoding):
    with open(f"{scratch}/one.csv", "w", encoding=encoding) as f:
        f.write("Größe,n\n" + "".join(f'"é{i}",\n' for i in range(3000)))
    got = ordinal_csv_scan(spark, f"{scratch}/one.csv", {1: "n", 0: "size"}, encoding)
    assert (got.rdd.getNumPartitions() > 1) == (encoding == "utf-8")
    assert sorted(map(tuple, got.collect())) == sorted((f"é{i}", "") for i in range(3000))
