"""Real CSV files, read by Spark's CSV reader."""

import os

import pytest
from lotline.sources.csv_records import read_csv_files

from tests import oracles


def write_files(root, files):
    """Write texts of records as files, each followed by CR LF."""
    for path, texts in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as file:
            file.write("".join(text + "\r\n" for text in texts))


def records_of(files):
    """(file, place, cells) of every record that is not blank, by a plain parser."""
    return {(path, i, tuple(oracles.parse_record(t))) for path, texts in files.items() for i, t in enumerate(t for t in texts if t)}


def read(spark, root, *glob):
    rows = [(r.file_path, r.record_no, tuple(r.cells)) for r in read_csv_files(spark, root, *glob).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_real_files_read_back_as_records(spark, data_root, scratch, table):
    files = {path: [text for _no, text in recs] for path, recs in oracles.files(os.path.join(data_root, table)).items()}
    write_files(scratch, files)
    assert read(spark, scratch) == records_of(files)


# Made up for the test: ragged and blank records, quotes, line breaks in cells and in a header, names that need escaping.
ODD = {
    "a b/x (1)+[2].csv": ["A,B,C", "1,2,3", "", "1,2", "1,2,3,", "1,2,3,4,5", '"a ""q"" ,b",, x ', ",,", 'é,"",漢'],
    "a b/y.csv": ["A,B", '"one\r\ntwo",2', "3", '"x\ny","1,2",', "5,6"],
    "a b/z%20.csv": ['"A\r\nA",B', "1,2", "3"],
    "a b/one.csv": ["A", "1", "2,3"],
    "a b/header only.csv": ["A,B"],
    "a b/deeper/x.csv": ["A,B", "deep,1"],
}


def test_odd_files(spark, scratch):
    write_files(scratch, ODD)
    assert read(spark, scratch) == records_of(ODD)
    top = {path.split("/", 1)[1]: texts for path, texts in ODD.items() if "deeper" not in path}
    assert read(spark, f"{scratch}/a b", "*.csv") == records_of(top)
    assert read(spark, scratch, "nothing*.csv") == set()


def test_large_files_are_split_and_keep_their_order(spark, scratch):
    files = {f"b/Sold{i}.csv": ["N,M", *(f"{n},{'x' * 50}" for n in range(4000))] for i in range(2)}
    write_files(scratch, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert read(spark, scratch) == records_of(files)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


# Made up for the test: drifting headers, repeats, quotes and line breaks.
FOLDER = {
    "Sold202601.csv": ["City,PropertyType,ClosePrice", '" A, ""x""\r\nb",Residential,5', "B,Land,6", "B,Residential,7", "B,Residential,7"],
    "Sold202602.csv": ["ClosePrice,PropertyType,Extra,City", "8,Residential,e,C", "9,Residential"],
    "Sold202512_filled.csv": ["City,PropertyType", "X,Residential"],
    "combined_sold.csv": ["City,PropertyType", "Y,Residential"],
    "older/Sold202401.csv": ["City,PropertyType", "Z,Residential"],
}
