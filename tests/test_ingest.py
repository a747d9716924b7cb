"""CSV exports: text kept exactly, NA tokens, malformed rows, missing and empty
files, replace semantics and the three bulk-load modes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from bazaar.sources import ingest
from bazaar.sources.csv import NA_TOKENS, read_export_csv
from bazaar.tables import RAW_TABLES, RawTables, read_raw


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="bazaar-ingest-")


def test_text_is_kept_exactly(spark, folder):
    # Made-up export rows: a byte-order mark, a blank line, quoted commas, doubled
    # quotes, a CR LF inside a field, backslashes, spaces, a tab and leading zeros.
    text = (
        "﻿zip,city,note\n"
        '01001," São Paulo ","a, b"\n'
        "\n"
        '20040,RIO\t,"say ""hi""\r\nnext line"\n'
        "00100,ends with \\,back\\slash\\\n"
    )
    df = read_export_csv(spark, _write(folder, "t.csv", text))
    assert df.columns == ["zip", "city", "note"]
    assert {f.dataType.simpleString() for f in df.schema.fields} == {"string"}
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("00100", "ends with \\", "back\\slash\\"),
        ("01001", " São Paulo ", "a, b"),
        ("20040", "RIO\t", 'say "hi"\r\nnext line'),
    ]


def test_empty_fields_and_na_tokens_become_null(spark, folder):
    tokens = [t for t in NA_TOKENS if t]
    body = "\n".join(f"{i},{t}" for i, t in enumerate(tokens))
    text = "id,value\n" + body + '\n99,\n98,""\n97,na\n96, NA\n'
    df = read_export_csv(spark, _write(folder, "t.csv", text))
    values = dict((r["id"], r["value"]) for r in df.collect())
    assert all(values[str(i)] is None for i in range(len(tokens)))
    assert values["99"] is None and values["98"] is None
    assert values["97"] == "na" and values["96"] == " NA"


@pytest.mark.parametrize("line", ["1,a", "1,a,b,c"])
def test_wrong_field_count_fails(spark, folder, line):
    df = read_export_csv(spark, _write(folder, "bad.csv", f"id,name,note\n{line}\n"))
    with pytest.raises(Exception, match="MALFORMED"):
        df.collect()


def test_missing_file_fails_and_leaves_table(spark, folder):
    store = os.path.join(folder, "raw")
    good = _write(folder, "sellers.csv", "seller_id,seller_city\ns1,x\n")
    ingest.replace_load(spark, good, store, "sellers")
    with pytest.raises(ingest.MissingExportError):
        ingest.replace_load(spark, os.path.join(folder, "nope.csv"), store, "sellers")
    assert read_raw(spark, store, "sellers").count() == 1


def test_reload_replaces_rows_and_columns(spark, folder):
    store = os.path.join(folder, "raw")
    first = _write(folder, "a.csv", "id,old\n1,x\n2,y\n")
    second = _write(folder, "b.csv", "id,new,extra\n3,z,w\n")
    assert ingest.replace_load(spark, first, store, "t").rows == 2
    result = ingest.replace_load(spark, second, store, "t", database="raw")
    back = spark.read.parquet(result.path)
    assert back.columns == ["id", "new", "extra"]
    assert [tuple(r) for r in back.collect()] == [("3", "z", "w")]
    assert spark.table("raw.t").columns == ["id", "new", "extra"]


def _landing(folder: str, tables, empty=()):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing, exist_ok=True)
    for t in tables:
        body = "" if t in empty else "x\n"
        _write(landing, f"{t}.csv", f"col_{t}\n{body}")
    return landing


def test_skip_file_loads_present_and_warns(spark, folder, caplog):
    present = [t for t in RAW_TABLES if t not in ("order_reviews", "geolocation")]
    landing = _landing(folder, present)
    store = os.path.join(folder, "raw")
    report = ingest.ingest_exports(spark, landing, store, on_missing="skip_file")
    assert sorted(r["table_name"] for r in report.collect()) == sorted(present)
    assert sum("order_reviews" in m for m in caplog.messages) == 1


def test_skip_all_loads_nothing_when_one_is_missing(spark, folder):
    landing = _landing(folder, RAW_TABLES[:-1])
    store = os.path.join(folder, "raw")
    assert ingest.ingest_exports(spark, landing, store, on_missing="skip_all").count() == 0
    assert not os.path.exists(store)


def test_empty_export_is_rejected_before_any_write(spark, folder):
    landing = _landing(folder, RAW_TABLES, empty=("sellers", "products"))
    store = os.path.join(folder, "raw")
    with pytest.raises(ingest.EmptyTablesError) as error:
        ingest.ingest_exports(spark, landing, store, on_missing="skip_all", require_rows=True)
    assert sorted(error.value.tables) == ["products", "sellers"]
    assert not os.path.exists(store)


def test_row_count_gate_names_empty_and_missing_tables(spark, folder):
    landing = _landing(folder, RAW_TABLES[:-1], empty=("buyers",))
    store = os.path.join(folder, "raw")
    ingest.ingest_exports(spark, landing, store, on_missing="skip_file")
    counts = {r["table_name"]: r["row_count"] for r in ingest.row_counts(spark, store).collect()}
    assert counts["buyers"] == 0 and counts["geolocation"] == 0 and counts["sellers"] == 1
    with pytest.raises(ingest.EmptyTablesError) as error:
        ingest.check_row_counts(ingest.row_counts(spark, store))
    assert sorted(error.value.tables) == ["buyers", "geolocation"]


def test_missing_path_is_an_analysis_error(spark, folder):
    with pytest.raises(AnalysisException):
        read_export_csv(spark, os.path.join(folder, "absent.csv"))


def test_malformed_row_leaves_every_raw_table_as_it_was(spark, folder):
    store = os.path.join(folder, "store")
    for name in ("sellers", "products"):
        _write(folder, f"{name}.csv", "a,b\n1,2\n")
    ingest.ingest_exports(spark, folder, store, tables=("sellers", "products"))
    _write(folder, "sellers.csv", "a,b\n3,4\n5,6\n")
    _write(folder, "products.csv", "a,b\n7,8\n9\n")  # made-up short row
    with pytest.raises(Exception):
        ingest.ingest_exports(spark, folder, store, tables=("sellers", "products"))
    for name in ("sellers", "products"):
        assert [tuple(r) for r in read_raw(spark, store, name).collect()] == [("1", "2")]


def test_a_load_that_stops_before_its_log_entry_changes_nothing(spark, folder, monkeypatch):
    store = os.path.join(folder, "store")
    tables = ("sellers", "products")
    for name in tables:
        _write(folder, f"{name}.csv", "a,b\n1,2\n")
    ingest.ingest_exports(spark, folder, store, tables=tables)
    reader = read_raw(spark, store, "sellers")
    for name in tables:
        _write(folder, f"{name}.csv", "a,b,c\n3,4,5\n")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest.ingest_exports(spark, folder, store, tables=tables)
    raw = RawTables.from_folder(spark, store, tables)
    assert [tuple(raw[name].first()) for name in tables] == [("1", "2")] * 2
    ingest.ingest_exports(spark, folder, store, tables=tables)
    assert [tuple(r) for r in reader.collect()] == [("1", "2")]
    # One opened before the second load still sees the first, as a whole.
    assert [tuple(raw[name].first()) for name in tables] == [("1", "2")] * 2
    assert [tuple(read_raw(spark, store, name).first()) for name in tables] == [("3", "4", "5")] * 2


def test_a_load_replaces_only_its_own_tables(spark, folder):
    store = os.path.join(folder, "store")
    for name in ("sellers", "products"):
        spark.createDataFrame([("old",)], "a string").write.parquet(f"{store}/{name}.parquet")
    _write(folder, "sellers.csv", "a\nnew\n")
    ingest.ingest_exports(spark, folder, store, tables=("sellers", "geolocation"))
    raw = RawTables.lazy_folder(spark, store)
    assert (raw["sellers"].first()["a"], raw["products"].first()["a"]) == ("new", "old")
    assert {r[0]: r[1] for r in ingest.row_counts(spark, store, ("sellers", "products", "buyers")).collect()} == {
        "sellers": 1, "products": 1, "buyers": 0
    }


def test_single_line_exports_are_split_and_refuse_line_breaks(spark, folder):
    rows = "".join(f"{i},{'x' * 50}\n" for i in range(20_000))
    path = _write(folder, "sellers.csv", "a,b\n" + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        whole, split = ingest.open_export(spark, path), ingest.open_export(spark, path, multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 3
        assert split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    _write(folder, "sellers.csv", 'a,b\n1,"two\nlines"\n')
    with pytest.raises(Exception):
        ingest.ingest_exports(spark, folder, os.path.join(folder, "store"), tables=("sellers",), single_line=("sellers",))
