"""CSV exports written and read back give the same text, on generated values."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from bazaar.sources.csv import NA_TOKENS, read_export_csv, write_export_csv

# Text with the characters that make CSV hard: separators, quotes, escapes,
# line breaks, surrounding spaces, tabs and non-ASCII letters and symbols.
tricky_text = st.text(
    alphabet=st.sampled_from(list('ab ,"\\\r\n\t;\'éã😀ÇZ0')) | st.characters(codec="utf-8"),
    max_size=12,
)
value = st.one_of(st.none(), tricky_text)


def _expected(v):
    return None if v is None or v in NA_TOKENS else v


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(value, value, value), min_size=1, max_size=60))
def test_exports_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    folder = os.path.join(tempfile.mkdtemp(prefix="bazaar-csv-"), "export.csv")
    write_export_csv(df.repartition(3), folder)
    back = read_export_csv(spark, folder)
    assert back.columns == ["a", "b", "c"]
    expected = Counter(tuple(_expected(v) for v in r) for r in rows)
    assert Counter(map(tuple, back.collect())) == expected


def test_large_exports_are_cut_into_files_for_several_tasks(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="bazaar-csv-"), "export.csv")
    write_export_csv(spark.range(10).selectExpr("concat(id, '\n') AS a").coalesce(1), folder, rows_per_file=3)
    assert len(glob.glob(f"{folder}/part-*")) == 4
    assert sorted(r["a"] for r in read_export_csv(spark, folder).collect()) == [f"{i}\n" for i in range(10)]
