"""Table loading and CSV scans."""

from __future__ import annotations

import os
import tempfile

from wellscope.sources.tables import load_tables, read_csv


def test_load_tables_skips_absent(spark, small_root):
    got = load_tables(spark, small_root, ["posts", "no_such_table"])
    assert set(got) == {"posts"} and got["posts"].count() > 0


def test_read_csv_renames_and_keeps_quoted_newlines(spark):
    folder = tempfile.mkdtemp(prefix="wellscope-csv-")
    path = os.path.join(folder, "survey.csv")
    # made-up upload: dotted header names and a quoted field spanning two lines
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('user_id,happiness.score,period.name,note\n1,5,morning,"two\nlines"\n2,NA,evening,x\n')
    df = read_csv(spark, path)
    assert df.columns == ["user_id", "happiness_score", "period_name", "note"]
    rows = df.orderBy("user_id").collect()
    assert len(rows) == 2 and rows[0].note == "two\nlines"
    assert read_csv(spark, path, limit=1).count() == 1
