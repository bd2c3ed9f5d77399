"""The command-line runner."""

from __future__ import annotations

import os

from marquee.__main__ import available, main


def test_lists_every_query(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "agg_genre_stats" in out and "full_refresh" in out
    assert len(available()) >= 80


def test_writes_a_query_result(spark, small_root, scratch):
    target = os.path.join(scratch, "kpi")
    main(["kpi_summary", "--tables", small_root, "--out", target])
    assert spark.read.parquet(target).count() == 1
