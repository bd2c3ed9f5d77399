"""Stream monitors on made-up deliveries that stop, resume and repeat lines."""

from __future__ import annotations

import datetime as dt
import os

from marquee.streaming import monitor
from marquee.streaming.ingest import feed_stream
from marquee.streaming.monitor import count_landings, landings_by_hour, vote_drops, watch_votes

from .builders import FEED_SCHEMA, feed

DAY = dt.datetime(2026, 9, 2, 10)


def line(n: int, hours: float, votes: int | None, day: str = "2026-09-02") -> dict:
    return {"movie_id": "tt1", "line_no": n, "source_file": f"landing/{day}/films_000000.csv", "load_date": day, "received_at": DAY + dt.timedelta(hours=hours), "votes": votes}


FIRST = [line(1, 0, 50), line(2, 1, None), line(3, 2, 40), line(3, 2, 40)]
# The last is a file of an earlier day that comes late: it is compared with that day only.
SECOND = [line(3, 2, 40), line(4, 3, 90), line(5, 4, 89), line(1, 5, 60, "2026-09-01"), line(2, 6, 59, "2026-09-01"), line(6, 7, 90)]


def run(spark, scratch, start):
    """Lets ``start`` process both deliveries, with a stop in between and one idle start."""
    landing = os.path.join(scratch, "landing")
    for i, lines in enumerate((FIRST, SECOND, [])):
        if lines:
            feed(spark, lines).write.parquet(f"{landing}/part={i}")
        start(feed_stream(spark, f"{landing}/*", FEED_SCHEMA, 100), os.path.join(scratch, "target"), os.path.join(scratch, "checkpoint")).awaitTermination()


def test_vote_drops_survive_restarts_and_repeats(spark, scratch):
    run(spark, scratch, watch_votes)
    got = sorted((str(r["source_file"])[8:18], r["line_no"], r["votes"], r["highest_before"]) for r in vote_drops(spark, os.path.join(scratch, "target")).collect())
    assert got == [("2026-09-01", 2, 59, 60), ("2026-09-02", 3, 40, 50), ("2026-09-02", 5, 89, 90)]


def test_votes_are_remembered_over_many_batches_and_replays(spark, scratch, monkeypatch):
    monkeypatch.setattr(monitor, "_KEEP_ALL_EVERY", 2)
    landing, target, checkpoint = (os.path.join(scratch, name) for name in ("landing", "target", "checkpoint"))
    # tt1 comes in the first and the last batch only; tt2 loses a vote in each between.
    between = [line(n, n, 100 - n) | {"movie_id": "tt2"} for n in (2, 3, 4)]
    for i, row in enumerate([line(1, 0, 50), *between, line(5, 5, 49)]):
        feed(spark, [row]).coalesce(1).write.parquet(f"{landing}/part={i}")
    for _ in range(2):
        query = watch_votes(feed_stream(spark, f"{landing}/*", FEED_SCHEMA, 1), target, checkpoint)
        query.awaitTermination()
        assert query.lastProgress["batchId"] == 4
        got = sorted((r["movie_id"], r["line_no"], r["votes"], r["highest_before"]) for r in vote_drops(spark, target).collect())
        assert got == [("tt1", 5, 49, 50), ("tt2", 3, 97, 98), ("tt2", 4, 96, 98)]
        for name in ("4", ".4.crc"):  # as after a stop before the last batch was noted as done: the next start repeats it
            os.remove(os.path.join(checkpoint, "commits", name))


def test_films_are_watched_without_a_python_call_each(spark, scratch, monkeypatch):
    started = []
    monkeypatch.setattr(monitor, "_write_batches", lambda *how: started.append(how))
    feed(spark, FIRST).write.parquet(f"{scratch}/landing/part=0")
    watch_votes(feed_stream(spark, f"{scratch}/landing/*", FEED_SCHEMA, 1), f"{scratch}/target", f"{scratch}/checkpoint")
    lines, _, _, reduced = started[0]
    assert "Pandas" not in lines._jdf.queryExecution().logical().toString()
    assert "Pandas" not in reduced(feed(spark, FIRST), 0)._jdf.queryExecution().logical().toString()


def test_each_line_counts_once_in_its_hour(spark, scratch):
    run(spark, scratch, count_landings)
    got = {r["hour"].hour: (r["on_time_lines"], r["late_lines"]) for r in landings_by_hour(spark, os.path.join(scratch, "target")).collect()}
    assert got == {10: (1, 0), 11: (1, 0), 12: (1, 0), 13: (1, 0), 14: (1, 0), 15: (0, 1), 16: (0, 1), 17: (1, 0)}
