"""Streaming ingestion: same final tables as the batch jobs, across batches and restarts."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailscope.operators import funnel as FN
from retailscope.operators import marketplace as M
from retailscope.plans import funnel_jobs, stream_jobs
from retailscope.sources.tables import PAGE_VIEWS, read_table
from retailscope.streaming import offers as OS
from retailscope.streaming import page_views as PS
from tests._compare import assert_same_rows


def _split_by_arrival(spark, source_dir, name, parts, landing):
    """Write the table as ``parts`` files in arrival (loaded_at) order, as a feed would land."""
    df = read_table(spark, source_dir, name)
    order = Window.orderBy("loaded_at", *df.columns)
    ranked = df.withColumn("_part", F.ntile(parts).over(order))
    folder = os.path.join(landing, name)
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:03d}"))
    return folder


def _landing_dir(spark, source_dir, name, parts, land_first=None):
    """A landing folder with the table split into arrival-ordered files.

    With ``land_first`` only that many files land now; the returned callback
    lands the rest, as files arriving while the stream is stopped.
    """
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = _split_by_arrival(spark, source_dir, name, parts, landing)
    # The file source watches one folder: gather the part files in it.
    flat = os.path.join(landing, "flat", name)
    os.makedirs(flat)
    files = []
    for i, sub in enumerate(sorted(os.listdir(folder))):
        for f in sorted(os.listdir(os.path.join(folder, sub))):
            if f.endswith(".parquet"):
                files.append((os.path.join(folder, sub, f), os.path.join(flat, f"{i:03d}-{f}")))
    now = files if land_first is None else files[:land_first]
    for src, dst in now:
        os.link(src, dst)

    def land_rest():
        for src, dst in files[len(now):]:
            os.link(src, dst)

    if land_first is None:
        return os.path.join(landing, "flat")
    return os.path.join(landing, "flat"), land_rest


def test_dedup_stream_equals_batch_with_restart(spark, medium_dir):
    source = _landing_dir(spark, medium_dir, "page_views", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    PS.ingest_page_views(spark, source, out, max_files_per_trigger=1)
    # A second start on the same checkpoint finds nothing new and changes nothing.
    PS.ingest_page_views(spark, source, out, max_files_per_trigger=1)
    got = PS.read_views_table(spark, f"{out}/{PS.VIEWS_DIR}")
    expected = FN.dedup_views(read_table(spark, medium_dir, "page_views"))
    assert got.count() == got.select("event_id").distinct().count()
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_funnel_stream_equals_batch_after_stop_and_restart(spark, medium_dir):
    source, land_rest = _landing_dir(spark, medium_dir, "page_views", 4, land_first=2)
    out = tempfile.mkdtemp(prefix="stream-")
    PS.ingest_page_views(spark, source, out, max_files_per_trigger=1)
    before = stream_jobs.funnel_events_stream(spark, source, out).count()
    land_rest()  # files arrive while the stream is stopped; late views among them renumber sessions
    PS.ingest_page_views(spark, source, out, max_files_per_trigger=1)
    events = stream_jobs.funnel_events_stream(spark, source, out)
    expected = FN.funnel_events(read_table(spark, medium_dir, "page_views"))
    assert_same_rows(events.collect(), expected.collect())
    assert before < events.count()
    paths = stream_jobs.session_paths_stream(spark, source, out)
    assert_same_rows(paths.collect(), FN.session_paths(expected).collect())
    # Without new views, the tables that are written already are read again.
    assert stream_jobs.funnel_events_stream(spark, source, out).inputFiles() == events.inputFiles()


def test_late_view_rewrites_only_its_own_day(spark, tmp_path):
    def land(*rows):
        views = [(i, "v", session, None, "web", page, datetime.datetime(2024, 2, day, hour), datetime.datetime(2024, 2, 9)) for i, session, page, day, hour in rows]
        spark.createDataFrame(views, PAGE_VIEWS).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed" / "page_views"))

    def files_by_day():
        found = stream_jobs.funnel_events_stream(spark, str(tmp_path / "feed"), str(tmp_path / "out")).inputFiles()
        return {day: {f for f in found if f"event_date=2024-02-0{day}" in f} for day in (1, 2, 3)}

    # sessions that go on past midnight, and views without a session on every day
    land((1, "a", "home", 1, 23), (2, "a", "onboarding", 2, 0), (3, "a", "home", 3, 1), (4, None, "home", 1, 5), (5, None, "onboarding", 2, 5), (6, None, "home", 3, 5), (7, "b", "other", 2, 2))
    before = files_by_day()
    land((8, "a", "home", 2, 1), (9, None, "home", 2, 1), (5, None, "onboarding", 2, 5))
    after = files_by_day()
    assert before[1] and before[3] and after[1] >= before[1] and after[3] >= before[3] and not after[2] & before[2]

    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    events = stream_jobs.funnel_events_stream(spark, source, out)
    numbers = {row.event_id: row.event_sequence for row in events.collect()}
    assert numbers == {1: 1, 2: 2, 8: 3, 3: 4, 4: 1, 9: 2, 5: 3, 6: 4}
    paths = {row.session_id: row.path for row in stream_jobs.session_paths_stream(spark, source, out).collect()}
    assert paths == {"a": "home -> onboarding -> home -> home", None: "home -> home -> onboarding -> home"}


def test_offer_stream_equals_batch(spark, medium_dir):
    source = _landing_dir_offers(spark, medium_dir)
    out = tempfile.mkdtemp(prefix="stream-")
    table = OS.ingest_offers(spark, source, out, max_files_per_trigger=1)
    OS.ingest_offers(spark, source, out, max_files_per_trigger=1)
    got = OS.read_offers_table(spark, table)
    expected = M.parse_offers(read_table(spark, medium_dir, "offers"))
    assert_same_rows(got.collect(), expected.collect())


def _landing_dir_offers(spark, source_dir):
    return _landing_dir(spark, source_dir, "offers", 3)


def test_sessions_rebuilt_from_a_stream_equal_the_batch(spark, small_dir):
    source, land_rest = _landing_dir(spark, small_dir, "page_views", 4, land_first=2)
    out = tempfile.mkdtemp(prefix="sessions-")
    stream_jobs.rebuilt_sessions_stream(spark, source, out)
    land_rest()
    found = stream_jobs.rebuilt_sessions_stream(spark, source, out)
    batch = funnel_jobs.rebuilt_sessions(spark, small_dir)
    assert found.exceptAll(batch).count() == batch.exceptAll(found).count() == 0 < batch.where("rebuilt").count()


def test_sessions_of_a_very_long_visit_are_rebuilt_from_a_stream(spark, tmp_path):
    """The second file brings the only session id of a visit of days."""
    n, start = 300_000, "timestamp_ntz'2024-03-01 00:00:00'"
    views = spark.range(n).selectExpr(
        "id AS event_id", "'robot' AS anonymous_id", f"if(id = {n - 9}, 's', null) AS session_id", "cast(null AS string) AS member_id", "'web' AS channel",
        "'home' AS page", f"{start} + make_dt_interval(0, 0, 0, id) AS event_time", f"{start} AS loaded_at",
    )
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for part, session in ((f"event_id < {n // 2}", "robot_1709251200000000"), (f"event_id >= {n // 2}", "s")):
        views.where(part).write.mode("append").parquet(f"{source}/page_views")
        begun = time.monotonic()
        found = stream_jobs.rebuilt_sessions_stream(spark, source, out)
        assert [row.session_id for row in found.select("session_id").distinct().collect()] == [session]
        assert time.monotonic() - begun < 60
    assert found.count() == n
