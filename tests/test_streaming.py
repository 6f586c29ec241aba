"""Stream jobs on small post files built here: closed windows, late rows,
ranking per window, restart from the checkpoint and keyword tracking."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
from pathlib import Path

import pytest

from tidewater.plans import streams
from tidewater.session import read_table
from tidewater.streaming import archive, trending
from tidewater.streaming.tracking import track_posts, tracked_term_list

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "post_id bigint, received_at timestamp, text string"
# Made-up posts; each inner list is one file, read as one micro-batch.
BATCHES = [
    [(1, "00:01:00", "#Red #red #Blue,"), (2, "00:04:59", "# plain")],
    [(3, "00:05:00", "#red")],
    [(4, "00:20:00", "#green")],
    [(5, "00:21:00", "#green")],
    [(6, "00:02:00", "#late")],
]


def _at(hms: str) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def _stage(spark, folder, batches, start=0):
    for i, batch in enumerate(batches, start):
        rows = [(pid, _at(t), text) for pid, t, text in batch]
        spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("overwrite").parquet(f"{folder}/b{i:03d}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/b*")


def _counts(spark, folder):
    return trending.windowed_tag_counts(_stream(spark, folder), delay="1 minute")


EXPECTED = {
    (_at("00:00:00"), "red", 2),
    (_at("00:00:00"), "", 1),
    (_at("00:00:00"), "blue,", 1),
    (_at("00:05:00"), "red", 1),
}


def _rows(df):
    return {(r.window_start.replace(tzinfo=dt.timezone.utc) if r.window_start.tzinfo is None else r.window_start, r.tag, r.n) for r in df.collect()}


def test_closed_windows_late_rows_and_open_windows(spark, tmp_dir):
    _stage(spark, f"{tmp_dir}/in", BATCHES)
    trending.run_windowed_counts(_counts(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow").awaitTermination()
    assert _rows(spark.read.parquet(f"{tmp_dir}/out")) == EXPECTED


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, tmp_dir):
    _stage(spark, f"{tmp_dir}/in", BATCHES[:2])
    trending.run_windowed_counts(_counts(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow").awaitTermination()
    _stage(spark, f"{tmp_dir}/in", BATCHES[2:], start=2)
    trending.run_windowed_counts(_counts(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow").awaitTermination()
    out = spark.read.parquet(f"{tmp_dir}/out")
    assert out.count() == len(EXPECTED)
    assert _rows(out) == EXPECTED


def test_ranked_windows_and_report(spark, tmp_dir):
    _stage(spark, f"{tmp_dir}/in", BATCHES)
    trending.run_trending(_counts(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", n=2, trigger="availableNow", echo=False).awaitTermination()
    ranked = trending.read_ranked(spark, f"{tmp_dir}/out").orderBy("window_start", "rank").collect()
    assert [(r.rank, r.tag, r.n) for r in ranked] == [(1, "red", 2), (2, "", 1), (1, "red", 1)]
    assert _reports(f"{tmp_dir}/out") == ["Top 2 hashtags:\n(2,red)\n(1,)\n", "Top 2 hashtags:\n(1,red)\n"]


def _reports(output):
    """The text of each window's report, by window."""
    folders = sorted(p for p in os.listdir(f"{output}/report") if p.startswith("window="))
    parts = [[p for p in os.listdir(f"{output}/report/{f}") if p.startswith("part-")] for f in folders]
    return [Path(f"{output}/report", f, *part).read_text() for f, part in zip(folders, parts, strict=True)]


def test_a_new_run_replaces_the_windows_it_ranks_again(spark, tmp_dir, capsys):
    _stage(spark, f"{tmp_dir}/in", BATCHES[:4])
    seen = []
    for checkpoint, files in (("a", 1), ("b", 10)):
        posts = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files).parquet(f"{tmp_dir}/in/b*")
        counts = trending.windowed_tag_counts(posts, delay="1 minute")
        trending.run_trending(counts, f"{tmp_dir}/out", f"{tmp_dir}/{checkpoint}", trigger="availableNow").awaitTermination()
        seen.append((sorted(map(tuple, trending.read_ranked(spark, f"{tmp_dir}/out").collect())), _reports(f"{tmp_dir}/out")))
        assert capsys.readouterr().out == "".join(seen[-1][1])
    assert seen[0] == seen[1] and len(seen[0][1]) == 2


def test_trending_resumes_from_its_checkpoint(spark, tmp_dir):
    for start, end in ((0, 2), (2, 5)):
        _stage(spark, f"{tmp_dir}/in", BATCHES[start:end], start=start)
        trending.run_trending(_counts(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow", echo=False).awaitTermination()
    assert _rows(trending.read_ranked(spark, f"{tmp_dir}/out")) == EXPECTED


def test_stream_without_posts_gives_no_windows(spark, sf0001, tmp_dir):
    for name in ("posts", "tracked_terms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert streams.trending_hashtags_stream(spark, tmp_dir).count() == 0
    assert streams.windowed_tag_counts_stream(spark, tmp_dir).count() == 0


def test_tracked_trends_equal_the_batch_ranking(spark, sf001):
    terms = tracked_term_list(read_table(spark, sf001, "tracked_terms"))
    counts = trending.windowed_tag_counts(track_posts(read_table(spark, sf001, "posts"), terms), delay=None)
    expected = sorted(map(tuple, trending.trending_tags(counts).collect()))
    assert sorted(map(tuple, streams.trending_hashtags_stream(spark, sf001).collect())) == expected


def test_event_time_windows_wait_one_minute(spark, tmp_dir):
    # Made-up posts: on the last moment, just later, and a copy delivered twice.
    times = [("00:04:00", "00:06:00"), ("00:04:00", "00:06:01"), ("00:01:00", "00:01:05"), ("00:01:00", "00:01:05"), ("00:05:00", "00:11:00")]
    rows = [(_at(created), _at(received), "#a") for created, received in times]
    posts = spark.createDataFrame(rows, "created_at timestamp, received_at timestamp, text string")
    posts.write.parquet(f"{tmp_dir}/posts.parquet")
    trends = streams.event_time_trends(spark, tmp_dir)
    assert _rows(trends.ranked) == {(_at("00:00:00"), "a", 3), (_at("00:05:00"), "a", 1)}
    assert trends.late_posts == 1


def test_stream_equals_batch_for_closed_windows(spark, tmp_dir):
    _stage(spark, f"{tmp_dir}/in", BATCHES[:4])
    trending.run_windowed_counts(_counts(spark, f"{tmp_dir}/in"), f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow").awaitTermination()
    batch = spark.read.parquet(f"{tmp_dir}/in/b*")
    expected = trending.windowed_tag_counts(batch, delay=None).filter("window_end <= timestamp'2026-03-02 00:20:00'")
    assert _rows(spark.read.parquet(f"{tmp_dir}/out")) == _rows(expected)


def test_tracked_posts_match_lower_cased_substrings(spark):
    # Made-up posts.
    posts = spark.createDataFrame(
        [(1, "Open Data day"), (2, "NIGHTMARKET tonight"), (3, "nothing here"), (4, None), (5, "open\n data"), (6, "Ete a Paris")],
        "post_id int, text string",
    )
    got = sorted(r.post_id for r in track_posts(posts, ["open data", "nightmarket", "été"]).collect())
    assert got == [1, 2]


def test_long_term_lists_match_like_short_ones(spark, monkeypatch):
    from tidewater.streaming import tracking

    # Made-up posts.
    posts = spark.createDataFrame(
        [(1, "Open Data day"), (2, "NIGHTMARKET tonight"), (3, "nothing here"), (4, None), (5, "été à Paris"), (6, ""), (7, "open\ndata")],
        "post_id int, text string",
    )
    terms = ["open data", "nightmarket", "été", "a.b"]
    short = sorted(r.post_id for r in track_posts(posts, terms).collect())
    monkeypatch.setattr(tracking, "REGEX_TERMS", 0)
    long = sorted(r.post_id for r in track_posts(posts, terms).collect())
    assert short == long == [1, 2, 5]


def test_term_lists_of_any_length_and_empty_terms(spark):
    posts = spark.createDataFrame([(1, "term12345x"), (2, "other"), (3, None), (4, "")], "post_id int, text string")
    many = [f"term{n}x" for n in range(12_400)]
    assert [r.post_id for r in track_posts(posts, many).collect()] == [1]
    for terms in ([""], ["", *many]):
        assert sorted(r.post_id for r in track_posts(posts, terms).collect()) == [1, 2, 4]


def test_streams_read_a_table_of_part_files(spark, sf0001, tmp_dir):
    for name in ("posts", "tracked_terms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    for query in (streams.tracked_posts_stream, streams.windowed_tag_counts_stream, streams.trending_tags_event_time):
        assert sorted(map(tuple, query(spark, tmp_dir).collect())) == sorted(map(tuple, query(spark, sf0001).collect())) != []


def _sliding(rows, size, slide):
    """Brute force: every window that holds a post's arrival time counts each of its tags."""
    counts = collections.Counter()
    for _, at, text in rows:
        start = at.timestamp() // slide * slide
        for tag in [t[1:].lower() for t in text.split(" ") if t.startswith("#")]:
            counts.update((dt.datetime.fromtimestamp(start - slide * n, dt.timezone.utc), tag) for n in range(size // slide))
    return {(*key, n) for key, n in counts.items()}


def test_overlapping_windows_in_batch_and_stream(spark, tmp_dir):
    draw = random.Random(9)
    rows = [(n, DAY + dt.timedelta(seconds=draw.randrange(3 * 3600)), draw.choice(["#a #b", "#A", "b", "# #b"])) for n in range(200)]
    posts = spark.createDataFrame(sorted(rows, key=lambda r: r[1]), SCHEMA)
    window = {"size": "60 minutes", "slide": "5 minutes"}
    assert _rows(trending.windowed_tag_counts(posts, delay=None, **window)) == _sliding(rows, 3600, 300)

    middle = DAY + dt.timedelta(minutes=80)
    stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_dir}/posts/*")
    for name, part in (("early", posts.where(posts.received_at < middle)), ("late", posts.where(posts.received_at >= middle))):
        part.write.parquet(f"{tmp_dir}/posts/{name}")
        if name == "late":
            trending.mark_end(spark, posts.schema, tmp_dir)
        counts = trending.windowed_tag_counts(trending.with_end(stream, tmp_dir), **window)
        trending.run_windowed_counts(counts, f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow").awaitTermination()
    found = spark.read.parquet(f"{tmp_dir}/out")
    assert _rows(found) == _sliding(rows, 3600, 300) and found.count() == len(_rows(found))


def test_window_must_be_a_multiple_of_its_slide(spark):
    with pytest.raises(ValueError, match="panes"):
        trending.windowed_tag_counts(spark.createDataFrame([], SCHEMA), size="60 minutes", slide="7 minutes")


def test_event_time_trends_resume_and_keep_counting_late_posts(spark, tmp_dir):
    schema = "created_at timestamp, received_at timestamp, text string"
    stream = trending.with_end(spark.readStream.schema(schema).parquet(f"{tmp_dir}/posts/*"), tmp_dir)
    on_time, late = (_at("00:01:00"), _at("00:05:59"), "#a"), (_at("00:01:00"), _at("00:06:01"), "#a")
    for n, rows in enumerate([[on_time, late], [late, late, (_at("00:07:00"), _at("00:07:00"), "#b")]]):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/posts/{n}")
        if n:
            trending.mark_end(spark, spark.createDataFrame([], schema).schema, tmp_dir)
        for query in streams.run_event_time_trends(stream, f"{tmp_dir}/out", trigger="availableNow"):
            query.awaitTermination()
    trends = streams.read_event_time_trends(spark, f"{tmp_dir}/out")
    assert trends.late_posts == 3
    assert _rows(trends.ranked) == {(_at("00:00:00"), "a", 1), (_at("00:05:00"), "b", 1)}


ARCHIVED = "post_id bigint, created_at timestamp, text string"


def _archived(spark, folder):
    return sorted((r.post_id, r.day.day) for r in archive.read_archive(spark, folder, spark.createDataFrame([], ARCHIVED).schema).collect())


def test_archive_holds_each_post_once_after_restart_and_new_start(spark, tmp_dir):
    posts = {n: (n, DAY + dt.timedelta(days=n % 3), f"post {n}") for n in range(9)}
    files = [[posts[n] for n in ids] for ids in ([0, 1, 2, 2], [3, 0], [4, 5, 1, 1], [6, 7, 8, 0, 8])]
    stream = spark.readStream.schema(ARCHIVED).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/in/*")
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, ARCHIVED).coalesce(1).write.parquet(f"{tmp_dir}/in/{n}")
        if n % 2:
            archive.run_post_archive(stream, f"{tmp_dir}/out", f"{tmp_dir}/ckpt", trigger="availableNow").awaitTermination()
    expected = [(n, 2 + n % 3) for n in posts]
    assert _archived(spark, f"{tmp_dir}/out") == expected
    assert archive.dropped_copies(spark, f"{tmp_dir}/out") == 6
    archive.run_post_archive(stream, f"{tmp_dir}/out", f"{tmp_dir}/other", trigger="availableNow").awaitTermination()
    assert _archived(spark, f"{tmp_dir}/out") == expected


def test_archive_replaces_a_repeated_batch(spark, tmp_dir):
    rows = [(n, DAY, "x") for n in range(5)]
    archive.archive_batch(spark.createDataFrame(rows[:2], ARCHIVED), tmp_dir, "q-0")
    for _ in range(2):
        archive.archive_batch(spark.createDataFrame(rows[1:] + rows[1:3], ARCHIVED), tmp_dir, "q-1")
    assert _archived(spark, tmp_dir) == [(n, 2) for n in range(5)]
    assert archive.dropped_copies(spark, tmp_dir) == 3
