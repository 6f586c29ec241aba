"""Queries over collected social posts: tokens, word counts, mentions, hashtags,
rankings and keyword tracking.

Posts carry ``post_id, created_at, received_at, user_id, handle, lang, text``.
Redelivered copies of a post are kept wherever occurrences are counted.  Tokens
are cut at spaces, CR and LF with empty pieces dropped and are compared by exact
code points.  Each query takes the folder holding a ``posts`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ordering import top_ranked
from tidewater.operators import hashtags, ranking, text
from tidewater.plans.common import read_texts, table
from tidewater.session import checkpoint_root, scratch_path
from tidewater.sources.key_counts import key_and_value, write_key_counts
from tidewater.sources.lines import read_written_lines
from tidewater.streaming.tracking import term_report, track_posts, tracked_term_list
from tidewater.streaming.trending import is_late, trend_report, trending_tags, windowed_tag_counts, write_trend_reports

FREQUENT_ABOVE = 20
TOP_N = 10
TRACKED_COLUMNS = ["post_id", "created_at", "received_at", "user_id", "text"]


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "posts")


def post_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence: ``(post_id, position, token)``."""
    return text.tokenize(_posts(spark, base_dir), keep=["post_id"])


def post_tokens_keep_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens under the line-reader rule that keeps leading and inner empty tokens."""
    return text.tokenize(_posts(spark, base_dir), keep_empty=True, keep=["post_id"])


def post_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(token, n)`` for every distinct token."""
    return text.word_count(_posts(spark, base_dir))


def post_word_counts_keep_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(token, n)`` under the line-reader rule, where the empty token is counted too."""
    return text.word_count(_posts(spark, base_dir), keep_empty=True)


def post_mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(token, n)`` for tokens containing ``@``."""
    return text.mention_counts(_posts(spark, base_dir))


def post_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(token, n)`` for tokens seen more than 20 times."""
    return text.frequent_words(_posts(spark, base_dir), above=FREQUENT_ABOVE)


def post_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(post_id, position, tag)`` for every hashtag occurrence."""
    return text.extract_hashtags(_posts(spark, base_dir), keep=["post_id"])


def hashtag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(tag, n)``: occurrences of each case-folded hashtag."""
    return text.hashtag_counts(_posts(spark, base_dir))


def frequent_words_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, token, n)``: the ten most frequent words among those seen more than 20 times."""
    frequent = text.frequent_words(_posts(spark, base_dir), above=FREQUENT_ABOVE)
    top = top_ranked(frequent, [F.col("n").desc(), F.col("token").asc()], TOP_N)
    return top.select("rank", "token", "n")


def mention_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, token, n)``: the ten most used mention tokens."""
    mentions = text.mention_counts(_posts(spark, base_dir))
    return top_ranked(mentions, [F.col("n").desc(), F.col("token").asc()], TOP_N).select("rank", "token", "n")


def post_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(stage, n)`` for posts, tokens, distinct tokens, mention tokens and frequent words."""
    return text.word_count_stages(_posts(spark, base_dir), above=FREQUENT_ABOVE)


def tags_sorted_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, n, tag)`` for every hashtag, by count descending then tag."""
    counts = text.hashtag_counts(_posts(spark, base_dir))
    return ranking.sort_by_count(counts, key="tag", value="n")


def earliest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, post_id, created_at, user_id, text)``: the first ten posts by creation time."""
    posts = _posts(spark, base_dir).select("post_id", "created_at", "user_id", "text")
    return ranking.first_n(posts, TOP_N, ["created_at", "post_id"])


def top_posters(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, user_id, n)``: the ten accounts with the most distinct posts."""
    per_user = _posts(spark, base_dir).groupBy("user_id").agg(F.count_distinct("post_id").alias("n"))
    return top_ranked(per_user, [F.col("n").desc(), F.col("user_id").asc()], TOP_N).select("rank", "user_id", "n")


def word_counts_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(lang, token, n)``: token occurrences per language tag (null tag kept as a group)."""
    return text.word_count(_posts(spark, base_dir), by=["lang"])


def tracked_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(post_id, created_at, received_at, user_id, text)`` of every post row whose
    lower-cased text contains a lower-cased tracked term."""
    terms = tracked_term_list(table(spark, base_dir, "tracked_terms"))
    return track_posts(_posts(spark, base_dir), terms).select(*TRACKED_COLUMNS)


def tracked_terms_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, day, posts, authors)``: how much each tracked term is talked about."""
    return term_report(_posts(spark, base_dir), table(spark, base_dir, "tracked_terms"))


def related_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(tag, rank, related, posts)``: the ten hashtags that share the most posts with each hashtag."""
    return hashtags.related_hashtags(_posts(spark, base_dir))


def rising_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(hour, rank, tag, n, n_before, growth)``: the 25 hashtags of each hour that grew most over the hour before."""
    return hashtags.rising_hashtags(_posts(spark, base_dir))


def posts_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-count job over posts: frequent words saved as one ``token,n`` file."""
    return run_word_count_job(_posts(spark, base_dir), scratch_path(spark, "posts-word-count"), single_file=True).frequent


@dataclass
class WordCountResult:
    """Outputs of a word-count job: frequent words (read back from the saved
    file), the mention report, the number of frequent words and the folder."""

    frequent: DataFrame
    mentions: DataFrame
    n_frequent: int
    output: str


def run_word_count_job(docs: DataFrame, output_dir: str, text_col: str = "text", above: int = FREQUENT_ABOVE, single_file: bool = False, replace: bool = False, style: str = "plain") -> WordCountResult:
    """Count every token once, report mention tokens, save frequent words as
    ``token,n`` lines (``(token,n)`` with the style ``tuple``) in ``output_dir`` (an existing folder is replaced only
    with ``replace``) and count them.

    The counts are computed once and checkpointed, so the mention report, the
    saved file and the count share one scan and one shuffle.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    counts = text.word_count(docs, text_col).checkpoint(eager=True)
    mentions = counts.filter(F.col("token").contains("@"))
    frequent = counts.filter(F.col("n") > above)
    write_key_counts(frequent, output_dir, key="token", value="n", style=style, single_file=single_file, replace=replace)
    written = read_written_lines(spark, output_dir)
    line = F.col("line")
    key, value = key_and_value(line.substr(F.lit(2), F.length(line) - 2) if style == "tuple" else line)
    reloaded = written.select(key.alias("token"), value.alias("n"))
    return WordCountResult(reloaded, mentions, reloaded.count(), output_dir)


def word_count_job(spark: SparkSession, input_path: str, output_dir: str, single_file: bool = False, above: int = FREQUENT_ABOVE, replace: bool = False) -> WordCountResult:
    """Word-count job over a Parquet table with a ``text`` column or over text files."""
    return run_word_count_job(read_texts(spark, input_path), output_dir, above=above, single_file=single_file, replace=replace)


# Reference SQL (DuckDB) over the same tables, used by the tests.
POST_TOKENS_CTE = r"""
WITH toks AS (
  SELECT post_id, lang, created_at, received_at, list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '') AS t
  FROM posts
), occ AS (
  SELECT post_id, lang, created_at, received_at, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token FROM toks
)
"""

POST_TOKENS_SQL = POST_TOKENS_CTE + "SELECT post_id, position, token FROM occ"

POST_TOKENS_KEEP_EMPTY_SQL = r"""
WITH parts AS (
  SELECT post_id, text, regexp_split_to_array(text, '\r\n|\r|\n') AS p FROM posts WHERE text IS NOT NULL
), lines AS (
  SELECT post_id, CASE WHEN suffix(text, chr(10)) OR suffix(text, chr(13)) THEN p[1:len(p) - 1] ELSE p END AS l FROM parts
), toks AS (
  SELECT post_id, flatten(list_transform(l, lambda x: CASE WHEN x = '' THEN [''] WHEN rtrim(x, ' ') = '' THEN []::VARCHAR[]
                                                  ELSE string_split(rtrim(x, ' '), ' ') END)) AS t FROM lines
)
SELECT post_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token FROM toks
"""

POST_WORD_COUNTS_KEEP_EMPTY_SQL = (
    "WITH k AS (" + POST_TOKENS_KEEP_EMPTY_SQL + ") SELECT token, CAST(count(*) AS BIGINT) AS n FROM k GROUP BY token"
)

POST_WORD_COUNTS_SQL = POST_TOKENS_CTE + "SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY token"

POST_MENTION_COUNTS_SQL = POST_TOKENS_CTE + "SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ WHERE contains(token, '@') GROUP BY token"

POST_FREQUENT_WORDS_SQL = POST_TOKENS_CTE + "SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY token HAVING count(*) > 20"

POST_HASHTAGS_SQL = POST_TOKENS_CTE + "SELECT post_id, position, lower(substr(token, 2)) AS tag FROM occ WHERE starts_with(token, '#')"

HASHTAG_TOTALS_SQL = POST_TOKENS_CTE + "SELECT lower(substr(token, 2)) AS tag, CAST(count(*) AS BIGINT) AS n FROM occ WHERE starts_with(token, '#') GROUP BY 1"

FREQUENT_WORDS_TOP10_SQL = POST_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n FROM (
  SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY token HAVING count(*) > 20
) ORDER BY n DESC, token LIMIT 10
"""

MENTION_TOP10_SQL = POST_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n FROM (
  SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ WHERE contains(token, '@') GROUP BY token
) ORDER BY n DESC, token LIMIT 10
"""

POST_STAGE_COUNTS_SQL = POST_TOKENS_CTE + """, wc AS (SELECT token, count(*) AS n FROM occ GROUP BY token)
SELECT 'posts' AS stage, CAST(count(*) AS BIGINT) AS n FROM posts
UNION ALL SELECT 'tokens', CAST(coalesce(sum(n), 0) AS BIGINT) FROM wc
UNION ALL SELECT 'distinct_tokens', CAST(count(*) AS BIGINT) FROM wc
UNION ALL SELECT 'mention_tokens', CAST(count(*) FILTER (WHERE contains(token, '@')) AS BIGINT) FROM wc
UNION ALL SELECT 'frequent_words', CAST(count(*) FILTER (WHERE n > 20) AS BIGINT) FROM wc
"""

TAGS_SORTED_BY_COUNT_SQL = POST_TOKENS_CTE + """, tc AS (
  SELECT lower(substr(token, 2)) AS tag, CAST(count(*) AS BIGINT) AS n FROM occ WHERE starts_with(token, '#') GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, n, tag FROM tc
"""

EARLIEST_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, post_id) AS INTEGER) AS rank, post_id, created_at, user_id, text
FROM posts ORDER BY created_at, post_id LIMIT 10
"""

TOP_POSTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n FROM (
  SELECT user_id, CAST(count(DISTINCT post_id) AS BIGINT) AS n FROM posts GROUP BY user_id
) ORDER BY n DESC, user_id LIMIT 10
"""

WORD_COUNTS_BY_LANG_SQL = POST_TOKENS_CTE + "SELECT lang, token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY lang, token"

TRACKED_POSTS_SQL = """
SELECT p.post_id, p.created_at, p.received_at, p.user_id, p.text FROM posts p
WHERE EXISTS (SELECT 1 FROM tracked_terms t WHERE contains(lower(p.text), lower(t.term)))
"""

POSTS_WORD_COUNT_JOB_SQL = POST_FREQUENT_WORDS_SQL

# Trending hashtags in batch form: the same transforms the stream uses.
TREND_WINDOW = "5 minutes"
TREND_TOP = 25


def _arrival_counts(posts: DataFrame) -> DataFrame:

    return windowed_tag_counts(posts, ts="received_at", size=TREND_WINDOW, delay=None)


def trending_tags_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, window_end, rank, tag, n)``: top 25 tags per 5-minute arrival-time window."""

    return trending_tags(_arrival_counts(_posts(spark, base_dir)), TREND_TOP)


def trend_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, line_no, line)``: per window the heading ``Top 25 hashtags:``
    (line 1), then ``(count,tag)`` lines for its top 25 tags.

    Each window's report is also printed and written to a place of its own.
    """
    path = scratch_path(spark, "ranked-tags")
    trending_tags(_arrival_counts(_posts(spark, base_dir)), TREND_TOP).write.parquet(path)
    ranked = spark.read.parquet(path)  # ranked once for files, printing and result
    write_trend_reports(ranked, scratch_path(spark, "trend-reports"), TREND_TOP)
    return trend_report(ranked, TREND_TOP).select("window_start", "line_no", "line")


def late_posts(posts: DataFrame) -> DataFrame:
    """Posts received more than a minute after their 5-minute creation-time
    window closed: the rows the event-time ranking drops as late."""
    return posts.filter(is_late())


def trending_tags_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(window_start, window_end, rank, tag, n)``: top 25 tags of each UTC day of creation."""

    counts = windowed_tag_counts(_posts(spark, base_dir), ts="created_at", size="1 day", delay=None)
    return trending_tags(counts, TREND_TOP)


TRENDING_TAGS_PER_WINDOW_SQL = POST_TOKENS_CTE + """, c AS (
  SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AS window_start, lower(substr(token, 2)) AS tag, count(*) AS n
  FROM occ WHERE starts_with(token, '#') GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, CAST(rank AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 25
"""

TRENDING_TAGS_DAILY_SQL = POST_TOKENS_CTE + """, c AS (
  SELECT to_timestamp(floor(epoch(created_at) / 86400) * 86400) AS window_start, lower(substr(token, 2)) AS tag, count(*) AS n
  FROM occ WHERE starts_with(token, '#') GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, CAST(rank AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 25
"""

LATE_POSTS_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n FROM posts
WHERE epoch_us(received_at) > epoch_us(to_timestamp(floor(epoch(created_at) / 300) * 300 + 300)) + 60000000
"""

# Each post's distinct tags, copies of a post left out.
POST_TAGS_CTE = POST_TOKENS_CTE + """, post_tags AS (
  SELECT DISTINCT post_id, lower(substr(token, 2)) AS tag FROM occ WHERE starts_with(token, '#')
)
"""

RELATED_HASHTAGS_SQL = POST_TAGS_CTE + """, pairs AS (
  SELECT a.tag, b.tag AS related, count(*) AS posts FROM post_tags a JOIN post_tags b ON a.post_id = b.post_id AND a.tag <> b.tag GROUP BY ALL
)
SELECT tag, CAST(rank AS INTEGER) AS rank, related, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, related) AS rank FROM pairs
) WHERE rank <= 10
"""

RISING_HASHTAGS_SQL = POST_TOKENS_CTE + """, c AS (
  SELECT CAST(floor(epoch(created_at) / 3600) AS BIGINT) AS h, lower(substr(token, 2)) AS tag, count(*) AS n
  FROM occ WHERE starts_with(token, '#') GROUP BY 1, 2
), g AS (
  SELECT c.h, c.tag, c.n, coalesce(b.n, 0) AS n_before, c.n - coalesce(b.n, 0) AS growth
  FROM c LEFT JOIN c b ON b.tag = c.tag AND b.h = c.h - 1
)
SELECT to_timestamp(h * 3600) AS hour, CAST(rank AS INTEGER) AS rank, tag, n, n_before, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY growth DESC, tag) AS rank FROM g WHERE growth > 0
) WHERE rank <= 25
"""

TRACKED_TERMS_REPORT_SQL = """
WITH p AS (SELECT post_id, user_id, text, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM posts)
SELECT t.term, d.day, count(DISTINCT p.post_id) AS posts, count(DISTINCT p.user_id) AS authors
FROM tracked_terms t CROSS JOIN (SELECT DISTINCT day FROM p) d
LEFT JOIN p ON p.day = d.day AND contains(lower(p.text), lower(t.term))
GROUP BY ALL
"""
