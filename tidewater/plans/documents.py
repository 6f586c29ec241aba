"""Queries over a text corpus (``documents``: ``doc_id, text, ...``): lines as a
line reader sees them, and the batch word-count job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ordering import top_ranked
from tidewater.functions.text import text_lines
from tidewater.operators import text
from tidewater.operators.keywords import document_keywords
from tidewater.plans.common import table
from tidewater.plans.posts import run_word_count_job
from tidewater.session import scratch_path


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, line_no, line)``: one row per line of each text, lines unchanged."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    exploded = docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("_pos", "line"))
    return exploded.select("doc_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def documents_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-count job over the corpus: ``(token, n)`` for tokens seen more than 20 times,
    saved as ``(token,n)`` lines with a mention report on the side."""
    docs = table(spark, base_dir, "documents").select("text")
    return run_word_count_job(docs, scratch_path(spark, "documents-word-count"), style="tuple").frequent


def documents_mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(token, n)`` for corpus tokens containing ``@``: the word-count job's mention report."""
    return text.mention_counts(table(spark, base_dir, "documents").select("text"))


def documents_frequent_words_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(rank, token, n)``: the ten most frequent corpus words among those seen more than 20 times."""
    frequent = text.frequent_words(table(spark, base_dir, "documents").select("text"), above=20)
    return top_ranked(frequent, [F.col("n").desc(), F.col("token").asc()], 10).select("rank", "token", "n")


def document_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, rank, token, n, docs, score)``: what each document is about, as its ten highest-scored words."""
    return document_keywords(table(spark, base_dir, "documents").select("doc_id", "text"))


DOCUMENT_LINES_SQL = r"""
WITH parts AS (
  SELECT doc_id, text, regexp_split_to_array(text, '\r\n|\r|\n') AS p FROM documents WHERE text IS NOT NULL AND text <> ''
), lines AS (
  SELECT doc_id, CASE WHEN suffix(text, chr(10)) OR suffix(text, chr(13)) THEN p[1:len(p) - 1] ELSE p END AS l FROM parts
)
SELECT doc_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS line_no, unnest(l) AS line FROM lines
"""

DOCUMENTS_WORD_COUNT_JOB_SQL = r"""
WITH toks AS (
  SELECT list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '') AS t FROM documents
), occ AS (
  SELECT unnest(t) AS token FROM toks
)
SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY token HAVING count(*) > 20
"""

DOCUMENTS_MENTION_COUNTS_SQL = r"""
WITH toks AS (
  SELECT list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '') AS t FROM documents
), occ AS (
  SELECT unnest(t) AS token FROM toks
)
SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ WHERE contains(token, '@') GROUP BY token
"""

DOCUMENTS_FREQUENT_WORDS_TOP10_SQL = r"""
WITH toks AS (
  SELECT list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '') AS t FROM documents
), occ AS (
  SELECT unnest(t) AS token FROM toks
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n FROM (
  SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY token HAVING count(*) > 20
) ORDER BY n DESC, token LIMIT 10
"""

DOCUMENT_KEYWORDS_SQL = r"""
WITH occ AS (
  SELECT doc_id, unnest(list_filter(regexp_split_to_array(text, '[ \r\n]+'), lambda x: x <> '')) AS token FROM documents
), c AS (
  SELECT doc_id, token, count(*) AS n FROM occ GROUP BY ALL
), d AS (
  SELECT token, count(*) AS docs FROM c GROUP BY token
), s AS (
  SELECT doc_id, token, n, docs, n * ln(((SELECT count(*) FROM documents) + 1) / (docs + 1)) AS score FROM c JOIN d USING (token)
)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, token, n, docs, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, token) AS rank FROM s
) WHERE rank <= 10
"""
