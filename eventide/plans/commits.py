"""Commits inside push documents: who wrote them, who pushed them first, and which are not listed.

The push facts keep only the number of commits. These jobs open the lists. A commit that
many pushes carry (a popular branch merged everywhere) is combined before each shuffle, first per
event and then per commit, so no task receives all of its occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import commit_count, event_time, lower_ascii
from eventide.operators import latest_per_key
from eventide.plans.facts import PUSH_EVENT, is_broken
from eventide.schemas import FACT_KEY
from eventide.sources import read_event_docs


def commit_occurrences(docs: DataFrame) -> DataFrame:
    """One row per commit with a sha in the list of a push, with its ``place`` in that list."""
    commit = F.posexplode("payload.commits").alias("place", "commit")
    return (
        docs.where((F.col("type") == PUSH_EVENT) & F.col("created_at").isNotNull() & ~is_broken())
        .select("id", "seq", event_time(F.col("created_at")).alias("first_pushed_at"),
                F.col("actor.login").alias("pusher"), F.col("repo.name").alias("repo"), commit)
        .where(F.col("commit.sha").isNotNull() & F.col("first_pushed_at").isNotNull())
        .select("id", "seq", "first_pushed_at", "pusher", "repo", "place", F.col("commit.sha").alias("sha"),
                F.col("commit.author.name").alias("author_name"), F.col("commit.author.email").alias("author_email"),
                F.col("commit.message").alias("message"))
    )


def first_pushes(occurrences: DataFrame, values: list[str]) -> DataFrame:
    """One row per (repo, sha): ``values`` of its first occurrence, and ``pushes``, its distinct events.

    First is the earliest push, then the lowest ``seq``, then the earliest place in the list.
    """
    first = F.struct("first_pushed_at", "seq", "place", *[v for v in values if v != "first_pushed_at"])
    per_event = occurrences.groupBy("repo", "sha", "id").agg(F.min(first).alias("_first"))
    return per_event.groupBy("repo", "sha").agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("pushes")) \
        .select("repo", "sha", *[F.col(f"_first.{v}").alias(v) for v in values], "pushes")


def commit_history_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pushed commit once per repository: author, message, first pusher, and in how many pushes it was."""
    return first_pushes(commit_occurrences(read_event_docs(spark, tables_dir)),
                        ["first_pushed_at", "pusher", "author_name", "author_email", "message"])


def bus_factor(commits: DataFrame) -> DataFrame:
    """Per repository, the fewest authors who together wrote more than half of its commits.

    ``commits`` holds one row per commit with ``repo`` and ``author_email``; rows without an e-mail are left
    out, and upper and lower case A to Z are the same author. Authors are first counted by how many
    commits they wrote, so that ranking a repository takes one row per such number, not one per author.
    """
    per_author = commits.where("author_email <> ''").groupBy("repo", lower_ascii(F.col("author_email")).alias("author")) \
        .agg(F.count(F.lit(1)).alias("each"))
    levels = per_author.groupBy("repo", "each").agg(F.count(F.lit(1)).alias("writers"))
    repo = Window.partitionBy("repo")
    busier = repo.orderBy(F.desc("each"))
    ranked = levels.select(
        "repo", "each", "writers", F.sum(F.col("each") * F.col("writers")).over(repo).alias("all"),
        F.sum(F.col("each") * F.col("writers")).over(busier).alias("reached"),
        F.sum("writers").over(busier).alias("rank"))
    # Of the authors at the level that crosses the half, only as many count as are needed to cross it.
    crosses = F.expr("reached * 2 > all and (reached - each * writers) * 2 <= all")
    spare = F.expr("(reached - all div 2 - 1) div each")
    return ranked.groupBy("repo").agg(
        F.max("all").alias("commits"), F.sum("writers").alias("authors"),
        F.max(F.when(crosses, F.col("rank") - spare)).alias("bus_factor"),
        F.max("each").alias("top_author_commits"))


def repository_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few authors wrote most of each repository's commits."""
    return bus_factor(first_pushes(commit_occurrences(read_event_docs(spark, tables_dir)), ["author_email"]))


def commit_undercount_by_repository(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and repositories whose commit totals are too low, since a push listed fewer commits than it held."""
    pushes = read_event_docs(spark, tables_dir).where((F.col("type") == PUSH_EVENT) & ~is_broken()).select(
        event_time(F.col("created_at")).alias("created_at"), F.col("actor.login").alias("actor"),
        F.col("repo.name").alias("repo"), "seq", commit_count(F.col("payload.commits.distinct")).cast("long").alias("counted"),
        F.col("payload.size").cast("long").alias("reported"))
    facts = latest_per_key(pushes.where(F.col("created_at").isNotNull()), FACT_KEY, ["seq"], ["counted", "reported"])
    missing = F.when(F.col("reported") > F.col("counted"), F.col("reported") - F.col("counted"))
    return facts.groupBy(F.to_date("created_at").alias("event_date"), "repo").agg(
        F.count(missing).alias("short_pushes"), F.sum("counted").alias("counted_commits"),
        F.sum(missing).alias("missing_commits")).where("short_pushes > 0")


COMMIT_HISTORY_SQL = """
WITH o AS (
  SELECT id, seq, CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS t, actor.login AS pusher, repo.name AS repo,
         unnest(payload.commits) AS c, generate_subscripts(payload.commits, 1) AS place
  FROM event_docs
  WHERE type = 'PushEvent' AND created_at IS NOT NULL AND actor.login IS NOT NULL AND repo.name IS NOT NULL
), n AS (SELECT *, c.sha AS sha FROM o WHERE c.sha IS NOT NULL)
SELECT repo, sha, first(t ORDER BY t, seq, place) AS first_pushed_at,
       first(pusher ORDER BY t, seq, place) AS pusher, first(c.author.name ORDER BY t, seq, place) AS author_name,
       first(c.author.email ORDER BY t, seq, place) AS author_email, first(c.message ORDER BY t, seq, place) AS message,
       count(DISTINCT id) AS pushes
FROM n GROUP BY repo, sha
"""

REPOSITORY_BUS_FACTOR_SQL = f"""
WITH h AS ({COMMIT_HISTORY_SQL}),
a AS (SELECT repo, translate(author_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author, count(*) AS n
      FROM h WHERE author_email <> '' GROUP BY ALL),
r AS (SELECT repo, n, row_number() OVER w AS k, sum(n) OVER w AS reached, sum(n) OVER (PARTITION BY repo) AS total
      FROM a WINDOW w AS (PARTITION BY repo ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING))
SELECT repo, CAST(any_value(total) AS BIGINT) AS commits, count(*) AS authors,
       min(k) FILTER (WHERE reached * 2 > total) AS bus_factor, max(n) AS top_author_commits
FROM r GROUP BY repo
"""

COMMIT_UNDERCOUNT_SQL = """
WITH p AS (
  SELECT CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS t, actor.login AS actor, repo.name AS repo, seq,
         coalesce(len(payload.commits), 0) AS counted, payload.size AS reported
  FROM event_docs
  WHERE type = 'PushEvent' AND created_at IS NOT NULL AND actor.login IS NOT NULL AND repo.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, actor, repo ORDER BY seq DESC) = 1)
SELECT CAST(t AS DATE) AS event_date, repo, count(*) FILTER (WHERE reported > counted) AS short_pushes,
       CAST(sum(counted) AS BIGINT) AS counted_commits,
       CAST(sum(reported - counted) FILTER (WHERE reported > counted) AS BIGINT) AS missing_commits
FROM p GROUP BY ALL HAVING short_pushes > 0
"""
