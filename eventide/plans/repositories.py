"""Daily state of repositories from events that the fact tables leave out or don't follow over time.

The backlog follows each pull request from day to day; the engagement mart counts stars, forks,
issues and comments, and is published beside the two marts built from the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import event_time
from eventide.operators import latest_per_key
from eventide.plans.facts import PULL_REQUEST_EVENT
from eventide.session import job_folder
from eventide.sources import read_event_docs
from eventide.sources.tables import ensure_table, read_parquet, read_published, replace_partitions

OPEN_ACTIONS = ("opened", "reopened")


def pull_request_backlog(docs: DataFrame) -> DataFrame:
    """Per repository and day, how many pull requests are open at its end, and how many opened and closed.

    The last event of a pull request on a day decides its state at the end of it. Each repository has
    a row for every day from its first event to the last day of ``docs``.
    """
    events = docs.where((F.col("type") == PULL_REQUEST_EVENT) & F.col("payload.action").isin(*OPEN_ACTIONS, "closed")) \
        .select(F.col("repo.name").alias("repo"), F.col("payload.number").alias("number"),
                event_time(F.col("created_at")).alias("_at"), "seq", F.col("payload.action").isin(*OPEN_ACTIONS).alias("_open")) \
        .dropna(subset=["repo", "number", "_at"]).withColumn("event_date", F.to_date("_at"))
    ends = latest_per_key(events, ["repo", "number", "event_date"], ["_at", "seq"], ["_open"])
    before = F.lag("_open", 1, False).over(Window.partitionBy("repo", "number").orderBy("event_date"))
    changes = ends.withColumn("_before", before).groupBy("repo", "event_date").agg(
        F.count_if(F.col("_open") & ~F.col("_before")).alias("became_open"),
        F.count_if(~F.col("_open") & F.col("_before")).alias("became_closed"))
    last_day = events.agg(F.max("event_date")).first()[0]
    by_day = Window.partitionBy("repo").orderBy("event_date")
    # A row also stands for the quiet days up to the repository's next one.
    until = F.coalesce(F.date_sub(F.lead("event_date").over(by_day), 1), F.lit(last_day).cast("date"))
    running = changes.withColumn("open_prs", F.sum(F.col("became_open") - F.col("became_closed")).over(by_day)) \
        .withColumn("_days", F.sequence("event_date", until))
    busy = F.col("_quiet") == 0
    return running.select("repo", "open_prs", "became_open", "became_closed", F.posexplode("_days").alias("_quiet", "event_date")) \
        .select("event_date", "repo", "open_prs", F.when(busy, F.col("became_open")).otherwise(0).alias("became_open"),
                F.when(busy, F.col("became_closed")).otherwise(0).alias("became_closed"))


def pull_request_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open pull requests per repository at the end of every day."""
    return pull_request_backlog(read_event_docs(spark, tables_dir))


ENGAGEMENT_SCHEMA = ("event_date date, repo string, stars bigint, forks bigint, issues_opened bigint, "
                     "issues_closed bigint, issue_comments bigint, people bigint")
ENGAGEMENT_COLUMNS = [column.split()[0] for column in ENGAGEMENT_SCHEMA.split(", ")]


def repository_engagement(docs: DataFrame) -> DataFrame:
    """Per day and repository: stars, forks, opened and closed issues, comments, and the people behind them."""
    fields = docs.select("id", "seq", "type", "created_at", F.col("repo.name").alias("repo"),
                         F.col("actor.login").alias("actor"), F.col("payload.action").alias("action"))
    events = latest_per_key(fields, ["id"], ["seq"], ["type", "created_at", "repo", "actor", "action"])
    of_type = {name: F.col("type") == name for name in ("WatchEvent", "ForkEvent", "IssuesEvent", "IssueCommentEvent")}
    counted = events.where(F.col("type").isin(*of_type) & F.col("repo").isNotNull()) \
        .withColumn("event_date", F.substring("created_at", 1, 10).try_cast("date")).where(F.col("event_date").isNotNull())
    return counted.groupBy("event_date", "repo").agg(
        F.count_if(of_type["WatchEvent"]).alias("stars"), F.count_if(of_type["ForkEvent"]).alias("forks"),
        F.count_if(of_type["IssuesEvent"] & F.col("action").eqNullSafe("opened")).alias("issues_opened"),
        F.count_if(of_type["IssuesEvent"] & F.col("action").eqNullSafe("closed")).alias("issues_closed"),
        F.count_if(of_type["IssueCommentEvent"]).alias("issue_comments"), F.count_distinct("actor").alias("people"))


def repository_engagement_mart(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the engagement mart from all documents and publish every day of it; return the mart.

    With a ``target`` folder the mart lasts there. A day that has no such events any more is emptied.
    """
    path = f"{job_folder(spark, 'repository_engagement', target)}/repository_engagement"
    ensure_table(spark, path, ENGAGEMENT_SCHEMA, "event_date")
    published = [r[0] for r in read_parquet(spark, path, ENGAGEMENT_SCHEMA).select("event_date").distinct().collect()]
    replace_partitions(spark, repository_engagement(read_event_docs(spark, tables_dir)), path, ENGAGEMENT_COLUMNS,
                       "event_date", published)
    return read_published(spark, path, ENGAGEMENT_COLUMNS, ENGAGEMENT_SCHEMA)


PULL_REQUEST_BACKLOG_SQL = """
WITH e AS (
  SELECT repo.name AS repo, payload.number AS number, CAST(substr(created_at, 1, 19) AS TIMESTAMP) AS t, seq,
         payload.action <> 'closed' AS is_open
  FROM event_docs
  WHERE type = 'PullRequestEvent' AND payload.action IN ('opened', 'reopened', 'closed')
    AND repo.name IS NOT NULL AND payload.number IS NOT NULL AND created_at IS NOT NULL
), days AS (
  SELECT repo, CAST(unnest(generate_series(min(CAST(t AS DATE)), (SELECT max(CAST(t AS DATE)) FROM e), INTERVAL 1 DAY)) AS DATE) AS d
  FROM e GROUP BY repo
), last AS (
  SELECT repo, number, CAST(t AS DATE) AS d, is_open FROM e
  QUALIFY row_number() OVER (PARTITION BY repo, number, CAST(t AS DATE) ORDER BY t DESC, seq DESC) = 1
), moves AS (
  SELECT repo, d, is_open, lag(is_open, 1, false) OVER (PARTITION BY repo, number ORDER BY d) AS before FROM last
), c AS (
  SELECT days.d, days.repo, count(*) FILTER (WHERE is_open AND NOT before) AS opened,
         count(*) FILTER (WHERE NOT is_open AND before) AS closed
  FROM days LEFT JOIN moves ON moves.repo = days.repo AND moves.d = days.d GROUP BY ALL
)
SELECT d AS event_date, repo, CAST(sum(opened - closed) OVER (PARTITION BY repo ORDER BY d) AS BIGINT) AS open_prs,
       opened AS became_open, closed AS became_closed
FROM c
"""

REPOSITORY_ENGAGEMENT_SQL = """
WITH e AS (
  SELECT TRY_CAST(substr(created_at, 1, 10) AS DATE) AS event_date, repo.name AS repo, type, payload.action AS action, actor.login AS actor
  FROM (SELECT * FROM event_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
  WHERE type IN ('WatchEvent', 'ForkEvent', 'IssuesEvent', 'IssueCommentEvent') AND repo.name IS NOT NULL
)
SELECT event_date, repo, count(*) FILTER (WHERE type = 'WatchEvent') AS stars, count(*) FILTER (WHERE type = 'ForkEvent') AS forks,
       count(*) FILTER (WHERE type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
       count(*) FILTER (WHERE type = 'IssuesEvent' AND action = 'closed') AS issues_closed,
       count(*) FILTER (WHERE type = 'IssueCommentEvent') AS issue_comments, count(DISTINCT actor) AS people
FROM e WHERE event_date IS NOT NULL GROUP BY ALL
"""
