"""URL filtering: explicit rules first, then a logistic regression on hashed character n-grams.

Everything runs as DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from pathlib import Path

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: Labelled addresses that the standard model learns from: invented, shaped like those of sites that a text corpus
#: should not take from (gambling, adult, drug sales, pirated software, loans, advertising, fraud) and of ordinary ones.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
#: Rules of the standard job: a site with its subdomains, and how its paths start.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

_FEATURES = 1 << 18


def host_of(url: str = "url") -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, as a struct of rule and verdict; null if none does."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def _marked(grams: str, name: str) -> Column:
    return F.transform(grams, lambda gram: F.concat(F.lit(name), gram))


def with_grams(urls: DataFrame) -> DataFrame:
    """Add ``grams``, the runs of four and five characters of ``host`` and of ``path``, start and end marked.

    The host's last label is left out: a small table can't show what ``.net`` or ``.org`` says about a site.
    """
    grams = []
    for name, text in (("host", F.regexp_replace("host", r"\.[^.]*$", "")), ("path", F.col("path"))):
        urls = urls.withColumn(f"_{name}", F.split(F.concat(F.lit("^"), F.lower(text), F.lit("$")), ""))
        for n in (4, 5):
            urls = NGram(n=n, inputCol=f"_{name}", outputCol=f"_{name}{n}").transform(urls)
            grams.append(_marked(f"_{name}{n}", name))
    return urls.withColumn("grams", F.concat(*grams)).drop(*[f"_{name}{n}" for name in ("host", "path") for n in ("", 4, 5)])


def labelled_urls(spark: SparkSession, path: Path = LABELLED_URLS) -> DataFrame:
    """A small table of ``url`` and ``label``, 1 for block and 0 for allow."""
    with open(path, encoding="utf-8", newline="") as file:
        rows = [(row["url"], float(row["verdict"] == "block")) for row in csv.DictReader(file)]
    return spark.createDataFrame(rows, "url string, label double")


def train_url_filter(labelled: DataFrame) -> PipelineModel:
    """Fit the regression on a table of ``url`` and ``label``.

    The fitted model is written to the shared folder and read back, which leaves its training summary behind: that refers to
    the session and can't be sent to tasks.
    """
    data = with_grams(labelled.select("label", host_of().alias("host"), path_of().alias("path"))).coalesce(1)
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=_FEATURES, binary=True),
              LogisticRegression(regParam=0.003, standardization=False)]
    folder = run_folder(labelled.sparkSession, "url-filter")
    Pipeline(stages=stages).fit(data).write().save(folder)
    return PipelineModel.load(folder)


def judge_urls(urls: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to rows with a ``url``.

    The longest rule that fits decides (``rule`` is null if none does), else the model: ``block`` from a ``score`` of 0.5 on.
    A null url, or one without ``://``, has an empty host and path and is left to the model. Columns of the added names are
    replaced; every input row gives one row.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "score")]
    parts = urls.select(F.struct(*own).alias("own"), host_of().alias("host"), path_of().alias("path"))
    scored = model.transform(with_grams(parts)).withColumn("score", vector_to_array("probability")[1])
    found = scored.withColumn("found", rule_for(rules))
    return found.select("own.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the url of every row of ``pages``."""
    urls = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(urls, train_url_filter(labelled_urls(spark))).drop("url")
