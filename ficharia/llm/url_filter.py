"""URL verdicts: longest matching rule first, else logistic regression on hashed character n-grams."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ficharia.session import run_dir

#: Rules as (host and start of the path, verdict); a rule fits its host and all subdomains.
DEFAULT_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 15


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, start = rule.split("/", 1)
        test = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(test, value) if fits is None else fits.when(test, value)
    return fits if fits is not None else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_features(urls: DataFrame) -> DataFrame:
    """Adds ``host``, ``path`` and ``features``: hashed character n-grams, those of host and path kept apart."""
    host, path = split_url(F.col("url"))

    def grams(text: Column, mark: str, size: int) -> Column:
        count = F.length(text) - size + 1
        return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.concat(F.lit(mark), F.substring(text, i, size)))).otherwise(
            F.array().cast("array<string>"))

    cut = urls.select("*", F.inline(F.array(F.struct(host.alias("host"), path.alias("path")))))
    all_grams = F.concat(*(grams(F.concat(F.lit("^"), c, F.lit("$")), m, n) for c, m in ((F.col("host"), "h"), (F.col("path"), "p"))
                           for n in GRAM_SIZES))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(
        cut.withColumn("grams", all_grams)).drop("grams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on a small table of ``url`` and ``blocked`` (0 or 1); rows with nulls are left out."""
    rows = url_features(labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("label")))
    # A stored model has no training summary, which refers to the session and can't always be sent to tasks.
    path = run_dir(labelled.sparkSession, "url_model")
    LogisticRegression(regParam=0.01, maxIter=50).fit(rows).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` to every row of ``pages`` (``url``).

    The longest rule that fits decides; without one the model blocks urls with
    a score of 0.5 or more. Null or malformed urls have an empty host and path
    and go to the model as such. Columns with these names are replaced; rows
    are neither dropped nor merged.
    """
    new = ("host", "path", "rule", "verdict", "blocked_score", "features", "rawPrediction", "probability", "prediction")
    scored = model.transform(url_features(pages.drop(*new))).withColumn("blocked_score", vector_to_array("probability")[1])
    found = longest_rule(F.col("host"), F.col("path"), DEFAULT_RULES if rules is None else rules)
    learnt = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("fit", found).withColumn("rule", F.col("fit.rule")).withColumn(
        "verdict", F.coalesce("fit.verdict", learnt)).drop("fit", "features", "rawPrediction", "probability", "prediction")
