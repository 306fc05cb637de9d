"""Judge URLs by host and path rules, and by a boosted-tree model of their form where no rule fits.

The rules label every URL they fit.  Gradient-boosted trees learn from those
labels what blocked and allowed URLs look like (lengths, depth, digits,
entropy, parameters and how often a host suffix is blocked), and decide the
rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import keep

# At most so many labelled URLs train the model.
TRAINING_ROWS = 20_000
# A training URL's block rate comes from the other folds, so that it never holds the URL's own label.
FOLDS = 5
# A suffix's rate counts as many URLs of the usual rate besides its own.
PRIOR = 10
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens", "parameters", "entropy", "suffix_rate"]


class Rule(NamedTuple):
    """``place`` is a host and the start of a path, such as ``example.com/en/``; it covers subdomains."""

    verdict: str
    place: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z as a-z, path); both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct; NULL if none does."""
    fits = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.place)):
        host, slash, path = rule.place.partition("/")
        here = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fits = F.when(here, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _suffix() -> Column:
    return F.substring_index("host", ".", -2)


def _fold() -> Column:
    return F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS)).cast("int")


def _suffix_counts(labelled: DataFrame) -> DataFrame:
    """(suffix, n, blocked, folds): the different labelled URLs of every host suffix, in total and by fold."""
    urls = labelled.select("url", "host", "label").distinct()
    by_fold = urls.groupBy(_suffix().alias("suffix"), _fold().alias("fold")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    folds = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "blocked"))))
    return keep(by_fold.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), folds.alias("folds")), "suffix-counts")


def _rated(urls: DataFrame, counts: DataFrame, usual: float, training: bool = False) -> DataFrame:
    """``urls`` with ``suffix_rate``, the block rate of the host's suffix; ``usual`` where no labelled URL has it."""
    own = F.try_element_at("folds", _fold())
    n, blocked = (F.col(c) - own[c] if training else F.col(c) for c in ("n", "blocked"))
    rate = F.coalesce((blocked + PRIOR * usual) / (n + PRIOR), F.lit(usual))
    joined = urls.withColumn("suffix", _suffix()).join(counts if training else counts.drop("folds"), "suffix", "left")
    return joined.select(*urls.columns, rate.alias("suffix_rate"))


def _features(urls: DataFrame) -> DataFrame:
    text = F.coalesce("url", F.lit(""))
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    share = lambda c: F.size(F.filter("letters", lambda x: x == c)) / F.size("letters")
    count = lambda column, mark: F.length(column) - F.length(F.replace(column, F.lit(mark), F.lit("")))
    values = {
        "url_length": F.length(text), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": count(F.col("path"), "/"), "labels": count(F.col("host"), "."),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
        "hyphens": count(F.col("host"), "-"), "parameters": count(text, "&") + count(text, "?"),
        "entropy": -F.aggregate(F.array_distinct("letters"), F.lit(0.0), lambda total, c: total + share(c) * F.log2(share(c))),
    }
    return urls.withColumn("letters", letters).withColumns({k: v.cast("double") for k, v in values.items()}).drop("letters")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_score) for every row.

    The longest fitting rule decides; ``rule`` is NULL where none fits, and
    the model decides.  It learns from ``TRAINING_ROWS`` rule-labelled URLs at
    most, picked by hash; how often a host suffix is blocked is counted over
    all of them.  If all labels agree, or there are none, there is nothing to
    tell apart and the verdict is the common label, or ``allow``.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", matching_rule(rules))
    labelled = urls.where("fit IS NOT NULL").withColumn("label", (F.col("fit.verdict") == "block").cast("double"))
    sample = labelled.select("url", "host", "path", "label").distinct().orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS).checkpoint()
    seen = sample.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
    if seen["rate"] in (None, 0.0, 1.0):
        scored = urls.withColumn("blocked_score", F.lit(seen["rate"] or 0.0))
    else:
        counts = _suffix_counts(labelled)
        usual = counts.agg(F.sum("blocked") / F.sum("n")).first()[0]
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        training = assemble.transform(_features(_rated(sample, counts, usual, training=True))).select("features", "label").coalesce(4).cache()
        model = GBTClassifier(maxDepth=4, maxIter=12, seed=7).fit(training)
        training.unpersist()
        judged = model.transform(assemble.transform(_features(_rated(urls, counts, usual))))
        scored = judged.withColumn("blocked_score", vector_to_array("probability")[1])
    learned = F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("fit.place").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "blocked_score")
