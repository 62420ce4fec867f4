"""Document quality from the text and from the company it keeps: hierarchical empirical Bayes.

A logistic regression over shape statistics of the text gives each document a probability of being good.
These probabilities are evidence about the site (host) it came from and about the section of the site
(path, language). Each site's share of good documents is estimated with the whole corpus as its prior,
each section's with its site as prior. How strongly a prior pulls is estimated from the data: a site with
few documents stays near the corpus, a large site speaks for itself. The final log odds of a document are
the classifier's, moved by how far its section stands from the corpus.

Sites and sections enter through grouped sums, so one that holds a third of all documents is a row like
any other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

WEAKEST_PRIOR, STRONGEST_PRIOR = 10.0, 1e6
_EDGE = 1e-4


def _share(text: Column, kept: str) -> Column:
    """Share of a text's characters that are in a character class."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")) / F.greatest(F.length(text), F.lit(1))


def text_shape(text: Column) -> Column:
    """Statistics that tell prose from junk; all 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")
    n_words = F.greatest(F.size(words), F.lit(1))
    return F.array(
        _share(text, r"\p{L}"),
        _share(text, r"\p{Lu}"),
        _share(text, r"\p{N}"),
        _share(text, r"!?"),
        _share(text, r"^\p{L}\p{N}\s.,;:!?'\"()-"),
        F.log1p(F.length(text)),
        F.least(F.length(text) / n_words, F.lit(50)),
        F.size(F.array_distinct(words)) / n_words,
        F.size(F.array_distinct(lines)) / F.size(lines),
    )


def _classifier_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, site, section, p``: the text's own probability of being good, from the labelled rows."""
    shaped = stored(docs.select("doc_id", "site", "section", text_shape(F.col("text")).alias("shape")), "text-shapes")
    vectors = shaped.withColumn("features", array_to_vector(F.transform("shape", lambda x: x.cast("double"))))
    known = labels.select("doc_id", F.col("good").cast("double").alias("good")).where(F.col("good").isin(0.0, 1.0)).dropDuplicates(["doc_id"])
    examples = vectors.join(known, "doc_id")
    kinds = [row["good"] for row in examples.select("good").distinct().collect()]
    if len(kinds) < 2:
        return shaped.select("doc_id", "site", "section", F.lit(kinds[0] if kinds else 1.0).alias("p"))
    model = LogisticRegression(featuresCol="features", labelCol="good", regParam=1e-4, maxIter=100).fit(examples)
    return model.transform(vectors).select("doc_id", "site", "section", vector_to_array("probability")[1].alias("p"))


def _strength(within: Column, between: Column) -> Column:
    """Pull of a prior, in documents: how much documents vary within their groups, over how much the
    groups' true shares vary. Groups that do not vary pull with all strength."""
    return F.when(between > 0, F.least(F.greatest(within / between, F.lit(WEAKEST_PRIOR)), F.lit(STRONGEST_PRIOR))).otherwise(F.lit(STRONGEST_PRIOR))


def _shrunk(groups: DataFrame, prior: str) -> DataFrame:
    """``groups`` (``n``, ``good``, ``squares`` and the column ``prior``) with ``share``: each group's share
    of good documents, drawn toward its prior. The strength comes from all groups together, by the method
    of moments."""
    apart = F.col("good") / F.col("n") - F.col(prior)
    totals = groups.agg(
        (F.sum(F.col("squares") - F.col("good") * F.col("good") / F.col("n")) / F.sum("n")).alias("within"),
        (F.sum(F.col("n") * apart * apart) / F.sum("n")).alias("seen"),
        (F.count("*") / F.sum("n")).alias("per_document"),
    )
    # Sampling alone makes the groups' shares vary by within / n.
    strength = totals.select(_strength(F.col("within"), F.col("seen") - F.col("within") * F.col("per_document")).alias("strength"))
    pull = strength.scalar()
    return groups.withColumn("share", (F.col("good") + pull * F.col(prior)) / (F.col("n") + pull))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(_EDGE)), F.lit(1 - _EDGE))
    return F.log(p / (1 - p))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_quality, site_share, section_share, quality, keep`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``site`` and ``section``; ``labels`` has ``doc_id`` and ``good`` (1 or
    0). ``quality`` is the probability that the document is good, ``keep`` whether it is at least one half.
    Null sites and sections are groups of their own. Null and empty texts are judged by the classifier like
    others. With labels of one kind only every text counts as that kind, without labels as good."""
    judged = stored(_classifier_evidence(docs, labels), "text-quality")
    sums = [F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")]
    sections = stored(judged.groupBy("site", "section").agg(*sums), "section-sums")
    corpus = sections.agg((F.sum("good") / F.sum("n")).alias("share")).scalar()
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")]).withColumn("corpus_share", corpus)
    sites = _shrunk(sites, "corpus_share").select(F.col("site").alias("__site"), "corpus_share", F.col("share").alias("site_share"))
    shares = sections.join(sites, F.col("site").eqNullSafe(F.col("__site"))).drop("__site")
    shares = stored(
        _shrunk(shares, "site_share").select(
            F.col("site").alias("__site"), F.col("section").alias("__section"), "corpus_share", "site_share", F.col("share").alias("section_share")
        ),
        "section-shares",
    )
    here = F.col("site").eqNullSafe(F.col("__site")) & F.col("section").eqNullSafe(F.col("__section"))
    odds = _log_odds(F.col("p")) + _log_odds(F.col("section_share")) - _log_odds(F.col("corpus_share"))
    return (
        judged.join(shares, here)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select("doc_id", F.col("p").alias("text_quality"), "site_share", "section_share", "quality", (F.col("quality") >= 0.5).alias("keep"))
    )


def without_poor_documents(docs: DataFrame, labels: DataFrame, site: str, section: str) -> DataFrame:
    """The rows of ``docs`` that are kept, with unchanged columns; ``site`` and ``section`` name the columns
    that tell where a document is from. Rows without an id stay."""
    scores = quality_scores(docs.select("doc_id", "text", F.col(site).alias("site"), F.col(section).alias("section")), labels)
    return docs.join(scores.where(~F.col("keep")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
