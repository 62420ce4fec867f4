"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of the words it sees. A factorization machine also gives every pair
of terms a weight, through short vectors, so an insult beside the mention of a group can count for
more than the two apart.

The terms of all training documents are counted by label, and the hashed terms whose frequencies differ
most between the labels are the machine's inputs. Training rows are therefore short, however long the
documents are, and the model has the same small size for any corpus.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

HASH_BUCKETS = 1 << 20
#: A chi-squared value that about one in a million terms passes by chance, as many as there are buckets.
LEAST_CHI_SQUARED = 24.0
#: The model learns from at most this many labelled documents. Their ids take about a megabyte, so they can go to
#: the documents instead of all documents' terms being shuffled to meet them.
MOST_EXAMPLES = 50_000


def hashed_terms(text: Column) -> Column:
    """The distinct terms of a text, as hash buckets: runs of letters, lower-cased. A null text has none."""
    words = F.filter(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(HASH_BUCKETS)).cast("string"))


def telling_terms(examples: DataFrame, most: int) -> list[str]:
    """The ``most`` terms whose document frequency differs most between the labels.

    ``examples`` has ``terms`` and ``label``. The measure is the squared difference of the two shares over
    its variance: the chi-squared statistic of the term's two-by-two table. Terms below
    ``LEAST_CHI_SQUARED`` are left out, as their difference may be chance."""
    toxic = F.sum(F.col("label").cast("long"))
    totals = examples.agg(toxic.alias("toxic"), F.count("*").alias("rows")).first()
    bad, good = totals["toxic"] or 0, totals["rows"] - (totals["toxic"] or 0)
    if not bad or not good:
        return []
    counts = examples.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(toxic.alias("bad"), F.count("*").alias("n"))
    share = F.col("n") / (bad + good)
    apart = F.col("bad") / bad - (F.col("n") - F.col("bad")) / good
    chi_squared = apart * apart / (share * (1 - share) * (1 / bad + 1 / good))
    scored = counts.where(share < 1).select("term", chi_squared.alias("apart")).where(F.col("apart") >= LEAST_CHI_SQUARED)
    return [row["term"] for row in scored.orderBy(F.desc("apart"), "term").limit(most).collect()]


class ToxicityModel:
    """Scores from 0 to 1 for the terms of a document. Without a factorization machine, as when the
    training rows had one label only, every document gets ``prior``."""

    def __init__(self, terms: list[str], machine: FMClassificationModel | None, prior: float) -> None:
        self.terms, self.machine, self.prior = terms, machine, prior

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with ``terms``) with ``score`` added and ``terms`` dropped."""
        if self.machine is None:
            return docs.drop("terms").withColumn("score", F.lit(self.prior))
        scored = self.machine.transform(_vectors(docs, self.terms))
        return scored.select(
            *[c for c in docs.columns if c != "terms"], vector_to_array("probability")[1].alias("score")
        )


def _vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features")
    return vectorizer.setBinary(True).transform(docs)


def fit_toxicity(examples: DataFrame, most_terms: int = 1024, factors: int = 4, seed: int = 17) -> ToxicityModel:
    """Learn from ``examples``: ``terms`` (see ``hashed_terms``) and ``label``, 1 for toxic and 0 for not.

    Rows without a label are left out."""
    examples = stored(examples.where(F.col("label").isin(0, 1)).select("terms", F.col("label").cast("double")), "toxicity-terms")
    terms = telling_terms(examples, most_terms)
    if not terms:
        return ToxicityModel([], None, float(examples.agg(F.avg("label")).first()[0] or 0.0))
    rows = stored(_vectors(examples, terms).select("features", "label"), "toxicity-vectors")
    machine = FMClassifier(factorSize=factors, maxIter=60, stepSize=0.1, regParam=1e-3, tol=1e-4, seed=seed, probabilityCol="probability")
    return ToxicityModel(terms, machine.fit(rows), 0.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id``, ``text``), learned from ``labels``
    (``doc_id``, ``toxic``), joined to the documents by id. Of more than ``most_examples`` labelled ids those with
    the smallest hashes are learned from; an id with different labels counts as toxic. Only the text of a document enters its
    score; null and empty texts are scored as documents without any term."""
    terms = docs.select("doc_id", hashed_terms(F.col("text")).alias("terms"))
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples), "toxicity-labels")
    return fit_toxicity(terms.join(F.broadcast(known), "doc_id")).score(terms)
