"""Language identification: naive Bayes over the hashed character n-grams of a text's letters."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bayes import Model, fit, hashed_ngrams, posteriors
from tessera.llm.common import bounded_sample, documents, is_held_out

BUCKETS = 1 << 14
#: Labelled documents that the classifier learns from at most.
TRAINING_ROWS = 20_000
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def letter_ngrams(text: str) -> np.ndarray:
    """Buckets of the 1- to 3-grams of a text's words; case, digits and punctuation don't count."""
    words = _WORD.findall(text.lower())
    if not any(c.isalpha() for word in words for c in word):  # signs such as ½ and ② are no letters
        words = []
    return hashed_ngrams(f" {' '.join(words)} ", range(1, 4), BUCKETS) if words else np.zeros(0, np.uint32)


def fit_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the texts of ``docs`` with a known ``lang`` that aren't held out.

    At most about ``training_rows`` documents are used, chosen by the hash of their identifier.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out())
    chosen = bounded_sample(known.select("doc_id", "text", F.col("lang").alias("label")), "doc_id", training_rows)
    return fit(chosen, letter_ngrams, BUCKETS)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the prediction's probability.

    Only the text is read. A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model learned from no document. Columns of these names are replaced; all
    others, a column ``lang`` too, are kept as they are.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        chances = posteriors(learned.value, texts)
        chances = np.column_stack([chances, ~chances.any(axis=1)])  # the last class is unknown
        best = chances.argmax(axis=1)
        names = np.array([*learned.value.classes, UNKNOWN], object)
        return pd.DataFrame({"lang_pred": names[best],
                             "score": np.where(best == len(names) - 1, 0.0, chances.max(axis=1))})

    return (docs.drop("lang_pred", "score").withColumn("_found", predict("text"))
            .select("*", "_found.*").drop("_found"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = documents(spark, base_dir)
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
