"""Language identification that treats every document as a mixture of languages.

Each language is a distribution over hashed byte trigrams, learned from labelled documents.  For
a document, expectation-maximisation estimates how much of it each language explains; languages
are then added one by one, largest share first, as long as they raise the likelihood by more than
a penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_by_value

ship_by_value(__name__)

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# Every byte lies in three trigrams, so their likelihood counts each piece of evidence three times.
OVERLAP = 3


@dataclass
class LanguageModel:
    """Language codes in order, and per language the log probability of each trigram bucket."""

    languages: list[str]
    log_probability: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """Occurrences of each hashed byte trigram of the lower-cased text, padded with spaces."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trigram distributions of every label, from all labelled rows.

    Rows without a label or without a letter teach nothing.  Counts are summed per task before
    they are shuffled; what reaches the driver has one row per language and trigram bucket.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, label in zip(batch["text"], batch["lang"]):
                if has_letter(value):
                    if label not in totals:
                        totals[label] = np.zeros(BUCKETS, np.int64)
                    totals[label] += trigram_counts(value)
        for label, counts in totals.items():
            seen = np.nonzero(counts)[0]
            yield pd.DataFrame({"lang": label, "bucket": seen, "n": counts[seen]})

    rows = (
        labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInPandas(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture_shares(likelihood: np.ndarray, counts: np.ndarray, steps: int = 25) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: shares of the mixture's rows, and the log likelihood they reach."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    total = counts.sum()
    for _ in range(steps if len(likelihood) > 1 else 0):
        mixed = shares @ likelihood
        new = shares * (likelihood @ (counts / mixed)) / total
        settled = np.abs(new - shares).max() < 1e-3
        shares = new
        if settled:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def detect(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Main language of a text and the share of the text that it explains."""
    if not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0
    counts = trigram_counts(text)
    seen = np.nonzero(counts)[0]
    counts = counts[seen].astype(float)
    logs = model.log_probability[:, seen].astype(float)
    likelihood = np.exp(logs - logs.max(axis=0))
    shares, _ = mixture_shares(likelihood, counts)
    order = np.argsort(-shares, kind="stable")
    penalty = OVERLAP * 0.5 * np.log(counts.sum() + 1)
    chosen, inner, best = order[:1], np.ones(1), float(counts @ np.log(likelihood[order[0]] + 1e-300))
    for size in range(2, len(order) + 1):
        mixed, reached = mixture_shares(likelihood[order[:size]], counts)
        if reached - best <= penalty:
            break
        chosen, inner, best = order[:size], mixed, reached
    main = chosen[int(np.argmax(inner))]
    return model.languages[main], float(min(1.0, max(0.0, shares[main])))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of the text in that language).

    Null texts and texts without a letter get ``und`` and 0, as does everything if the model
    learned no language.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = LanguageModel(*shared.value)
        return pd.DataFrame([detect(t, known) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
