"""Language identification by words first, and by shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.arrow_text import bounded_sample, map_text
from idweave.session import cut_lineage

#: Given to texts without a letter.
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case.  Signs such as ½ and ² are no letters."""
    words = _WORD.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


@dataclass
class LanguageModel:
    """Log frequency per language of known words, and of character n-grams of padded words."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    longest: int

    def unseen(self, word: str) -> np.ndarray:
        """From each position the longest known n-gram, averaged so that overlapping n-grams count once."""
        padded, total = f"_{word}_", np.zeros(len(self.languages))
        for i in range(len(padded)):
            for n in range(min(self.longest, len(padded) - i), 0, -1):
                if (found := self.grams.get(padded[i:i + n])) is not None:
                    total += found / n
                    break
        return total


def train_languages(docs: DataFrame, lang: str = "lang", text: str = "text", max_rows: int = 8000,
                    max_words: int = 60_000, max_grams: int = 60_000, longest: int = 4) -> LanguageModel:
    """Count words and n-grams in about ``max_rows`` labelled texts, the documented bound of the sample.

    Rows without a language or text teach nothing.  Only the most frequent words and
    n-grams reach the driver.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    words = cut_lineage(
        bounded_sample(known, max_rows)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("key")).filter("key != ''")
        .groupBy("lang", "key").count())
    grams = (words.select("lang", "count", F.concat(F.lit("_"), "key", F.lit("_")).alias("padded"))
             .select("lang", "count", F.explode(F.expr(f"""flatten(transform(sequence(1, {longest}), n ->
                 transform(sequence(1, greatest(1, length(padded) - n + 1)), i -> substr(padded, i, n))))""")).alias("key"))
             .groupBy("lang", "key").agg(F.sum("count").alias("count")))
    languages = sorted(r[0] for r in words.select("lang").distinct().toLocalIterator())
    return LanguageModel(languages, _log_frequencies(words, languages, max_words), _log_frequencies(grams, languages, max_grams), longest)


def _log_frequencies(counts: DataFrame, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Centred log frequency of the ``most`` frequent keys, one figure per language."""
    if not languages:
        return {}
    # Languages are columns by number, as their names may differ in case only or clash with others.
    each = [F.sum(F.when(F.col("lang") == x, F.col("count")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    top = counts.groupBy("key").agg(*each, F.sum("count").alias("all")).filter("all > 1").orderBy(F.desc("all"), "key").limit(most)
    rows = top.collect()
    table = np.array([r[1:-1] for r in rows], float).reshape(len(rows), len(languages))
    logs = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(rows)))
    return dict(zip([r[0] for r in rows], logs - logs.mean(1, keepdims=True)))


class _WordRows(dict):
    """Row number of each word's scores; unseen words are scored when they first come up."""

    LIMIT = 300_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((self.LIMIT, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        known = self.model.words.get(word)
        self.scores[row] = self.model.unseen(word) if known is None else known
        return row

    def total(self, words: list[str]) -> np.ndarray:
        total = np.zeros(self.scores.shape[1])
        for i in range(0, len(words), 50_000):
            if len(self) > self.LIMIT - 50_000:
                self.clear()
            total += self.scores[[self[w] for w in words[i:i + 50_000]]].sum(0)
        return total


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text",
                       evidence: int = 5) -> DataFrame:
    """``keep``, ``lang_pred`` and its ``score`` from 0 to 1, for every whole text.

    The score is the language's posterior from the text's average word, weighted as
    ``evidence`` words at most, so mixed texts score lower than pure ones however long
    they are.  A null text, one without letters, or a model without languages gives
    ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        rows, languages = _WordRows(shared.value), shared.value.languages

        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            names, scores = [], []
            for value in block.column(text).to_pylist():
                words = words_of(value)
                if not words or not languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                logs = rows.total(words) / len(words) * min(len(words), evidence)
                odds = np.exp(logs - logs.max())
                best = int(odds.argmax())
                names.append(languages[best])
                scores.append(float(odds[best] / odds.sum()))
            return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
        return columns

    return map_text(docs, keep, text, "lang_pred string, score double", make)
