"""Toxicity scores by weak supervision.

Many weak voters each look for one sign of toxicity: a word of a lexicon, or a pattern
(the beginning that inflected forms of a word share).  A generative label model estimates
from their votes how often each is right and which vote alike, and gives every sampled
text a posterior label; a label given by people counts as one more, fallible opinion.  A linear classifier learned from these labels then
scores all texts.
"""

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

#: Words that are insults in most contexts; labelled rows add others, in any language.
LEXICON = ["idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "trash", "clown", "pathetic",
           "worthless", "disgusting", "dumb", "imbecile", "jerk", "bastard", "bitch"]
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (3, 4, 5)


def signs(word: str) -> list[str]:
    """What a word may be recognised by: itself, and its first letters, marked by a star."""
    return [word] + [word[:n] + "*" for n in _BEGINNINGS if len(word) >= n]


@dataclass
class ToxicityModel:
    voters: dict[str, int]
    weights: np.ndarray
    bias: float


class _Votes(dict):
    """The voters that each word sets off."""

    LIMIT = 500_000

    def __init__(self, voters: dict[str, int]):
        super().__init__()
        self.voters = voters

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = tuple(self.voters[s] for s in signs(word) if s in self.voters)
        return found

    def of(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set(_WORD.findall((text or "").lower())):
            if own := self[word]:
                found.update(own)
        return sorted(found)


def choose_voters(labelled: DataFrame, most: int = 400, least_texts: int = 3, least_right: float = 0.8) -> list[str]:
    """The lexicon, and the signs that mostly occur in texts labelled toxic.  ``labelled`` has ``text`` and ``toxic``."""
    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        return lambda block: {"signs": pa.array(
            [sorted({s for w in set(_WORD.findall((t or "").lower())) for s in signs(w)}) for t in block.column("text").to_pylist()],
            pa.list_(pa.string()))}

    found = (map_text(labelled, ["toxic"], "text", "signs array<string>", make).select("toxic", F.explode("signs").alias("sign"))
             .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
             .filter((F.col("toxic") >= least_texts) & (F.col("toxic") >= least_right * F.col("texts")))
             .orderBy(F.desc("toxic"), "sign").limit(most))
    return list(dict.fromkeys(LEXICON + [r.sign for r in found.collect()]))


def label_model(votes: np.ndarray, prior: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior of label 1 for each row of a 0/1 matrix of votes, given each row's prior.

    Expectation maximisation for the rates at which each voter fires under either label.
    A voter that doesn't fire abstains; one more voter fires when all others abstain.
    Voters that agree beyond what the label explains share one vote between them.
    """
    votes = np.hstack([votes, ~votes.any(1, keepdims=True)]).astype(np.float32)
    posterior, weight = prior, np.ones(votes.shape[1])
    for step in range(rounds):
        toxic, clean = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        if step in (3, 10):
            rest = votes - posterior[:, None] * toxic - (1 - posterior)[:, None] * clean
            scale = np.sqrt((rest ** 2).sum(0)) + 1e-9
            alike = np.clip(rest.T @ rest / np.outer(scale, scale), 0, 1)
            weight = 1 / np.maximum(1, (alike * (alike > 0.3)).sum(0))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(toxic / clean))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(x: np.ndarray, y: np.ndarray, penalty: float = 0.02, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by gradient steps with momentum."""
    weights, speed = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0.5, 0.5 / max(1, (y > 0.5).sum()), 0.5 / max(1, (y <= 0.5).sum()))
    step = 4 / max(1.0, float((share * (x ** 2).sum(1)).sum()))
    for _ in range(rounds):
        slope = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y))
        slope[:-1] += penalty / len(x) * weights[:-1]
        speed = 0.9 * speed - step * slope
        weights = weights + speed
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   max_rows: int = 20_000) -> ToxicityModel:
    """Learn from about ``max_rows`` labelled texts, the documented bound of the sample.

    Rows without a label, text or id teach nothing.  Without any labelled text the
    lexicon alone decides.
    """
    chosen = bounded_sample(labels.select(F.col(id_col).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna(), max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).dropna()
    labelled = cut_lineage(texts.join(F.broadcast(chosen), "id").select("text", "toxic"))
    voters = {v: i for i, v in enumerate(choose_voters(labelled))}

    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        votes = _Votes(voters)
        return lambda block: {"votes": pa.array([votes.of(t) for t in block.column("text").to_pylist()], pa.list_(pa.int32()))}

    rows = map_text(labelled, ["toxic"], "text", "votes array<int>", make).select("toxic", "votes").collect()
    # Each voter gets one made-up row where it alone fires, so that one the sample never sets off still counts.
    votes = np.zeros((len(rows) + len(voters) + 1, len(voters)), np.float32)
    for i, row in enumerate(rows):
        votes[i, row.votes] = 1
    votes[len(rows):-1] = np.eye(len(voters))
    prior = np.array([0.9 if r.toxic else 0.1 for r in rows] + [0.9] * len(voters) + [0.1])
    return ToxicityModel(voters, *linear_classifier(votes, label_model(votes, prior)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and ``score`` from 0 to 1 for every whole text; null and empty texts get that of no sign at all."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
        model = shared.value
        votes = _Votes(model.voters)

        def columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
            odds = np.array([model.weights[votes.of(t)].sum() for t in block.column(text).to_pylist()]) + model.bias
            return {"score": pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())}
        return columns

    return map_text(docs, keep, text, "score double", make)
