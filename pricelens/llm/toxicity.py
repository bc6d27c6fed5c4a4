"""Toxic passages as maximum-scoring segments of token log-odds.

Learning compares in how many toxic and clean documents each token occurs. The log-odds are
smoothed by a Dirichlet prior that follows the tokens' overall frequency, so rare tokens
need evidence (Monroe et al., "Fightin' Words", 2008). In a text, telling tokens score their
log-odds and all others a small loss; one linear scan finds every passage whose score can't be
raised by a longer or shorter cut (Ruzzo and Tompa, 1999). Long texts hold high-scoring passages by
chance; extreme-value theory says how many to expect (Karlin and Altschul, 1990), and a logistic
curve over that expectation, fitted on the labelled sample, gives the final score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.tables import stored
from pricelens.llm.texts import append_results

#: Labelled documents used for learning, at most, of each label.
SAMPLE = 10_000
#: Weight of the prior, in documents; evidence a token needs, in standard deviations.
PRIOR, LEAST_Z = 20.0, 2.0
#: What a token without evidence costs a passage.
LOSS = 0.1
#: Words that weren't seen in learning count by their first letters.
STEM = 4
MARKS = ".,;:!?\"'()[]*$%&#"

RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType()),
        T.StructField("score", T.DoubleType())])))])


def words_of(text: str) -> list[str]:
    text = text.lower()
    for mark in MARKS:
        text = text.replace(mark, " ")
    return text.split()


@dataclass
class ToxicityModel:
    """Log-odds of telling tokens, the decay of chance scores, and the logistic curve."""

    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal passages as (first word, last word, score), found in one scan."""
        weights, total, at = self.weights, 0.0, 0
        found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
        for i, word in enumerate(words):
            gain = weights.get(word) or weights.get(word[:STEM] + "~", 0.0)
            if gain <= 0:
                continue
            total -= LOSS * (i - at)
            at = i + 1
            first, before, total = i, total, total + gain
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= before:
                    j -= 1
                if j < 0 or found[j][3] >= total:
                    found.append((first, i, before, total))
                    break
                first, before = found[j][0], found[j][2]
                del found[j:]
        return [(a, b, after - before) for a, b, before, after in found]

    def evidence(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        """Minus the logarithm of how many such passages chance would put into a text of this length."""
        if not passages:
            return -5.0
        chance = math.log(n_words + 1) / self.decay
        best = max(p[2] for p in passages)
        rest = sum(max(0.0, p[2] - chance) for p in passages) - max(0.0, best - chance)
        return max(-5.0, min(25.0, self.decay * (best + rest - chance)))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * evidence + self.offset))) if self.weights else 0.0


def _chance_decay(model: ToxicityModel, clean_rate: dict[str, float]) -> float:
    """The positive root x of E[exp(x * score)] = 1 for one token of clean text."""
    gains = np.array(list(model.weights.values()))
    rates = np.array([clean_rate[t] for t in model.weights])
    low, high = 1e-3, 50.0
    for _ in range(60):
        x = (low + high) / 2
        mean = float(np.sum(rates * np.exp(np.minimum(x * gains, 500)))) + (1 - rates.sum()) * math.exp(-x * LOSS)
        low, high = (low, x) if mean > 1 else (x, high)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method with a weak pull to (1, -1)."""
    design, at = np.stack([x, np.ones_like(x)], 1), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * (at - [1.0, -1.0])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        at = at - np.clip(step, -1, 1)
    return max(float(at[0]), 0.01), float(at[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text_col: str = "text",
                   id_col: str = "doc_id", label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents: at most ``sample`` of each label, picked by a hash of the id.

    Labels other than 0 and 1, and labelled ids without a document, are left out. Without
    toxic or clean examples the model is empty and scores every text 0.
    """
    chosen = [labels.where(F.col(label_col) == k).select(F.col(id_col).alias("id"), F.lit(k).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample) for k in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = rows.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    tokens = T.StructType([T.StructField("tokens", T.ArrayType(T.StringType()))])

    def make():
        def function(texts: list[str]) -> list[dict]:
            found = [set(words_of(t)) for t in texts]
            return [{"tokens": sorted(w | {x[:STEM] + "~" for x in w if len(x) > STEM})} for w in found]
        return function

    known = stored(append_results(known, "text", "found", tokens, make), "toxicity-sample")
    n = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return ToxicityModel()
    toxic, clean = F.col("toxic"), F.col("seen") - F.col("toxic")
    prior = PRIOR * F.col("seen") / F.lit(n[0] + n[1])
    odds = (F.log((toxic + prior) / (n[1] + PRIOR + 1 - toxic - prior))
            - F.log((clean + prior) / (n[0] + PRIOR + 1 - clean - prior)))
    counts = (known.select("label", F.explode("found.tokens").alias("token")).groupBy("token")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("seen")).where("toxic >= 2")
              .select("token", odds.alias("odds"), F.sqrt(1 / (toxic + prior) + 1 / (clean + prior)).alias("sd"),
                      ((clean + prior) / n[0]).alias("rate"))
              .where((F.col("odds") > 1) & (F.col("odds") / F.col("sd") > LEAST_Z)))
    telling = counts.collect()  # words of at most 2 * sample documents, and few of them tell
    if not telling:
        return ToxicityModel()
    model = ToxicityModel({r["token"]: r["odds"] for r in telling})
    n_words = known.agg(F.avg(F.size("found.tokens"))).first()[0]
    model.decay = _chance_decay(model, {r["token"]: min(r["rate"] / n_words, 0.5 / len(telling)) for r in telling})
    fitted = score_toxicity(known, model, into="judged", keep=["label"], evidence_only=True)
    seen = np.array([(r[0], r[1]) for r in fitted.select("judged.score", "label").collect()], float)
    model.slope, model.offset = _logistic(seen[:, 0], seen[:, 1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity",
                   keep: list[str] | None = None, evidence_only: bool = False) -> DataFrame:
    """Add ``into``: a ``score`` from 0 to 1 and the ``passages`` (words counted from 0) behind it.

    Null and empty texts have no passages and get the lowest score. With ``evidence_only`` the
    score is the evidence before the logistic curve.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def function(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                words = words_of(text)
                passages = known.passages(words)
                evidence = known.evidence(len(words), passages)
                out.append({"score": evidence if evidence_only else known.score(evidence),
                            "passages": [{"first_word": a, "last_word": b, "score": s} for a, b, s in passages]})
            return out
        return function

    return append_results(docs, text_col, into, RESULT, make, keep)
