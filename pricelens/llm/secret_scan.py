"""Credentials in texts: three written patterns, and formats learned as probabilistic automata.

The patterns find labelled credentials. From a bounded sample of them, one automaton for each
kind is inferred: the credentials form a prefix tree, and states whose continuations do not differ
significantly are merged (Carrasco and Oncina's ALERGIA, 1994). Every other long run of
credential characters is then scored: it is reported when an automaton gives it a likelihood
typical of its kind, well above that of ordinary long words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.texts import append_results, overlap_test

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST = {"assign": 12, "access": 18, "hex": 16}

#: Labelled credentials per kind, and ordinary words, that the automata are inferred from at most.
SAMPLE = 400
#: Confidence of the test that two states differ; probability left for signs a state hasn't seen.
ALPHA, UNSEEN = 0.05, 1e-4

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("learned", T.BooleanType())])
RESULT = T.StructType([T.StructField("spans", T.ArrayType(SPAN))])


def written_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three patterns by start, then kind; code points, end exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


@dataclass
class Automaton:
    """States with counted transitions; state 0 is the start and "" the end of a string."""

    counts: list[Counter] = field(default_factory=lambda: [Counter()])
    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def log_likelihood(self, text: str) -> float:
        """Mean natural logarithm of the probability of each sign, the end included."""
        state, total = 0, 0.0
        for sign in [*text, ""]:
            seen = self.counts[state]
            total += math.log(max(seen[sign] / max(seen.total(), 1), UNSEEN))
            state = self.moves[state].get(sign, state)
        return total / (len(text) + 1)


def _differ(a: int, n: int, b: int, m: int) -> bool:
    """Hoeffding's bound on the difference of two observed shares."""
    return bool(n and m) and abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / ALPHA)) * (n ** -0.5 + m ** -0.5)


def infer_automaton(strings: list[str]) -> Automaton:
    """Merge compatible states of the strings' prefix tree, shallow ones first."""
    tree = Automaton()
    for text in strings:
        state = 0
        for sign in text:
            tree.counts[state][sign] += 1
            if sign not in tree.moves[state]:
                tree.moves[state][sign] = len(tree.counts)
                tree.counts.append(Counter())
                tree.moves.append({})
            state = tree.moves[state][sign]
        tree.counts[state][""] += 1
    counts, moves = tree.counts, tree.moves

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = counts[a].total(), counts[b].total()
            if any(_differ(counts[a][s], n, counts[b][s], m) for s in counts[a].keys() | counts[b].keys()):
                return False
            pairs += [(moves[a][s], t) for s, t in moves[b].items() if s in moves[a]]
        return True

    def fold(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            counts[a].update(counts[b])
            for sign, target in moves[b].items():
                if sign in moves[a]:
                    pairs.append((moves[a][sign], target))
                else:
                    moves[a][sign] = target

    kept = [0]
    while True:
        fringe = [(s, sign, t) for s in kept for sign, t in moves[s].items() if t not in kept]
        if not fringe:
            return tree
        state, sign, target = max(fringe, key=lambda x: (counts[x[2]].total(), -x[2]))
        for a in kept:
            if compatible(a, target):
                moves[state][sign] = a
                fold(a, target)
                break
        else:
            kept.append(target)


@dataclass
class SecretModel:
    """One automaton and least likelihood for each learned kind, and the automaton of ordinary words."""

    formats: dict[str, tuple[Automaton, float]] = field(default_factory=dict)
    ordinary: Automaton = field(default_factory=Automaton)

    def kind_of(self, text: str) -> str | None:
        """The likeliest learned format of a run of signs, or None if it looks like none."""
        plain = self.ordinary.log_likelihood(text)
        scores = {k: a.log_likelihood(text) for k, (a, _) in self.formats.items()}
        kind = max(scores, key=scores.get, default=None)
        return kind if kind and scores[kind] >= self.formats[kind][1] and scores[kind] > plain + 0.25 else None


def learn_secrets(docs: DataFrame, sample: int = SAMPLE, text_col: str = "text", longest: int = 200,
                  ordinary: int = 2) -> SecretModel:
    """Infer the formats from at most ``sample`` distinct credentials per kind, picked by hash.

    Of each credential the first ``longest`` signs are learned from; each text offers its first ``ordinary``
    long words that are no credentials. These bounds concern learning alone: scans read all of every text.
    A fifth of them is held back to set each format's least likelihood. Kinds with fewer than
    ten credentials aren't learned; the written patterns still find them.
    """
    found = T.StructType([T.StructField("labelled", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])))])

    def make():
        def function(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                rows = []
                for kind, start, end in written_patterns(text):
                    value = _ASSIGN.match(text, start)[1] if kind == "assign" else text[start:end]
                    rows.append({"kind": kind, "value": value[:longest]})
                taken = {r["value"] for r in rows}
                words = (m[0] for m in CANDIDATE.finditer(text) if m[0].isalpha() and m[0] not in taken)
                out.append({"labelled": rows + [{"kind": "ordinary", "value": w[:longest]} for w in islice(words, ordinary)]})
            return out
        return function

    values = (append_results(docs, text_col, "found", found, make, keep=[])
              .select(F.explode("found.labelled").alias("x")).select("x.kind", "x.value").distinct())
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    rows = values.withColumn("place", place).where(F.col("place") <= sample).collect()
    known = {k: sorted(r.value for r in rows if r.kind == k) for k in (*KINDS, "ordinary")}
    model = SecretModel(ordinary=infer_automaton(known.pop("ordinary")))
    for kind, strings in known.items():
        if len(strings) >= 10:
            automaton = infer_automaton([s for i, s in enumerate(strings) if i % 5])
            held = sorted(automaton.log_likelihood(s) for s in strings[::5])
            model.formats[kind] = automaton, held[len(held) // 20] - 0.1
    return model


def scan_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", into: str = "secrets",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``into.spans``: every credential found, by start and kind; ``learned`` marks the automata's own.

    Spans of the written patterns are always kept; learned ones never overlap them. Null and
    empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def function(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                spans = [(start, KINDS.index(kind), end, False) for kind, start, end in written_patterns(text)]
                is_written = overlap_test((start, end) for start, _, end, _ in spans)
                for m in CANDIDATE.finditer(text):
                    if is_written(*m.span()):
                        continue
                    if (kind := known.kind_of(m[0])) is not None:
                        spans.append((m.start(), KINDS.index(kind), m.end(), True))
                out.append({"spans": [{"kind": KINDS[k], "start": s, "end": e, "learned": x} for s, k, e, x in sorted(spans)]})
            return out
        return function

    return append_results(docs, text_col, into, RESULT, make, keep)
