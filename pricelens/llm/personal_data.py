"""Personal data in texts: four written patterns, and a sequence model that learned from them.

The model reads a text's characters in both directions (two LSTMs) and a conditional random
field picks the likeliest row of tags. It is trained here, in numpy, on windows around digits
and at signs; the patterns label them, and some labelled values are rewritten in other usual
forms, so that it also finds values that the patterns miss. Texts are read in overlapping windows,
and each character's tag comes from the window that sees most on both sides of it. Every kind
of value holds a digit or an at sign, so windows without one can't hold any.
"""

from __future__ import annotations

import random
import re
from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.texts import append_results, overlap_test

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
#: Windows that the model is trained on at most, and passes over them.
SAMPLE, PASSES, BATCH = 3000, 10, 128
HIDDEN, SIGNS = 16, 130
LEAST_LENGTH = 7

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile("[0-9@]")

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("learned", T.BooleanType())])
RESULT = T.StructType([T.StructField("spans", T.ArrayType(SPAN))])


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def written_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four patterns by kind, then start; code points, end exclusive."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:  # from each at sign backwards, so that long words cost no more than short ones
        before = text[done:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            found.append(("email", start, done))
        at = text.find("@", done)
    if not _TELLING.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def sign_codes(text: str) -> np.ndarray:
    """Characters as numbers below SIGNS - 1: ASCII as itself, any other letter or sign as 128."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials along the second axis."""
    most = x.max(1, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(1, keepdims=True))).squeeze(1)


class Tagger:
    """Two LSTMs over characters and a linear-chain CRF over their outputs; tag 0 is "nothing"."""

    def __init__(self, seed: int = 0) -> None:
        rng, tags = np.random.default_rng(seed), len(KINDS) + 1

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        self.weights = {"out": normal(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32),
                        "next": np.eye(tags, dtype=np.float32)}
        for way in ("forth", "back"):
            gates = normal(SIGNS, 4 * HIDDEN)
            gates[:, HIDDEN:2 * HIDDEN] += 1  # remember at first
            self.weights |= {f"{way}_in": gates, f"{way}_state": normal(HIDDEN, 4 * HIDDEN)}

    def _read(self, signs: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Outputs of one LSTM for (time, batch) signs, and what its gradient needs."""
        rows = signs if way == "forth" else signs[::-1]
        table, recurrent = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        out = cell = np.zeros((signs.shape[1], HIDDEN), np.float32)
        outs, steps = [], []
        for row in rows:
            gates = table[row] + out @ recurrent
            opened, new = _sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            before, held = out, cell
            cell = opened[:, HIDDEN:2 * HIDDEN] * cell + opened[:, :HIDDEN] * new
            shown = np.tanh(cell)
            out = opened[:, 2 * HIDDEN:] * shown
            outs.append(out)
            steps.append((row, opened, new, before, held, shown))
        return np.stack(outs if way == "forth" else outs[::-1]), steps

    def _learn_read(self, way: str, steps: list, slope: np.ndarray, into: dict) -> None:
        """Back-propagate ``slope`` (by the outputs) through one LSTM."""
        slopes = slope if way == "forth" else slope[::-1]
        recurrent = self.weights[f"{way}_state"]
        d_recurrent, rows, by_row = np.zeros_like(recurrent), [], []
        d_out = d_cell = np.zeros_like(slopes[0])
        for (row, opened, new, before, held, shown), given in zip(reversed(steps), slopes[::-1], strict=True):
            d_out = d_out + given
            write, keep, show = np.split(opened, 3, 1)
            d_cell = d_cell + d_out * show * (1 - shown ** 2)
            d_opened = np.hstack([d_cell * new, d_cell * held, d_out * shown]) * opened * (1 - opened)
            d_gates = np.hstack([d_opened, d_cell * write * (1 - new ** 2)])
            rows.append(row)
            by_row.append(d_gates)
            d_recurrent += before.T @ d_gates
            d_out, d_cell = d_gates @ recurrent.T, d_cell * keep
        which = (np.concatenate(rows) == np.arange(SIGNS)[:, None]).astype(np.float32)
        into[f"{way}_in"], into[f"{way}_state"] = which @ np.concatenate(by_row), d_recurrent

    def scores(self, signs: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(signs, "forth")[0], self._read(signs, "back")[0]], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradient(self, signs: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags."""
        (forth, steps), (back, back_steps) = self._read(signs, "forth"), self._read(signs, "back")
        both, follow = np.concatenate([forth, back], 2), self.weights["next"]
        scores = both @ self.weights["out"] + self.weights["bias"]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for row in scores[1:]:
            ahead.append(row + _log_sum(ahead[-1][:, :, None] + follow))
        for row in scores[:0:-1]:
            behind.append(_log_sum((row + behind[-1])[:, :, None] + follow.T))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _log_sum(ahead[-1])
        n, size = signs.shape[1], scores.shape[2]
        truth = np.eye(size, dtype=np.float32)[tags]
        d_scores = (np.exp(ahead + behind - total[:, None]) - truth) / n
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (scores + behind)[1:, :, None] - total[:, None, None])
        found = {"next": (pairs.sum((0, 1)) - np.einsum("tbi,tbj->ij", truth[:-1], truth[1:])) / n,
                 "out": np.einsum("tbh,tbk->hk", both, d_scores), "bias": d_scores.sum((0, 1))}
        d_both = d_scores @ self.weights["out"].T
        self._learn_read("forth", steps, d_both[:, :, :HIDDEN], found)
        self._learn_read("back", back_steps, d_both[:, :, HIDDEN:], found)
        return found

    def fit(self, signs: np.ndarray, tags: np.ndarray, passes: int = PASSES, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over (window, time) signs and tags."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for done in range(passes):
            for rows in np.array_split(rng.permutation(len(signs)), len(signs) // BATCH + 1):
                step += 1
                for k, g in self.gradient(signs[rows].T, tags[rows].T).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    scaled = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[k] = (self.weights[k] - rate * (1 - done / passes) * scaled).astype(np.float32)

    def tag(self, signs: np.ndarray) -> np.ndarray:
        """Likeliest tags (Viterbi) of (window, time) signs."""
        scores, follow = self.scores(signs.T), self.weights["next"]
        best, came = scores[0], []
        for row in scores[1:]:
            ways = best[:, :, None] + follow
            came.append(ways.argmax(1))
            best = row + ways.max(1)
        tags = [best.argmax(1)]
        for row in reversed(came):
            tags.append(row[np.arange(len(row)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def tag_texts(self, texts: list[str]) -> list[np.ndarray | None]:
        """A tag for each character of each text; None for texts without digits and at signs."""
        out: list[np.ndarray | None] = []
        windows, places = [], []
        for n, text in enumerate(texts):
            if not _TELLING.search(text):
                out.append(None)
                continue
            codes = sign_codes(text)
            out.append(np.zeros(len(codes), np.int64))
            telling = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
            margin = (WINDOW - STRIDE) // 2
            around = np.concatenate([telling - margin, telling, telling + margin])
            for w in np.unique(np.clip(around, 0, len(codes) - 1) // STRIDE):
                begin = w * STRIDE - margin
                window = np.full(WINDOW, SIGNS - 1)
                part = codes[max(begin, 0):begin + WINDOW]
                window[max(-begin, 0):max(-begin, 0) + len(part)] = part
                windows.append(window)
                places.append((n, w * STRIDE))
        for begin in range(0, len(windows), 4096):
            tags = self.tag(np.stack(windows[begin:begin + 4096]))
            for (n, at), row in zip(places[begin:begin + 4096], tags, strict=True):
                middle = row[(WINDOW - STRIDE) // 2:][:STRIDE]
                out[n][at:at + STRIDE] = middle[:len(out[n]) - at]
        return out


def learned_spans(text: str, tags: np.ndarray | None, written: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Runs of one tag that no written pattern overlaps, trimmed to whole values."""
    if tags is None:
        return []
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found, is_written = [], overlap_test((start, end) for _, start, end in written)
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        value = text[start:end]
        start += len(value) - len(value.lstrip(" .,;:\n-"))
        end -= len(value) - len(value.rstrip(" .,;:\n-("))
        whole = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end:end + 1].isalnum())
        if (tags[min(start, len(tags) - 1)] and whole and end - start >= LEAST_LENGTH and _TELLING.search(text, start, end)
                and not is_written(start, end)):
            found.append((KINDS[tags[start] - 1], start, end))
    return found


def rewrite(kind: str, value: str, rng: random.Random) -> str:
    """The value with other digits, in another form in which people write its kind."""
    value = "".join(rng.choice("0123456789") if c.isdigit() else c for c in value)
    digits = re.sub("[^0-9]", "", value)
    if kind == "phone":
        area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice([value, f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits}"])
    if kind == "card":
        return rng.choice(["", " ", "-", "."]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return value


def training_windows(docs: DataFrame, sample: int, text_col: str = "text") -> list[tuple[str, list[tuple[str, int, int]]]]:
    """At most ``sample`` distinct windows around labelled values, other digits and at signs, picked by hash."""
    spot = T.StructType([T.StructField("text", T.StringType()), T.StructField("spans", T.ArrayType(SPAN))])
    result = T.StructType([T.StructField("windows", T.ArrayType(spot))])

    def make():
        def function(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                ahead, near, windows, done = deque(sorted(written_patterns(text), key=lambda s: s[1])), [], [], 0
                for m in _TELLING.finditer(text):
                    if m.start() >= done:
                        begin = max(0, m.start() - WINDOW // 2)
                        done = begin + 2 * WINDOW
                        while ahead and ahead[0][1] < done:
                            near.append(ahead.popleft())
                        near = [s for s in near if begin < s[2]]
                        inside = [{"kind": k, "start": max(s, begin) - begin, "end": min(e, done) - begin, "learned": False}
                                  for k, s, e in near]
                        windows.append({"text": text[begin:done], "spans": inside})
                out.append({"windows": windows})
            return out
        return function

    rows = append_results(docs, text_col, "found", result, make, keep=[]).select(F.explode("found.windows").alias("w"))
    chosen = rows.select("w.*").distinct().orderBy(F.xxhash64("text"), "text").limit(sample).collect()
    return [(r.text, [(s.kind, s.start, s.end) for s in r.spans]) for r in chosen]


def learn_personal_data(docs: DataFrame, sample: int = SAMPLE, passes: int = PASSES, text_col: str = "text") -> Tagger | None:
    """Train the tagger; None if no text holds a labelled value."""
    rng, signs, tags = random.Random(0), [], []
    windows = training_windows(docs, sample, text_col)
    if not any(spans for _, spans in windows):
        return None
    margin = (WINDOW - STRIDE) // 2
    for _ in range(max(1, sample // len(windows))):
        for text, spans in windows:
            marks, parts, done = [], [], 0
            for kind, start, end in sorted(spans, key=lambda s: s[1]):
                if start >= done:
                    value = rewrite(kind, text[start:end], rng)
                    parts += [text[done:start], value]
                    marks += [0] * (start - done) + [KINDS.index(kind) + 1] * len(value)
                    done = end
            whole = "".join([*parts, text[done:]])
            marks += [0] * (len(whole) - len(marks))
            shift = rng.randrange(-margin, max(1, len(whole) - WINDOW))  # texts also begin within a window
            before, begin, end = max(0, -shift), max(0, shift), shift + WINDOW
            codes = sign_codes(whole)[begin:end]
            room = before, WINDOW - before - len(codes)
            signs.append(np.pad(codes, room, constant_values=SIGNS - 1))
            tags.append(np.pad(marks[begin:end], room))
    tagger = Tagger()
    tagger.fit(np.stack(signs), np.stack(tags).astype(np.int64), passes)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text", into: str = "personal",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``into.spans``: personal data by kind and start; ``learned`` marks what only the tagger found.

    Spans of the written patterns are always kept; learned ones never overlap them. Null and
    empty texts have none. Without a tagger the patterns work alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def make():
        known = shared.value

        def function(texts: list[str]) -> list[dict]:
            tags = known.tag_texts(texts) if known else [None] * len(texts)
            out = []
            for text, row in zip(texts, tags, strict=True):
                written = written_patterns(text)
                spans = [(KINDS.index(k), s, e, False) for k, s, e in written]
                spans += [(KINDS.index(k), s, e, True) for k, s, e in learned_spans(text, row, written)]
                out.append({"spans": [{"kind": KINDS[k], "start": s, "end": e, "learned": x} for k, s, e, x in sorted(spans)]})
            return out
        return function

    return append_results(docs, text_col, into, RESULT, make, keep)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        changed = F.struct(F.concat(state["done"], between, F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("at"))
        return F.when(s["start"] >= state["at"], changed).otherwise(
            F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at")))

    rest = F.aggregate(ordered, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
