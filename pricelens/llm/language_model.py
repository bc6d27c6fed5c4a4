"""How likely a text is: a small causal attention model over subword ids, and word frequencies.

The probability of the next id is that of its class, given the ids before it, times that of
the id within its class, given the last id. Classes gather ids that follow the same ids; they
and the shares within them come from the counts of all training texts. One attention layer,
trained in numpy on windows from all over these texts, predicts the class from the last
``CONTEXT`` ids. Texts are scored in windows that overlap by that context, many at once, so
each id is scored once with its full context.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.encoding import encoder
from pricelens.llm.tables import stored
from pricelens.llm.texts import slices

CONTEXT, SCORED = 8, 16
#: Windows whose places are multiplied as one matrix: small enough that numpy starts no threads beside Spark's tasks.
TOGETHER = 8
CLASSES, WIDTH, HIDDEN = 64, 16, 32
#: Ids of a training window, windows of a training step, and steps for up to STEADY_IDS training ids.
#: Beyond that, steps and windows grow with the square root of the ids.
TRAINED, BATCH, STEPS, STEADY_IDS = CONTEXT + 2 * SCORED, 96, 700, 30_000_000
#: Ids are put in classes by how often they follow each of so many frequent ids, and any other.
FOLLOWED = 256
#: A pair of ids is sent to all executors if it makes up at least one in so many; no more pairs than that can.
#: The others are joined.
FREQUENT_PAIRS = 8_000_000
#: Taken off each pair's count, and pairs added to each id and class, for ids not seen after that id.
DISCOUNT, ADDED = 0.7, 2.0
#: Pairs that a task counts before it hands them on.
COUNTED_PAIRS = 4_000_000
#: A word is sent to all executors if it makes up at least one in so many; no more words than that can.
FREQUENT = 4_000_000
#: Text bytes whose words are counted or looked up at once.
COUNTED_BYTES = 32_000_000

#: Stands for the end of a text among its words, which hold no white space.
END = "\n"


@dataclass
class PairShares:
    """An id's share of its class after a given id, as natural logarithms.

    It is the id's overall share plus ``other`` of the first id and the class, plus a gain if the pair occurs
    in the training texts. ``keys`` are the frequent pairs in order, each as first id * vocabulary + second id,
    and ``gains`` theirs; ``gain`` tells that of any pair from its count. ``free`` is what each first id and
    class leave to all ids of the class.
    """

    keys: np.ndarray
    gains: np.ndarray
    other: np.ndarray
    free: np.ndarray

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, class_of: np.ndarray, within: np.ndarray,
            sums: tuple[np.ndarray, np.ndarray] | None = None) -> PairShares:
        """Discount the counts of the pairs; what that frees goes to all ids of the class by their overall shares.

        ``sums`` are the total count and the number of all pairs by ``pair_groups``, if there are more than ``keys``.
        """
        size = len(class_of) * CLASSES
        if sums is None:
            group = pair_groups(keys, class_of)
            sums = np.bincount(group, counts, size), np.bincount(group, minlength=size)
        free = (DISCOUNT * sums[1] + ADDED).astype(np.float32).reshape(-1, CLASSES)
        other = np.log(free / (sums[0] + ADDED).reshape(-1, CLASSES)).astype(np.float32)
        shares = cls(keys, np.empty(0), other, free)
        shares.gains = shares.gain(keys, counts, class_of, within)
        return shares

    def gain(self, keys: np.ndarray, counts: np.ndarray, class_of: np.ndarray, within: np.ndarray) -> np.ndarray:
        before, after = np.divmod(keys, len(class_of))
        return np.log1p((counts - DISCOUNT) / (self.free[before, class_of[after]] * np.exp(within[after]))).astype(np.float32)

    def __call__(self, before: np.ndarray, after: np.ndarray, class_of: np.ndarray,
                 within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shares, without a gain for pairs that aren't frequent, and which pairs are."""
        share = within[after] + self.other[before, class_of[after]]
        if not len(self.keys):
            return share, np.zeros(len(share), bool)
        wanted = before * len(class_of) + after
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        frequent = self.keys[at] == wanted
        return np.where(frequent, share + self.gains[at], share), frequent


def pair_groups(keys: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """First id * CLASSES + class of the second id."""
    before, after = np.divmod(keys, len(class_of))
    return before * CLASSES + class_of[after]


@dataclass
class AttentionModel:
    """Weights of the layer, each id's class, and its share of the class: overall (as a natural logarithm) and by pairs."""

    weights: dict[str, np.ndarray]
    class_of: np.ndarray
    within: np.ndarray
    pairs: PairShares
    end_id: int

    def _mask(self, length: int) -> np.ndarray:
        """For the last places of a window: how far back each place lies, CONTEXT if out of reach."""
        back = np.arange(CONTEXT - 1, length)[:, None] - np.arange(length)
        return np.where((back >= 0) & (back < CONTEXT), back, CONTEXT)

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Class log-probabilities after each place of (window, place) ids with a full context."""
        w, back = self.weights, self._mask(ids.shape[1])
        x = w["ids"][ids]
        last = x[:, CONTEXT - 1:]
        query, key, value = last @ w["query"], x @ w["key"], x @ w["value"]
        reach = np.append(w["reach"], np.float32(-1e4))
        heat = query @ key.transpose(0, 2, 1) * np.float32(WIDTH ** -0.5) + reach[back]
        heat = np.exp(heat - heat.max(2, keepdims=True))
        heat /= heat.sum(2, keepdims=True)
        seen = heat @ value
        hidden = np.maximum(seen @ w["seen"] + last @ w["last"] + w["bias"], 0)
        out = hidden @ w["out"] + w["prior"]
        out -= out.max(2, keepdims=True)
        out -= np.log(np.exp(out).sum(2, keepdims=True))
        return out, (ids, back, x, last, query, key, value, heat, seen, hidden)

    def scorer(self, size: int) -> Callable[[np.ndarray], np.ndarray]:
        """A function that gives what ``forward`` says of the class of each id after the context, for windows of ``size`` ids,
        a multiple of TOGETHER windows at once.

        What depends on an id alone is computed once for the vocabulary, and only the classes that occur are returned.
        """
        w, width = self.weights, WIDTH
        inner = np.concatenate([w["ids"] @ (w["query"] * np.float32(width ** -0.5)), w["ids"] @ w["key"], w["ids"] @ w["value"],
                                np.ones((len(w["ids"]), 1), np.float32)], 1)
        own = w["ids"] @ w["last"] + w["bias"]
        reach = np.append(w["reach"], np.float32(-1e4))[self._mask(size - 1)]
        out_rows, prior = np.ascontiguousarray(w["out"].T), w["prior"][:, None]

        def run(windows: np.ndarray) -> np.ndarray:
            x = inner.take(windows[:, :-1], 0)
            heat = x[:, CONTEXT - 1:, :width] @ x[:, :, width:2 * width].transpose(0, 2, 1) + reach
            if heat.max() > 40 or -heat[:, np.arange(size - CONTEXT), np.arange(CONTEXT - 1, size - 1)].min() > 40:
                heat -= heat.max(2, keepdims=True)  # only then could the sums leave the range of the numbers
            seen = np.exp(heat, out=heat) @ x[:, :, 2 * width:]  # the last column sums the shares
            seen = (seen[:, :, :width] / seen[:, :, width:]).reshape(-1, TOGETHER * (size - CONTEXT), width)
            hidden = seen @ w["seen"] + own.take(windows[:, CONTEXT - 1:-1], 0).reshape(*seen.shape[:2], -1)
            out = out_rows @ np.maximum(hidden, 0, out=hidden).transpose(0, 2, 1) + prior
            out -= out.max(1, keepdims=True)
            classes = self.class_of[windows[:, CONTEXT:]].reshape(len(out), 1, -1)
            found = np.take_along_axis(out, classes, 1)[:, 0]
            return (found - np.log(np.exp(out, out=out).sum(1))).reshape(len(windows), -1)

        return run

    def gradient(self, ids: np.ndarray, classes: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Of the mean loss over the classes that follow each place, and that loss."""
        w, scale = self.weights, np.float32(WIDTH ** -0.5)
        out, (_, back, x, last, query, key, value, heat, seen, hidden) = self.forward(ids)
        truth = np.eye(CLASSES, dtype=np.float32)[classes]
        d_out = (np.exp(out) - truth) / classes.size
        d_hidden = (d_out @ w["out"].T) * (hidden > 0)
        d_seen = d_hidden @ w["seen"].T
        d_heat = d_seen @ value.transpose(0, 2, 1)
        d_heat = heat * (d_heat - (d_heat * heat).sum(2, keepdims=True))
        d_query, d_key = d_heat @ key * scale, d_heat.transpose(0, 2, 1) @ query * scale
        d_value = heat.transpose(0, 2, 1) @ d_seen
        d_x = d_key @ w["key"].T + d_value @ w["value"].T
        d_x[:, CONTEXT - 1:] += d_query @ w["query"].T + d_hidden @ w["last"].T
        d_ids = np.zeros_like(w["ids"])
        np.add.at(d_ids, ids, d_x)

        def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[2]).T @ b.reshape(-1, b.shape[2])

        reach = np.bincount(back.ravel(), d_heat.sum(0).ravel(), CONTEXT + 1)[:CONTEXT]
        return {"ids": d_ids, "query": outer(last, d_query), "key": outer(x, d_key), "value": outer(x, d_value),
                "reach": reach.astype(np.float32), "seen": outer(seen, d_hidden), "last": outer(last, d_hidden),
                "bias": d_hidden.sum((0, 1)), "out": outer(hidden, d_out), "prior": d_out.sum((0, 1)),
                }, float(-(out * truth).sum() / classes.size)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability if all known pairs are frequent; a text is its ids with the end id."""
        return self.score_frequent(texts)[0]

    def score_frequent(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores without the gains of rarer pairs, and those pairs: number of the text, pair, and how often it is there."""
        lengths = np.array([-(-len(t) // SCORED) for t in texts])
        size = CONTEXT + SCORED
        windows = np.full((-(-lengths.sum() // TOGETHER) * TOGETHER, size), self.end_id, np.int64)
        real = np.zeros((len(windows), SCORED), bool)
        at = 0
        for ids, n in zip(texts, lengths, strict=True):
            row = np.full(CONTEXT + n * SCORED, self.end_id, np.int64)
            row[CONTEXT:CONTEXT + len(ids)] = ids
            windows[at:at + n] = np.lib.stride_tricks.sliding_window_view(row, size)[::SCORED]
            real[at:at + n].ravel()[:len(ids)] = True
            at += n
        totals, score = np.empty(len(windows)), self.scorer(size)
        for begin in range(0, len(windows), 128):
            totals[begin:begin + 128] = np.where(real[begin:begin + 128], score(windows[begin:begin + 128]), 0).sum(1)
        sizes = np.array([len(t) for t in texts])
        after = np.concatenate(texts).astype(np.int64)
        before = np.roll(after, 1)
        before[np.cumsum(sizes) - sizes] = self.end_id
        shares, frequent = self.pairs(before, after, self.class_of, self.within)
        text = np.repeat(np.arange(len(texts)), sizes)
        scores = np.bincount(np.repeat(np.arange(len(texts)), lengths), totals[:lengths.sum()], len(texts)) + np.bincount(text, shares, len(texts))
        pairs = len(self.class_of) ** 2
        rest, n = np.unique((text * pairs + before * len(self.class_of) + after)[~frequent], return_counts=True)
        return scores / np.log(10), rest // pairs, rest % pairs, n


def frequent_ids(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[:FOLLOWED]


def group_ids(counts: np.ndarray, keys: np.ndarray, n: np.ndarray, seed: int = 0) -> np.ndarray:
    """A class for each id by k-means over what comes before it; ids without a count are dealt out.

    ``keys`` are the pairs that begin with one of the ``frequent_ids``, at least, and ``n`` their counts.
    """
    vocabulary, frequent = len(counts), frequent_ids(counts)
    if not counts.any():
        return np.arange(vocabulary) % CLASSES
    column = np.full(vocabulary, FOLLOWED)
    column[frequent] = np.arange(len(frequent))
    before, after = np.divmod(keys, vocabulary)
    cells = np.bincount(after * (FOLLOWED + 1) + column[before], n, vocabulary * (FOLLOWED + 1)).reshape(vocabulary, -1)
    cells[:, FOLLOWED] = counts - cells[:, :FOLLOWED].sum(1)
    shares = np.sqrt(cells / np.maximum(counts, 1)[:, None]).astype(np.float32)
    often = np.argsort(-counts, kind="stable")[:8000]
    often = often[counts[often] > 0]
    rng, weight = np.random.default_rng(seed), np.sqrt(counts[often]).astype(np.float32)
    centres = shares[often[np.minimum(np.arange(CLASSES), len(often) - 1)]] + rng.normal(0, 1e-3, (CLASSES, FOLLOWED + 1)).astype(np.float32)
    for _ in range(12):
        nearest = ((centres ** 2).sum(1) - 2 * shares[often] @ centres.T).argmin(1)
        member = (nearest == np.arange(CLASSES)[:, None]) * weight
        full = member.sum(1) > 0
        centres[full] = (member @ shares[often])[full] / member.sum(1)[full, None]
    classes = ((centres ** 2).sum(1) - 2 * shares @ centres.T).argmin(1)
    return np.where(counts > 0, classes, np.arange(vocabulary) % CLASSES)


def fit_attention(windows: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], end_id: int,
                  steps: int = STEPS, seed: int = 0) -> AttentionModel:
    """Train on ``windows`` of TRAINED ids; ``counts`` of each id and of ``pairs`` in all training texts give classes and shares."""
    rng = np.random.default_rng(seed)
    class_of = group_ids(counts, *pairs)
    smooth = counts + 0.1
    within = np.log(smooth / np.bincount(class_of, smooth, CLASSES)[class_of]).astype(np.float32)
    shapes = {"query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "seen": (WIDTH, HIDDEN),
              "last": (WIDTH, HIDDEN), "out": (HIDDEN, CLASSES)}
    weights = {k: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()}
    weights |= {"ids": rng.normal(0, 1, (CLASSES, WIDTH)).astype(np.float32)[class_of],
                "reach": np.zeros(CONTEXT, np.float32), "bias": np.zeros(HIDDEN, np.float32),
                "prior": np.log((np.bincount(class_of, smooth, CLASSES) + 1) / smooth.sum()).astype(np.float32)}
    model = AttentionModel(weights, class_of, within, PairShares.fit(*pairs, class_of, within), end_id)
    order = np.resize(rng.permutation(len(windows)), (steps, BATCH))
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        part = windows[order[step - 1]].astype(np.int64)
        found, _ = model.gradient(part[:, :-1], class_of[part[:, CONTEXT:]])
        for k, g in found.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            scaled = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
            weights[k] -= np.float32(0.01 * (1 - 0.9 * step / steps)) * scaled
    return model


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A to Z in lower case, and the place of each word's text among the texts."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    return words.filter(real), text.filter(real).to_numpy()


def encode_texts(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``id``, ``training`` and the ``ids`` of the lower-cased text's words with the end id; each distinct word is encoded once a slice."""
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                words, text = text_words(part["text"])
                coded = words.dictionary_encode()
                of_word = [known[w] for w in coded.dictionary.to_numpy(zero_copy_only=False)]
                places = coded.indices.to_numpy().tolist()
                ends = np.cumsum(np.bincount(text, minlength=part.num_rows)).tolist()
                ids = [b"".join([*map(of_word.__getitem__, places[a:b]), end]) for a, b in pairwise([0, *ends])]
                yield pa.RecordBatch.from_arrays([part["id"], part["training"], pa.array(ids, pa.binary())], ["id", "training", "ids"])

    return stored(docs.select("id", "training", "text").mapInArrow(run, "id long, training boolean, ids binary"), "language-model-ids")


def count_pairs(texts: DataFrame, vocabulary_size: int, end_id: int) -> DataFrame:
    """How often (``n``) each id follows another, as ``pair``: first id * vocabulary + second id; texts start after an end."""
    def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate(counts)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, known = [], [], 0, 0
        for batch in batches:
            for part in slices(batch, "ids"):
                ids = np.frombuffer(b"".join([struct.pack("<I", end_id), *part["ids"].to_pylist()]), "<u4").astype(np.int64)
                pairs, n = np.unique(ids[:-1] * vocabulary_size + ids[1:], return_counts=True)
                keys.append(pairs)
                counts.append(n)
                waiting += len(pairs)
                if waiting > known + COUNTED_PAIRS // 2:
                    pairs, n = merged(keys, counts)
                    keys, counts, waiting, known = [pairs], [n], len(pairs), len(pairs)
                    if known > COUNTED_PAIRS:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
                        keys, counts, waiting, known = [], [], 0, 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged(keys, counts)], ["pair", "n"])

    return texts.select("ids").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def draw_windows(texts: DataFrame, share: float, end_id: int) -> np.ndarray:
    """Windows of TRAINED ids that begin at any place of the texts, each place with the probability ``share``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "ids"):
                end = struct.pack("<I", end_id)
                ids = np.frombuffer(b"".join([end * CONTEXT, *part["ids"].to_pylist(), end * TRAINED]), "<u4")
                places = len(ids) - CONTEXT - TRAINED
                begins = rng.integers(0, max(places - 2 * SCORED, 0) + 1, rng.binomial(places, share))
                yield pa.RecordBatch.from_arrays([pa.array([ids[begins[:, None] + np.arange(TRAINED)].tobytes()])], ["windows"])

    found = b"".join(r["windows"] for r in texts.select("ids").mapInArrow(run, "windows binary").collect())
    return np.frombuffer(found or struct.pack("<I", end_id) * TRAINED, "<u4").reshape(-1, TRAINED)


def learn_attention(encoded: DataFrame, vocabulary_size: int, end_id: int,
                    steps: int = STEPS) -> tuple[AttentionModel, DataFrame]:
    """Count ids and their pairs over all training texts, and fit the layer on windows from all over them.

    The model holds the frequent pairs; the counts of the others are returned beside it.
    """
    training = encoded.where("training")
    pairs = stored(count_pairs(training, vocabulary_size, end_id), "id-pairs")
    counts, total = np.zeros(vocabulary_size), 0
    for row in pairs.groupBy((F.col("pair") % vocabulary_size).alias("token")).agg(F.sum("n").alias("n")).collect():
        counts[row["token"]] = row["n"]  # at most one row for each entry of the vocabulary
        total += row["n"]
    known = pairs.where(F.col("n") * FREQUENT_PAIRS >= total).toArrow().sort_by("pair")
    frequent = known["pair"].to_numpy(), known["n"].to_numpy()
    first = F.expr(f"pair div {vocabulary_size}")
    followed = pairs.where(first.isin(frequent_ids(counts).tolist())).toArrow()  # at most FOLLOWED * vocabulary rows
    steps = int(steps * max(1, total / STEADY_IDS) ** 0.5)
    windows = draw_windows(training, min(1, steps * BATCH / max(total, 1)), end_id)
    model = fit_attention(windows, counts, (followed["pair"].to_numpy(), followed["n"].to_numpy()), end_id, steps)
    model.pairs = PairShares.fit(*frequent, model.class_of, model.within, sum_pairs(pairs, model.class_of))
    return model, pairs.where(F.col("n") * FREQUENT_PAIRS < total)


def sum_pairs(pairs: DataFrame, class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Total count and number of the pairs of each first id and class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = pair_groups(batch["pair"].to_numpy(), class_of)
            yield pa.RecordBatch.from_arrays([pa.array(group), batch["n"]], ["group", "n"])

    found = (pairs.select("pair", "n").mapInArrow(run, "group long, n long").groupBy("group")
             .agg(F.sum("n").alias("n"), F.count("*").alias("pairs")).toArrow())  # at most vocabulary * CLASSES rows
    sums = np.zeros((2, len(class_of) * CLASSES))
    sums[:, found["group"].to_numpy()] = found["n"].to_numpy(), found["pairs"].to_numpy()
    return sums[0], sums[1]


def score_attention(encoded: DataFrame, model: AttentionModel, rare: DataFrame) -> DataFrame:
    """``id`` and the log10 probability ``score`` of every encoded text.

    Frequent pairs are looked up where the text is; the others are counted by text and joined with
    ``rare``, the counts of all further pairs.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            gain = known.pairs.gain(batch["pair"].to_numpy(), batch["n"].to_numpy(), known.class_of, known.within)
            yield pa.RecordBatch.from_arrays([batch["pair"], pa.array(gain / np.log(10), pa.float64())], ["pair", "gain"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [np.frombuffer(x.as_buffer(), "<u4") for x in part["ids"]]
                scores, text, pair, n = shared.value.score_frequent(texts)
                row, names = part["row"].to_numpy(), ["row", "id", "pair", "n", "score"]
                none = np.zeros(len(row), np.int64)
                yield pa.RecordBatch.from_arrays(  # no pair is negative
                    [part["row"], part["id"], pa.array(-1 - row), pa.array(none), pa.array(scores)], names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[text]), part["id"].take(pa.array(text)), pa.array(pair), pa.array(n), pa.array(np.zeros(len(n)))], names)

    found = encoded.select(F.monotonically_increasing_id().alias("row"), "id", "ids").mapInArrow(
        run, "row long, id long, pair long, n long, score double")
    score = F.col("score") + F.col("n") * F.coalesce("gain", F.lit(0.0))
    return (found.join(rare.select("pair", "n").mapInArrow(gains, "pair long, gain double"), "pair", "left")
            .groupBy("row", "id").agg(F.sum(score).alias("score")).drop("row"))


def count_words(docs: DataFrame) -> DataFrame:
    """How often (``c``) each ``word`` occurs in the texts, ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                found = text_words(part["text"])[0].value_counts()
                yield pa.RecordBatch.from_arrays(list(found.flatten()), ["word", "c"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([batch.num_rows])], ["word", "c"])

    return docs.select("text").mapInArrow(run, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def word_frequency_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text by the frequencies of its words in the training texts.

    Texts end with one more token. Frequent words are looked up where the text is; only the rest
    is counted by text and word and joined with the counts.
    """
    counts = stored(count_words(docs.where("training")), "word-counts")
    total, distinct, ends = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("word") == END, F.col("c"))), F.lit(0))).first()
    whole = total + 0.5 * (distinct + 1)
    frequent = counts.where(F.col("c") * FREQUENT >= total).toArrow()  # at most FREQUENT rows
    listed = pa.concat_arrays([pa.array([], pa.string()), *frequent["word"].chunks]), np.log10((frequent["c"].to_numpy() + 0.5) / whole)
    shared = docs.sparkSession.sparkContext.broadcast(listed)
    names = ["id", "word", "n", "n_known", "base_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = shared.value
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                words, text = text_words(part["text"])
                at, size = pc.index_in(words, value_set=known), part.num_rows
                there = at.is_valid().to_numpy(zero_copy_only=False)
                n = np.bincount(text[there], minlength=size)
                score = np.bincount(text[there], scores[at.drop_null().to_numpy()], size)
                apart = pa.array([f" {i}" for i in range(size)])  # no word has spaces
                yield pa.RecordBatch.from_arrays([part["id"], apart, pa.array(n + 1), pa.array(n + (ends > 0)),
                                                  pa.array(score + np.log10((ends + 0.5) / whole))], names)
                rare = words.filter(at.is_null()).dictionary_encode()
                pairs, n = np.unique(text[~there] * max(len(rare.dictionary), 1) + rare.indices.to_numpy(), return_counts=True)
                text, word = np.divmod(pairs, max(len(rare.dictionary), 1))
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(text)), rare.dictionary.take(pa.array(word)), pa.array(n),
                                                  pa.array(np.zeros(len(n), np.int64)), pa.array(np.zeros(len(n)))], names)

    found = docs.select("id", "text").mapInArrow(run, "id long, word string, n long, n_known long, base_score double")
    is_rare = ~F.col("word").startswith(" ")
    late = F.when(is_rare, F.col("n") * F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(whole))).otherwise(0.0)
    return found.join(counts, "word", "left").groupBy("id").agg(
        F.sum("n").alias("n_tokens"), F.sum(F.when(F.col("c").isNotNull(), F.col("n")).otherwise(F.col("n_known"))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum(F.col("base_score") + late).alias("base_score"))


def score_texts(docs: DataFrame, training: Column, vocabulary: str, end_id: int, text_col: str = "text",
                id_col: str = "doc_id", steps: int = STEPS) -> DataFrame:
    """Score every text with both models, learned from the texts where ``training`` holds.

    Null and empty texts consist of the end token alone. Ids are expected to be unique; texts
    that share one, or have none, are scored as one by word frequencies.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    encoded = encode_texts(rows, vocabulary, end_id)
    model, rare = learn_attention(encoded, encoder(vocabulary).tokenizer.get_vocab_size(), end_id, steps=steps)
    scored = score_attention(encoded, model, rare).withColumnRenamed("id", "scored_id")
    return word_frequency_scores(rows).join(scored, F.col("id").eqNullSafe(F.col("scored_id"))).drop("scored_id")
