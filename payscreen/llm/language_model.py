"""Log-likelihood of whole texts under a gated recurrent language model.

Word counts cover the whole training corpus and stay distributed. So does the
recurrent network's training: it starts from weights fitted to a few texts,
then every partition learns from all of its texts, and the weights are averaged.
The network sees the most frequent words by themselves and the others
by their frequency band. Its output is factored: first the word's class, then
the word within the class. Within bands, and for the rare words beyond them,
a word's share of the counts decides, so every word has a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.llm.sampling import smallest_hashes
from payscreen.llm.text import PRINTED, split_words, utf8
from payscreen.sources.tables import materialize

END = np.uint64(0x5EED0F7E47)
#: Words with at least this share of all tokens are sent to every task; there can't be more than its inverse.
FREQUENT = 1 / (1 << 21)
CLASS_SIZE, CLASSES, BANDS = 32, 48, 4
HIDDEN = 32
ROWS = 4096
#: How often the partitions' weights are averaged, and in how many parts they travel.
ROUNDS, PARTS = 2, 16


class Vocabulary(NamedTuple):
    """The frequent words by ascending hash, with their count and input id, and what the counts sum to.

    Input ids: single words by falling count, then the bands, then one for rare words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    inputs: np.ndarray
    words: int
    tokens: int
    distinct: int

    @property
    def rare_mass(self) -> float:
        """The smoothed count of all words that aren't frequent, with one never seen."""
        return float(self.tokens - self.counts.sum() + 0.5 * (self.distinct - len(self.counts) + 1))

    def band_mass(self) -> np.ndarray:
        own = self.inputs - self.words
        return np.bincount(own[own >= 0], self.counts[own >= 0] + 0.5, minlength=BANDS)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words, each text followed by the end token, and where each text begins."""
    found = split_words(*utf8(texts), PRINTED)
    sizes = np.diff(found.bounds) + 1
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    out = np.full(bounds[-1], END)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = found.hashes
    return out, bounds


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        words, counts = np.unique(tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each word (by its hash) and the end token occur in all texts; stored."""
    each = texts.select(F.col(text).alias("text")).mapInArrow(_count, "word long, count long")
    return materialize(each.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    rows = counts.where(F.col("count") >= total[0] * FREQUENT).toPandas()
    rows = rows.sort_values(["count", "word"], ascending=[False, True], ignore_index=True)
    words = min(len(rows), CLASS_SIZE * CLASSES)
    rank = np.arange(len(rows))
    # Each band reaches four times as far down the ranks as the one before.
    band = np.minimum(np.log2(np.maximum(rank, 1) / max(words, 1)) // 2, BANDS - 1).astype(np.int64)
    rows["input"] = np.where(rank < words, rank, words + band)
    rows["hash"] = rows["word"].to_numpy().view(np.uint64)
    rows = rows.sort_values("hash")
    return Vocabulary(rows["hash"].to_numpy(), rows["count"].to_numpy(), rows["input"].to_numpy(), words, int(total[0]), int(total[1]))


def _look_up(words: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each word's count (0 if it isn't frequent) and input id."""
    if not len(known.hashes):
        return np.zeros(len(words), np.int64), np.full(len(words), known.words + BANDS)
    at = np.minimum(np.searchsorted(known.hashes, words), len(known.hashes) - 1)
    found = known.hashes[at] == words
    return np.where(found, known.counts[at], 0), np.where(found, known.inputs[at], known.words + BANDS)


def _logistic(x: np.ndarray) -> np.ndarray:
    out = np.tanh(x * np.float32(0.5))
    out += 1
    out *= np.float32(0.5)
    return out


class Network:
    """A gated recurrent unit with a class-factored softmax over ``words`` single words, the bands and rare words."""

    def __init__(self, words: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.words, self.classes = words, -(-words // CLASS_SIZE)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "input": small(words + BANDS + 1, 3 * HIDDEN),
            "state": small(HIDDEN, 3 * HIDDEN),
            "class": small(HIDDEN, self.classes + BANDS + 1),
            "class_bias": np.zeros(self.classes + BANDS + 1, np.float32),
            "word": small(words, HIDDEN),
            "word_bias": np.zeros(words, np.float32),
        }

    def class_of(self, inputs: np.ndarray) -> np.ndarray:
        return np.where(inputs < self.words, inputs // CLASS_SIZE, inputs - self.words + self.classes)

    def step(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the gradient needs: update gate, reset gate, candidate, recurrent part."""
        given, own = self.weights["input"][inputs], state @ self.weights["state"]
        gates = _logistic(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        return candidate + update * (state - candidate), update, reset, candidate, own[:, 2 * HIDDEN :]

    def _softmax(self, states: np.ndarray, weights: np.ndarray, bias: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of the right column of each row, and all probabilities."""
        logits = states @ weights + bias
        logits -= logits.max(axis=1, keepdims=True)
        rows = np.arange(len(right))
        own = logits[rows, right]
        np.exp(logits, out=logits)
        total = logits.sum(axis=1, keepdims=True)
        return own - np.log(total[:, 0]), logits / total

    def predict(self, states: np.ndarray, inputs: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each input id after its state; with ``slopes``, also the states' gradient."""
        w, classes = self.weights, self.class_of(inputs)
        out, chances = self._softmax(states, w["class"], w["class_bias"], classes)
        down = None
        if slopes is not None:
            chances[np.arange(len(inputs)), classes] -= 1
            slopes["class"] += states.T @ chances
            slopes["class_bias"] += chances.sum(axis=0)
            down = chances @ w["class"].T
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(self.classes + 1))
        for k in range(self.classes):
            rows, own = order[cuts[k] : cuts[k + 1]], slice(k * CLASS_SIZE, min((k + 1) * CLASS_SIZE, self.words))
            if len(rows):
                log, chances = self._softmax(states[rows], w["word"][own].T, w["word_bias"][own], inputs[rows] - own.start)
                out[rows] += log
                if slopes is not None:
                    chances[np.arange(len(rows)), inputs[rows] - own.start] -= 1
                    slopes["word"][own] += chances.T @ states[rows]
                    slopes["word_bias"][own] += chances.sum(axis=0)
                    down[rows] += chances @ w["word"][own]
        return out, down

    def learn(self, words: np.ndarray, first: np.ndarray, state: np.ndarray, slopes: dict[str, np.ndarray]) -> np.ndarray:
        """Add the gradient of a window's negative log probability to ``slopes``; returns the state after it.

        ``words`` has a row for each time step and a column for each stream;
        ``first`` marks the words that begin a text, where the state starts anew.
        """
        window, streams = words.shape
        states, kept, begins = [], [], first.any(axis=1)
        for t in range(window):
            if begins[t]:
                state = np.where(first[t][:, None], np.float32(0), state)
            states.append(state)
            state, *parts = self.step(words[t], state)
            kept.append(parts)
        down = self.predict(np.concatenate(states), words.ravel(), slopes)[1].reshape(window, streams, HIDDEN)
        after, turned = np.zeros_like(state), self.weights["state"].T.copy()
        given = np.empty((window, streams, 3 * HIDDEN), state.dtype)
        recurrent = np.empty_like(given)
        for t in range(window - 1, -1, -1):
            update, reset, candidate, own = kept[t]
            fresh = after * (1 - update)
            inner = fresh * (1 - candidate * candidate)
            given[t, :, :HIDDEN] = fresh * (states[t] - candidate) * update
            given[t, :, HIDDEN : 2 * HIDDEN] = inner * own * reset * (1 - reset)
            given[t, :, 2 * HIDDEN :] = inner
            recurrent[t] = given[t]
            recurrent[t, :, 2 * HIDDEN :] *= reset
            after = after * update + recurrent[t] @ turned + down[t]
            if begins[t]:
                after = np.where(first[t][:, None], np.float32(0), after)
        slopes["state"] += np.concatenate(states).T @ recurrent.reshape(-1, 3 * HIDDEN)
        order = np.argsort(words.ravel(), kind="stable")
        ids, at = np.unique(words.ravel()[order], return_index=True)
        slopes["input"][ids] += np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], at)
        return state

    def train(self, texts: list[np.ndarray], streams: int = 64, window: int = 16, epochs: int = 2, least_steps: int = 800, rate: float = 0.01) -> None:
        """Truncated backpropagation: the state runs on from window to window, the gradient doesn't.

        The texts are gone through ``epochs`` times, and small samples as often as ``least_steps`` asks.
        The last window is filled up with the first texts, so that no word is left out.
        """
        flat = np.concatenate([*texts, []]).astype(np.int64)
        if not len(flat):
            return
        first = np.zeros(len(flat) + 1, bool)
        first[np.cumsum([0, *map(len, texts)])] = True
        length = -(-len(flat) // (streams * window)) * window
        flat, first = (np.resize(x, (streams, length)).T for x in (flat, first[:-1]))
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        epochs = max(epochs, least_steps // (length // window))
        steps, total = 0, epochs * (length // window)
        for _ in range(epochs):
            state = np.zeros((streams, HIDDEN), np.float32)
            for begin in range(0, length - window + 1, window):
                slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
                now = slice(begin, begin + window)
                state = self.learn(flat[now], first[now], state, slopes)
                steps += 1
                for k, slope in slopes.items():
                    slope /= window * streams
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope**2 - square[k])
                    speed = rate * (1 - steps / total) + rate / 50
                    self.weights[k] -= speed * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-7)

    def score(self, inputs: np.ndarray, bounds: np.ndarray, rows: int = 1 << 15) -> np.ndarray:
        """The natural log probability of each whole text.

        All texts advance together, longest first, so those still running are
        a prefix. Outputs are taken in windows of about ``rows`` words; the
        states carry over.
        """
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = bounds[:-1][order], sizes[order]
        out, state, held, time = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32), [], 0
        longest = int(sizes.max(initial=0))
        running = np.searchsorted(-sizes, -np.arange(longest), "left")
        waiting = 0
        while time < longest:
            n = running[time]
            now = inputs[starts[:n] + time]
            state = state[:n]
            held.append((state, now))
            waiting += n
            time += 1
            if waiting >= rows or time == longest:
                log = self.predict(np.concatenate([s for s, _ in held]), np.concatenate([i for _, i in held]))[0]
                for (_, own), end in zip(held, np.cumsum([len(i) for _, i in held]), strict=True):
                    out[: len(own)] += log[end - len(own) : end]
                held, waiting = [], 0
            if time < longest:
                state = self.step(now, state)[0]
        result = np.zeros(len(order))
        result[order] = out
        return result


def _encoded(batch: pa.RecordBatch, known: Vocabulary) -> list[np.ndarray]:
    """The input ids of each text in the first column."""
    words, bounds = tokens(batch.column(0))
    return np.split(_look_up(words, known)[1].astype(np.int32), bounds[1:-1]) if len(batch) else []


def _weighted_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the ``weights`` of each ``part``, each times its ``tokens``."""
    sums: dict[int, list] = {}
    for batch in batches:
        for part, count, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held = sums.setdefault(part, [0, 0.0])
            held[0] += count
            held[1] = held[1] + count * np.frombuffer(own, np.float32).astype(np.float64)
    columns = [pa.array(list(sums), pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64()), pa.array([x.tobytes() for _, x in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["part", "tokens", "weights"])


def _learn_everywhere(texts: DataFrame, known: Vocabulary, network: Network) -> None:
    """Every partition goes on from the same weights with all of its texts; the network gets the mean by tokens."""
    shared = texts.sparkSession.sparkContext.broadcast((known, network))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, count = deepcopy(shared.value[1]), 0
        for batch in _slices(batches):
            inputs = _encoded(batch, shared.value[0])
            own.train(inputs, streams=256, epochs=1, least_steps=0, rate=0.002)
            count += sum(map(len, inputs))
        if count:
            parts = [x.tobytes() for x in np.array_split(np.concatenate([w.ravel() for w in own.weights.values()]), PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([count] * PARTS, pa.int64()), pa.array(parts, pa.binary())], ["part", "tokens", "weights"])

    kind = "part int, tokens long, weights binary"
    sums = texts.mapInArrow(learn, kind).repartition("part").mapInArrow(_weighted_sums, kind).collect()
    if not sums:
        return
    flat = np.concatenate([np.frombuffer(r.weights) / r.tokens for r in sorted(sums, key=lambda r: r.part)]).astype(np.float32)
    cuts = np.cumsum([w.size for w in network.weights.values()])[:-1]
    network.weights = {k: x.reshape(w.shape) for (k, w), x in zip(network.weights.items(), np.split(flat, cuts), strict=True)}


def train(texts: DataFrame, known: Vocabulary, sampled: int = 3000, longest: int = 20_000, text: str = "text") -> Network:
    """A network trained on all texts, whatever their length.

    Up to ``sampled`` texts, by their first ``longest`` characters, give the
    weights to start from, since averages need partitions that start alike.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _encoded(batch, shared.value)], pa.binary())], ["inputs"])

    every = texts.select(F.col(text).alias("text"))
    chosen = smallest_hashes(every.where("text is not null"), "text", sampled).select(F.substring("text", 1, longest).alias("text"))
    network = Network(known.words)
    network.train([np.frombuffer(r.inputs, np.int32) for r in chosen.mapInArrow(encode, "inputs binary").orderBy("inputs").collect()])
    for k in range(ROUNDS):
        _learn_everywhere(every.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k), known, network)
    return network


def log_likelihood(documents: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where ``training`` holds.

    Returns all columns of ``documents`` as ``document``, with ``n_tokens``
    (words and the end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts)
    and ``score`` (that by the recurrent model). Null texts are empty. All
    columns are stored on the way; select those needed beforehand.
    """
    learned = documents.where(training)
    counts = word_counts(learned, text)
    known = vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast((known, train(learned, known, text=text)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, network = shared.value
        mass, row = own.band_mass(), TaskContext.get().partitionId() << 40
        for batch in _slices(batches):
            words, bounds = tokens(batch.column(1))
            found, inputs = _look_up(words, own)
            each = lambda x: np.add.reduceat(x, bounds[:-1]) if len(batch) else x
            logs = np.log10(found + 0.5)
            logs[found == 0] = 0
            banded = (inputs >= own.words) & (found > 0)
            shares = np.where(banded, logs - np.log10(np.maximum(mass, 0.5))[np.clip(inputs - own.words, 0, BANDS - 1)], 0)
            scores = network.score(inputs, bounds) / np.log(10) + each(shares)
            rare = pa.array(words[found == 0].view(np.int64))
            cuts = np.concatenate(([0], np.cumsum(each((found == 0).astype(np.int32)))))
            columns = [
                batch.column(0), pa.array(np.arange(row, row + len(batch))), pa.array(np.diff(bounds)), pa.array(each((found > 0).astype(np.int64))),
                pa.array(each(logs)), pa.array(scores), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare),
            ]
            row += len(batch)
            yield pa.RecordBatch.from_arrays(columns, ["document", "row", "n_tokens", "frequent", "logs", "score", "rare"])

    rows = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    judged = materialize(rows.mapInArrow(judge, f"document {kind}, row long, n_tokens long, frequent long, logs double, score double, rare array<bigint>"), "text-scores")
    # Rare words are looked up where their counts are; none is frequent enough to be a hot key.
    met = judged.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("count") < known.tokens * FREQUENT), "word", "left")
    smoothed = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    rare = met.groupBy("row").agg(F.count("count").alias("seen"), F.count(F.lit(1)).alias("n"), F.sum(smoothed).alias("rare_logs"))
    all_mass, rare_mass = (float(np.log10(x)) for x in (known.tokens + 0.5 * (known.distinct + 1), known.rare_mass))
    none = lambda name: F.coalesce(name, F.lit(0))
    return judged.join(rare, "row", "left").select(
        "document",
        "n_tokens",
        (F.col("frequent") + none("seen")).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + none("rare_logs") - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("score") + none("rare_logs") - none("n") * rare_mass).alias("score"),
    )
