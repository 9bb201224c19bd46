"""Probability of whole documents under a gated recurrent language model.

The output is factored by word classes: the network gives the probability of the next
word's class from all words before, and counts over the corpus give the
word's share of its class.  Frequent words are classes of their own, all others
are grouped by how they end.  So the network stays small while every word of an unbounded vocabulary has a
probability.

The network learns by truncated backpropagation over windows laid end to end over every
training document, so that each word and each end of a text is predicted once.  Tasks train copies of it, which are averaged after each
round.  Scoring carries the state through a document from beginning to end.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import lower_ascii_words, text_bytes
from ledgerlens.llm.tables import crc_remainder, stored

#: Frequent words with a class of their own, and those whose counts every task holds.
OWN_CLASSES, HELD_WORDS = 64, 200_000
#: Endings: 26 letters, three kinds of punctuation, digits, other characters, and the end of a text.
ENDINGS = 32
END, END_WORD = ENDINGS - 1, 0
CLASSES = OWN_CLASSES + ENDINGS
HIDDEN, WINDOW = 24, 32
#: Fills windows up after the end of a text.
PAD = 255
SMOOTHING = 0.1
#: Documents that go through the network side by side: with few of them, most time goes into starting each operation.
SCORED_TOGETHER = 4096
ROUNDS = 3


def _ending(word: bytes) -> int:
    last = word[-1]
    if 97 <= last <= 122:
        return last - 97
    return {46: 26, 44: 27}.get(last, 29 if 48 <= last <= 57 else 30 if last >= 128 else 28)


def _hash(word: bytes) -> int:
    """Signed 64-bit hash; 0 stands for the end of a text."""
    return int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True) or 1


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def told(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if w]
        hashes, endings = [_hash(w) for w in words], [_ending(w) for w in words]
        if counts[b""]:
            words, hashes, endings = [*words, b""], [*hashes, END_WORD], [*endings, END]
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.int64()), pa.array(endings, pa.int32()),
             pa.array([counts[w] for w in words], pa.int64())], names=["word", "ending", "n"])
    counts: Counter = Counter()
    for batch in batches:
        for text in text_bytes(batch.column(0)):
            counts.update(lower_ascii_words(text))
            counts[b""] += 1
            if len(counts) > 500_000:
                yield told(counts)
                counts = Counter()
    yield told(counts)


class WordClasses(dict):
    """The class of each word, given the classes of frequent words by hash."""

    def __init__(self, own: dict[int, int]) -> None:
        self._own = own

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        kind = self._own.get(_hash(word)) if word else OWN_CLASSES + END
        kind = self[word] = OWN_CLASSES + _ending(word) if kind is None else kind
        return kind


class Lexicon(dict):
    """The place of each word in three columns: its class, its count, and its hash.

    A word that the task does not hold has count -1; its count is joined later.
    """

    def __init__(self, held: dict[int, int], own: dict[int, int]) -> None:
        self._held, self._own = held, own
        self.renew(0)

    def renew(self, above: int = 300_000) -> None:
        """Forget all words if there are ``above`` or more; places given before are void then."""
        if len(self) >= above:
            self.clear()
            self.kinds, self.counts, self.keys = array("B"), array("q"), array("q")

    def __missing__(self, word: bytes) -> int:
        key = _hash(word) if word else END_WORD
        n = self._held.get(key, -1)
        kind = self._own.get(key)
        self.kinds.append(OWN_CLASSES + (_ending(word) if word else END) if kind is None else kind)
        self.counts.append(n)
        self.keys.append(key)
        place = self[word] = len(self)
        return place


def _exponentials(logits: np.ndarray) -> np.ndarray:
    """exp of the logits less the largest of each row, which they lose in place."""
    logits -= logits.max(axis=-1, keepdims=True)
    return np.exp(logits)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, written over its input."""
    x = np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """Gated recurrent units over class numbers, with a softmax over the next class."""

    SHAPES = {"inputs": (CLASSES, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "state": (HIDDEN, HIDDEN),
              "output": (HIDDEN, CLASSES), "bias": (1, CLASSES)}

    def __init__(self, weights: np.ndarray) -> None:
        self.flat, at, self.parts = weights.astype(np.float32), 0, {}
        for name, shape in self.SHAPES.items():
            size = shape[0] * shape[1]
            self.parts[name] = self.flat[at:at + size].reshape(shape)
            at += size

    @classmethod
    def start(cls, class_counts: np.ndarray) -> GatedNetwork:
        """Small random weights, and the classes' frequencies as the bias."""
        size = sum(a * b for a, b in cls.SHAPES.values())
        network = cls(np.random.default_rng(11).normal(0, 0.08, size))
        network.parts["bias"][:] = np.log((class_counts + 0.5) / (class_counts + 0.5).sum())
        return network

    def step(self, kinds: np.ndarray, h: np.ndarray):
        gates, new = np.empty((len(h), 2 * HIDDEN), np.float32), np.empty((len(h), HIDDEN), np.float32)
        return self._advance(self.parts["inputs"][kinds], h, gates, new), (gates, new)

    def _advance(self, x: np.ndarray, h: np.ndarray, gates: np.ndarray, new: np.ndarray) -> np.ndarray:
        """The state after an input; fills in the update and reset gates and the proposed state."""
        np.matmul(h, self.parts["gates"], out=gates)
        gates += x[:, :2 * HIDDEN]
        _sigmoid(gates)
        np.matmul(gates[:, HIDDEN:] * h, self.parts["state"], out=new)
        new += x[:, 2 * HIDDEN:]
        np.tanh(new, out=new)
        change = new - h
        change *= gates[:, :HIDDEN]
        change += h
        return change

    def log_probabilities(self, h: np.ndarray) -> np.ndarray:
        logits = self._logits(h)
        sums = _exponentials(logits).sum(axis=-1, keepdims=True)
        return logits - np.log(sums)

    def _logits(self, h: np.ndarray) -> np.ndarray:
        logits = h @ self.parts["output"]
        logits += self.parts["bias"]
        return logits

    def target_scores(self, h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log probability of one class after each state, a few thousand states at a time."""
        found = np.empty(len(h), np.float32)
        for at in range(0, len(h), 2048):
            logits, wanted = self._logits(h[at:at + 2048]), targets[at:at + 2048]
            sums = _exponentials(logits).sum(axis=-1)
            found[at:at + 2048] = logits[np.arange(len(logits)), wanted] - np.log(sums)
        return found

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss over windows (rows) by backpropagation through each."""
        made, w = GatedNetwork(np.zeros_like(self.flat)), self.parts
        inputs, targets = windows[:, :-1].T, windows[:, 1:].T
        known = np.flatnonzero(targets.ravel() != PAD)
        inputs = np.where(inputs == PAD, 0, inputs)
        states = np.zeros((len(inputs) + 1, len(windows), HIDDEN), np.float32)
        gates, new = np.empty((*inputs.shape, 2 * HIDDEN), np.float32), np.empty_like(states[1:])
        for t, x in enumerate(w["inputs"][inputs]):
            states[t + 1] = self._advance(x, states[t], gates[t], new[t])
        update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        back_all = np.zeros_like(new)
        back_all.reshape(-1, HIDDEN)[known] = self._output_gradient(
            made.parts, states[1:].reshape(-1, HIDDEN)[known], targets.ravel()[known])
        # What each gate passes back, for all steps at once; only the states depend on each other.
        before, deltas = states[:-1], np.empty((*new.shape[:2], 3 * HIDDEN), np.float32)
        by_new, by_update, by_reset = update * (1 - new * new), (new - before) * update * (1 - update), before * reset * (1 - reset)
        back, keep = np.zeros_like(before[0]), 1 - update
        state_back, gates_back = np.ascontiguousarray(w["state"].T), np.ascontiguousarray(w["gates"].T)
        for t in reversed(range(len(inputs))):
            back = back + back_all[t]
            d = deltas[t]
            d[:, 2 * HIDDEN:] = back * by_new[t]
            d_mixed = d[:, 2 * HIDDEN:] @ state_back
            d[:, :HIDDEN] = back * by_update[t]
            d[:, HIDDEN:2 * HIDDEN] = d_mixed * by_reset[t]
            back = back * keep[t] + d_mixed * reset[t] + d[:, :2 * HIDDEN] @ gates_back
        deltas, before = deltas.reshape(-1, 3 * HIDDEN), before.reshape(-1, HIDDEN)
        made.parts["state"][:] = (reset.reshape(-1, HIDDEN) * before).T @ deltas[:, 2 * HIDDEN:]
        made.parts["gates"][:] = before.T @ deltas[:, :2 * HIDDEN]
        order = np.argsort(inputs.ravel(), kind="stable")
        kinds, first = np.unique(inputs.ravel()[order], return_index=True)
        made.parts["inputs"][kinds] = np.add.reduceat(deltas[order], first, axis=0)
        return made.flat

    def _output_gradient(self, g: dict[str, np.ndarray], h: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Adds the output's part to the gradient ``g``; gives the part of each state."""
        error = _exponentials(self._logits(h))
        error /= error.sum(axis=-1, keepdims=True)
        error[np.arange(len(h)), targets] -= 1
        error /= max(1, len(h))
        g["output"] += h.T @ error
        g["bias"] += error.sum(axis=0, keepdims=True)
        return error @ self.parts["output"].T


def _windows(held: dict[int, int], own: dict[int, int]):
    """Class numbers of the windows of every document, one byte each.

    A text begins after an end.  A window begins with the last word of the one before.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = WordClasses(own)
        for batch in batches:
            found = []
            for text in text_bytes(batch.column(0)):
                kinds = bytes(map(classes.__getitem__, (b"", *lower_ascii_words(text), b"")))
                found += [kinds[at:at + WINDOW].ljust(WINDOW, bytes([PAD])) for at in range(0, len(kinds) - 1, WINDOW - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["kinds"])
    return cut


def _trained(weights: np.ndarray, rate: float):
    """One pass of a copy of the network over a task's windows; gives its weights once."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, steps = GatedNetwork(weights.copy()), 0
        mean, square = np.zeros_like(network.flat), np.zeros_like(network.flat)
        for batch in batches:
            kinds = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, WINDOW)
            for at in range(0, len(kinds), 64):
                g, steps = network.gradient(kinds[at:at + 64]), steps + 1
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                network.flat -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-8)
        if steps:
            yield pa.RecordBatch.from_arrays(
                [pa.array([network.flat.tolist()], pa.list_(pa.float64())), pa.array([steps], pa.int64())],
                names=["weights", "steps"])
    return train


def _document_scores(held, own, weights: np.ndarray, class_mass: np.ndarray):
    """Class and held-word parts of the scores, and the words whose counts are still to be joined."""
    log_mass = np.log10(class_mass)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, network = Lexicon(held, own), GatedNetwork(weights)
        for whole in batches:
            for offset in range(0, whole.num_rows, SCORED_TOGETHER):
                batch = whole.slice(offset, SCORED_TOGETHER)
                lexicon.renew()
                places, starts = array("q"), []
                for text in text_bytes(batch.column(1)):
                    starts.append(len(places))
                    places.extend(map(lexicon.__getitem__, lower_ascii_words(text)))
                    places.append(lexicon[b""])
                at, starts = np.array(places), np.array(starts)
                counts = np.array(lexicon.counts)
                logs = np.where(counts < 0, 0, np.log10(np.maximum(counts, 0) + SMOOTHING))[at]
                kinds, counts = np.array(lexicon.kinds)[at], counts[at]
                inside = np.where(kinds >= OWN_CLASSES, logs - log_mass[kinds], 0)
                away = counts < 0
                classes = _sequence_scores(network, np.split(kinds, starts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(starts, append=len(at))),
                     pa.array(np.add.reduceat(counts > 0, starts, dtype=np.int64)),
                     pa.array(np.add.reduceat(logs, starts)), pa.array(classes + np.add.reduceat(inside, starts)),
                     pa.ListArray.from_arrays(
                         np.append(0, np.cumsum(np.add.reduceat(away, starts, dtype=np.int64))).astype(np.int32),
                         np.array(lexicon.keys)[at[away]])],
                    names=["doc_id", "n_tokens", "n_known", "base", "score", "rest"])
    return score


def _sequence_scores(network: GatedNetwork, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence, the state carried from window to window."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    totals = np.zeros(len(order))
    h, _ = network.step(np.full(len(order), OWN_CLASSES + END), np.zeros((len(order), HIDDEN), np.float32))
    for at in range(0, lengths[0], WINDOW):
        # Sequences that have ended are at the back and fall away.
        live = int((lengths > at).sum())
        h, width = h[:live], min(WINDOW, lengths[0] - at)
        kinds = np.zeros((live, width), np.uint8)
        for row, i in enumerate(order[:live]):
            part = sequences[i][at:at + width]
            kinds[row, :len(part)] = part
        states = np.empty((width, live, HIDDEN), np.float32)
        for t in range(width):
            states[t] = h
            h, _ = network.step(kinds[:, t], h)
        logs = network.target_scores(states.reshape(-1, HIDDEN), kinds.T.ravel()).reshape(width, live)
        logs[at + np.arange(width)[:, None] >= lengths[:live]] = 0
        totals[:live] += logs.sum(axis=0, dtype=float)
    scores = np.empty(len(order))
    scores[order] = totals / math.log(10)
    return scores


def _frequent(counts: DataFrame, at_most: int) -> DataFrame:
    """The most frequent words, as many whole eighths of a power of two as ``at_most`` words allow.

    A threshold from a small histogram, so that no task sends a top list of its own to the Spark driver.
    """
    eighth = F.floor(F.log2("n") * 8)
    found, least = 0, None
    for r in counts.groupBy(eighth.alias("eighth")).count().orderBy(F.desc("eighth")).collect():
        found += r["count"]
        if found > at_most:
            break
        least = r.eighth
    return counts.where(F.lit(False) if least is None else eighth >= least)


def document_scores(docs: DataFrame, held_out_of: int = 10) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text), with unigram figures to compare.

    Learns from the rows whose crc32 of the id, modulo ``held_out_of``, is not 0; the others are
    held out.  Words are lower-cased (A-Z) and each text ends with one end
    token.  Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed unigrams) and score.

    NULL, empty and blank texts are their end token alone.  A row without an id is scored but not
    learned from.  Rows that share an id are scored each by its own text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    remainder = crc_remainder(F.col("doc_id"), held_out_of)
    training = texts.where(remainder != 0).select("text")
    counts = stored(training.mapInArrow(_counts, "word long, ending int, n long")
                    .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    endings = {r.ending: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total, distinct = (sum(r[k] for r in endings.values()) for k in ("n", "v"))
    top = sorted(_frequent(counts, HELD_WORDS).collect(), key=lambda r: (-r.n, r.word))
    held = {r.word: r.n for r in top} | ({} if total else {END_WORD: 0})
    held.setdefault(END_WORD, endings[END].n if END in endings else 0)
    own_words = [r for r in top if r.word != END_WORD][:OWN_CLASSES]
    own = {r.word: k for k, r in enumerate(own_words)}
    # Words of a class, and one unseen word, share its mass.
    class_counts, class_mass = np.zeros(CLASSES), np.full(CLASSES, SMOOTHING)
    for ending, r in endings.items():
        class_counts[OWN_CLASSES + ending] += r.n
        class_mass[OWN_CLASSES + ending] += r.n + SMOOTHING * r.v
    for k, r in enumerate(own_words):
        class_counts[k] += r.n
        class_counts[OWN_CLASSES + r.ending] -= r.n
        class_mass[OWN_CLASSES + r.ending] -= r.n + SMOOTHING
    class_mass[OWN_CLASSES + END] = held[END_WORD] + SMOOTHING

    weights = GatedNetwork.start(class_counts).flat
    windows = stored(training.mapInArrow(_windows(held, own), "kinds binary"), "training-windows")
    for k in range(ROUNDS):
        part = windows.where(F.pmod(F.xxhash64("kinds"), F.lit(ROUNDS)) == k)
        trained = (part.mapInArrow(_trained(weights, 0.01 / (k + 1)), "weights array<double>, steps long")
                   .select("steps", F.posexplode("weights")).groupBy("pos")
                   .agg((F.sum(F.col("col") * F.col("steps")) / F.sum("steps")).alias("w")).orderBy("pos").collect())
        weights = np.array([r.w for r in trained], np.float32) if trained else weights

    scored = stored(texts.mapInArrow(_document_scores(held, own, weights, class_mass),
                                     "doc_id long, n_tokens long, n_known long, base double, score double, "
                                     "rest array<long>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare"),
                                F.count("n").alias("seen")))
    norm = math.log10(total + SMOOTHING * (distinct + 1))
    rare_part = F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", F.coalesce(remainder == 0, F.lit(True)).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_part - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + rare_part).alias("score"))
