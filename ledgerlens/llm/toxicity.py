"""Toxic passages, found as maximum-scoring segments over token log-odds.

A token scores the logarithm of how much likelier it is in toxic documents
than in clean ones.  A Dirichlet prior, shaped like the words of both classes together, keeps rare
words near zero, and only words whose toxic share chance does not explain keep their score.  A rare
word scores as its beginning does, which many words may share.  All others lower a passage a little.  One scan over a text finds every segment
that cannot be extended without loss.

What such a segment means depends on the length of the text, as long texts
hold high segments by chance.  The highest chance segment follows an extreme-value distribution, so
scores are taken relative to it, summed over the significant segments and turned
into a probability by a logistic curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import PUNCTUATION, Shingles, lower_ascii_words, text_bytes
from ledgerlens.llm.tables import crc_remainder, stored

#: Lengths in bytes of the word beginnings that stand for words too rare to judge.
BEGINNINGS = (12, 9, 7, 6, 5, 4)
PASSAGES = "array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling words, what any other word costs, and the calibration."""

    words: dict[bytes, float]
    other: float
    decay: float  # of the extreme-value distribution of chance segments
    slope: float = 1.0
    shift: float = 0.0


def _forms(token: bytes) -> list[bytes]:
    """A token's bare lower-case form, then its beginnings from long to short."""
    bare = token.lower().strip(PUNCTUATION)
    return [bare, *(bare[:n] + b"~" for n in BEGINNINGS if n < len(bare))]


class _Scores(dict):
    """Score of each token as written: that of the first of its forms that has one."""

    def __init__(self, words: dict[bytes, float]) -> None:
        self._words = words

    def __missing__(self, token: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        score = next((self._words[f] for f in _forms(token) if f in self._words), 0.0)
        self[token] = score
        return score


def segments(at: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a text.

    ``at`` holds the places of the tokens that have a score, ``other`` what each
    token between them adds (negative).  Linear in the number of places.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum with it
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist()):
        total += (place - last - 1) * other
        last = place
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = place, before
        # Join earlier segments while that raises the score of both parts.
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, place + 1, low, total))
    return [(start, end, high - low) for start, end, low, high in found]


def _evidence(tokens: list[bytes], table: _Scores, model: ToxicityModel):
    """Significant segments of a text and their summed strength."""
    scores = np.fromiter(map(table.__getitem__, tokens), float, len(tokens))
    at = np.flatnonzero(scores)
    if not len(at):
        return [], 0.0
    # A word that a passage repeats tells no more the second time.  Where the words since cost more
    # than it scores, another passage begins.
    last: dict[bytes, int] = {}
    fresh = []
    for i in at.tolist():
        if tokens[i] not in last or (last[tokens[i]] - i) * model.other > scores[i]:
            last[tokens[i]] = i
            fresh.append(i)
    at = np.array(fresh)
    chance = math.log(len(tokens) + 1)
    strong = [(s, e, x) for s, e, x in segments(at, scores[at], model.other)
              if model.decay * x > chance * 0.5]
    # Over all passages each word counts once, in the strongest that has it.
    strength, told = 0.0, set()
    for start, end, score in sorted(strong, key=lambda s: -s[2]):
        own = {tokens[i]: scores[i] for i in at[np.searchsorted(at, start):np.searchsorted(at, end)].tolist()}
        strength += model.decay * max(0.0, score - sum(x for t, x in own.items() if t in told))
        told.update(own)
    # The share of chance in a sum of k segments falls with the orders they can come in.
    strength -= chance * 0.5 * bool(strong)
    return strong, max(0.0, strength)


def _probability(strength, model: ToxicityModel):
    return 1 / (1 + np.exp(-np.clip(model.slope * np.log1p(strength) + model.shift, -30, 30)))


def _with_origin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key that most near copies of one text share, so that they count about once."""
    shingles = Shingles(4)
    for batch in batches:
        own = [shingles.of(lower_ascii_words(t)) for t in text_bytes(batch.column(0))]
        origin = np.array([s[0] if len(s) else 0 for s in own], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(origin)], names=["text", "toxic", "doc_id", "origin"])


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each word and word beginning occurs."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
            counts[toxic].update({f for t in set(text.split()) for f in _forms(t)})
        words = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
            names=["word", "clean", "toxic"])


def _score_counts(scores: dict[bytes, float]):
    """How many tokens have each score."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Scores(scores)
        for batch in batches:
            counts = Counter()
            for tokens in map(bytes.split, text_bytes(batch.column(0))):
                counts.update(map(table.__getitem__, tokens))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.float64()), pa.array(counts.values(), pa.int64())],
                                             names=["score", "tokens"])
    return count


def _certainty(judged: DataFrame, false_share: float) -> float:
    """Least number of standard errors at which chance explains only ``false_share`` of the words."""
    tenths = (judged.groupBy(F.floor(F.least(F.greatest("errors", F.lit(0.0)), F.lit(20.0)) * 10).alias("tenth"))
              .count().orderBy(F.desc("tenth")).collect())
    tried, found, best = sum(r["count"] for r in tenths), 0, 20.0
    for r in tenths:
        found += r["count"]
        if tried * math.erfc(r.tenth / 10 / math.sqrt(2)) / 2 <= false_share * found:
            best = r.tenth / 10
    return best


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 20_000,
        false_share: float = 0.05, least_odds: float = 1.0) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_labelled`` labelled rows are used, picked by a hash of their id, and at
    most ``max_words`` words keep a score, those whose odds differ by the most standard errors.
    The number of errors asked for grows with the vocabulary, so that chance explains about
    ``false_share`` of these words, and their log-odds are ``least_odds`` or more.
    Of near copies mostly the one with the smallest id counts.  Without labels of both kinds no word has a score.
    """
    some = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
            .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    known = stored(docs.select("doc_id", "text").where("text IS NOT NULL")
                   .join(F.broadcast(some), "doc_id").select("text", "toxic", F.col("doc_id").cast("long"))
                   .mapInArrow(_with_origin, "text string, toxic int, doc_id long, origin long")
                   .groupBy("origin").agg(F.min(F.struct("doc_id", "text", "toxic")).alias("first"))
                   .select("first.text", "first.toxic"), "labelled-texts")
    words = (known.mapInArrow(_word_documents, "word binary, clean long, toxic long")
             .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean_docs, toxic_docs = sizes.get(0, 0), sizes.get(1, 0)
    if not clean_docs or not toxic_docs:
        return ToxicityModel({}, -0.05, 1.0, 1.0, -3.0)
    # The prior adds ten documents in which words are as frequent as in all.
    prior = 10 * (F.col("clean") + F.col("toxic")) / (clean_docs + toxic_docs) + 0.01

    def odds(count: str, size: int):
        return F.log((F.col(count) + prior) / (F.lit(float(size + 10)) - F.col(count) + 0.01))

    # Likelihood ratio of a word's toxic share against that of all documents, as standard errors.
    both, share = F.col("clean") + F.col("toxic"), toxic_docs / (clean_docs + toxic_docs)

    def surprise(count: str, expected: float):
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (both * expected))).otherwise(0.0)

    errors = F.signum(F.col("toxic") - both * share) * F.sqrt(
        2 * F.greatest(surprise("toxic", share) + surprise("clean", 1 - share), F.lit(0.0)))
    judged = stored(words.withColumn("score", odds("toxic", toxic_docs) - odds("clean", clean_docs))
                    .withColumn("errors", errors).select("word", "score", "errors"), "word-odds")
    telling = (judged.where((F.col("errors") >= _certainty(judged, false_share)) & (F.col("score") >= least_odds))
               .orderBy(F.desc("errors"), "word").limit(max_words).collect())
    scores = {bytes(r.word): r.score for r in telling}
    # The scores of clean text must fall on average, or its segments would grow without end.
    clean = (known.where("toxic = 0").mapInArrow(_score_counts(scores), "score double, tokens long")
             .groupBy("score").agg(F.sum("tokens").alias("tokens")).collect())
    tokens = max(1, sum(r.tokens for r in clean))
    rates = [(r.score, r.tokens / tokens) for r in clean if r.score]
    other = -0.05 - 2 * sum(p * s for s, p in rates)
    # Chance segments decay so that one token's expected exponential score is 1.
    low, high = 1e-3, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        rest = max(0.0, 1 - sum(p for _, p in rates))
        if sum(p * math.exp(min(700, mid * s)) for s, p in rates) + rest * math.exp(mid * other) < 1:
            low = mid
        else:
            high = mid
    model = ToxicityModel(scores, other, low)
    seen = sorted(known.mapInArrow(_strengths(model), "strength double, toxic int").collect())
    return _calibrated(model, np.array([r.strength for r in seen]), np.array([r.toxic for r in seen]))


def _strengths(model: ToxicityModel):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Scores(model.words)
        for batch in batches:
            strength = [_evidence(t.split(), table, model)[1] for t in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(strength, pa.float64()), batch.column(1)],
                                             names=["strength", "toxic"])
    return measure


def _calibrated(model: ToxicityModel, x: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Logistic curve over the logarithm of the strength, by Newton steps with a small ridge."""
    features, weights = np.column_stack([np.log1p(x), np.ones(len(x))]), np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - 0.01 * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -0.5, 0.5)
    return ToxicityModel(model.words, model.other, model.decay, float(max(weights[0], 1e-6)), float(weights[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    A passage is a range of words with its score.  Existing columns of these
    names are replaced.  NULL, empty and blank texts hold no passage and get
    the lowest score.  Rows are scored one by one by their text alone.
    """
    base = docs.drop("toxicity", "toxic_passages")
    text_at = base.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Scores(model.words)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            found = [_evidence(t.split(), table, model) for t in text_bytes(batch.column(text_at))]
            passages = [[{"start": s, "end": e, "score": x} for s, e, x in f[0]] for f in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_probability(np.array([f[1] for f in found]), model), pa.float64()),
                 pa.array(passages, kind)],
                names=[*batch.schema.names, "toxicity", "toxic_passages"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields),
                        "toxicity double", f"toxic_passages {PASSAGES}"])
    return base.mapInArrow(score, schema)


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score per document by a model that has not seen one fold in ``folds``, and which rows that is."""
    model = fit(docs, labels.where(crc_remainder(F.col("doc_id"), folds) != 0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (crc_remainder(F.col("doc_id"), folds) == 0).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_passages")
