"""Removal of byte strings that an earlier document already has.

Anchors are the places whose short strings hash lowest within some window
(minimizers).  Equal windows have equal minimizers, so windows can only repeat around
anchors that repeat.  What a whole context settles needs no further look.  Of the rest, every window
whose minimizer repeats is compared by its own hash, so the work for one anchor spreads over all tasks
and grows with the texts that hold it, not with their pairs.  Each round compares the windows of one share
of the hashes, so that the disk never holds more than that share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import repeats
from ledgerlens.llm.fingerprints import Powers, Rolling, covered, mix, text_bytes
from ledgerlens.llm.tables import stored

CHUNK_BYTES = 1 << 20
#: Shares of the windows that are compared one after the other.
ROUNDS = 2
_VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the minimum of some run of ``width`` hashes, ties included."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = _sliding(hashes, width, np.minimum)
    around = np.concatenate([np.zeros(width - 1, hashes.dtype), least, np.zeros(width - 1, hashes.dtype)])
    return np.flatnonzero(_sliding(around, width, np.maximum) == hashes)


def _short_hashes(rolling: Rolling, length: int, size: int) -> np.ndarray:
    """A 32-bit hash of each run of ``size`` bytes."""
    at = np.arange(length - size + 1)
    return (rolling.of(at, at + size) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def _byte_chunks(batches: Iterator[pa.RecordBatch], window: int):
    rows, parts, starts, held = [], [], [], 0
    for batch in batches:
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for i, text in enumerate(text_bytes(batch.column(2))):
            if len(text) < window:
                continue
            rows.append((ids[i], keys[i]))
            parts.append(text)
            starts.append(held)
            held += len(text)
            if held >= CHUNK_BYTES:
                yield b"".join(parts), np.array(rows, np.int64), np.array(starts)
                rows, parts, starts, held = [], [], [], 0
    if rows:
        yield b"".join(parts), np.array(rows, np.int64), np.array(starts)


def _anchor_places(window: int):
    size = max(1, window * 2 // 5)
    reach = window - size

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, found = Powers(), repeats.Places()
        for data, rows, starts in _byte_chunks(batches, window):
            rolling = Rolling(_VALUES[np.frombuffer(data, np.uint8)], powers)
            short = _short_hashes(rolling, len(data), size)
            at = minimizers(short, reach + 1)
            doc = np.searchsorted(starts, at, "right") - 1
            begin, end = starts[doc], np.append(starts[1:], len(data))[doc]
            inside = at + size <= end
            at, doc, begin, end = at[inside], doc[inside], begin[inside], end[inside]
            left, right = np.maximum(begin, at - reach), np.minimum(end, at + window)
            context = rolling.of(left, right) ^ mix((at - left).astype(np.uint64) + np.uint64(1))
            # 48 bits tell anchors apart well enough, as contexts and windows decide.
            yield from found.add(rolling.of(at, at + size) >> np.uint64(16), context, rows[doc, 0], rows[doc, 1],
                                 left - begin, right - begin)
        yield from found.flush()

    return places


def _open_windows(window: int, share: int, shares: int):
    """The windows of each text whose minimizer is one of the given open places, and whose hash
    falls to ``share`` of ``shares``."""
    size = max(1, window * 2 // 5)
    reach = window - size

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, found = Powers(), repeats.Places()
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            spans = repeats.span_arrays(batch.column(3))
            for doc, key, text, (start, end) in zip(ids, keys, text_bytes(batch.column(2)), spans):
                rolling = Rolling(_VALUES[np.frombuffer(text, np.uint8)], powers)
                short = _short_hashes(rolling, len(text), size)
                # A context reaches equally far from its place, but for the ends of the text.
                cut = (start == 0) & (end == len(text))
                known = np.where(start > 0, start + reach, end - window)[~cut]
                is_open = np.full(len(short), cut.any())
                is_open[known] = True
                least = _sliding(short, reach + 1, np.minimum)
                # Hashes have 32 bits, so places that are not open get a larger number.
                of_open = _sliding(np.where(is_open, short.astype(np.int64), 1 << 32), reach + 1, np.minimum)
                at = np.flatnonzero(of_open == least)
                hashes = mix(rolling.of(at, at + window))
                now = hashes % np.uint64(shares) == share
                hashes, at = hashes[now], at[now]
                yield from found.add(hashes, hashes, np.full(len(at), doc), np.full(len(at), key), at, at + window)
        yield from found.flush()

    return places


def repeated_strings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Byte ranges per text covered by ``window``-byte strings that also start in a document
    with a smaller ``doc_id``; columns as for repeated word passages."""
    texts = repeats.identified(docs)
    judged = stored(repeats.judged_anchors(texts.mapInArrow(_anchor_places(window), repeats.PLACES_DDL)),
                    "string-anchors")
    places = repeats.by_document(judged.where("NOT settled"))
    still_open = texts.join(places, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "spans")
    found = judged.where("settled").drop("settled", "anchor")
    for share in range(ROUNDS):
        windows = still_open.mapInArrow(_open_windows(window, share, ROUNDS), repeats.PLACES_DDL)
        found = found.unionByName(stored(repeats.judged_windows(windows), "string-windows"))
    return found


def _kept(at_text: int, at_spans: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, runs = [], [], [], []
            for text, ranges in zip(text_bytes(batch.column(at_text)), repeats.span_arrays(batch.column(at_spans))):
                sizes.append(len(text))
                mask = covered(len(text), *ranges) if ranges else np.zeros(len(text), bool)
                gone.append(int(mask.sum()))
                runs.append(int((mask & ~np.append(False, mask[:-1])).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes() if gone[-1] else text)
            others = [i for i in range(batch.num_columns) if i != at_spans]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in others), pa.array(kept, pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (sizes, gone, runs))],
                names=[*(batch.schema.names[i] for i in others), "kept_bytes", "n_bytes", "n_removed", "n_spans"])
    return cut


def remove_repeated_strings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every row of ``docs`` with the bytes of its text that do not repeat, in ``kept_bytes``.

    A cut may fall inside a character, so the result is binary.  Adds n_bytes, n_removed and n_spans
    (runs removed), replacing columns of these names.  A NULL text is empty.  Rows without an
    id, and texts under ``window`` bytes, stay whole.  Rows that share an id are not compared.
    """
    base = docs.drop("kept_bytes", "n_bytes", "n_removed", "n_spans")
    joined = repeats.with_spans(base, repeated_strings(base, window))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields),
                        "kept_bytes binary, n_bytes long, n_removed long, n_spans long"])
    return joined.mapInArrow(_kept(joined.columns.index("text"), joined.columns.index("_spans")), schema)


def string_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a SHA-256 of the bytes kept."""
    return (remove_repeated_strings(docs.select("doc_id", "text"), window)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")))
