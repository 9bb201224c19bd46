"""Removal of word passages that an earlier document already has.

A passage is a window of consecutive words.  Hashing every window of a corpus
would shuffle a row per word.  Instead a *difference cover* picks the places
to hash: a set of residues modulo a period such that any two places of two
texts, moved on by the same small step, both fall on picked residues.  So any
two equal windows contain an equal, equally placed anchor, and it is enough
to look further where anchors repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.llm import repeats
from ledgerlens.llm.fingerprints import (
    Powers,
    Rolling,
    WordHashes,
    covered,
    mix,
    text_bytes,
)
from ledgerlens.llm.tables import stored, words_joined

#: Words hashed together; bounds a task's memory whatever the texts' lengths.
CHUNK_WORDS = 500_000


def difference_cover(period: int) -> np.ndarray:
    """Residues whose differences give every number modulo ``period``.

    Chosen greedily: each step adds the residue that covers most of the
    differences still missing.  The size is near the square root of the period.
    """
    cover, missing = [0], set(range(1, period))
    while missing:
        def gain(x: int) -> int:
            return len({d % period for c in cover for d in (x - c, c - x)} & missing)
        best = max(range(1, period), key=gain)
        missing -= {d % period for c in cover for d in (best - c, c - best)}
        cover.append(best)
    return np.array(sorted(cover))


def cover_period(window: int) -> int:
    """Period that leaves anchors of about two fifths of the window."""
    return max(1, window * 31 // 50)


def _word_chunks(batches: Iterator[pa.RecordBatch], window: int):
    """Documents of at least one window, many at a time: word hashes, the documents'
    ids and keys, and each one's first word, and any further column's values."""
    table, rows, words = WordHashes(), [], []
    starts, held = [], 0
    for batch in batches:
        rest = batch.column(3) if batch.num_columns > 3 else None
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for i, text in enumerate(text_bytes(batch.column(2))):
            own = text.split()
            if len(own) < window:
                continue
            rows.append((ids[i], keys[i], rest[i].as_py() if rest is not None else None))
            words.append(table.of(own))
            starts.append(held)
            held += len(own)
            if held >= CHUNK_WORDS:
                yield np.concatenate(words), rows, np.array(starts)
                rows, words, starts, held = [], [], [], 0
    if rows:
        yield np.concatenate(words), rows, np.array(starts)


def _anchor_places(window: int):
    period = cover_period(window)
    size = window - period + 1
    reach = window - size
    picked = np.zeros(period, bool)
    picked[difference_cover(period)] = True

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, found = Powers(), repeats.Places()
        for hashes, rows, starts in _word_chunks(batches, window):
            lengths = np.diff(np.append(starts, len(hashes)))
            begin, end = np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)
            at = np.arange(len(hashes))
            at = at[picked[(at - begin) % period] & (at + size <= end)]
            begin, end = begin[at], end[at]
            rolling = Rolling(hashes, powers)
            left, right = np.maximum(begin, at - reach), np.minimum(end, at + window)
            doc = np.searchsorted(starts, at, "right") - 1
            ids, keys = (np.array([r[i] for r in rows], np.int64)[doc] for i in (0, 1))
            context = rolling.of(left, right) ^ mix((at - left).astype(np.uint64) + np.uint64(1))
            yield from found.add(rolling.of(at, at + size), context, ids, keys,
                                 left - begin, right - begin)
        yield from found.flush()

    return places


def _window_places(window: int):
    """Whole windows inside the open contexts of each document."""
    size = window - cover_period(window) + 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, found = Powers(), repeats.Places()
        for hashes, rows, starts in _word_chunks(batches, window):
            lengths = np.diff(np.append(starts, len(hashes)))
            rolling = Rolling(hashes, powers)
            for (doc, key, spans), start, length in zip(rows, starts, lengths):
                # A window lies inside a context if it starts window - 1 words before its end.
                s = np.array([(x["start"], x["end"] - window + 1) for x in spans])
                at = np.flatnonzero(covered(length, s[:, 0], s[:, 1])) + start
                same = np.full(len(at), 1, np.int64)
                yield from found.add(rolling.of(at, at + size), rolling.of(at, at + window),
                                     same * doc, same * key, at - start, at - start + window)
        yield from found.flush()

    return places


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges (``start``, ``end``) per text that repeat from a smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``.  A range is covered by windows of
    ``window`` words that also start in a document with a smaller id, judged
    on the texts as given.  Returns doc_id, text_key (hash of the text),
    start and end; ranges may overlap.
    """
    texts = repeats.identified(docs)
    anchors = texts.mapInArrow(_anchor_places(window), repeats.PLACES_DDL)
    judged = stored(repeats.judged_anchors(anchors), "passage-anchors")
    open_places = repeats.by_document(judged.where("NOT settled"))
    windows = (texts.join(open_places, ["doc_id", "text_key"])
               .select("doc_id", "text_key", "text", "spans")
               .mapInArrow(_window_places(window), repeats.PLACES_DDL))
    found = stored(repeats.judged_windows(windows), "passage-windows")
    return judged.where("settled").drop("settled", "anchor").unionByName(found)


def _without_words(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the masked words and the space that follows each."""
    pieces = re.split(rb"([\x20\x09-\x0D]+)", text)
    lead = pieces[0] == b""
    words = pieces[2 if lead else 0::2]
    spaces = pieces[3 if lead else 1::2] + [b""]
    kept = (w + s for w, s, g in zip(words, spaces, gone) if not g)
    return (pieces[1] if lead and len(pieces) > 1 else b"") + b"".join(kept)


def _cleaned(schema: pa.Schema):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts, n_words, n_removed = [], [], []
                column = part.column(part.schema.get_field_index("text"))
                spans = repeats.span_arrays(part.column(part.schema.get_field_index("_spans")))
                for known, text, ranges in zip(column.is_valid(), text_bytes(column), spans):
                    n = len(text.split())
                    gone = 0
                    if ranges:
                        mask = covered(n, ranges[0], np.minimum(ranges[1], n))
                        gone = int(mask.sum())
                        text = _without_words(text, mask)
                    texts.append(text.decode() if known.as_py() else None)
                    n_words.append(n)
                    n_removed.append(gone)
                made = {"text": pa.array(texts, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                        "n_removed": pa.array(n_removed, pa.int64())}
                yield pa.RecordBatch.from_arrays(
                    [made[f.name] if f.name in made else part.column(part.schema.get_field_index(f.name))
                     for f in schema], names=schema.names)
    return clean


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every row of ``docs`` with its repeated passages cut out of ``text``.

    The first document (smallest ``doc_id``) with a passage keeps it.  White
    space around kept words stays as it was.  Adds n_words (words before) and
    n_removed, replacing columns of those names.

    Rows without an id or a text come back unchanged (0 words for a NULL
    text), as do texts shorter than a window.  Rows that repeat an id are
    never compared with each other.  An empty table gives an empty table.
    """
    counts = ("n_words", "n_removed")
    base = docs.drop(*counts)
    fields = base.schema.fields + [StructField(c, LongType()) for c in counts]
    fields = [StructField("text", StringType()) if f.name == "text" else f for f in fields]
    schema = StructType(fields)
    joined = repeats.with_spans(base, repeated_passages(base, window))
    names = pa.schema([(f.name, pa.null()) for f in fields])
    return joined.mapInArrow(_cleaned(names), schema)


def passage_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: words, removed words and a SHA-256 of the kept words joined by one space."""
    cleaned = remove_repeated_passages(docs.select("doc_id", "text"), window)
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(words_joined(F.col("text")), 256).alias("kept_sha256"))
