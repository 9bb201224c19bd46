"""Hash trees, sequence packing and word-use divergence against plain-Python versions.

All texts here are made up for the tests, odd rows among them.
"""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerlens.llm import divergence, merkle, packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, item string"
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["The", "the", "né", "ÉTÉ", "don't", "x1y", "a", "Über-maß", "10,000", "end.", "日本語", "<|endoftext|>",
             "café", "ΣΑΣ", "mid space", *(f"{a}{b}" for a in "bdg" for b in ("en", "or", "alt"))]
    texts = [None, "", " \t\n", "one", "A" * 3000, " ".join(rng.choices(words, k=9000))]
    texts += [" ".join(rng.choices(words, k=rng.choice((1, 5, 60, 400, 1200)))) for _ in range(120)]
    made = [(i, t, (None, "", "en", "de")[i % 4], (None, "", "web", "books", "Ärzte")[i % 5], i * 7, "clash", "clash")
            for i, t in enumerate(texts)]
    return made + [made[9], (9, "same id", *made[9][2:]), (None, "No id", "en", "web", None, "", ""), (None, None, None, None, None, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


def digest(text):
    return sha256(text.encode()).hexdigest()


def hash_tree(nodes):
    """Root of the nodes, and for each the digests left and right of it on every level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            low = i - i % 8
            path.append(("".join(nodes[low:i]), "".join(nodes[i + 1:low + 8])))
        at = [i // 8 for i in at]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected_proofs(rows):
    def leaf(*values):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        altered = text if text is None or doc_id is None or zlib.crc32(str(doc_id).encode()) % 3 else text.translate(CAPITALS)
        groups[lang].append((doc_id, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, altered)))
    trees = []
    for lang in sorted(groups, key=lambda v: (v is not None, (v or "").encode())):
        own = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *hash_tree([r[1] for r in own])))
    root, above = hash_tree([t[1] for t in trees])
    for (own, subroot, paths), upper in zip(trees, above):
        for (doc_id, first, found), path in zip(own, paths):
            for left, right in path + upper:
                found = digest(left + found + right)
            yield doc_id, first, subroot, root, digest("".join(a + b for a, b in path + upper)), found, found == root


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_plain_hash_tree(docs, rows, levels):
    # With one level a subtree has eight leaves, so that few rows need several layers of subtrees.
    got = [tuple(r) for r in merkle.manifest_report(docs, levels).collect()]
    assert in_order(got) == in_order(expected_proofs(rows))
    assert {r[6] for r in got} == {True, False}


def test_subtree_addresses_are_a_permutation():
    for levels in range(1, 6):
        places = np.concatenate(merkle.addresses(levels))
        assert sorted(places) == list(range(len(places)))
    # Three levels: the root alone, then eight subtrees of a node with its eight children.
    assert list(merkle.addresses(3)[1][:3]) == [1, 10, 19] and list(merkle.addresses(3)[2][:9]) == [*range(2, 10), 11]


@pytest.fixture(scope="module")
def vocabulary():
    return packing.read_vocabulary()


def test_packed_pieces_hold_the_tokenizer_ids(docs, rows, vocabulary):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    got = [tuple(r) for r in packing.packing_report(docs, vocabulary).collect()]
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, i, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                 for i, at in enumerate(range(0, len(ids), 2048))]
    assert in_order(r[:5] for r in got) == in_order(want)
    check_sequences([r[5:] + (r[3],) for r in got], 2048)


def check_sequences(places, capacity):
    """Pieces of a sequence lie without gaps from 0; returns the number of sequences."""
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    return len(sequences)


def best_fit(sizes, capacity):
    """Sequences that best fit in falling order of size needs, one piece at a time."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        fitting = [g for g in gaps if g >= size]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - size)
    return len(gaps)


@pytest.mark.parametrize("low,high", [(1, 6), (30, 45), (1, 100), (100, 100), (51, 60)])
def test_packing_needs_few_sequences(spark, low, high):
    rng = random.Random(high)
    sizes = [rng.randint(low, high) for _ in range(400)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "item long, length int")
    got = packing.packed(pieces, 100).collect()
    assert sorted(r.item for r in got) == list(range(400))
    used = check_sequences([(r.sequence_id, r.offset, sizes[r.item]) for r in got], 100)
    assert used <= 1.05 * best_fit(sizes, 100)


def expected_divergence(rows, top):
    uses, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
        uses[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    for lang in seen.keys() | {lang for lang, _ in uses}:
        kept = [t for t, n in seen[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10 ** 9 * (count[t] + 1) // total for t in kept]

        own = {s: c for (of, s), c in uses.items() if of == lang}
        share, whole = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for source in own:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(share[source], share[s])), s.encode(), s) for s in own if s != source]
            terms = [(-((p - q) ** 2 // q), t.encode(), t) for t, p, q in zip(kept, share[source], whole) if own[source][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, name, -value, i + 1) for i, (value, _, name) in enumerate(found))


@pytest.mark.parametrize("slice_size", [20, 500_000])
def test_divergence_equals_sums_over_all_terms(docs, rows, monkeypatch, slice_size):
    monkeypatch.setattr(divergence, "SLICE", slice_size)
    got = [tuple(r) for r in divergence.divergence_report(docs, top_terms=5).collect()]
    assert sorted(got) == sorted(expected_divergence(rows, 5))


def test_shares_stay_exact_for_counts_beyond_64_bits():
    uses, total = np.array([0, 7 * 10 ** 12, 10 ** 13]), np.array([3 * 10 ** 13 + 1] * 3)
    assert list(divergence._share(uses, total)) == [1 + 10 ** 9 * (int(u) + 1) // int(t) for u, t in zip(uses, total)]


def test_empty_tables_give_no_rows(nothing, vocabulary):
    assert merkle.manifest_report(nothing).count() == 0
    assert packing.packing_report(nothing, vocabulary).count() == 0
    assert divergence.divergence_report(nothing).count() == 0
