"""Corpus operators against plain-Python computations of the same results.

All texts here are made up for the tests, with odd rows among them: missing and blank
texts, repeated rows, very long texts and columns whose names clash with results.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (
    byte_dedup,
    components,
    decontamination,
    html_text,
    mixing,
    near_dedup,
    quality_rules,
    recurrent_lm,
    repeats,
    substring_dedup,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, source string, n_words string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


WORDS = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu", "né") for b in ("n", "l", "ra", "to", "ß")] + ["the", "of."]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (400, 120, 90, 300)]
    texts = [None, "", " \t\n", "one", *base, base[0], base[1] + " more", prose(rng, 30) + " " + base[0][:900],
             base[3].replace("the", "a", 1), "ab " * 4000, base[2].upper(), "x" * 300, prose(rng, 5000)]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    return [(i * 3, t, (None, "a", "b", "c")[i % 4], "clash") for i, t in enumerate(texts)] + [(0, None, "a", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def removed(parts, window):
    """Mask of the parts of each text covered by windows that a smaller id has too."""
    first, masks = {}, {}
    for i, own in sorted(parts.items()):
        mask = np.zeros(len(own), bool)
        for k in range(len(own) - window + 1):
            if first.setdefault(tuple(own[k:k + window]), i) != i:
                mask[k:k + window] = True
        masks[i] = mask
    return masks


def test_difference_cover_gives_every_shift():
    for period in (1, 2, 7, 31, 62):
        cover = substring_dedup.difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages(docs, rows, nothing):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    masks = removed(words, 50)
    got = {r.doc_id: r for r in substring_dedup.passage_report(docs).collect()}
    for i, own in words.items():
        kept = b" ".join(w for w, gone in zip(own, masks[i]) if not gone)
        assert (got[i].n_words, got[i].n_removed) == (len(own), masks[i].sum())
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    cleaned = substring_dedup.remove_repeated_passages(docs)
    assert cleaned.count() == len(rows) and dict(cleaned.dtypes)["n_words"] == "bigint"
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_repeated_strings(docs, rows, nothing):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    masks = removed(data, 50)
    got = {r.doc_id: r for r in byte_dedup.string_report(docs).collect()}
    for i, own in data.items():
        kept = bytes(b for b, gone in zip(own, masks[i]) if not gone)
        assert (got[i].n_bytes, got[i].n_removed) == (len(own), masks[i].sum())
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert byte_dedup.string_report(nothing).count() == 0


def test_each_round_compares_its_share_of_the_windows():
    text, window = prose(random.Random(3), 400), 50
    spans = pa.array([[{"start": 0, "end": len(text.encode())}]], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([2]), pa.array([text]), spans], ["doc_id", "text_key", "text", "spans"])

    def starts(share, shares):
        found = byte_dedup._open_windows(window, share, shares)(iter([batch]))
        return sorted(x for part in found for x in part.column("start").to_pylist())

    every, halves = starts(0, 1), [starts(i, 2) for i in (0, 1)]
    assert every == sorted(halves[0] + halves[1]) and max(map(len, halves)) < 0.6 * len(every)


def test_a_string_common_to_all_texts(spark):
    rng = random.Random(12)
    data = {i: f"{prose(rng, 12)} a phrase of more than fifty bytes that stands in every one of the texts {prose(rng, 12)}".encode() for i in range(1500)}
    data[1500] = data[3].decode()[5:].encode()
    table = spark.createDataFrame([(i, t.decode()) for i, t in data.items()], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in byte_dedup.string_report(table).collect()}
    assert got == {i: mask.sum() for i, mask in removed(data, 50).items()} and got[1500] > 100


def test_ranges_with_one_start_join_to_the_longest():
    doc, key = np.zeros(3, np.int64), np.zeros(3, np.int64)
    joined = repeats.merged(doc, key, np.array([0, 0, 0]), np.array([62, 50, 51]))
    assert [x.tolist() for x in joined] == [[0], [0], [0], [62]]


def test_near_duplicates(docs, rows, nothing):
    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    sets = {i: shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle=4).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(s), component[i]) for i, s in sets.items()}
    assert near_dedup.drop_near_duplicates(docs, shingle=4).columns == docs.columns
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_source_mix(docs, rows, nothing):
    got = mixing.sampled_copies(docs).collect()
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    assert len(got) == len(rows)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(sizes.values()))
    for r in got:
        assert r.source_size == sizes[r.source] and 0 <= r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, mixing.sampled_copies(docs.repartition(2)).collect()))
    assert mixing.mix_documents(nothing).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 990)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 3 * 10; the other 1970 words go two to one.
    assert got == pytest.approx({"a": 30, "b": 1970 * 2 / 3, "c": 1970 / 3})


def test_line_quality(docs, rows, nothing):
    got = {r.doc_id: r for r in quality_rules.line_report(docs).collect()}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        again = {k + j for k in range(len(own) - 7) if runs[tuple(own[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(own), sum(map(len, own)), len(again))
        assert got[i].base_failed == (len(own) < 20 or 100 * len(again) > 30 * len(own))
        assert not (got[i].kept and got[i].base_failed)
    assert quality_rules.clean_lines(nothing).count() == 0


def test_lines_decide_about_documents(spark):
    sentence = "A plain sentence of ten words that anybody could read here."
    other = "Another one with quite different words follows it on the next line."
    menu = "Home | News | Sport | Weather | Travel | Culture | Food"
    texts = ["\n".join([sentence, other, menu]), "\n".join([sentence, other, menu, menu + " |", menu * 2])]
    got = quality_rules.clean_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert [r.kept for r in sorted(got)] == [True, False]
    assert min(got).text == sentence + "\n" + other


def test_document_scores(docs, rows, nothing):
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if zlib.crc32(str(i).encode()) % 10
                     for w in [*(t or "").encode().lower().split(), b""])
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in recurrent_lm.document_scores(docs).collect()}
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), total)
        assert got[i].n_known == sum(w in counts for w in own)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert recurrent_lm.document_scores(nothing).count() == 0


def test_frequent_words_stay_within_their_bound(spark):
    counts = spark.createDataFrame([(i, 1 + i // 10) for i in range(1000)], "word long, n long")
    got = sorted(r.n for r in recurrent_lm._frequent(counts, 300).collect())
    assert 200 < len(got) <= 300 and got[0] == 101 - len(got) // 10
    assert recurrent_lm._frequent(counts, 5000).count() == 1000 and recurrent_lm._frequent(counts, 3).count() == 0


def test_training_windows_cover_whole_texts():
    lexicon = {recurrent_lm._hash(w): k for k, w in enumerate(WORDS)}
    rng = random.Random(6)
    end = recurrent_lm.OWN_CLASSES + recurrent_lm.END
    for n in (0, 1, 30, 31, 32, 700):
        words = [rng.choice(WORDS) for _ in range(n)]
        batch = pa.RecordBatch.from_arrays([pa.array([" ".join(words)])], names=["text"])
        (made,) = recurrent_lm._windows({}, lexicon)([batch])
        predicted = [k for w in made.column(0).to_pylist() for k in w[1:] if k != recurrent_lm.PAD]
        assert predicted == [*map(WORDS.index, words), end]


def test_network_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    network = recurrent_lm.GatedNetwork.start(np.ones(recurrent_lm.CLASSES))
    windows = rng.integers(0, recurrent_lm.CLASSES, (3, 6)).astype(np.uint8)

    def loss(weights):
        other, h, total = recurrent_lm.GatedNetwork(weights), np.zeros((3, recurrent_lm.HIDDEN), np.float32), 0.0
        for t in range(5):
            h, _ = other.step(windows[:, t], h)
            total -= float(other.log_probabilities(h)[np.arange(3), windows[:, t + 1]].sum())
        return total / 15

    gradient = network.gradient(windows)
    for i in np.argsort(-abs(gradient))[[0, 40, 300]]:
        step = np.zeros_like(network.flat)
        step[i] = 0.01
        assert (loss(network.flat + step) - loss(network.flat - step)) / 0.02 == pytest.approx(gradient[i], abs=2e-3)


def test_documents_are_scored_side_by_side(monkeypatch):
    steps, step = [], recurrent_lm.GatedNetwork.step
    monkeypatch.setattr(recurrent_lm.GatedNetwork, "step", lambda *a: steps.append(1) or step(*a))
    weights = recurrent_lm.GatedNetwork.start(np.ones(recurrent_lm.CLASSES)).flat
    score = recurrent_lm._document_scores({recurrent_lm.END_WORD: 1}, {}, weights, np.ones(recurrent_lm.CLASSES))
    texts = [" ".join(WORDS[:1 + i % 9]) for i in range(2000)]
    (together,) = score([pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], names=["doc_id", "text"])])
    # One step begins the texts, and one follows each token of the longest.
    assert len(steps) == 1 + 10
    for i in (0, 8, 1999):
        (alone,) = score([pa.RecordBatch.from_arrays([pa.array([i]), pa.array([texts[i]])], names=["doc_id", "text"])])
        assert alone["score"][0].as_py() == pytest.approx(together["score"][i].as_py(), abs=1e-4)
        assert alone["rest"][0] == together["rest"][i] and len(alone["rest"][0]) == 1 + i % 9


def test_padding_teaches_the_network_nothing():
    network = recurrent_lm.GatedNetwork.start(np.ones(recurrent_lm.CLASSES))
    short = np.frombuffer(bytes([95, 3, 4, 95]), np.uint8).reshape(1, -1)
    padded = np.frombuffer(bytes([95, 3, 4, 95, *[recurrent_lm.PAD] * 5]), np.uint8).reshape(1, -1)
    assert network.gradient(padded) == pytest.approx(network.gradient(short), abs=1e-6)


def test_toxicity_on_held_out_rows(spark, nothing):
    rng = random.Random(8)
    # Made-up insults mark the toxic half.
    texts = [(i, prose(rng, 60) + (" you vile grotty " + rng.choice(["oaf", "lout"]) if i % 2 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (1001, None), (1002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int")
    got = [r for r in toxicity.toxicity_report(docs, labels).collect() if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 0.95 * len(got) > 50
    assert toxicity.toxicity_report(nothing, labels).count() == 0


def test_rare_toxic_words_among_a_large_vocabulary(spark):
    rng = random.Random(9)

    def word():
        return "".join(rng.choice("abcdefghijklm") for _ in range(8))
    # Made-up insults of one stem with ever new endings; every text has many words of its own.
    texts = [(i, " ".join([prose(rng, 150), *(word() for _ in range(100)), *(["grotl" + word()] if i % 8 == 0 else [])]))
             for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i, _ in texts], "doc_id long, toxic int")
    report = toxicity.toxicity_report(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    held = [r for r in report.collect() if r.held_out]
    assert len(held) > 100 and all(r.predicted == (r.doc_id % 8 == 0) for r in held)


def test_every_toxic_passage_is_found():
    # Made-up insults: each stands alone early on, then all of them together, twice.
    insults = [b"vile", b"grotty", b"oaf", b"lout"]
    model = toxicity.ToxicityModel(dict.fromkeys(insults, 3.0), -0.1, 0.6)
    early = [t for w in insults for t in (w, *[b"so"] * 200)]
    tokens = early + insults + [b"so"] * 500 + insults
    found, strength = toxicity._evidence(tokens, toxicity._Scores(model.words), model)
    assert [s[:2] for s in found] == [(len(early), len(early) + 4), (len(tokens) - 4, len(tokens))]
    once = toxicity._evidence([b"so"] * (len(tokens) - 4) + insults, toxicity._Scores(model.words), model)
    assert strength == pytest.approx(once[1]) and strength > 0


def test_segments_cannot_be_extended():
    at, scores = np.array([2, 3, 30, 31]), np.array([2.0, 3.0, 4.0, 1.0])
    assert toxicity.segments(at, scores, -1.0) == [(2, 4, 5.0), (30, 32, 5.0)]
    assert [s[:2] for s in toxicity.segments(at, scores, -0.1)] == [(2, 32)]


def test_benchmark_items_in_documents(spark, nothing):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate((15, 30, 57, 3))]
    long = prose(rng, 3000)
    texts = [(1, long), (2, long[:7000] + " " + items[1][1].upper() + " " + long[7000:]), (3, items[2][1]), (4, None),
             (5, items[0][1][:20])]
    docs, benchmark = (spark.createDataFrame(x, f"{k} long, text string") for x, k in ((texts, "doc_id"), (items, "item_id")))
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert {(2, 1), (3, 2)} <= got and not {d for d, _ in got} & {4, 5}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.drop_contaminated(nothing, benchmark).count() == 0


def test_article_text(spark):
    page = ('<html><head><title>T</title></head><body><nav>Menu</nav><article><h1>A &amp; B</h1><div class="ad">Buy</div>'
            '<p>One <b>bo</b>ld\n  line<p>2 < 3</p><section id="comments">Nice!</section></article><footer>F')
    # Pages without an article: the greeting is the same on all of one host, the story is not.
    plain = [(i, "http://h.example/", f"<div class=a>Welcome</div><div class=b>Story {i}</div>") for i in range(5)]
    pages = spark.createDataFrame([*plain, (9, None, page), (10, "x", None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.text_report(pages).collect()}
    assert got == {i: f"Story {i}" for i in range(5)} | {9: "A & B\nOne bold line\n2 < 3", 10: ""}


@pytest.mark.parametrize("name, kept", [
    ("has-sidebar", True), ("elementor-widget-container", True), ("post comments-open", True), ("story", True),
    ("left-sidebar", False), ("comment-list", False), ("nav-primary", False), ("box ad", False), ("cookie_notice", False)])
def test_names_of_page_furniture(name, kept):
    found = [text for *_, text in html_text.blocks(f'<body><div class="{name}"><p>The story.</p></div></body>')]
    assert found == ["The story."] * kept


def test_articles_are_judged_like_the_rest_of_a_page(spark):
    # Made-up pages: the story stands beside an article that is a teaser, or below a notice inside the article.
    beside = "<article>Read our guide</article><div class=b>Story {}</div>"
    below = "<article><div class=k>All rights reserved</div><p>Story {}</article>"
    pages = [(10 * k + i, f"http://h{k}.example/", page.format(i)) for k, page in enumerate((beside, below)) for i in range(5)]
    pages.append((99, "http://alone.example/", beside.format(99)))
    got = {r.page_id: r.text for r in html_text.text_report(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i % 10}" for i in got if i < 99} | {99: "Read our guide\nStory 99"}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div class=a>Welcome</div><div class=b>Story {}</div>"
    # Made-up pages: many copies of one, some with another advert, and four others of the same host.
    copies = [page.format(0) + f"<div class=ad>Buy {i % 3}</div>" for i in range(40)]
    pages = [(i, "http://h.example/", html) for i, html in enumerate(copies + [page.format(i) for i in range(1, 5)])]
    got = {r.page_id: r.text for r in html_text.text_report(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {max(0, i - 39)}" for i in range(44)}


def test_archives_round_trip(spark, scratch):
    # A payload that holds a whole record of its own.
    trap = "x" * 99 + "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 1\r\n\r\na\r\n\r\né"
    rows = [(1, "http://a/", trap), (2, None, trap), (3, "b\r\nX: y", None), (4, "", "short"), (5, "", "short"), (6, "", trap)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, f"{scratch}/archives")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_report(spark, f"{scratch}/archives").collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        refers = 1 if i in (2, 6) else None
        assert got[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers)
