"""Every corpus operator against a brute-force version or an exact round trip on small made-up rows."""

import hashlib
import math
import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm import near_dedup
from mercato.llm.contamination import find_items
from mercato.llm.exact_dedup import drop_exact_copies, exact_duplicates
from mercato.llm.language_model import CountFilter, score_texts
from mercato.llm.near_dedup import link_sets, near_duplicates, signatures
from mercato.llm.packing import encode_pieces, pack_sequences
from mercato.llm.personal_data import find_personal_data, luhn, pattern_spans, train_tagger
from mercato.llm.quality import grades, train_grades
from mercato.llm.repeats import remove_repeats
from mercato.llm.storage import Workspace
from mercato.llm.token_counts import count_tokens
from mercato.llm.url_filter import ALLOW, BLOCK, Rule, _absolute, judge_urls
from tests.llm.texts import LOWER, WORD, frame, made_up_rows, words

ROWS = made_up_rows()
TEXTS = {row[0]: row[1] or "" for row in ROWS}


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("chunk, overlap", [(32768, 512), (300, 5)])
def test_token_counts_equal_the_library(spark, chunk, overlap):
    path, library = tokenizer("byte_bpe_50k.json")
    rows = count_tokens(frame(spark), path, chunk_chars=chunk, overlap_chars=overlap).collect()
    want = {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in TEXTS.items()}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == want and len(rows) == len(want)


def test_special_string_across_a_chunk_end(spark):
    path, library = tokenizer("byte_bpe_50k.json")
    texts = [("word " * 7000)[:32766 - i] + "d" + "\n" * 508 + "<|endoftext|>next" + " next" * 400 for i in range(0, 16, 3)]
    rows = count_tokens(frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), path).collect()
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == want


@pytest.mark.parametrize("size", [64, 2048])
def test_packed_pieces_restore_every_document(spark, size):
    path, library = tokenizer("word_bpe_49k.json")
    with Workspace(spark, "test-packing") as work:
        pieces = work.store(encode_pieces(frame(spark), path, size))
        rows = pack_sequences(pieces, size).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and len(r["ids"]) == 4 * r["length"]
        ids[r["doc_id"]] += struct.unpack(f"<{r['length']}I", r["ids"])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in TEXTS.items()}
    for place in places.values():
        ends = np.cumsum([length for _, length in sorted(place)])
        assert [offset for offset, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(places) <= 1.2 * sum(map(len, ids.values())) / size + 1


def test_repeats_equal_brute_force(spark):
    first, want = {}, {}
    for i, text in sorted(TEXTS.items()):
        own = WORD.findall(text)
        gone = set()
        for j in range(len(own) - 12):
            if first.setdefault(tuple(own[j:j + 13]), i) < i:
                gone.update(range(j, j + 13))
        want[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    rows = remove_repeats(frame(spark)).collect()
    got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["repeats"]), r["text"]) for r in rows}
    assert got == want and any(n for _, n, _ in want.values())


def test_exact_copies(spark):
    rows = exact_duplicates(frame(spark)).collect()
    groups = defaultdict(list)
    for i, text in TEXTS.items():
        groups[text].append(i)
    for r in rows:
        own = groups[TEXTS[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(own), len(own), r["doc_id"] == max(own))
        assert r["text_sha256"] == hashlib.sha256(TEXTS[r["doc_id"]].encode()).hexdigest()
    kept = drop_exact_copies(frame(spark))
    assert kept.columns == frame(spark).columns and kept.count() == len(groups)


def shingles(text: str) -> set:
    own = WORD.findall(text.translate(LOWER))
    return {tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_equal_brute_force(spark):
    sets = {i: shingles(t) for i, t in TEXTS.items()}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    rows = near_duplicates(frame(spark), percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_between_groups_of_copies(spark, monkeypatch):
    """Of chains of small changes, links of every kind are found, also in lists that are cut into parts."""
    monkeypatch.setattr(near_dedup, "LIST_PART", 7)
    rows = []
    for family in range(6):
        text = words(150, 100 + family)
        for step in range(30):
            text = list(text)
            if step % 3:
                text[(step * 37) % 150] = f"w{family}x{step}"
            rows.append((len(rows), " ".join(text), None, None, None))
    sets = [shingles(row[1]) for row in rows]
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(frame(spark, rows), percent=85).collect()}
    assert found == dict(enumerate(label)) and 6 <= len(set(label)) < 60


def test_set_links_connect_what_pairs_connect():
    rng = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(100) > 0.1 * (i % 4)], rng.integers(1000, 9000, i % 7).astype(np.uint64)]))
            for i in range(40)]
    near = [(i, j) for i in range(40) for j in range(i)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]

    def groups(pairs):
        label = list(range(40))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i in range(40) if label[i] == x) for x in label}

    links = link_sets(sets, signatures(sets), 80)
    assert groups(links) == groups(near) and len(links) < 40 and set(map(frozenset, links)) <= set(map(frozenset, near))


def test_grades_on_held_out_rows(spark):
    # Made-up grades: bad words give grade 0, runs of symbols grade 1.
    rows = []
    for i in range(600):
        text = ["good", "plain", "text", f"w{i}", f"v{i % 50}"] * 4
        text = [*text, "awful"] if i % 3 == 0 else [w + "$$$" for w in text] if i % 3 == 1 else text
        rows.append((i, " ".join(text), None, i % 3, None))
    docs = frame(spark, rows)
    labels = docs.select("doc_id", F.col("row").alias("rating")).where("doc_id % 2 = 0")
    model = train_grades(docs, labels, F.col("rating"))
    scored = docs.where("doc_id % 2 = 1").select("row", grades(model, F.col("text"))["p_best"].alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["row"] == 2) for r in scored]) > 0.97
    assert frame(spark).select(grades(model, F.col("text"))["expected_grade"].alias("g")).where("g between 0 and 2").count() == len(ROWS)
    assert train_grades(docs, labels.limit(0), F.col("rating")).thresholds.shape == (1,)


def test_urls_follow_rules_and_aliases(spark):
    rules = (Rule(ALLOW, "org", "/"), Rule(BLOCK, "bad.org", "/x"), Rule(BLOCK, "shop.com", "/de/"))
    pages = [(1, "http://www.bad.org/x1", ""), (2, "https://BAD.org/y", None), (3, None, None), (4, "no scheme", ""),
             (5, "http://alias.net/a", '<link rel="canonical" href="http://shop.com/de/1">'), (6, "http://shop.com/de/1", ""),
             (7, "http://free.net/", ""), (7, "http://free.net/", "")]
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    got = Counter((r["page_id"], r["host"], r["rule"], r["verdict"]) for r in rows)
    assert got == Counter([(1, "www.bad.org", "bad.org/x", BLOCK), (2, "bad.org", "org/", ALLOW), (3, "", None, ALLOW),
                           (4, "", None, ALLOW), (5, "alias.net", None, BLOCK), (6, "shop.com", "shop.com/de/", BLOCK),
                           (7, "free.net", None, ALLOW), (7, "free.net", None, ALLOW)])


@pytest.mark.parametrize("link, target", [
    ("new.html", "http://shop.com/de/new.html"), ("../de/./new.html?a=1", "http://shop.com/de/new.html?a=1"),
    ("?a=1&amp;b=2", "http://shop.com/de/old.html?a=1&b=2"), ("/de/x?a=1&amp;b=2", "http://shop.com/de/x?a=1&b=2")])
def test_relative_links_make_aliases(spark, link, target):
    pages = [(1, "http://shop.com/de/old.html", f'<link rel="canonical" href="{link}">'), (2, target, "")]
    rules = (Rule(BLOCK, "shop.com", "/de/old.html"),)
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {1: BLOCK, 2: BLOCK}
    resolved = spark.createDataFrame([(link, pages[0][1])], "link string, url string").select(_absolute(F.col("link"), F.col("url")))
    assert resolved.first()[0] == target


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "Mail a.b@mail.example.com, ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    assert [(kind, text[a:b]) for kind, a, b in pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert pattern_spans("9" * 200_000 + "a" * 200_000 + "@") == []
    docs = frame(spark, [*ROWS, (900, text, None, None, None), (901, "é " * 40 + text, None, None, None)])
    tagger = train_tagger(docs)
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["spans"] if not s["learnt"]]
             for r in find_personal_data(docs, tagger).collect()}
    assert len(found) == len(ROWS) + 2 and not any(found[i] for i in TEXTS)
    assert found[901] == [(kind, start + 80) for kind, start in found[900]] and len(found[900]) == 4


def test_items_side_by_side_are_found(spark):
    # All addresses and numbers are made up for the test.
    rng = np.random.default_rng(4)

    def card() -> str:
        digits = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(digits + str(d) for d in range(10) if luhn(digits + str(d)))

    def phone() -> str:
        return f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"

    def ip() -> str:
        return ".".join(map(str, rng.integers(1, 255, 4)))

    def text(*items: str) -> str:
        return " ".join([*words(12, int(rng.integers(1 << 30))), *items, *words(12, int(rng.integers(1 << 30)))])

    known = [(i, text((card, phone, ip)[i % 3]()), None, None, None) for i in range(300)]
    tagger = train_tagger(frame(spark, known))
    pairs = [(card(), card()) if i % 2 else (phone(), ip()) for i in range(40)]
    docs = {i: text(*pair) for i, pair in enumerate(pairs)}
    rows = find_personal_data(frame(spark, [(i, t, None, None, None) for i, t in docs.items()]), tagger).collect()
    found = {r["doc_id"]: {docs[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]} for r in rows}
    assert sum(found[i] == set(pair) for i, pair in enumerate(pairs)) >= 36
    # No pattern matches the cards, or the phone number before an address.
    assert all(len(pattern_spans(t)) < 2 for t in docs.values())


def test_tagger_gradient_agrees_with_differences():
    from mercato.llm.tagger import Tagger
    tagger, rng = Tagger(3), np.random.default_rng(0)
    tagger.values = {name: value.astype(np.float64) for name, value in tagger.values.items()}
    windows, labels = rng.integers(0, 9, (4, 7)), rng.integers(0, 3, (4, 7))

    def loss() -> float:
        right, left = tagger._read(windows, "right")[0], tagger._read(windows[:, ::-1], "left")[0]
        scores = np.concatenate([right, left[:, ::-1]], axis=2) @ tagger.values["out"] + tagger.values["bias"]
        path = np.take_along_axis(scores, labels[:, :, None], 2).sum((1, 2))
        path += tagger.values["transitions"][labels[:, :-1], labels[:, 1:]].sum(1)
        return float((tagger._chain(scores)[2] - path).mean())

    for name, slope in tagger._gradient(windows, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        tagger.values[name][at] += 1e-3
        up = loss()
        tagger.values[name][at] -= 2e-3
        assert math.isclose((up - loss()) / 2e-3, slope[at], rel_tol=2e-2, abs_tol=1e-4), name
        tagger.values[name][at] += 1e-3


def test_scores_rest_on_exact_word_counts(spark):
    held = {i: zlib.crc32(str(i).encode()) % 3 == 0 for i in TEXTS}
    rows = score_texts(frame(spark), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0).collect()
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    assert len(rows) == len(TEXTS)
    # The texts share passages, which the bigrams know.
    assert sum(r["score"] for r in rows if r["doc_id"] < 30) > sum(r["base_score"] for r in rows if r["doc_id"] < 30)


@pytest.mark.parametrize("size", [0, 10, 1000, 300_000])
def test_count_filter_keeps_every_entry_at_any_size(size):
    rng = np.random.default_rng(size)
    grams, counts = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64), rng.integers(1, 9, size)
    levels = CountFilter.build(grams[:size], counts).levels(grams)
    assert (levels[:size] >= np.floor(np.log2(counts)) + 1).all()
    # A few questions get a wrong yes, as many in a large filter as in a small one.
    assert (levels[:size] > np.floor(np.log2(counts)) + 1).sum() + (levels[size:] > 0).sum() <= 0.03 * 2 * size + 3


def test_items_inside_documents_equal_brute_force(spark):
    long = WORD.findall(TEXTS[30])
    items = [(1, " ".join(long[7000:7030]).replace("a", "A")), (2, " ".join(long[100:130] + ["other"] * 30)), (3, None), (4, "one"),
             (5, " ".join(WORD.findall(TEXTS[5])[10:25])), (5, " ".join(WORD.findall(TEXTS[5])[10:25])), (6, "")]
    rows = find_items(frame(spark), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = Counter((i, j) for i, t in TEXTS.items() for j, item in items
                   if shingles(item or "") and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item)))
    assert Counter((r["doc_id"], r["item_id"]) for r in rows) == want and want[(30, 1)] == 1


def test_short_items_inside_longer_documents(spark):
    texts = ["we saw a Red fox run by the old mill", "red fox", "fox red", "a red", "fox by the red fox", None]
    items = ["red fox", "Fox", "a red fox run", "by the red fox x", "red fox", "mill red"]
    rows = find_items(frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]),
                      spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    want = Counter((i, j, 1.0) for i, t in enumerate(texts) for j, item in enumerate(items)
                   if t and f" {item.lower()} " in f" {t.lower()} ")
    assert Counter((r["doc_id"], r["item_id"], r["containment"]) for r in rows) == want and len(want) == 11


def test_empty_tables(spark):
    empty = frame(spark, [])
    path, _ = tokenizer("word_bpe_49k.json")
    with Workspace(spark, "test-empty") as work:
        packed = pack_sequences(work.store(encode_pieces(empty, path))).count()
    found = [count_tokens(empty, path), remove_repeats(empty), exact_duplicates(empty), near_duplicates(empty),
             find_personal_data(empty, train_tagger(empty)), score_texts(empty, F.lit(False)),
             find_items(empty, empty, item_col="doc_id"), find_items(frame(spark), empty, item_col="doc_id")]
    assert packed == 0 and [df.count() for df in found] == [0] * len(found)


def test_rows_without_an_id(spark):
    docs = frame(spark, [(None, TEXTS[5], None, 1, 1), (None, None, None, 1, 1), (7, TEXTS[5], None, 1, 1), (7, TEXTS[5], None, 1, 1)])
    near = near_duplicates(docs).collect()
    assert len(near) == 4 and all(r["kept"] for r in near)
    assert sorted(len(r["repeats"]) for r in remove_repeats(docs).collect()) == [0, 0, 0, 1]
    assert score_texts(docs, F.lit(None).cast("boolean")).count() == exact_duplicates(docs).count() == 4
