"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import pickle
import random
import string
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import bpe, kdsearch, langid, lm, mixing, sharding, simhash, syncmers, windows, wrappers

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka lo mi ten ra".split(), "bb": "shu vig ort ble ndo".split()}


def prose(rng, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """200 texts in two invented languages, copies and near-copies, and odd rows."""
    rng = random.Random(4)
    texts = [(prose(rng, lang, rng.randint(60, 150)), lang) for lang in ("aa", "bb") for _ in range(80)]
    texts += [texts[0]] * 20 + [(texts[i][0] + " ortka", texts[i][1]) for i in range(15)]
    texts += [(None, None), ("", "aa"), (" \n ", None), ("12 34", "bb"), ("ka " * 30_000, "aa")]
    rows = [(i, t, lang, None if i % 11 == 0 else f"s{i % 3}", len(t or "")) for i, (t, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, *columns):
    return {r[0]: r[1] if len(columns) == 1 else tuple(r)[1:] for r in df.select(df.columns[0], *columns).collect()}


def test_shards_are_even_contiguous_and_complete(docs, nothing):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    small = [r for r in rows if r["size"] < 50_000]
    sizes = [sum(r["size"] for r in small if r["shard"] == s) for s in range(5)]
    assert sum(sizes) == sum(r["size"] for r in small)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    even = sharding.shard_documents(docs.where("n_chars < 5000"), 5).groupBy("shard").agg(F.sum("size")).collect()
    assert max(r[1] for r in even) - min(r[1] for r in even) < 3000
    assert sharding.shard_documents(nothing).count() == 0


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    ours = bpe.Tokenizer(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    parts = ["a", "th", "er", " ", "  ", "\n", "\t", "é", "ß", "中", "🙂", "0", "12", "'s", "'ll", "-", "====", "\x85", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = ours.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == text
    counts = by_id(bpe.encode_documents(docs, path, ids=True), "n_tokens", "token_ids")
    texts = by_id(docs, "text")
    assert all(counts[i][1] == library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items())
    assert bpe.encode_documents(nothing, path).count() == 0


def test_encoding_survives_full_caches():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spec = open(path, encoding="utf-8").read()
    rng = random.Random(3)
    texts = [prose(rng, "aa", 40) + " é中" for _ in range(50)]
    large, small = bpe.Tokenizer(spec), bpe.Tokenizer(spec, kept=10)
    assert [small.encode(t) for t in texts] == [large.encode(t) for t in texts]


def test_encoder_with_many_words_takes_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = pickle.dumps(bpe.Tokenizer(open(path, encoding="utf-8").read()))
    rng = random.Random(4)
    words = " ".join("".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(20_000))
    tracemalloc.start()
    tokenizer = pickle.loads(stored)
    tokenizer.words(words)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 45e6


def test_near_duplicates_equal_brute_force(docs, nothing):
    rows = sorted(simhash.near_duplicates(docs).collect())
    prints = np.array([int(r["fingerprint"], 16) for r in rows], np.uint64)
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            low = min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2))
            changed |= low < group[i]
            group[i] = min(low, group[i])
    assert [r["component_id"] for r in rows] == [rows[g]["doc_id"] for g in group]
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_crowded_fingerprints_keep_every_link(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 1 << 62, 12)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(40):
            prints.add(int(b) ^ sum(1 << int(k) for k in rng.choice(62, rng.integers(1, 5), replace=False)))
    prints = sorted(prints)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {(r["src"], r["dst"]) for r in simhash.near_links(df, distance, crowd=5).collect()}
    near = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance}
    assert all((a ^ b).bit_count() <= distance for a, b in links)

    def groups(pairs):
        of = {p: p for p in prints}
        for _ in prints:
            new = dict(of)
            for a, b in pairs:
                new[a] = new[b] = min(new[a], new[b])
            if new == of:
                break
            of = new
        return of
    assert groups(links) == groups(near)


def test_repeated_passages_are_found_and_cut(spark, nothing):
    rng = random.Random(9)
    shared = prose(rng, "aa", 70)
    edited = shared.split()
    edited[35] = "vigort"
    rows = [(i, f"{prose(rng, 'bb', 80)} {shared} {prose(rng, 'bb', 40 + i)}") for i in range(6)]
    rows += [(10, prose(rng, "bb", 300)), (11, None), (12, ""), (13, f"{prose(rng, 'bb', 90)} {' '.join(edited)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in windows.repeated_passages(df).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 13]
    assert all((r["first_word"], r["last_word"], r["source_id"], r["source_word"]) == (80, 149, 0, 80)
               for i, r in found.items() if i < 10)
    left = by_id(windows.without_repeats(df, windows.repeated_passages(df)), "text")
    assert left[0] == rows[0][1] and left[10] == rows[6][1] and left[11] is None
    assert left[3].split() == rows[3][1].split()[:80] + rows[3][1].split()[150:]
    assert windows.repeated_passages(nothing).count() == 0


def test_a_passage_of_very_many_documents_is_found_in_each(spark):
    shared = prose(random.Random(10), "aa", 60)
    count = windows.PARTS + 60

    def own(i: int, words: int, mark: str) -> str:
        """Words that no other document has, so that the passage ends where ``shared`` does."""
        return " ".join(f"{mark}{i}x{j}" for j in range(words))

    rows = [(i, f"{own(i, 50, 'a')} {shared} {own(i, 20, 'b')}") for i in range(count)]
    found = windows.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["first_word"], r["last_word"], r["source_id"]) for r in found) == [
        (i, 50, 109, 0) for i in range(1, count)]


def test_a_document_with_part_of_a_passage_hides_no_other(spark):
    rng = random.Random(11)
    rows = []
    for i in range(30):
        shared = [f"w{i}x{rng.randrange(10**6)}" for _ in range(50)]
        own = [[f"o{i}x{d}x{j}" for j in range(60)] for d in range(3)]
        part = shared[: 45] if i % 2 else shared[5:]
        rows += [(d * 100 + i, " ".join(own[d] + (shared if d else part) + own[d][::-1])) for d in range(3)]
    found = windows.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {(r["doc_id"], r["first_word"], r["last_word"], r["source_id"], r["source_word"]) for r in found.collect()}
    assert {(200 + i, 60, 109, 100 + i, 60) for i in range(30)} == spans


def test_passages_with_an_inserted_or_deleted_word_are_found_whole(spark):
    rows = []
    for i in range(20):
        shared = [f"w{i}x{j}" for j in range(60)]
        longer, shorter = shared[:30] + ["new"] + shared[30:], shared[:30] + shared[31:]
        for d, passage in enumerate((shared, longer, shorter)):
            own = [f"o{i}x{d}x{j}" for j in range(60)]
            rows.append((d * 100 + i, " ".join(own + passage + own[::-1])))
    found = windows.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    whole = {100 * d + i: (60, last, i) for i in range(20) for d, last in ((1, 120), (2, 118))}
    spans: dict[int, set] = {}
    for r in found.collect():
        spans.setdefault(r["doc_id"], set()).add((r["first_word"], r["last_word"], r["source_id"]))
    assert spans.keys() == whole.keys()
    for doc, (first, last, source) in whole.items():  # smaller windows may give parts of it as well
        assert (first, last, source) in spans[doc] and all(first <= a and b <= last for a, b, _ in spans[doc])


def test_block_hashes_do_not_depend_on_the_place():
    codes = np.random.default_rng(3).integers(0, 1 << 16, 300).astype(np.uint16)
    twice = np.r_[codes[50:120], codes]
    found = windows.block_hashes(twice, 46)
    assert len(found) == len(twice) - 45 and (found[:25] == found[120:145]).all() and len(set(found.tolist())) == len(found) - 25
    assert len(windows.block_hashes(codes[:10], 46)) == 0


def test_compact_windows_cover_every_stretch():
    values = np.random.default_rng(0).permutation(60).astype(np.uint64)
    found = windows.compact_windows(values, 7)
    for low in range(60):
        for high in range(low + 6, 60):
            place = low + int(values[low: high + 1].argmin())
            assert sum(a <= low and high <= b and c == place for a, c, b in found) == 1


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)], 0) for i in range(400)]
    vectors[7] = (7, vectors[8][1], 0)
    odd = [(400, None, 0), (450, [1.0, None], 0), (401, [float("nan")] * 6, 0), (402, [float("inf")] * 6, 0)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int")
    whole = np.floor(np.array([v for _, v, _ in vectors]) * 256).astype(np.int64)
    usable = df.where("vec_id < 400").select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    for found in (kdsearch.nearest_embeddings(df), kdsearch.nearest(usable, usable.where("vec_id % 50 = 0"), 5, shard_rows=60)):
        got = sorted(map(tuple, found.collect()))
        want = []
        for q in range(0, 400, 50):
            scores = whole @ whole[q]
            best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
            want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
        assert got == want
    assert kdsearch.nearest_embeddings(df.where("vec_id < 0")).count() == 0


def test_languages_of_unseen_texts(docs, nothing):
    held_out = F.col("doc_id") % 3 == 0
    model = langid.train(docs.where(~held_out))
    rows = {r["doc_id"]: r for r in langid.identify(docs, model).collect()}
    assert len(rows) == docs.count()
    assert all(r["lang_pred"] == r["lang"] for i, r in rows.items() if i < 195)
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in range(195, 199))
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert langid.train(nothing) is None
    assert {r["lang_pred"] for r in langid.identify(docs, None).collect()} == {"und"}


def test_language_model_is_normalised_and_beats_word_counts(docs, nothing):
    counts = np.random.default_rng(1).poisson(0.05, ((lm.CONTEXT + 1) ** 2, 20)).astype(float)
    after = lm.train(counts, rounds=20)
    assert np.allclose(np.exp(after).sum(1), 1)
    rows = lm.score_documents(docs, F.col("doc_id") % 10 == 0).collect()
    texts = by_id(docs, "text")
    learnt = [w for i, t in texts.items() if i % 10 for w in [*(t or "").lower().split(), ""]]
    seen = {w: learnt.count(w) for w in set(learnt)}
    for r in rows:
        words = [*(texts[r["doc_id"]] or "").lower().split(), ""]
        base = sum(np.log10((seen.get(w, 0) + 0.1) / (len(learnt) + 0.1 * (len(seen) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(words)
        assert r["n_known"] == sum(w in seen for w in words) and r["train_tokens"] == len(learnt)
    plain = [r for r in rows if r["doc_id"] < 160 and r["held_out"]]
    assert sum(r["score"] for r in plain) > sum(r["base_score"] for r in plain)
    assert lm.score_documents(nothing, F.lit(True)).count() == 0


def test_fingerprints_follow_their_texts(docs, nothing):
    rows = {r["doc_id"]: r for r in syncmers.fingerprint_documents(docs).collect()}
    texts = by_id(docs, "text")
    assert len(rows) == len(texts)
    assert rows[0]["fingerprint"] == rows[165]["fingerprint"]
    plain = [rows[i] for i in range(150)]
    assert sum(r["near_edited"] > r["near_next"] for r in plain) > 140
    assert rows[160]["near_next"] == 1
    import hashlib
    for i in (3, 195, 199):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert syncmers.fingerprint_documents(nothing).count() == 0


def test_fingerprints_keep_the_anchors_of_a_passage_in_long_texts(spark):
    rng = random.Random(6)
    shared = prose(rng, "aa", 60)
    texts = [shared, *(f"{prose(rng, 'bb', 4000 + 500 * i)} {shared} {prose(rng, 'bb', 3000)}" for i in range(2))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = by_id(syncmers.fingerprint_documents(rows), "fingerprint")
    anchors = [{p[i: i + 10] for i in range(0, len(p), 10)} for _, p in sorted(prints.items())]
    assert len(anchors[0]) > 10 and anchors[0] <= anchors[1] & anchors[2]


def test_likeness_counts_all_anchors_at_one_offset(spark):
    rng = random.Random(7)
    hashes = [rng.getrandbits(39) for _ in range(500)]
    left = [h << 24 | i for i, h in enumerate(hashes[:400])]
    right = [h << 24 | i + (30 if i < 350 else 5000) for i, h in enumerate(hashes) if i >= 100]
    df = spark.createDataFrame([(sorted(left), sorted(right))], "a array<long>, b array<long>")
    for one, other in (("a", "b"), ("b", "a")):
        assert syncmers.with_likeness(df, one, other, "near").first()["near"] == 250 / 500


def test_mix_meets_targets(docs, nothing):
    sized = docs.where("n_chars < 5000").withColumns({"size": mixing.word_count(), "sources": F.array("source")})
    total = sized.agg(F.sum("size")).first()[0]
    wanted = {None: total * 0.1, "s0": total * 0.2, "s1": total * 0.5, "s2": total * 0.2}
    rows = mixing.mix(sized, wanted).collect()
    assert len(rows) == sized.count() and all(0 <= r["uses"] <= 3 for r in rows)
    for source, target in wanted.items():
        taken = sum(r["size"] * r["uses"] for r in rows if r["source"] == source)
        assert abs(taken - target) < 80
    assert mixing.mix(nothing.withColumns({"size": F.lit(1), "sources": F.array("source")}), {}).count() == 0


def test_overlapping_sources_share_cheaply():
    both, a, b = frozenset("ab"), frozenset("a"), frozenset("b")
    flow = mixing.cheapest_flow({both: 100, a: 50, b: 10}, {"a": 60, "b": 100}, 3)
    assert sum(v for (p, s), v in flow.items() if s == "a") == pytest.approx(60)
    assert sum(v for (p, s), v in flow.items() if s == "b") == pytest.approx(100)
    for p, most in ((both, 100), (a, 50), (b, 10)):
        assert sum(v for (q, _), v in flow.items() if q == p) <= most + 1e-3


def test_pages_keep_only_their_article(spark):
    def page(i: int) -> str:
        return (f"<html><body class='has-sidebar'><header>Site</header><nav><ul>{'<li><a href=x>Menu</a></li>' * (i + 2)}</ul></nav>"
                f"<div class='cookie-notice'>We use cookies</div><article><h1>Title {i} &amp; more</h1><p>First  <b>part</b>\n{i}"
                f"<p>Second<br>line<script>var a = '</p>';</script></p><div class=ad>Buy</div></article>"
                f"<section id=comments><p>Nice {i}</p></section><footer>End</footer></body></html>")
    plain = "<div><a href=x>Home</a></div><div><p>Text {}</p></div><p>Always the same</p>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(5)]
    rows += [(5, None, None), (6, "", ""), (7, "http://a.example/cut", page(7)[:250])]
    rows += [(8 + i, "https://b.example", plain.format(i)) for i in range(3)]
    texts = by_id(wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "text")
    assert len(texts) == len(rows)
    for i in range(5):
        assert texts[i] == f"Title {i} & more\n\nFirst part {i}\n\nSecond line"
    assert texts[5] == texts[6] == ""
    assert texts[8] == "Text 0"


def test_pages_that_name_no_article_keep_their_text_beside_those_that_do(spark):
    marked = "<body><nav>Menu</nav><p>Beside</p><article><p>Story {}</p></article></body>"
    plain = "<body><nav>Menu</nav><section><p>Report {}</p></section></body>"
    rows = [(i, None, (marked if i < 3 else plain).format(i)) for i in range(6)]
    texts = by_id(wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "text")
    assert texts == {i: f"{'Story' if i < 3 else 'Report'} {i}" for i in range(6)}


def test_wrappers_fold_repeats_and_mark_options():
    one = wrappers.fold(["ul", "li", "#x", "/li", "li", "#x", "/li", "/ul"])
    assert one == ["ul", ("+", "li", "#x", "/li"), "/ul"]
    assert wrappers.align(one, [*one, "p"]) == [*one, ("?", "p")]


def test_looked_up_arcs_take_little_memory():
    import tracemalloc
    from itertools import product

    letters = [bytes([i]) for i in range(97, 123)]
    merges = list(product(letters, letters))
    labels = dict(enumerate([bytes([i]) for i in range(256)] + [a + b for a, b in merges]))
    automaton = bpe.MergeAutomaton(labels, merges)
    built = len(automaton.arcs) + len(automaton.move)
    tracemalloc.start()
    try:
        for word in product(*[range(97, 123)] * 4):
            automaton.encode(bytes(word))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / (len(automaton.arcs) + len(automaton.move) - built) < 85
