"""Each corpus operation against a brute-force version, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lakestrata.llm import decontaminate, exact_dedup, html_text, licenses, mixing, quality, sharding, simhash
from lakestrata.llm import substring_dedup, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def fold(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def corpus(seed: int = 1, count: int = 120) -> list[tuple[int, str | None]]:
    """Invented texts: random words, copies, near copies, shared passages, periodic, empty and null ones."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Mit", "größe", "été", "and", "loan", "x1", "river", "stone", "license", "under", "Ωmega"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    shared = prose(40)
    out: list[str | None] = [None, "", " ", "word", "ab ab " * 80, "one two"]
    while len(out) < count:
        kind = rng.random()
        if kind < 0.2 and len(out) > 10:
            out.append(rng.choice(out))
        elif kind < 0.4 and len(out) > 10:
            own = (rng.choice(out) or "a").split(" ")
            own[rng.randrange(len(own))] = "changed"
            out.append(" ".join(own))
        elif kind < 0.55:
            out.append(prose(rng.randrange(30)) + " " + shared + " " + prose(rng.randrange(30)))
        else:
            out.append(prose(rng.randrange(1, 90)))
    ids = rng.sample(range(1000), count)
    return list(zip(ids, out))


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_matches_equal_a_search_for_every_window(spark, docs, texts):
    items = [(1, " ".join(WORD.findall(texts[30][1])[:25])), (2, "under THE"), (3, None), (4, "zzz"), (5, texts[20][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (10**6, 10):
        found = decontaminate.find_matches(docs, table, block_bytes=block_bytes)
        found = found.select("doc_id", "n_words", decontaminate.words_hit(F.col("matches")).alias("hit"), "matches")
        got = {r.doc_id: (r.n_words, r.hit, {m.item_id for m in r.matches}) for r in found.collect()}
        for i, t in texts:
            own, hit, which = WORD.findall(fold(t)), set(), set()
            for item, passage in items:
                words = WORD.findall(fold(passage))
                size = min(10, len(words))
                for at in range(len(words) - size + 1 if words else 0):
                    for start in range(len(own) - size + 1):
                        if own[start : start + size] == words[at : at + size]:
                            hit |= set(range(start, start + size))
                            which.add(str(item))
            assert got[i] == (len(own), len(hit), which)


def test_matches_are_as_long_as_they_can_be(spark):
    passage = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, "a b " + " ".join(passage[5:25]) + " c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", " ".join(passage))], "item_id string, text string")
    (match,) = decontaminate.find_matches(docs, items).first()["matches"]
    assert tuple(match) == ("q", 5, 2, 20)


def test_contaminated_documents_go_and_columns_stay(spark, docs, texts):
    clashing = docs.withColumn("matches", F.lit(7)).withColumn("n_words", F.lit("x"))
    items = spark.createDataFrame([(1, texts[30][1])], "item_id long, text string")
    left = decontaminate.remove_contaminated(clashing, items)
    assert left.columns == clashing.columns and 0 < left.count() < len(texts)
    assert texts[30][0] not in {r.doc_id for r in left.collect()}
    assert decontaminate.remove_contaminated(clashing, items.limit(0)).count() == len(texts)


@pytest.mark.parametrize("capacity", [100_000, 3])
def test_exact_duplicates(docs, texts, capacity):
    groups: dict[str, list[int]] = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    got = {tuple(r) for r in exact_dedup.mark_duplicates(docs, capacity=capacity).collect()}
    assert got == {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }


def test_texts_with_equal_hashes_are_told_apart(docs, texts, monkeypatch):
    """With a hash of seven values only, documents still find their own text's entry."""
    monkeypatch.setattr(exact_dedup, "_hash", lambda text: F.shiftleft(F.length(text).cast("long") % 7, 58))
    rows = exact_dedup.mark_duplicates(docs, capacity=3).collect()
    last: dict[str, int] = {}
    for i, t in texts:
        last[t or ""] = max(i, last.get(t or "", -1))
    assert {r.doc_id: r.keep_id for r in rows} == {i: last[t or ""] for i, t in texts} and len(rows) == len(texts)


def test_documents_are_found_through_the_directory(docs, texts, monkeypatch):
    """A directory that lacks a bucket hides that bucket's documents."""
    whole = exact_dedup.build_index

    def without_one(*args):
        index, buckets = whole(*args)
        first = buckets.orderBy("depth", "prefix").first()
        return index, buckets.where(~((F.col("depth") == first.depth) & (F.col("prefix") == first.prefix)))

    monkeypatch.setattr(exact_dedup, "build_index", without_one)
    assert 0 < exact_dedup.mark_duplicates(docs, capacity=20).count() < len(texts)


def test_directory_splits_until_buckets_fit(spark):
    hashes = spark.range(1000).select(F.xxhash64("id").alias("hash"))
    buckets = [tuple(r) for r in exact_dedup.directory(hashes, capacity=50).collect()]
    held = [r.hash % 2**64 for r in hashes.collect()]
    counts = [sum(h >> (64 - depth) == prefix for h in held) if depth else len(held) for depth, prefix in buckets]
    assert sum(counts) == 1000 and max(counts) <= 50


def test_mix_meets_targets_without_overuse(docs, texts):
    rows = mixing.words_taken(docs, block_words=20).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in texts)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts}
    per_source: dict[str | None, list] = {}
    for r in rows:
        assert r["size"] == size[r.doc_id] and 0 <= r.taken <= 3 * r["size"]
        per_source.setdefault(f"s{r.doc_id % 4}" if r.doc_id % 7 else None, []).append(r)
    assert sum(g[0].target for g in per_source.values()) == pytest.approx(sum(size.values()))
    for group in per_source.values():
        assert group[0].source_size == sum(r["size"] for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    again = mixing.words_taken(docs.repartition(2), block_words=20).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in rows}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1), ("b", 10), ("c", 100), ("d", 989), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 3 and targets["b"] == 30 and targets["c"] == 300 and targets["d"] == 767 and targets[None] == 0


def test_schedule_holds_every_stretch_near_the_targets(spark):
    targets = spark.createDataFrame([(0, 1000.0), (1, 2000.0), (2, 3000.0)], "source_no int, target double")
    plan = sorted(mixing.slots(targets, block_words=10).collect())
    assert len(plan) == 600
    for start in range(0, 540, 60):
        stretch = [r.source_no for r in plan[start : start + 60]]
        assert abs(stretch.count(0) - 10) <= 3 and abs(stretch.count(2) - 30) <= 3


def test_mixed_documents_stay_whole(docs, texts):
    mixed = mixing.mixed_documents(docs.withColumn("size", F.lit("own")), block_words=20)
    assert mixed.columns == [*docs.columns, "size"]
    assert {(r.doc_id, r.text) for r in mixed.collect()} <= set(texts)


def test_repeated_rows_and_missing_ids_count_in_the_mix(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "d e f g", "x"), (None, None, "x"), (2, "h i", None)]
    taken = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=2).collect()
    assert [r.taken for r in sorted(taken, key=str) if r.doc_id == 1][0] <= 9
    of_x = [r for r in taken if r.doc_id != 2]
    assert len(taken) == 5 and of_x[0].source_size == 10
    assert sum(r.taken for r in of_x) == pytest.approx(of_x[0].target, abs=1)
    assert all((r.first_slot is None) == (r.taken == 0) for r in taken)


def test_mix_follows_its_slots(spark):
    rows = [(i, "w " * 10, f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.source for r in mixing.mixed_documents(docs, block_words=10).collect()]
    assert len(order) == 600
    for start in range(0, 540, 60):  # the sources' weights hold in every stretch, not only in the whole
        assert abs(order[start : start + 60].count("s2") - 30) <= 4


def brute_force_cut(texts: list[tuple[int, str | None]], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, t in sorted(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                gone[at : at + length] = [True] * length
            seen.add(piece)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_passages(spark, seed):
    texts = corpus(seed, 150)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()}
    want = brute_force_cut(texts, 100)
    assert got == want and any(w[1] for w in want.values())


def test_repeated_rows_count_as_one_document(spark):
    texts = corpus(4, 60)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = substring_dedup.remove_repeats(docs.union(docs).coalesce(1)).collect()
    want = brute_force_cut(texts, 100)
    assert sorted(map(tuple, rows)) == sorted((i, *w) for i, w in want.items() for _ in range(2))


@pytest.mark.parametrize("kind", ["int", "string", "long"])
def test_passages_go_whatever_the_ids(spark, kind):
    passage, other = "a passage of many words " * 8, "something else that is quite long " * 6
    rows = [(None, "x" + passage), (2, "y" + passage), (1, "z" + passage), (1, other), (None, None)]
    ids = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(kind))
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in substring_dedup.remove_repeats(ids).collect()}
    assert len(got) == 5
    first, second = ("1", "2") if kind == "string" else (1, 2)
    assert got[second, 193] == got[None, 193] == 192  # all but the letter in front
    # a text that repeats itself keeps its first period
    assert got[first, 193] == 192 - 24 and got[first, len(other)] == len(other) - 34 and got[None, 0] == 0


def test_benchmark_in_blocks_gives_the_same_matches(spark, docs, texts):
    items = spark.createDataFrame([(f"i{i}", t) for i, t in texts[::9]], "item_id string, text string")
    found = lambda size: sorted(
        (r.doc_id, sorted(map(tuple, r.matches))) for r in decontaminate.find_matches(docs, items, block_bytes=size).collect()
    )
    assert found(300) == found(10**6)


def test_repeated_passages_over_hashing_steps(monkeypatch):
    import numpy as np

    monkeypatch.setattr(substring_dedup, "_STEP", 128)
    data = np.frombuffer(random.Random(4).randbytes(3000), np.uint8)
    hashes, _, lo, hi = substring_dedup.anchors(data, np.array([1000, 3000]), 100, 32)
    starts = sorted(s for a, b in zip(lo, hi) for s in range(a, b + 1))
    assert starts == [*range(901), *range(1000, 2901)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script><style>p{}</style></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy, buy, buy now.</div>
<div class="cookie-notice">We use cookies, many cookies.</div><form><p>Your name, please</p></form>
<article><h1>Caf&eacute; &amp;  tea</h1><p><b>First,\n open <br><p>Second, 1 < 2 &#8364;</p><p>x</p></article>
<section id="comments"><p>Great, thanks, everyone, for this, really.</p></section><aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    divs = '<body><div id="side"><a href="x">a, b, c, d, e</a></div><div><div><p>One, two.</p><p>Three, four.</p></div></div>'
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", divs), (5, "u", "<p>" * 3000 + "deep"), (6, "u", "<a '\"<" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = {r.page_id: r for r in html_text.extract(pages).collect()}
    assert got[1].text == "Café & tea\nFirst, open\nSecond, 1 < 2 €\nx" and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and got[4].text == "One, two.\nThree, four." and got[5].text == "deep"


@pytest.mark.parametrize("page", [
    '<div><p class="notice">Note<p>First, one.<p>Second, two.</div>',
    '<div><p class="notice">Note<hr>First, one.<p>Second, two.</div>',
    '<ul><li class="ad"><p>Note<li>First, one.<li>Second, two.</ul>',
    '<dl><dt class="ad">Note<dd>First, one.<dd>Second, two.</dl>',
    '<table><tr class="ad"><td>Note<tr><td>First, one.<td>Second, two.</table>',
])
def test_text_after_an_aside_without_end_tag_stays(page):
    assert html_text.main_text(page) == "First, one.\nSecond, two."


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main>{}</main><div class="sidebar">More, more, more.</div></div><p>Imprint</p>',
    '<div class="related-wrap"><article>{}<div class="ad">Buy, buy.</div></article></div><div>Imprint, address, telephone.</div>',
    '<div class="site has-sidebar">{}<div class="share">Send this, please.</div></div><div>Imprint</div>',
    '<div id="page" class="no-sidebar">{}</div>',
    '<div class="layout-sidebar"><div>{}</div><div class="sidebar">More, more.</div></div><div>Imprint</div>',
    '<div class="post">{}</div><div id="comments"><p>Great, thanks, all.</p><p>Indeed, yes, it is, truly.</p><p>So, so, so.</p></div>',
    '<article>{}</article><div class="related"><article>Other, story, here, too.</article></div>',
])
def test_layout_names_do_not_hide_the_text(page):
    text = ["The river, wide and slow, " * 5 + "ends.", "A stone, a light, and " * 5 + "more."]
    assert html_text.main_text(page.format("".join(f"<p>{t}</p>" for t in text))) == "\n".join(text)


def test_text_in_pieces_with_unlikely_names_stays():
    pieces = [f"Part {i}, wide and slow, of the river." for i in range(9)]
    page = "<div>" + "".join(f'<div class="text-widget"><div><p>{t}</p></div></div>' for t in pieces) + "</div>"
    assert html_text.main_text(page) == "\n".join(pieces)


ARTICLE = "<p>The river, wide and slow, runs by the town.</p><p>A stone, a light, and a boat.</p>"
ARTICLE_TEXT = "The river, wide and slow, runs by the town.\nA stone, a light, and a boat."


@pytest.mark.parametrize("page,text", [
    # what readers wrote, though it is an article element or longer than the article
    ("<article>{}<article class='comment'><p>Nice, very nice, truly.</p></article></article>", "{}"),
    ("<article>{}</article><div class='discussion'>" + "<p>No, yes, no, well, I doubt it, all.</p>" * 9 + "</div>", "{}"),
    ("<article>{}</article><section id='comments'><article>" + "<p>No, yes, no, well, all.</p>" * 9 + "</article></section>", "{}"),
    # an advert within a line, also one that is never closed
    ("<article><p>One <span class='advert'>Buy <span>now</span>!</span> two.</p>{}</article>", "One two.\n{}"),
    ("<article><p>One <span class='ad'>Buy now!</p>{}</article>", "One\n{}"),
    # names that describe the text
    ("<article><h1 class='post-header'>A head</h1>{}<p class='market share'>It rose.</p></article>", "A head\n{}\nIt rose."),
    ("<article>{}<p class='notice'>Read our terms.</p><p class='ad-text'>Buy.</p></article>", "{}"),
    # what nobody sees
    ("<article>{}<p hidden>Secret</p><div style='display: none'>More</div><b style='display:none'>x</b></article>", "{}"),
    ("<article>{}<p title='the hidden one'>Seen.</p></article>", "{}\nSeen."),
])
def test_what_belongs_to_the_article(page, text):
    assert html_text.main_text(page.format(ARTICLE)) == text.format(ARTICLE_TEXT)


@pytest.mark.parametrize("page", ["<div>a, b" * 100_000, "<div>" * 50_000 + "a</p></x>" * 50_000, "<ul><li><div>a" * 30_000, "<i class=ad>" * 100_000])
def test_time_grows_with_the_page_alone(page):
    import time

    start = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - start < 15  # a square law would take hours


def test_licenses(spark):
    rows = [
        (1, "Released under the MIT License. Apache License, Version 2.0; under the mit-license"),
        (2, None), (3, ""), (4, "mit der Apache"), (5, "Licensed under CC BY-NC 4.0."),
        (6, "This is licensed under the GNU General Public License, version 3."), (7, "the mit license"), (8, "mit"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("labels", F.lit(0))
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert tuple(got[1])[1:7] == (14, 3, 1, 10, "apache-2,mit", "apache-2,mit") and got[1].score == 1
    assert tuple(got[2])[1:] == tuple(got[3])[1:] == (0, 0, None, None, "", "", 0.0)
    assert got[4].labels == "" and got[8].labels == "" and got[5].base_labels == "cc-by-nc"
    assert got[6].n_base == 0 and got[6].labels == "gpl" and got[6].score == 1
    assert got[7].labels == "mit" and got[7].base_labels == "" and 0 < got[7].score < 1


def test_quality_on_documents_not_seen(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        bad = i % 5 == 0
        text = " ".join(rng.choice(["river", "stone", "and", "of", "light"]) + ("###" if bad else "") for _ in range(40))
        rows.append((i, text if i % 50 != 1 else None, None if i % 9 == 0 else "en", f"s{i % 3}", len(text)))
        if i < 200 and i % 50 != 1:
            labels.append((i, int(not bad)))
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([*labels, *labels[:3]], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(docs, known).collect()}
    tested = [i for i in range(200, 400) if i % 50 != 1]
    assert sum((i in kept) == (i % 5 != 0) for i in tested) / len(tested) > 0.97
    assert quality.keep_good(docs, known.limit(0)).count() == 400


@pytest.mark.parametrize("count", [120, 7])
def test_shards_are_exact_and_random(docs, count):
    rows = sharding.shuffle_into_shards(docs.limit(count).union(docs.limit(count)), 10).collect()
    held: dict[int, list[int]] = {}
    for r in rows:
        held.setdefault(r.shard, []).append(r.slot)
    sizes = [len(held.get(k, [])) for k in range(10)]
    assert len(rows) == 2 * count and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in held.values())


def test_shuffle_is_uniform():
    import numpy as np

    ends, sizes = np.cumsum([30, 0, 50, 20]), np.array([34, 33, 33])
    drawn = np.array([[sharding.matrix_row(ends, sizes, p, seed)[0] for p in range(4)] for seed in range(400)])
    assert (drawn.sum(axis=1) == sizes).all() and (drawn.sum(axis=2) == [30, 0, 50, 20]).all()
    assert np.abs(drawn.mean(axis=0) - np.outer([30, 0, 50, 20], sizes) / 100).max() < 0.5
    assert sorted(sharding.permuted(np.arange(1000), 1000, 3)) == list(range(1000))


@pytest.mark.parametrize("good,bad,n", [(40, 60, 50), (3, 900, 100), (5000, 2000, 3000)])
def test_draws_by_coins_are_as_spread_as_direct_ones(good, bad, n):
    import numpy as np

    rng = np.random.default_rng(8)
    own = np.array([sharding.drawn(rng, good, bad, n) for _ in range(6000)])
    direct = rng.hypergeometric(good, bad, n, 6000)
    steps = np.arange(max(own.max(), direct.max()) + 1)
    shares = [np.searchsorted(np.sort(x), steps, side="right") / 6000 for x in (own, direct)]
    assert np.abs(shares[0] - shares[1]).max() < 0.035  # Kolmogorov-Smirnov, far beyond the 0.1% level


def test_draws_from_very_many_rows():
    import numpy as np

    rng, good, bad, n = np.random.default_rng(8), 4 * 10**12, 6 * 10**12, 10**12
    own = np.array([sharding.drawn(rng, good, bad, n) for _ in range(2000)], float)
    spread = (n * 0.4 * 0.6 * (1 - n / (good + bad))) ** 0.5
    assert abs(own.mean() - n * 0.4) < spread / 8 and own.std() == pytest.approx(spread, rel=0.08)


def test_fingerprints(texts):
    for _, t in texts:
        own = fold(t).encode().split()
        grams = [b" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(t.encode() if t else None) == want


@pytest.mark.parametrize("pairwise", [64, 1])
def test_links_connect_all_pairs_within_the_radius(spark, pairwise):
    rng = random.Random(2)
    prints = {0}
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(6):
            prints.add(centre)
            centre ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) if rng.random() < 0.7 else 7 << rng.randrange(60)
    signed = lambda p: p - 2**64 if p >> 63 else p
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links: dict[int, set[int]] = {}
    for node, ident in simhash.links(table, pairwise=pairwise).collect():
        links.setdefault(ident % 2**64, set()).add(node % 2**64)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for members in links.values():
        first, *rest = members
        assert all((a ^ b).bit_count() <= 4 for a in members for b in members)
        for other in rest:
            parent[root(other)] = root(first)
    want = {p: p for p in prints}
    parent, joined = want, parent
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    groups = lambda of: {frozenset(p for p in prints if _root(of, p) == r) for r in {_root(of, p) for p in prints}}
    assert groups(joined) == groups(want)


def _root(parent: dict[int, int], p: int) -> int:
    while parent[p] != p:
        p = parent[p]
    return p


def test_one_document_of_each_near_group_stays(docs, texts):
    groups = simhash.near_groups(docs).collect()
    first: dict[int, int] = {}
    for r in groups:
        first[r.component_id] = min(first.get(r.component_id, r.doc_id), r.doc_id)
    assert len(groups) == len(texts) and all(k == v for k, v in first.items())
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first) and kept.columns == docs.columns


def test_documents_without_id_are_kept_apart(spark):
    texts = ["a river runs wide and slow", "stones lie in the light", "under the hill is a loan"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (5, texts[2]), (None, texts[2]), (5, "one more, quite unlike")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[4], rows[6]} and kept.count() == 4


def test_url_verdicts(spark):
    rows = [
        (1, "http://a.example.com/en/1", None), (2, "http://www.example.com/en/1", None), (3, "HTTP://X.NET/es/", None),
        (4, "http://b.org/x", None), (5, "https://www.b.org/x/?utm_source=f#top", '<link rel="canonical" href="http://x.net/es/7">'),
        (6, "http://x.net/es/7", ""), (7, None, None), (8, "no scheme", None), (9, "http://notexample.net", None),
        (10, "http://c.org/1", '<meta http-equiv="refresh" content="0; url=http://www.d.com/">'), (10, "http://www.d.com/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, rule string")
    got = sorted(tuple(r) for r in url_filter.judge(pages, rules, url_filter.links(pages)).collect() if r.page_id < 10)
    assert got == [
        (1, "a.example.com", "/en/1", "example.com/en/", "block"),
        (2, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "x.net", "/es/", "net/es/", "block"),
        (4, "b.org", "/x", None, "block"),
        (5, "www.b.org", "/x/", None, "block"),
        (6, "x.net", "/es/7", "net/es/", "block"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
        (9, "notexample.net", "", None, "allow"),
    ]


def url_fates(spark, rows):
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, rule string")
    return [r.verdict for r in sorted(url_filter.judge(pages, rules, url_filter.links(pages)).collect())]


def test_url_verdicts_from_targets_outside_the_table(spark):
    link = '<link rel="canonical" href="{}">'.format
    assert url_fates(spark, [
        ("http://a.org/1", link("http://x.net/es/7")), ("http://a.org/2", link("http://b.org/2")),
        ("http://a.org/3", link("http://c.org/")), ("http://c.org", '<meta http-equiv="refresh" content="0; url=http://x.net/fr/">'),
        ("http://x.net/es/9", link("http://d.com/9")), ("http://a.org/4", link("http://d.com/9")), ("http://a.org/5", None),
    ]) == ["block", "allow", "block", "block", "block", "allow", "allow"]


def test_link_targets_are_resolved(spark):
    from urllib.parse import urljoin

    targets = [
        "/en/page", "//x.net/es/7", "page?a=1&amp;b=2", "?q=1", "#top", "./a/../b/.", "../../../c", "..", "http://x.net/es/1", "/go?to=http://x.net/",
    ]
    bases = ["https://a.org", "https://a.org/one/two/three?x=/y#z", "http://a.org/one/"]
    head = '<link rel="canonical" href="{0}"><meta http-equiv="refresh" content="0; URL={0}">'.format
    rows = [(b + f"?{n}" * ("?" not in b), head(t), t) for b in bases for n, t in enumerate(targets)]
    rows += [("http://a.org/1", '<base href="/es/">' + head("7"), "/es/7"), ("http://a.org/1", head("http://a.org/fr/../es/7"), "/es/7"), ("http://a.org/1", head("mailto:me"), None), ("http://a.org/1", head(""), None)]
    found = url_filter.links(spark.createDataFrame(rows, "url string, html string, target string")).collect()
    want = [(u, urljoin(u, t.replace("&amp;", "&"))) for u, _, t in rows if t for _ in range(2)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_plan_of_a_resolved_link_stays_small(spark):
    start = url_filter.resolved(F.col("base"), F.col("url"))
    links = spark.createDataFrame([], "url string, base string, target string").select(url_filter.resolved(F.col("target"), start))
    assert len(links._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_url_verdicts_from_relative_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    assert url_fates(spark, [
        ("http://a.org/1", link("//x.net/es/7")), ("http://a.org/2", link("/1")), ("http://a.org/3", link("4?a=1&amp;b=2")),
        ("http://a.org/4?a=1&b=2", link("http://x.net/fr/")), ("http://a.org/5", link("/6")),
    ]) == ["block", "block", "block", "block", "allow"]


def test_empty_tables(spark, nothing):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, rule string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        decontaminate.remove_contaminated(nothing, items), exact_dedup.mark_duplicates(nothing), mixing.words_taken(nothing),
        mixing.mixed_documents(nothing), substring_dedup.remove_repeats(nothing), html_text.extract(pages), licenses.scan(nothing),
        quality.keep_good(nothing, labels), sharding.shuffle_into_shards(nothing), simhash.drop_near_duplicates(nothing),
        url_filter.judge(pages, rules, url_filter.links(pages)),
    ):
        assert result.count() == 0
