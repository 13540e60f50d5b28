"""The text operators against brute force, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from castlytics.llm import (decontamination, exact_dedup, html_text, line_dedup, packing, personal_data,
                            quality, simhash, toxicity, url_filter)

WORDS = [a + b for a in ("ba", "do", "ke", "li", "mu", "no", "ri", "su", "ta", "ve") for b in
         ("n", "rt", "st", "la", "mi", "ro", "ck", "ne", "sh", "th")]
SCHEMA = "doc_id long, text string, start int, key string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    """Documents with ids from 0; the other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "a", "a", "\U0001f600 été", "x" * 60_000, prose(1, 9_000)]


def test_exact_copies_agree_with_brute_force(spark):
    texts = ODD + ["a\t b", "a b"] * 3 + ["hot copy"] * 300
    got = exact_dedup.find_exact_copies(docs(spark, texts)).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expected = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected


def test_exact_copies_keep_one_of_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    got = exact_dedup.find_exact_copies(rows).collect()
    assert sum(r.kept for r in got) == 2 and len(got) == 4


def test_buckets_split_until_they_fit():
    cells = {0: 5, 1: 5, 2: 1, 3: 40}
    directory = {c: (b, pages) for c, b, pages in exact_dedup.split_buckets(cells, 10, bits=2)}
    assert directory[0][0] == directory[1][0] != directory[2][0]
    assert directory[3][1] == 4


def test_later_repeats_of_passages_are_deleted(spark):
    passage = [prose(k, 12) for k in range(5)]
    texts = ["\n".join([prose(10, 30), *passage]), "\n".join([prose(11, 8), *passage, prose(12, 9)]),
             prose(13, 80), "\n".join([passage[0], prose(14, 40)]), None, ""]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs(spark, texts)).collect()}
    assert got[1].text == "\n".join([prose(11, 8), prose(12, 9)]) and got[1].deleted_lines == 5
    assert all(got[i].text == texts[i] for i in (0, 2, 3, 4, 5))


def test_a_line_repeated_within_a_text_stays_once(spark):
    line = prose(5, 30)
    got = line_dedup.drop_repeated_lines(docs(spark, ["\n".join([line] * 4)])).first()
    assert got.text == line


def lines_in_earlier_runs(texts, words):
    """Brute force: (document, line) of every line in a run of ``words`` words that stands earlier too."""
    split = [(t or "").split("\n") for t in texts]
    seen, gone = set(), set()
    for d, lines in enumerate(split):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[i:j]) >= words:
                    run = tuple(lines[i:j])
                    gone |= {(d, k) for k in range(i, j)} if run in seen else set()
                    seen.add(run)
    return gone


def test_every_repeated_run_is_deleted(spark):
    x, y = prose(1, 30), prose(2, 20)
    rng = random.Random(6)
    pool = [prose(k, rng.randint(3, 30)) for k in range(100, 112)]
    texts = [x, f"{x}\n{y}", f"{x}\n{y}", "\n".join([x, y] * 3)]
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(60)]
    got = line_dedup.drop_repeated_lines(docs(spark, texts)).collect()
    gone = lines_in_earlier_runs(texts, 50)
    assert {(2, 0), (2, 1)} <= gone and (1, 1) not in gone
    assert {r.doc_id: (r.text, r.deleted_lines) for r in got} == {
        d: ("\n".join(line for k, line in enumerate(t.split("\n")) if (d, k) not in gone),
            sum(e == d for e, _ in gone)) for d, t in enumerate(texts)}


def test_line_repeats_in_odd_rows_with_clashing_names(spark):
    passage = "\n \n".join(prose(k, 20) for k in range(4))
    rows = [(None, passage, 1, 2, 3)] + [(7, passage, 1, 2, 3)] * 2 + [(8, None, 1, 2, 3), (9, "", 1, 2, 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _doc int, _gone int, deleted_lines int")
    got = line_dedup.drop_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "_doc", "_gone", "deleted_lines"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, passage, 1, 2, 0)] + [(7, " \n \n ", 1, 2, 4)] * 2 + [(8, None, 1, 2, 0), (9, "", 1, 2, 0)], key=str)


def test_leaks_are_found_with_changed_words(spark):
    item = prose(1, 40)
    changed = item.split()
    for k in (7, 16, 25, 34):
        changed[k] = "other"
    texts = [prose(2, 50) + " " + item.upper() + " " + prose(3, 5), prose(4, 9) + " " + " ".join(changed),
             prose(5, 200), " ".join(item.split()[:8]), " ".join(item.split()[5:30]), None, ""]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs(spark, texts), bench).collect()}
    assert set(got) == {0, 1, 4}
    assert (got[0].start, got[0].words, got[0].similarity) == (50, 40, 1.0)
    assert got[1].matches == 36 and got[4].words == 25
    kept = decontamination.drop_leaks(docs(spark, texts), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6]
    assert kept.columns == ["doc_id", "text", "start", "key"]


def most_equal_words(equal):
    """Brute force: the most equal words in any stretch with 80% of them, and the least length."""
    stretches = [(sum(equal[i:j]), i - j) for i in range(len(equal)) for j in range(i + 1, len(equal) + 1)
                 if 5 * sum(equal[i:j]) >= 4 * (j - i)]
    return max(stretches)


def test_leaks_are_found_wherever_words_are_changed(spark):
    rng = random.Random(5)
    items, texts, equal = [], [], []
    for n, changes in [(15, 3), (20, 2), (20, 4), (30, 4), (30, 6), (40, 6), (40, 8)] * 12:
        words = prose(1_000 + len(items), n).split()
        places = set(rng.sample(range(n), changes))
        items.append((len(items), " ".join(words)))
        texts.append(" ".join("other" if k in places else w for k, w in enumerate(words)))
        equal.append([k not in places for k in range(n)])
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_leaks(docs(spark, texts), bench).collect()
           if r.doc_id == r.item_id}
    assert {k: (r.matches, -r.words) for k, r in got.items()} == dict(enumerate(map(most_equal_words, equal)))


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_agree_with_brute_force(spark):
    base = prose(1, 400).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 25)]
    texts = ODD + near + [" ".join(base)] * 3 + [prose(k, 60) for k in range(20, 40)]
    prints = [slow_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                for i in range(len(texts))]
    got = {r.doc_id: r for r in simhash.find_near_copies(docs(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == root
    kept = simhash.drop_near_copies(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_rows_with_repeated_or_missing_ids_are_dropped_one_by_one(spark):
    copied, item = prose(1, 60), prose(2, 40)
    unique = [prose(k, 60) for k in range(3, 7)]
    rows = [(1, copied), (5, copied), (5, unique[0]), (None, copied), (None, unique[1]),
            (8, unique[2]), (8, unique[2]), (None, unique[3]), (None, unique[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_copies(table).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, copied), (5, unique[0]), (None, unique[1]), (8, unique[2]), (None, unique[3])], key=str)
    table = spark.createDataFrame([(None, item), (None, copied), (5, item), (5, unique[0])], table.schema)
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = [tuple(r) for r in decontamination.drop_leaks(table, bench).collect()]
    assert sorted(kept, key=str) == sorted([(None, copied), (5, unique[0])], key=str)


@pytest.mark.parametrize("leaf", [16, 400])
def test_tree_loses_no_pair(leaf):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2 ** 63, 150, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (150, 4), dtype=np.uint64)
    points = np.unique(np.concatenate([seeds, *(seeds ^ flips[:, k] for k in range(4))]))
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    label = np.arange(len(points))
    for _ in range(20):
        label = np.where(close, label[None, :], len(points)).min(axis=1)
    assert (simhash.link_points(points) == label).all()
    together = np.zeros_like(close)
    for _, some in simhash.route(points, simhash.grow_top(points, 2, leaf), 2):
        at = np.searchsorted(points, some)
        together[np.ix_(at, at)] = True
    assert (together | ~close).all()


def test_toxicity_of_held_out_rows(spark):
    # Invented insults stand for toxic words.
    rude = ["grumbik", "snorvel", "blatfink", "crudwomp"]
    texts = [prose(k, 60) + (" " + rude[k % 4] + " " + rude[k % 3] if k % 5 == 0 else "") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(301, None)],
                                   "doc_id long, toxic int")
    frame = docs(spark, texts + [None, ""])
    model = toxicity.train_toxicity(frame, labels)
    kept = {r.doc_id for r in toxicity.drop_toxic(frame, model).collect()}
    assert set(rude) <= set(model.toxic)
    assert kept == {k for k in range(402) if k % 5 or k >= 400}
    silent = toxicity.train_toxicity(frame, labels.limit(0))
    assert frame.count() == toxicity.drop_toxic(frame, silent).count()


def test_quality_of_held_out_rows(spark):
    texts = [" ".join(w + "$$$" for w in prose(k, 50).split()) if k % 4 == 0 else
             prose(k, 50).upper() if k % 4 == 1 else prose(k, 50) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 1)) for k in range(300)], "doc_id long, quality int")
    frame = docs(spark, texts + [None, ""])
    model = quality.train_quality(frame, labels)
    scores = {r.doc_id: r.s for r in frame.select(
        "doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 > 1) for k in range(300, 400))
    assert 0 <= scores[400] == scores[401] <= 1


def test_entities_are_found_by_form():
    text = ("Mail a.b+c@x-y.example.org, not a@b or @c.d; ip 10.0.0.255, not 1.2.3.256; "
            "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (650) 555-0100 now, not +12.")
    found = [(kind, text[a:b]) for kind, a, b in personal_data.entity_spans(text)]
    assert found == [("email", "a.b+c@x-y.example.org"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (650) 555-0100")]
    assert personal_data.entity_spans("a" * 50_000 + "1" * 50_000) == []


def test_entities_are_counted_by_kind(spark):
    # Made-up addresses and numbers.
    email, ip, card, phone = "zed@mail.example", "10.0.0.255", "4111 1111 1111 1111", "+1 (650) 555-0100"
    texts = [f"{ip}, {ip}, {ip}", f"{phone}; {card}; {phone}", f"{card}; {email}, {email}; {ip}; {card}; {card}", None]
    got = personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r.personal)[:4] for r in got] == [(0, 3, 0, 0), (0, 0, 1, 2), (2, 1, 3, 0), (0, 0, 0, 0)]


def test_revealing_terms_are_taken_out(spark):
    # A made-up nickname that stands beside one made-up address only.
    texts = [f"{prose(k, 5)} Zorblatt zed@mail.example {prose(k + 50, 5)}" for k in range(8)]
    texts += [prose(k, 60) for k in range(100, 300)] + ["Where is zorblatt today", None, ""]
    found = personal_data.find_personal_data(docs(spark, texts))
    got = {r.doc_id: r for r in personal_data.redact(found).collect()}
    assert "[term] [email]" in got[0].text and got[208].text == "Where is [term] today"
    assert got[100].text == texts[100] and got[209].text is None
    assert got[0].personal.n_email == 1 and got[209].personal.spans == ""


def test_revealing_terms_may_stand_far_from_the_entity(spark):
    # Made-up names and addresses; the second pair stands in copies of one text only.
    texts = [f"Zorblatt {prose(k, 30)} write to zed@mail.example or call" for k in range(4)]
    texts += [f"Quimbly {prose(9, 30)} write to quim@post.example or call"] * 4
    texts += [prose(k, 60) + " write to or call mail" for k in range(100, 300)]
    terms = personal_data.revealing_terms(docs(spark, texts))
    assert [r.term for r in terms.collect()] == ["zorblatt"]


def test_documents_pack_without_loss(spark):
    texts = ODD + [prose(k, 20 + 37 * k % 900) for k in range(200)] + ["two  spaces\n and <|endoftext|> \t"]
    vocabulary = packing.read_vocabulary()
    frame = docs(spark, texts)
    packed = packing.pack_documents(frame, vocabulary)
    sequences = {r.sequence_id: r.ids for r in packing.build_sequences(frame, packed, vocabulary).collect()}
    rows = packed.collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary[0])
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [t for r in pieces for t in sequences[r.sequence_id][r.offset:r.offset + r.length]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in pieces[1:])
    total = sum(r.length for r in rows)
    assert all(len(s) <= 2048 for s in sequences.values()) and total == sum(map(len, sequences.values()))
    assert len(sequences) <= -(-total // 2048) + 1


def test_packing_search_beats_best_fit():
    rng = random.Random(2)
    lengths = []
    for _ in range(300):
        long = rng.randint(800, 1_000)
        middle = rng.randint(430, 610)
        lengths += [long, middle, 2_048 - long - middle]
    plain = packing.best_fit([], list(range(900)), lengths, 2_048)
    start = packing.evolve(lengths, generations=0)
    best = packing.evolve(lengths, generations=30)
    assert 300 <= len(best) < len(start) < len(plain)
    for seed in range(30):
        some = [rng.randint(1, 100) for _ in range(rng.randint(0, 60))]
        bins = packing.evolve(some, 100, seed=seed)
        assert sorted(i for b in bins for i in b) == list(range(len(some)))
        assert all(sum(some[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= len(packing.best_fit([], list(range(len(some))), some, 100))


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    big = 2 ** 60 + 1
    rows = [(big, "http://a.example/1", "one"), (None, "http://a.example/2", "two"), (big + 2, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, url string, text string").coalesce(1)
    packed = packing.pack_documents(table, packing.read_vocabulary())
    texts = html_text.extract_main_text(table, "doc_id", "url", "text")
    for result in (packed, texts):
        assert {r.doc_id for r in result.collect()} == {big, None, big + 2}


def page(body: str) -> str:
    return f"<html><head><title>T</title><script>var x='<p>no</p>';</script></head><body>{body}</body></html>"


def test_main_text_of_pages(spark):
    menu = "<nav><a>Home</a></nav><div class='ad'>Buy</div>"
    shared = "<div>Our shop is open all week</div>"
    rows = [(1, "http://a.example/x/1", page(f"{menu}<article><h1>Big &amp; small</h1><p>One\n two<br>three"
                                             "<p>Four</article><footer>end</footer>")),
            (2, "http://b.example/x/1", page(f"{shared}<div>{prose(1, 30)}</div>")),
            (3, "http://b.example/x/2", page(f"{shared}<div>{prose(2, 30)}</div>")),
            (4, None, None), (5, "http://c.example/", "")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "Big & small\n\nOne two three\n\nFour", 2: prose(1, 30), 3: prose(2, 30), 4: "", 5: ""}


def test_marked_articles_are_compared_too(spark):
    card, quote = "<article><h2>Read this next</h2><p>Ten tips</p></article>", f"<p>{prose(5, 20)}</p>"
    rows = [(k, f"http://a.example/x/{k}", page(f"<article>{quote}<p>{prose(k, 9)}</p></article>{card}"))
            for k in range(3)]
    rows += [(k, "http://b.example/", page(card)) for k in (3, 4)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(table).collect()}
    assert got == {k: f"{prose(5, 20)}\n\n{prose(k, 9)}" for k in range(3)} | {
        k: "Read this next\n\nTen tips" for k in (3, 4)}


def test_page_texts_do_not_depend_on_partitions(spark):
    opening = f"<div>{prose(7, 200)}</div>"
    rows = [(k, f"http://b.example/x/{k:02}", page(f"{opening}<div>{prose(k, 9)}</div>")) for k in range(40)]
    rows += [(40, "http://c.example/", page(opening)), (41, "http://c.example/", page(opening))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = {k: prose(k, 9) for k in range(40)} | {40: prose(7, 200), 41: prose(7, 200)}
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for partitions in ("1", "40"):
            for k, v in (settings | {"spark.sql.shuffle.partitions": partitions}).items():
                spark.conf.set(k, v)
            assert {r.page_id: r.text for r in html_text.extract_main_text(table).collect()} == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_articles_in_elements_with_traits_are_kept():
    for name in ("post has-sidebar", "share-enabled", "comments_open entry", "no-ads"):
        blocks = html_text.page_blocks(page(f"<div class='{name}'><article><p>Text</p></article>"
                                            "<div class='site-sidebar'>Links</div><p class='comments'>Hi</p></div>"))
        assert html_text.main_text(blocks, None) == "Text"


def test_common_blocks_lie_on_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        common = [a[i] for i in sorted(html_text.common_blocks(a, b))]
        rest = iter(b)
        assert len(common) == best[-1][-1] and all(x in rest for x in common)


def test_urls_are_judged(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = ["http://www.Example.net/en/1?q", "https://x.net/en/", "http://x.net", "http://casinowin.example.com/a",
            "http://winbig.example.com/a", "http://gardentips.example.com/a", None, "no scheme"]
    html = "casino win big garden tips " * 5
    rows = [(i, u, html) for i, u in enumerate(urls)] + [
        (100 + i, f"http://garden{w}.example.com/b", html) for i, w in enumerate(WORDS)]
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(3)] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow")]
    assert (got[0].host, got[0].path) == ("www.example.net", "/en/1")
    assert [got[i].verdict for i in (3, 5)] == ["block", "allow"]
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (6, 7))


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, [None]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [exact_dedup.find_exact_copies(none), line_dedup.drop_repeated_lines(none),
               decontamination.drop_leaks(none, bench), simhash.find_near_copies(none),
               toxicity.drop_toxic(none, toxicity.train_toxicity(none, labels)),
               none.select(quality.quality_score(F.col("text"), quality.train_quality(none, labels))),
               personal_data.find_personal_data(none), packing.pack_documents(none),
               html_text.extract_main_text(pages), url_filter.judge_urls(pages, [("net/", "block")])]
    assert [r.count() for r in results] == [0] * len(results)


def test_shards_of_scattered_fingerprints_are_even():
    points = np.unique(np.random.default_rng(1).integers(0, 2 ** 64, 200_000, dtype=np.uint64))
    sizes = {}
    for shard, some in simhash.route(points, simhash.grow_top(points[::4], 2, 2_500), 2):
        sizes[shard] = sizes.get(shard, 0) + len(some)
    assert max(sizes.values()) <= 2 * 10_000


def test_spans_of_repeated_rows_and_clashing_names(spark):
    # Made-up nickname and address.
    texts = [f"{prose(k, 5)} Zorblatt zed@mail.example {prose(k + 50, 5)}" for k in range(8)]
    rows = [(1, texts[0], "a")] * 2 + [(None, texts[k], "b") for k in range(8)] + [(None, None, "c")]
    rows += [(k, prose(k, 60), "d") for k in range(100, 300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    got = personal_data.find_personal_data(frame).collect()
    assert len(got) == len(rows)
    at = texts[0].index("Zorblatt")
    assert [r.personal.spans for r in got if r.doc_id == 1] == [
        f"term:{at}:{at + 8},email:{at + 9}:{at + 25}"] * 2
    assert sum(r.personal.n_email for r in got) == 10
