"""Corpus operators against plain versions, laws and held-out accuracy, on small made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import decontaminate, host_trust, katz, language, links, near_dedup, quality, repeats, sharding, source_mix, vectors
from tests.llm import brute

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_words(seed, n, size=300):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}{'é' if draw.random() < 0.1 else ''}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, and odd texts: null, empty, blank, one word, very long."""
    out, passage = [], " ".join(made_up_words(99, 80))
    for i in range(30):
        words = made_up_words(i, 60 + 7 * i)
        out.append((i, " ".join(words)))
        changed = list(words)
        changed[len(words) // 2] = "changed"
        out.append((100 + i, " ".join(changed)))
        if i % 3 == 0:
            out.append((200 + i, " ".join(words).upper().replace("É", "é")))
            out.append((300 + i, f"{words[0]} {passage} {words[1]}"))
    return [*out, (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "ONE"), (905, "again " * 3000), (906, "!!! ???")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], DOCS).withColumn("spans", F.lit("own")).cache()


def test_near_duplicates(docs, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == brute.near_duplicates(rows)
    kept = near_dedup.keep_one_of_each(docs.unionByName(docs.where("doc_id = 5")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})


def test_one_row_of_each_group_stays(spark):
    """Rows without an id, and different texts with one id, are documents of their own."""
    one, two, three = (" ".join(made_up_words(i, 40)) for i in (1, 2, 3))
    rows = [(1, one), (1, two), (1, two), (None, three), (None, one), (5, three), (None, None), (7, None), (8, "")]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted([(1, one), (1, two), (5, three), (None, None), (7, None), (8, "")], key=str)


def test_near_duplicates_in_a_family_of_similar_texts(spark):
    """Each text differs from all others a little too much, except from one that shares a change with it."""
    base, rows = made_up_words(7, 300, 10**6), []
    for i in range(256):
        x, y = divmod(i, 16)
        words = list(base)
        # Three changes; texts of different pairs have one place in common at most, and never the word there.
        for place, word in ((x, f"pair{i // 2}"), (16 + y, f"own{i}"), (32 + (x + y) % 16, f"other{i}")):
            words[5 + 6 * place] = word
        rows.append((i, " ".join(words)))
    want = brute.near_duplicates(rows)
    assert len({c for _, c in want.values()}) == 128
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    """Half of each text is the same in all of them, so they share buckets, but no two are alike."""
    compared, judge = [], near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or judge(pairs, *rest))
    passage = made_up_words(99, 150)
    rows = [(i, " ".join(passage + made_up_words(i, 150))) for i in range(200)] + [(500, " ".join(passage + made_up_words(0, 150)[:-1]))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == {500}
    assert 1 <= sum(compared) <= 20


def test_parities_never_part_texts_that_are_alike(spark):
    draw, rows = np.random.default_rng(5), []
    for n in (1, 5, 7, 40, 400, 5000):
        for _ in range(20):
            both = draw.integers(0, 1 << 63, n, dtype=np.uint64)
            more = draw.integers(0, 1 << 63, 15 * n // 85, dtype=np.uint64)
            a, b = np.append(both, more[: len(more) // 2]), np.append(both, more[len(more) // 2 :])
            rows.append((len(a), near_dedup.parities(a).tolist(), len(b), near_dedup.parities(b).tolist()))
    made = spark.createDataFrame(rows, "s long, o array<long>, t long, p array<long>")
    assert made.where(near_dedup._may_be_alike(85, "s", "o", "t", "p")).count() == len(rows)


def test_repeats(docs, rows):
    want = brute.repeated_bytes(rows)
    for group in (4096, 1):  # in suffix arrays, and spread over tasks
        for r in repeats.remove_repeats(docs, group=group).collect():
            removed = sum(b - a for a, b in zip(r.spans[::2], r.spans[1::2]))
            assert (r.n_bytes, removed, len(r.spans) // 2, hashlib.sha256(r.kept).hexdigest()) == want[r.doc_id], r.doc_id


def test_benchmark_passages(spark, docs, rows):
    items = [("a", rows[0][1]), (7, "one"), ("b", None), ("c", "..."), (None, "again"), ("d", " ".join(made_up_words(99, 30))), ("d", rows[3][1])]
    items = [(None if i is None else str(i), t) for i, t in items]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = brute.benchmark_hits(rows, [i for i in items if i[0] is not None])
    for block in (8 << 20, 200):  # in one block, and in several
        found = decontaminate.find_benchmark_passages(docs, benchmark, block_bytes=block)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.spans for r in clean.collect()} == {"own"}
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, hit, _) in want.items() if not hit}


def test_components_of_a_chain_and_a_hub(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 150)}}


def test_katz_chances_sum_to_one(spark):
    texts = [" ".join(made_up_words(i, 40, 30)) for i in range(40)]
    corpus = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    model = katz.train(corpus, book=20)
    rows = model.changes.collect()
    pairs = {r.key: r.gain for r in rows if r.base_gain is None}
    words = {r.key: r for r in rows if r.base_gain is not None}
    unseen = 10**model.unknown_log
    chance = {k: (1 - unseen) * katz.ADDED * (10**r.base_gain - 1) / model.tokens for k, r in words.items()}
    assert len(words) == len({w for t in texts for w in t.split()}) + 1 and math.isclose(unseen + sum(chance.values()), 1)
    backoff = {k: r.gain - math.log10(chance[k] / unseen) for k, r in words.items() if k != 1} | {2: model.start_log}
    after, found = np.array(list(chance)).view(np.uint64), 0
    for before, weight in backoff.items():
        keys = katz._pair_keys(np.full(len(after), before).view(np.uint64), after).view(np.int64)
        found += sum(k in pairs for k in keys.tolist())
        total = sum(c * 10 ** (weight + pairs.get(k, 0)) for k, c in zip(keys.tolist(), chance.values())) + unseen * 10**weight
        assert math.isclose(total, 1, rel_tol=1e-6)
    assert found == len(pairs)


def test_katz_counts_pairs_of_rare_words(spark):
    """Scores equal a plain calculation on a corpus of very many words."""
    texts = [" ".join(f"w{i}" for i in range(k, k + 700)) for k in range(0, 70_000, 350)] + ["rare pair", "rare pair", "rare other", None]
    asked = ["rare pair", "rare other", "other rare", "w5 w6 never w9", "w69000 w69001", "", None]
    model = katz.train(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS))
    want = brute.katz_scores(texts, asked)
    for book in (50, 1_000_000):
        got = katz.score(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(asked)], DOCS), model, book=book).collect()
        assert {r.doc_id: (round(r.score, 6), r.n_known) for r in got} == {i: (round(s, 6), k) for i, (s, k) in enumerate(want)}


def test_katz_in_many_pieces(spark, monkeypatch):
    """Scores equal a plain calculation where contexts are spread over pieces, and a stored pair takes few bytes."""
    monkeypatch.setattr(katz, "PIECE_TOKENS", 500)
    monkeypatch.setattr(katz, "PART_TOKENS", 3000)
    texts = [" ".join(w for word in made_up_words(i, 100) for w in ("the", word)) for i in range(60)]
    asked = [*texts[:5], texts[0], "the the unknown the", " ".join(made_up_words(100, 50)), "", None]
    model = katz.train(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS))
    book = model.estimates.value.book
    assert book.parts > 3 and book.pieces > 20 and book.spread[0] > 5
    assert model.pairs.agg(F.sum(F.length("data")) / F.sum("size")).first()[0] < 12
    got = katz.score(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(asked)], DOCS), model).collect()
    want = brute.katz_scores(texts, asked)
    assert {r.doc_id: (round(r.score, 6), r.n_known) for r in got} == {i: (round(s, 6), k) for i, (s, k) in enumerate(want)}


def test_katz_cut_among_large_counts(spark):
    table = spark.createDataFrame([(n,) for n in (900_000, 800_000, 300_000, 300_000, 200_000, 7)], "n long")
    assert [katz._most_frequent(table, limit) for limit in (1, 2, 3, 4, 5, 9)] == [900_000, 800_000, 800_000, 300_000, 200_000, 7]
    assert katz._most_frequent(table.where("n = 300000"), 1) > 300_000 and katz._most_frequent(table.limit(0), 5) > 0


def test_katz_counts_and_books_agree(docs, rows):
    model = katz.train(docs, book=50)
    small, large = ({r.doc_id: r for r in katz.score(docs, model, book=b).collect()} for b in (5, 1_000_000))
    total = sum(len(brute.words(t)) + 1 for _, t in rows)
    assert model.tokens == total
    for doc, text in rows:
        assert small[doc].n_tokens == small[doc].n_known == len(brute.words(text)) + 1
        assert math.isclose(small[doc].score, large[doc].score, rel_tol=1e-9)


def test_quality_learns_marked_texts(spark):
    rows = [(i, " ".join([*made_up_words(i, 50), *(["vile"] if i % 3 == 0 else ["###"] * 5 if i % 3 == 1 else [])])) for i in range(600)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in [*rows, (900, None)]], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(400)] + [(None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    right = sum((i in kept) == (i % 3 == 2) for i in range(400, 600))
    assert right >= 190
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns


def test_language_of_held_out_texts(spark):
    alphabet = {"aa": "abcde ", "bb": "vwxyz "}
    draw = random.Random(3)
    rows = [(i, "".join(draw.choice(alphabet[g]) for _ in range(90)), g if i < 80 else None, None, None) for i in range(120) for g in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (500, None, None, None, None), (501, "12 34!", "aa", None, None)], DOCS)
    got = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] for i in range(80, 120))
    assert [got[i].lang_pred for i in (500, 501)] == ["und", "und"] and all(0 <= r.score <= 1 for r in got.values())


def test_vectors_against_all_pairs(spark):
    random_numbers = np.random.default_rng(5)
    centres = random_numbers.normal(size=(40, 16))
    table = [(i, (centres[i % 40] + random_numbers.normal(size=16) * 0.15 * (i % 4)).tolist()) for i in range(600)]
    table += [(1000 + i, table[3][1]) for i in range(5)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0]), (2005, [])]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()}
    ids, data = [i for i, _ in table], np.array([v for _, v in table])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    close = (data @ data.T >= 0.9) & ~np.eye(len(data), dtype=bool)
    assert sum(got[i].n_links for i in ids) >= 0.98 * close.sum()
    assert all(got[i].n_links <= n for i, n in zip(ids, close.sum(axis=1)))
    root = brute.smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close))])
    assert sum(got[i].component_id == root[i] for i in ids) >= 0.98 * len(ids)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_shards_are_even_and_keep_groups(docs, rows):
    many = docs.unionByName(docs.where("doc_id < 5")).unionByName(docs.where("doc_id = 7"))
    got = sharding.assign_shards(many, shards=4).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(got) == len(rows) + 6 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("texts, shards, split", [
    ([f"pair {i // 2}" for i in range(800)], 8, 0),  # fills every shard exactly
    ([f"three {i // 3}" for i in range(480)], 8, 0),
    ([f"three {i // 3}" for i in range(600)], 24, 8),  # 25 places hold eight groups, so eight of 200 fit nowhere
    (["hot"] * 300 + [f"own {i}" for i in range(600)], 6, 1),  # more than a shard holds
])
def test_shards_split_no_group_that_fits(spark, texts, shards, split):
    got = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=shards).collect()
    places, sizes = {}, {}
    for r in got:
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes.setdefault(r.shard, set()).add(r.slot)
    assert sum(len(s) > 1 for s in places.values()) == split
    assert len(got) == len(texts) and {len(s) for s in sizes.values()} == {len(texts) // shards}
    assert all(s == set(range(len(s))) for s in sizes.values())


def test_mix_meets_three_targets_at_once(spark):
    """Also where one value has too few tokens for the share asked: then less of everything is kept."""
    topics = ["plain words", "all rights reserved", "a | b | c", "write to me@example.org"]
    rows = [(i, topics[(i % 13) % 4], ("en", "de", None)[(i % 7) % 3], ("web", "news")[(i % 5) % 2], None) for i in range(9000)]
    docs = spark.createDataFrame([*rows, (None, "plain words", "en", "web", None)], DOCS)
    wanted = {
        "source": {"web": 0.5, "news": 0.5}, "lang": {"en": 0.3, "de": 0.3, None: 0.4}, "topic": {"prose": 0.1, "legal": 0.5, "listing": 0.2, "contact": 0.2},
    }
    targets = {name: spark.createDataFrame(list(t.items()), f"{name} string, target double") for name, t in wanted.items()}
    got = source_mix.mix(docs, targets, keep_share=0.9).toPandas()
    expected = got.tokens * got.probability
    assert got.target_error.max() <= source_mix.TOLERANCE and 0.2 < expected.sum() / got.tokens.sum() < 0.9
    for name, shares in wanted.items():
        for value, share in shares.items():
            held = expected[got[name].isna() if value is None else got[name] == value].sum()
            assert abs(held / expected.sum() - share) < 0.005, (name, value)
    kept = source_mix.sample_to_targets(docs.withColumn("row", F.lit("own")).withColumn("probability", F.lit(2)), targets, keep_share=0.9)
    assert {r.row for r in kept.collect()} == {"own"} and kept.count() == got.kept.sum()


def test_mix_reports_targets_that_contradict_each_other(spark):
    rows = [(i, "plain", ("en", "de")[i % 2], ("web", "news")[i % 2], None) for i in range(100)]
    targets = {name: spark.createDataFrame([(a, 0.9), (b, 0.1)], f"{name} string, target double") for name, a, b in [("source", "web", "news"), ("lang", "de", "en")]}
    assert source_mix.mix(spark.createDataFrame(rows, DOCS), targets).first().target_error > 0.1


def test_mix_meets_targets(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else None, "big" if i % 3 else "small", None) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    target = {"source": spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, target double")}
    got = source_mix.mix(docs, target, keep_share=0.5).where("kept").groupBy("source").count().collect()
    count = {r["source"]: r["count"] for r in got}
    assert abs(count["big"] / sum(count.values()) - 0.5) < 0.03 and abs(sum(count.values()) / 6000 - 0.5) < 0.03
    assert source_mix.sample_to_targets(docs.limit(0)).count() == 0


def test_url_rules_and_spread_of_trust(spark):
    link = '<a href="https://{}/x">'.format
    rows = [
        (1, "http://A.Example.COM/en/1?x", None), (2, "http://www.example.com/en/", None), (3, "http://b.net/es/", link("near.org")),
        (4, "http://near.org/x", link("b.net")), (5, "http://good.org#x", ""), (6, "http://c.com/", link("good.org") + link("GOOD.org")),
        (7, None, None), (8, "no url", None), (9, "http://com/x", None),
    ]
    got = {r.page_id: r for r in host_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("net/es/", "block"), 4: (None, "block"),
            5: (None, "allow"), 6: ("com/", "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("com/", "allow")}
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == want
    assert (got[1].host, got[1].path) == ("a.example.com", "/en/1") and (got[5].host, got[5].path, got[7].host) == ("good.org", "", "")


def test_trust_equals_plain_page_rank(spark):
    """Scores of both walks over a long chain of hosts with a branch and a loop."""
    edges = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(12)] + [("h2", "h0", 3.0), ("h5", "side", 1.0)]
    seeds = [("trust", "h0", 2.0), ("trust", "h3", 1.0), ("distrust", "h12", 1.0)]
    got = host_trust.propagate(spark.createDataFrame(edges, "from_host string, to_host string, n double"), spark.createDataFrame(seeds, "kind string, host string, weight double"), tolerance=1e-4)
    names = sorted({h for a, b, _ in edges for h in (a, b)})
    for kind in ("trust", "distrust"):
        step = np.zeros((len(names), len(names)))
        for a, b, n in edges:
            a, b = (a, b) if kind == "trust" else (b, a)
            step[names.index(b), names.index(a)] += n
        step /= np.maximum(step.sum(axis=0), 1e-300)
        start = np.array([sum(w for k, h, w in seeds if (k, h) == (kind, name)) for name in names])
        want = np.linalg.solve(np.eye(len(names)) - 0.85 * step, 0.15 * start / start.sum())
        found = {r.host: r.score for r in got.where(F.col("kind") == kind).collect()}
        assert np.abs(np.array([found.get(h, 0.0) for h in names]) - want).sum() < 1e-4
        assert all(h in found for h, w in zip(names, want) if w > 1e-3)


def test_walks_over_few_links_take_few_tasks(spark, monkeypatch):
    stored, store = [], host_trust.materialize
    monkeypatch.setattr(host_trust, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    edges = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(20)], "from_host string, to_host string, n double")
    seeds = spark.createDataFrame([("trust", "h0", 1.0), ("distrust", "h9", 1.0)], "kind string, host string, weight double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        host_trust.propagate(edges, seeds)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(stored) > 20 and all(df.rdd.getNumPartitions() == 1 for df in stored[1:])


def test_likely_rows_lose_no_wanted_row(spark):
    df = spark.range(-3000, 3000).select(F.xxhash64("id").alias("key"), "id").unionByName(spark.createDataFrame([(None, 1), (0, 2), (-1, 3)], "key long, id long"))
    wanted = df.where("id % 7 = 0 OR key IN (0, -1)").select("key")
    got = links.likely_rows(df, wanted, "key")
    assert got.columns == df.columns
    assert got.join(wanted, "key", "left_semi").count() == wanted.where("key IS NOT NULL").count()
    assert got.count() < 1.01 * wanted.count()
    assert links.likely_rows(df, wanted.limit(0), "key").count() == 0
