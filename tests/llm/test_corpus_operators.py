"""The corpus operators against brute-force versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickguard.llm import (
    decontaminate,
    host_reputation,
    maxscore,
    packing,
    pii,
    quality,
    repeats,
    ring_shards,
    simhash,
    toxicity,
)
from clickguard.llm.components import connected_components
from clickguard.llm.words import hash_words


def words(n, seed, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


#: Null, empty and blank texts, repeated texts and one very long text.
ODD = [None, "", " \n\t", "one", "one", words(60, 1), words(60, 1), words(20_000, 2)]


def documents(spark, texts):
    """Rows with columns that clash with those that the operators add."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string, shard string")


def test_word_hashes_tell_words_apart_and_equal_ones_match():
    texts = ["a bb a", None, "", "bb\tccc " + "z" * 70_000]
    found = hash_words(pa.array(texts))
    plain = [w for t in texts for w in (t or "").split()]
    assert np.diff(found.first).tolist() == [3, 0, 0, 3]
    assert [found.hash.tolist().index(h) for h in found.hash] == [plain.index(w) for w in plain]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(1, 5)] + [(9, 9), (3, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 100 for i in range(101, 141)} | {k: 1 for k in (2, 3, 4, 7)}
    assert {r.node: r.component for r in found} == expected


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    base = words(300, 3).split()
    texts = ODD + [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 300, 15)]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint & (1 << 64) - 1 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_missing_and_repeated_ids_lose_no_document(spark):
    texts = [words(50, k) for k in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (8, texts[4]), (None, texts[4]), (None, None), (9, "")]
    found = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in found) == Counter(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, "")])
    groups = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.count() == len(rows)


def test_repeated_passages_match_a_plain_scan(spark):
    shared = words(45, 5)
    texts = ODD + [f"{words(30, 6)} {shared} {words(30, 7)}", f"{words(9, 8)} {shared}", f"{shared} {shared}"]
    found = {r.doc_id: r for r in repeats.drop_repeated_passages(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        w = (text or "").split()
        covered = set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                covered.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        left = " ".join(x for k, x in enumerate(w) if k not in covered)
        assert (found[i].kept, found[i].n_words, found[i].n_removed) == (left, len(w), len(covered))


def test_repeats_among_documents_without_an_id_of_their_own(spark):
    shared = words(45, 99)
    texts = [f"{words(30, k)} {shared} {words(9 * k, k + 50)}" for k in range(6)]
    rows = list(zip([None, None, 3, 3, 3, 4], texts, strict=True)) + [(3, texts[2]), (None, None), (3, ""), (None, "one")]
    found = repeats.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words) for r in found) == Counter((i, len((t or "").split())) for i, t in rows)
    whole = [r for r in found if r.n_words > 1 and not r.n_removed]
    assert len(whole) == 1 and whole[0].doc_id is None
    assert all(r.n_removed == 45 for r in found if r.n_words > 1 and r != whole[0])
    assert repeats.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_are_even_gapless_and_move_little(spark):
    rows = documents(spark, [str(i) for i in range(1003)])
    before, after = ({r.doc_id: r for r in ring_shards.assign_shards(rows, n).collect()} for n in (7, 8))
    for found, n in ((before, 7), (after, 8)):
        slots = [sorted(r.slot for r in found.values() if r.shard == s) for s in range(n)]
        assert all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sum(before[i].shard != after[i].shard for i in before) < 1003 * 0.5
    assert ring_shards.assign_shards(rows.limit(0), 4).count() == 0


def test_leaks_are_found_with_substitutions_and_nothing_else(spark):
    item = words(40, 11).split()
    changed = [("other" if k % 10 == 4 else w) for k, w in enumerate(item)]
    texts = ODD + [f"{words(50, 12)} {' '.join(item)}, end", " ".join(changed).upper(), " ".join(item[:20])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.overlap, r.first_word) for r in found} == {(8, 1, 1.0, 50), (9, 1, 0.9, 0)}
    assert decontaminate.drop_contaminated(documents(spark, texts), benchmark).count() == len(texts) - 2


def test_short_items_are_found_whichever_words_changed(spark):
    texts, expected = [], set()
    items = {n: words(n, 200 + n, 10**6).split() for n in (3, 8, 9, 10, 15)}
    for n, item in items.items():
        for changed in combinations(range(n), n // 5 if n > 8 else 0):
            expected.add((len(texts), n))
            texts.append(" ".join(["before", *("other" if k in changed else w for k, w in enumerate(item)), "after"]))
    texts.append(" ".join(items[8][:7]))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_masks_leave_one_seed_whole_however_words_change():
    """Every pattern of allowed changes of an item up to 24 words long; longer ones at random."""
    pick = random.Random(9)
    for n in range(2, 90):
        (block, masks), starts = decontaminate.windows(n)
        seeds = [{start + k + j for k in mask for j in range(block)} for start in starts for mask in masks]
        assert max(map(max, seeds)) < n
        changes = n // 5 if n > decontaminate.UNCHANGED_WORDS else 0
        patterns = combinations(range(n), changes) if n < 25 else [pick.sample(range(n), changes) for _ in range(500)]
        assert all(any(seed.isdisjoint(p) for seed in seeds) for p in patterns)


def test_a_very_long_item_is_found(spark):
    item = words(15_000, 310, 10**6).split()
    texts = [" ".join(item), " ".join(item[7_003:7_040]), " ".join(item[100:120])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.first_word) for r in found} == {(0, 0), (1, -7_003)}


def test_long_passages_of_an_item_are_leaks(spark):
    item = words(59, 300, 10**6).split()
    part = item[7:52]
    part[20] = "other"
    texts = [f"{words(20, 301)} {' '.join(part)} {words(20, 302)}", " ".join(item[:45]), " ".join(item[14:]),
             " ".join(item[:20])]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.first_word, round(r.overlap * 59)) for r in found} == {(0, 13, 44), (1, 0, 45), (2, -14, 45)}


def test_the_plan_does_not_depend_on_the_order_of_the_benchmark(spark, monkeypatch):
    """Items of every kind, in two orders and numbers of partitions, give the documents' seeds in one order."""
    seen, plain = [], decontaminate._with_seeds
    monkeypatch.setattr(decontaminate, "_with_seeds", lambda rows, kinds: (
        seen.append(kinds) if "doc_id" in rows.columns else None, plain(rows, kinds))[1])
    items = [(n, words(n, 400 + n)) for n in (5, 9, 12, 3, 17, 40, 7)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, rows in ((1, items), (5, items[::-1]), (8, items)):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            decontaminate.find_benchmark_items(documents(spark, ODD[:6]), spark.createDataFrame(
                rows, "item_id long, text string"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(seen) == 3 and seen[0] == seen[1] == seen[2]


def test_top_k_matches_all_scores_with_ties(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (300, 8))
    vectors[100:140] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)],
                                 "vec_id long, terms array<long>")
    found = maxscore.search_top_k(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    expected = set()
    for q in range(0, 300, 20):
        ranked = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("text, expected", [
    ("mail a.b@c.example and x@y", [("a.b@c.example", "email")]),
    ("0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1", [("0" * 5000 + ".1.1.1", "ip")]),
    ("from 10.0.0.255 or 10.0.0.256", [("10.0.0.255", "ip")]),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", [("4111 1111 1111 1111", "card")]),
    ("card 4111-1111-1111-1111.", [("4111-1111-1111-1111", "card")]),
    ("call +1 (555) 010-9999 now", [("+1 (555) 010-9999", "phone")]),
    ("a@b.c%d@e.f", [("a@b.c", "email"), ("%d@e.f", "email")]),
    ("@" * 5 + "x" * 100_000, []),
])
def test_patterns_find_personal_data(text, expected):
    """The values are made up; the card number is a well-known test number."""
    assert [(text[a:b], pii.KINDS[k]) for a, k, b in pii.find_personal_data(text)] == expected


def test_terms_that_disclose_a_value_are_replaced_with_it(spark):
    """The person and the address are made up for the test."""
    texts = ODD + [f"{words(8, k)} Xanthippe wrote from xa@mail.example {words(8, k + 50)}" for k in range(20, 26)]
    texts += [f"wrote from {words(30, k)}" for k in range(30, 60)]
    found = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(ODD))] == ODD
    assert all("Xanthippe" not in found[i] and "wrote from <email>" in found[i] for i in range(8, 14))


def test_disclosing_terms_are_found_far_from_the_value_and_without_it(spark):
    """The person and the address are made up for the test."""
    texts = [f"Xanthippe {words(150, k)} xa@mail.example {words(8, k + 50)}" for k in (20, 21)]
    texts += [f"é {words(9, 70)} XANTHIPPE, {words(9, 71)}"] + [words(30, k) for k in range(100, 400)]
    copy = f"Quillonius {words(60, 80)} qu@mail.example"
    texts += [copy, copy]
    found = {r.doc_id: r.text for r in pii.sanitise(documents(spark, texts)).collect()}
    assert all(found[i].startswith("<term> w") and "<email>" in found[i] for i in (0, 1))
    assert found[2] == texts[2].replace("XANTHIPPE", "<term>")
    assert [found[i] for i in range(3, 303)] == texts[3:303]
    assert found[303] == found[304] == copy.replace("qu@mail.example", "<email>")


def test_packing_keeps_every_token_once(spark):
    path = packing.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    texts = ODD + ["Two  spaces.  Here", " lead and trail ", "\n\n the end."]
    rows = packing.pack_documents(documents(spark, texts).coalesce(1)).toPandas()
    encoding = packing.PieceTokenizer(path).encoding
    for i, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*encoding.encode_ordinary(texts[i] or ""), 1], "<u4")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert rows.doc_id.nunique() == len(texts)
    in_place = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert in_place.sum().max() <= 2048
    assert ((in_place.cumsum() - rows.length).sort_index() == rows.offset.sort_index()).all()


def test_added_tokens_in_a_text_get_their_own_id():
    folder = packing.os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = ["<|endoftext|>", "one two\n <|endoftext|> three", "a<|endoftext|><|endoftext|>  b", "no <|end|> mark"]
    found = packing.PieceTokenizer(f"{folder}/byte_bpe_50k.tiktoken").encode(texts)
    assert [ids.tolist() for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert found[0].tolist() == [50256]


def test_best_cuts_cost_least():
    ends, costs = np.array([3, 5, 9, 10, 14, 17]), np.array([0, 2, 0, 1, 0, 0])

    def cheapest(start):
        at = ends[start - 1] if start else 0
        if start == len(ends):
            return 0
        return min(8 - (ends[k] - at) + costs[k] + cheapest(k + 1) for k in range(start, len(ends)) if ends[k] - at <= 8)

    cuts = packing.best_cuts(ends, costs, 8)
    at = np.concatenate([[0], ends[cuts]])
    assert (8 - np.diff(at)).sum() + costs[cuts].sum() == cheapest(0)


def test_urls_follow_the_longest_rule_then_the_host(spark):
    rules = [("example", "/", "allow"), ("bad.example", "/", "block"), ("bad.example", "/ok", "allow")]
    urls = [None, "no url", "http://Bad.Example/x?y", "http://www.bad.example/ok/1", "http://example#f",
            *["http://bad.example/n"] * 40, "http://bad.example", "http://good.example/a"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in host_reputation.judge_urls(rows, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule) == ("", "", None)
    assert (found[2].host, found[2].path, found[2].rule, found[2].verdict) == ("bad.example", "/x", "bad.example/", "block")
    assert (found[3].rule, found[4].rule) == ("bad.example/ok", None)
    assert (found[45].rule, found[45].verdict, found[46].verdict) == (None, "block", "allow")
    assert len(found) == len(urls)


def test_rules_for_paths_say_nothing_about_the_rest_of_a_host(spark):
    rules = [("good.example", "/", "allow"), ("mixed.test", "/ads/", "block")]
    urls = ["http://mixed.test/ads/1"] * 40 + ["http://good.example/"] * 5 + ["http://mixed.test/news"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in host_reputation.judge_urls(rows, rules).collect()}
    assert (found[0], found[45]) == ("block", "allow")


def test_hosts_with_bad_pages_are_blocked(spark):
    rows = [(f"http://{host}.test/{k}", int(k % 10 < good)) for host, good in (("fine", 9), ("spam", 1)) for k in range(60)]
    rows += [("http://fine.test/new", None), ("http://spam.test/new", None), ("http://spam.test/docs/", 0), (None, 1), ("x", None)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "url string, good int, verdict string")
    found = host_reputation.judge_urls(pages, [("spam.test", "/docs/", "allow")], "good").collect()
    assert {(r.host, r.path == "/docs/", r.verdict) for r in found} == {
        ("fine.test", False, "allow"), ("spam.test", False, "block"), ("spam.test", True, "allow"), ("", False, "allow")}
    assert len(found) == len(rows)
    assert host_reputation.judge_urls(pages.limit(0), [], "good").count() == 0


def test_page_text_leaves_out_what_readers_do_not_see(spark):
    html = ["<nav><a>Menu</a></nav><!-- ad --><script>x='</p>'</script><p>One &amp;lt; <b>two</b>", None, "", "a < b" * 50_000, "a<script>" * 50_000]
    found = spark.createDataFrame([(h,) for h in html], "html string").select(host_reputation.page_text(F.col("html"))).collect()
    assert " ".join(found[0][0].split()) == "One &lt; two"
    assert found[1][0] is None and found[2][0] == "" and found[3][0] == html[3] and found[4][0] == "a "


def test_sites_under_a_suffix_of_two_labels_are_told_apart(spark):
    outcomes = [(f"{h}.bad.co.uk", 0) for h in "abc"] * 20 + [(f"{h}.good.co.uk", 1) for h in "abc"] * 20
    rows = spark.createDataFrame([*outcomes, ("new.bad.co.uk", None), ("new.good.co.uk", None)], "host string, good int")
    rate = {r.host: r.rate for r in host_reputation.host_reputation(rows).collect()}
    assert rate["new.bad.co.uk"] < 0.3 and rate["new.good.co.uk"] > 0.7


def test_classifiers_learn_and_score_odd_rows(spark):
    """The rude word is made up."""
    texts = ODD + [words(40, k) + (" grumblefool" if k % 4 == 0 else "") for k in range(600)]
    rows = documents(spark, texts)
    rude = rows.where("text like '%grumblefool%'").select("doc_id", F.lit(1).alias("label"))
    some = rude.where("doc_id % 3 = 0")
    labelled = rows.select("doc_id").join(rude, "doc_id", "left").fillna(0)
    for scored in (quality.score_quality(rows, quality.fit_quality_classifier(rows, labelled)),
                   toxicity.score_toxicity(rows, toxicity.fit_toxicity_classifier(rows, some, 0.25))):
        found = scored.join(labelled, "doc_id").select("score", "label").toPandas()
        assert len(found) == len(texts) and found.score.between(0, 1).all()
        assert found[found.label == 1].score.mean() > found[found.label == 0].score.mean() + 0.3
    nothing = rows.limit(0)
    assert quality.score_quality(rows, quality.fit_quality_classifier(nothing, labelled.limit(0))).where(
        "score = 0.5").count() == len(texts)
