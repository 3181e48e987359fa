"""The text jobs on small made-up rows, against plain Python or known answers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import (chat, decontamination, language, mixing, pii, quality, simhash, substring_dedup,
                         toxicity, url_filter)
from farebox.llm.expressions import running_totals, word_count

DOCS = "doc_id long, text string, source string, size string, key string"  # the last two clash with names used inside


def documents(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, (sources or {}).get(i), "x", None) for i, t in enumerate(texts)], DOCS)


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_running_totals(spark):
    xs = list(range(2500))
    got = spark.range(1).select(running_totals(F.array(*map(F.lit, xs)), 100)[2499], running_totals(
        F.array().cast("array<int>"))).first()
    assert tuple(got) == (sum(xs), [])


def test_url_rules(spark):
    urls = {"http://a.Example.org/es/1": ("example.org/es/", "block"), "https://example.org/en/12": ("example.org/en/1", "block"),
            "https://notexample.org/es/": ("org/", "allow"), "http://x.com/frx": (None, "allow"), "http://x.com": (None, "allow"),
            "http://spam.net/": (None, "block"), None: (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = url_filter.rule_table(spark, url_filter.HOST_RULES + url_filter.PATTERN_RULES)
    got = [(r.page_id, (r.rule, r.verdict)) for r in url_filter.judge_urls(pages, rules).collect()]
    assert sorted(got, key=str) == sorted(list(enumerate(urls.values())) * 2, key=str)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_quality_drops_lines_then_documents(spark):
    good = "One two three four five six seven, eight nine ten eleven twelve."
    rows = quality.clean_lines(documents(spark, [
        f"{good}\n{good[::-1]}\nHome | News | Sport | About", "w | x | y | z | v\n" * 9, None, "", good + " " + good + " " + good])).orderBy("doc_id").collect()
    first = rows[0]["quality"]
    assert first["kept"] and first["clean_text"] == f"{good}\n{good[::-1]}"
    assert [r["quality"]["kept"] for r in rows[1:]] == [False] * 4
    assert rows[4]["quality"]["n_repeat_words"] == 36 and rows[2]["quality"]["n_words"] == 0


def test_personal_data(spark):
    # Made-up addresses and numbers; the card and the account only pass their checksums.
    text = "é mail a.b@c.org, ip 10.0.0.256 or 10.0.0.7, card 4111 1111 1111 1111, account GB82 WEST 1234 5698 7654 32."
    docs = documents(spark, [text, None, "", "SSN: 123-45-6789", "part 123-45-6789", "1" * 200_000, "@" * 50_000])
    found = [[s["value"] for s in r["pii"]] for r in pii.find_pii(docs).orderBy("doc_id").collect()]
    assert found == [["a.b@c.org", "10.0.0.7", "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"],
                     [], [], ["123-45-6789"], [], [], []]
    masked = [r["text"] for r in pii.mask_pii(docs).orderBy("doc_id").collect()]
    assert masked[0] == "é mail <email>, ip 10.0.0.256 or <ip>, card <card>, account <iban>." and masked[1] is None
    assert pii.mask_pii(docs).columns == docs.columns


@pytest.mark.parametrize("after", ["", " On Monday", " BIC CAIXESBB", " 12 times", " 2024", ". Or"])
def test_bank_accounts_end_where_the_country_says(spark, after):
    # Made-up or published sample accounts of 16, 20, 24 and 28 characters; they only pass their checksums.
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332",
                "ES9121000418450200051332", "PL61 1090 1014 0000 0712 1981 2874"]
    masked = pii.mask_pii(documents(spark, [f"Pay {a}{after}" for a in accounts])).select("text").collect()
    assert [r["text"] for r in masked] == [f"Pay <iban>{after}"] * len(accounts)


def test_a_long_span_hides_all_within_it(spark):
    # A made-up address whose local part joins many IP addresses.
    long = "_".join(f"10.0.0.{i}" for i in range(1, 13)) + "@mail.example.org"
    masked = pii.mask_pii(documents(spark, [f"to {long} and a@b.org."])).first()["text"]
    assert masked == "to <email> and <email>."


def test_masking_takes_time_in_proportion(spark):
    # Made-up addresses, 80,000 in one text and some hundred with gaps and overlaps in another.
    parts = [f"é{i} u{i}@a.org" if i % 3 else f"1.2.3.{i % 256}@b.org;" for i in range(700)]
    docs = documents(spark, ["a@b.org " * 80_000, " ".join(parts)])
    long, short = [r["text"] for r in pii.mask_pii(docs).orderBy("doc_id").collect()]
    assert long == "<email> " * 80_000
    assert short == " ".join(f"é{i} <email>" if i % 3 else "<email>;" for i in range(700))


def test_targets_fill_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # b weighs 2, NULL (last) 5: NULL stops at twice its size and b takes the rest.
    assert got == pytest.approx({"a": 20, None: 2000, "c": 0, "b": 995})


def test_mix_reaches_targets_and_splits_exactly(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(600)] + [None, ""]
    docs = documents(spark, texts, {i: "abc"[min(2, i % 7)] for i in range(500)})
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), block_words=500, shard_words=4000).cache()
    for r in mixed.groupBy("source").agg(F.first("mix.target").alias("target"),
                                         F.sum(F.col("mix.size") * F.size("mix.draws")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 60
    assert mixed.count() == 602 and mixed.agg(F.max(F.size("mix.draws"))).first()[0] <= 2
    shards = mixing.shuffled_shards(mixed)
    assert shards.columns == docs.columns + ["shard"] and shards.select("shard").distinct().count() > 3
    assert mixing.mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_a_third_of_the_keys_may_be_missing(spark):
    rng = random.Random(11)
    rows = [(None if i % 3 == 0 else i % 50, sentence(rng, rng.randrange(1, 60)), "ab"[i % 2]) for i in range(1500)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_count(F.col("text")), block_words=500)
    for r in mixed.groupBy("source").agg(F.first("mix.target").alias("target"),
                                         F.sum(F.col("mix.size") * F.size("mix.draws")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 60


@pytest.mark.parametrize("blocks, shards", [((40, 7, 1), 5), ((60_000, 700, 24_000), 300)])
def test_quotas_are_split_without_loss(spark, blocks, shards):
    quotas = spark.createDataFrame(list(enumerate(blocks, 1)), "source_no int, blocks long")
    rows = mixing.split_quotas(quotas, shards).collect()
    got = {(r["source_no"], r["shard"]): r["blocks"] for r in rows}
    per_shard = [sum(got.get((s, i), 0) for s in (1, 2, 3)) for i in range(shards)]
    assert tuple(sum(n for (s, _), n in got.items() if s == source) for source in (1, 2, 3)) == blocks
    assert max(per_shard) - min(per_shard) <= 2 and min(per_shard) >= sum(blocks) // shards - 1
    # Every shard is a fair draw: a source's share strays little from its share of the whole.
    for source, n in enumerate(blocks, 1):
        mean = n / shards
        assert all(abs(got.get((source, i), 0) - mean) <= 6 * mean ** 0.5 + 1 for i in range(shards))


@pytest.mark.parametrize("own, others, places", [(9, 14, 8), (3, 200, 60), (40, 5, 42), (1, 0, 1), (0, 7, 3), (5, 5, 0), (600, 900, 700)])
def test_draws_follow_the_hypergeometric_distribution(spark, own, others, places):
    n = 20_000
    args = [F.lit(x).cast("long") for x in (own, others, places)]
    drawn = spark.range(n).select(mixing._drawn(*args, (F.col("id") + 0.5) / n).alias("k"))
    got = {r["k"]: r["count"] / n for r in drawn.groupBy("k").count().collect()}
    exact = {k: math.comb(own, k) * math.comb(others, places - k) / math.comb(own + others, places) for k in range(places + 1)}
    # Evenly spaced picks leave no room for chance: each share is right to within one pick at either end.
    assert all(abs(got.get(k, 0) - p) <= 1.5 / n for k, p in exact.items()) and set(got) <= set(exact)


def test_half_a_billion_blocks_are_split_at_once(spark):
    blocks = (500_000_000, 3, 70_000_000)
    rows = mixing.split_quotas(spark.createDataFrame(list(enumerate(blocks, 1)), "source_no int, blocks long"), 4).collect()
    for source, n in enumerate(blocks, 1):
        shares = [r["blocks"] for r in rows if r["source_no"] == source]
        assert sum(shares) == n and all(abs(x - n / 4) < 6 * (n / 4) ** 0.5 + 1 for x in shares)
    assert max(Counter(r["shard"] for r in rows).values()) <= 3


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_bit_sliced_links_match_all_pairs(bits):
    rng = random.Random(bits)
    centre = [rng.getrandbits(64) for _ in range(3)]
    block = np.array(list({rng.choice(centre) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))})
                           for _ in range(200)}), np.uint64)

    def groups(pairs):
        root = {int(x): int(x) for x in block}
        for _ in range(len(root)):
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root
    near = [(int(a), int(b)) for a in block for b in block if a < b and int(a ^ b).bit_count() <= bits]
    a, b = simhash.linked([block.view(np.int64)], bits)
    assert groups(near) == groups([(int(x), int(y)) for x, y in zip(a.view(np.uint64), b.view(np.uint64))])


def test_near_groups(spark):
    text = sentence(random.Random(2), 400)
    docs = documents(spark, [text, text.upper(), text + " more", None, "", "other words here entirely"])
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_groups(docs).collect()}
    assert (got[0], got[1], got[3], got[4], got[5]) == (0, 0, 3, 3, 5)
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_leaks_tolerate_substitutions(spark):
    rng = random.Random(3)
    item, around = sentence(rng, 30).split(), sentence(rng, 40)
    changed = [("new" if i in (7, 19) else w) for i, w in enumerate(item)]
    tests = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    docs = documents(spark, [f"{around} {' '.join(item).upper()}, {around}", f"{around} {' '.join(changed)}",
                             around, None, "", " ".join(item[:9]) + " " + around])
    found = {(r["doc_id"], r["item_id"], r["words"]) for r in decontamination.find_leaks(docs, tests).collect()}
    assert found == {(0, 5, 30), (1, 5, 28)}


def test_an_item_of_a_few_words_fills_a_line(spark):
    tests = spark.createDataFrame([(1, "Yes"), (2, "The answer\nis blue")], "item_id long, text string")
    texts = ["we saw the yes sign at sea", "Question?\n yes.\nNext", "YES", "so the answer is blue", "the answer\nis blue",
             "the answer is blue\nthen", "the answer is\nblue now", None, "\n\nyes"]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), tests).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (5, 2), (8, 1)}


def test_short_items_leak_with_one_word_in_five_changed(spark):
    rng = random.Random(9)
    items = {n: sentence(rng, n).split() for n in range(1, 20)}
    texts, expected = [], set()
    for n, words in items.items():
        for changed in ([()] if n < 8 else [(), *((i,) for i in range(n)), tuple(rng.sample(range(n), n // 5)), tuple(range(3, n, 5))[:n // 5]]):
            expected.add((len(texts), n, n - len(changed)))
            between = " " if n >= 8 else "\n"
            texts.append(between.join([sentence(rng, 9), " ".join("new" if i in changed else w for i, w in enumerate(words)), sentence(rng, 9)]))
        if n >= 8:  # too many words are changed
            texts.append(" ".join("new" if i % 4 == 1 else w for i, w in enumerate(words)))
    tests = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["words"]) for r in decontamination.find_leaks(documents(spark, texts), tests).collect()}
    assert found == expected


def test_possible_leaks_travel_without_their_words(spark):
    """What leaves the scan grows with the matches of a long document, not with matches times words."""
    rng = random.Random(8)
    item = sentence(rng, 30)
    texts = [decontamination.word_hashes(f"{item} {item} x {item}".encode() * n) for n in (1, 100)]
    table = spark.createDataFrame([(int(h),) for _, found, _ in decontamination.item_seeds(
        decontamination.word_hashes(item.encode())) for h in found.view(np.int64)], "hash long")
    both = table.select(F.explode(F.array("hash", F.shiftright("hash", 32))).alias("hash"))
    present = decontamination.bitmap_of(both, "hash", decontamination.filter_bits(table.count()))
    sent = [sum(a.size for part in decontamination.candidate_windows([t], list(decontamination.MASKS), present)
                for a in part[:3]) for t in texts]
    assert 0 < sent[1] <= 101 * sent[0]
    assert decontamination.filter_bits(4_000_000) > decontamination.filter_bits(6_000)
    docs, tests = documents(spark, [f"{item} {item} x {item} " * 100]), spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, tests).collect()] == [(0, 1, 30)]


@pytest.mark.parametrize("hot", [100_000, 1])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT", hot)
    rng = random.Random(4)
    shared, own = sentence(rng, 70).split(), [sentence(rng, 60).split() for _ in range(4)]
    texts = [own[0] + shared, shared + own[1], own[2] + shared[:49], own[3] + shared[5:60] + own[3]]
    docs = documents(spark, [" \n".join(t) for t in texts] + [None, ""])
    got = {r["doc_id"]: r["deduplicated"] for r in substring_dedup.without_repeats(docs).collect()}
    left = [" ".join(texts[0]), " ".join(own[1]), " ".join(texts[2]), " ".join(own[3] + own[3]), "", ""]
    assert [got[i]["text"] for i in range(6)] == left and got[3]["n_removed"] == 55


def test_a_repeated_word_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT", 100_000)
    listed, bitmap_of = [], substring_dedup.bitmap_of
    monkeypatch.setattr(substring_dedup, "bitmap_of", lambda values, *a: listed.append(values.count()) or bitmap_of(values, *a))
    docs = documents(spark, ["na " * 30_000, "na " * 20_000 + "end", "one two three " * 10_000, "one two three " * 9_000])
    got = [r["deduplicated"]["text"] for r in substring_dedup.without_repeats(docs).orderBy("doc_id").collect()]
    assert [len(t.split()) for t in got] == [30_000, 1, 30_000, 0] and listed == [listed[0], 2]
    assert len(list(substring_dedup.digests([b"one", b"two"] * 500, 0, 951, 50))) == 2


def test_copies_take_no_places_in_a_dictionary(spark):
    rows = [(f"text {chr(97 + i) * 5}", "aa") for i in range(8) for _ in range(50)]
    learned = language.language_dictionaries(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=8)
    assert sorted(learned["aa"].decode().split()[1::2]) == [chr(97 + i) * 5 for i in range(8)]


def test_languages_by_compression(spark):
    rng = random.Random(5)
    words = {lang: sentence(rng, 60).split() for lang in ("aa", "bb")}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(say(lang, 80), lang) for lang in words for _ in range(20)]
    learned = language.language_dictionaries(spark.createDataFrame(rows + [(None, "cc"), ("x", None)], "text string, lang string"))
    docs = documents(spark, [say("bb", 50), say("aa", 5000), None, "123 !? ½ ② Ⅷ"])
    guess = [r[0] for r in docs.orderBy("doc_id").select(language.identify(learned)("text")).collect()]
    assert [g["lang"] for g in guess] == ["bb", "aa", "und", "und"] and guess[0]["accepted"]
    assert docs.select(language.identify({})("text")["lang"]).first()[0] == "und"


def test_toxicity_learns_pairs(spark):
    """Two terms are toxic only together, which no sum of single weights can tell."""
    rng = random.Random(6)
    rows = [(" ".join(rng.sample(["red"] * a + ["fox"] * b + rng.sample(["sun", "sea", "sky", "oak"], 2), a + b + 2)), a * b)
            for _ in range(250) for a in (0, 1) for b in (0, 1)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows + [(None, None)], "text string, toxic int"), epochs=40)
    docs = documents(spark, ["red fox sea", "red oak sea", "fox oak sea", None])
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_toxicity_learns_pairs_of_which_neither_word_tells(spark):
    """Each word is as common in toxic texts as in others; only which two meet matters."""
    rng = random.Random(7)
    rows = [(" ".join(rng.sample([a, b, *rng.sample(["sun", "sea", "sky", "oak", "elm"], 3)], 5)), int((a == "red") == (b == "fox")))
            for _ in range(250) for a in ("red", "tan") for b in ("fox", "cat")]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), epochs=60, positive=1.0)
    docs = documents(spark, ["red fox sea", "tan cat sun", "red cat sea", "tan fox oak"])
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:])


def test_texts_without_telling_terms_score_like_empty_ones(spark):
    rng = random.Random(8)
    rows = [(" ".join(rng.choices(["sun", "sea", "sky", "oak"], k=5) + ["vile"] * (i % 10 == 0)), int(i % 10 == 0)) for i in range(1000)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    scores = [r[0] for r in documents(spark, ["", None, "new words", "vile sea"]).orderBy("doc_id").select(
        toxicity.toxicity(model, F.col("text"))).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]


def test_chat_round_trip(spark):
    # Made-up turns that look like the template's own markup.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "\\\\###"), (2, 0, "assistant", "é"),
             (3, 0, None, None), (3, 0, "a:b\\", "</turn>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    template = chat.Template()
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert [got[i]["valid"] for i in (1, 2, 3)] == [True, False, False] and got[1]["loss_chars"] == 5
    for _, _, role, text in turns[:3] + turns[4:]:
        assert template.read("".join(s for s, _ in template.segments(role, text))) == (role, text)
    assert len(re.findall("</turn>\n", "".join(s for s, _ in template.segments("user", "</turn>\n")))) == 2
