"""The text jobs over whole folders of made-up rows, against plain Python that does one document at a time."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from farebox.llm import chat, language, mixing, pii, quality, simhash, substring_dedup, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def say(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Copies, shared passages, personal data, furniture and texts without words; names and numbers are invented."""
    rng = random.Random(12)
    passages = [say(rng, n) for n in (49, 50, 51, 120)]
    personal = ["a.b+c@mail.example.org", "x@y", "10.0.0.7", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
                "4111  1111 1111 1111", "+44 (20) 7946-0958", "+1 2", "+123456789012345678", "é1.2.3.4@b.org", "00000000000000000000"]
    texts: list[str | None] = [None, "", " \n\t ", "\u00a0", "one", "one two", "Été İstanbul ß 🙂 one", "na " * 400, "a b c d e f g h " * 30]
    for i in range(90):
        parts = [say(rng, rng.randrange(1, 60)) for _ in range(3)]
        parts[1:1] = rng.sample(passages, rng.randrange(3)) + rng.sample(personal, rng.randrange(4))
        text = rng.choice([" ", "\n", " \r\n", "\u2003 ", ", "]).join(parts)
        texts += [text] * rng.choice((1, 1, 1, 2)) + ([text.upper()] if i % 9 == 0 else []) + ([text + " more | # *"] if i % 7 == 0 else [])
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The made-up documents with ids out of order, their labels, and a folder of empty tables."""
    root, texts = str(tmp_path_factory.mktemp("texts")), made_up_texts()
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = [(i, t, ("aa", "bb", None)[i % 3], ("x", "y", "z", None)[min(3, i % 6)], i % 2) for i, t in zip(ids, texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{root}/none/documents.parquet")
    labels = "doc_id long, quality int, toxic int"
    spark.createDataFrame([(r[0], 1, int("aa" in (r[1] or ""))) for r in rows], labels).write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([], labels).write.parquet(f"{root}/none/labels.parquet")
    return root, {r[0]: r for r in rows}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("job", [language.document_languages, quality.document_quality, simhash.document_near_groups, toxicity.document_toxicity,
                                 pii.document_pii, substring_dedup.document_remainders, mixing.document_mix])
def test_no_documents(spark, folder, job):
    assert job(spark, f"{folder[0]}/none").count() == 0


def test_quality_measures(spark, folder):
    def plain(text):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
    got = by_id(quality.document_quality(spark, folder[0]))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(r[c] for c in names) for i, r in got.items()} == {i: plain(r[1]) for i, r in folder[1].items()}
    assert not any(r["kept"] and r["base_failed"] for r in got.values()) and any(r["kept"] for r in got.values())


def test_fingerprints_and_groups(spark, folder):
    def plain(text):
        words = WORD.findall((text or "").translate(UPPER))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = {i: plain(r[1]) for i, r in folder[1].items()}
    group = {i: i for i in prints}
    while True:
        smaller = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if smaller == group:
            break
        group = smaller
    got = by_id(simhash.document_near_groups(spark, folder[0]))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data_by_kind(spark, folder):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}

    def plain(text):
        spans = sorted((m.start(), no, m.end(), kind) for no, (kind, (pattern, valid)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text or "") if valid(m[0]))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        return [sum(s[3] == k for s in spans) for k in kinds], hashlib.sha256(listed.encode()).hexdigest()
    got = by_id(pii.document_pii(spark, folder[0]))
    expected = {i: plain(r[1]) for i, r in folder[1].items()}
    assert {i: ([r[f"n_{k}"] for k in kinds], r["base_sha256"]) for i, r in got.items()} == expected
    assert all(sum(counts[k] for counts, _ in expected.values()) for k in range(4))


def test_passages_of_earlier_documents_are_removed(spark, folder):
    words = {i: WORD.findall(r[1] or "") for i, r in folder[1].items()}
    first: dict = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)

    def plain(i):
        gone = {at + j for at in range(len(words[i]) - 49) if first[tuple(words[i][at:at + 50])] < i for j in range(50)}
        kept = " ".join(w for at, w in enumerate(words[i]) if at not in gone)
        return len(words[i]), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    got = by_id(substring_dedup.document_remainders(spark, folder[0]))
    expected = {i: plain(i) for i in words}
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in got.items()} == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 20


def test_mix_sizes_and_targets(spark, folder):
    size = {i: len(WORD.findall(r[1] or "")) for i, r in folder[1].items()}
    total: Counter = Counter()
    for i, r in folder[1].items():
        total[r[3]] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, left = {}, 1.5 * sum(size.values())
    while True:  # a source above its limit stops there, and the others share what is left
        open_ = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * total[s]]
        if not full:
            target |= share
            break
        for s in full:
            target[s] = 2.0 * total[s]
            left -= target[s]
    rows, again = (by_id(mixing.document_mix(spark, folder[0])) for _ in range(2))
    taken: dict = defaultdict(int)
    for i, r in rows.items():
        source = folder[1][i][3]
        assert (r["size"], r["source_size"]) == (size[i], total[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 2 * size[i] and (size[i] == 0 or r["taken"] % size[i] == 0)
        taken[source] += r["taken"]
    assert rows == again and all(abs(taken[s] - target[s]) <= max(size.values()) for s in order)


def test_a_long_list_of_url_rules(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("abc", k=rng.randrange(1, 4)))
    rules = {}
    for _ in range(1500):
        host, path = ".".join(name() for _ in range(rng.randrange(1, 4))), rng.choice(["/", f"/{name()}", f"/{name()}/", f"/{name()}/{name()}"])
        rules[host + path] = (host, path, rng.choice(["allow", "block"]))
    urls = [f"{rng.choice(['http', 'x://y'])}://{'.'.join(name() for _ in range(rng.randrange(1, 5)))}{rng.choice(['', '/', f'/{name()}/{name()}?q=/', f'/{name()}#/a'])}"
            for _ in range(800)] + [None, "", "://", "a.b/c", "HTTP://A.B.C/a", "http://a.b:80/a"]

    def plain(url):
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
        host = host.translate(UPPER)
        fits = [(len(r), r) for r, (h, p, _) in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        longest = max((n for n, _ in fits), default=0)
        return host, path, {(r, rules[r][2]) for n, r in fits if n == longest} or {(None, "allow")}
    table = url_filter.rule_table(spark, [url_filter.host_rule(verdict, host, path) for host, path, verdict in rules.values()])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, table).collect()
    assert len(rows) == len(urls) and sum(r["rule"] is not None for r in rows) > 100
    for r in rows:
        host, path, fits = plain(urls[r["page_id"]])
        assert (r["host"], r["path"]) == (host, path) and (r["rule"], r["verdict"]) in fits, urls[r["page_id"]]


def test_turns_are_found_by_the_marks_alone(spark):
    # Made-up turns full of control strings and backslashes; one conversation has no id.
    rng = random.Random(5)
    bits = ["### ", "</turn>", "\\", "\n", ": ", "user", "é", " </turn>\n### user: ", ""]
    rows = [(rng.choice([1, 2, None]), at, rng.choice(["user", "assistant", "a:b", None]), rng.choice([None, *["".join(rng.choices(bits, k=5))] * 9])) for at in range(60)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    whole = defaultdict(str)
    for r in sorted(formatted.collect(), key=lambda r: r["place"]):
        whole[r["conv_id"]] += "".join(s["text"] for s in r["segments"])
    for key in (1, 2, None):
        # A turn ends at the first end mark that no backslash precedes.
        turns = re.findall(r"### (?:[^\\]|\\.)*? </turn>\n", whole[key], re.S)
        assert "".join(turns) == whole[key]
        expected = [(role or "", text or "") for conv, _, role, text in rows if conv == key]
        assert [chat.Template().read(t) for t in turns] == expected
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in expected).encode()).hexdigest()
        loss = "".join(text for role, text in expected if role == "assistant")
        assert (read[key]["n_turns"], read[key]["turns_sha256"], read[key]["loss_chars"], read[key]["loss_sha256"], read[key]["formatted_chars"]) == (
            len(expected), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(whole[key]))


def test_only_the_best_known_languages_are_learned(spark):
    rng = random.Random(6)
    rows = [(say(rng, 9), lang) for lang, n in (("aa", 70), ("bb", 5), ("cc", 5), ("dd", 1)) for _ in range(n)]
    table = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(language.language_dictionaries(table, texts_per_language=8, max_languages=2)) == ["aa", "bb"]
    assert sorted(language.language_dictionaries(table)) == ["aa", "bb", "cc", "dd"]
