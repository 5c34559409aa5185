"""Each corpus operator against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arboretum.llm import bpe, decontaminate, licenses, lines, quality, sharding, similar, token_counts, toxicity, url_rules
from arboretum.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, matches string"


def prose(n: int, seed: int) -> str:
    """n invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "Le", "né"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join("xx" if i % every == 7 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, long = prose(150, 1), prose(20_000, 2)
    groups = [edited(base, k) for k in (200, 90, 60, 45, 30, 20, 15)]
    return [None, "", " \n\t ", "one", "one", "two words", *[prose(n, n) for n in (4, 5, 6, 40, 70, 300)],
            base, base, *groups, long, edited(long, 100), "same " * 3000, prose(40, 40).upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts with odd rows: NULL in every other column, a repeated row, a row without an id, and clashing column names."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id here", None, None, None, None, None)], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_match_all_pairs(docs, texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    for block in (similar.BLOCK_SHINGLES, 300):  # the small one cuts families into blocks
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs, block_shingles=block).collect()}
        assert found.pop(None) == (1, None)
        assert found == {i: (len(sets[i]), root[i]) for i in range(len(sets))}


def test_texts_without_an_id_link_others(spark):
    words = prose(230, 31).split(" ")
    chain = [" ".join(words[15 * i:15 * i + 200]) for i in range(3)]  # only neighbours are alike
    rows = [(5, chain[0]), (None, chain[1]), (None, chain[1]), (3, chain[2]), (9, prose(50, 1))]
    assert 100 * len(shingles(chain[0]) & shingles(chain[2])) < 75 * len(shingles(chain[0]) | shingles(chain[2]))
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (0, 3), (3, 3), (5, 3), (9, 9)]


def test_large_families_of_short_sets_are_compared_in_seconds():
    rng = np.random.default_rng(9)
    common = rng.integers(0, 1 << 63, (50, 30), dtype=np.uint64)  # 50 templates, each filled in 2,000 times
    own = rng.integers(0, 1 << 63, (50, 2000, 3), dtype=np.uint64)
    sets = [np.unique(np.concatenate([common[i], own[i, j]])) for i in range(50) for j in range(2000)]
    began = time.process_time()
    labels = similar.linked_labels(sets).reshape(50, 2000)
    assert time.process_time() - began < 60
    assert (labels == labels[:, :1]).all() and len(np.unique(labels[:, 0])) == 50


def test_linked_sets_share_enough_signatures():
    rng = np.random.default_rng(3)
    for size in (3, 9, 33, 64, 127, 128, 500, 3000):
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            gone = int(rng.integers(0, similar.most_different(len(a), 75) // 2 + 1))
            b = np.unique(np.concatenate([a[rng.permutation(len(a))[gone:]], rng.integers(0, 1 << 63, gone, dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            if len(b) and 100 * both >= 75 * (len(a) + len(b) - both):
                shared = np.intersect1d(similar.set_signatures(a), similar.set_signatures(b))
                assert len(shared) >= similar.least_shared(max(len(a), len(b)).bit_length() - 1)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_license_notices_with_edits(spark):
    rows = [(1, "Released under the MIT License."), (2, "x Relased undr the MIT Licence y"), (3, "Apache License, Version 2; apache license version 2"),
            (4, "under the mit licensed"), (5, None), (6, "")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    exact = {i: [(m.label, m.first_word) for m in r.matches if m.exact] for i, r in found.items()}
    assert exact == {1: [("mit", 1)], 2: [], 3: [("apache-2", 0), ("apache-2", 4)], 4: [], 5: [], 6: []}
    assert found[2].labels == "mit" and 0.8 < found[2].score < 1 and found[1].score == 1 and found[5].labels == ""


def judge_url(url: str | None) -> tuple[str, str, str | None, str]:
    """Host, path, rule and verdict of a URL, by trying every rule."""
    host, rest = re.match(r"([^/?#]*)(.*)", (url or "").partition("://")[2], re.S).groups()
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match("[^?#]*", rest)[0]
    fitting = []
    for rule in url_rules.SITE_RULES:
        site, _, start = rule.name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fitting.append((1, len(rule.name), rule.name, rule.verdict))
    fitting += [(0, len(r.name), r.name, r.verdict) for r in url_rules.PAGE_RULES if re.search(r.pattern.replace("(?i:phpsessid)", "[pP][hH][pP][sS][eE][sS][sS][iI][dD]"), host + rest)]
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


def test_url_rules_match_trying_every_rule(spark):
    urls = ["https://a.com/x", "http://www.example.com/en/1", "http://notexample.com/en/", "https://EXAMPLE.com/en/", "https://x.net/es", "nothing", "", None,
            "http://com/", "example.com/en/x", "www.a.com/x", "a.com/login?utm_source=x", "://", "x://com", "http://a.com/\nhttp://x.net/es/", "http://b.org?u=://x.com/"]
    rng = random.Random(8)
    for _ in range(600):
        urls.append("".join(map(rng.choice, (["http://", "https://", "HTTP://", "", "x", "//"], ["", "www.", "a.", "WWW."], ["example.com", "x.net", "com", "b.org", "notexample.com"],
                                             ["", "/", "/en/", "/es/", "/fr/x", "/EN/", "/login", "/search.html", "/cart/", "/print"],
                                             ["", "?utm_source=f", "&utm_x=1", "#top", "?PHPSESSID=1", "?print=1", "?q=://example.com/en/"]))))
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate([*urls, urls[0]])], "page_id int, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages).collect()}
    for i, url in enumerate([*urls, urls[0]]):
        assert found[i] == judge_url(url), url


def test_shards_are_even_and_complete(docs, texts):
    rows = sharding.assign_shards(docs, shards=3, rows_per_piece=4).collect()
    assert len(rows) == len(texts) + 2
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
        if r.doc_id is not None:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert set(by_shard) <= {0, 1, 2} and all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    sizes = [sum(r.size for r in part) for part in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_copies_of_a_short_text_are_sorted_in_small_pieces(spark):
    """A third of the texts are empty: few bytes and close keys, but many rows."""
    rows = spark.createDataFrame([(i, "" if i % 3 == 0 else prose(30, i)) for i in range(6000)], "doc_id bigint, text string")
    key = F.shiftleft(F.crc32(F.col("text").cast("binary")), 31).bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << 31) - 1))
    pieces = sharding.cut(rows.withColumn("key", key), [1 << 61, 1 << 62], 100)
    found = pieces.groupBy("range", "piece").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range", "piece").collect()
    assert sum(r.n for r in found) == 6000 and max(r.n for r in found) <= 200
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_notices_in_a_long_text_take_linear_time():
    text = "Under the MIT License, or the Apache License, Version 2; " * 70_000  # 4 MB
    began = time.process_time()
    found = licenses.scan_text(text, licenses.PHRASES)
    assert time.process_time() - began < 20
    exact = sorted((m["first_word"], m["last_word"], m["label"]) for m in found["matches"])
    assert exact[:2] == [(0, 3, "mit"), (6, 9, "apache-2")] and exact[-1] == (10 * 69_999 + 6, 10 * 69_999 + 9, "apache-2")
    assert found["n_words"] == 700_000 and len(exact) == 140_000


def test_lines_of_many_sites_go(spark):
    menu = "Home - About - Contact"
    rows = [(i, f"{prose(30, i)}\n{menu}\n\n{prose(20, 99 + i)}", f"s{i}") for i in range(12)]
    rows += [(20, f"{menu}\n{menu}", "s1"), (21, None, "s2"), (22, "", None), (None, rows[0][1], None)]
    found = lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    for r in found:
        before = next(t for i, t, _ in rows if i == r.doc_id)
        page = r.doc_id is None or r.doc_id < 12
        assert (r.text, r.lines_removed) == ((before.replace(menu + "\n", ""), 1) if page else (before, 0))
    assert all(not r.lines_removed for r in lines.drop_boilerplate(spark.createDataFrame(rows[:9], "doc_id bigint, text string, source string")).collect())


def test_shared_lines_go_whatever_their_share(spark):
    menu, notice = prose(50, 1), prose(9, 2)
    rows = [(i, f"{menu}\n{prose(3 + 9 * i, 50 + i)}\n{notice}", f"s{i}") for i in range(12)]
    copies = [(20, f"{menu}\n\n{notice}", "s1"), (21, menu, "s2")]
    found = lines.drop_boilerplate(spark.createDataFrame(rows + copies, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {
        **{i: (t.split("\n")[1], 2) for i, t, _ in rows}, **{i: (t, 0) for i, t, _ in copies}}


def test_leaked_items_are_found_where_they_stand(spark, docs):
    items = [(1, prose(36, 501)), (2, prose(55, 502)), (3, "too short"), (None, prose(30, 7)), (4, None)]
    near = items[1][1].split(" ")
    near[3] = "changed"
    rows = [(1, f"{prose(50, 1)} {items[0][1].replace('ba', 'BA')}\n{prose(9, 2)}"), (2, f"{prose(7, 3)} {' '.join(near)} {prose(400, 4)}"), (3, prose(300, 5)), (4, None), (5, items[0][1][:60])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    marked = decontaminate.mark_leaks(spark.createDataFrame(rows, "doc_id int, text string"), benchmark)
    found = {r.doc_id: [(x.item_id, x.first_word, x.n_words) for x in r.leaks] for r in marked.collect()}
    assert found == {1: [(1, 50, 36)], 2: [(2, 7, 55)], 3: [], 4: [], 5: []}
    assert all(r.leaks == [] for r in decontaminate.mark_leaks(docs, benchmark.limit(0)).collect())


def test_leaks_match_comparing_every_window():
    rng = random.Random(11)
    items = [prose(rng.randint(5, 70), 700 + i).split(" ") for i in range(60)] + [["so"] * 12 + prose(20, 9).split(" "), ["so"] * 8]
    texts = []
    for i, item in enumerate(items * 5):
        part = item[:max(5, len(item) - rng.randint(0, len(item) // 5))]  # without its last words
        if i % 3 == 0:
            part[rng.randrange(len(part))] = "changed"
        texts.append([*prose(rng.randint(1, 40), 2 * i).split(" "), *part, *["so"] * (i % 4 * 5), *prose(rng.randint(1, 40), 2 * i + 1).split(" ")] if i % 7 else part)

    def runs(words: list[str]) -> Counter:
        return Counter(tuple(w.lower() for w in words[j:j + 5]) for j in range(len(words) - 4))

    counted, expected = [runs(item) for item in items], []
    for text in texts:
        expected.append([])
        for i, item in enumerate(items):
            size, best = min(len(item), len(text)), (0, 0)
            if runs(text).keys() & counted[i].keys():
                for start in range(len(text) - size + 1):
                    window = runs(text[start:start + size])
                    best = max(best, ((window & counted[i]).total() / (window | counted[i]).total(), -start))
            if best[0] >= 0.75:
                expected[-1].append({"item_id": i, "first_word": -best[1], "n_words": size, "similarity": best[0]})
    index = decontaminate.build_index(list(range(len(items))), [" ".join(item) for item in items])
    assert sum(map(len, expected)) > 150
    assert decontaminate.find_leaks(index, pa.array([" ".join(t) for t in texts])) == expected
    assert decontaminate.find_leaks(index, pa.array([None, "", prose(90, 1)])) == [[], [], []]


def test_short_items_are_found_as_whole_word_sequences():
    index = decontaminate.build_index([1, 2, 3, 4], ["Two words", "one", "now four words here", " "])
    found = decontaminate.find_leaks(index, pa.array(["here are two  WORDS and two words", "two more words", "someone", None, "One", "now four words", "so now four words here"]))
    assert [[(x["item_id"], x["first_word"], x["n_words"]) for x in row] for row in found] == [[(1, 2, 2)], [], [], [], [(2, 0, 1)], [], [(3, 1, 4)]]


def test_text_measures_match_counting(spark):
    rng = random.Random(12)
    texts = [None, "", " ", "a", "\n\n", *["".join(rng.choice(["so ", "it ", "né ", "漢# ", "\n", "\t", "<b>", "it is\n", "$"]) for _ in range(rng.randint(1, 120))) for _ in range(200)]]
    texts += ["so it is " * 9, prose(12, 1) + "\n" + prose(12, 1)]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select(
        "doc_id", quality.measure_texts(F.col("text"), np.zeros(quality.BUCKETS, np.float32)).alias("m")).select("doc_id", "m.*").collect()
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
        assert tuple(r[1:6]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text


def test_exact_notices_match_trying_every_place(spark):
    rng = random.Random(13)
    parts = ["under", "the", "mit", "license", "Apache", "version", "2", "cc", "BY", "nc", "20", "né"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(150)) for _ in range(60)]
    texts += ["x under the MIT license, version 2 apache license; version 2 cc-by-nc"]
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        assert sorted((m.first_word, m.label) for m in r.matches if m.exact) == places and r.n_words == len(words)


def test_quality_separates_trusted_prose_from_junk(spark):
    good = [(i, prose(60, i)) for i in range(60)]
    junk = [(100 + i, " ".join(w + "%%%&&" for w in prose(60, 200 + i).split(" "))) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[::2] + junk[::2]], "doc_id int, quality int")
    odd = [(500, None), (501, "a b\na b\n\na b")]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(good + junk + odd, "doc_id int, text string"), labels).collect()}
    assert [(i, found[i].score, found[i].base_failed) for i, _ in good + junk if found[i].kept != (i < 100)] == []
    assert (found[501].n_words, found[501].word_chars, found[501].n_dup_lines, found[501].n_repeat_words) == (6, 6, 2, 0)
    assert found[500].base_failed and not found[500].kept


def test_every_trusted_text_counts(spark):
    docs = spark.range(25_000).selectExpr("id as doc_id", "concat('w', hex(xxhash64(id))) as text").checkpoint()
    labels = docs.selectExpr("doc_id", "1 as quality")
    counts = quality.ngram_counts(docs)
    expected = docs.select("doc_id", quality.measure_texts(docs["text"], quality.log_ratios(counts, counts))["score"].alias("score"))
    expected = dict(expected.collect())
    for options in ({}, {"most_ids_sent": 9000}):
        found = {r.doc_id: r.score for r in quality.judge_quality(docs, labels, **options).collect()}
        assert found == pytest.approx(expected, abs=1e-9)


def test_toxicity_generalises_to_texts_not_learned_from():
    marks = ["vilebad", "vilebadest", "grumpish", "grumpishly"]  # invented insults
    rng = random.Random(5)
    rows = []
    for i in range(800):
        words = prose(80, 1000 + i).split(" ")
        if i % 2:
            words[rng.randrange(80)] = rng.choice(marks)
        rows.append(" ".join(words))
    toxic = np.arange(800) % 2
    net = toxicity.train(pa.array(rows[:600]), toxic[:600], np.array(["en"] * 600, object))
    guessed = toxicity.logits(net, pa.array([*rows[600:], "", None])) >= 0
    assert (guessed[:200] == toxic[600:]).mean() > 0.95 and not guessed[200:].any()


def test_tokens_equal_those_of_the_library():
    own, library = bpe.Codec(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(4)
    texts = ["", "It's <|endoftext|>the end.", "İ ΣΑΣ \x1c x\x85y é 漢字 👩‍👩‍👧", "a" * 5000, prose(400, 3), "the" * 900 + "ing", "".join(rng.choice("adehinorst") for _ in range(20_000)),
             *["".join(rng.choice(["a", "th", "in", "er", "tion", "é", "ß", "漢", "!", "1", "'s", " "]) for _ in range(50)) for _ in range(300)]]
    # Characters that Unicode may have gained since Python's table was made, and some that it has.
    new = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]
    texts += [f"a{c}b {c} X{c}" for c in [*new[::400], *map(chr, range(0x1C80, 0x1C90)), "\u0558", "\u0560"]]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = own.encode(text)
        assert ids.tolist() == expected.ids
        assert "".join(own.decode(ids, surfaces=True)) == library.decode(expected.ids, skip_special_tokens=False)
    assert "".join(own.decode(own.encode("The  naïve 漢字 word"))) == "the naïve 漢字 word "


@pytest.mark.parametrize("block", [4, 64, 1 << 20])
def test_token_counts_across_blocks(spark, scratch, block):
    counts = {"a.bin": [3, 0, 0, 900, 1], "b.bin": [0], "c.bin": [7]}
    os.makedirs(f"{scratch}/tokens")
    for name, sizes in counts.items():
        ids = [x for n in sizes for x in [*([5] * n), 9]]
        np.array(ids[:-1] if name == "c.bin" else ids, "<u2").tofile(f"{scratch}/tokens/{name}")
    open(f"{scratch}/tokens/empty.bin", "w").close()
    found = token_counts.count_tokens(spark, f"{scratch}/tokens", end_id=9, block_bytes=block).collect()
    assert {(os.path.basename(r.path), r.document, r.n_tokens, r.closed) for r in found} == {
        (name, i, n, name != "c.bin") for name, sizes in counts.items() for i, n in enumerate(sizes)}


def test_operators_take_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert similar.similar_groups(none).collect() == [] and sharding.assign_shards(none).collect() == []
    assert lines.drop_boilerplate(none).collect() == [] and licenses.scan_licenses(none).collect() == []
    assert quality.judge_quality(none, labels).collect() == [] and bpe.token_digests(none, TOKENIZER).collect() == []
    assert toxicity.score_toxicity(none, toxicity.fit(none, labels)).collect() == []
    assert url_rules.filter_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []
