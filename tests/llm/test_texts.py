"""Text operators against brute-force versions, on small made-up texts."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from creditflow.llm import bpe, exact_dedup, jobs, line_dedup, mixture, phrases, pieces, quality, sharding, simhash, token_files, url_filter
from creditflow.llm.lexicon import Lexicon, compile_lexicon

WORDS = "the of and to in is that for it as with was on are by this be at from or".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, other white space, near copies, odd characters, null and empty ones."""
    random = np.random.default_rng(5)
    made = [" ".join(random.choice(WORDS, random.integers(1, 60))) for _ in range(40)]
    made += made[:8] + [t.replace(" ", "\n ") for t in made[:5]] + [t + " end" for t in made[10:16]]
    made += [None, "", " \t", "a", "A", "é  ü 中 <|endoftext|>\n\n x", "\0 b", "don't 12 !!", "word " * 20_000]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    schema = "doc_id long, text string, print string, range int, slot int, mix_epoch int"
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in texts.items()], schema).repartition(3)


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    found = exact_dedup.find_exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.find_exact_duplicates(docs.limit(0)).count() == 0


def test_golomb_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 1000).astype(np.uint64))
    for parameter in (20, 30):
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, parameter), len(values), parameter) == values).all()


def test_near_duplicates(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = simhash.find_near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.find_near_duplicates(docs.limit(0)).count() == 0


def test_trie_join_finds_all_close_fingerprints(spark):
    random = np.random.default_rng(2)
    seeds = random.integers(0, 1 << 63, 150, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, 3).astype(np.uint64)) for _ in range(600)]
    values = np.unique(np.concatenate([seeds, random.choice(seeds, 600) ^ np.array(flips)]))
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    group = dict(zip(values.view(np.int64).tolist(), range(len(values))))
    for a, b in [(r.a, r.b) for r in simhash.near_links(rows, 3, node_size=16).collect()]:
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    close = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    signed = values.view(np.int64).tolist()
    assert all(group[signed[a]] == group[signed[b]] for a, b in close)


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    random = np.random.default_rng(8)
    a, b, c, d = (" ".join(random.choice(WORDS, 60)) for _ in range(4))
    # Made-up rows: id 2 on a copy and on a text of its own, a row repeated in full, copies without an id.
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    left = drop(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)


def test_encoding_matches_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    encoded = bpe.encode_texts(docs, jobs.tokenizer_file(), words=30)
    found = bpe.decode_ids(encoded, jobs.tokenizer_file()).collect()
    assert {r.doc_id: (r.ids, r.text) for r in found} == {i: (ids[i], texts[i] or "") for i in texts}


def test_long_texts_without_spaces_take_no_lasting_memory():
    encoder = pieces.PieceEncoder(lambda new: [p.encode() for p in new], kept_bytes=100_000)
    made = ["中" * 3000 + str(n) for n in range(500)] + [f"w{n} " * 3 for n in range(2000)]  # made-up texts
    for text, ids in zip(made, encoder(made)):
        assert ids == text.encode()
        assert encoder.kept_bytes <= 100_000 and all(len(p) <= pieces.LONGEST_KEPT for p in encoder._known)


def test_lexicon_has_exactly_its_words():
    entries = {w.encode(): [n, n + 1][: 1 + n % 2] for n, w in enumerate([*WORDS, "these", "those", "thesis"])}
    lexicon = Lexicon(compile_lexicon(entries))
    words = [*entries, b"", b"th", b"thes", b"zzz", b"forx"]
    for word, rank in zip(words, lexicon.ranks(words).tolist()):
        assert (rank >= 0) == (word in entries)
        assert rank < 0 or np.frombuffer(lexicon.ids(rank), "<u4").tolist() == entries[word]
    assert Lexicon(compile_lexicon({})).ranks([b"a"]).tolist() == [-1]


def test_token_files_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    token_files.write_token_files(docs, f"{scratch}/ids", jobs.tokenizer_file(), block_ids=64)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)


def test_site_boilerplate(spark):
    rows = [(n, "http://A.org/x", f"<p>menu</p><p>own {n}</p><p>menu</p>") for n in range(10)]
    rows += [(10, "http://b.org", "<p>menu</p>"), (11, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in line_dedup.drop_site_boilerplate(
        pages, line_dedup.url_host(F.col("url")), line_dedup.html_lines(F.col("html"))).collect()}
    assert found[3].text == "own 3" and (found[3].n_lines, found[3].n_dropped) == (3, 2)
    assert found[10].text == "menu" and found[11].text == ""


def test_rotating_footers_are_boilerplate(spark):
    # Made-up sites: each of 40 footers stands on 2.5 % of the large site's pages, an ad on 10 %.
    rows = [(n, "http://big.org/x", f"<p>own {n}</p>" + "<p>buy now</p>" * (n % 10 == 0) + f"<footer>&copy; {n % 40}</footer>")
            for n in range(400)]
    rows += [(n, "http://small.org/x", f"<p>own {n}</p><p>shared {n % 2}</p>") for n in range(400, 404)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in line_dedup.drop_site_boilerplate(
        pages, line_dedup.url_host(F.col("url")), line_dedup.html_lines(F.col("html"))).collect()}
    assert all(found[n] == f"own {n}" for n in range(400))
    assert all(found[n] == f"own {n}\nshared {n % 2}" for n in range(400, 404))


def test_mixture_shares_and_shortage(spark):
    rows = [(n, "ten words " * 5, "big" if n < 80 else "small", "en" if n % 2 else None, 9) for n in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, epochs int")
    mixed = mixture.mix_sources(docs, [F.col("source"), F.col("lang")], {"big": 1, "small": 1}, max_epochs=2)
    used = {(r.source, r.lang): r["count"] for r in mixed.groupBy("source", "lang").count().collect()}
    # The small source can only give 40 of its 50 documents' worth, so the big one gives 60.
    assert used == {("small", "en"): 20, ("small", None): 20, ("big", "en"): 30, ("big", None): 30}
    assert mixed.columns == [*docs.columns, "mix_epoch"]
    assert mixture.mix_sources(docs.limit(0), [F.col("source")], {}).count() == 0


def test_unlisted_languages_leave_room_for_the_listed(spark):
    langs = ["en"] * 11 + ["de", "fr", "es"] * 3 + [None, None, "it", "pt"]
    rows = [(n, "ten words " * 5, langs[n % 24], "src1") for n in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    used = {r.lang: r["count"] for r in jobs.mix_to_weights(docs).groupBy("lang").count().collect()}
    listed = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
    assert all(abs(used.pop(lang) / 2400 - weight / 1.02) < 0.002 for lang, weight in listed.items())
    assert set(used) == {None, "it", "pt"} and abs(sum(used.values()) / 2400 - 0.02 / 1.02) < 0.002


def test_urls_by_rule_and_by_links(spark):
    link = '<a href="http://bad.net/x">'
    rows = [(1, "http://Bad.net/a", ""), (2, "http://spam.com/a", link), (3, "https://www.good.org/fr/1?q", '<a href=//fine.com>'),
            (4, "http://fine.com", ""), (5, None, None), (6, "http://example.net/en/1", ""), (7, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    assert found == {1: ("bad.net", "/a", "net/", "block"), 2: ("spam.com", "/a", None, "block"),
                     3: ("www.good.org", "/fr/1", "org/fr/", "allow"), 4: ("fine.com", "", None, "allow"),
                     5: ("", "", None, "allow"), 6: ("example.net", "/en/1", "example.net/en/", "allow"), 7: ("", "", None, "allow")}


def test_only_links_pass_on_distrust(spark):
    rows = [(1, "http://bad.net/", ""), (2, "http://shop.com/", '<link rel="stylesheet" href="http://bad.net/a.css"><a class=x\nhref="/y">'),
            (3, "http://spam.com/", '<A class="x" HREF=\'http://bad.net/\'>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()} == {1: "block", 2: "allow", 3: "block"}


def test_texts_without_spaces_weigh_like_others(spark):
    rows = [(n, "some words of text " * 30 if n % 2 else "中文字符测试" * 32, "en" if n % 2 else "zh") for n in range(40)]  # made-up texts
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    used = {r.lang: r["count"] for r in mixture.mix_sources(docs, [F.col("lang")], {}).groupBy("lang").count().collect()}
    assert abs(used["en"] - used["zh"]) <= 2


def test_distrust_spreads_over_long_chains(spark):
    rows = [(0, "http://bad.net/", "")] + [
        (n, f"http://h{n}.com/", f'<a href="http://{f"h{n - 1}.com" if n > 1 else "bad.net"}/">') for n in range(1, 26)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()} == {"block"}


def test_trust_converges_on_a_loop(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "source string, target string, weight double")
    found = url_filter.spread(edges, spark.createDataFrame([("a",)], "host string"), tolerance=1e-3).collect()
    scores = {r.host: r.score * (1 + 0.85) for r in found}
    assert abs(scores["a"] - 1) < 2e-3 and abs(scores["b"] - 0.85) < 2e-3


def test_phrase_fingerprints(spark, docs):
    assert phrases.phrase_ends("abababa") == [1, 2, 4, 7]  # a, b, ab, aba
    ab_first, ab_later = phrases.phrase_hashes("abab")[2], phrases.phrase_hashes("xyabab")[4]
    assert ab_first == ab_later and len(set(phrases.phrase_hashes("abababa"))) == 4
    found = {r.doc_id: r.fingerprint for r in phrases.add_fingerprint(docs).collect()}
    assert found[0] == found[40] != found[1] and found[59] == found[60] == ""
    pair = spark.createDataFrame([(found[2], found[2]), ("", ""), (found[2], "")], "a string, b string")
    assert [r[0] for r in pair.select(phrases.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 1.0, 0.0]


def test_quality_on_held_out_texts(spark):
    random = np.random.default_rng(3)
    good = lambda: " ".join(random.choice(WORDS, 40))
    rows = [(n, good() if n % 3 else good().replace(" ", "$$$ ")) for n in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in range(200, 300)) and abs(scores[300] - scores[301]) < 1e-9
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.train_quality_model(docs.limit(0), labels.limit(0)).network.temperature == 1.0


def test_shards_are_even_and_stable(docs):
    names = [f"s{n}" for n in range(20)]
    table = sharding.lookup_table(names, 2003)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 2003)
    assert (table == fewer).mean() > 0.75
    placed = sharding.assign_shards(docs, "doc_id", names, 2003).collect()
    assert len(placed) == docs.count() and all(names[table[r.slot]] == r.shard for r in placed)
