"""Each operator against a brute-force version on small rows made up for the test."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import benchmark_leaks, language, line_dedup, packed, page_wrappers, personal_data, pivot_search, quality, secrets, tokens

WORDS = [a + b for a in "ba ke li mo nu sa te vi".split() for b in "rin dal tos mek gul".split()]


def sentences(rng, count):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Originals, near and exact copies, ties, and odd rows."""
    rng = random.Random(7)
    out = [sentences(rng, rng.randint(5, 120)) for _ in range(60)]
    for text in out[:30]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        out += [" ".join(words), text]
    return [*out, None, "", " \n\t", "one", "One", "two words", sentences(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")


def roots(count, links):
    root = list(range(count))
    for a, b in links:
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_top_inner_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1))]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    vectors = pivot_search.integer_vectors(table, "vec_id", "v", 256)
    scaled = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    want = set()
    for q in range(0, 340, 50):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in pivot_search.top_inner_products(vectors.where("id % 50 = 0"), vectors).collect()} == want
    assert pivot_search.top_inner_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_own_vector_takes_no_place():
    ids = np.append(np.arange(1, 4097), 0)  # the query's own vector comes alone after a full chunk
    vectors = pa.array([[1]] + [[int(i)] for i in ids], pa.list_(pa.int64()))
    columns = [pa.array(np.zeros(4098, dtype=np.int32)), pa.array([0] + [1] * 4097, pa.int32()), pa.array(np.append(0, ids)), vectors]
    (found,) = pivot_search._solve(1, 5)([pa.RecordBatch.from_arrays(columns, ["unit", "role", "id", "v"])])
    assert found.column(1).to_pylist() == [4096, 4095, 4094, 4093, 4092]


def near(a, b):
    def common(x, y):
        return next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))

    return abs(len(a) - len(b)) <= 1 and common(a, b) + common(a[::-1], b[::-1]) >= max(len(a), len(b)) - 1


def test_repeated_lines(spark):
    rng = random.Random(5)
    lines = [sentences(rng, rng.randint(3, 14)) for _ in range(30)]
    for line in lines[:20]:
        words = line.split(" ")
        i = rng.randrange(len(words))
        lines += [line, " ".join(words[:i] + words[i + 1 :]), " ".join(words[:i] + ["new"] + words[i:]), " ".join(words[:i] + ["x"] + words[i + 1 :])]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[5 * i : 5 * i + 5])) for i in range(22)] + [(90, None), (91, ""), (None, lines[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    every = [((i // 5, i % 5), line.split(" ")) for i, line in enumerate(lines)]
    want = {}
    for at, words in every:
        first = min(other for other, own in every if own == words or (min(len(own), len(words)) >= 6 and near(own, words)))
        if first < at:
            want[at] = first
    found = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in line_dedup.repeated_lines(table).collect()}
    assert found == want
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect() if r.doc_id is not None}
    kept = {i: "\n".join(x for k, x in enumerate(lines[5 * i : 5 * i + 5]) if (i, k) not in want) for i in range(22)}
    assert left == {i: t for i, t in kept.items() if t} | {90: None, 91: ""}


def test_short_lines_repeat_exactly(spark):
    texts = ["All rights reserved.\n\n版权所有，保留一切权利。", " \nAll rights reserved.\nAll rights waived.", "\n版权所有，保留一切权利。\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, line_dedup.repeated_lines(table).collect())) == [(1, 1, 0, 0), (2, 1, 0, 2)]


def test_language(spark):
    rng = random.Random(2)
    speech = {"aa": ["the", "thing", "with", "other", "these"], "bb": ["und", "nicht", "durch", "schon", "einer"]}
    rows = [(lang, " ".join(rng.choice(w) + rng.choice(["", "s", "er"]) for _ in range(30))) for lang, w in speech.items() for _ in range(40)]
    table = spark.createDataFrame(rows, "lang string, text string")
    known = language.learn(table)
    assert all(r.lang == r.lang_pred for r in language.identify(table, known).collect())
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r.lang_pred, r.lang_score, r.lang_accepted) for r in language.identify(odd, known).collect()} == {("und", 0.0, False)}
    assert language.learn(table.limit(0)) == {}


def test_unknown_languages_are_rejected():
    rng = random.Random(9)
    # made-up languages, each with consonants and words of its own
    speech = {}
    for lang, first in [("aa", "bdgk"), ("bb", "lmnr"), ("cc", "stvz"), ("dd", "fhjp")]:
        speech[lang] = ["".join(rng.choice(first) + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(600)]

    def text(lang, words):
        return " ".join(rng.choices(speech[lang], k=words))

    known = {lang: [text(lang, rng.randint(5, 300)) for _ in range(100)] for lang in ("aa", "bb", "cc")}
    dictionaries = language._dictionaries(known)
    dictionaries.margins = language.least_margins(known)
    model = language.Classifier(dictionaries)
    for words in (12, 120, 400):
        kept = sum(model.classify(text(lang, words))[::2] == (lang, True) for lang in known for _ in range(20))
        assert kept >= 57, (words, kept)
    # a few words may be too short to tell
    assert not any(model.classify(text("dd", words))[2] for words in (120, 400) for _ in range(20))


BASE = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and personal_data.passes_luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def test_personal_data():
    # the parts are made up; the card number is the usual one for tests
    parts = ["a", "b.c", "@", "@", ".", "-", "+", "1", "255", "4111 1111 1111 1111", "(", " ", "%", "é", "\n", "+1 (555) 010-4567", "1.2.3.4", "://"]
    rng, finder = random.Random(3), personal_data.Finder()
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        want = sorted((m.start(), k, m.end()) for k, (p, holds) in enumerate(BASE) for m in re.finditer(p, text) if holds(m[0]))
        assert [s for s in finder.spans(text) if s[1] < len(BASE)] == want, text


def test_identifiers_in_any_case():
    # made-up numbers
    for cue in ("User ID", "Customer ID", "Account ID", "Tax ID", "Account Number", "customer Number"):
        text = f"\u0130 {cue}: 20417733"
        assert personal_data.Finder().spans(text) == [(len(text) - 8, personal_data.KINDS.index("account"), len(text))]


def test_secrets(spark):
    # made-up strings with the syntax of secrets
    parts = ["token", "SECRET", "api_key", " = ", ":", '"', "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "deadbeefcafe", "é", "\x01", " ", "😀"]
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for i in range(3000)] + [(3000, None)]
    syntax = [("assign", secrets.SYNTAX["assign"], 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    for r in secrets.find(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found = sorted((m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(syntax) for m in re.finditer(p, r.text or "", re.A) if len(m[g]) >= n)
        want = ",".join(f"{syntax[k][0]}:{a}:{b}" for a, k, b in found)
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), r.text


def test_random_strings_are_secrets(spark):
    made_up = "x Zk3vQ9tLw7Rb2NfYp5Hc8 and 123e4567-e89b-12d3-a456-426614174000 and aaaaaaaaaaaaaaaaaaaaa1"
    row = secrets.find(spark.createDataFrame([(made_up,)], "text string")).first()
    assert row.spans == "random:2:23"


def test_random_letters_and_digits_are_secrets(spark):
    made_up = ["qZkTvWbXnRmLpGhSdFjC", "xkqzvbwtrmplfjhgdcns", "83920174650918273645"]
    ordinary = ["getUserAccountInformation", "internationalizations", "Donaudampfschifffahrtsgesellschaft", "2026-03-01/2026-03-14", "20260314190000123456"]
    rows = secrets.find(spark.createDataFrame([(text,) for text in made_up + ordinary], "text string")).collect()
    assert {r.text: r.spans for r in rows} == {text: "random:0:20" for text in made_up} | dict.fromkeys(ordinary, "")


def test_page_text():
    page = "<html><nav><a>Menu</a></nav>{}<h1>T &amp; t</h1><p>One <b>t</b>wo<br>three<p class='ad'>Buy</p><p>Four</p>{}<footer>End</footer>"
    whole, bare = page.format("<article>", "</article>"), page.format("<div>", "</div>")
    for text, wrapper in ((whole, page_wrappers.infer([whole, whole])), (bare, page_wrappers.infer([bare, bare])), (whole, [])):
        assert page_wrappers.extract(text, wrapper) == "T & t One two three Four"
    assert page_wrappers.extract("", []) == ""


def test_pages_without_landmarks_keep_all_their_text(spark):
    page = "<body><div>Slogan</div><{0}><h1>Title</h1><p>One</p>{1}<p>Two</p>{2}</{0}><nav>Menu</nav></body>"
    rows = [page.format("article", "", "")] * 20 + [page.format("div", "<ul><li>Item</li></ul>", "<blockquote>Quote</blockquote>")]
    pages = spark.createDataFrame([(i, "https://a.example.test/", html) for i, html in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.main_text(pages).collect()}
    assert found == dict.fromkeys(range(20), "Title One Two") | {20: "Title One Item Two Quote"}


def test_layout_names_mark_no_aside():
    for page in ("<body class='sidebar'><article>Text</article>", "<body><div class='page no-sidebar'><article>Text</article></div>"):
        assert page_wrappers.extract(page, []) == "Text"


def test_wrapper_decides_where_only_a_teaser_is_marked_as_article(spark):
    page = "<body><div>Slogan</div><{0}><h1>Title</h1><p>First part</p>{1}<p>Second part</p></{0}>{2}<footer>End</footer></body>"
    teaser = "<section><article><h3>Next</h3></article></section>"
    rows = [page.format("article", extra, "") for extra in ("", "<ul><li>Item</li></ul>", "<h2>Part</h2>")] + [page.format("div", "<pre>Code</pre>", teaser)]
    pages = spark.createDataFrame([(i, "https://a.example.test/", html) for i, html in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_wrappers.main_text(pages).collect()}
    assert found == {i: f"Title First part {extra}Second part" for i, extra in enumerate(("", "Item ", "Part ", "Code "))}


def test_long_pages_are_aligned_quickly():
    names = [f"<h{2 + i * i % 5}>Head</h{2 + i * i % 5}><p>{i}</p>" for i in range(5000)]
    pages = [f"<article>{''.join(part)}</article>" for part in (names, names[::-1], names[100:])]
    begin = time.process_time()
    wrapper = page_wrappers.infer(pages)
    assert page_wrappers.extract(pages[2], wrapper).endswith("Head 4999")
    assert time.process_time() - begin < 10


def test_pages_read_alike_with_small_and_large_host_tables(spark, monkeypatch):
    page = "<body><nav>Menu</nav><{0}><p>Page {1}</p></{0}></body>"
    rows = [(i, f"https://site{i % 3}.example.test/{i}", page.format("article" if i % 4 else "div", i)) for i in range(24)]
    pages = spark.createDataFrame([*rows, (24, None, None), rows[0]], "page_id long, url string, html string")
    small = sorted(map(str, page_wrappers.main_text(pages).collect()))
    monkeypatch.setattr(page_wrappers, "SMALL_TABLE", 0)
    assert len(small) == 26 and small == sorted(map(str, page_wrappers.main_text(pages).collect()))


def test_numbers_and_signs_are_no_letters():
    assert language.distinct_words("\u00bd \u00b2 12 \u2167 -_ !").strip() == ""
    assert language.distinct_words("Ab2c \u00c9t\u00e9 ab").split() == ["ab", "c", "\u00e9t\u00e9"]


def test_very_long_candidate_strings(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = ["ab-" * 100_000, "pathTo/" * 50_000, "12/" * 100_000, "camelCase" * 30_000, "".join(rng.choices(letters, k=300_000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.spans for r in secrets.find(rows).collect()} == dict.fromkeys(range(4), "") | {4: "random:0:300000"}


def test_highest_entropy_of_any_window(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefgh" if i % 2 else "0123456789abcdefXYZ", k=n)) for i, n in enumerate([20, 21, 147, 148, 149, 275, 8211, 8230, 9000])]
    texts[6] = "a" * 8185 + texts[0]  # the most varied window crosses the stretches
    for row in spark.createDataFrame([(t,) for t in texts], "t string").select("t", secrets.highest_entropy(F.col("t")).alias("e")).collect():
        windows = [row.t[i : i + 20] for i in range(len(row.t) - 19)]
        want = max(-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows)
        assert abs(row.e - want) < 1e-9


def test_encoding_equals_the_tokenizer(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    for row in tokens.encode(docs, file).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoding_parts_of_a_column(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = tokens.ChunkEncoder(tokenizer)
    odd = ["", " ", "tail ", " head", "a\tb\nc  d", "A <|endoftext|> B", "X <|ENDOFTEXT|> y", "don't 's it", "\u0130stanbul \u00c9", "\u00a0 x"]
    odd += [f"a {letter}ab b" for letter in ("H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a")]
    column = pa.array([*odd, *(text or "" for text in texts), *odd])
    for begin in range(0, len(column), 7):
        part = column.slice(begin, 7)
        ids, at = encoder.encode(part)
        want = [tokenizer.encode(text, add_special_tokens=False).ids for text in part.to_pylist()]
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want
        assert encoder.written(ids, at, encoder.decimals).to_pylist() == [" ".join(map(str, own)) for own in want]
        assert encoder.written(ids, at, encoder.tokens).to_pylist() == [tokenizer.decode(own, skip_special_tokens=False) for own in want]


def test_what_an_encoder_remembers_is_bounded(texts, monkeypatch):
    monkeypatch.setattr(tokens, "WORD_BYTES", 2000)
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 2000)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = tokens.ChunkEncoder(tokenizer)
    for text in filter(None, texts[:60]):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        # one text more than the limit at most
        assert max(encoder.words.held, encoder.chunks.held) < 2000 + 250 * len(text.split(" "))


def test_benchmark_leaks(spark):
    rng = random.Random(6)
    items = [sentences(rng, 30) for _ in range(5)]
    changed = items[1].split(" ")
    changed[4::7] = ["other"] * len(changed[4::7])
    rows = [(0, "before " + items[0] + " after"), (1, " ".join(changed)), (2, sentences(rng, 400)), (3, None), (4, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = benchmark_leaks.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1)]
    assert benchmark_leaks.leaks(benchmark.withColumnRenamed("item_id", "doc_id"), benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("replaced", [10, 15, 20])
def test_passages_with_replaced_words(replaced):
    rng = random.Random(replaced)
    items = [[rng.choice(WORDS) for _ in range(rng.randint(16, 59))] for _ in range(100)]
    texts = []
    for item in items:
        own = list(item)
        for i in rng.sample(range(len(own)), len(own) * replaced // 100):
            own[i] = "other"
        texts.append(" ".join(["before", *own, "after"]))
    # every fifth word replaced
    texts.append(" ".join("other" if i % 5 == 4 else word for i, word in enumerate(max(items, key=len))))
    known, own = (next(iter(packed.words(pa.array(rows)))) for rows in ([" ".join(item) for item in items], texts))
    benchmark = benchmark_leaks.Benchmark(np.arange(len(items)), known.hashes, known.at)
    found = {}
    for text, item, shift in benchmark.hits(own.hashes, own.at).tolist():
        passage = benchmark.passage(own.hashes, int(own.at[text]), int(own.at[text + 1]), item, shift)
        if passage:
            assert passage[0] >= benchmark_leaks.LIKENESS * passage[2] - 1e-6
            found[text, item] = max(passage, found.get((text, item), passage))
    longest = items.index(max(items, key=len))
    assert {(i, i) for i in range(len(items))} | {(len(items), longest)} <= set(found)
    assert all(found[i, i][0] >= len(item) - len(item) * replaced // 100 for i, item in enumerate(items))


def test_quality(spark):
    rng = random.Random(8)
    rows = [(i, sentences(rng, 60) if i % 2 else sentences(rng, 60).upper().replace(" ", "!! "), i % 2) for i in range(200)] + [(900, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    measured = quality.statistics(table)
    model = quality.fit(measured.join(table.where("doc_id < 100").selectExpr("doc_id as id", "label"), "id"))
    scores = {r.id: r.score for r in quality.score(measured, model).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(200)) and 0 <= scores[900] <= 1
