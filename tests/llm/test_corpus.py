"""Mixing, packing, token counts, language model, search and main text against brute-force versions."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from txnguard.llm import lm_scoring, main_text, mixing, packing, token_counts, vector_search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_source_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 50), (None, 49), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # In turn the weights are 1, 2, 3, 1 and 2; b is full at 3 and d at 0, and c at 150 of 197 * 3 / 6 is not.
    assert got["b"] == 3 and got["d"] == 0
    assert math.isclose(got["a"], 197 / 6) and math.isclose(got["c"], 197 / 2) and math.isclose(got[None], 197 / 3)


def test_mix_repeats_and_keeps_columns(documents):
    docs = documents(["w " * 10] * 400 + [None, ""], ["a"] * 300 + ["b"] * 100 + [None, "a"])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    assert counts == Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    assert abs(sum(n for i, n in counts.items() if i < 300) - 133) < 40  # a third of 400
    assert {n for i, n in counts.items() if 300 <= i < 400} <= {2, 3}
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_packing_fills_sequences_without_gaps(documents):
    rng = random.Random(5)
    docs = documents([None, "", "word " * 500, *("a b " * rng.randint(1, 40) for _ in range(200))], ids=[7] * 203)
    rows = packing.pack_documents(docs, TOKENIZER, capacity=128, with_ids=True).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 128
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_word_tokens_equal_whole_text():
    with open(TOKENIZER, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read())
    for text in ("It's  Été\n\x0b१२ a<|endoftext|>b  x́ don't!!", "", "ΟΔΟΣ 12ab"):
        whole = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text, 1), "<u4").tolist() == [*whole, 1]
    tokens.clear()
    tokens.encode("stop Stop!!! stop*** STOP.", 1)
    assert set(tokens) == {b"stop", b"!!!", b"***", b"."}  # a word is encoded once, whatever signs follow it


def test_piece_counts_match_longest_match():
    rng = random.Random(1)
    for _ in range(100):
        vocabulary = {"".join(rng.choices("ab▁é", k=rng.randint(1, 5))) for _ in range(8)}
        counter = token_counts.PieceCounter(vocabulary)
        for _ in range(30):
            word = "".join(rng.choices("abéñ", k=rng.randint(0, 12)))
            rest, count = token_counts.WORD_START + word, 0
            while rest:
                piece = next((rest[:k] for k in range(5, 0, -1) if rest[:k] in vocabulary), None)
                count += 1 if piece else len(rest[0].encode())
                rest = rest[len(piece or "x"):]
            assert counter[word] == count


def test_language_model_matches_formula(documents):
    rng = random.Random(2)
    texts = [None, "", *(" ".join(rng.choices("a b C d ee".split(), k=rng.randint(1, 30))) for _ in range(40))]
    docs = documents(texts).withColumn("held_out", F.col("doc_id") % 4 == 1)
    words = [(t or "").lower().split() + ["\n"] for t in texts]
    single, pairs = Counter(), Counter()
    for i, w in enumerate(words):
        if i % 4 != 1:
            single.update(w)
            pairs.update(zip(["\n", *w], w))
    total = sum(single.values())
    rows = lm_scoring.score_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = score = 0.0
        before = "\n"
        for w in words[r.doc_id]:
            alone = (single[w] + 0.1) / (total + 0.1 * (len(single) + 1))
            kept = (0.5 / (single[before] + 0.5)) ** 0.15
            base += math.log10(alone)
            score += math.log10((1 - kept) * pairs[before, w] / max(single[before], 1) + kept * alone)
            before = w
        assert math.isclose(r.base_score, base) and math.isclose(r.score, score) and r.train_tokens == total
    assert lm_scoring.score_texts(docs.limit(0)).count() == 0


def test_search_matches_all_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=12).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, rows[0][1]), (None, [1.0])]
    vectors = vector_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {tuple(r) for r in vector_search.search(vectors.where("vec_id % 50 = 0"), vectors, 5, 70, 3).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i is not None and i not in (300, 301, 302)}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want


def test_search_ranks_repeated_ids_once(spark):
    rng = np.random.default_rng(6)
    rows = [(i % 40, rng.integers(-9, 9, 6).tolist()) for i in range(90)]
    vectors = spark.createDataFrame(rows + rows[:15] * 2, "vec_id long, terms array<long>")
    got = {tuple(r) for r in vector_search.search(vectors.where("vec_id % 10 = 0"), vectors, 5, 30, 2).collect()}
    want = set()
    for q in range(0, 40, 10):
        scores = {i: max(int(np.dot(a, b)) for j, a in rows if j == q for n, b in rows if n == i) for i in range(40) if i != q}
        best = sorted((-s, i) for i, s in scores.items())[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want


def test_main_text_of_odd_pages():
    # made-up pages
    page = ("<body><nav><a>Home</a></nav><article><h1>Title</h1><p>A long  text &amp; more of it, on and on.<p>Of."
            "<div class='comments'><p>First!</p></div></article><footer>(c)</footer>")
    assert main_text.main_text(page) == "Title A long text & more of it, on and on. Of."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>x") == ""
    assert main_text.main_text("plain") == "plain"


def test_main_text_inside_marked_elements():
    # made-up pages
    text = " ".join(["A long line of the article, on and on."] * 9)
    article, menu, end = f"<h1>Title</h1><p>{text}</p><p>Of.</p>", "<nav><a>Home</a> <a>News</a></nav>", "<footer>(c)</footer>"
    side = "<div class='sidebar'><p>Other things to read.</p></div>"
    for body in (f"{menu}<div class='content-sidebar-wrap'><article>{article}</article>{side}</div>{end}",
                 f"{menu}<div class='has-sidebar'><div>{article}</div>{side}</div>{end}",
                 f"{menu}<article class='post category-advertising'>{article}</article>{side}{end}",
                 f"<form id='page'>{menu}<div>{article}</div>{side}{end}</form>",
                 f"{menu}<div>{article}</div><div id='comments'><p>{text}</p><p>{text}</p></div>{end}"):
        assert main_text.main_text(f"<body>{body}</body>") == f"Title {text} Of."


def test_main_text_without_article_element():
    # made-up pages
    text, menu = " ".join(["A long line of the article, on and on."] * 25), "<nav><a>Home</a> <a>News</a></nav>"
    for body in (f"<h1>Title</h1><p>By us</p><p>Today</p><p>At noon</p><div><p>{text}</p></div><div>The end of it.</div>",
                 f"<div><h1>Title</h1>By us<p>Today</p>At noon</div><div><p>{text}</p></div><div>The end of it.</div>",
                 f"<div class='x-widget'><h1>Title</h1>By us<p>Today</p>At noon</div><div class='x-widget'><p>{text}</p></div>"
                 "<div class='x-widget'>The end of it.</div>"):
        assert main_text.main_text(f"<body>{menu}{body}</body>") == f"Title By us Today At noon {text} The end of it."


def test_main_text_follows_content_not_tags():
    # made-up pages
    text = " ".join(["A long line of the article, on and on."] * 9)
    links = "<div><article><a>More</a> <p>Short one</p></article><article><a>Older</a> <p>Short too</p></article></div>"
    page = f"<body><div><h1>Title</h1><p>{text}</p><p>{text}</p></div>{links}"
    assert main_text.main_text(page).startswith(f"Title {text} {text}")
    posts = f"<article><p>{text}</p></article><article><p>{text} Of.</p></article>"
    assert main_text.main_text(f"<body><div>{posts}</div>") == f"{text} {text} Of."


def test_main_text_keeps_sections_with_ambiguous_names():
    # made-up pages
    text = " ".join(["A long line of the article, on and on."] * 9)
    for name in ("related-work", "search-results", "social-history", "price-alert", "comment-on-policy", "banner-title"):
        page = f"<body><article><h1>Title</h1><p>{text}</p><div class='{name}'><p>{text}</p></div></article>"
        assert main_text.main_text(page) == f"Title {text} {text}"
    for name in ("related-posts", "comment-list", "ad_box", "share"):
        page = f"<body><article><h1>Title</h1><p>{text}</p><div class='{name}'><p>{text}</p></div></article>"
        assert main_text.main_text(page) == f"Title {text}"


def test_main_text_with_end_tags_left_out():
    # made-up pages
    text = " ".join(["A long line of the article, on and on."] * 9)
    for start in ("<p class='ad'>Buy now<p>", "<ul><li class='share'>Share<li>", "<button>Share<p>",
                  "<table><tr><td class='ad'>Buy<td>", "<p>Of <span class='ad'>a <span>b</span> c</span>"):
        found = main_text.main_text(f"<body><article><p>{text}</p>{start}{text}</article>")
        assert found in (f"{text} {text}", f"{text} Of {text}", f"{text} Of{text}")


def test_main_text_of_very_many_open_elements():
    for tag in ("li", "div", "span", "p"):
        assert main_text.main_text(f"<{tag}>Some words of text" * 100_000).count("Some") == 100_000


def test_main_text_report_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    assert main_text.main_text_report(spark, str(tmp_path)).count() == 0


def test_mix_comes_near_its_targets(spark, sf01):
    rows = mixing.mixing_report(spark, sf01).withColumn("rate", F.col("target") / F.col("source_size")).collect()
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source_size, r.target] += r.taken
        targets[r.source_size, r.target] = r.target
    assert all(abs(n - targets[k]) <= 0.1 * targets[k] for k, n in taken.items())
    again = mixing.mixing_report(spark, sf01).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
