"""Classifiers, quality rules, page text and nearest vectors on small tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercraft.llm.neighbours import nearest_vectors
from ordercraft.llm.page_text import common_lines, extract_main_text, read_page
from ordercraft.llm.quality_classifier import QualityModel, classify_quality, text_features
from ordercraft.llm.quality_rules import apply_quality_rules, proven, text_measures
from ordercraft.llm.toxicity import classify_toxicity, fit_toxicity, ngram_slots, toxicity_score


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Invented texts: toxic ones hold an insult, bad ones shout and repeat themselves."""
    draw = random.Random(1)
    rows = []
    for i in range(200):
        words = [draw.choice(["river", "stone", "garden", "window", "letter", "summer"]) + str(draw.randrange(50))
                 for _ in range(draw.randrange(20, 200))]
        if i % 4 == 0:
            words[draw.randrange(len(words))] = "blockhead"
        text = " ".join(words)
        rows.append((i, text if i % 5 else (text[:40].upper() + "!! ") * 8, "en", len(text)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")


@pytest.mark.parametrize("classify,label,cut", [(classify_toxicity, "toxic", 0.5), (classify_quality, "quality", 0.3)])
def test_classifiers(classify, label, cut, labelled_docs, labels, odd_docs, no_docs, no_labels):
    usable = labels.where("doc_id % 20 != 0")
    rows = classify(labelled_docs, labelled_docs, usable).join(usable, "doc_id").where("held_out").collect()
    assert rows and sum(r["predicted"] == r[label] for r in rows) >= 0.9 * len(rows)
    odd = classify(odd_docs, labelled_docs, usable).collect()
    assert len(odd) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= cut) for r in odd)
    assert classify(no_docs, labelled_docs, usable).count() == 0
    assert classify(odd_docs, labelled_docs, no_labels).count() == odd_docs.count()


def test_held_out_labels_are_not_learned(labelled_docs, labels):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped = labels.withColumn("toxic", F.when(held, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    one, two = (sorted(classify_toxicity(labelled_docs, labelled_docs, x).select("doc_id", "score").collect())
                for x in (labels, flipped))
    assert one == two


def test_toxicity_keeps_the_labels_share_of_each_class(spark):
    """Half of the sample is toxic, but only a tenth of the labels."""
    rows = [(i % 2, 100 if i % 2 else 900, "the same words") for i in range(40)]
    model = fit_toxicity(spark.createDataFrame(rows, "y int, n_class long, text string"))
    assert 1 / (1 + math.exp(-model.intercept)) == pytest.approx(0.1, abs=0.01)


def test_toxicity_reads_characters_in_any_case():
    assert ngram_slots("ÉCOLE\tFERMÉE".encode()).tolist() == ngram_slots("école fermée".encode()).tolist()
    assert len(ngram_slots("日本語の文章".encode())) == 4 + 3
    assert len(ngram_slots(None)) == len(ngram_slots(b"a")) == 0


def test_toxicity_equals_counting_every_ngram(spark):
    """Invented texts; the model and its scores are worked out again from strings."""
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["fluß", "Garten", "日本語の本", "ÉTÉ", "stone"]) + str(draw.randrange(9))
                      for _ in range(12)) + (" blöder Kerl" if i % 2 and i % 9 else "") for i in range(80)]
    model = fit_toxicity(spark.createDataFrame([(i % 2, 40, t) for i, t in enumerate(texts)],
                                               "y int, n_class long, text string"))
    held, slot = [], {}
    for text in texts:
        padded = f" {text.lower()} "
        grams = [padded[i:i + n] for n in (5, 6) for i in range(len(padded) - n + 1)]
        slot |= dict(zip(grams, ngram_slots(text.encode()).tolist(), strict=True))
        held.append(set(grams))
    assert len(set(slot.values())) == len(slot)
    chosen = set()
    for gram in slot:
        toxic, other = (sum(gram in grams for grams in held[y::2]) for y in (1, 0))
        ratio = math.log((toxic + 1) / 42) - math.log((other + 1) / 42)
        if toxic + other >= 4 and abs(ratio) / math.sqrt(1 / (toxic + 1) + 1 / (other + 1)) > 3:
            chosen.add(slot[gram])
    assert chosen and set(model.slots.tolist()) == chosen
    weight = dict(zip(model.slots.tolist(), model.weights.tolist()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("doc_id", toxicity_score(docs, model).alias("score")).collect():
        margin = model.intercept + sum(weight.get(slot[gram], 0) for gram in held[row["doc_id"]])
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-6)


def test_quality_learns_from_the_length_column(spark, labels):
    """Only ``n_chars`` tells these documents apart."""
    docs = labels.select("doc_id", F.lit("the same words").alias("text"),
                         F.when(F.col("quality") == 1, 5000).otherwise(50).alias("n_chars"))
    rows = classify_quality(docs, docs, labels).join(labels, "doc_id").collect()
    assert all(r["predicted"] == r["quality"] for r in rows)


def test_quality_counts_characters_without_the_length_column():
    text = "größere Straße"
    assert text_features(text.encode(), None)[2].tolist() == text_features(text.encode(), len(text))[2].tolist()


def test_pair_interactions_equal_the_sum_over_pairs():
    draw = np.random.RandomState(4)
    model = QualityModel(0.5, draw.normal(size=20), draw.normal(size=(20, 3)), np.zeros(1), np.ones(1))
    index, value = draw.permutation(20)[:7], draw.normal(size=7)
    pairs = sum(value[a] * value[b] * model.vectors[index[a]] @ model.vectors[index[b]]
                for a in range(7) for b in range(a))
    assert model.margin(index, value) == pytest.approx(0.5 + value @ model.weights[index] + pairs)


def test_text_measures():
    assert text_measures(b"") == (0, 0, 0, 0, 0)
    assert text_measures("é #b\né #b\n\n\n".encode()) == (4, 6, 2, 1, 0)
    assert text_measures(b"a b c a b c d") == (7, 7, 0, 0, 6)


def test_bound_is_exact():
    """A cutoff is proven when so few rejections have at most the allowed probability."""
    for rejected, good in [(0, 100), (2, 300), (5, 400)]:
        chance = sum(math.comb(good, i) * 0.03 ** i * 0.97 ** (good - i) for i in range(rejected + 1))
        assert proven(rejected, good, 0.03, chance * 1.001)
        assert not proven(rejected, good, 0.03, chance * 0.999)


def test_quality_rules(odd_docs, no_docs, labels, no_labels):
    rows = apply_quality_rules(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert not any(r["kept"] for r in rows if r["n_words"] < 50)
    assert {r["doc_id"]: r["kept"] for r in rows}[12]
    assert apply_quality_rules(no_docs, no_labels).count() == 0


def test_page_text(spark):
    # Pages invented for the test.
    menu, body = "<nav><a>Home</a></nav><div>Shared line</div>", "<p>Own &amp; only\n text</p><p>Second<br></p>"
    pages = [(1, "http://a.example/x/1", f"<html>{menu}<article><h1>T</h1>{body}</article><footer>f</footer>"),
             (2, "http://a.example/x/2", f"{menu}<div>Other</div><script>var a='<p>';</script>"),
             (3, "http://a.example/x/3", f"{menu}<div class='ad'>Buy</div><div>Third</div>"),
             (4, None, None), (5, "no address", ""), (5, "no address", ""), (6, "http://b.example", "<p>x</p>" * 999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = {r["page_id"]: r for r in extract_main_text(table.coalesce(1)).collect()}
    assert found[1]["text"] == "T\nOwn & only text\nSecond"
    assert found[2]["text"].endswith("Other") and found[3]["text"].endswith("Third")
    assert found[4]["text"] == found[5]["text"] == "" and found[6]["n_chars"] == 999 * 2 - 1
    assert extract_main_text(table).count() == len(pages)
    assert extract_main_text(table.where("false")).count() == 0


# Markup invented for the test.
@pytest.mark.parametrize("page,text", [
    ('<body class="no-sidebar"><article><p>Text</p></article>', "Text"),
    ('<article class="post related"><p>Text</p></article>', "Text"),
    ('<div class="related wrap"><main>Text<div class="ad">Buy</div></main></div>', "Text"),
    ('<article>Text</article><div class="comments"><article class="comment">Nice</article></div>', "Text"),
    ('<main class="related"><div class="ad">Buy</div>Text</main><aside><article>Teaser</article></aside>', "Text"),
    ('<form id="all"><article><p>Text</p></article></form>', "Text"),
    ('<article><p>First half <span class="ad">Buy</span> second half.</p></article>', "First half second half."),
    ('<article><p>One <span class="ad"><span>Buy</span> now</span> two <button>Share</button> three', "One two three"),
    ('<article><p>One <span class="ad">Buy<p>Two</article>', "One\nTwo"),
    ('<article><ul><li class="ad">Buy<li>Text</ul></article>', "Text"),
    ('<article><a title="a > b" href="x">link</a> <a title=it\'s>more</a></article>', "link more"),
    ('<article><a data-class="ad" href="?class=ad">link</a> 1 &lt; 2<br>x<hr>y</article>', "link 1 < 2\nx\ny"),
    ('<head><title>T</title><body><article>Text<noscript><p>Turn on</noscript> more</article>', "Text more"),
    ("<nav>Home</nav><footer>Imprint</footer>", ""),
    ("<article>Text</article><a href=", "Text"),
])
def test_markup(page, text):
    assert read_page(page)[1] == text


def test_markup_of_any_depth_is_read_in_linear_time():
    page = "<article>" + "<b><span class='ad'>x<i></b><div>" * 50_000 + "</u></i>" * 50_000
    assert read_page(page)[1] == ""


def test_pages_with_an_article_are_compared_too(spark):
    # Pages invented for the test: the site's name is on every page, a lead stands above each article,
    # and both articles quote the same sentence.
    page = "<div>Site name</div><p>Lead {0}</p><div class='ad'>Buy {0}</div><article><p>Quote</p><p>Text {0}</p></article>"
    rows = [(i, f"http://{host}.example/{i}", page.format(i)) for i, host in enumerate("aab")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    # The last page has no neighbour, so only its markup tells the article from the rest.
    assert [r["text"] for r in extract_main_text(table).orderBy("page_id").collect()] == [
        "Lead 0\nQuote\nText 0", "Lead 1\nQuote\nText 1", "Quote\nText 2"]


def test_copies_of_a_page_keep_its_text(spark):
    # Pages invented for the test: one article under two addresses, and another one.
    page = "<div>Site name</div><p>{}</p>"
    urls = {"http://a.example/x": "First", "http://a.example/x?utm_source=feed": "First", "http://a.example/y": "Second"}
    table = spark.createDataFrame([(i, url, page.format(text)) for i, (url, text) in enumerate(urls.items())],
                                  "page_id long, url string, html string")
    assert {r["url"]: r["text"] for r in extract_main_text(table).collect()} == urls


def test_page_text_does_not_depend_on_the_number_of_tasks(spark):
    # Pages invented for the test; one article has so many copies that they fill whole tasks.
    texts = [f"Text {i}" if i % 40 < 10 else f"Copied {i // 40}" for i in range(120)]
    table = spark.createDataFrame(
        [(i, f"http://a.example/{i:03}", f"<div>Site name</div><p>{text}</p>") for i, text in enumerate(texts)],
        "page_id long, url string, html string")
    conf = {"spark.sql.shuffle.partitions": None, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {key: spark.conf.get(key) for key in conf}
    try:
        for tasks in (1, 7, 60):
            for key, value in conf.items():
                spark.conf.set(key, value or tasks)
            assert [r["text"] for r in extract_main_text(table).orderBy("page_id").collect()] == texts
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(9)
    for _ in range(200):
        a, b = ([draw.choice("abcde") for _ in range(draw.randrange(12))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        assert len(common_lines(a, b)) == best[-1][-1]


def test_repeated_lines_are_matched_quickly():
    same = ["menu"] * 50_000
    assert len(common_lines(same, same[:-1])) == 49_999
    # Three lines on the right match every four on the left, except for the last one.
    mixed = ["b"] + ["a", "menu"] * 10_000 + ["c"]
    assert len(common_lines(mixed, ["menu", "menu", "a"] * 5_000)) == 14_999


def test_nearest_vectors(spark):
    draw = np.random.RandomState(0)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(900, 16)))]
    vectors += [(1000 + i, vectors[0][1]) for i in range(20)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (2200, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, block_rows=300, query_rows=10).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    got = {(r["query_id"], r["vec_id"]) for r in found}
    expected = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        expected |= {(ids[q], i) for i in ids[np.lexsort((ids, -scores))[:5]]}
    assert len(got) == len(expected) and len(got & expected) >= 0.9 * len(expected)
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0
