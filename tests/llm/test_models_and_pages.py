import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstats.llm import language_id, page_text, quality_model


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels")]


def test_languages_of_held_out_texts(tables):
    docs, held_out = tables[0], F.col("doc_id") % 3 == 0
    found = language_id.identify(docs.where(held_out), language_id.train(docs, ~held_out))
    rows = found.join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_odd_texts_have_a_language_or_none(spark, tables):
    model = language_id.train(tables[0], F.lit(True), per_language=50)
    rows = [(1, None), (2, ""), (3, "123 !? ½ ² ① Ⅷ"), (4, "the " * 50_000), (4, "the"), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.lang_pred == "und", 0 <= r.score <= 1) for r in language_id.identify(docs, model).collect()]
    assert found == [(k, k in (1, 2, 3), True) for k, _ in rows]
    assert language_id.train(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True)) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_document_frequencies_cover_all_rows(spark):
    texts = [f"word {k} {chr(97 + k % 26) * 3}" for k in range(60)]
    docs = spark.createDataFrame([(k, text, "ab"[k % 2]) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    seen = sum((language_id.ngram_counts(text) > 0).astype(int) for text in texts[:50])
    model = language_id.train(docs, F.col("doc_id") < 50, per_language=3)
    assert np.allclose(model.idf, np.log(51 / (1 + seen)) + 1)


def test_quality_of_held_out_texts(tables):
    docs, labels = tables
    held_out = F.col("doc_id") % 3 == 0
    scores = quality_model.score_documents(docs, quality_model.train(docs, labels, ~held_out))
    rows = scores.join(labels.where(held_out), "doc_id").where("quality is not null").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.9


def test_forest_learns_a_rule_of_two_statistics():
    x = np.random.default_rng(0).random((3000, 5))
    labels = ((x[:, 1] > 0.5) & (x[:, 3] < 0.7)).astype(int)
    forest = quality_model.fit(x[:2000], labels[:2000])
    assert ((quality_model.score(forest, x[2000:]) > 0.5) == labels[2000:]).mean() > 0.98


def test_scores_without_labels_and_of_odd_texts(spark, tables):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "a " * 100_000), (None, "\n")], "doc_id long, text string")
    assert quality_model.train(docs, tables[1].limit(0), F.lit(True)) is None
    assert {r.score for r in quality_model.score_documents(docs, None).collect()} == {0.5}
    forest = quality_model.train(*tables, F.lit(True))
    assert all(0 <= r.score <= 1 for r in quality_model.score_documents(docs, forest).collect())
    assert quality_model.score_documents(docs.limit(0), forest).count() == 0


# Made-up pages.
@pytest.mark.parametrize(("page", "text"), [
    ("<nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three<br>four</article><footer>end</footer>", "A & B\none two\nthree four"),
    ("<p>plain <b>bold</b>text<script>if (a</p>b) x</script><div class='side ad'>buy</div><p>next", "plain boldtext\nnext"),
    ("<main><div id=comments><p>me too</div><ul><li>a<li>b</ul></main>", "a\nb"),
    ("<!-- <p>no</p> --><p title='a > b'>yes &lt;tag&gt; &#233;</p>", "yes <tag> é"),
    ("<body class='has-sidebar comments-open ad'><p>all of it</p><div class='site-footer'>end</div></body>", "all of it"),
    ("<article class='post related'><h2 id='social-impact' class=social>Impact</h2><section id='related-work'><p>others</section></article>", "Impact\nothers"),
    ("<div id=share class='share-price menu_of_the_day' data-role=menu>12 euros</div><div role=navigation>home</div>", "12 euros"),
    ("no markup at all", "no markup at all"), ("<p>unclosed <a href='x", "unclosed <a href='x"), ("", ""),
])
def test_blocks_of_a_page(page, text):
    assert "\n".join(found for _, found in page_text.page_blocks(page)) == text


def test_template_branches_are_removed_site_by_site(spark):
    pages = [(k, f"http://a.org/{k}", f"<div class=top>Welcome!</div><div class=body>Story {k}</div>") for k in range(40)]
    pages += [(100, "http://b.org/", "<div class=top>Welcome!</div>"), (101, None, None), (102, "http://a.org/x", "<div class=top>Welcome!</div>")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("site", F.lit("clash"))
    found = {r.page_id: r.main_text for r in page_text.main_text(docs).collect()}
    assert found == {k: f"Story {k}" for k in range(40)} | {100: "Welcome!", 101: "", 102: "Welcome!"}
    assert page_text.main_text(docs.limit(0)).count() == 0


def texts_of(spark, pages):
    """Main texts of one site's pages, made up for the test."""
    docs = spark.createDataFrame([(k, f"http://a.org/{k}", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.main_text for r in page_text.main_text(docs).orderBy("page_id").collect()]


@pytest.mark.parametrize("n", [5, 400])
def test_shared_headings_stay_on_sites_of_any_size(spark, n):
    recipe = "<h1>Soup {0}</h1><h2>Ingredients</h2><p>{0} onions</p><h2>Method</h2><p>Cook {0} hours</p>"
    whole = "Soup {0}\nIngredients\n{0} onions\nMethod\nCook {0} hours"
    for page in (f"<article>{recipe}</article>", f"<div>{recipe}</div>"):
        assert texts_of(spark, [page.format(k) for k in range(n)]) == [whole.format(k) for k in range(n)]


def test_copies_of_a_page_are_no_template(spark):
    page = "<div><h1>Title {0}</h1><p>Story {0}</p></div>"
    pages = [page.format(k) for k in [0] * 300 + list(range(1, 30))] + ["<div><h1>Title 0</h1><p>Sequel</p></div>"]
    assert texts_of(spark, pages)[299:] == [f"Title {k}\nStory {k}" for k in range(30)] + ["Title 0\nSequel"]


def test_headings_of_repeated_text_go_with_it(spark):
    page = "<div><h2>About us</h2><p>We cook.</p></div><div><h1>Our site</h1><h2>News</h2><p>Story {0}</p></div>"
    assert texts_of(spark, [page.format(k) for k in range(40)]) == [f"News\nStory {k}" for k in range(40)]


@pytest.mark.parametrize("n", [6, 60])
def test_notices_of_numbered_pages_are_removed(spark, n):
    page = "<body class='postid-{0} topic-{0}'><div id=post-{0}><p>We never close!</p><p>Story {0}</p></div></body>"
    assert texts_of(spark, [page.format(k) for k in range(n)]) == [f"Story {k}" for k in range(n)]
