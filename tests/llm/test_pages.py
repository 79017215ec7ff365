"""Main text of invented pages."""

import random
import time

import numpy as np
import pytest

from tillroll.llm import page_text


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.fit(spark, pages=200)


def test_held_out_blocks(trees):
    rows, labels = page_text.labelled_nodes(60, seed=77)
    assert np.mean((trees.log_odds(rows) > 0) == labels) > 0.97


def test_texts_of_odd_pages(spark, trees):
    pages = {
        1: '<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>b</b>old\n word.<br>Next<p>Last &eacute;</article><footer>&copy; me</footer>',
        2: '<body><main><p>Text that stays here, with some words.</p><div class="comments"><p>First!</p></div></main><script>"<p>no</p>"</script>',
        3: None, 4: "", 5: "<article><p>cut off in the mid",
    }
    table = spark.createDataFrame([(i, h, "old") for i, h in pages.items()], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(table, trees).collect()}
    want = {1: "A & B One bold word. Next Last é", 2: "Text that stays here, with some words.", 3: "", 4: "", 5: "cut off in the mid"}
    assert got == {i: (t, len(t)) for i, t in want.items()}
    assert page_text.extract_text(table.limit(0), trees).count() == 0


def test_no_block_below_a_dropped_one_is_kept(trees):
    rng = random.Random(8)
    nodes, parents = page_text.flatten(page_text.parse("<div>" + "<section><p>some text</p></section>" * 5 + "</div>"))
    odds = np.array([rng.uniform(-3, 3) for _ in nodes])
    odds[1] = -100
    assert page_text.decode(nodes, parents, odds) == ""


def test_forms_formulas_and_bylines_inside_an_article(spark, trees):
    # Invented pages.
    pages = {
        "<article><p>Pay the fare in <select><option>EUR<option>USD</select> at the gate</p><p>Keep the ticket until the end.</p></article>": "Pay the fare in at the gate Keep the ticket until the end.",
        "<article><p>Rivers rise in the spring <button><div>Buy</div></button>and fall in summer.</p></article>": "Rivers rise in the spring and fall in summer.",
        "<article><h1>Falling stones</h1><div>The way is <math><mi>s</mi><mo>=</mo><mi>v</mi><mi>t</mi><annotation>s=vt</annotation></math> for a steady speed.</div></article>": "Falling stones The way is s=vt for a steady speed.",
        '<article><h1>Night trains</h1><div class="byline">By Ada Example</div><p>They run again from the old station, every night.</p></article>': "Night trains By Ada Example They run again from the old station, every night.",
        "<head><title>no</title><p>A head that was never closed ends here.": "A head that was never closed ends here.",
        "<ul><li>one stone<li>two stones<ul><li>small ones</ul><li>three</ul>": "one stone two stones small ones three",
    }
    table = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    assert [r.text for r in page_text.extract_text(table, trees).orderBy("page_id").collect()] == list(pages.values())


def test_deep_nesting_is_read_in_linear_time():
    start = time.process_time()
    nodes, parents = page_text.flatten(page_text.parse("<div>" * 100_000 + "deep" + "</b></i></section>" * 100_000))
    assert len(nodes) == 100_001 and time.process_time() - start < 20
