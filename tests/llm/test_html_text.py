import pytest

from telemetra.llm.html_text import example_pages, extract_main_text, fit_page_model, leaf_blocks


@pytest.fixture(scope="module")
def model(spark):
    return fit_page_model(example_pages(spark))


def test_blocks_of_broken_markup():
    page = "a &amp; b<p>one<br>two <b>bold<p title='x>y'>three</p><script>if (a<b) '</p>'</script>4 < 5<td>x<td>y &am"
    assert [text for _, text, _ in leaf_blocks(page)] == ["a & b", "one two bold", "three", "4 < 5", "x", "y &am"]
    assert leaf_blocks("") == [] and leaf_blocks("<!-- open") == [] and leaf_blocks("<script>x") == []
    assert len(leaf_blocks("<" * 200_000)) == 1 and len(leaf_blocks("<p>x" * 50_000)) == 50_000


def test_held_out_pages(spark, model):
    pages = example_pages(spark, pages=200, seed=99).withColumnRenamed("main", "text_blocks")
    right = sum(r.text == "\n".join(r.text_blocks) for r in extract_main_text(pages, model).collect())
    assert right >= 180


def test_common_page(spark, model):
    page = """<!DOCTYPE html><html><head><title>T</title></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy this now.</div>
      <article><h1>Title &amp; more</h1><p><b>First   line.<br><p>Second\n line.</p><p>Z.</p></article><footer>&copy; someone</footer></body></html>"""
    rows = [(page,), (None,), ("",), ("plain",), ("<p>",)]
    got = [r.text for r in extract_main_text(spark.createDataFrame(rows, "html string"), model).collect()]
    assert got[0] == "Title & more\nFirst line.\nSecond line.\nZ." and got[1:3] == ["", ""] and got[4] == ""
