"""Main text of pages, near vectors and the corpus pipeline.  All pages, vectors and texts are made up."""

import numpy as np

import corpus_pipeline
from statforge.llm import near_vectors, pages

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site name</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><{0}><h1>Head &amp; line</h1><p>First  part
of the text.<p>Second <b>bold</b> part with <a href="#">a link</a>.<aside>Buy this</aside></p><ul><li>One<li>Two</ul></{0}>
<section id="comments"><p>A reader says no.</p></section><form>Name</form><footer>Imprint and more words</footer></body></html>"""
TEXT = "Head & line\nFirst part of the text.\nSecond bold part with a link.\nOne\nTwo"


def test_main_text_without_menus_adverts_and_comments(spark):
    rows = [(i, PAGE.format("article"), "x") for i in range(5)] + [(5, PAGE.format("div"), "x"), (6, None, "x"), (7, "", "x"), (8, "Only words", "x"), (9, "<p>a<b", "x"), (10, PAGE.format("main") * 300, "x")]
    df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = {r["page_id"]: r["text"] for r in pages.extract_main_text(df, pages.learned_scores(df)).collect()}
    assert all(got[i] == TEXT for i in range(6))
    assert got[6] == got[7] == "" and got[8] == "Only words" and got[9].startswith("a")
    assert got[10].count("Second bold part") == 300
    assert pages.extract_main_text(df.where("false"), pages.learned_scores(df.where("false"))).collect() == []


def test_main_text_stays_in_spite_of_names_and_open_paragraphs():
    scores = {"": 1.0}
    for name in ("content-sidebar-wrap", "no-sidebar", "sidebar"):
        assert pages.main_text(f'<div class="{name}"><main><p>All of the words stay here.</main></div>', scores) == "All of the words stay here."
    assert pages.main_text('<p>Walk to <a href="/hidden-lake">the lake</a> and <b data-hidden="false">swim</b> there.', scores) == "Walk to the lake and swim there."
    assert pages.main_text('<p class="notice">Not this.<p>But these words here.<ul><li class="ad">Buy<li>One more item</ul>', scores) == "But these words here.\nOne more item"
    assert pages.main_text('<p>Some words of text.</p><div class="site-footer">Imprint</div><div hidden>Unseen</div>', scores) == "Some words of text."


def test_near_vectors_find_nine_links_in_ten(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 32))
    x = np.vstack([centres + 0.12 * rng.normal(size=centres.shape) for _ in range(8)] + [rng.normal(size=(600, 32))])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None, 1.0]), (9005, rows[0][1]), (9006, [2 * v for v in rows[0][1]]), (9007, [1.0, 2.0]), (9008, [])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = near_vectors.near_vector_classes(df).toPandas().set_index("vec_id")
    unit = np.vstack([x, x[0], x[0]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    exact = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = got.n_links.loc[[*range(len(x)), 9005, 9006]].to_numpy()
    assert (found <= exact).all() and found.sum() >= 0.9 * exact.sum()
    assert got.component_id[9005] == got.component_id[9006] == got.component_id[0]
    for i in (9001, 9002, 9003, 9004, 9007, 9008):
        assert got.n_links[i] == 0 and got.component_id[i] == i and got.kept[i]
    assert near_vectors.near_vector_classes(df.where("false")).collect() == []


def near_groups(spark, group=900, pairs=60):
    """One large group of near vectors and many pairs, with the exact number of links of each."""
    rng = np.random.default_rng(4)
    pair = rng.normal(size=(pairs, 32))
    x = np.vstack([rng.normal(size=32) + 0.1 * rng.normal(size=(group, 32)), pair, pair + 0.05 * rng.normal(size=pair.shape)])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(x)], "vec_id bigint, embedding array<double>")
    return df, (unit @ unit.T >= 0.95).sum(axis=1) - 1


def test_links_of_a_large_group_are_complete_across_shards(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 60)  # so that the group lies in many shards
    monkeypatch.setattr(near_vectors, "BLOCK", 250)
    df, exact = near_groups(spark)
    got = near_vectors.near_vector_classes(df).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links.to_numpy() == exact).all()


def test_all_vectors_are_compared_if_the_index_finds_too_few_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "_links", lambda reps, *_: spark.createDataFrame([], "a bigint, b bigint"))
    df, exact = near_groups(spark, 100)
    got = near_vectors.near_vector_classes(df, overlap=32).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links.to_numpy() == exact).all()
    assert got.component_id[219] == 159 and got.kept.sum() == 61


def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path):
    rng = np.random.default_rng(3)
    words = ["bara", "keto", "lumi", "sora", "niva", "tole", "mika", "rusa"]
    rows = [(i, " ".join(rng.choice(words, 80)) + " 10.20.30.40", "en", f"s{i % 3}", 9) for i in range(40)]
    rows += [(50, rows[0][1], "en", "s0", 9), (51, None, None, None, None), (52, "123 !!", "en", "s1", 6), (None, rows[1][1], "en", "s1", 9), (2, rows[2][1], "en", "s2", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    now = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns
    kept = now.collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(40))
    assert all("10.20.30.40" not in r["text"] and r["n_chars"] == len(r["text"]) for r in kept)
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.where("n_tokens > 0").count() == done.count() > 20
