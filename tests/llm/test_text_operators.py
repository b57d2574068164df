"""Token counts, packing, decontamination, languages, toxicity, domain scores, vectors and pages on small made-up rows."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.decontamination import benchmark_spans, contamination_report
from marquee.llm.domain_scores import domain_scores
from marquee.llm.language import language_model, predicted_languages
from marquee.llm.nearest_neighbours import nearest_neighbours
from marquee.llm.packing import packed
from marquee.llm.page_text import page_texts
from marquee.llm.queries import score_domain
from marquee.llm.token_counts import token_counts, tokenizer_file
from marquee.llm.toxicity import Letters, restored, toxicity_model, toxicity_scores

TEXTS = [None, "", " ", "Hello  world!\n\n it's ½ é 漢字", "a<|endoftext|>b", "x" * 5000, "one two three " * 900, "one two three " * 900]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_counts_and_pieces_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_str(tokenizer_file())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.n_tokens for r in token_counts(_docs(spark)).collect()} == {i: len(x) for i, x in ids.items()}
    pieces = packed(_docs(spark)).collect()
    for i, own in ids.items():
        own = np.array([*own, 0], dtype="<u4")
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in mine] == np.cumsum([0] + [p.length for p in mine])[:-1].tolist()
        assert sum(p.length for p in mine) == len(own) == mine[0].doc_tokens
        assert all(zlib.crc32(own[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in mine)
    for s in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 1024
    # Made-up texts of 800 tokens: whole ones would leave a fifth of every sequence empty.
    word = next(w for w in (" the", " a") if token_counts(_docs(spark, [w * 799])).first().n_tokens == 799)
    alike = packed(_docs(spark, [word * 799] * 200)).collect()
    assert sum(r.length for r in alike) == 160_000 and len({r.sequence_id for r in alike}) <= 160_000 / 1024 / 0.98
    for sequence in {r.sequence_id for r in alike}:
        own = sorted((r.offset, r.length) for r in alike if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 1024
    assert packed(_docs(spark, [])).count() == token_counts(_docs(spark, [])).count() == 0


def test_benchmark_passages_are_found_in_one_or_more_blocks(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = _docs(spark, [f"Intro, {item.upper()}! end", "alpha beta gamma", "short one here", None, ""])
    items = spark.createDataFrame([("b", item), ("a", item), ("c", "Short-ONE"), ("d", None), ("e", "...")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination_report(docs, items).collect()}
    assert got == {0: (14, 12, 2), 1: (3, 0, 0), 2: (3, 2, 1), 3: (0, 0, 0), 4: (0, 0, 0)}
    one, many = (sorted(map(str, benchmark_spans(docs, items, block_bytes=b).collect())) for b in (1 << 20, 40))
    assert one == many
    assert contamination_report(docs, items.limit(0)).where("contaminated").count() == 0


def test_languages(spark):
    train = [(i, t, lang, "x") for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("die katze und der hund", "de")] * 5 + [(None, "en"), ("x", None)])]
    model = language_model(spark.createDataFrame(train, "doc_id long, text string, lang string, score string"))
    got = predicted_languages(_docs(spark, ["the dogs", "und hunde", None, "12 !", "", "the " * 50_000]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "en", 1: "de", 2: "und", 3: "und", 4: "und", 5: "en"}


def test_disguised_words_are_restored_and_scored(spark):
    counts = {}
    for word in ["idiot", "stupid", "table", "water", "window"] * 20:
        padded = f"  {word} "
        for i in range(2, len(padded)):
            for k in (i - 2, i - 1, i):
                counts[padded[k : i + 1]] = counts.get(padded[k : i + 1], 0) + 1
    assert [restored(w, Letters(counts)) for w in ("1d10t", "st.u.p.i.d", "stuuupid", "table")] == ["idiot", "stupid", "stupid", "table"]
    assert restored("s" + "t" * 60 + "upid", Letters(counts)) == "stupid"  # long words are decoded too

    texts = ["idiot water on the table", "water on the table"] * 60 + ["what an 1d10t", "a window and water", None, ""]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, toxic int")
    model = toxicity_model(_docs(spark, texts), labels)
    got = {r.doc_id: r.score for r in toxicity_scores(_docs(spark, texts), model).collect()}
    assert got[120] > 0.7 > 0.3 > got[121] and got[122] == got[123] < 0.3
    assert toxicity_scores(_docs(spark, ["x"]), toxicity_model(_docs(spark, ["x"]), labels.limit(0))).first().score < 0.1


def test_toxicity_is_learned_from_every_labelled_text(spark):
    texts = spark.range(9000).selectExpr("id as doc_id", "'bad' as text")
    model = toxicity_model(texts, texts.selectExpr("doc_id", "1 as toxic"))
    assert model.reader.letters.total == 4 * 9000  # three letters and the end of the word, once a text


def test_every_labelled_text_gives_weights_to_its_words(spark):
    """Made-up words, each in a few toxic texts only: none may lack a weight because some texts were set aside."""
    names = ["bakor", "celun", "dimaf", "fotiz", "gurev", "hypol", "jexam", "kiwod"]
    texts = [f"{names[i // 5]} today" if i < 40 else f"plain words today {i % 7}" for i in range(4000)]
    docs = _docs(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("text").startswith("plain"), 0).otherwise(1).alias("toxic"))
    weights = toxicity_model(docs, labels).weights
    assert len({round(weights.get(w, 0.0), 9) for w in names}) == 1 and weights[names[0]] > 0



def test_texts_like_the_target_lose_less(spark):
    docs = _docs(spark, ["good clean words here"] * 5 + ["junk spam junk spam"] * 5 + [None, ""])
    got = {r.doc_id: r.loss_difference for r in domain_scores(docs, docs.where("doc_id < 5"), vocabulary=16).collect()}
    assert got[0] < 0 < got[5] and got[10] is None and got[11] is None


def test_words_far_down_the_vocabulary_count_for_the_domain(spark):
    common = " ".join(f"w{i}" for i in range(3000))
    docs = _docs(spark, [common] * 8 + ["quark gluon"] * 6 + ["gavel verdict"] * 6)
    got = {r.doc_id: r.loss_difference for r in domain_scores(docs, docs.where("doc_id between 7 and 12")).collect()}
    assert len(got) == 20 and got[13] < 0 < got[14]


def test_every_good_document_shapes_the_target(spark, scratch):
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 1000, F.lit(" v"), F.col("id") % 7).alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    got = score_domain(spark, scratch).where("doc_id < 1000").collect()
    expected = domain_scores(docs, docs.where("doc_id % 2 = 1")).where("doc_id < 1000").collect()
    rounded = [{r.doc_id: round(r.target_loss, 6) for r in rows} for rows in (got, expected)]
    assert len(got) == 1000 and rounded[0] == rounded[1]


def test_neighbours_reach_nearly_all_of_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 12)).round(4)
    vectors[100:400] = vectors[7]  # a third of the rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0)).collect()
    hits = 0
    for q in range(0, 900, 50):
        far = np.sqrt(np.square(vectors - vectors[q]).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(900), far)).tolist() if i != q][:10]
        hits += len(set(want) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 180 and hits >= 0.9 * 180


def test_page_text_is_the_article(spark):
    page = "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>Head &amp; tail</h1><p>One  <b>bold</b>\n text<p>Two<div class=comments>Nice!</div></article><footer>(c)</footer>"
    plain = "<body><div id='menu'>Home</div><p>Only text</p><form>Name</form>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", plain), (3, None, None), (4, "x", "")]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & tail\n\nOne bold text\n\nTwo", 2: "Only text", 3: "", 4: ""}


def _page_texts(spark, pages):
    rows = [(i, url, html, "clash") for i, (url, html) in enumerate(pages)]
    return [r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).orderBy("page_id").collect()]


def test_names_that_only_mention_other_parts_keep_the_article(spark):
    pages = [
        '<body class="single no-sidebar"><article>One</article></body>', '<body><article class="post has-comments">Two</article></body>',
        '<div class="content-sidebar-wrap"><article>Three</article><div class="sidebar">x</div></div>',
        '<article>Four</article><ol class="comment-list"><li><article class="comment">Nice!</article></ol>']
    assert _page_texts(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]) == ["One", "Two", "Three", "Four"]


def test_equal_pages_keep_their_text_and_furniture_goes(spark):
    """Pages without any known name: what a host repeats goes, unless nothing else is left."""
    equal = [("http://a.example/", "<div>Hello there</div>")] * 4
    own = [(f"http://b.example/{i}", f"<table><tr><td>Our shop</td></tr></table><div>Story {i}</div>") for i in range(4)]
    assert _page_texts(spark, equal + own) == ["Hello there"] * 4 + [f"Story {i}" for i in range(4)]


def test_deeply_nested_pages_are_read(spark):
    page = "<div>a" * 10_000 + "<nav>menu</nav>" + "</div>b" * 10_000
    assert _page_texts(spark, [("http://a.example/", page)]) == ["\n\n".join(["a"] * 10_000 + ["b"] * 10_000)]


def test_signs_that_are_no_letters_have_no_language(spark):
    model = language_model(spark.createDataFrame([(1, "a half", "en")], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in predicted_languages(_docs(spark, ["½", "²", "½ a"]), model).orderBy("doc_id").collect()] == ["und", "und", "en"]
