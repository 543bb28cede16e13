"""Learned operators by held-out accuracy and recall, and page text on invented pages."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import multiset
from leavewise.llm import neighbours
from leavewise.llm.language_id import LanguageModel, document_languages
from leavewise.llm.neighbours import nearest_neighbours, own_bounds, surviving
from leavewise.llm.page_text import alignment, extract_text, parse, skeleton
from leavewise.llm.pieces import PieceModel
from leavewise.llm.quality import AdditiveModel, document_quality
from leavewise.operators.storage import written


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_languages_of_held_out_documents(spark, sf001):
    docs = table(spark, sf001, "documents")
    found = document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_text_without_letters_has_no_language():
    counts = np.eye(4, 1 << 12, dtype=np.uint32)
    model = LanguageModel.fit(counts, ["en", "de", "fr", "es"])
    langs, scores = model.predict(pa.array(["", "12 !?", "привет", "x"], pa.large_string()))
    assert langs[:2] == ["und", "und"] and "und" not in langs[2:] and scores[0] == 0


def test_quality_of_held_out_documents(spark, sf001):
    labels = table(spark, sf001, "labels")
    found = document_quality(table(spark, sf001, "documents"), labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in found) >= 0.9 * len(found) > 0


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(1).random((3000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    assert ((AdditiveModel.fit(x, y).score(x) > 0.5) == y).mean() > 0.9
    assert AdditiveModel.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_neighbours_reach_recall_and_break_ties_by_id(spark):
    random = np.random.default_rng(3)
    rows = (random.standard_normal((12, 16))[random.integers(0, 12, 1500)] + 0.6 * random.standard_normal((1500, 16))).tolist()
    rows[:60] = [rows[0]] * 60
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate([*rows, *odd])], "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    data, hits = np.array(rows), 0
    for query, own in found.items():
        scores = data @ data[query]
        best = [k for k in np.lexsort((np.arange(1500), -scores.round(9))) if k != query][:20]
        hits += len({r.vec_id for r in own} & set(best))
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
    assert len(found) == 75 and hits >= 0.95 * 20 * len(found)


def test_single_precision_vectors_stay_so_until_compared(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(neighbours, "written", lambda df, name: stored.append(dict(df.dtypes).get("vector")) or written(df, name))
    rows = np.random.default_rng(4).standard_normal((300, 8)).astype(np.float32).tolist()
    rows[:30] = [rows[0]] * 30
    rows += [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [1.0]]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id bigint, embedding array<float>")
    wide = frame.withColumn("embedding", F.col("embedding").cast("array<double>"))
    found = [multiset(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5).collect()) for df in (frame, wide)]
    assert found[0] == found[1] and found[0].total() == 75
    assert stored == ["array<float>", "array<float>", None, "array<double>", "array<double>", None]


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_scan_keeps_near_pairs_without_picking_out_all_columns(spread):
    random = np.random.default_rng(5)
    rows = spread * random.standard_normal((40, 64))[random.integers(0, 40, 4000)] + random.standard_normal((4000, 64))
    queries = np.concatenate([rows[:199], rows[:1]])
    bounds = own_bounds(queries, rows, 21)
    tracemalloc.start()
    query, row = surviving(queries, rows, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    far = ((queries[:, None, :16] - rows[None, :, :16]) ** 2).sum(axis=2)
    for start in (16, 32, 48):
        far += ((queries[:, None, start : start + 16] - rows[None, :, start : start + 16]) ** 2).sum(axis=2)
    near = np.argwhere(far <= bounds[:, None])
    found = set(zip(query.tolist(), row.tolist(), strict=True))
    assert found <= {*map(tuple, near.tolist())} and len(found) > 0.97 * len(near) >= 0.97 * 21 * 200
    assert peak < 8 * rows.nbytes * len(queries) / 64  # far less than the columns of every pair
    assert surviving(queries[:0], rows, bounds[:0])[0].size == surviving(queries, rows[:0], bounds)[0].size == 0


@pytest.fixture(scope="module")
def pages():
    """Invented pages of one host, whose menu and notice are told apart only by being the same everywhere."""
    page = "<body><div><p>Home<p>Prices</div><div><h2>Story {0}</h2><p>It was <b>day</b> {0} &amp; cold.<br>Then  rain {0}.</div><div>Call us now</div>"
    rows = [(k, f"http://made-up.example/{k}", page.format(k)) for k in range(8)]
    named = (
        "<title>T</title><nav>Menu</nav><div class='cookie notice'>Accept</div><article><h1>A&eacute;</h1><p>Text<script>x('</p>')</script> here"
        "<aside>More</aside><div id=comments><p>First!</div></article><footer>f</footer>"
    )
    return [*rows, (20, "http://other.example/", named), (21, None, None), (22, "", ""), (23, "http://third.example", "<div>plain < text")]


def test_page_text(spark, pages):
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [found[k] for k in range(8)] == [f"Story {k} It was day {k} & cold. Then rain {k}." for k in range(8)]
    assert found[20] == "Aé Text here" and found[21] == found[22] == "" and found[23] == "plain < text"


def test_wrappers_named_after_what_they_hold_stay(spark):
    # Invented pages.
    texts = [
        "<div class='content has-sidebar'><p>A long story of the day</p><div class=sidebar>More</div></div>",
        "<div class='post comments-open'><article>A long story of the day<div id=comments>First! And a much longer comment than the story</div></article></div>",
        "<div class='search'><main>A long story of the day</main></div><div class=promo>Buy this, and that, and all the other things</div>",
        "<div>A long story of the day</div><div class=sidebar><article>Teaser</article></div>",
    ]
    rows = [(k, f"http://made-up-{k}.example/", text) for k, text in enumerate(texts)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(4), "A long story of the day")


def test_articles_keep_what_only_sounds_like_furniture(spark):
    # Invented pages.
    story = "It was a long day, and the story of it is longer than any teaser could be, with all that was said and done in it."
    texts = [
        f"<article><p>{story}</p><section id='related-work'>Others wrote too.</section><div class='related-posts'>More</div></article>",
        f"<article><p>{story}</p><p class='share-price'>Others wrote too.</p><div class='share-buttons'>Share</div></article>",
        f"<div><p>{story}</p><p>Others wrote too.</p></div><article>Read this next</article>",
    ]
    rows = [(k, f"http://made-up-{k}.example/", text) for k, text in enumerate(texts)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(3), f"{story} Others wrote too.")


def test_long_tables_align_quickly():
    # An invented page with a table of 5,000 rows of two kinds.
    rows = "".join(f"<tr><td>{k}<td><p>x<div>y</div></tr>" if k % 3 else f"<tr><th>{k}</tr>" for k in range(5000))
    root, blocks = parse(f"<div><table>{rows}</table></div><div><p>end</p></div>")
    start = time.monotonic()
    tree = skeleton(root)
    assert len(alignment(tree, tree)) == tree.count("[") // 2 and all(a == b for a, b in alignment(tree, tree).items())
    assert time.monotonic() - start < 1 and len(blocks) > 5000


def test_a_notice_longer_than_the_paragraphs_is_template(spark):
    # Invented pages.
    page = "<body><div>Home</div><div><p>Story {0} is short.</div><div>Call us now, or write to us, or come and see us in our shop</div>"
    rows = [(k, f"http://made-up.example/{k}", page.format(k)) for k in range(8)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Story {k} is short." for k in range(8)}


def test_character_map_follows_the_library(tmp_path):
    import os

    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto.normalizer_spec.ParseFromString(rules)
    own = tmp_path / "folding.model"
    own.write_bytes(proto.SerializeToString())
    model = PieceModel(str(own))
    texts = ["", "  ", " ﬁne  Ⅷ　ｱﾞ x́ ½ m² ", "日本 ㌔\n\tx", "plain words here"]
    for text, (ids, ends), expected in zip(texts, model.encode(texts), model.full.encode(texts), strict=True):
        assert ids.tolist() == expected
        assert ends.tolist() == sorted(ends) and (len(ends) == 0 or ends[-1] <= len(text.encode()))
