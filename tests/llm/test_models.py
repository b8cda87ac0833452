"""Search recall, held-out accuracy and exact statistics on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shiftbook.llm import html_dom, html_text, language, language_model, neighbours, toxicity


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(600)] + [(600 + i, [1.0] * 16) for i in range(40)]
    rows += [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (800, [1.0] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(frame, F.col("vec_id") % 100 == 0).collect()
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if i not in (700, 701, 702)}
    hits = 0
    for query in (i for i in usable if i % 100 == 0):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        near = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({i for _, i in near} & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 80
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 800] == list(range(600, 610))
    assert neighbours.search(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_toxicity_finds_unseen_spellings():
    """Made-up insults with random endings: those of the test texts were never trained on."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ba", "ko", "ri", "tu", "ne", "sal"]) for _ in range(rng.randint(1, 4)))

    def text(toxic):
        words = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), "grumpf" + word())
        return " ".join(words)

    labels = np.array([i % 2 for i in range(400)])
    score = toxicity.train([text(v) for v in labels], labels).scorer()
    right = [(score(text(v)) >= toxicity.THRESHOLD) == bool(v) for v in (0, 1) * 100]
    assert np.mean(right) > 0.95
    assert 0 <= score(None) < toxicity.THRESHOLD
    assert toxicity.train([], np.array([], dtype=int)).scorer()("x") < 0.01


def test_base_score_is_the_smoothed_unigram_model(spark):
    texts = {0: None, 1: "", 2: "A b a", 3: "b\tc  c", 4: "unseen b", 5: "a " * 50}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i != 4 for w in words)
    total = sum(counts.values())
    for row in language_model.score_texts(docs, F.col("doc_id") != 4, frequent=2).collect():
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert row["train_tokens"] == total and row["held_out"] == (row["doc_id"] == 4) and row["score"] < 0


def test_chances_add_up_to_one_after_any_words():
    rng = np.random.default_rng(3)
    mass = rng.random(language_model.LEAVES) + 0.01
    gram = lambda before, skip, leaf: np.uint64(before << 32 | skip << 16 | leaf)
    seen = Counter(gram(*(int(v) for v in rng.integers(1, (5, 5, 60_000)))) for _ in range(3000))
    seen[gram(2, 3, 77)] += 500
    contexts = [(2, 3), (4, 1), (2, 9), (9, 9)]  # the last two are never seen
    every = {gram(b, a, leaf) for b, a in contexts for leaf in range(language_model.LEAVES)}
    grams = np.array(sorted(every | set(seen)), dtype=np.uint64)
    chances = np.exp(language_model.log_chances(grams, np.array([float(seen[g]) for g in grams]), mass))
    for b, a in contexts:
        assert math.isclose(chances[grams >> np.uint64(16) == np.uint64(b << 16 | a)].sum(), 1, rel_tol=1e-4)
    assert chances[np.searchsorted(grams, gram(2, 3, 77))] > 0.5


def test_context_chooses_between_thousands_of_words(spark):
    pair = lambda i, j: f"left{i}ab right{j}ab"
    texts = [(i, pair(i, i)) for i in range(3000)] * 3
    texts += [(10_000 + i, pair(i, i)) for i in range(50)] + [(20_000 + i, pair(i, i + 1)) for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") < 10_000).collect()}
    assert all(scores[10_000 + i] > scores[20_000 + i] + 2 for i in range(50))


def test_equal_texts_are_equally_likely_after_a_frequent_word(spark):
    """Words after a frequent word are spread over blocks, yet their counts are of all texts."""
    texts = [(i, f"go to the {'red' if i % 3 else 'blue'} house in the {'old' if i % 5 else 'new'} town") for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = language_model.score_texts(docs, F.lit(True), block_tokens=500).groupBy("n_tokens", F.round("base_score", 6))
    assert [r["apart"] < 1e-4 for r in found.agg((F.max("score") - F.min("score")).alias("apart")).collect()] == [True] * 4


def test_other_evidence_decides_where_the_text_is_silent(spark):
    english, german = "the cat and the dog with this house", "der hund und die katze mit diesem haus"
    labelled = spark.createDataFrame([("en", english), ("de", german)] * 3, "lang string, text string")
    rows = [(i, f"http://a.example/{i}", f'<html lang="en"><p>{english}</p>') for i in range(6)]
    rows += [(10 + i, f"http://b.example/{i}", f"<html lang=de><p>{german}</p>") for i in range(6)]
    rows += [(20, "http://b.example/x", "<html lang='de'></html>"), (21, None, None), (22, "http://a.example/", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = language.detect(pages, language.train_text_model(labelled), ["page_id"], **language.page_evidence(F.col("url"), F.col("html")))
    by_id = {r["page_id"]: r for r in found.collect()}
    assert {by_id[i]["language"] for i in range(6)} == {"en"} and {by_id[10 + i]["language"] for i in range(6)} == {"de"}
    assert (by_id[20]["language"], by_id[20]["text_language"]) == ("de", None)
    assert by_id[22]["language"] == "en" and len(by_id) == 15


def test_every_labelled_language_is_learnt(spark):
    """Made-up languages, each with letters of its own; the last one has the fewest texts."""
    text = lambda i: " ".join(chr(0x4E00 + 7 * i + k) * 2 for k in (0, 1, 2, 3, 4, 5, 6, 2, 4))
    labelled = [(f"X-{i:03}", text(i) + " " * copy) for i in range(230) for copy in range(1 if i == 229 else 2)]
    model = language.train_text_model(spark.createDataFrame(labelled, "lang string, text string"))
    assert sorted(model.languages) == ["und", *(f"x-{i:03}" for i in range(230))]
    rows = spark.createDataFrame([(i, text(i)) for i in range(0, 230)], "id long, text string")
    nothing = F.lit(None).cast("string")
    found = language.detect(rows, model, ["id"], F.col("text"), nothing, nothing, nothing, nothing).collect()
    assert {r["id"]: r["language"] for r in found} == {i: f"x-{i:03}" for i in range(230)}


def test_articles_of_unseen_layouts(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choice(["one", "two", "three.", "four,"]) for _ in range(rng.randint(3, 60))) for _ in range(200)]
    extractor = html_text.train([f"<article><p>{t}</p></article>" for t in texts])
    right = 0
    for _ in range(100):
        state = rng.getstate()
        nodes, kept = html_text.labelled_layout(texts, rng)
        rng.setstate(state)
        page = html_text.KEY.sub("", html_text.layout(texts, rng)[0])
        right += extractor.texts([page]) == ["\n".join(t for _, t in sorted(b for n, k in zip(nodes, kept) if k for b in n.texts))]
    assert right >= 90
    page = "<nav><a href=/>Home</a></nav><article><h1>Tea &amp; milk</h1><p>One\n  two three.<p>Four, five.</article><script>x<p></script>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.main_text(pages, extractor).collect()}
    assert found == {1: "Tea & milk\nOne two three.\nFour, five.", 2: "", 3: ""}


def test_hidden_elements_hide_only_their_own_content():
    lines = lambda html: [text for _, text in sorted(block for node in html_dom.read(html) for block in node.texts)]
    after = "<p>One.</p><p>Two.</p>"
    for opening in (
        '<svg class="i"/>', "<svg-icon name=x></svg-icon>", "<button-group></button-group>", "<button>Share", "<select><option>A<option>B",
        "<div><button>Share</div>", "<script src='x'/>", "<svg><g><svg></svg>no</g></svg>", "<button><div>Share</div></button>",
    ):
        assert lines(f"<article>{opening}{after}</article><button>More</button>") == ["One.", "Two."], opening
    assert lines("<p>Press <button>no</button> now <svg><path d='m'/></svg>here</p>") == ["Press now here"]
    assert lines("<script src=/a/>no</script><title>no <p> no</title><p>One.") == ["One."]
