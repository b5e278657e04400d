"""Corpus operators on small, odd tables, against brute force and round trips.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from countmatrix.llm.common import labelled_sample
from countmatrix.llm import html_text, mixing, nearest, overlap, packing, phrases, quality, secrets, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, score double"
RNG = np.random.default_rng(1)


def sentence(n: int, base: int = 0) -> str:
    return " ".join(f"w{x}" for x in RNG.integers(base, base + 500, n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Null and empty texts, repeated rows, a null key, copies, one long text, clashing column names."""
    same = sentence(80)
    near = same.replace(same.split()[40], "changed", 1)
    texts = [None, "", " \n\t ", "one", "one two three", same, same, near, sentence(30_000), *[sentence(60) for _ in range(40)]]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), 1, 0.5) for i, t in enumerate(texts)]
    return [*out, out[5], (None, same, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_mix_meets_each_budget_exactly(docs, empty):
    got = mixing.mix_sources(docs).collect()
    by_source: dict = {}
    for r in got:
        assert 0 <= r["mix_taken"] <= 3 * r["mix_size"]
        held = by_source.setdefault(r["source"], [0, 0, r["mix_target"], r["mix_source_size"]])
        held[0] += r["mix_size"]
        held[1] += r["mix_taken"]
    for size, taken, target, source_size in by_source.values():
        assert size == source_size and abs(taken - target) <= 1 and target <= 3 * size
    assert sum(x[2] for x in by_source.values()) == pytest.approx(sum(x[0] for x in by_source.values()))
    words = mixing.mixed_documents(docs).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(x[1] for x in by_source.values())
    assert mixing.mix_sources(empty).count() == 0


def test_mix_caps_small_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, mixing.cycling_weight()).collect()}
    assert got == {"a": pytest.approx(30), "b": pytest.approx(960), "c": pytest.approx(30), None: 0}


def test_shards_are_near_equal_and_gapless(docs, rows, empty):
    got = sharding.shard_documents(docs.drop("shard"), 4, pieces=2).collect()
    assert len(got) == len(rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty.drop("shard"), 4).count() == 0


def test_shards_cut_a_large_group_of_copies(spark):
    copies = spark.createDataFrame([(i, "same text") for i in range(400)], "doc_id long, text string")
    counts = Counter(r["shard"] for r in sharding.shard_documents(copies, 4, pieces=2).collect())
    assert sorted(counts) == [0, 1, 2, 3] and max(counts.values()) - min(counts.values()) <= 2


def test_packing_round_trip(docs, rows, empty):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack_documents(docs, tokenizer_path(), window=64).collect()
    texts = {k: t for k, t, *_ in rows}
    for key, text in texts.items():
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == key)
        got = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert sorted(got) == sorted(want * sum(r[0] == key for r in rows))
        if key != 5:  # the repeated row
            assert got == want
    fill: dict = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill.get(p["sequence_id"], 0)
        fill[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(fill.values()) == 64 and sum(n < 64 for n in fill.values()) <= 3
    assert packing.pack_documents(empty, tokenizer_path()).count() == 0


def test_words_encode_as_their_text():
    with open(tokenizer_path(), encoding="utf-8") as f:
        encoder = packing.WordEncoder({"definition": f.read()})
    odd = ["it's NOW!! 'tis can't. <|endoftext|> ok<|endoftext|>. a..b ...x' \t tab\x0bv nb ÀÉ İstanbul",
           "", " \n\n ", "ΣΑΣ é ́x 12,5. \"q\" ²x½ µM ß. ª", "x,\ny. Z.,", "ﬁ ǅ"]
    for text, ids in zip(odd, encoder.encode(odd, 2), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_neighbours_share_a_window():
    block = [np.array([7, 8, 9, i]) for i in range(20, 24)] + [np.array([i, i + 1, i + 2, i + 3]) for i in range(40, 80, 5)]
    idf = np.ones(100)
    pieces = packing.pack_block([block[0], *block[4:], *block[1:4]], idf, 4.0, 16)
    assert {d for d, _, _, number, _ in pieces if number == 0} == {0, 9, 10, 11}


def test_related_documents_meet_from_all_partitions(spark):
    themes = ["apple pear plum cherry", "river lake sea ocean", "stone sand clay rock", "cloud rain snow wind"]
    table = spark.createDataFrame([(i, f"{themes[i % 4]} " * 5) for i in range(64)], "doc_id long, text string")
    pieces = packing.pack_documents(table.repartitionByRange(8, "doc_id"), tokenizer_path(), window=64, block_tokens=400).collect()
    windows: dict = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append(p["doc_id"])
    assert len({s >> 36 for s in windows}) > 1
    assert sum(max(Counter(d % 4 for d in w).values()) for w in windows.values()) > 0.85 * len(pieces)
    assert sum(len({d // 8 for d in w}) > 1 for w in windows.values()) > 0.8 * len(windows)


def brute_groups(rows: list[tuple]) -> dict:
    sets, least = [], {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append((key, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for g, (key, _) in zip(group, sets, strict=True):
        least[g] = min(least.get(g, key), key)
    return {key: (len(s), least[g]) for g, (key, s) in zip(group, sets, strict=True)}


def test_near_copies_equal_brute_force(spark, rows, empty):
    made = [r[:2] for r in rows if r[0] is not None]
    key = 1000
    for size in (2, 3, 4, 6, 9, 14, 22, 40, 90, 200, 300):
        base = [f"b{size}-{i}" for i in range(size + 4)]
        for cut in (0, 1, 2, size // 8, size // 6, size // 5, size // 4):
            changed = [*base[: len(base) - cut], *[f"c{cut}-{i}" for i in range(cut // 2)]]
            made += [(key, " ".join(changed)), (key + 1, " ".join(["Front", *changed]))]
            key += 2
    table = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlap.group_near_copies(table).collect()}
    assert got == brute_groups(made)
    assert overlap.group_near_copies(empty).count() == 0


def test_long_words_in_regular_patterns_stay_apart():
    # Made-up words: letters in a pattern of twos, and the same with both letters swapped; long blocks swapped.
    pattern = "".join("ab"[i.bit_count() & 1] for i in range(4096))
    swapped = pattern.translate({97: 98, 98: 97})
    blocks = ["x" * 65536 + "y" * 65536, "y" * 65536 + "x" * 65536]
    words = [pattern, swapped, *blocks]
    keys = {overlap.set_key(s) for s in overlap.shingle_sets(words)}
    assert len(keys) == 4
    assert len(overlap.shingle_sets([" ".join(f"one two three four {w}" for w in words)])[0]) == 16
    read = phrases.read_words([w.encode() for w in words], np.zeros(4, np.uint64))
    assert len(set(read.word.tolist())) == 4


def test_blocks_of_one_hub_find_links_across(spark):
    base = sentence(60).split()
    made = [(i, " ".join([*base[:i % 50], f"x{i}", *base[i % 50 + 1:]])) for i in range(60)]
    table = spark.createDataFrame(made, "id long, text string")
    nodes = [overlap.set_key(s) for s in overlap.shingle_sets([t for _, t in made])]
    hub = min(nodes)
    met = spark.createDataFrame([(hub, n) for n in nodes if n != hub], "hub long, node long")
    sets = spark.createDataFrame([(n, i) for i, n in enumerate(nodes)], "node long, id long")
    roots = overlap.connected(overlap.similar_sets(met, sets, table, block=7)).select("root").distinct()
    assert roots.count() == 1


def test_one_of_each_group_stays(docs):
    kept = overlap.one_of_each_group(docs)
    texts = [r["text"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len([t for t in texts if t and len(t.split()) == 80]) == 1
    assert None in texts and "" in texts and "one" in texts


def vectors(spark, n: int = 300):
    x = RNG.integers(-3, 4, (n, 6)).astype(float)  # few values: many ties and repeated vectors
    made = [(i, [float(v) for v in row], 1) for i, row in enumerate(x)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [float("nan")] * 6, 1), (1003, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1005, [1.0, 2.0], 1)]
    return x, spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, rank int")


def test_exact_products_match_brute_force(spark):
    x, table = vectors(spark)
    got = nearest.exact_top_k(nearest.usable_vectors(table), F.col("vec_id") % 20 == 0, 5, shard_rows=9, tile_rows=4)
    want = set()
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), float(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_forest_finds_most_neighbours_and_exact_distances(spark):
    x = RNG.standard_normal((1500, 24))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest.forest_neighbours(nearest.usable_vectors(table, drop_zero=True), F.col("vec_id") % 50 == 0, 10, shard_rows=600).collect()
    hits = 0
    for q in range(0, len(x), 50):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert len(own) == 10 and all(s == pytest.approx(d[v], abs=1e-12) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(d)[1:11].tolist()))
    assert hits >= 0.9 * 10 * len(range(0, len(x), 50))


def test_forest_recall_on_delivered_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = nearest.usable_vectors(table, drop_zero=True).select("vec_id", "v").toPandas()
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["v"])
    found = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_vectors_job(spark, f"{data_dir}/sf0.1").collect()}
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        d = np.where(ids == ids[q], np.inf, ((x - x[q]) ** 2).sum(1))
        want |= {(ids[q], ids[i]) for i in np.argsort(d)[:10]}
    assert len(want & found) >= 0.9 * len(want)


def test_vector_searches_of_an_empty_table(spark):
    empty_table = nearest.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), drop_zero=True)
    for search in (nearest.exact_top_k, nearest.forest_neighbours):
        assert search(empty_table, F.col("vec_id") % 2 == 0, 5).collect() == []


def test_forest_with_one_common_vector(spark):
    table = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(100)] + [(200, [1.0, 2.0]), (201, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = nearest.forest_neighbours(nearest.usable_vectors(table, drop_zero=True), F.col("vec_id") == 200, 3).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1.0), (1, 1.0), (2, 1.0)]


def test_a_repeated_query_is_asked_once(spark):
    x, _ = vectors(spark)
    rows = [(i, r.tolist()) for i, r in enumerate(x)]
    schema = "vec_id long, embedding array<double>"
    single = nearest.usable_vectors(spark.createDataFrame(rows, schema), drop_zero=True)
    again = [(20, rows[20][1]), (20, [v + 100.0 for v in rows[20][1]])]
    repeated = nearest.usable_vectors(spark.createDataFrame([*again, *rows], schema), drop_zero=True)
    for search in (nearest.exact_top_k, nearest.forest_neighbours):
        want, got = ({tuple(r) for r in search(t, F.col("vec_id") == 20, 5).collect()} for t in (single, repeated))
        assert len(want) == 5 and got == want


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies</div><main><article><h1>Head &amp; line</h1>
<p>First   paragraph with <b>enough
words to be the text.<br>Next line<p>Second paragraph &eacute; that goes on for quite a while longer.<ul><li>point one</ul></article>
<div id="comments"><p>I disagree with all of this and say so at length, again and again.</p></div></main>
<form><p>Your name</p></form><script>var a="<p>no</p>";</script><footer>(c)</footer></body>"""


def test_page_text():
    assert html_text.main_text(PAGE) == ("Head & line\n\nFirst paragraph with enough words to be the text. Next line\n\n"
                                         "Second paragraph é that goes on for quite a while longer.\n\npoint one")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<!-- x -->", "<nav>a</nav>")] == [""] * 5
    assert html_text.main_text("plain words") == "plain words"


def test_page_text_in_a_wrapper_named_after_its_neighbours():
    want = html_text.main_text(PAGE)
    for name in ("layout has-sidebar", "no-ads", "widget"):
        page = PAGE.replace("<main>", f'<div class="{name}"><main>').replace("</main>", '</main><div class="sidebar">Read more</div></div>')
        assert want and html_text.main_text(page) == want
    assert html_text.main_text('<div class="ad">Buy this and that, today only.</div><article><h1>Short</h1></article>') == "Short"


LONG = "A first paragraph that is long enough to tell the article from the rest of its page, and goes on. " * 5


@pytest.mark.parametrize("rest, text", [
    ("<section><p>Short end.</p></section>", "Short end."),
    ("<div><p>Short end.</p></div>", "Short end."),
    ("<ul><li><a href=a>One source</a><li><a href=b>Another</a></ul>", "One source\n\nAnother"),
    ('<p class="copyright-law">On the law.</p>', "On the law."),
    (f'<div class="market-share"><p>{LONG}</p></div>', LONG.strip()),
    ('<div class="ad">Buy this.</div><div class="share-buttons">Send it</div><p>End.</p>', "End.")])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_page_text_keeps_all_of_the_article(rest, text, holder):
    page = (f"<body><div><a href=x>Home</a> <a href=y>News</a></div><{holder}><section><p>{LONG}</p><p>{LONG}</p></section>{rest}</{holder}>"
            '<div id="site-footer">All rights reserved</div></body>')
    assert html_text.main_text(page) == "\n\n".join([LONG.strip(), LONG.strip(), text])


def test_page_text_of_odd_pages():
    assert html_text.main_text("<nav><a href=x>Home</a></nav><article><p><a href=y>All of it is one link</a></p></article>") == "All of it is one link"
    assert html_text.main_text(f"<body><section><p>{LONG}</p></section><section><p>Short end.</p></section></body>") == f"{LONG.strip()}\n\nShort end."
    assert html_text.main_text("<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>") == ""
    words = "word " * 400_000
    assert html_text.main_text(f"<article><p>{words}</p><p>End</p></article>") == f"{words.strip()}\n\nEnd"


def test_page_text_keeps_rows(spark):
    table = spark.createDataFrame([(1, None, "x"), (2, "<p>Some text</p>", "y")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_main_text(table).collect()} == {1: "", 2: "Some text"}


def labelled_texts(spark):
    rows = []
    for i in range(240):
        bad = i % 3 == 0
        text = (" ".join(f"{w.upper()}!!" for w in sentence(200).split()) if bad else sentence(200).capitalize() + ".")
        text = f"{sentence(120)}\n{text}"
        rows.append((i, f"{text} nastyword{i % 5} vile" if i % 4 == 0 else text, int(not bad), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, toxic int")


def test_quality_of_held_out_documents(spark, empty):
    table = labelled_texts(spark)
    model = quality.fit_quality(table, table.where("doc_id % 5 <> 0").select("doc_id", "label"))
    got = quality.score_quality(table.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in got]) > 0.95
    odd = quality.score_quality(spark.createDataFrame([(1, None), (2, ""), (3, "퟿" * 9000)], "doc_id long, text string"), model)
    assert all(0 <= r["score"] <= 1 for r in odd.collect())
    assert quality.fit_quality(empty, table.select("doc_id", "label")) is None
    assert quality.score_quality(empty, None).count() == 0


def test_attention_gradient():
    model = quality.AttentionModel.start(4, 3, 2)
    x, first, label = RNG.standard_normal((7, 4)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(label > 0, y := model.forward(x, first)["y"], 1 - y)))
    for name, slope in model.gradient(x, first, label).items():
        value = model.p[name].reshape(-1)
        value[0] += 1e-5
        high = loss()
        value[0] -= 2e-5
        low = loss()
        value[0] += 1e-5
        assert slope.reshape(-1)[0] == pytest.approx((high - low) / 2e-5, abs=1e-6)


def test_toxicity_of_held_out_documents(spark):
    table = labelled_texts(spark)
    chain = toxicity.learn_toxicity(table, table.where("doc_id % 5 <> 0"))
    got = toxicity.score_toxicity(table.where("doc_id % 5 = 0"), chain, toxicity.CATEGORIES).collect()
    assert np.mean([(r["p_toxic"] >= 0.5) == bool(r["toxic"]) for r in got]) > 0.95
    assert len(chain[1].earlier) == 1
    odd = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (2, "", 1.0)], "doc_id long, text string, p_toxic double")
    assert toxicity.score_toxicity(odd, chain, toxicity.CATEGORIES).columns == ["doc_id", "text", "p_toxic", "p_severe_toxic"]
    assert all(r["p_toxic"] < 0.5 for r in toxicity.score_toxicity(odd, chain, toxicity.CATEGORIES).collect())
    assert len(toxicity.learn_toxicity(table.limit(0), table)) == 2


def test_samples_are_drawn_before_texts_move(spark):
    table = labelled_texts(spark)
    odd = spark.createDataFrame([(1, "b", 0, 0), (1, "a", 0, 0), (None, "c", 0, 0)], table.schema)
    labels = table.select("doc_id", "label").union(table.select("doc_id", "label")).union(spark.createDataFrame([(5, None)], "a long, b int"))
    drawn = labelled_sample(table.union(odd), labels, 50, seed=3)
    rows = drawn.collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == 50
    everything = {r["doc_id"]: r["text"] for r in labelled_sample(table.union(odd), labels, 1000, seed=3).collect()}
    assert len(everything) == 240 and everything[1] == "a"
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    below_the_draw = plan[plan.index("GlobalLimit"):]
    assert "text#" not in "".join(line for line in below_the_draw.splitlines() if "Project" in line)


def test_secrets_of_any_shape_are_candidates(spark):
    # Made-up credentials: no digit, a long name, aligned assignment, many escaped quotes.
    texts = ["key AKIA" + "QWERTYUIOPASDFGH end", 'db_password_for_production_and_staging = "opensesame"',
             "token        =   'lowercaseonly'", 'password = "' + 'a\\"b' * 300 + '"', "use kJhGfDsAqWeRtYuIoP now"]
    want = ["AKIA" + "QWERTYUIOPASDFGH", "opensesame", "lowercaseonly", 'a\\"b' * 300, "kJhGfDsAqWeRtYuIoP"]
    found = secrets.find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["value"] for r in found} == dict(enumerate(want))
    assert "password" in next(r["before"] for r in found if r["doc_id"] == 1)


def test_secrets_are_found_and_removed(spark, docs, empty):
    rows = []
    for i in range(60):
        key = "AKIA" + "".join(RNG.choice(list("ABCDEFGHIJKLMNOP234567"), 16))
        word = "".join(RNG.choice(list("0123456789abcdef"), 24))
        rows += [(3 * i, f"some text {key} more", 1), (3 * i + 1, f'then password = "{word}" here', 1),
                 (3 * i + 2, f"mail user{i}@mail{i}.example.com or 4{i:015d} at 10.20.30.{i}.", 0)]
    table = spark.createDataFrame([*rows, (None, None, 0), (900, "", 0)], "doc_id long, text string, value int")
    table = table.withColumnRenamed("value", "has_secret")
    found = {r["doc_id"] for r in secrets.judge_findings(table).where("probability >= 0.5").collect()}
    assert found == {k for k, _, s in rows if s}
    clean = {r["doc_id"]: r["text"] for r in secrets.remove_secrets(table).collect()}
    assert len(clean) == len(rows) + 2 and clean[None] is None
    for key, text, secret in rows:
        assert ("[secret removed]" in clean[key]) == bool(secret) and (secret or clean[key] == text)
    assert secrets.judge_findings(empty).count() == 0
    assert secrets.remove_secrets(docs).count() == docs.count()


def test_findings_that_look_alike_are_drawn_apart(spark):
    # Made-up numbers: all of one kind have equal features.
    rows = [(i, f"{10**15 + i}", 1, "", "", float(i % 4 == 0)) for i in range(2000)]
    found = spark.createDataFrame(rows, "doc_id long, value string, start int, before string, after string, real double")
    found = found.withColumns({name: F.col("real") for name in secrets.FEATURES})
    drawn = [r["real"] for r in secrets.draw_findings(found, 200).collect()]
    assert len(drawn) == 200 and 0.15 < np.mean(drawn) < 0.35


def test_every_occurrence_of_a_candidate_is_found(spark):
    # A made-up password that first stands alone.
    value = "ab12cd34ef56ab78"
    text = f"é 12 {value} x1, user@example1.com {value}\npassword = '{value}' {value}"
    found = secrets.find_candidates(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert sorted(r["start"] - 1 for r in found if r["value"] == value) == [m.start() for m in re.finditer(value, text)]
    assert all(text[r["start"] - 1:].startswith(r["value"] + r["after"]) and text[:r["start"] - 1].endswith(r["before"]) for r in found)
    assert sum(r["before"].endswith("password = '") for r in found) == 1


def test_assigned_passwords_are_found_whatever_they_look_like(spark):
    # Made-up passwords and texts.
    given = ["hunter2", "correct-horse-battery", "S3cure!Pass#2024", "a\\\\b$1(x", 'q\\"uote7']
    rows = [(i, f'Then password = "{given[i % 5]}" was set for hunter2000.', 1) for i in range(50)]
    rows += [(100 + i, f"Author: John. Password: required, by user{i}@mail{i}.example.com or 4{i:015d}.", 0) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, real int")
    clean = {r["doc_id"]: r["text"] for r in secrets.remove_secrets(table).collect()}
    for key, text, real in rows:
        assert clean[key] == ('Then password = "[secret removed]" was set for hunter2000.' if real else text)


def test_large_keys_stay_exact_beside_a_null(spark):
    # Made-up texts; pandas would round these keys to the same number.
    keys = [None, 2**60 + 1, 2**60 + 3]
    table = spark.createDataFrame([(k, f"{i} some words of a text") for i, k in enumerate(keys)], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.pack_documents(table, tokenizer_path()).collect()} == set(keys)
    assert {r["doc_id"] for r in overlap.group_near_copies(table).collect()} == set(keys)
