"""Corpus operators on small made-up rows, odd ones included, against brute force or exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.llm import decontamination, embeddings, language, packing, pages, pii, scoring, simhash, toxicity, warc
from pitchlake.session import fresh_dir

#: Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, id string, fingerprint string, length long, n long"
WORDS = [f"word{k}" for k in range(400)]


def made_up_texts(n: int = 60, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " more", None, "", " \n\t", "a", "a b", "Ünï çødé", " ".join(WORDS * 60)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, "x", None, None, 1) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def components(near: np.ndarray, ids: list[int]) -> dict[int, int]:
    label = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for i, a in enumerate(ids):
            label[a] = min(label[b] for j, b in enumerate(ids) if near[i, j] or i == j)
    return label


def test_simhash_groups_match_brute_force(docs, no_docs):
    found = {r.id: r for r in simhash.simhash_groups(docs).collect()}
    ids = sorted(found)
    prints = [simhash.simhash(t) for t in made_up_texts()]
    assert [found[k].fingerprint % 2**64 for k in ids] == prints
    near = np.array([[(a ^ b).bit_count() <= 3 for b in prints] for a in prints])
    assert {k: found[k].component for k in ids} == components(near, ids)
    assert simhash.simhash_groups(no_docs).count() == 0


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 9), dtype=np.uint64)
    prints = np.unique(np.concatenate((seeds, (seeds[:, None] ^ flips).ravel(), (seeds ^ flips[:, 0] ^ flips[:, 1]))))
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, None, 3) for i, j in zip(a, b, strict=True)}
    n = len(prints)
    assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if int(prints[i] ^ prints[j]).bit_count() <= 3}


def test_packing_keeps_every_token_once(docs, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed_documents(docs, file, capacity=256).collect()
    tokenizer, by_place, total = packing.Tokenizer.from_file(file), {}, 0
    found = {(r.doc_id, r.piece): r for r in rows}
    assert len(found) == len(rows)
    for doc, text in enumerate(made_up_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), 256)):
            part, row = ids[at : at + 256], found.pop((doc, piece))
            assert (row.start, row.length) == (at, len(part))
            assert row.ids_crc32 == zlib.crc32(np.array(part, dtype="<u4").tobytes())
            by_place.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert not found
    for places in by_place.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_place) <= -(-total // 256) + 1
    assert packing.packed_documents(no_docs, file).count() == 0


def test_packed_sequences_are_rebuilt_from_their_ids(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, texts = packing.Tokenizer.from_file(file), {}
    rows = packing.packed_documents(docs, file, capacity=256, with_ids=True).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == r.length
        texts[r.doc_id] = texts.get(r.doc_id, []) + r.ids
    assert texts == {
        k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(made_up_texts())
    }


def test_word_ids_are_those_of_the_whole_text():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids_of, rng = packing.Tokenizer.from_file(file), packing.word_ids(file), random.Random(5)
    letters = "aZs'tdmlrev09.,-<|>ÀÿÐßÞ×÷µİΣéœe\u0301 \u00a0\x1c_&~!`’"
    for k in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 12))) + ("<|endoftext|>s" if k % 50 == 0 else "")
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(map(ids_of.__getitem__, text.encode().split())) == np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_without_overflow(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 500) for _ in range(30)}
    plan = packing.plan_places(counts, 100)
    used, placed = {}, {}
    for length, many, first, _ in plan.places:
        placed[length] = placed.get(length, 0) + many
        for k in range(first, first + many):
            used[k] = used.get(k, 0) + length
    assert placed == counts
    assert max(used.values()) <= 100


def test_fixed_patterns_and_made_up_secrets(spark, docs, no_docs):
    # All made up for the test.
    secret = "".join(random.Random(4).choices("0123456789abcdef", k=40))
    text = f"mail a.b@x.example.org ip 10.0.0.255 not 10.0.0.256 card 4111 1111 1111 1111 call +1 (200) 555-0101 token={secret}"
    kinds = [(k, text[a:b].strip()) for k, a, b in pii.pattern_spans(text)]
    assert kinds == [
        ("email", "a.b@x.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (200) 555-0101"),
    ]
    model = pii.train_pii(spark.createDataFrame([(k, text) for k in range(20)], "doc_id long, text string"))
    assert "token=<secret>" in model.redact(text)
    assert model.redact(None) is None and model.spans("") == []
    assert pii.find_pii(docs, model).count() == len(made_up_texts())
    assert pii.train_pii(no_docs).weights is None


def test_a_short_password_after_its_name_is_found(spark):
    # All made up for the test.
    rng, rows = random.Random(6), []
    for k in range(60):
        secret = "".join(rng.choices("0123456789abcdef", k=40))
        short = "".join(rng.sample("bcdfghjkmnp", 6) + rng.sample("23456789", 2))
        rows.append((k, f"token={secret} then password: {short} in room b{k} of house4you"))
    model = pii.train_pii(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.redact("the password: kdmf47hx of room b12") == "the password: <secret> of room b12"
    assert model.redact("kdmf47hx alone") == "kdmf47hx alone"


def test_benchmark_items_are_found_with_edits(spark, docs):
    item = " ".join(WORDS[k * 7 % 400] for k in range(40))
    edited = item.split()
    edited[9], edited[25] = "other", "things"
    del edited[31]
    unlike = [w if k % 3 else "x" for k, w in enumerate(item.split())]
    rows = [(900, f"before {item} after"), (901, " ".join(edited)), (902, " ".join(unlike)), (903, None), (904, "")]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(texts, items).collect()}
    assert set(found) == {(900, 5), (901, 5)}
    assert (found[900, 5].start_word, found[900, 5].end_word, found[900, 5].similarity) == (1, 41, 1.0)
    assert found[901, 5].similarity == pytest.approx(1 - 3 / 40)
    assert decontamination.contaminated(texts, items.limit(0)).count() == 0


def test_short_items_are_found_only_as_they_are():
    chinese = "水在標準大氣壓下加熱到一百攝氏度時會開始沸騰嗎"
    rows = [(1, "the capital of France is Paris"), (2, "what is water"), (3, chinese), (4, "yes")]
    items = decontamination.Items.build(rows, 8, 0.8)

    def found(text: str) -> list[int]:
        return [m[0] for m in items.matches(text)]

    assert found("so the capital of France is Paris they say, yes") == [1]
    assert found("so the capital of Spain is Paris they say") == []
    assert found("And what is water? What is the water") == [2]
    assert found(f"問題：{chinese}？") == found(chinese.replace("加熱", "加温")) == [3]
    assert found(chinese[:12]) == []


def test_a_word_missing_at_an_items_start_costs_one_edit():
    item = WORDS[:20]
    edited = [w if k not in (7, 12, 17) else "other" for k, w in enumerate(item) if k != 1]
    items = decontamination.Items.build([(5, " ".join(item))], 8, 0.8)
    text = " ".join(["before"] * 30 + edited + ["after"] * 30)
    assert list(items.matches(text)) == [(5, 30, 49, pytest.approx(0.8))]


@pytest.mark.parametrize("size", [15, 60, 300])
def test_items_of_any_length_are_found_at_the_edit_limit(size):
    rng = random.Random(size)
    item = [f"w{k}" for k in range(size)]
    items, found = decontamination.Items.build([(5, " ".join(item))], 8, 0.8), 0
    for _ in range(200):
        edited = item.copy()
        for k in rng.sample(range(size), size // 5):
            edited[k] = "other"
        found += len(list(items.matches(" ".join(["before", *edited, "after"]))))
    assert found >= 0.98 * 200


def test_toxicity_learns_insults_and_scores_odd_texts(spark, no_docs):
    rng = random.Random(3)
    plain, rows = [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmnprst"], []
    for k in range(400):  # "blarg" is an insult made up for the test
        words = rng.choices(plain, k=40)
        if k % 5 == 0:
            words[rng.randrange(40)] = words[rng.randrange(40)] = "blarg"
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.select("doc_id", "toxic"))
    assert "blarg" in model.insults
    odd = spark.createDataFrame([(1, "you blarg"), (2, None), (3, ""), (4, "word1 word2")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(odd, model).collect()}
    assert scores[1] > 0.5 and scores[2] == scores[3] == scores[4] < 0.3
    assert toxicity.toxicity_scores(no_docs, model).count() == 0


def test_denied_and_quoted_insults_are_told_from_plain_ones():
    symbol_of = toxicity.symbols(["blarg"])  # made up for the test

    def kinds(text: str) -> set[str]:
        return {k for k, v in zip(toxicity.FEATURES, toxicity.clause_features(text, symbol_of), strict=True) if v}

    assert kinds("he is a blarg") == {"insult", "targeted", "share"}
    assert kinds("he isn't a blarg") == kinds("he isn’t a blarg") == kinds("he is not a blarg") == {"negated"}
    assert kinds("she said blarg") == {"reported"}
    assert kinds("don't. you're a blarg") == {"insult", "targeted", "share"}
    assert kinds("") == kinds("a 't word") == set()


def test_archive_gives_the_records_back(spark):
    rows = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, None), (4, "x", ""), (5, "y", "één")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(table, fresh_dir(spark, "archive"))
    found = {r.page_id: r for r in warc.read_records(spark, archive).collect()}
    assert {k: bytes(r.payload).decode() for k, r in found.items()} == {k: h or "" for k, _, h in rows}
    assert {k: r.refers_to for k, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    assert archive.read(spark, "payloads").count() == 3
    whole = {r.page_id: bytes(r.record) for r in warc.record_bytes(warc.read_records(spark, archive)).collect()}
    for record in whole.values():
        head, _, rest = record.partition(b"\r\n\r\n")
        assert int(head.split(b"\r\nContent-Length: ")[-1]) == len(rest) - 4


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    near = base[:20] + rng.normal(size=(20, 16)) * 0.08
    rows = [v.tolist() for v in np.concatenate((base, near, base[:3], 2 * base[:2]))]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    good = np.array(rows[:65])
    unit = good / np.linalg.norm(good, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    assert [found[k].n_links for k in range(65)] == (linked.sum(axis=1) - 1).tolist()
    assert {k: found[k].component for k in range(65)} == components(linked, list(range(65)))
    assert all(found[k].n_links == 0 and found[k].component == k for k in range(65, len(rows)))
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_of_a_dense_group_are_found(spark):
    rng = np.random.default_rng(9)
    rows = rng.normal(size=(3000, 64))
    rows[:1000] = rows[0] + rng.normal(size=(1000, 64)) * 0.3
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r.id: r.n_links for r in embeddings.near_duplicate_vectors(table, leaf_rows=50).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert links.sum() > 500_000
    assert all(found[k] <= links[k] for k in range(3000))
    assert sum(found.values()) >= 0.99 * links.sum()


def test_language_is_learned_and_odd_texts_are_unknown(spark, no_docs):
    rng = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ein", "ung"]}  # made-up languages
    rows = [
        (k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
        for k, lang in enumerate(["aa", "bb"] * 60)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_language(table, F.col("doc_id") < 80)
    odd = spark.createDataFrame([(1000, None, None), (1001, "", "aa"), (1002, "12 ?!", "bb")], table.schema)
    found = {r.doc_id: r.lang_pred for r in language.identify_language(table.union(odd), network).collect()}
    assert all(found[k] == lang for k, _, lang in rows if k >= 80)
    assert [found[k] for k in (1000, 1001, 1002)] == ["und"] * 3
    assert language.train_language(no_docs) is None


def test_page_text_is_the_article(spark):
    menu, foot = "<nav><a href=x>Menu</a></nav>", "<footer>&copy; site</footer>"
    page = f"<title>T</title><script>a='<p>'</script>{menu}<article><h1>A &amp; B</h1><p>one\n <b>two<br>three<p>four</article>{foot}"
    assert pages.main_text(page) == "A & B\none two three\nfour"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p") == ""
    rows = [(k, "http://h.example/", f"<div>Welcome here</div><div class=comments>no</div><div>text {k}") for k in range(8)]
    rows += [(90, None, None), (91, "odd", "<div>alone")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert found == {**{k: f"text {k}" for k in range(8)}, 90: "", 91: "alone"}


def test_article_parts_with_names_like_asides_are_kept(spark):
    page = (
        "<article><header class='entry-header'><h1>Title {0}</h1></header><div class='article-header'>lead {0}</div>"
        "<section id='related-work'><p>work {0}</section><div class='share-buttons'>Share this</div>"
        "<div class='comments'>no {0}</div><article class='comment-body'><p>reader {0}</article></article>"
    )
    rows = [(k, "http://h.example/", page.format(k)) for k in range(8)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert found == {k: f"Title {k}\nlead {k}\nwork {k}" for k in range(8)}


def test_repeated_notices_are_template_and_copied_articles_are_not(spark):
    page = (
        "<article><h1>Title {0}</h1><p>first part of text {0}</p><p>Read our terms</p><p>second part {0}</p>"
        "<p>body<span class='advert'>Buy now <span>today</span></span> ends</p><a class=share><div>Share</div></a></article>"
    )
    copy = "<article><h1>Same title</h1><p>same long text on every page</p><p>and edit {0}</p></article>"
    rows = [(k, "http://notice.example/", page.format(k)) for k in range(4)]
    rows += [(10 + k, "http://copies.example/", copy.format(k)) for k in range(4)]
    rows += [(20, "http://single.example/", page.format(20)), (20, "http://single.example/", page.format(20))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("other"))
    found = sorted((r.page_id, r.text) for r in pages.extract_main_text(table).collect())
    own = "Title {0}\nfirst part of text {0}\n{1}second part {0}\nbody ends"
    assert found == [
        # "body ends" is on every page of its host too.
        *((k, own.format(k, "").removesuffix("\nbody ends")) for k in range(4)),
        *((10 + k, f"Same title\nsame long text on every page\nand edit {k}") for k in range(4)),
        *[(20, own.format(20, "Read our terms\n"))] * 2,
    ]
    assert pages.extract_main_text(table.limit(0)).count() == 0
    templates = pages.host_templates(pages.tokenized_pages(table)).collect()
    assert {r.host for r in templates} == {"notice.example"} and len({r["class"] for r in templates}) == 1


def test_classes_nest_and_those_cut_across_lose_their_place():
    classes = {1: (10, 2), 2: (10, 2), 3: (20, 2), 4: (20, 2)}
    assert list(pages.nesting([1, 3, 9, 4, 3, 4, 2], classes)) == [
        (0, 10, 0, 0), (1, 20, 0, 10), (3, 20, 1, 10), (4, 20, 0, 10), (5, 20, 1, 10), (6, 10, 1, 0),
    ]
    assert [r[2] for r in pages.nesting([1, 3, 2, 4], classes)] == [0, 0, 1, 0]


def test_deeply_nested_markup_is_read_in_linear_memory():
    assert pages.main_text("<div>" * 100_000 + "deep" + "</div>" * 50_000 + " end") == "deep\nend"


def next_word_chances(model, restaurants, others, before: int) -> np.ndarray:
    """Chances of all words of the corpus, and of one unseen word, after the word with this digest."""
    rare = others.toPandas()
    words = np.concatenate([np.arange(len(model.known)), rare["word"].to_numpy("i8"), [-5]])
    chance = model.parent(np.concatenate([model.sent, rare["tables"].to_numpy(float), [0]]))
    context = np.full(len(words), model.numbered(np.array([before]))[0])
    parts, found = model.part(context, words), np.zeros(len(words))
    rows = {part: restaurants.where(F.col("part") == int(part)).toArrow() for part in np.unique(parts)}
    for part, row in rows.items():
        own = parts == part
        seats, left = scoring.shares(model, row, context[own], words[own])
        found[own] = seats + left * chance[own]
    return found


def test_language_model_counts_exactly_and_is_normalised(docs, no_docs):
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    model, *tables = scoring.train_language_model(texts, known_words=50, sweeps=3, kept_sweeps=2)
    words = [w for t in made_up_texts() for w in [*(t or "").lower().encode().split(), b""]]
    assert (model.tokens, model.distinct) == (len(words), len(set(words)))
    rare = [w for w in tables[1].orderBy("n", "word").toPandas()["word"]]
    for before in [*model.known[:3], *rare[:3], -7]:
        assert np.isclose(next_word_chances(model, *tables, before).sum(), 1, atol=1e-3)
    found = {r.id: r for r in scoring.score_texts(texts, model, *tables).collect()}
    for key, text in enumerate(made_up_texts()):
        own = [*(text or "").lower().encode().split(), b""]
        base = sum(np.log10((words.count(w) + 0.1) / (len(words) + 0.1 * (len(set(words)) + 1))) for w in own[:300])
        assert found[key].n_tokens == found[key].n_known == len(own)
        if len(own) <= 300:
            assert found[key].base_score == pytest.approx(base)
    twice = scoring.score_texts(texts.union(texts), model, *tables).collect()
    assert len(twice) == 2 * len(found) and all(r.n_tokens == found[r.id].n_tokens for r in twice)
    assert scoring.score_texts(no_docs.select(F.col("doc_id").alias("id"), "text"), model, *tables).count() == 0
    empty, *none = scoring.train_language_model(no_docs.select("text"))
    assert np.isfinite([r.score for r in scoring.score_texts(texts, empty, *none).collect()]).all()


def test_scoring_writes_the_pairs_of_a_share_of_the_texts_at_a_time(spark, monkeypatch):
    texts = spark.range(400).withColumn("text", F.concat_ws(" ", F.lit("some text"), "id"))
    model, *tables = scoring.train_language_model(texts, sweeps=1, kept_sweeps=1)
    store, written = scoring.stored, []

    def counted(df, name):
        found = store(df, name)
        if name == "partial-scores":
            written.append(found.select(F.explode("ids")).count())
        return found

    monkeypatch.setattr(scoring, "stored", counted)
    found = scoring.score_texts(texts, model, *tables).collect()
    assert sorted(r.id for r in found) == list(range(400)) and {r.n_tokens for r in found} == {4}
    assert sum(written) == 400 and max(written) < 200


@pytest.mark.parametrize("known", [5, 5000])
def test_every_word_is_a_context_of_its_own(spark, known):
    pairs = [f"first{k} second{k}" for k in range(600)]
    texts = spark.createDataFrame([(t,) for t in pairs * 3], "text string")
    model, *tables = scoring.train_language_model(texts, known_words=known)
    asked = [(k, pairs[k]) for k in range(600)] + [(600 + k, f"first{k} second{(k + 1) % 600}") for k in range(600)]
    found = scoring.score_texts(spark.createDataFrame(asked, "id long, text string"), model, *tables).collect()
    score = {r.id: r.score for r in found}
    assert all(score[k] > score[600 + k] + 1 for k in range(600))
