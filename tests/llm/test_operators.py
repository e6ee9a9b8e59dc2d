"""The corpus operators on small rows made up for the tests, against brute force, round trips and the tokenizers library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketmart.llm import byte_model, corpus, decontamination, language, licenses, merkle, simhash, token_files, toxicity, url_rules, word_bpe
from marketmart.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, word string"
WORDS = "river stone market paper window garden silver engine yellow winter doctor planet".split()


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    long = sentence(rnd, 4000)
    made = [(i, sentence(rnd, rnd.randrange(1, 60)).replace(" paper", "\npaper"), "en", "x") for i in range(40)]
    return made + [(50, None, None, None), (51, "", "en", "x"), (52, long, "en", "x"), (53, long, "en", "x"), (54, "  é\t!\n", "fr", None), (3, made[3][1], "en", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies_equal_brute_force(docs, rows):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {i: simhash.fingerprint(t or "") for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert len(got) == len(rows)
    assert all(r["fingerprint"] % (1 << 64) == prints[r["doc_id"]] and r["component_id"] == group[r["doc_id"]] for r in got)


def test_crowded_fingerprints_stay_linked(spark):
    """A chain of single-bit steps gives one group, whether its keys are shared by few or by many."""
    chain = [0]
    for bit in range(0, 60, 2):
        chain.append(chain[-1] ^ (0b11 << bit))
    distinct = spark.createDataFrame([(x,) for x in [*chain, 0x7FFF0000FFFF0000]], "fp bigint")
    for limit in (2, 1000):
        roots = connected_components(simhash.near_links(distinct, 3, shared_by_many=limit)).collect()
        assert {r["node"] for r in roots} == set(chain) and {r["root"] for r in roots} == {0}


def test_word_bpe_equals_the_library(docs, rows):
    spec = corpus.tokenizer_spec("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    ids = docs.select("text", word_bpe.encode(F.col("text"), spec).alias("ids"))
    for r in ids.withColumn("decoded", word_bpe.decode(F.col("ids"), spec)).collect():
        wanted = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == wanted and r["decoded"] == library.decode(wanted, skip_special_tokens=False)


def test_word_bpe_on_odd_texts():
    rnd, bpe = random.Random(1), word_bpe.encoder(corpus.tokenizer_spec("word_bpe_49k.json"))
    texts = ["".join(rnd.choice("aaabnthe'sé <|>ΣÉ12.,́\n") for _ in range(30)) for _ in range(2000)] + ["a<|endoftext|>b <|startoftext|>"]
    wanted = [e.ids for e in bpe.library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, np.int32).tolist() for x in bpe.encode_batch(texts)] == wanted


def test_token_files_round_trip(spark, docs, rows, scratch):
    spec = corpus.tokenizer_spec("byte_bpe_50k.json")
    token_files.write_token_files(docs, spec, f"{scratch}/tokens", end_id=2)
    library, ids_of_rank = Tokenizer.from_str(spec), token_files.token_ids(spark, f"{scratch}/tokens")
    got = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    start = 0
    for r, (_, text, *_) in zip(got, sorted(rows, key=lambda x: x[0]), strict=True):
        ids = ids_of_rank[token_files.unpack(r["lengths"], r["data"], r["n_tokens"])].tolist()
        assert r["start"] == start and ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        start += len(ids)


def test_pack_keeps_ranks_of_every_length():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 7], dtype=np.uint32)
    sizes = np.array([0, 5, len(ranks) - 9, 4, 0])
    packed = zip(*token_files.pack(ranks, sizes), sizes, strict=True)
    assert np.concatenate([token_files.unpack(*document) for document in packed]).tolist() == ranks.tolist()


def test_benchmark_items_with_changed_words(spark):
    rnd = random.Random(5)
    item, other = sentence(rnd, 30), sentence(rnd, 30)
    changed = item.split()
    changed[7] = changed[19] = "different"
    texts = [(1, f"{sentence(rnd, 50)} {item}."), (2, f"{' '.join(changed).upper()} {sentence(rnd, 9)}"), (3, " ".join(item.split()[:8])), (4, None), (5, sentence(rnd, 90))]
    benchmark = spark.createDataFrame([(10, item), (11, other), (12, item), (13, None), (14, "too short")], "item_id bigint, text string")
    for block in (10, 1_000_000):
        found = decontamination.benchmark_items(F.col("text"), benchmark, words_per_block=block)
        got = spark.createDataFrame(texts, "doc_id bigint, text string").select("doc_id", found.alias("f")).collect()
        assert {r["doc_id"]: [x["item"] for x in r["f"]] for r in got} == {1: [10], 2: [10], 3: [], 4: [], 5: []}


def test_severity_finds_held_out_toxic_texts(spark):
    """The words "vilebad..." stand for insults; they are made up for the test."""
    rnd = random.Random(8)
    texts = [(i, sentence(rnd, 20) + (f" vilebad{rnd.randrange(9)} mudhead" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (7000, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(docs, labels, F.col("toxic"))
    scored = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).collect()
    assert all((r["s"]["grade"] > 0) == (r["doc_id"] % 5 == 0) for r in scored if r["doc_id"] >= 300)
    nothing = toxicity.fit_severity(docs.limit(0), labels.limit(0), F.col("toxic"))
    assert docs.select(toxicity.severity(F.col("text"), nothing).alias("s")).where("s.grade > 0").count() == 0


def test_languages(spark):
    texts = {"en": "the house and the river with a thing", "de": "das haus und der schnelle fluss nicht", "fr": "la maison et une rivière que les"}
    rnd = random.Random(2)
    made = [(i, " ".join(rnd.choices(texts[lang].split(), k=25)), lang) for i, lang in enumerate(list(texts) * 20)]
    examples = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    prototypes = language.fit_languages(examples.where("doc_id < 30"))
    odd = spark.createDataFrame([(90, None, "und"), (91, "12 !", "und"), (92, "", "und")], "doc_id bigint, text string, lang string")
    got = examples.where("doc_id >= 30").union(odd).select("lang", language.language(F.col("text"), prototypes).alias("l")).collect()
    assert all(r["lang"] == r["l"]["lang"] and 0 <= r["l"]["score"] <= 1 for r in got)


def test_unlabelled_texts_with_letters_stay(spark):
    texts = spark.createDataFrame([(1, "river stone", None), (2, "12 !", None), (3, None, None), (4, "é", None)], "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, texts, "").collect()) == [1, 4]


def test_byte_model_is_a_distribution_and_knows_its_texts(docs, rows):
    codes, _ = byte_model.grams(pa.array([t for _, t, *_ in rows]), 3)
    different, n = np.unique(codes, return_counts=True)
    counts = [(np.unique(different & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)) for k in range(4)]
    model = byte_model.build([(values, np.bincount(place, n)) for values, place in counts])
    for context in [int(codes[5]), int(codes[-1]), 0x41424344]:
        symbols = (np.uint64(context) & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (10 ** model.log10_probability(symbols)).sum() == pytest.approx(1)
    got = byte_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(got) == len(rows)
    assert all(r["score"] < 0 and r["base_score"] < 0 and 1 <= r["n_known"] <= r["n_tokens"] for r in got)


def test_byte_scores_do_not_depend_on_what_fits_in_a_task(docs):
    def scores(sent_costs: int) -> list[float]:
        return [r["score"] for r in byte_model.score_texts(docs, F.col("doc_id") % 2 == 0, sent_costs=sent_costs).orderBy("doc_id", "score").collect()]

    whole = scores(10_000_000)
    assert scores(3000) == pytest.approx(whole) and scores(10) == pytest.approx(whole)


def test_url_rules(spark):
    rules = [url_rules.UrlRule("org", "/", "allow"), url_rules.UrlRule("a.org", "/x/", "block"), url_rules.UrlRule("a.org", "/x/y", "allow")]
    urls = {
        "https://W.A.org/x/1?q": "a.org/x/", "http://a.org/x/yy": "a.org/x/y", "http://ba.org/x/": "org/", "http://a.org": None, "nothing": None, None: None,
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    for block in (1, 100):
        got = url_rules.judge_urls(pages, rules, rules_per_block=block).orderBy("page_id").collect()
        assert [r["rule"] for r in got] == list(urls.values())
        assert [r["verdict"] for r in got] == ["block"] + ["allow"] * 5


def test_licences_and_fingerprints(spark, docs, rows):
    notices = spark.createDataFrame([(1, "abc\nLicensed under the MIT license\nxyz"), (2, "no licence here at all"), (3, None)], "doc_id bigint, text string")
    assert [(r["doc_id"], r["license"]) for r in licenses.scan_licenses(notices).collect()][0] == (1, "MIT")
    assert licenses.scan_licenses(docs).count() == 0
    prints = {r["text"]: r["f"] for r in docs.select("text", merkle.fingerprint(F.col("text")).alias("f")).collect()}
    assert len({f for t, f in prints.items() if t}) == len({t for t in prints if t}) and prints[None] == prints[""]
    followed = merkle.with_next(docs.select("doc_id"), "doc_id", "doc_id", "next").collect()
    order = sorted(r[0] for r in rows)
    assert sorted((r["doc_id"], r["next"]) for r in followed) == sorted(zip(order, order[1:] + order[:1]))


def test_licence_notices_inside_longer_texts(spark):
    """The names and sentences around the notices are made up for the test."""
    permission = licenses.LICENSE_TEMPLATES["MIT"][2]
    texts = [
        (1, "Copyright (c) 2020 Jane Doe. Released under the MIT License. Call again."),
        (2, f"Jane Doe wrote this. {permission} {' '.join(WORDS * 20)}"),
        (3, "river stone this work is licensed under the GNU\nGeneral Public License,\nversion 2. market"),
        (4, "distributed under the MIT License. Licensed under CC BY 4.0. Released under the MIT License."),
        (5, "the MIT campus; a License to river; Released stone under"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (2, "MIT"), (3, "GPL-2.0"), (4, "CC-BY-4.0"), (4, "MIT"), (4, "MIT")]
    assert {r["notice"] for r in got if r["doc_id"] in (1, 2)} == {"Released under the MIT License.", permission}


def test_notices_of_many_licences(spark):
    """The sentences are made up for the test."""
    texts = {
        "Copyright 2020 Jane Doe. All rights reserved.": ["All-Rights-Reserved"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "River is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "Pictures are licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under the River License.": [],
    }
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    got = licenses.scan_licenses(docs).collect()
    assert {t: [r["license"] for r in got if r["doc_id"] == t] for t in texts} == texts


def test_edited_texts_and_stream(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [(r["doc_id"], r["text"] or "") for r in corpus.documents(spark, base).orderBy("doc_id").collect()]
    got = {r["doc_id"]: r for r in corpus.edited_fingerprints(spark, base).collect()}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        assert got[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
    library = Tokenizer.from_str(corpus.tokenizer_spec("byte_bpe_50k.json"))
    sums = {r["doc_id"]: r["ids_crc32"] for r in corpus.token_stream(spark, base).collect()}
    assert all(sums[i] == zlib.crc32(np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in texts[:50])
