"""The training-data operators against brute force, public libraries and round trips.

All texts, pages and vectors here are made up for the tests.
"""

import base64
import hashlib
import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest

from orderflow.llm import (
    byte_pair_transducer, contamination, line_dedup, main_text, similar_texts, similar_vectors,
    suffix_tree_model, token_files, toxicity, web_archive,
)

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "tu") for b in ("n", "r", "st", "x", "ve", "dol")]
DOCUMENTS = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_transducer_equals_the_public_library():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_pair_transducer.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_pair_transducer.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_pair_transducer.ByteCodec(ranks)
    parts = ["a", "th", "e", " ", "  ", "\n", "é", "中", "'s", "12", "!", "--", "\t", "😀", "ing"]
    texts = ["".join(random.Random(i).choices(parts, k=i % 50)) for i in range(2000)] + ["", " ", "a" * 900]
    encoded = codec.encode(texts)
    assert [list(ids) for ids in encoded] == [library.encode_ordinary(text) for text in texts]
    assert [codec.decode(ids).decode() for ids in encoded] == texts
    stream = byte_pair_transducer.StreamDecoder(codec.tokens)
    assert "".join(stream.feed([i]) for i in library.encode_ordinary("a 😀 中")) == "a 😀 中"


def test_new_words_leave_nothing_behind_in_the_transducer():
    """Made-up words of a few syllables, each encoded once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        transducer = byte_pair_transducer.Transducer(byte_pair_transducer.read_ranks(file.read()))
    words = ["".join(parts).encode() for parts in itertools.product(("an", "ther", "ing", "ou", "ble", "st"), repeat=5)]
    for word in words[::2]:
        transducer.encode(word)
    tracemalloc.start()
    for word in words[1::2]:
        assert b"".join(map(transducer.tokens.__getitem__, transducer.encode(word))) == word
    grown = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert grown < 50 * len(words)


def test_token_ids_survive_the_coder():
    ids = np.random.default_rng(1).zipf(1.3, 30_000).clip(0, 50_000).astype(np.uint32)
    for part in (ids, ids[:1], np.full(500, 7, np.uint32)):
        table = token_files.FrequencyTable.count([part])
        assert (token_files.decode_ids(token_files.encode_ids(part, table), len(part), table) == part).all()


def test_token_files_come_back_in_order(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rows = spark.createDataFrame([(3, "c  d", ""), (1, None, ""), (2, prose(1, 3000), "")], DOCUMENTS)
    places = token_files.write_token_files(rows, definition, f"{folder}/tokens")
    found = sorted(token_files.read_token_files(places).collect())
    assert [r.doc_id for r in found] == [1, 2, 3] and found[0].n_tokens == 1
    assert [r.start for r in found] == [0, 1, 1 + found[1].n_tokens]


def test_contamination_equals_brute_force(spark):
    items = [("1", prose(5, 30)), ("2", "solo  Words!"), ("3", prose(5, 14)), ("4", "")]
    texts = [prose(9, 40) + " " + " ".join(prose(5, 30).split()[4:20]) + " x", "the SOLO, words here", "", None, prose(5, 12)]
    table = spark.createDataFrame(items + items[:1], "item_id string, text string")
    rows = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCUMENTS)
    for row in contamination.find_spans(rows, table).collect():
        words = contamination.split_words((texts[row.doc_id] or "").encode())
        hit, found = set(), set()
        for item, text in items:
            own = contamination.split_words(text.encode())
            size = min(13, len(own))
            for a in range(len(own) - size + 1 if own else 0):
                for b in range(len(words) - size + 1):
                    if words[b: b + size] == own[a: a + size]:
                        hit |= set(range(b, b + size))
                        found.add(item)
        assert {i for a, b in row["_spans"] for i in range(a, b)} == hit
        assert row["_items"] == sorted(found) and row["_words"] == len(words)


def test_benchmark_passages_are_cut_from_long_texts(spark):
    item, before, after = prose(5, 20), prose(9, 500), prose(11, 500)
    rows = [(1, f"{before} é {item}. {after}", ""), (2, before, ""), (3, None, ""), (4, item, "")]
    items = spark.createDataFrame([("1", item)], "item_id string, text string")
    found = contamination.cut_contaminated(spark.createDataFrame(rows, DOCUMENTS), items)
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"{before} é . {after}", 2: before, 3: None, 4: ""}


def test_archives_keep_each_payload_once(spark, folder):
    pages = spark.createDataFrame([(2, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (3, "v\n", None), (None, "w", "x")],
                                  "page_id long, url string, html string")
    index = web_archive.write_archives(pages, f"{folder}/archives")
    found = {r.page_id: r for r in web_archive.read_archives(index).collect()}
    assert found[1].record_type == "response" and found[2].refers_to == 1 and found[3].payload_bytes == 0
    assert found[2].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    row = next(r for r in index.collect() if r.record == "<urn:page:1>")
    assert web_archive.read_record(row.asDict())[1] == "<p>é</p>".encode()


def test_main_text_leaves_out_boilerplate():
    text = "This is the first part of the story and it is long enough to be text in its own right."
    page = (f"<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>{text}<p>Short.<div class=comments>No</div>"
            "</article><footer>Own</footer>")
    assert main_text.extract(page) == f"A & B\n\n{text}\n\nShort."
    assert main_text.extract(f"<div>{text}</div><div>Yes.</div><ul><li><a href=x>Menu</a></ul>") == f"{text}\n\nYes."
    assert main_text.extract(None) == main_text.extract("<script>x") == ""


@pytest.mark.parametrize("wrapper", ["div class=content-sidebar-wrap", "div class=elementor-widget", "form action=x",
                                     "main class='site-main no-sidebar'", "article class='post has-related'"])
def test_wrappers_named_like_boilerplate_keep_the_article(wrapper):
    text = "This is the first part of the story and it is long enough to be text in its own right."
    page = f"<nav><a href=x>Home</a></nav><{wrapper}><div><p>{text}</p><div class=comments>{text}</div></div></{wrapper.split()[0]}>"
    assert main_text.extract(page) == text
    assert main_text.extract(f"<div hidden>{text}</div>") == ""


def test_toxicity_finds_the_sentence(spark):
    clean = [prose(i, 30) + ". " + prose(i + 999, 20) + "." for i in range(300)]
    toxic = [text + " you are a foulword person." if i % 3 == 0 else text for i, text in enumerate(clean)]
    model = toxicity.fit(toxic, [int(i % 3 == 0) for i in range(300)])
    score, sentence = model.score(prose(5000, 40) + ". they had a foulword for it.")
    assert score > 0.7 and "foulword" in sentence
    assert model.score(prose(5001, 40))[0] < 0.3 and model.score("") == (0.0, None)


def test_similar_vectors_equal_brute_force(spark, folder):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 32))
    vectors = np.concatenate([base, base[:15] + 0.1 * rng.standard_normal((15, 32)), base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 32), (102, [float("nan")] * 32)]
    found = {r.vec_id: r for r in similar_vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), f"{folder}/vectors").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert found[57].component_id == 2 and all(found[i].component_id == i and not found[i].n_links for i in (100, 101, 102))


@pytest.mark.parametrize("count", [1, 2_000, 100_000, 10_000_000, 1_000_000_000])
def test_close_vectors_share_a_bucket_in_tables_of_any_size(count):
    projections, tables = similar_vectors.plan_tables(count)
    assert (1 - similar_vectors.same_interval(0.95) ** projections) ** tables <= 0.001
    if count > 10_000_000:
        return
    rng = np.random.default_rng(5)
    left, other = (similar_vectors.unit(rng.standard_normal((1000, 32))) for _ in range(2))
    across = similar_vectors.unit(other - (other * left).sum(1, keepdims=True) * left)
    right = 0.95 * left + np.sqrt(1 - 0.95 ** 2) * across
    keys = [similar_vectors.bucket_keys(side, projections, tables) for side in (left, right)]
    assert (keys[0] == keys[1]).any(1).sum() >= 990


def test_signatures_estimate_weighted_similarity():
    names = np.random.default_rng(8).integers(1, 1 << 63, 300, dtype=np.uint64)
    left, right = np.ones(300), np.ones(300)
    left[:50], right[50:90] = 5, 3
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    agree = similar_texts.signature(names, left, 4000) == similar_texts.signature(names, right, 4000)
    assert abs(agree.mean() - true) < 0.04


def test_near_duplicate_texts(spark, folder):
    text = prose(1, 200)
    rows = [(5, text), (3, text + " more"), (9, text.upper()), (4, prose(2, 200)), (7, ""), (8, None), (6, "!"), (5, text)]
    found = similar_texts.group_texts(spark.createDataFrame([(*r, "") for r in rows], DOCUMENTS), f"{folder}/texts").collect()
    assert {r.doc_id: r.class_id for r in found} == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 8, 6: 6} and len(found) == 8


def test_classes_of_texts_near_the_threshold_equal_brute_force(spark, folder):
    texts = []
    for number in range(240):
        words, changes = prose(number // 40, 200).split(), random.Random(number)
        for place in changes.sample(range(200), changes.choice([2, 3, 3, 4])):
            words[place] = f"new{number}"
        texts.append(" ".join(words))
    bags = [similar_texts.bag(text.encode()) for text in texts]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if classes[a] != classes[b] and similar_texts.similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if root == high else root for root in classes]
    rows = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: r.class_id for r in similar_texts.group_texts(rows, f"{folder}/threshold").collect()}
    assert [found[i] for i in range(len(texts))] == classes


def test_lines_one_word_apart_go(spark, folder):
    line = prose(4, 20)
    words = line.split()
    changed = " ".join([*words[:7], "other", *words[8:]])
    longer, far = line + " end", " ".join(["x", *words[1:-1], "y"])
    rows = [(1, line), (2, f"{prose(6, 12)}\n{changed}"), (3, longer), (4, far), (5, "few words"), (6, "few words"), (7, None), (8, "")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame([(*r, "") for r in rows], DOCUMENTS), f"{folder}/lines")
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: line, 2: prose(6, 12), 4: far, 5: "few words", 6: "few words", 7: None, 8: ""}


def test_short_lines_stay_beside_removed_ones(spark, folder):
    notice = prose(4, 20)
    rows = [(1, notice), (2, f"{notice}\nonly here"), (3, f"没有空格的文字\n{notice}"), (4, f"{notice}\n \n\t")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame([(*r, "") for r in rows], DOCUMENTS), f"{folder}/short-lines")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: notice, 2: "only here", 3: "没有空格的文字"}


def test_model_beats_word_counts_on_new_texts(spark, folder):
    rows = [(i, f"{prose(i, 30)} all rights reserved by the owner {prose(i + 5000, 5)}", "") for i in range(400)] + [(400, None, "")]
    found = suffix_tree_model.score_texts(spark.createDataFrame(rows, DOCUMENTS), suffix_tree_model.F.col("doc_id") % 5 > 0,
                                          f"{folder}/model").collect()
    new = [r for r in found if not r.learned]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    assert next(r.n_tokens for r in found if r.doc_id == 400) == 1


@pytest.mark.parametrize("job", [similar_texts.group_texts, line_dedup.find_repeats])
def test_empty_tables(spark, folder, job):
    assert job(spark.createDataFrame([], DOCUMENTS), f"{folder}/empty-{job.__name__}").count() == 0


def test_lines_go_only_beside_a_line_that_stays(spark, folder):
    words = prose(21, 20).split()
    chain = [" ".join([f"new{at}" if at < changed else word for at, word in enumerate(words)]) for changed in range(6)]
    kept = line_dedup.drop_repeated_lines(
        spark.createDataFrame([(i, line, "") for i, line in enumerate(chain)], DOCUMENTS), f"{folder}/chain")
    assert {r.doc_id for r in kept.collect()} == {0, 2, 4}


def test_repeated_lines_without_spaces_go(spark, folder):
    line = "这是一行没有空格但是足够长的文字"
    rows = [(1, line, ""), (2, f"{line}\n短", ""), (3, "短", "")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCUMENTS), f"{folder}/no-spaces")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: line, 2: "短", 3: "短"}


def test_columns_named_like_helpers_stay(spark, folder):
    names = ["_row", "_removed", "_lines", "_words", "_spans", "_items", "_score", "_sentence", "_node", "token.ids", "c0"]
    line = prose(4, 20)
    rows = [(i, text, *(f"{name} {i}" for name in names)) for i, text in enumerate([line, f"{line}\n{prose(8, 20)}", None, ""])]
    documents = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([("1", prose(5, 20))], "item_id string, text string")
    model = toxicity.fit([prose(1, 9), prose(2, 9) + " foulword"] * 20, [0, 1] * 20)
    for kept in (line_dedup.drop_repeated_lines(documents, f"{folder}/clash-lines"),
                 similar_texts.drop_near_duplicates(documents, f"{folder}/clash-texts"),
                 contamination.drop_contaminated(documents, items), contamination.cut_contaminated(documents, items),
                 toxicity.drop_toxic(documents, model, 2.0)):
        assert kept.columns == documents.columns
        found = sorted(tuple(row) for row in kept.drop("text").collect())
        assert found == [(row[0], *row[2:]) for row in rows]
