"""Search, quality rules and spelling variants against brute force. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import bucket_blocks, quality_rules, spelling_variants, term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run"))


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block_bytes", [term_search.BLOCK_BYTES, 60])
def test_ranking_equals_brute_force(spark, folder, block_bytes):
    draw = random.Random(4)
    names = ["the", "É", "é", "a1", "x", "The", "中", "ox", "oxen", "and"]
    texts = [" ".join(draw.choices(names, k=draw.choice([0, 1, 5, 80]))) for _ in range(120)]
    texts += [None, "", "--", "the,the-THE", "x" * 50_000, texts[0], texts[5], texts[5]]
    items = [("1", "The ox and the É"), ("2", "none here"), ("3", ""), ("4", None), ("5", "中 x a1"), ("5", "oxen"), (None, "ox")]
    found = term_search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int"),
        spark.createDataFrame(items + items[:1], "item_id string, text string"), f"{folder}/search-{block_bytes}",
        block_bytes=block_bytes).collect()
    counts = [Counter(TERM.findall(low(t))) for t in texts]
    n_docs, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    expected = set()
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in TERM.findall(low(text))}
        scores = []
        for doc, count in enumerate(counts):
            longer, score = 10 + 90 * count.total() * n_docs // total, 0
            for term in terms & set(count):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts) + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * longer))
            scores.append((-score, doc))
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1) if score}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_measures_equal_brute_force(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choices(["a ", "b\n", "é#", "\t", "c ", "\n", " ", "\r\n", "a", " ", "|"], k=draw.choice([3, 20, 90])))
             for _ in range(300)] + [None, "", " \n ", "x y z x y z", "w " * 5000, "one two three\n" * 3, "\\n $"]
    rows = [(i, "h", t) for i, t in enumerate(texts)]
    for row in quality_rules.measure(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
        hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)), text


def test_small_hosts_get_the_benefit_of_the_doubt(spark):
    rows = [(host, 10 if n < failed else 100, 0) for host, size, failed in
            [("bad", 200, 190), ("small", 2, 1), *((f"good{i}", 50, i) for i in range(9)), (None, 3, 1)] for n in range(size)]
    found = quality_rules.judge(spark.createDataFrame(rows, "source string, n_words long, n_repeat_words long"))
    kept = Counter((r.source, r.kept) for r in found.collect())
    assert ("bad", True) not in kept and kept["bad", False] == 200
    assert kept["small", True] == 1 and kept["good8", True] == 42 and kept[None, True] == 2
    empty = spark.createDataFrame([], "source string, n_words long, n_repeat_words long")
    assert quality_rules.judge(empty).count() == 0


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def test_near_words_and_roots_equal_brute_force(spark, folder):
    draw = random.Random(6)
    words = {"".join(draw.choices("abéÿ", k=draw.choice([5, 7, 8, 9]))): draw.choice([2, 3, 40, 500, 9000]) for _ in range(700)}
    rows = [(w, n, "") for w, n in words.items()] + [(None, 5, ""), ("ab", 3, ""), ("", 3, "")]
    found = {r.word: r for r in spelling_variants.group_variants(
        spark.createDataFrame(rows, "word string, n long, form string"), f"{folder}/words").collect()}
    forms = {}
    for word, n in words.items():
        alike = [w for w in words if near(word, w)]
        best = min(alike, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        assert (found[word].n_near, found[word].form) == (len(alike), forms[word])
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert len(found) == len(words) + 2 and found["ab"].form is None


def test_pivots_are_the_cheapest_that_do_not_overlap():
    assert spelling_variants.choose_pivots([0, 1, 2], [5, 1, 5]) == [0, 2]
    assert spelling_variants.choose_pivots([0, 3, 4], [5, 2, 1]) == [0, 4]
    assert spelling_variants.choose_pivots([0, 1], [1, 1]) == []


def test_rows_of_different_lengths_in_a_bucket_are_not_compared(spark):
    rows = [(number, [7, 8], bytes(8 * (1 + number % 2))) for number in range(6)]
    met = bucket_blocks.compare_in_buckets(
        spark.createDataFrame(rows, "node long, keys array<int>, payload binary"),
        lambda nodes, payload, new: [np.repeat(nodes, new.sum(1)), nodes[np.nonzero(new)[1]]], "a long, b long")
    assert sorted(map(tuple, met.collect())) == [(a, b) for a in range(6) for b in range(6) if a != b and a % 2 == b % 2]
