"""Spelling groups on words made up for the tests, against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from marketmart.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    # Few letters, so that most grams are frequent and many words are near each other; one word makes up a third of all.
    words = ["".join(rnd.choice("abé") for _ in range(rnd.randrange(4, 9))) for _ in range(700)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "river", "rivera", "riverae"] * 5
    texts = [" ".join(rnd.choice(words) for _ in range(40)) + " Baaab1baaab" * rnd.randrange(15) for _ in range(150)] + ["", None, "ÉAAAAÉaaaa, ÿ"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n bigint")
    counts = Counter(w for t in texts if t for w in "".join(c.lower() if c < "\x80" else c for c in t).replace("1", " ").replace(",", " ").split())
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 2 * kept[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert len(got) == len(want) > 300 and set(got) == want
    assert any(w in form and form[w] in form for w in kept)


def test_an_edit_touches_no_more_grams_than_counted():
    rnd = random.Random(6)
    frequent = frozenset({"<a", "ab", "ba", "aba", "bab", "abab", "aa", "aaa", "b>"})
    for _ in range(2000):
        word = "".join(rnd.choice("abc") for _ in range(rnd.randrange(5, 12)))
        at, letter = rnd.randrange(len(word)), rnd.choice("abc")
        other = rnd.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
        (grams, touched), (others, _) = spelling.word_grams(word, frequent), spelling.word_grams(other, frequent)
        assert len(set(grams) & set(others)) >= len(grams) - touched > 0


def test_empty_tables_and_wrong_limits(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, min_length=4)
