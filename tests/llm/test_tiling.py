"""Greedy string tiling finds what marking the longest common match again and again finds."""

import random
import time

from riskwatch.llm.tiling import SEED_WORDS, Items


def _longest(text, item, marked, marked_item):
    best = (0, 0, 0)
    for a in range(len(text)):
        for b in range(len(item)):
            n = 0
            while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                   and a + n not in marked and b + n not in marked_item):
                n += 1
            if n > best[0]:
                best = n, a, b
    return best


def _covered(text, item):
    marked, marked_item = set(), set()
    while (found := _longest(text, item, marked, marked_item))[0] >= SEED_WORDS:
        n, a, b = found
        marked.update(range(a, a + n))
        marked_item.update(range(b, b + n))
    return len(marked_item) / len(item)


def test_covered_shares_equal_brute_force():
    rnd = random.Random(11)
    found = 0
    for _ in range(60):
        text = rnd.choices("abc", k=70)
        items = [rnd.choices("abc", k=rnd.randrange(SEED_WORDS, 20)) for _ in range(6)] + [text[30:45] + text[5:20]]
        want = [(i, share) for i, item in enumerate(items) if (share := _covered(text, item)) >= 0.5]
        assert sorted(Items(tuple((i, " ".join(item)) for i, item in enumerate(items))).covered(" ".join(text), 0.5)) == want
        found += len(want)
    assert found > 60


def test_a_phrase_of_many_items_costs_little_however_often_a_text_repeats_it():
    phrase = "which of the following statements"
    items = Items(tuple((i, f"{phrase} " + " ".join(f"w{i}x{j}" for j in range(30))) for i in range(5000)))
    began = time.perf_counter()
    assert items.covered(f"{phrase} is true " * 200, 0.8) == []
    assert time.perf_counter() - began < 1


def test_short_items_are_found_as_whole_lines():
    items = Items(((1, "Name the capital"), (2, "name the CAPITAL?"), (3, "..."), (4, "Paris")))
    assert items.covered("Some text.\n - Name the capital!\nname the capital of it", 0.8) == [(1, 1.0), (2, 1.0)]
    assert items.covered("He went to Paris", 0.8) == []
