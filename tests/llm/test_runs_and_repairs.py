"""Periodic runs, conversation repair and the class model against brute force. All texts are made up."""

import heapq
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskwatch.llm import class_model
from riskwatch.llm.class_model import END_CLASS, ClassTotals, class_chances, class_model_scores
from riskwatch.llm.conversation_repair import cheapest_edits, faults, repair_conversations
from riskwatch.llm.periodic_runs import collapse, find_runs, occurrences, periodic_runs


def brute_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                smaller = any(all(words[i] == words[i + q] for i in range(start, at + period - q)) for q in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.add((start, length, period))
                start = at + 1
    return found


def test_blocks_are_found_where_they_occur():
    draw = np.random.default_rng(3)
    for size in (1, 2, 4, 16):
        blocks, windows = draw.integers(1, 3, (40, size)), draw.integers(1, 3, (40, 2 * size - 1))
        want = {(i, at) for i in range(40) for at in range(size) if (windows[i, at:at + size] == blocks[i]).all()}
        assert set(zip(*map(list, occurrences(blocks, windows)), strict=True)) == want


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(400):
        words = []
        while len(words) < draw.randrange(80):
            part = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 9))]
            words += (part * draw.randrange(1, 7))[:draw.randrange(1, 40)]
        assert {(run.start, run.length, run.period) for run in find_runs(np.array(words, "i8"))} == brute_runs(words), words


def test_odd_texts_have_their_runs(spark):
    texts = [None, "", " \t\n", "a", "la " * 6, "la " * 5, "x y\x0bx  y x y x y\x1c", "no no " * 40_000, " ".join(map(str, range(40_000)))]
    table = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, runs long")
    rows = table.select(F.col("runs").alias("id"), periodic_runs("text").alias("found")).orderBy("id").collect()
    runs = [[tuple(run) for run in row.found.runs] for row in rows]
    assert runs == [[], [], [], [], [(0, 6, 1)], [], [], [(0, 80_000, 1)], []]
    left = [row.found.collapsed for row in rows]
    assert left == ["", "", "", "a", "la", "la la la la la", "x y x y x y x y\x1c", "no", texts[-1]]


def test_overlapping_runs_are_cut_to_one_period():
    words = [*b"aaaaaabababab"]
    runs = find_runs(np.array(words))
    assert {(run.start, run.length, run.period) for run in runs} == brute_runs(words)
    assert bytes(collapse(words, runs)) == b"ab"


def brute_repair(initials, found):
    """The least (cost, audit) by taking up the least of all partial repairs first."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, role = heapq.heappop(queue)
        if (at, role) in done:
            continue
        done.add((at, role))
        if at == len(initials) and role in ("", "a"):
            return cost, audit
        new = "a" if role == "u" else "u"
        heapq.heappush(queue, (cost + 2, audit + "I", at, new))
        if at < len(initials):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, role))
            if found[at] not in ("blank", "duplicate"):
                more = found[at] == "truncated"
                heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, new))
                if initials[at] == new or initials[at] == "s" and role == "":
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, initials[at]))


def test_repairs_equal_brute_force():
    draw = random.Random(2)
    for _ in range(3000):
        n = draw.randrange(9)
        initials, found = [draw.choice("suuaa ") for _ in range(n)], [draw.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, found) == brute_repair(initials, found), (initials, found)


def test_long_conversations_are_repaired_in_reasonable_time():
    draw = random.Random(4)
    for roles in ("u", "s", "uuas", "ua"):
        initials = [draw.choice(roles) for _ in range(20_000)]
        cost, audit = cheapest_edits(initials, [""] * len(initials))
        assert len(audit) - audit.count("I") == len(initials)
        assert cost == 3 * audit.count("D") + 2 * (audit.count("I") + audit.count("R"))


def test_faults_are_told_by_the_first():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \t"), ("user", " \t"), ("user", "Well"), ("assistant", "Hi. \n"), ("user", "Well")]
    assert faults(turns) == ["", "duplicate", "blank", "blank", "truncated", "", "duplicate"]


def test_conversations_of_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 3, "user", "One."), (2, 6, "user", "Two."), (2, None, "assistant", None), (2, 6, "user", "Two."),
            (3, None, None, "Who?"), (None, 1, "assistant", "Lost."), (None, 1, "assistant", "Lost.")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, turns string")
    found = {row.conv_id: row for row in repair_conversations(table).collect()}
    assert found.keys() == {1, 2, 3, None}
    assert (found[1].cost, found[1].audit, found[1].gaps, found[1].illegal) == (0, "KKK", 0, 0)
    assert (found[2].gaps, found[2].blank, found[2].duplicate, found[2].illegal) == (2, 1, 1, 2)
    assert (found[2].cost, found[2].audit) == (8, "DKRD")
    assert [tuple(turn) for turn in found[2].turns] == [("user", "One."), ("assistant", "Two.")]
    assert (found[3].gaps, found[3].cost, found[3].audit) == (0, 3, "D")
    assert (found[None].duplicate, found[None].cost, found[None].audit) == (1, 5, "IKD")
    assert repair_conversations(table.limit(0)).count() == 0


def texts_of_two_kinds(n):
    draw = random.Random(5)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in "pq"]
    return [" ".join(draw.choice(kinds[i % 2]) for _ in range(30)) for i in range(n)]


def test_class_model_counts_all_texts_and_tells_kinds_apart(spark, monkeypatch):
    monkeypatch.setattr(class_model, "SHARE", 500)  # several shares of the vocabulary
    texts = [*texts_of_two_kinds(200), None, "", "New words", "P1 p1 \x0bP1"]
    table = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)] + [(None, "p1", 0)], "doc_id long, text string, score long")
    learned = [i % 5 != 0 for i in range(len(texts))]
    rows = class_model_scores(table.repartition(3), F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()
    tokens = [[*(text or "").lower().split(" "), None] for text in texts]
    tokens = [[word.strip("\x0b") if word else word for word in text if word != ""] for text in tokens]
    counts = Counter(word for text, known in zip(tokens, learned, strict=True) if known for word in text) + Counter(["p1", None])
    total = sum(counts.values())
    assert len(rows) == len(texts) + 1
    for row in rows:
        own = ["p1", None] if row.doc_id is None else tokens[row.doc_id]
        assert row.learned == (row.doc_id is None or learned[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word in counts for word in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own))
    held = [row for row in rows if not row.learned and row.doc_id < 200]
    assert sum(row.score for row in held) > sum(row.base_score for row in held) + 0.15 * sum(row.n_tokens for row in held)


def test_class_chances_add_up_to_one(spark):
    """After each class, the chances of all learned words and of one not learned are 1 together."""
    texts = [bytes([0, 1, 0, END_CLASS]), bytes([1, 1, 2, END_CLASS]), bytes([END_CLASS])]
    words, times = np.zeros((2, END_CLASS + 1), "i8")
    for kind, distinct, n in ((0, 2, 2), (1, 1, 3), (2, 1, 1), (END_CLASS, 1, 3)):
        words[kind], times[kind] = distinct, n
    totals = ClassTotals(words, times, once=3, twice=0)
    table = spark.createDataFrame([(text, True) for text in texts], "classes binary, learned boolean")
    chances = 10 ** class_chances(table, totals)
    learned = (times - totals.taken * words) / np.maximum(1, times)  # what the words of a class have of it
    assert np.allclose(chances[:, :-1] @ learned + chances[:, -1], 1)


def test_class_model_without_texts_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = class_model_scores(table, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert class_model_scores(table.limit(0), F.lit(True)).count() == 0
