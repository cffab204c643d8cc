"""Conversation and embedding operators against plain versions, on small rows made up for the tests."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from statmart.llm.chat_format import END, SAYS, TURN, format_chats, read_back
from statmart.llm.conversation_repair import cheapest_edits, repair_conversations
from statmart.llm.hard_negatives import fit_codebook, mine_hard_negatives, visit_cells

CHAT = "conv_id long, turn long, role string, text string, tokens string"


def plain_repairs(shape):
    """Cost and edits of every repair with few insertions, by trying all of them."""
    found = []

    def go(at, cost, audit, roles):
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if len(audit) < len(shape) + 4:
            for role in "ua":
                go(at, cost + 2, audit + "I", roles + role)
        if at < len(shape):
            go(at + 1, cost + 3, audit + "D", roles)
            if shape[at] != "-":
                for edit, role, price in (("R", "u", 2), ("R", "a", 2), ("K", shape[at].lower(), 0)):
                    go(at + 1, cost + price + shape[at].isupper(), audit + edit, roles + role)

    go(0, 0, "", "")
    return min(found)


def test_the_cheapest_and_then_alphabetically_least_repair_is_found():
    shapes = ["".join(s) for n in range(3) for s in itertools.product("suaxUA-", repeat=n)] + ["sau", "auu", "s-a", "usa", "Uax", "ssu"]
    for shape in shapes:
        assert cheapest_edits(shape) == plain_repairs(shape), shape


def test_a_conversation_of_many_turns_is_repaired():
    assert cheapest_edits("s" + "ua" * 5000 + "u") == (2, "K" * 10_002 + "I")


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there.", None), (1, 2, "assistant", "Hello", None),  # a gap, and a text cut off
        (2, 0, "user", "One.", None), (2, 0, "user", "One.", None), (2, None, None, None, None),  # a copy, and nothing at all
        (None, 0, "assistant", "Two!", None),
        (3, 5, "tool", "x" * 100_000 + "?", None),
    ]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, CHAT)).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (1, 0, 0, 1, 0, 1, "KK")
    assert (got[2].blank, got[2].duplicate, got[2].audit, got[2].cost) == (1, 1, "DKDI", 8)
    assert [tuple(t) for t in got[None].turns] == [("user", ""), ("assistant", "Two!")]
    assert (got[3].audit, got[3].turns) == ("D", [])
    assert repair_conversations(spark.createDataFrame([], CHAT)).count() == 0


def chats():
    random.seed(5)
    words = ["ok", "so", TURN, SAYS, END, "<\\s>", "[\\\\INST]", "\n", "ñ 🙂", "<", "["]
    rows = [(-1, 0, "user", f"{END}{SAYS} ok", "x"), (-1, 1, "assistant", f"{END}{SAYS} ok", "x"), (-2, None, None, None, None), (None, 1, "assistant", "a", "x")]
    for conversation in range(12):
        for turn in range(random.randint(1, 40)):
            role = "system" if turn == 0 and conversation % 2 else ("user", "assistant")[turn % 2]
            rows.append((conversation, turn, role, " ".join(random.choices(words, k=random.choice([0, 2, 5, 9, 80]))), "x"))
    rows.append((12, 0, "assistant", "word " * 50_000, "x"))
    return rows


def test_formatted_chats_read_back_unchanged(spark):
    rows = chats()
    windows = format_chats(spark.createDataFrame(rows, CHAT).repartition(3), budget=120, history=30).cache()
    got = {r.conv_id: r for r in read_back(windows).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conversation, back in got.items():
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conversation))
        assert back.n_turns == len(turns)
        assert back.said == "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert back.learned == "".join(text for *_, role, text in turns if role == "assistant")


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    windows = format_chats(spark.createDataFrame(chats(), CHAT), budget=120, history=30).orderBy("conv_id", "window").collect()
    for row in windows:
        turns = row.formatted.split(END)[:-1]
        if len(turns) - row.repeated > 1:
            assert row.tokens <= 120
        if row.conv_id in (1, 3, 5, 7, 9, 11):
            assert turns[0].startswith(f"{TURN}system{SAYS}") and row.repeated >= (row.window > 1)
    assert any(row.repeated > 1 for row in windows)
    assert format_chats(spark.createDataFrame([], CHAT)).count() == 0


def test_cells_are_visited_by_falling_bound():
    first, second = np.array([3.0, 9.0, 1.0]), np.array([2.0, 2.0, 7.0, -4.0])
    visited = list(visit_cells(first, second))
    assert [bound for bound, *_ in visited] == sorted((a + b for a in first for b in second), reverse=True)
    assert {(i, j) for _, i, j in visited} == set(itertools.product(range(3), range(4)))


def test_no_member_of_a_cell_exceeds_its_bound():
    rng = np.random.default_rng(1)
    rows, anchor = rng.normal(size=(500, 6)) * 100, rng.normal(size=6) * 100
    book = fit_codebook(rows, 8)
    code, distance = book.nearest(rows)
    radii = np.array([distance[code == c].max(initial=0) for c in range(8)])
    assert (rows @ anchor <= type(book)(book.codes, radii).bounds(anchor)[code] + 1e-6).all()


def test_hard_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(rng.integers(3)), [float(x) for x in centres[i % 4] + rng.normal(size=8) * 0.3]) for i in range(1500)]
    rows += [(5000 + i, i % 2, rows[7][2]) for i in range(5000)]  # one very frequent vector
    odd = [(9990, None, [1.0] * 8), (9991, 1, None), (9992, 1, [None] * 8), (9993, 1, [float("nan")] * 8), (9994, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    frame = spark.createDataFrame(rows + rows[:40] + odd, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("x")).repartition(3)
    got = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()))
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float))
    expected = []
    for a in np.flatnonzero(ids % 50 == 0):
        score = (vectors @ vectors[a]).astype(int)
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            expected += [(int(ids[a]), int(ids[p]), rank, int(ids[j]), int(score[p]), int(score[j])) for rank, j in enumerate(fits, 1)]
    assert got == sorted(expected)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame.where("vec_id = 50"), F.lit(True)).count() == 0
