"""Conversation repair against all edits. All turns are made up for the test."""

import random

from listwright.llm.conversation_repair import (
    Turn, apply_edits, cheapest_edits, repair, repair_conversations,
)


def all_repairs(turns, longest):
    """(cost, edits) of every way to repair the turns with up to ``longest`` edits."""
    open_ = [(0, "", 0, "")]
    while open_:
        cost, edits, done, roles = open_.pop()
        rest = roles.removeprefix("s")
        if done == len(turns) and len(rest) % 2 == 0 and (rest or not roles):
            yield cost, edits
        if len(edits) == longest:
            continue
        role = "ua"[len(rest) % 2]
        open_.append((cost + 2, edits + "I", done, roles + role))
        if done < len(turns):
            turn = turns[done]
            open_.append((cost + 3, edits + "D", done + 1, roles))
            if not turn.must_go:
                open_.append((cost + 2 + turn.truncated, edits + "R", done + 1, roles + role))
                if turn.initial == role or (turn.initial == "s" and not roles):
                    open_.append((cost + turn.truncated, edits + "K", done + 1, roles + turn.initial))


def test_cheapest_edits():
    rng = random.Random(1)
    for _ in range(300):
        turns = [Turn(rng.choice("suuaa x"), rng.random() < .2, rng.random() < .3)
                 for _ in range(rng.randrange(5))]
        assert cheapest_edits(turns) == min(all_repairs(turns, len(turns) + 3)), turns


def test_long_conversation_is_repaired_in_one_search():
    turns = [Turn("ua"[k % 2]) for k in range(10_001)]
    assert cheapest_edits(turns) == (2, "K" * 10_001 + "I")


def test_repair_counts_first_faults():
    turns = [("system", "Be brief."), ("user", "Hi"), ("user", "Hi"), ("assistant", " "), ("user", "Yes?")]
    got = repair([None, 3, 3, 6, 7], turns)
    # The first "Hi" is cut short, the second one repeats it.
    assert (got["gaps"], got["blank"], got["duplicate"], got["truncated"], got["illegal"]) == (2, 1, 1, 1, 1)
    assert (got["cost"], got["audit"]) == (9, "KKDDR")
    assert apply_edits(turns, "KKIDDKI") == [
        {"role": "system", "text": "Be brief."}, {"role": "user", "text": "Hi"}, {"role": "assistant", "text": ""},
        {"role": "user", "text": "Yes?"}, {"role": "assistant", "text": ""}]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 2, "assistant", "Good.", 9), (1, 1, "user", "How are you?", 9), (2, None, None, None, 9),
            (2, 5, "user", "é.", 9), (None, 1, "assistant", "Alone.", 9), (3, 1, "user", "Twice.", 9),
            (3, 1, "user", "Twice.", 9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {k: (r.blank, r.duplicate, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (0, 0, 0, 0, "KK"), 2: (1, 0, 1, 5, "DKI"), None: (0, 0, 0, 2, "IK"), 3: (0, 1, 1, 5, "KDI")}
    assert [tuple(t) for t in got[2].repaired] == [("user", "é."), ("assistant", "")]
    assert repair_conversations(turns.limit(0)).count() == 0
