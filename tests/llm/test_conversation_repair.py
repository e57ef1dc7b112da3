"""Repairs against all edit sequences tried one by one. The conversations are made up for the tests."""

import random
import re
from functools import lru_cache

from marquee.llm.conversation_repair import best_repair, repair_conversations, simple_cost


@lru_cache(maxsize=None)
def plain_repair(turns, faults):
    """Least cost and first audit over every sequence of edits, by the grammar's states: start, after s, after u, after a."""

    @lru_cache(maxsize=None)
    def rest(i, last, in_a_row):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        options = []
        if i < len(turns):
            options.append((2, "D", i + 1, last))
            if faults[i] not in "bd":
                late = 5 * (faults[i] == "t")
                fits = {"": "us", "s": "u", "u": "a", "a": "u"}[last]
                if turns[i] in fits:
                    options.append((late, "K", i + 1, turns[i]))
                options += [(1 + late, "R", i + 1, x) for x in fits if x in "ua" and x != turns[i]]
        if in_a_row < 3:
            options.append((5, "I", i, "a" if last == "u" else "u"))
        for cost, edit, after, role in options:
            more = rest(after, role, in_a_row + 1 if edit == "I" else 0)
            found.append((cost + more[0], edit + more[1]))
        return min(found, default=(10**6, ""))

    return rest(0, "", 0)


def test_repairs_equal_all_edits_tried():
    chance = random.Random(5)
    for _ in range(4000):
        n = chance.randrange(11)
        turns = "".join(chance.choice("uuuuaaaas-") for _ in range(n))
        faults = "".join(chance.choice("      bdt") for _ in range(n))
        assert best_repair(turns, faults) == plain_repair(turns, faults), (turns, faults)
        assert simple_cost(turns, faults) >= plain_repair(turns, faults)[0]


def test_long_conversation():
    chance = random.Random(6)
    turns = "s" + "".join("ua"[i % 2] if chance.random() < 0.9 else "u" for i in range(800))
    faults = "".join(chance.choice(" " * 30 + "bdt") for _ in turns)
    cost, audit = best_repair(turns, faults)
    assert (cost, audit) == plain_long(turns, faults)


def plain_long(turns, faults):
    """As ``plain_repair`` for many turns: costs from the end first, then the first edit that keeps to them."""
    fits = {"": "us", "s": "u", "u": "a", "a": "u"}
    costs = {(len(turns), last): {"": 0, "a": 0, "u": 5, "s": 10}[last] for last in fits}

    def options(i, last):
        found = [(5, "I", i, "a" if last == "u" else "u")]
        if i < len(turns):
            found.append((2, "D", i + 1, last))
            if faults[i] not in "bd":
                late = 5 * (faults[i] == "t")
                found += [(late, "K", i + 1, x) for x in fits[last] if x == turns[i]]
                found += [(1 + late, "R", i + 1, x) for x in fits[last] if x in "ua" and x != turns[i]]
        return found

    for i in range(len(turns) - 1, -1, -1):
        here = {last: min(c + costs[j, x] for c, e, j, x in options(i, last) if e != "I") for last in fits}
        for _ in range(3):
            here = {last: min(here[last], 5 + here["a" if last == "u" else "u"]) for last in fits}
        costs |= {(i, last): cost for last, cost in here.items()}
    audit, i, last = "", 0, ""
    while i < len(turns) or last not in ("", "a"):
        # Among edits of equal total cost the first in ASCII.
        _, edit, i, last = min((o for o in options(i, last) if o[0] + costs[o[2], o[3]] == costs[i, last]), key=lambda o: o[1])
        audit += edit
    return costs[0, ""], audit


def test_conversations_of_a_table(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there!"), (1, 2, "assistant", "Hi."),
        (2, 4, "user", "Why?"), (2, 6, "user", "Why?"), (2, 7, "assistant", "Because"), (2, 9, "assistant", " \t"),
        (3, None, "user", "Second."), (3, None, None, None), (3, 1, "assistant", "Third. \n"),
        (None, 2, "assistant", "alone"),
        (4, 1, "user", "One?"), (4, 1, "user", "One?"), (4, 2, "user", "Two."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 8, "DDDD"),
        3: (0, 1, 0, 0, 1, 2, "DKK"),
        None: (0, 0, 0, 1, 0, 2, "D"),
        4: (0, 0, 1, 0, 2, 3, "KDR"),
    }
    assert [tuple(t) for t in found[4].repaired] == [("user", "One?"), ("assistant", "Two.")]
    assert all(re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.repaired)) for r in found.values())
    assert repair_conversations(turns.limit(0)).count() == 0
