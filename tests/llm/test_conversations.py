"""Conversation repair against all possible edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from playtrace.llm.conversation_repair import audit, cheapest_edits, repair, transcript_digests

ROLES = ["system", "user", "assistant", "tool"]
FINE, TRUNCATED, BLANK = range(3)


def all_edits(turns, most):
    """``(cost, edits)`` of every list of edits up to a cost, and what roles it leaves."""
    todo = [(0, "", "", 0)]
    while todo:
        cost, edits, roles, at = todo.pop()
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits
        fitting = "a" if roles.endswith("u") else "u"
        steps = [(2, "I", fitting, 0)]
        if at < len(turns):
            kind, fault = turns[at]
            steps.append((3, "D", "", 1))
            if fault != BLANK:
                steps += [(fault == TRUNCATED, "K", "suat"[kind], 1), (2 + (fault == TRUNCATED), "R", fitting, 1)]
        todo += [(cost + c, edits + e, roles + r, at + n) for c, e, r, n in steps if cost + c <= most]


def shortest(turns):
    """The same by working backwards: the best rest of the edits for each turn and each possible last role."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    rest = {"": (0, ""), "a": (0, ""), "u": (2, "I"), "s": (4, "II")}
    for kind, fault in reversed(turns):
        now = {}
        for last in follows:
            options = [(3 + rest[last][0], "D" + rest[last][1])]
            fitting = "a" if last == "u" else "u"
            if fault != BLANK:
                role = "suat"[kind]
                for cost, letter, new in ((0, "K", role), (2, "R", fitting)):
                    if letter == "R" or role in follows[last]:
                        options.append((cost + (fault == TRUNCATED) + rest[new][0], letter + rest[new][1]))
            now[last] = min(options)
        for _ in range(3):
            for last in follows:
                new = now["a" if last == "u" else "u"]
                now[last] = min(now[last], (2 + new[0], "I" + new[1]))
        rest = now
    return rest[""]


def coded(turns):
    return bytes(4 * kind + fault for kind, fault in turns)


def test_edits_are_the_first_of_the_cheapest():
    r = random.Random(1)
    for n in (0, 1, 2, 3) * 15:
        turns = [(r.randrange(4), r.choice([FINE, FINE, TRUNCATED, BLANK])) for _ in range(n)]
        cost, edits = cheapest_edits(coded(turns))
        assert (cost, edits) == min(all_edits(turns, cost)) == shortest(turns)


def test_long_conversations():
    r = random.Random(2)
    for n in (15, 16, 17, 33, 400, 5000):
        turns = [(r.choice([1, 2, 2, 0, 3]), r.choice([FINE] * 6 + [TRUNCATED, BLANK])) for _ in range(n)]
        assert cheapest_edits(coded(turns)) == shortest(turns)


def plain_audit(turns):
    """Audit and repaired lines of one conversation's ``(turn, role, text)`` rows in order."""
    seen, coded_turns, faults = set(), [], [0, 0, 0]
    for _, role, text in turns:
        stripped = text.strip(" \t\n\x0b\f\r")
        fault = 0 if not stripped else 1 if (role, text) in seen else 2 if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        kind = "sua".find(role[:1]) if role else 3
        coded_turns.append((kind if kind >= 0 else 3, {None: FINE, 2: TRUNCATED}.get(fault, BLANK)))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    firsts = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
    cost, edits = shortest(coded_turns)
    lines, left, after_user = [], list(turns), False
    for edit in edits:
        role, text = ("", "") if edit == "I" else left.pop(0)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if after_user else "user"
            after_user = role.startswith("u")
            lines.append(f"{role}:{text}")
    return (gaps, *faults, illegal, cost, edits), lines


def test_audit_and_repair(spark):
    r = random.Random(3)
    texts = ["Hello there.", "What?", "Go on", "", " \t\n", "Fin. \n", "é!", "no end,", "..."]
    chats = {c: [(t, r.choice(ROLES + ["user", "assistant"] * 3), r.choice(texts) if r.random() < 0.4 else f"Turn {t} of {c}.")
                 for t in sorted(r.sample(range(12), r.randrange(1, 10)))] for c in range(150)}
    chats[150] = [(None, "user", "First."), (4, "", "Odd."), (9, "assistant", "Last")]
    chats[151] = [(t, "user", f"Question {t}.") for t in range(300)]
    chats[152] = [(0, "tool", "")]
    rows = [(c, t, role, text, "clash") for c, chat in chats.items() for t, role, text in chat]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)
    audits = audit(df)
    expected = {c: plain_audit(chat) for c, chat in chats.items()}
    assert {row[0]: tuple(row[1:]) for row in audits.collect()} == {c: found for c, (found, _) in expected.items()}

    repaired = repair(df, audits)
    lines = {}
    for row in repaired.orderBy("conv_id", "place").collect():
        assert row.place == len(lines.setdefault(row.conv_id, []))
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    assert lines == {c: kept for c, (_, kept) in expected.items() if kept}
    digests = {row.conv_id: row.sha256 for row in transcript_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(kept).encode()).hexdigest() for c, kept in lines.items()}


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id string, turn int, role string, text string"
    df = spark.createDataFrame([("a", 1, None, None), ("a", 1, "user", "Yes."), ("a", 1, "user", "Yes.")], schema)
    audits = audit(df)
    assert [tuple(r) for r in audits.collect()] == [("a", 0, 1, 1, 0, 2, 8, "DKDI")]
    assert audit(df.limit(0)).count() == 0
    assert repair(df.limit(0), audit(df.limit(0))).count() == 0
