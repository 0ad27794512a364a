"""Audits equal the best of all possible edits; repaired conversations follow them. All turns are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np

from devicelens.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn int, role string, text string, audit int"
SPACE = " \t\n\x0b\x0c\r"


def best_of_all(symbols):
    """Try every edit of every turn with up to two inserts before each and at the end."""
    options = []
    for role, fault in symbols:
        ways = [(3, "D", "")]
        if fault < 2:
            ways += [(fault, "K", role), (2 + fault, "R", "u"), (2 + fault, "R", "a")]
        options += [[(2 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")], ways]
    options.append(options[0] if options else [(0, "", "")])
    return min((sum(w[0] for w in way), "".join(w[1] for w in way)) for way in product(*options)
               if SOUND.fullmatch("".join(w[2] for w in way)))


def encoded(symbols):
    return np.array([4 * "sua?".index(role) + fault for role, fault in symbols], np.uint8)


def test_audits_are_the_best_of_all_edits():
    rng, grammar = Random(1), repair.Grammar()
    cases = [[(rng.choice("sua?"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(4))] for _ in range(150)]
    cases = [c for c in cases if c]
    packed = grammar.compress([encoded(c) for c in cases])
    assert grammar.rules
    assert [grammar.cheapest(p) for p in packed] == [best_of_all(c) for c in cases]


def test_rules_and_ropes_change_nothing_in_long_conversations(monkeypatch):
    rng = Random(2)
    long = [[(rng.choice("uauas?"), rng.choice([0] * 9 + [1, 2, 3])) for _ in range(n)] for n in (1, 300, 2000)]
    long += [[("u", 0)] * 777, [("u", 0), ("a", 0)] * 3000]
    plain = [repair.Grammar().cheapest(encoded(c).astype(int)) for c in long]
    monkeypatch.setattr(repair, "LONGEST_TEXT", 5)
    grammar = repair.Grammar()
    packed = grammar.compress([encoded(c) for c in long])
    assert [grammar.cheapest(p) for p in packed] == plain
    assert len(packed[-1]) < 20 and len(packed[-2]) < 20
    assert grammar.compress([]) == []


def expected(rows):
    """Audit and repaired turns of one conversation's rows, in plain Python."""
    blank_text = lambda text: not (text or "").strip(SPACE)
    seen, symbols, counts = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        fault = 3 if blank_text(text) else 2 if (role, text) in seen else int(text.rstrip(SPACE)[-1] not in ".!?")
        seen.add((role, text))
        counts[fault] += 1
        symbols.append((role[0] if role and role[0] in "sua" else "?", fault))
    roles = "".join(r for r, _ in symbols)
    illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, counts[3], counts[2], counts[1], illegal, *best_of_all(symbols)


CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello. ")],
    2: [(None, "user", "first?"), (3, "user", "Second?"), (7, "user", "Second?")],
    3: [(0, "user", "a."), (0, "user", "a."), (0, "user", "a."), (1, "assistant", "b")],
    4: [(5, None, None), (5, None, " \n"), (6, "tool", "x.")],
    5: [(None, "", ""), (None, "robot", "Yes.")],
    -6: [(2, "assistant", "é" * 20_000), (4, "assistant", "Done.")],
}


def table(spark, conversations=CONVERSATIONS):
    return spark.createDataFrame([(c, *row, 1) for c, rows in conversations.items() for row in rows], TURNS).repartition(4)


def test_odd_conversations(spark):
    audits = repair.audit_conversations(table(spark))
    assert audits.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {c: expected(rows) for c, rows in CONVERSATIONS.items()}


def test_repaired_turns_and_their_digests(spark):
    turns = table(spark)
    audits = repair.audit_conversations(turns).checkpoint()
    repaired = {c: [] for c in CONVERSATIONS}
    for row in sorted(tuple(r) for r in repair.repair_conversations(turns, audits).collect()):
        repaired[row[0]].append(f"{row[2]}:{row[3]}")
    assert repaired[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello. "]
    assert repaired[3] == ["user:a.", "assistant:b"] and repaired[2][0] == "user:first?"
    assert all(SOUND.fullmatch("".join(line[0] for line in lines)) for lines in repaired.values())
    digests = {r[0]: r[1] for r in repair.repaired_digests(turns, audits).collect()}
    assert digests == {c: sha256("\n".join(lines).encode()).hexdigest() for c, lines in repaired.items()}


def test_no_conversations(spark):
    none = table(spark).limit(0)
    audits = repair.audit_conversations(none)
    assert audits.count() == repair.repair_conversations(none, audits).count() == repair.repaired_digests(none, audits).count() == 0
