import hashlib
import heapq
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from stacks.llm import conversations, queries

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, faults = set(), []
    for turn in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        faults.append("blank" if not visible else "duplicate" if turn in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add(turn)
    return faults


def cheapest(turns, faults):
    """(cost, edits, result), by trying edits in order of cost and letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        if (at, last) in done:
            continue
        done.add((at, last))
        roles = [r for r in "ua" if r in FOLLOWS[last]]
        options = [(cost + 2, edits + "I", at, r, (*out, (NAMES[r], ""))) for r in roles]
        if at < len(turns):
            (role, text), cut = turns[at], faults[at] == "truncated"
            options.append((cost + 3, edits + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                options += [(cost + 2 + cut, edits + "R", at + 1, r, (*out, (NAMES[r], text))) for r in roles]
                if role[:1] and role[:1] in FOLLOWS[last]:
                    options.append((cost + cut, edits + "K", at + 1, role[0], (*out, turns[at])))
        for option in options:
            heapq.heappush(heap, option)


def test_repairs_equal_the_cheapest_found_by_search(spark):
    rng = random.Random(4)
    # Made-up turns with broken roles, endings and numbers.
    talks = {c: [(t, rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", "Why? ", " ", "", f"So {t}!"]))
                 for t in sorted(rng.sample(range(-2, 12), rng.randint(1, 9)))] for c in range(300)}
    talks[300] = [(t, "user", f"Turn {t}.") for t in range(3000)]
    rows = [(c, *turn, "extra") for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    audits = conversations.audit(frame)
    found = {r.conv_id: r for r in audits.collect()}
    repaired = defaultdict(list)
    for r in conversations.repair(frame, audits).collect():
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    sums = {r.conv_id: r.repaired_sha256 for r in queries.conversation_repairs(frame).collect()}
    for c, turns in talks.items():
        said = [turn[1:] for turn in turns]
        faults = faults_of(said)
        cost, edits, result = cheapest(said, faults)
        assert (found[c].cost, found[c].audit, repaired[c]) == (cost, edits, result), said
        assert [found[c].blank, found[c].duplicate, found[c].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[c].gaps == turns[-1][0] - turns[0][0] + 1 - len(turns)
        initials = [role[:1] for role, _ in said]
        assert found[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert sums[c] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()


def test_nulls_repeated_turns_and_empty_tables(spark):
    # Made-up turns: a null number comes first, and a null conversation is one of its own.
    rows = [("a", None, "user", "Hi."), ("a", 1, "assistant", "Yes."), ("a", 1, "assistant", "Yes."), ("a", 4, None, "x."),
            (None, None, "user", None), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.audit(frame).collect()}
    assert got == {"a": (2, 0, 1, 0, 2, 6, "KKDD"), None: (0, 2, 0, 0, 1, 6, "DD")}
    assert conversations.repair(frame, conversations.audit(frame)).select("role", "text").collect() == [("user", "Hi."), ("assistant", "Yes.")]
    assert {r.repaired_sha256 for r in queries.conversation_repairs(frame.where("conv_id is null")).collect()} == {hashlib.sha256(b"").hexdigest()}
    assert queries.conversation_repairs(frame.where(F.lit(False))).count() == 0
