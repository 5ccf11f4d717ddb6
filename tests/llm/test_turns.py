"""Conversation repair against trying every sequence of edits."""

import hashlib
import heapq
import itertools
import random
import re

from chatlens.llm import turns


def brute_edits(rows):
    """The cheapest edits of ``role, text, must go, broken off`` rows, by best-first search over whole sequences."""
    queue = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles[-1:], roles == "s") in seen:
            continue
        seen.add((at, roles[-1:], roles == "s"))
        steps = [("I", 2, 0, role) for role in "ua"]
        if at < len(rows):
            role, _, gone, broken = rows[at]
            steps.append(("D", 3, 1, ""))
            if not gone:
                steps += [("K", broken, 1, role[:1] or "-")] + [("R", 2 + broken, 1, new) for new in "ua"]
        for letter, price, read, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, edits + letter, at + read, roles + role))


def exhaustive_edits(symbols, inserts):
    """The same by listing all edits with up to so many inserted turns."""
    best = None
    places = range(len(symbols) + 1)
    for count in range(inserts + 1):
        for at in itertools.combinations_with_replacement(places, count):
            for choice in itertools.product("DKR", repeat=len(symbols)):
                cost, edits, state, fine = 2 * count, "", turns.EMPTY, True
                for i in places:
                    for _ in range(at.count(i)):
                        edits, state = edits + "I", turns.AFTER[turns.EXPECTED[state]]
                    if i < len(symbols):
                        done = [o for o in turns.options(symbols[i], state) if o[0] == choice[i]]
                        if not done:
                            fine = False
                            break
                        edits, cost, state = edits + done[0][0], cost + done[0][1], done[0][2]
                if fine and state in (turns.EMPTY, turns.ASSISTANT) and (best is None or (cost, edits) < best):
                    best = (cost, edits)
    return best


def test_cheapest_edits_equal_listing_all():
    rng = random.Random(3)
    for _ in range(150):
        symbols = [rng.choice("suaoxSUAO") for _ in range(rng.randrange(5))]
        runs = [(symbol, len(list(same))) for symbol, same in itertools.groupby(symbols)]
        assert turns.cheapest_edits(runs) == exhaustive_edits(symbols, 5)


def test_long_runs_equal_single_rows():
    for symbol in "suaoxSUAO":
        for length in (37, 1000):
            whole, single = turns.cheapest_edits([("u", 1), (symbol, length)]), turns.cheapest_edits([("u", 1)] + [(symbol, 1)] * length)
            assert whole == single


def brute_repair(rows):
    """Faults and repair of one conversation's ``turn, role, text`` rows."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    faults, seen, marked = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = brute_edits(marked)
    lines, left, state = [], iter(marked), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[:2]
        if edit != "D":
            state = role[0] if edit == "K" else "a" if state == "u" else "u"
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
    numbers = {r[0] for r in rows if r[0] is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_equals_brute_force(spark):
    rng = random.Random(8)
    talks = {}  # made-up conversations, most of them broken
    for number in range(120):
        size = rng.randrange(1, 9)
        numbers = rng.sample([None, *range(12)], size)
        talks[number] = [(turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                          rng.choice(["Yes.", "No!", "Why? \n", "I was", "", " \t", None, f"Line {rng.random()}.", f"Made {rng.random()}"]))
                         for turn in numbers]
    talks[200] = [(i, "user" if i % 3 else "assistant", f"Text {i % 40}" + "." * (i % 2)) for i in range(500)]
    rows = [(number, turn, role, text, 1) for number, talk in talks.items() for turn, role, text in talk]
    rng.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, audit int"
    table = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", 1)], schema).repartition(5)
    found = turns.repair(table, spark.range(300).withColumnRenamed("id", "conv_id")).collect()
    assert len(found) == 300
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for row in found:
        assert tuple(row)[1:] == (brute_repair(talks[row.conv_id]) if row.conv_id in talks else nothing), talks.get(row.conv_id)


def test_no_conversations(spark):
    assert turns.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
