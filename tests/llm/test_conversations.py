"""Repaired conversations against a search through all edits, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

from sootline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, content string"


def all_edits(turns):
    """The cheapest edits and their letters, by trying every sequence of them."""
    allowed = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": ""}}
    allowed[""] = {"u": "u"}

    @cache
    def best(i, state, begun, inserted):
        options = [(0, "")] if i == len(turns) and (state == "" or not begun) else []
        follow = {"s": "s", "u": "u"} if not begun else allowed[state]
        if inserted < 3:
            for role in set(follow) - {"s"}:
                cost, rest = best(i, follow[role], True, inserted + 1)
                options.append((cost + 2, "I" + rest))
        if i < len(turns):
            role, cut, gone = turns[i]
            cost, rest = best(i + 1, state, begun, 0)
            options.append((cost + 3, "D" + rest))
            for new in follow if not gone else ():
                if new == role or new != "s":
                    cost, rest = best(i + 1, follow[new], True, 0)
                    options.append((cost + cut + 2 * (new != role), ("K" if new == role else "R") + rest))
        return min(options, default=(10**9, ""))

    return best(0, "", False, 0)


def test_edits_equal_those_of_a_full_search():
    pick = random.Random(5)
    for _ in range(400):
        turns = tuple((pick.choice("uuaas."), pick.randint(0, 1), pick.random() < 0.15) for _ in range(pick.randint(0, 9)))
        codes = bytes(conversations.GONE if gone else conversations.TURNS.index((role, cut)) for role, cut, gone in turns)
        assert conversations.cheapest_edits(codes) == all_edits(turns)


def test_long_conversations_keep_few_costs():
    cost, audit = conversations.cheapest_edits(bytes([0, 2]) * 200_000 + bytes([0]))
    assert (cost, len(audit), set(audit[:-2])) == (2, 400_002, {"K"}) and conversations.costs_before.cache_info().currsize < 5000


def test_reports_and_repaired_turns(spark):
    pick = random.Random(9)
    stock = ["Yes.", "No", "Why?  ", "", " \t", "ok!\n", "a b. c", None, "é…"]
    rows = [(c, pick.choice([None, *range(12)]), pick.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""]), pick.choice(stock) if pick.random() < 0.5 else f"text {pick.random()}.", "x") for c in range(40) for _ in range(pick.randint(1, 14))]
    rows += [(None, 1, "user", "lost.", None), (90, 2, "user", "alone", None), (91, 1, "user", " ", None)]
    report, repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    said = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        said[r.conv_id].append((r.role, r.text))
    reports = {r.conv_id: r for r in report.collect()}
    assert reports.keys() == {r[0] for r in rows} - {None} and said.keys() <= reports.keys()
    texts = defaultdict(set)
    for c, _, _, text, _ in rows:
        texts[c].add(text or "")
    for c, r in reports.items():
        own = [x for x in rows if x[0] == c]
        turns = sorted(x[1] for x in own if x[1] is not None)
        assert r.gaps == (turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0)
        blank = [x for x in own if not re.search(r"[^\x20\x09-\x0D]", x[3] or "")]
        full = [(x[2] or "", x[3]) for x in own if x not in blank]
        cut = [x for x in set(full) if x[1].rstrip(" \t\n\x0b\f\r")[-1] not in ".!?"]
        assert (r.blank, r.duplicate, r.truncated) == (len(blank), len(full) - len(set(full)), len(cut))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in said[c])) and len(r.audit.replace("I", "")) == len(own)
        assert len(said[c]) == len(r.audit.replace("D", "")) and sum(t == "" for _, t in said[c]) == r.audit.count("I")
        assert {t for _, t in said[c]} <= texts[c] | {""}
        assert r.cost >= 3 * r.audit.count("D") + 2 * r.audit.count("I") + 2 * r.audit.count("R")
    hashes = {r.conv_id: r.sha256 for r in conversations.transcript_hashes(repaired).collect()}
    assert hashes == {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for c, t in said.items() if t}


def test_no_conversations(spark):
    report, repaired = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversations.transcript_hashes(repaired).count() == 0
