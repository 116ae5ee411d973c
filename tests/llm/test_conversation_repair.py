"""Conversation repair against a brute-force version that tries all edits, with one chunk and with many."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shoplytics.llm import conversation_repair
from shoplytics.llm.conversation_repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, chunk string"   # a clashing extra name


def faults_of(rows: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], faults: list[str | None]) -> tuple[int, str, str]:
    """Cost, letters and result of the best edits, comparing whole strings of letters."""
    start = (0, "", "")
    best = {"": start}   # role initials so far, told apart only as far as they matter

    def key(initials: str) -> str | None:
        if not re.fullmatch(r"s?(ua)*u?", initials):
            return None
        return initials if initials in ("", "s") else initials[-1]

    def put(into: dict, initials: str, way: tuple) -> None:
        if (name := key(initials)) is not None and (name not in into or way < into[name]):
            into[name] = way

    def inserted(ways: dict) -> dict:
        for _ in range(4):
            for name, (cost, letters, text) in list(ways.items()):
                for role in ("user", "assistant"):
                    put(ways, {"a": "ua"}.get(name, name) + role[0], (cost + 5, letters + "I", text + f"\n{role}:"))
        return ways

    for (_, role, text), fault in zip(rows, faults):
        after: dict = {}
        for name, (cost, letters, out) in inserted(best).items():
            before = {"a": "ua"}.get(name, name)
            put(after, before, (cost + 2, letters + "D", out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                put(after, before + role[:1], (cost + more, letters + "K", out + f"\n{role}:{text}"))
                for new in ("user", "assistant"):
                    put(after, before + new[0], (cost + 1 + more, letters + "R", out + f"\n{new}:{text}"))
        best = after
    cost, letters, out = min(way for name, way in inserted(best).items() if name in ("", "a"))
    return cost, letters, out[1:]


@pytest.mark.parametrize("size", [1024, 3])
def test_repairs_match_brute_force(spark, monkeypatch, size):
    """Made-up turns: blank, cut off, repeated, without turn number, and with roles that no conversation may hold."""
    monkeypatch.setattr(conversation_repair, "CHUNK_TURNS", size)
    rng, rows = random.Random(8), []
    for conv in range(60):
        usual = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randint(0, 9)
        for turn, role in enumerate(usual):
            if rng.random() < 0.3:
                role = rng.choice(["user", "assistant", "system", "tool", None, ""])
            text = rng.choice([None, "", " \n", "no end", "Why?"]) if rng.random() < 0.3 else f"Turn {rng.randint(0, 30)}."
            rows += [(conv, None if rng.random() < 0.1 else turn * 2 + (1 << 60), role, text, "x")] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    by_conv: dict = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        faults, known = faults_of(turns), {t for t, _, _ in turns if t is not None}
        cost, letters, text = cheapest(turns, faults)
        illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(got[conv]) == (conv, max(known) - min(known) + 1 - len(known) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                                    illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
