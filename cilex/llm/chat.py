"""Chat formatting with the cheapest repair of a conversation's roles.

A conversation may open with one system turn; then user and assistant alternate,
beginning with the user.  Where the roles of a conversation break this rule,
turns can be merged with the one before, given another role, or preceded by an
empty turn.  Each repair has a cost, and dynamic programming over the automaton
of legal turns picks the repairs with the smallest sum.

Long conversations are repaired in parts of ``PART`` turns.  What a part costs
for each state before and after it is a small matrix; the matrices of a
conversation give the states at the borders of its parts, and each part is then
repaired on its own.  The repairs cost as little as those of the whole would.

Defined results for odd input: turns without a conversation id are left out;
turns without a number come last; a null text is empty; markers of the format
inside a text are escaped, so no text can pose as a turn; roles in other letter
case count as they are meant, and unknown or null roles take any legal role;
repeated rows are turns of their own, merged like others of one role.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
PART = 16_384
MERGE, RELABEL, INSERT, NAME_UNKNOWN = 1.0, 2.0, 3.0, 0.5

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: (_SYSTEM, _USER), _SYSTEM: (_USER,), _USER: (_ASSISTANT,), _ASSISTANT: (_USER,)}
_LETTERS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT, "?": None}


def _moves(role: int | None) -> dict[tuple[int, int], tuple[float, str, tuple[int, ...]]]:
    """The cheapest way for a turn of ``role`` to lead from one state to another.

    A way has its cost, ``merge`` or ``turn``, and the roles of empty turns before it.
    """
    best: dict[tuple[int, int], tuple[float, str, tuple[int, ...]]] = {}

    def offer(state: int, after: int, *way) -> None:
        if (state, after) not in best or way[0] < best[state, after][0]:
            best[state, after] = way

    for state in _NEXT:
        if state and role in (state, None):
            offer(state, state, MERGE + NAME_UNKNOWN * (role is None), "merge", ())
        for empty in ((), *((e,) for e in _NEXT[state])):
            for after in _NEXT[empty[-1] if empty else state]:
                change = NAME_UNKNOWN if role is None else RELABEL * (after != role)
                offer(state, after, change + INSERT * len(empty), "turn", empty)
    return best


_WAYS = {letter: _moves(role) for letter, role in _LETTERS.items()}


@lru_cache(maxsize=10_000)
def part_costs(roles: str) -> tuple[float, ...]:
    """Smallest cost of a part, given as role letters, for each state before and after it."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for letter in roles:
        step = np.full((4, 4), np.inf)
        for (a, b), way in _WAYS[letter].items():
            step[a, b] = way[0]
        total = (total[:, :, None] + step[None]).min(axis=1)
    return tuple(total.ravel())


def border_states(costs: list[np.ndarray]) -> list[int]:
    """The states before, between and after the parts on the cheapest path."""
    reached, back = np.array([0.0, np.inf, np.inf, np.inf]), []
    for cost in costs:
        paths = reached[:, None] + np.asarray(cost).reshape(4, 4)
        back.append(paths.argmin(axis=0))
        reached = paths.min(axis=0)
    # A conversation must have a user turn; one of a system turn only gets an empty one.
    state = int((reached + [INSERT * 2, INSERT, 0, 0]).argmin())
    states = [state]
    for choice in reversed(back):
        state = int(choice[state])
        states.append(state)
    return states[::-1]


@lru_cache(maxsize=10_000)
def repairs(roles: str, before: int, after: int) -> tuple[tuple[int, str, tuple[int, ...]], ...]:
    """For each turn of a part: its state afterwards, ``merge`` or ``turn``, and empty turns before it."""
    reached, back = {before: 0.0}, []
    for letter in roles:
        best: dict[int, tuple[float, int]] = {}
        for (a, b), way in _WAYS[letter].items():
            if a in reached and (b not in best or reached[a] + way[0] < best[b][0]):
                best[b] = (reached[a] + way[0], a)
        back.append(best)
        reached = {b: cost for b, (cost, _) in best.items()}
    out, state = [], after
    for letter, best in zip(reversed(roles), reversed(back)):
        previous = best[state][1]
        _, kind, empty = _WAYS[letter][previous, state]
        out.append((state, kind, empty))
        state = previous
    return tuple(reversed(out))


def render(roles: str, texts: list[str], before: int, after: int, last: bool) -> tuple[str, int, int, int]:
    """The formatted part and its numbers of merged, relabelled and inserted turns."""
    out, merged, relabelled, inserted, state = [], 0, 0, 0, before

    def turn(role: int, text: str) -> None:
        out.append(("<|end|>\n" if state != _START else "") + f"<|{ROLES[role - 1]}|>\n{text}")

    for letter, text, (role, kind, empty) in zip(roles, texts, repairs(roles, before, after)):
        for e in empty:
            turn(e, "")
            state = e
            inserted += 1
        if kind == "merge":
            out.append("\n" + text)
            merged += 1
        else:
            turn(role, text)
            relabelled += _LETTERS[letter] != role
        state = role
    if last and state == _SYSTEM:
        turn(_USER, "")
        inserted += 1
    return "".join(out) + "<|end|>\n" * last, merged, relabelled, inserted


def _escaped(text: str) -> str:
    """A text that can't hold a marker of the format; replacing ``<||`` by ``<|`` gives it back."""
    return text.replace("<|", "<||")


def format_conversations(turns: DataFrame, part: int = PART) -> DataFrame:
    """Repaired and formatted conversations of ``turns`` (``conv_id, turn, role, text``).

    Returns one row per conversation and part of it: ``conv_id, part, parts,
    n_turns, n_merged, n_relabelled, n_inserted, text``.  The texts of a
    conversation's parts follow each other without a gap.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1))
    role = F.lower(F.trim(F.coalesce("role", F.lit(""))))
    letter = F.when(role.isin(*ROLES), F.substring(role, 1, 1)).otherwise("?")
    kind = dict(turns.dtypes)["conv_id"]
    # Turns without a number join the last part, or the parts after it if they fill more than one.
    known = turns.where(F.col("conv_id").isNotNull())
    ends = known.groupBy("conv_id").agg(
        F.floor(F.coalesce(F.max(F.col("turn").cast("long")), F.lit(0)) / part).alias("last"),
        F.greatest(F.ceil(F.count_if(F.col("turn").isNull()) / part), F.lit(1)).alias("more"))
    place = F.when(F.col("turn").isNotNull(), F.floor(number / part)).otherwise(
        F.col("last") + F.pmod(F.xxhash64("text"), F.col("more")))
    parts = (known.select("conv_id", "turn", "role", "text").join(ends, "conv_id")
             .select("conv_id", place.alias("at"),
                     F.struct(number.alias("turn"), letter.alias("role"),
                              F.coalesce("text", F.lit("")).alias("text")).alias("said"))
             .groupBy("conv_id", "at").agg(F.array_sort(F.collect_list("said")).alias("said"))
             .select("conv_id", "at", F.array_join("said.role", "").alias("roles"), F.col("said.text").alias("texts")))

    def costs(batches):
        for rows in batches:
            yield rows.assign(cost=[list(part_costs(r)) for r in rows["roles"]])[["conv_id", "at", "cost"]]

    def borders(batches):
        for rows in batches:
            states = [border_states([p["cost"] for p in conversation]) for conversation in rows["parts"]]
            yield pd.DataFrame({
                "conv_id": rows["conv_id"].repeat([len(s) - 1 for s in states]),
                "at": [p["at"] for conversation in rows["parts"] for p in conversation],
                "part": [i for s in states for i in range(len(s) - 1)],
                "parts": [len(s) - 1 for s in states for _ in s[1:]],
                "before": [b for s in states for b in s[:-1]], "after": [a for s in states for a in s[1:]]})

    planned = (parts.select("conv_id", "at", "roles").mapInPandas(costs, f"conv_id {kind}, at long, cost array<double>")
               .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "cost"))).alias("parts"))
               .mapInPandas(borders, f"conv_id {kind}, at long, part int, parts int, before int, after int"))

    def write(batches):
        for rows in batches:
            done = [render(r, [_escaped(x) for x in t], b, a, p == n - 1) for r, t, b, a, p, n in
                    zip(rows["roles"], rows["texts"], rows["before"], rows["after"], rows["part"], rows["parts"])]
            out = pd.DataFrame(done, columns=["text", "n_merged", "n_relabelled", "n_inserted"], index=rows.index)
            yield pd.concat([rows[["conv_id", "part", "parts"]], rows["roles"].str.len().rename("n_turns"), out], axis=1)[
                ["conv_id", "part", "parts", "n_turns", "n_merged", "n_relabelled", "n_inserted", "text"]]

    return parts.join(planned, ["conv_id", "at"]).mapInPandas(
        write, f"conv_id {kind}, part int, parts int, n_turns int, n_merged int, n_relabelled int, n_inserted int, text string")
