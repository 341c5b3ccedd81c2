"""Repairing and rendering conversations by the cheapest legal sequence of roles.

Legal conversations are an optional system turn, then user and assistant turns in alternation,
ending with the assistant. A dynamic programme over the last role written chooses for each turn
whether to keep its role, relabel it, merge it into the turn before, or put empty turns before
it. Turns are sorted over all tasks, so a conversation may span tasks: each task sums its share
up as a small cost matrix between roles, the matrices are combined, and every task then writes
its share between fixed roles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.storage import ensure_checkpoint_dir

ROLES = ["", "system", "user", "assistant"]  # "" stands before the first turn
#: The roles that may follow each role.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0


class Step(NamedTuple):
    """How to get from one role to another over one turn: its cost, and what it writes first."""

    cost: float
    merged: bool
    inserted: tuple[int, ...]


def _insertions(start: int, end: int) -> tuple[int, ...] | None:
    """The fewest empty turns between ``start`` and a turn of role ``end``."""
    paths: list[tuple[int, ...]] = [()]
    for path in paths:
        for role in NEXT[path[-1] if path else start]:
            if role == end:
                return path
            if len(path) < 2:
                paths.append((*path, role))
    return None


def _steps(role: int) -> list[list[Step | None]]:
    """steps[last][new]: the cheapest way to write a turn labelled ``role`` (0: no known role)."""
    table: list[list[Step | None]] = [[None] * 4 for _ in range(4)]
    for last in range(4):
        for new in range(1, 4):
            relabel = RELABEL * (role != new)
            ways = [Step(MERGE + relabel, True, ())] if last == new else []
            between = _insertions(last, new)
            if between is not None:
                ways.append(Step(INSERT * len(between) + relabel, False, between))
            table[last][new] = min(ways, default=None)
    return table


STEPS = [_steps(role) for role in range(4)]
COSTS = np.array([[[s.cost if s else np.inf for s in row] for row in table] for table in STEPS])
#: Empty turns that make an ending legal, and their cost.
ENDINGS = {1: (2, 3), 2: (3,), 3: ()}
END_COST = np.array([np.inf, *[INSERT * len(ENDINGS[k]) for k in (1, 2, 3)]])


def preferences(keys: np.ndarray) -> np.ndarray:
    """A tiny cost per turn and new role, from a hash of the turn.

    It settles which of several equally cheap repairs is taken, alike for any split over tasks.
    """
    spread = np.array([1, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
    return (keys.astype(np.int64).view(np.uint64)[:, None] * spread >> np.uint64(40)) * (1e-8 / 2**24)


def through(roles: list[int], ties: np.ndarray) -> np.ndarray:
    """cost[first, last]: the cheapest way to write turns of these roles from one role to another."""
    cost = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role, tie in zip(roles, ties, strict=True):
        cost = (cost[:, :, None] + COSTS[role][None]).min(axis=1) + tie
    return cost


def decide(roles: list[int], ties: np.ndarray, first: int, last: int | None) -> list[int]:
    """The role written for each turn, from ``first`` to ``last`` (None: any legal ending)."""
    cost = np.where(np.arange(4) == first, 0.0, np.inf)
    back = []
    for role, tie in zip(roles, ties, strict=True):
        ways = cost[:, None] + COSTS[role]
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0) + tie
    state = int((cost + END_COST).argmin()) if last is None else last
    out = []
    for came in reversed(back):
        out.append(state)
        state = int(came[state])
    return out[::-1]


#: What marks turns in a rendered chat, behind any backslashes that an earlier rendering put in.
MARKS = re.compile(rf"<(\\*)\|({'|'.join([r for r in ROLES if r] + ['end'])})\|>")


def escaped(text: str) -> str:
    """``text`` with one backslash more in each mark it holds, so that it cannot pass for a turn."""
    return MARKS.sub(r"<\1\\|\2|>", text)


def render(texts: list[str], roles: list[int], first: int, written: list[int], ends: bool) -> list[tuple[str, str]]:
    """(action, rendered text) per turn; the rendered texts in a row are the whole conversation."""
    rows = []
    close, last = "<|end|>\n", first
    for k, (text, role, new) in enumerate(zip(texts, roles, written, strict=True)):
        step = STEPS[role][last][new]
        empty = "".join(f"<|{ROLES[r]}|>\n{close}" for r in step.inserted)
        start = "\n" if step.merged else (close if last else "") + empty + f"<|{ROLES[new]}|>\n"
        action = "+".join(a for a, on in (("insert", step.inserted), ("merge", step.merged), ("relabel", role != new)) if on) or "keep"
        end = close + "".join(f"<|{ROLES[r]}|>\n{close}" for r in ENDINGS[new]) if ends and k == len(texts) - 1 else ""
        rows.append((action, start + escaped(text) + end))
        last = new
    return rows


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each conversation in one task, in order."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby("conv_id", sort=False, dropna=False):
            if held and not _same(held[-1]["conv_id"].iloc[0], rows["conv_id"].iloc[0]):
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def _same(a, b) -> bool:
    return a == b or (pd.isna(a) and pd.isna(b))


def _role_numbers(roles: pd.Series) -> list[int]:
    known = {name: k for k, name in enumerate(ROLES) if name}
    return [known.get(r.strip().lower(), 0) if isinstance(r, str) else 0 for r in roles]


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair the roles of conversations and render them as chat text.

    ``turns`` needs ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored. Returns
    a row per turn: ``conv_id``, ``place`` (rising within a conversation), ``turn``, ``role`` as
    repaired, ``action`` (keep, relabel, merge, insert: empty turns before it, or several) and
    ``rendered``; a conversation's rendered texts in order of place are its chat text. Turns are
    ordered by ``turn``, null first, ties by role and text; repeated rows are turns of their
    own. Of equally cheap repairs a hash of the turns picks one. Unknown and null roles are relabelled; a null text is empty. Rows without ``conv_id``
    form one conversation. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text_key"]
    keyed = turns.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("text_key"))
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "text", F.xxhash64("turn", "role", "text_key").alias("key")
    ).checkpoint()

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        first = last = None
        for rows in _conversations(batches):
            last = rows
            first = rows if first is None else first
        if first is not None:
            ends = [first] if last is first else [first, last]
            yield pd.DataFrame(
                [(part, k, len(ends), r["conv_id"].iloc[0], through(_role_numbers(r["role"]), preferences(r["key"].to_numpy())).ravel()) for k, r in enumerate(ends)],
                columns=["part", "k", "of", "conv_id", "cost"],
            )

    # At most two rows a task.
    shares = ordered.select("conv_id", "role", "key").mapInPandas(share, "part int, k int, of int, conv_id long, cost array<double>")
    joints = boundary_roles(sorted(tuple(r) for r in shares.collect()))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        place = part << 33
        held = None
        for rows in _conversations(batches):
            if held is not None:
                yield written(held, place, joints.get((part, "first"), 0) if place == part << 33 else 0, None)
                place += len(held)
            held = rows
        if held is not None:
            yield written(held, place, joints.get((part, "first"), 0) if place == part << 33 else 0, joints.get((part, "last")))

    def written(rows: pd.DataFrame, place: int, first: int, last: int | None) -> pd.DataFrame:
        roles = _role_numbers(rows["role"])
        new = decide(roles, preferences(rows["key"].to_numpy()), first, last)
        rendered = render([t if isinstance(t, str) else "" for t in rows["text"]], roles, first, new, last is None)
        return pd.DataFrame(
            {
                "conv_id": rows["conv_id"].to_numpy(),
                "place": np.arange(place, place + len(rows)),
                "turn": rows["turn"].to_numpy(),
                "role": [ROLES[r] for r in new],
                "action": [a for a, _ in rendered],
                "rendered": [t for _, t in rendered],
            }
        )

    return ordered.mapInPandas(write, "conv_id long, place long, turn long, role string, action string, rendered string")


def boundary_roles(shares: list[tuple]) -> dict[tuple[int, str], int]:
    """The role at which each conversation that spans tasks passes from one task to the next.

    ``shares`` holds (task, k, of, conversation, cost matrix) for the first and last conversation
    of each task, sorted.
    """
    joints: dict[tuple[int, str], int] = {}
    run: list[tuple[int, np.ndarray]] = []

    def close() -> None:
        cost = np.where(np.arange(4) == 0, 0.0, np.inf)
        back = []
        for _, matrix in run:
            ways = cost[:, None] + matrix
            back.append(ways.argmin(axis=0))
            cost = ways.min(axis=0)
        state = int((cost + END_COST).argmin())
        for (part, _), came, more in reversed(list(zip(run, back, [*[True] * (len(run) - 1), False], strict=True))):
            if more:
                joints[part, "last"] = state
            state = int(came[state])
            if part != run[0][0]:
                joints[part, "first"] = state

    before = None
    for part, k, _, conversation, cost in shares:
        if run and (k > 0 or not _same(before, conversation)):
            close()
            run = []
        run.append((part, np.array(cost).reshape(4, 4)))
        before = conversation
    if run:
        close()
    return joints
