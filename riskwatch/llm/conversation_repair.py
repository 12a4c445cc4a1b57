"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user's turn and the assistant's. Turns that are blank or repeat
an earlier one must go. The cheapest edits are found by depth-first
branch-and-bound over the turns in order: a turn is deleted, kept or given
another role, and empty turns may be put in between.

Repairs are tried in the order of their audits (the initials of their edits),
so of equally cheap ones the first found has the least audit. Three things cut
the search short:

* a lower bound of what the turns still to come cost, which leaves out that a
  conversation must end with the assistant;
* the incumbent, at first the cost of a repair that takes this bound and adds
  the closing turns;
* for each turn and state of the conversation, the least cost at which it was
  reached; what comes later without being cheaper is worse.

With these, the work grows with the number of turns. A conversation is repaired
as a whole, so its turns must fit into one task.

Turns without a number come first, and equal ones are ordered by role and text.
A null role or text counts as one space, which is no role and blank. Rows whose
conversation's id is null make up one conversation. Repeated rows are repeated
turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER, ASSISTANT = "user", "assistant"
SPACE = " \t\n\r\x0b\x0c"
DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
#: What a turn of an undeleted, cut-off text costs besides.
CUT_OFF = 1
#: States of a repaired conversation: nothing yet, or by whom the last turn was.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
#: The role that a new turn has in each state, and the state after it.
NEXT = {EMPTY: (USER, ASKED), SYSTEM: (USER, ASKED), ASKED: (ASSISTANT, ANSWERED), ANSWERED: (USER, ASKED)}
#: What closes a conversation in each state.
CLOSING = {EMPTY: 0, SYSTEM: 2 * COST[INSERT], ASKED: COST[INSERT], ANSWERED: 0}
SOUND_PAIRS = {"su", "ua", "au"}


def faults(turns: Iterable[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): ``blank``, ``duplicate``, ``truncated`` or none."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].strip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def _edits(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """The edits (initial, cost, state afterwards) that a turn allows in a state, in the order of their initials."""
    edits = [(DELETE, COST[DELETE], state)]
    if fault in ("blank", "duplicate"):
        return edits
    role, after = NEXT[state]
    more = CUT_OFF if fault else 0
    if initial == role[0]:
        edits.append((KEEP, more, after))
    elif initial == "s" and state == EMPTY:
        edits.append((KEEP, more, SYSTEM))
    return [*edits, (RENAME, COST[RENAME] + more, after)]


def lower_bounds(initials: Sequence[str], found: Sequence[str]) -> list[list[int]]:
    """What the turns from each one on cost at least in each state, wherever the conversation may end."""
    bounds = [[0] * 4]
    for initial, fault in zip(reversed(initials), reversed(found), strict=True):
        later = bounds[-1]
        own = [min(cost + later[after] for _, cost, after in _edits(initial, fault, state)) for state in range(4)]
        # a turn put in before this one; two of them lead back to the same speaker
        for _ in range(2):
            own = [min(own[state], COST[INSERT] + own[NEXT[state][1]]) for state in range(4)]
        bounds.append(own)
    return bounds[::-1]


def _closed_bound(initials: Sequence[str], found: Sequence[str], bounds: list[list[int]]) -> int:
    """The cost of one repair: it follows the bound and closes what is left open."""
    at, state, cost = 0, EMPTY, 0
    while at < len(initials):
        due = bounds[at][state]
        step = next(((paid, after) for _, paid, after in _edits(initials[at], found[at], state) if paid + bounds[at + 1][after] == due), None)
        if step:
            at += 1
        else:
            step = COST[INSERT], NEXT[state][1]
        cost, state = cost + step[0], step[1]
    return cost + CLOSING[state]


def cheapest_edits(initials: Sequence[str], found: Sequence[str]) -> tuple[int, str]:
    """The least cost of repairing turns of these role initials and faults, and the least audit at that cost."""
    bounds = lower_bounds(initials, found)
    most, best = _closed_bound(initials, found, bounds), None
    reached: dict[tuple[int, int], int] = {}
    stack: list[tuple[int, int, int, tuple | None]] = [(0, EMPTY, 0, None)]  # turns done, state, cost, edits
    while stack:
        at, state, cost, path = stack.pop()
        if cost + bounds[at][state] > most or cost >= reached.get((at, state), cost + 1):
            continue
        reached[at, state] = cost
        if at == len(initials) and state in (EMPTY, ANSWERED):
            best, most = path, cost - 1  # only a cheaper one can replace it
            continue
        edits = [(INSERT, COST[INSERT], NEXT[state][1], at)]
        if at < len(initials):
            edits += [(edit, paid, after, at + 1) for edit, paid, after in _edits(initials[at], found[at], state)]
        for edit, paid, after, then in sorted(edits, reverse=True):  # the least initial is taken up first
            stack.append((then, after, cost + paid, (path, edit)))
    audit = []
    while best:
        best, edit = best
        audit.append(edit)
    return most + 1, "".join(reversed(audit))


def repaired(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    rest, done, state = iter(turns), [], EMPTY
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit == KEEP and role[:1] == "s":
            state = SYSTEM
        else:
            new, state = NEXT[state]
            role = role if edit == KEEP else new
        done.append((role, text))
    return done


def repair(turns: Sequence[tuple[str, str]]) -> dict:
    """A conversation's faults, cheapest edits and repaired turns."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    return {**{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost, "audit": audit, "turns": [{"role": role, "text": text} for role, text in repaired(turns, audit)]}


REPAIR = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
          "turns: array<struct<role: string, text: string>>>")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``conversations`` (conv_id, turn, role, text).

    ``gaps`` (turn numbers missing between the first and the last), how many
    turns are ``blank``, ``duplicate`` and ``truncated``, how many neighbours
    are in an ``illegal`` order, the ``cost`` and ``audit`` of the cheapest
    repair, and the ``turns`` after it.
    """

    @F.arrow_udf(REPAIR)
    def repairs(turns: pa.Array) -> pa.Array:
        found = []
        for at in range(len(turns)):  # one conversation's texts at a time
            found.append(repair([(turn["role"], turn["text"]) for turn in turns[at].as_py()]))
        return pa.array(found, pa.struct([
            *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))

    turn = F.struct("turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    gathered = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"))
    numbers = F.size(F.array_distinct(F.filter("turns.turn", lambda x: x.isNotNull())))
    return gathered.select("conv_id", (F.col("span") - numbers).cast("long").alias("gaps"),
                           repairs.asNondeterministic()("turns").alias("repair")).select("conv_id", "gaps", "repair.*")
