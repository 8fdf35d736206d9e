"""The cheapest edits that give a conversation the roles ``(system? (user assistant)+)?``.

Nodes of the lattice are (rows done, role reached).  A row is kept (K), given the other role (R) or deleted (D), and an
empty row can be inserted (I) anywhere.  A search from either end settles nodes by cost; edits are compared by their
letters only among the cheapest ways.
"""

from __future__ import annotations

import re
from heapq import heappop, heappush

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
FINAL = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # what edits cost, and what a truncated row costs unless deleted

#: Codes of rows: the role's initial, ``-`` for another role, upper case if truncated (``+`` for another role), and
#: ``x`` for a row that has to go.
MUST_GO = "x"
_LEGAL = re.compile("(?:s?(?:ua)+)?")
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}

Edits = tuple[int, str]  # their cost and their letters
Table = dict[tuple[int, int], Edits]  # by the states before and after some rows


def needed(state: int) -> int:
    """The role that a new or changed row takes after ``state``."""
    return ASSISTANT if state == USER else USER


def row_code(initial: str, truncated: bool) -> str:
    code = initial if initial in ("s", "u", "a") else "-"
    return (code.upper() if code != "-" else "+") if truncated else code


def after(state: int, edit: str, code: str) -> int:
    """The state that ``edit`` of a row with this code leads to."""
    return state if edit == "D" else _KEPT[code.lower()][state] if edit == "K" else needed(state)


def _row_edits(code: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letter) of all edits of a row."""
    edits = [(s, s, DELETE, "D") for s in STATES]
    if code != MUST_GO:
        extra = TRUNCATED if code in "SUA+" else 0
        edits += [(s, needed(s), REROLE + extra, "R") for s in STATES]
        edits += [(s, to, extra, "K") for s, to in _KEPT.get(code.lower(), {}).items()]
    return edits


def _by_state(edits: list[tuple[int, int, int, str]], end: int) -> list[list[tuple[int, int, str]]]:
    return [[(e[1 - end], e[2], e[3]) for e in edits if e[end] == s] for s in STATES]


_CODES = "suaSUA-+" + MUST_GO
_INSERTS = [(s, needed(s), INSERT, "I") for s in STATES]
_FORWARD = {c: _by_state(_row_edits(c), 0) for c in _CODES}
_REVERSE = {c: _by_state(_row_edits(c), 1) for c in _CODES}
_INSERTS_FORWARD, _INSERTS_REVERSE = _by_state(_INSERTS, 0), _by_state(_INSERTS, 1)


class _Lattice:
    def __init__(self, codes: str):
        self.codes = codes

    def following(self, node: int) -> list[tuple[int, int, str]]:
        """(node, cost, letter) of the edits that start at ``node``, which is 4 * rows done + state."""
        row, state = divmod(node, 4)
        found = [(4 * row + to, cost, letter) for to, cost, letter in _INSERTS_FORWARD[state]]
        if row < len(self.codes):
            found += [(4 * row + 4 + to, cost, letter) for to, cost, letter in _FORWARD[self.codes[row]][state]]
        return found

    def preceding(self, node: int) -> list[tuple[int, int, str]]:
        """The same for the edits that lead to ``node``."""
        row, state = divmod(node, 4)
        found = [(4 * row + to, cost, letter) for to, cost, letter in _INSERTS_REVERSE[state]]
        if row:
            found += [(4 * row - 4 + to, cost, letter) for to, cost, letter in _REVERSE[self.codes[row - 1]][state]]
        return found


class _Search:
    """One of the two searches: its heap, the costs found and the nodes whose cost is final."""

    def __init__(self, starts: list[int], neighbours):
        self.neighbours = neighbours
        self.costs = dict.fromkeys(starts, 0)
        self.heap = [(0, node) for node in starts]
        self.settled: dict[int, int] = {}

    def least(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: _Search) -> float:
        """Settle the next node; the least cost of a way through it that the other search has reached."""
        cost, node = heappop(self.heap)
        self.settled[node] = cost
        met = cost + other.costs.get(node, float("inf"))
        for to, step, _ in self.neighbours(node):
            if cost + step < self.costs.get(to, float("inf")):
                self.costs[to] = cost + step
                heappush(self.heap, (cost + step, to))
        return met


def cheapest_edits(codes: str, entry: int = START, exits: tuple[int, ...] = FINAL) -> Edits | None:
    """Cost and letters of the cheapest edits from ``entry`` to one of ``exits``; of equal ones the least letters.

    None where no edits lead there.
    """
    if entry == START and exits == FINAL and _LEGAL.fullmatch(codes):
        return 0, "K" * len(codes)
    lattice = _Lattice(codes)
    forward = _Search([entry], lattice.following)
    reverse = _Search([4 * len(codes) + s for s in exits], lattice.preceding)
    best = float("inf")
    # Beyond the first meeting both go on until every node of every cheapest way is settled from one end.
    while (ahead := forward.least()) + (behind := reverse.least()) <= best and min(ahead, behind) < float("inf"):
        best = min(best, forward.settle(reverse) if ahead <= behind else reverse.settle(forward))
    if best == float("inf"):
        return None
    ends = [4 * len(codes) + s for s in exits]
    for search, starts in ((forward, [entry]), (reverse, ends)):  # one may have run out before the other began
        search.settled.update(dict.fromkeys(starts, 0))

    def crosses(cost: int, to: int) -> bool:
        return to in reverse.settled and cost + reverse.settled[to] == best

    leading = [n for n, cost in forward.settled.items()
               if crosses(cost, n) or any(crosses(cost + step, to) for to, step, _ in lattice.following(n))]
    leads = set(leading)  # nodes from which a cheapest way goes on
    while leading:
        node = leading.pop()
        for before, step, _ in lattice.preceding(node):
            if before not in leads and forward.settled.get(before, float("inf")) + step == forward.settled[node]:
                leads.add(before)
                leading.append(before)

    node, cost, letters = entry, 0, []
    while node not in ends or cost < best:
        letter, node, cost = min((letter, to, cost + step) for to, step, letter in lattice.following(node)
                                 if crosses(cost + step, to) or (to in leads and forward.settled[to] == cost + step))
        letters.append(letter)
    return cost, "".join(letters)


def edit_table(codes: str) -> Table:
    """The cheapest edits of a stretch of rows for each pair of states before and after it."""
    found = {(entry, leave): cheapest_edits(codes, entry, (leave,)) for entry in STATES for leave in STATES}
    return {states: edits for states, edits in found.items() if edits is not None}


def joined_tables(tables: list[Table]) -> Table:
    """The table of consecutive stretches, put together in pairs.

    Ways of equal cost through a stretch never continue each other, as an insertion costs more, so the least letters
    of the whole are made of the least letters of its parts.
    """
    while len(tables) > 1:
        pairs = [_joined(*tables[i:i + 2]) for i in range(0, len(tables) - 1, 2)]
        tables = pairs + tables[2 * len(pairs):]
    return tables[0]


def _joined(first: Table, second: Table) -> Table:
    joined: Table = {}
    for (entry, middle), (cost, letters) in first.items():
        for leave in STATES:
            if (middle, leave) in second:
                more, further = second[middle, leave]
                way = (cost + more, letters + further)
                joined[entry, leave] = min(way, joined.get((entry, leave), way))
    return joined
