"""Find minimum-cost edits that make roles alternate, using iterative-deepening A* (Korf, 1985).

The search takes a segment of messages encoded as one letter per role (`s`, `u`, `a`, or any other)
and one letter per fault. Its states track how much of the pattern `(s?(ua)+)?` has been matched.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = STATES = range(5)
TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
MUST_DELETE_FAULTS = (BLANK, DUPLICATE)
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATION_COST = 1
# Minimum cost of repairing one role violation, on top of its rows' fault costs.
MIN_REPAIR_COST = min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATION_COST)
# Long segments are solved from the end, extending the suffix by this many rows at a time.
SUFFIX_ROWS = 8

# (number of rows or parts consumed, resulting state)
Node = tuple[int, int]


class Move(NamedTuple):
    label: str | int
    cost: int
    target: Node


class Route(NamedTuple):
    """A segment's minimum-cost path between two states. `via` lists its part boundary states."""

    entry: int
    exit: int
    cost: int
    via: Sequence[int] = ()


class IterativeDeepeningSearch:
    """Find the minimum-cost path from any start node to a goal, breaking ties by successor order.

    Each depth-first pass has a cost bound. When a node fails, a lower bound on its remaining cost
    is cached, so it is only revisited with a larger budget; the start node's cached value is the
    next pass's bound. Nodes on a solution path are cached with their exact cost and next move.
    Both caches are independent of the start node, so later searches reuse them. `heuristic` must
    be admissible (never overestimate).
    """

    def __init__(
        self,
        goal: Node,
        successors: Callable[[int, int], Iterator[Move]],
        heuristic: Callable[[int, int], float],
    ):
        self._moves = cache(lambda node: tuple(successors(*node)))
        self._estimate = heuristic
        self._table: dict[Node, float] = {}
        self._solved: dict[Node, Move | None] = {goal: None}

    def least(self, node: Node) -> float:
        """Return the best known lower bound on the cost from `node` to the goal."""
        if (lower_bound := self._table.get(node)) is None:
            lower_bound = self._table[node] = self._estimate(*node)
        return lower_bound

    def _descend(self, start: Node, bound: float) -> None:
        stack = [(Move("", 0, start), bound, iter(self._moves(start)))]
        while stack and (node := stack[-1][0].target) not in self._solved:
            _, budget, remaining_moves = stack[-1]
            for move in remaining_moves:
                if move.cost + self.least(move.target) <= budget:
                    stack.append(
                        (move, budget - move.cost, iter(self._moves(move.target)))
                    )
                    break
            else:
                successor_costs = [
                    move.cost + self.least(move.target) for move in self._moves(node)
                ]
                self._table[node] = min(successor_costs, default=math.inf)
                stack.pop()
        for (previous_move, budget, _), (move, _, _) in pairwise(stack):
            self._table[previous_move.target], self._solved[previous_move.target] = (
                budget,
                move,
            )

    def cost(self, start: Node) -> float:
        """Return the minimum cost from `start` to the goal, or infinity if it is unreachable."""
        while (bound := self.least(start)) < math.inf and start not in self._solved:
            self._descend(start, bound)
        return bound

    def path(self, start: Node) -> tuple[Move, ...] | None:
        if self.cost(start) == math.inf:
            return None
        path, node = [], start
        while move := self._solved[node]:
            path.append(move)
            node = move.target
        return tuple(path)


def _suffix_lower_bounds(roles: str, faults: str) -> list[int]:
    """Return a lower bound per suffix: fault costs plus one repair per non-overlapping violation.

    A violation is a row that is neither user nor assistant, or two consecutive rows with the same
    role.
    """
    costs, unpaired_role = [0], None
    for role, fault in zip(reversed(roles), reversed(faults)):
        if fault in MUST_DELETE_FAULTS:
            costs.append(DELETE_COST)
            continue
        is_violation = role not in "ua" or role == unpaired_role
        costs.append(
            TRUNCATION_COST * (fault == TRUNCATED) + MIN_REPAIR_COST * is_violation
        )
        unpaired_role = None if is_violation else role
    return list(accumulate(costs))[::-1]


def _build_edit_search(roles: str, faults: str, exit: int) -> IterativeDeepeningSearch:
    """Build the search for edits that end a segment in the `exit` state.

    An insertion is attributed to the following row, so only a segment ending in DONE can end with
    one. The heuristic underestimates more as more rows remain, and each unit of error costs another
    pass. To tighten it, progressively longer suffixes are solved first, and the error measured on
    each is added to the heuristic for the preceding rows.
    """
    num_rows = len(roles)
    lower_bounds = _suffix_lower_bounds(roles, faults)

    def successors(pos: int, state: int) -> Iterator[Move]:
        next_state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
        if pos == num_rows:
            if exit == DONE and state in (START, AFTER_ASSISTANT):
                yield Move("", 0, (pos, DONE))
            elif exit == DONE:
                yield Move("I", INSERT_COST, (pos, next_state))
            return
        yield Move("D", DELETE_COST, (pos + 1, state))
        yield Move("I", INSERT_COST, (pos, next_state))
        if faults[pos] not in MUST_DELETE_FAULTS:
            penalty = TRUNCATION_COST * (faults[pos] == TRUNCATED)
            if (state, roles[pos]) in TRANSITIONS:
                yield Move("K", penalty, (pos + 1, TRANSITIONS[state, roles[pos]]))
            yield Move("R", REROLE_COST + penalty, (pos + 1, next_state))

    def heuristic(pos: int, state: int) -> float:
        if exit <= AFTER_SYSTEM:
            return (
                math.inf
                if state > exit
                else DELETE_COST * (num_rows - pos - (exit - state))
            )
        if state <= AFTER_SYSTEM:
            # Any continuation is also valid from AFTER_ASSISTANT, at worst by deleting a system row.
            return max(
                search.least((pos, AFTER_ASSISTANT)) - DELETE_COST * (state == START), 0
            )
        return (
            lower_bounds[pos] + corrections[max(num_rows - pos - 1, 0) // SUFFIX_ROWS]
        )

    search = IterativeDeepeningSearch((num_rows, exit), successors, heuristic)
    corrections = [0]
    for pos in range(num_rows - SUFFIX_ROWS, 0, -SUFFIX_ROWS):
        cost = min(search.cost((pos, state)) for state in (AFTER_USER, AFTER_ASSISTANT))
        # A violation that spans the boundary may already have been repaired in the suffix.
        corrections.append(max(cost - lower_bounds[pos] - MIN_REPAIR_COST, 0))
    return search


@lru_cache(maxsize=4096)
def cheapest_edits(
    roles: str, faults: str, entry: int = START, exit: int = DONE
) -> tuple[Move, ...] | None:
    """Return the minimum-cost D/I/K/R edits between two states, breaking ties by ASCII order."""
    return _build_edit_search(roles, faults, exit).path((0, entry))


def _rank_routes(paths: dict[tuple[int, int], tuple[Move, ...] | None]) -> list[Route]:
    valid_paths = {
        endpoints: path for endpoints, path in paths.items() if path is not None
    }
    sorted_paths = sorted(
        valid_paths.items(), key=lambda item: [move.label for move in item[1]]
    )
    return [
        Route(
            entry,
            exit,
            sum(m.cost for m in path),
            [entry, *(m.target[1] for m in path)],
        )
        for (entry, exit), path in sorted_paths
    ]


def routes_through_rows(roles: str, faults: str, is_last: bool) -> list[Route]:
    """Return a segment's route for each feasible (entry, exit) pair, in ASCII order of the edits."""
    exits = [DONE] if is_last else STATES[:DONE]
    searches = {exit: _build_edit_search(roles, faults, exit) for exit in exits}
    paths = {(a, b): searches[b].path((0, a)) for a in STATES[:DONE] for b in exits}
    return [route._replace(via=()) for route in _rank_routes(paths)]


def find_routes_through_parts(parts: Sequence[Sequence[Route]]) -> list[Route]:
    """Find the routes through consecutive segments by running the same search over their routes.

    No edit script for a segment is a prefix of another, so the first segment in which two routes
    differ determines their ASCII order, and routes can be compared by rank instead of by edits.
    """
    min_costs = [min(route.cost for route in routes) for routes in reversed(parts)]
    lower_bounds = list(accumulate(min_costs, initial=0))[::-1]

    def successors(pos: int, state: int) -> Iterator[Move]:
        for rank, route in enumerate(parts[pos] if pos < len(parts) else ()):
            if route.entry == state:
                yield Move(rank, route.cost, (pos + 1, route.exit))

    searches = [
        IterativeDeepeningSearch(
            (len(parts), exit), successors, lambda pos, _: lower_bounds[pos]
        )
        for exit in STATES
    ]
    endpoints = {(state, state) for state in STATES}
    for routes in parts:
        endpoints = {
            (entry, route.exit)
            for entry, state in endpoints
            for route in routes
            if route.entry == state
        }
    return _rank_routes(
        {(a, b): searches[b].path((0, a)) for a, b in sorted(endpoints)}
    )
