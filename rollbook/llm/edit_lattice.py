"""Edit lattice and shortest-path search for making a conversation's roles alternate.

A node is a (column, state) pair: the column is the number of rows consumed and the state is the last speaker. A *step*
lists the moves (edges) from one column to the next. Inserting a turn is a move within the same column.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

STATES = START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

# A row's code is the first letter of its role, or this value for any other role, uppercased if the row is truncated.
OTHER_ROLE = "o"
# Codes for a row that must be deleted and for the end of a conversation, which transitions back to START.
MUST_GO, END = "x", "$"

_NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_BY_STATE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}


class Move(NamedTuple):
    """A lattice edge. A node's outgoing moves have unique labels, so a sequence of labels identifies a path."""

    entry: int
    exit: int
    cost: int
    label: str


Step = Sequence[Move]
INSERT_MOVES = tuple(
    Move(state, next_state, COSTS[INSERT], INSERT)
    for state, next_state in _NEXT_STATE.items()
)


@cache
def row_step(code: str) -> Step:
    """Return the valid moves for a row with the given code."""
    if code == END:
        return Move(START, START, 0, ""), Move(ASSISTANT, START, 0, "")
    moves = [Move(state, state, COSTS[DELETE], DELETE) for state in STATES]
    if code != MUST_GO:
        penalty = TRUNCATION_COST * code.isupper()
        moves += [
            Move(state, next_state, COSTS[REROLE] + penalty, REROLE)
            for state, next_state in _NEXT_STATE.items()
        ]
        keep_transitions = [
            pair
            for pair in [*_NEXT_STATE.items(), (START, SYSTEM)]
            if _ROLE_BY_STATE[pair[1]][0] == code.lower()
        ]
        moves += [Move(*pair, COSTS[KEEP] + penalty, KEEP) for pair in keep_transitions]
    return tuple(moves)


def find_shortest_path(
    steps: Sequence[Step], entry: int, exit: int, in_column_moves: Step = ()
) -> tuple[int, str] | None:
    """Return the cost and labels of the shortest path from ``entry`` to ``exit``, or None if there is no path.

    Uses bidirectional Dijkstra and breaks ties by the lexicographically smallest label string. The search stops only
    when the two heap minimums sum to strictly more than the best cost, so all equal-cost paths are compared.
    ``in_column_moves`` are allowed in every column except the last. Nodes of equal cost are popped nearest column
    first, so a node is settled only after all zero-cost moves into it have been relaxed.
    """
    best_paths = {(0, entry): (0, "")}, {(len(steps), exit): (0, "")}
    heaps = [(0, 0, entry)], [(0, -len(steps), exit)]
    best = None
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        reverse = heaps[1][0][0] < heaps[0][0][0]
        current_paths = best_paths[reverse]
        opposite_paths = best_paths[not reverse]
        queued_cost, signed_column, state = heapq.heappop(heaps[reverse])
        cost, labels = current_paths[abs(signed_column), state]
        if queued_cost > cost:
            continue
        for node, move in _iter_neighbours(
            steps, in_column_moves, abs(signed_column), state, reverse
        ):
            path = cost + move.cost, (
                move.label + labels if reverse else labels + move.label
            )
            known_path = current_paths.get(node)
            if known_path is None or path[0] < known_path[0]:
                heapq.heappush(
                    heaps[reverse], (path[0], -node[0] if reverse else node[0], node[1])
                )
            current_paths[node] = min(path, known_path or path)
            if remainder := opposite_paths.get(node):
                full_path = path[0] + remainder[0], (
                    remainder[1] + path[1] if reverse else path[1] + remainder[1]
                )
                best = min(full_path, best or full_path)
    return best


def collapse_steps(steps: Sequence[Step], in_column_moves: Step = ()) -> list[Move]:
    """Collapse ``steps`` into a single step of a coarser lattice.

    Each move is the shortest path between a pair of states, labelled with the lexicographic rank of its label string.
    """
    moves = []
    for entry in STATES:
        paths = [
            (path[1], path[0], exit)
            for exit in STATES
            if (path := find_shortest_path(steps, entry, exit, in_column_moves))
        ]
        moves += [
            Move(entry, exit, cost, str(rank))
            for rank, (_, cost, exit) in enumerate(sorted(paths))
        ]
    return moves


def find_best_moves(
    steps: Sequence[Step], entry: int, exit: int, in_column_moves: Step = ()
) -> list[tuple[int, Move]]:
    """Return the labelled moves on the shortest path as (source column, move) pairs."""
    moves, column, state = [], 0, entry
    for label in find_shortest_path(steps, entry, exit, in_column_moves)[1]:
        node, move = next(
            edge
            for edge in _iter_neighbours(steps, in_column_moves, column, state)
            if edge[1].label == label
        )
        moves.append((column, move))
        column, state = node
    return moves


@lru_cache(maxsize=4_096)
def plan_repair(
    codes: str, entry: int = START, exit: int = START
) -> tuple[int, str, list[tuple[str, int, str]]]:
    """Return the repair cost and audit string for ``codes``, plus each output turn's edit, row index and target role.

    Conversations share a small number of distinct code strings, so most calls are cache hits.
    """
    moves = find_best_moves(list(map(row_step, codes)), entry, exit, INSERT_MOVES)
    turns = [
        (move.label, row, _ROLE_BY_STATE[move.exit])
        for row, move in moves
        if move.label != DELETE
    ]
    return (
        sum(move.cost for _, move in moves),
        "".join(move.label for _, move in moves),
        turns,
    )


def _iter_neighbours(
    steps: Sequence[Step],
    in_column_moves: Step,
    column: int,
    state: int,
    reverse: bool = False,
) -> Iterator[tuple[tuple[int, int], Move]]:
    local_moves = in_column_moves if column < len(steps) else ()
    if reverse:
        yield from (
            ((column, move.entry), move) for move in local_moves if move.exit == state
        )
        if column:
            yield from (
                ((column - 1, move.entry), move)
                for move in steps[column - 1]
                if move.exit == state
            )
    elif column < len(steps):
        yield from (
            ((column, move.exit), move) for move in local_moves if move.entry == state
        )
        yield from (
            ((column + 1, move.exit), move)
            for move in steps[column]
            if move.entry == state
        )
