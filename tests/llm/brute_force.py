"""Brute-force reference implementations of conversation repair and the Merkle manifest, independent of the library."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(*values: object) -> list[tuple]:
    return [(value is not None, value) for value in values]


def find_min_cost_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, audit string and output lines of the minimum-cost repair of ``(role, text, fault)`` rows.

    Searches all repairs, validating the role sequence with a regular expression.
    """

    @cache
    def search(row_idx: int, role_initials: str, consecutive_inserts: int) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return float("inf"), "", ()
        # Collapse repeated user/assistant exchanges, since their count does not affect the valid continuations.
        role_initials = re.sub("(ua)+", "ua", role_initials)
        candidates = [
            (
                (
                    0
                    if row_idx == len(rows)
                    and re.fullmatch("(s?(ua)+)?", role_initials)
                    else float("inf")
                ),
                "",
                (),
            )
        ]
        edits = [
            ("I", 2, role, "")
            for role in ("user", "assistant")
            if consecutive_inserts < 3
        ]
        if row_idx < len(rows):
            original_role, text, fault = rows[row_idx]
            edits.append(("D", 3, None, None))
            if fault in (None, "truncated"):
                edits += [
                    ("R", 2 + bool(fault), role, text) for role in ("user", "assistant")
                ]
                edits += [("K", int(bool(fault)), original_role, text)] * bool(
                    original_role
                )
        for edit, edit_cost, role, text in edits:
            cost, audit, lines = search(
                row_idx + (edit != "I"),
                role_initials + (role or "")[:1],
                (consecutive_inserts + 1) * (edit == "I"),
            )
            candidates.append(
                (
                    edit_cost + cost,
                    edit + audit,
                    (f"{role}:{text}",) * bool(role) + lines,
                )
            )
        return min(candidates)

    return search(0, "", 0)


def build_repair_reports(turns: list[tuple]) -> dict[object, tuple]:
    """Return the metrics, audit string and digest per ``conv_id`` for ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in turns:
        conversations[conv_id].append(
            (turn, *(" " if field is None else field for field in fields))
        )
    reports = {}
    for conv_id, conv_turns in conversations.items():
        rows = []
        for _, role, text in sorted(conv_turns, key=lambda row: nulls_first_key(*row)):
            non_whitespace = re.findall(r"[^\x20\x09-\x0d]", text)
            is_duplicate = any(row[:2] == (role, text) for row in rows)
            fault = (
                "blank"
                if not non_whitespace
                else (
                    "duplicate"
                    if is_duplicate
                    else None if non_whitespace[-1] in ".!?" else "truncated"
                )
            )
            rows.append((role, text, fault))
        turn_numbers = {turn for turn, _, _ in conv_turns if turn is not None}
        cost, audit, lines = find_min_cost_repair(rows)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *[
                sum(row[2] == fault for row in rows)
                for fault in ("blank", "duplicate", "truncated")
            ],
            sum(
                left[0][:1] + right[0][:1] not in ("su", "ua", "au")
                for left, right in pairwise(rows)
            ),
            cost,
            audit,
            sha256("\n".join(lines)),
        )
    return reports


def leaf_of(doc: dict) -> str:
    values = [doc.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def build_merkle_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's inclusion proof, as the left and right sibling digests at each level."""
    nodes, positions, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fan_out]),
                )
            )
        nodes = [
            sha256(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def build_merkle_proofs(docs: list[dict], fan_out: int = 8) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each document."""
    docs_by_lang = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda doc: nulls_first_key(doc.get("lang"), doc["doc_id"], leaf_of(doc)),
    ):
        docs_by_lang[doc.get("lang")].append(doc)
    subtrees = [
        build_merkle_tree(list(map(leaf_of, lang_docs)), fan_out)
        for lang_docs in docs_by_lang.values()
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (doc["doc_id"], leaf_of(doc), subroot, root, (*proof, *subroot_proof))
        for lang_docs, (subroot, proofs), subroot_proof in zip(
            docs_by_lang.values(), subtrees, subroot_proofs
        )
        for doc, proof in zip(lang_docs, proofs)
    ]
