"""Use the context of a license name to filter out incidental mentions and parse multi-license SPDX declarations."""

from __future__ import annotations

import re
from collections.abc import Iterable

from rollbook.llm.license_notices import LICENSE_BODY_MARKERS

_LICENSE_BODY_PATTERN = re.compile(
    "|".join(
        f"{start} (.*?(?:{'|'.join(ends)}|$))"
        for start, ends in LICENSE_BODY_MARKERS.items()
    )
)
_LICENSE_END_MARKERS = tuple(
    end for ends in LICENSE_BODY_MARKERS.values() for end in ends
)
# Removing the first three words of a license name is enough to stop any notice that contains it from matching.
_CONTRAST_PATTERN = re.compile(
    r"\b(?:unlike|than|instead of|versus|(?:in)?compatible with|not(?: \w+ed)? under)(?: the| a)? (\S+(?: \S+){0,2})"
)

_SPDX_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?"
_SPDX_OPERAND_PATTERN = rf"[( \t]*{_SPDX_ID_PATTERN}\+?"
_SPDX_EXPRESSION_PATTERN = re.compile(
    rf"SPDX-License-Identifier:({_SPDX_OPERAND_PATTERN}(?:[) \t]+(?:AND|OR|WITH)\b{_SPDX_OPERAND_PATTERN})*)",
    re.IGNORECASE,
)
# Operators and the exception after WITH are not license identifiers, so they are matched but not captured.
_SPDX_TOKEN_PATTERN = re.compile(
    rf"(?:AND|OR)[( \t]|WITH[ \t]+{_SPDX_ID_PATTERN}|({_SPDX_ID_PATTERN})",
    re.IGNORECASE,
)


def without_mentions(words: str) -> str:
    """Mask the bodies of full license texts, and names that follow words like "unlike", in lowercased text."""

    def mask_match(match: re.Match) -> str:
        return f"{match.string[match.start() : match.start(match.lastindex)]}omitted"

    return _CONTRAST_PATTERN.sub(
        mask_match,
        _LICENSE_BODY_PATTERN.sub(
            lambda match: (
                mask_match(match)
                if match[0].endswith(_LICENSE_END_MARKERS)
                else match[0]
            ),
            words,
        ),
    )


def find_spdx_identifiers(
    text: str, known_licenses: Iterable[str]
) -> dict[str, tuple[int, int]]:
    """Map each license in the text's SPDX expressions to the span of its first occurrence, in order of appearance.

    Identifiers are normalized to the longest known license prefix, e.g. ``GPL-3.0-only`` becomes ``GPL-3.0``.
    """
    longest_first = sorted(set(known_licenses), key=len, reverse=True)
    spans = {}
    for expression in _SPDX_EXPRESSION_PATTERN.finditer(text):
        for token in _SPDX_TOKEN_PATTERN.finditer(text, *expression.span(1)):
            if token[1]:
                matching_names = (
                    name
                    for name in longest_first
                    if f"{token[1]}-".lower().startswith(f"{name}-".lower())
                )
                spans.setdefault(next(matching_names, token[1]), token.span())
    return spans
