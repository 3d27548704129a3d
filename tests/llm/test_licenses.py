import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rollbook.llm import queries
from rollbook.llm.license_notices import NOTICES
from rollbook.llm.licenses import NoticeIndex, scan_licenses
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_table_rows,
)


def make_shingles(text):
    words = "".join(
        character if character.isalnum() else " " for character in text.lower()
    ).split()
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text, notices):
    text_shingles = make_shingles(text)
    for name, notice in notices:
        notice_shingles, window_size = set(make_shingles(notice)), 2 * len(
            make_shingles(notice)
        )
        starts = [
            i for i, shingle in enumerate(text_shingles) if shingle in notice_shingles
        ]
        required = {
            shingle
            for phrase in re.findall(r"\[\[(.*?)\]\]", notice)
            for shingle in make_shingles(phrase)
        }
        overlaps = [
            notice_shingles.intersection(text_shingles[start : start + window_size])
            for start in starts
        ]
        max_overlap = max(
            (len(overlap) for overlap in overlaps if required <= overlap), default=0
        )
        if 5 * max_overlap >= 4 * len(notice_shingles):
            yield name, max_overlap / len(notice_shingles)


@pytest.fixture(scope="module")
def index():
    return NoticeIndex(NOTICES, min_containment=0.8, words=3, miss_chance=1e-4)


def test_lsh_bands_keep_false_negative_rate_within_limit(index):
    assert len(index.bands) == 3
    assert all(
        (1 - bands.least_similarity**2) ** bands.count <= 1e-4 for bands in index.bands
    )


def test_each_notice_matches_only_its_own_license(index):
    actual = index.matches(
        pa.array([f"Some words. {text} More words." for _, text in NOTICES])
    )
    assert [{match[0] for match in matches} for matches in actual] == [
        {name} for name, _ in NOTICES
    ]


@pytest.mark.parametrize(
    "name, text",
    [
        ("MPL-2.0", "Mozilla Public License Version 2.0"),
        ("GPL-3.0", "GNU General Public License v3.0"),
        ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
        ("LGPL", "SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0"),
        (
            "CC-BY-NC-ND-3.0",
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
        ),
    ],
)
def test_detects_common_license_wordings(index, name, text):
    assert {match[0] for match in index.matches(pa.array([text]))[0]} == {name}


@pytest.mark.parametrize(
    "text, declared, mentioned",
    [
        ("Released under the “MIT License”.", ["MIT"], []),
        ("© 2020 Foo—All rights reserved.", ["all-rights-reserved"], []),
        ("CC BY\N{NON-BREAKING HYPHEN}NC 4.0", ["CC-BY-NC-4.0"], []),
        ("CC\xa0BY-SA\xa04.0", ["CC-BY-SA-4.0"], []),
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["GPL-3.0", "MIT"], []),
        (
            "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR Zlib */ ISC",
            ["GPL-2.0", "Zlib"],
            [],
        ),
        ("SPDX-License-Identifier:\nnothing", [], []),
        (
            "Unlike the GNU Affero General Public License, this is under the MIT License.",
            ["MIT"],
            ["AGPL-3.0"],
        ),
        ("This is not licensed under the MIT License.", [], ["MIT"]),
        (
            "Compatible with the Apache License 2.0. Parts are under the Apache License 2.0.",
            ["Apache-2.0"],
            [],
        ),
    ],
)
def test_distinguishes_declarations_from_mentions_regardless_of_typography(
    index, text, declared, mentioned
):
    (result,) = index.scan(pa.array([text])).to_pylist()
    assert (result["licenses"], result["mentioned"]) == (declared, mentioned)
    assert {match["license"] for match in result["matches"]} == {*declared, *mentioned}


def test_full_license_texts_declare_only_their_own_license(index):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.is_dir():
        pytest.skip("This system keeps no license texts.")
    license_by_file = {
        "GPL-1": "GPL",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "GFDL-1.3": "GFDL",
        "MPL-2.0": "MPL-2.0",
    }
    license_by_file |= {
        "Apache-2.0": "Apache-2.0",
        **dict.fromkeys(["LGPL-2", "LGPL-2.1", "LGPL-3"], "LGPL"),
    }
    texts = {file: (license_dir / file).read_text() for file in license_by_file}
    combined_text = f"{texts['GPL-3']} {texts['MPL-2.0']} The library is under the GNU Lesser General Public License."
    actual = (
        index.scan(pa.array([*texts.values(), combined_text]))
        .field("licenses")
        .to_pylist()
    )
    assert actual == [
        *[[name] for name in license_by_file.values()],
        ["GPL-3.0", "LGPL", "MPL-2.0"],
    ]


def test_matches_edited_header_but_not_other_license_version(index):
    # The edits are synthetic.
    edited_header = (
        "This Source Code Form is subject to the terms of the Mozilla Public Licence, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    )
    gpl1_header = (
        "GNU General Public License as published by the Free Software Foundation; either version 1 of the License, or "
        "(at your option) any later version."
    )
    ((name, containment, *_),), gpl1_matches = index.matches(
        pa.array([edited_header, gpl1_header])
    )
    assert name == "MPL-2.0" and 0.8 <= containment < 1 and gpl1_matches == []


def test_edited_notices_at_any_offset_match_brute_force():
    rng = random.Random(0)
    # Synthetic notices with lengths around the thresholds at which the segmentation changes.
    notices = [
        (f"n{length}", " ".join(random_words(rng, length)))
        for length in [*range(3, 14), 35, 36, 52, 300]
    ]
    texts = []
    for _ in range(600):
        words = rng.choice(notices)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 12)):
            words[rng.randrange(len(words))] = "edited"
        prefix = random_words(rng, rng.randrange(40))
        suffix = random_words(rng, rng.choice([0, 30]))
        texts.append(" ".join(prefix + words + suffix))
    actual = NoticeIndex(notices, 0.8, 3, 1e-4).matches(pa.array(texts))
    expected = [list(brute_force_license_matches(text, notices)) for text in texts]
    assert 200 < sum(map(bool, expected)) < 500
    assert [[match[:2] for match in matches] for matches in actual] == expected


def test_handles_edge_case_rows_and_notices_at_end_of_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000 + "// ALL rights\n// reserved"]
    texts.append("Under the MIT license. All rights reserved.")
    docs = make_documents_df(spark, texts).withColumns(
        {"matches": lit(0), "licenses": lit(0)}
    )
    expected = [(doc_id, [], []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected.append(
        (
            len(expected),
            ["all-rights-reserved"],
            [("all-rights-reserved", 1, 200_000, 200_003)],
        )
    )
    both_matches = [("MIT", 1, 0, 4), ("all-rights-reserved", 1, 4, 7)]
    expected.append((len(expected), ["MIT", "all-rights-reserved"], both_matches))
    assert collect_sorted(
        scan_licenses(docs.union(docs)), "doc_id", "licenses", "matches"
    ) == sorted(2 * expected)


def test_handles_empty_inputs_and_rejects_short_notices(spark, index):
    assert index.matches(pa.array(["", "two words"])) == [[], []]
    assert collect_sorted(scan_licenses(make_documents_df(spark, []))) == []
    assert collect_sorted(
        scan_licenses(make_documents_df(spark, ["All rights reserved."]), notices=[]),
        "licenses",
    ) == [([],)]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(make_documents_df(spark, []), [("short", "two words")])


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir / "sf0.01")
    licenses_by_doc = {
        row["doc_id"]: sorted(
            {name for name, _ in brute_force_license_matches(row["text"], NOTICES)}
        )
        for row in rows
    }
    assert {
        row["doc_id"]
        for row in rows
        if re.search("(?i)license|rights reserved", row["text"])
    } == {doc_id for doc_id, licenses in licenses_by_doc.items() if licenses}
    result = queries.document_licenses(spark, str(data_dir / "sf0.01"))
    expected = [
        (doc_id, len(licenses), ",".join(licenses))
        for doc_id, licenses in sorted(licenses_by_doc.items())
    ]
    assert collect_sorted(result, "doc_id", "n_licenses", "licenses") == expected
