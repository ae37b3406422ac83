import re
from collections import Counter
from itertools import product

import pytest

from rowferry.llm.license_templates import STANDARD_TEMPLATES
from rowferry.llm.licenses import scan_licenses
from rowferry.llm.token_automata import TokenAutomaton
from tests.llm.helpers import EDGE_CASE_ROWS, documents

MIT = """Copyright 2020 Example Ltd. PERMISSION is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

# The above copyright notice and this permission notice shall be included in all copies or
# substantial portions of the Software."""


def test_automaton_matches_equivalent_regex():
    automaton = TokenAutomaton(
        "A <<beginOptional>>b <<beginOptional>>c<<endOptional>> b<<endOptional>>"
        "a, <<var;name=gap;words=2>> c"
    )
    for length in range(8):
        for letters in product("abc", repeat=length):
            accepted = (
                automaton.match(letter.encode() for letter in letters) is not None
            )
            assert accepted == bool(re.match("a(bc?b)?a.{0,2}c", "".join(letters)))


@pytest.mark.parametrize(
    "markup", ["a <<beginOptional>>", "a <<endOptional>>", "<<var>>", "<<b>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_scan_allows_variable_regions_but_requires_mandatory_text(spark):
    cases = {
        MIT: ["mit"],
        MIT.replace("Software", "Materials"): ["mit"],
        MIT.replace("notice shall", "notice (including the next paragraph) shall"): [
            "mit"
        ],
        MIT.replace("notice shall", "notice (including the next) shall"): [],
        MIT.replace("free of charge", "for a charge"): [],
        MIT.replace("files", "files " * 9): [],
        "Under the GNU Lesser General Public License, version 3. CC BY-SA 4.0": [
            "lgpl-3",
            "cc-by-sa",
        ],
        "ends with all rights": [],
        "reserved starts the next text": [],
        "all rights reserved ALL RIGHTS RESERVED all rights reservedé": [
            "all-rights-reserved"
        ]
        * 2,
    }
    rows = [*enumerate(cases), *EDGE_CASE_ROWS]
    actual = scan_licenses(documents(spark, rows, partitions=1)).collect()

    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert [match.label for match in row.matches] == cases.get(row.text, [])
        assert row.n_words == len(
            re.findall("[0-9A-Za-z\x80-\U0010ffff]+", row.text or "")
        )
    [mit_match] = next(row.matches for row in actual if row.text == MIT)
    assert mit_match.first_word == 4 and 0.8 < mit_match.score < 1


def test_every_standard_template_matches_its_own_text(spark):
    rows = [
        (n, re.sub("<<.*?>>", " ", t.markup)) for n, t in enumerate(STANDARD_TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert [match.template for match in row.matches] == [
            STANDARD_TEMPLATES[row.doc_id].name
        ]
