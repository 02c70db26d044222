"""License notices in their usual wording and with small changes."""

from __future__ import annotations

from inboxlens.llm.license_scan import NOTICES, TITLES, find_licenses, match_notice, notices


def test_usual_wordings():
    assert [match_notice(text)[0] for _, text, _ in NOTICES] == [name for name, _, _ in NOTICES]


def test_changed_wordings():
    found = match_notice("This project is licensed under the Apache License, version 2.0 by its authors.")
    assert found[0] == "Apache-2.0" and "+authors" in found[2]
    assert match_notice("This work is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0"
    assert match_notice("You need a driving license to rent a car.") is None
    assert match_notice("Licensed under the terms of a private agreement.") is None


def test_denied_and_compared_licenses():
    names = lambda text: [match[0] for _, match in notices(text)]
    assert names("This file is not licensed under the Apache License, Version 2.0.") == []
    assert names("Unlike the MIT License, our terms forbid resale.") == []
    assert names("It was formerly released under the BSD 3-Clause License.") == []
    assert names("We chose the Apache License 2.0, not a license of our own.") == ["Apache-2.0"]


def test_documents(spark):
    texts = [None, "", "No notice here.", "First.\nReleased under the MIT License.\nThen more. Licensed under CC BY-SA 4.0.",
             "word " * 100_000 + "\nReleased under the BSD 3-Clause License.", "Released under the MIT License."]
    rows = [(i, t, "l") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, license string")
    got = sorted((r["doc_id"], r["license"]) for r in find_licenses(docs).collect())
    assert got == [(3, "CC-BY-SA-4.0"), (3, "MIT"), (4, "BSD-3-Clause"), (5, "MIT"), (5, "MIT")]
    assert find_licenses(docs.limit(0)).count() == 0


def test_titles_and_wrapped_notices():
    assert [match_notice(text)[0] for _, text in TITLES] == [name for name, _ in TITLES]
    names = lambda text: [match[0] for _, match in notices(text)]
    assert names("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
                 "of this software and associated documentation files (the \"Software\"), to deal\n"
                 "in the Software without restriction.") == ["MIT"]
    assert names("# This work is licensed under the GNU General Public\n# License, version 3.") == ["GPL-3.0"]
    assert names("    GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007") == ["GPL-3.0"]
    assert names("// SPDX-License-Identifier: MIT\nint main() {}") == ["MIT"]
    assert names("MIT License\n\nCopyright (c) the authors") == ["MIT"]
    assert names("People at MIT need\na license to drive.") == []
