"""Licence notices in many forms, among sentences that only sound like them."""

from __future__ import annotations

import pytest

from pitchside.llm import licenses

NOTICES = {
    "Distributed under GPLv3": "GPL",
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "GPL",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "GPL",
    "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "LGPL",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
    "GNU Affero General Public License v3": "AGPL",
    "MIT License": "MIT",
    "Published under the MIT licence, see below.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "MIT",
    "License: Apache-2.0": "Apache-2.0",
    "Licensed under the Apache License, Version 2.0 (the License)": "Apache-2.0",
    "Mozilla Public License Version 2.0": "MPL",
    "This code is BSD licensed": "BSD",
    "CC BY-SA 4.0": "CC-BY-SA",
    "available under a Creative Commons Attribution-ShareAlike 3.0 Unported license": "CC-BY-SA",
    "Licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "This work is licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
    "This work is licensed under CC BY 4.0.": "CC-BY",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "CC-BY-NC-ND",
}
OTHERS = [None, "", " \n.\n", "My driving license is from MIT", "The general public needs a license to sing", "Licensed under the Foo License",
          "Permission to park is granted", "a licence to sing badly", "The Apache crossed the river", "long words " * 100_000]
SCHEMA = "doc_id bigint, text string, row string, chance double"


@pytest.fixture(scope="module")
def found(spark):
    """Notices amid made-up prose, other rows, a repeated row and one without an id; two columns have clashing names."""
    rows = [(i, f"Some prose before it.\n{notice}\nand some after.", "clash", 0.5) for i, notice in enumerate(NOTICES)]
    rows += [(1000 + i, text, "clash", None) for i, text in enumerate(OTHERS)]
    rows += [rows[0], (None, "MIT License. Also under the Apache License 2.0.", None, None)]
    return licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()


def test_every_notice_gets_its_family(found):
    by_id = {r.doc_id: r for r in found}
    assert {n: by_id[i].licenses for i, n in enumerate(NOTICES)} == {n: [family] for n, family in NOTICES.items()}
    assert by_id[None].licenses == ["Apache-2.0", "MIT"] and by_id[None].n_notices == 2


def test_other_texts_have_no_licence(found):
    others = [r for r in found if r.doc_id is not None and r.doc_id >= 1000]
    assert len(others) == len(OTHERS) and all((r.licenses, r.n_notices, r.least_chance) == ([], 0, None) for r in others)


def test_repeated_rows_and_empty_tables(spark, found):
    assert len(found) == len(NOTICES) + len(OTHERS) + 2 and sum(r.doc_id == 0 for r in found) == 2
    assert licenses.find_notices(spark.createDataFrame([], SCHEMA)).count() == 0
