import pyarrow as pa

from feedloom.llm.licences import TEMPLATES, Templates, licences

MIT, APACHE = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."


def test_own_notices_and_nearest_directory(spark):
    prose = "This is what the people of the town said\nwhen they went to the market for bread.\n"
    rows = [
        ("LICENSE", APACHE),
        ("a/COPYING.txt", prose + "# released under the MIT license\n" + prose),
        ("a/b/c/main.py", prose),
        ("a/b/own.py", f"{prose}// {APACHE}\n{prose}"),
        ("ab/main.py", prose * 300),
        ("readme", None),
        ("a/LICENSE-old", "Licensed under something else entirely, by nobody."),
        (None, prose),
        (None, MIT),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, directory string")
    got = [(r.row.path, r.licence, r.origin) for r in licences(table).collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("LICENSE", "Apache-2.0", "LICENSE"),
            ("a/COPYING.txt", "MIT", "a/COPYING.txt"),
            ("a/b/c/main.py", "MIT", "a"),
            ("a/b/own.py", "Apache-2.0", "a/b/own.py"),
            ("ab/main.py", "Apache-2.0", ""),
            ("readme", "Apache-2.0", ""),
            ("a/LICENSE-old", "MIT", "a"),
            (None, None, None),
            (None, "MIT", None),
        ],
        key=str,
    )
    assert licences(table.limit(0)).count() == 0


def test_absolute_paths_and_doubled_slashes_inherit(spark):
    prose = "This is what the people of the town said\nwhen they went to the market for bread.\n"
    rows = [("/a/LICENSE", MIT), ("/a/b/x.py", prose), ("d//LICENSE", APACHE), ("d//x.py", prose), ("d/e/y.py", prose), ("/z.py", prose)]
    got = {r.row.path: r.licence for r in licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"/a/LICENSE": "MIT", "/a/b/x.py": "MIT", "d//LICENSE": "Apache-2.0", "d//x.py": "Apache-2.0", "d/e/y.py": "Apache-2.0", "/z.py": None}


def test_notices_are_not_taken_for_their_neighbours():
    gnu = (
        " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License as published by\n"
        " * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n *\n"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n{0}"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n{0}"
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
        "   and/or other materials provided with the distribution.\n{0}"
    )
    names = (
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
        "   this software without specific prior written permission.\n"
    )
    title = "                    GNU {}GENERAL PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n"
    cases = [
        (gnu.format("General", 2), "GPL-2.0"), (gnu.format("General", 3), "GPL-3.0"), (gnu.format("Lesser General", "2.1"), "LGPL-2.1"),
        (gnu.format("Lesser General", 3), "LGPL-3.0"), (gnu.format("Affero General", 3), "AGPL-3.0"),
        (title.format("", "2, June 1991"), "GPL-2.0"), (title.format("", "3, 29 June 2007"), "GPL-3.0"),
        (title.format("LESSER ", "2.1, February 1999"), "LGPL-2.1"), (title.format("AFFERO ", "3, 19 November 2007"), "AGPL-3.0"),
        *((bsd.format(gap) + more, name) for gap in ("", "\n") for more, name in (("", "BSD-2-Clause"), (names, "BSD-3-Clause"))),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
         "copyright notice and this permission notice appear in all copies.\n", "ISC"),
        ("Licensed under the Apache License, Version 1.1.", None), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ]
    known = Templates(TEMPLATES)
    for documents in (0, 10_000):
        known.weigh(documents, dict.fromkeys(range(len(known.terms)), documents // 50))
        template, cosine = known.best(pa.array([text for text, _ in cases]), 0.7)
        got = [known.names[t] if c >= 0.7 else None for t, c in zip(template, cosine)]
        assert got == [name for _, name in cases]
