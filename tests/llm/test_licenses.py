"""Licence notices and their inheritance in a small tree made up for the test."""

from sagebrush.llm.licenses import scan_licenses


def test_notices_and_inheritance(spark):
    files = {
        "a/LICENSE": "Released under the MIT License.", "a/x.py": "plain", "a/b/c/y.py": None,
        "a/b/own.py": "code\nLicensed under the Apache License, Version 2.0.\ncode", "a/b/z.py": "",
        "a/b/c/COPYING.txt": "This work is licensed under the GNU General Public License, version 3.",
        "d/e.py": "no license here", "ab/f.py": "x", None: "y", "top.py": "z",
    }
    df = spark.createDataFrame([(p, t, "l", "d") for p, t in [*files.items(), ("a/x.py", "plain")]],
                               "path string, text string, license string, directory string")
    rows = scan_licenses(df).collect()
    assert len(rows) == len(files) + 1
    assert {r.path: (r.license, r.inherited_from) for r in rows} == {
        "a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a"), "a/b/z.py": ("MIT", "a"),
        "a/b/own.py": ("Apache-2.0", None), "a/b/c/COPYING.txt": ("GPL-3.0", None), "a/b/c/y.py": ("GPL-3.0", "a/b/c"),
        "d/e.py": (None, None), "ab/f.py": (None, None), None: (None, None), "top.py": (None, None)}
    assert scan_licenses(df.limit(0)).count() == 0
