"""Recurring line templates and licences of a small file tree."""

from __future__ import annotations

import textwrap
from pathlib import Path

from larder.llm import licenses, line_templates
from larder.llm.licenses import scan_licenses
from larder.llm.line_templates import drop_template_lines


def test_recurring_templates_go_and_other_lines_stay(spark, odd_docs, no_docs, repeated_docs):
    texts = [f"Posted on day {i} by user{i} in the news\n\n{'abcdefgh'[i]} stands only here\nPosted on a whim" for i in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(6, None), (7, "Posted on day 9 by user77 in a forum")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in drop_template_lines(docs, min_documents=6, similarity=0.8).collect()}
    for i in range(6):
        assert found[i].text == f"\n{'abcdefgh'[i]} stands only here"
        assert (found[i].n_lines, found[i].n_dropped) == (4, 2)
    assert (found[6].text, found[6].n_lines, found[7].n_dropped) == ("", 1, 0)
    few = {r.doc_id: r.text for r in drop_template_lines(docs, min_documents=9).collect()}
    assert few == {i: t or "" for i, t in rows}
    assert [drop_template_lines(d).count() for d in (odd_docs, no_docs, repeated_docs)] == [odd_docs.count(), 0, 5]


def test_a_leaf_holds_several_templates(spark, monkeypatch):
    names = ["Ann", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]
    texts = ["Posted by the editors on behalf of our readers"] * 9
    texts += [f"Posted by guest author {n} for the travel desk" for n in names]
    texts += [f"Posted by {n} from a small town up north" for n in names] + ["Posted by nobody who ever wrote two such lines"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for lines_per_turn in (1, 128):
        monkeypatch.setattr(line_templates, "LINES_PER_TURN", lines_per_turn)
        assert [r.text for r in drop_template_lines(docs).collect() if r.text] == texts[-1:]


def test_files_take_their_notice_or_that_of_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "# Licensed under the Apache License, Version 2.0 (see below)"
    rows = [("LICENSE", mit), ("a/b/COPYING.txt", "intro\n" + apache), ("a/b/c/x.py", "code"), ("a/y.py", None),
            ("a/b/z.py", "x\nLicensed under CC BY-NC 4.0."), ("a/y.py", ""), (None, mit), ("a/bc/w", "the license of this work")]
    files = spark.createDataFrame(rows, "path string, text string")
    found = [(r.path, r.license, r.found_in) for r in scan_licenses(files, similarity=0.7).collect()]
    assert sorted(found, key=str) == sorted([
        ("LICENSE", "MIT", "LICENSE"), ("a/b/COPYING.txt", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/b/c/x.py", "Apache-2.0", "a/b"), ("a/y.py", "MIT", ""), ("a/y.py", "MIT", ""),
        ("a/b/z.py", "CC-BY-NC-4.0", "a/b/z.py"), (None, None, None), ("a/bc/w", "MIT", "")], key=str)
    assert scan_licenses(files.limit(0)).count() == 0
    bare = files.where("path != 'LICENSE' AND path LIKE 'a/y%'")
    assert {r.license for r in scan_licenses(bare).collect()} == {None}


def test_licence_texts_wrapped_headers_and_notices_within_lines_are_found(spark):
    folder = Path(licenses.__file__).parent / "notices"
    rows, wanted = [("inside.txt", "This small tool was released under the MIT License by its two authors last year")], {"inside.txt": "MIT"}
    for file in folder.glob("*.txt"):
        name, text = file.stem.split("_")[0], file.read_text()
        wrapped = "\n".join(f"# {line}" for line in textwrap.wrap(" ".join(text.split()), 50))
        rows += [(f"{file.stem}/LICENSE", f"Copyright 2020 Some Body\n\n{text}"), (f"{file.stem}/deep/code.py", "x = 1"),
                 (f"{file.stem}/own.py", f"#!/bin/python\n{wrapped}\n" + ("import os\n" if "header" in file.stem else ""))]
        wanted |= {r[0]: name for r in rows[-3:]}
    rows += [(f"plain{i}", f"line {i} of the plain text\nwith some words of its own") for i in range(50)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: name for path, name in found.items() if name} == wanted


def test_a_licence_text_inside_a_much_longer_file_is_found(spark):
    text = (Path(licenses.__file__).parent / "notices" / "Apache-2.0_text.txt").read_text()
    around = " ".join(f"word{i % 997}" for i in range(2 * len(text.split())))
    rows = [("src/all.txt", f"{around} {text} {around}"), ("src/b.txt", around)]
    rows += [(f"other/{i}", f"line {i} of the plain text") for i in range(50)]
    found = {r.path: r.license for r in licenses.find_notices(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"src/all.txt": "Apache-2.0"}
