import re

from sparkworks.llm.licences import document_licences, find_licences

NOTICES = {"gpl": "GNU General Public License", "cc-by-nc": "CC BY-NC 4.0", "mit": "MIT License", "apache": "Apache License"}


def test_documents_with_notices_are_found_and_others_left_alone(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = {r.doc_id: {x.family for x in r.licences} for r in document_licences(spark, small_dir).collect()}
    want = {d: {f for f, name in NOTICES.items() if re.search(name, t or "")} for d, t in texts.items()}
    assert got == want and any(want.values())


def test_kinds_of_notices(spark, small_dir):
    made = ["This software is released under the BSD 3-Clause License.", "Some words.\nDistributed under the Mozilla Public License, version 2.0, see the file.\n\nMore words.",
            "We talked about a licence for the car and the public road version.", "The general public may visit the free museum.", None, "", "\n \n",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software)"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").union(spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    got = {r.doc_id: r for r in find_licences(docs).where("doc_id < 1000").collect()}
    assert [[x.family for x in got[i].licences] for i in range(len(made))] == [["bsd"], ["mpl"], [], [], [], [], [], ["mit"]]
    assert [got[i].n_paragraphs for i in range(len(made))] == [1, 3, 1, 1, 0, 0, 0, 1]


HEADERS = {
    "gpl": "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n */",
    "lgpl": "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at the site.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
}
SPELLINGS = [("gpl", "GNU General Public License v3.0"), ("cc-by-sa", "Creative Commons Attribution-ShareAlike 3.0 Unported License"), ("cc-by", "CC BY 3.0"), ("apache", "Apache License 1.1"),
             ("cc-by-nc", "Home\nAbout\nThis work is licensed under CC BY-NC 2.5\nContact\nPress"), ("agpl", "Released under the GNU Affero General Public License v3")]


def test_wrapped_headers_and_other_versions(spark, small_dir):
    made = [*HEADERS.items(), *SPELLINGS, ("", "The copy of the Mozilla\n\nPublic License"), ("", "We talked of the terms and of the general public as published by the paper.")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(made)], "doc_id long, text string").union(spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    got = {r.doc_id: r for r in find_licences(docs).where("doc_id < 1000").collect()}
    assert [[x.family for x in got[i].licences] for i in range(len(made))] == [[f] if f else [] for f, _ in made]
    assert [got[i].n_paragraphs for i in range(len(HEADERS))] == [1] * len(HEADERS)


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
