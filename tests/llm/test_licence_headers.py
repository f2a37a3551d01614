"""Licence notices as they stand at the head of source files and under texts."""

from sensor_warehouse.llm import licences

GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


def test_headers_and_versions_have_labels(spark):
    want = {
        GNU.format("", "3"): ["gpl-3"],
        GNU.format("", "2"): ["gpl-2"],
        GNU.format("Lesser ", "2.1"): ["lgpl-2.1"],
        GNU.format("Affero ", "3").replace("either ", ""): ["agpl-3"],
        "Licensed under CC BY 3.0": ["cc-by"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa"],
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licences.find_licences(docs).collect()}
    assert [found[i] for i in range(len(want))] == list(want.values())
