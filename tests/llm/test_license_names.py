"""Each license notice gets its own label only."""

from pharmaflow.llm.license_scan import NOTICES, find_notices

WRITTEN = {
    "lgpl": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    "agpl": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "cc-by": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nd": "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc-nd": "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}


def test_every_notice_has_one_label(documents):
    texts = [f"some text before. {text}. And after." for _, text, _ in NOTICES] + list(WRITTEN.values())
    found = {}
    for row in find_notices(documents(texts)).where("NOT whole").collect():
        found.setdefault(row.doc_id, set()).add(row.label)
    assert found == {k: {label} for k, label in enumerate([*(n[0] for n in NOTICES), *WRITTEN])}


def test_a_changed_word_elsewhere_is_no_matter(documents):
    text = NOTICES[4][1].replace("redistribute it", "redistribute this program")
    assert [r.label for r in find_notices(documents([text])).collect()] == ["gpl"]
