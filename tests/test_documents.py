"""Document lines, sections and code records (texts made up for the tests)."""

import os
import tempfile

from tidewarden.sources import documents as D

DOC = "\n".join([
    "Title", "Group code list", "", "  ", "C Bakery goods  ", "NORVALE GOODS REGISTRY", "CC two letters",
    "Note 1 prose", "D", "Measures and remarks", "E after the end"])


def test_binary_documents_to_lines_and_codes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(root, "a.txt"), "wb") as f:
        f.write(DOC.encode("utf-8"))
    with open(os.path.join(root, "b.txt"), "wb") as f:
        f.write(b"no markers here")
    lines = D.read_documents(spark, root, lambda b: b.decode("utf-8"))
    assert lines.count() == 12
    bounds = D.section_bounds(lines, "Group code list", "Measures and remarks")
    missing = sorted((os.path.basename(r.doc_path), r.error) for r in D.missing_headings(bounds).collect())
    assert missing == [("b.txt", 1), ("b.txt", 2)]
    codes = D.code_records(D.section_lines(lines, bounds), ["Norvale Goods Registry"])
    assert sorted((r.codigo, r.grupo) for r in codes.collect()) == [("C", "Bakery goods"), ("D", "")]
