"""XML outline against an independent outline built from expat events."""

from __future__ import annotations

import os
from collections import Counter
from xml.parsers import expat

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vigilqc.functions.xmltree import outline
from vigilqc.operators import xml_outline as xo
from vigilqc.plans import xml_jobs


def expat_outline(doc):
    """Outline lines from expat start/end/character events, or None when not well formed."""
    if doc is None or not doc.strip():
        return None
    lines, stack = [], []
    parser = expat.ParserCreate(namespace_separator="}")

    def name(n):
        return "{" + n if "}" in n else n

    def flush_text():
        if stack and stack[-1]["collecting"]:
            text = "".join(stack[-1]["text"]).strip()
            if text:
                lines.extend((len(stack), "text", t) for t in text.splitlines())
            stack[-1]["collecting"] = False

    def start(n, attrs):
        flush_text()
        lines.append((len(stack), "open", f"<{name(n)}>"))
        stack.append({"text": [], "collecting": True})

    def end(n):
        flush_text()
        stack.pop()
        lines.append((len(stack), "close", f"</{name(n)}>"))

    def chars(data):
        if stack and stack[-1]["collecting"]:
            stack[-1]["text"].append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(doc, True)
    except expat.ExpatError:
        return None
    return lines


def test_small_document_lines():
    lines, reason, _ = outline('<r k="v"> a <x/>tail<y>b</y></r>')
    assert reason is None
    assert [(d, c) for d, _, c in lines] == [(0, "<r>"), (1, "a"), (1, "<x>"), (1, "</x>"),
                                           (1, "<y>"), (2, "b"), (1, "</y>"), (0, "</r>")]


@pytest.mark.parametrize("doc,reason", [
    (None, "null"), ("", "empty"), ("  \n\t", "empty"), ("<a><b></a>", "malformed"),
    ("<a/><b/>", "malformed"), ("<a>&nope;</a>", "malformed"), ("not xml", "malformed"),
    ("<a>trunc", "malformed"),
])
def test_bad_documents(doc, reason):
    assert outline(doc)[1] == reason


def test_namespaces_cdata_comments_entities():
    doc = ('<?xml version="1.0"?><p:root xmlns:p="urn:p" xmlns="urn:d"><!-- c --><item>'
           '<![CDATA[x < y]]> &amp; z<!-- gone -->\n  second line  \n\n  third</item></p:root>')
    lines, reason, _ = outline(doc)
    assert reason is None
    assert lines == [(0, "open", "<{urn:p}root>"), (1, "open", "<{urn:d}item>"),
                     (2, "text", "x < y & z"), (2, "text", "  second line  "), (2, "text", ""),
                     (2, "text", "  third"), (1, "close", "</{urn:d}item>"),
                     (0, "close", "</{urn:p}root>")]
    assert lines == expat_outline(doc)


def test_deep_nesting():
    depth = 3000
    doc = "".join(f"<n{i}>" for i in range(depth)) + "x" + "".join(f"</n{i}>" for i in reversed(range(depth)))
    lines, reason, _ = outline(doc)
    assert reason is None and len(lines) == 2 * depth + 1
    assert lines[depth] == (depth, "text", "x")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_corpus_matches_expat_events(spark, which):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    docs = pq.read_table(os.path.join(tables_dir, "xml_feed_docs.parquet")).to_pylist()
    got = {}
    for r in xml_jobs.xml_outline_corpus(spark, tables_dir).collect():
        got.setdefault(r.doc_id, []).append(r)
    bad = {r.doc_id: r.reason for r in xml_jobs.xml_parse_errors(spark, tables_dir).collect()}
    for d in docs:
        rows = sorted(got[d["doc_id"]], key=lambda r: r.line_no)
        want = expat_outline(d["xml"])
        if want is None:
            assert len(rows) == 1 and rows[0].line_no == 1 and rows[0].error is not None
            assert rows[0].depth is None and rows[0].kind is None and rows[0].content is None
            expected = "null" if d["xml"] is None else ("empty" if not d["xml"].strip() else "malformed")
            assert bad[d["doc_id"]] == expected
        else:
            assert [r.line_no for r in rows] == list(range(1, len(want) + 1))
            assert [(r.depth, r.kind, r.content) for r in rows] == want
            assert all(r.error is None for r in rows) and d["doc_id"] not in bad


def test_tag_profile_counts(spark, sf01):
    docs = pq.read_table(os.path.join(sf01, "xml_feed_docs.parquet")).to_pylist()
    n_el, n_docs, depth = Counter(), Counter(), {}
    for d in docs:
        lines = expat_outline(d["xml"]) or []
        seen = set()
        for dep, kind, content in lines:
            if kind == "open":
                tag = content[1:-1]
                n_el[tag] += 1
                seen.add(tag)
                depth[tag] = max(depth.get(tag, 0), dep)
        n_docs.update(seen)
    got = {r.tag: (r.n_elements, r.n_docs, r.max_depth) for r in xml_jobs.xml_tag_profile(spark, sf01).collect()}
    assert got == {t: (n_el[t], n_docs[t], depth[t]) for t in n_el}


def test_files_decode_by_declared_encoding(spark, scratch_dir):
    doc = '<?xml version="1.0" encoding="UTF-16"?><a>café<b/></a>'
    p16, p8, empty = (os.path.join(scratch_dir, n) for n in ("a16.xml", "a[8].xml", "empty.xml"))
    with open(p16, "wb") as fh:
        fh.write(doc.encode("utf-16"))
    with open(p8, "wb") as fh:
        fh.write(doc.replace("UTF-16", "UTF-8").encode("utf-8"))
    open(empty, "wb").close()
    listing = spark.createDataFrame([(1, "file:" + p16), (2, p8), (3, "file://" + empty)], "doc_id long, path string")
    rows = sorted(xml_jobs.outline_xml_files(spark, listing).collect(), key=lambda r: (r.doc_id, r.line_no))
    assert [r.content for r in rows if r.doc_id == 1] == ["<a>", "café", "<b>", "</b>", "</a>"]
    assert [r.content for r in rows if r.doc_id == 2] == [r.content for r in rows if r.doc_id == 1]
    assert [r.error for r in rows if r.doc_id == 3] == ["document is empty"]
    missing = spark.createDataFrame([(4, os.path.join(scratch_dir, "nope.xml"))], "doc_id long, path string")
    with pytest.raises(Exception):
        xml_jobs.outline_xml_files(spark, missing).collect()


def test_outline_keeps_order_across_batches(spark):
    docs = spark.createDataFrame([(i, "<r>" + "<i>v</i>" * 3000 + "</r>") for i in range(10)],
                                 "doc_id long, xml string")
    rows = xo.xml_outline(docs).collect()
    assert len(rows) == 10 * (2 + 3000 * 3)
    assert Counter(r.doc_id for r in rows) == {i: 9002 for i in range(10)}


def test_text_lines_column_matches_python(spark):
    from vigilqc.functions.text import text_lines
    # made-up text blocks covering every line break and whitespace kind
    samples = [None, "", "   ", " a ", "a\nb", "  a\r\n  b  \n\n c\t", "x y z", "p\x1cq\x1dr\x1es",
               " lead and trail　", "one\x0btwo\x0cthree\x85four", "mid\rcr", "\n\nx\n\n"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, t string")
    got = {r.i: r.lines for r in df.select("i", text_lines("t").alias("lines")).collect()}
    for i, s in enumerate(samples):
        want = None if s is None else (s.strip().splitlines() if s.strip() else [])
        assert got[i] == want, (s, got[i], want)


def test_note_lines_match_the_notes(spark, sf001):
    from vigilqc.operators.xml_cases import case_records, note_lines
    from vigilqc.plans.xml_jobs import xml_note_lines
    from vigilqc.sources.tables import xml_feed_docs
    cases = case_records(xml_feed_docs(spark, sf001)).collect()
    want = {(c.doc_id, c.case_no, c.case_ref, n, i, line) for c in cases for n, note in enumerate(c.notes or [], 1)
            for i, line in enumerate((note or "").strip().splitlines(), 1)}
    got = [tuple(r) for r in xml_note_lines(spark, sf001).collect()]
    assert want and len(got) == len(want) and set(got) == want
    # made-up notes: blank, missing, and with an empty line inside
    odd = spark.createDataFrame([(1, 1, None, [" ", None, "a\r\n\nb "]), (1, 2, "x", None)], "doc_id long, case_no int, case_ref string, notes array<string>")
    assert [tuple(r) for r in note_lines(odd).collect()] == [(1, 1, None, 3, 1, "a"), (1, 1, None, 3, 2, ""), (1, 1, None, 3, 3, "b")]


def test_lines_of_many_documents_come_in_small_batches():
    doc = f"<a>{'x' * 300_000}</a>"
    found = list(xo._outline_batches(iter([pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "xml": [doc] * 39 + [None]})])))
    assert max(batch.nbytes for batch in found) < 2_000_000
    rows = [tuple(row.values()) for batch in found for row in batch.to_pylist()]
    lines = [(i, n, *line, None, None) for i in range(39) for n, line in enumerate(outline(doc)[0], 1)]
    assert rows == [*lines, (39, 1, None, None, None, "document is NULL", "null")]
