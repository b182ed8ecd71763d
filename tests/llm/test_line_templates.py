from repopulse.llm import line_templates


def test_recurring_templates_go_and_other_lines_stay(documents, clashing):
    rows = [(i, f"{'abcdefghijkl'[i]}own {'abcdefghijkl'[i]}line\nPage {i} of 99 printed at noon\n\nShared by all documents") for i in range(12)]
    rows += [(20, None), (21, ""), (22, "Page 7 of 99 printed at noon"), (None, "Shared by all documents\nkept"), (0, rows[0][1])]
    docs = clashing(documents(rows))
    got = line_templates.drop_recurring_lines(docs, min_docs=5)
    assert got.columns == [*docs.columns, "n_dropped"]
    texts = {(r.doc_id, r.text, r.n_dropped) for r in got.collect()}
    want = {(i, rows[i][1].split("\n")[0] + "\n", 2) for i in range(12)}
    assert texts == want | {(20, None, 0), (21, "", 0), (22, "", 1), (None, "kept", 1)}
    assert got.count() == len(rows)


def test_few_documents_make_no_template(documents):
    docs = documents([(i, "the same line\nthe same line") for i in range(4)] + [(0, "the same line")] * 9)
    assert line_templates.drop_recurring_lines(docs, min_docs=5).where("n_dropped > 0").count() == 0
    assert line_templates.drop_recurring_lines(documents([]), min_docs=5).count() == 0
