"""Boilerplate lines against exact counts of sites."""

import random

from chatlake.llm.lines import remove_boilerplate


def test_removal_equals_exact_counts(spark):
    rng = random.Random(2)
    shared = [f"shared line {i}" for i in range(30)]
    rows = []
    for i in range(600):
        lines = [shared[int(rng.random() ** 3 * 30)] for _ in range(rng.randrange(4))] + [f"own {i}", " ", ""]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site{rng.randrange(25) if i % 3 else 0}", 7))
    rows += [(600, None, "site1", 7), (601, shared[0], None, 7), (None, shared[0], "site2", 7), (602, "", "site1", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, N_Removed_Lines int")
    sites, first = {}, {}
    for doc, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites.setdefault(line, set()).update({site} - {None})
                if doc is not None:
                    first[line] = min(first.get(line, doc), doc)
    want = {}
    for doc, text, _, _ in rows:
        want[doc] = text if text is None or doc is None else "\n".join(
            x for x in text.split("\n") if len(sites.get(x, ())) < 10 or first[x] == doc)
    got = remove_boilerplate(docs).collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(rows)
    assert any(r.n_removed_lines for r in got)
    assert remove_boilerplate(docs.limit(0)).count() == 0
