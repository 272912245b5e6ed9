import re
from itertools import permutations

from starloom.llm.filter_audit import audit_filters
from tests.llm.corpora import ODD, SCHEMA, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(docs, labels):
    """Every order applied to every document, one filter after another."""
    smallest = {}
    for d in docs:
        if d.doc_id is not None:
            smallest[d.text or ""] = min(smallest.get(d.text or "", d.doc_id), d.doc_id)
    fails = []
    for d in docs:
        text = d.text or ""
        words = WORD.findall(text)
        first = smallest.get(text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first is not None and first != d.doc_id,
        }
        fails.append((d.source or "", {f for f in failed if failed[f]}, labels.get(d.doc_id, (0, 0))))
    report, removals = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, *_ in fails}:
            left = [(f, q) for p, f, q in fails if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [x for x in left if name in x[0]]
                redundant = sum(name in f for f, _ in gone)
                left = [x for x in left if name not in x[0]]
                gone += out
                alone = sum(f == {name} for p, f, _ in fails if p == part)
                good, toxic = (sum(q[i] == 1 for _, q in out) for i in (0, 1))
                report[part, order, step] = [len(left), len(out), redundant, alone, good, toxic]
                removals[part, name] = removals.get((part, name), 0) + len(out)
    return {(p, o, s): (*v, removals[p, o[s - 1]]) for (p, o, s), v in report.items()}


def audited(spark, folder, docs, labels, n_docs=3):
    frame_of_labels = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
    rows = audit_filters(stream, frame_of_labels, n_docs).collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}


def test_every_order_equals_brute_force(spark, tmp_path):
    """Copies arrive in several files, those with smaller ids later."""
    folder = str(tmp_path / "docs")
    texts = [prose(i, 250 if i % 3 else 50, vocabulary=2000 if i % 2 else 30) + ("#" if i % 5 == 0 else "") for i in range(24)]
    texts[3] = texts[3].upper()
    rows = [(1000 - 7 * i, texts[i % 24], "en", ["a", "b", None][i % 3 if i < 30 else 0], "k", "b") for i in range(60)]
    rows += [(i, text, "en", "odd", "k", "b") for i, text in ODD]
    for at in range(0, len(rows), 17):
        spark.createDataFrame(rows[at : at + 17], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    docs = spark.read.schema(SCHEMA).parquet(folder).collect()
    labels = {r[0]: (r[0] % 2, int(r[0] % 3 == 0)) for r in rows if r[0] is not None and r[0] % 4}
    assert audited(spark, folder, docs, labels) == by_brute_force(docs, labels)


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    frame(spark, []).write.parquet(folder)
    assert audited(spark, folder, [], {1: (1, 0)}) == {}
