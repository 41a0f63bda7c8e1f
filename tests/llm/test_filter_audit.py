"""The filter audit against filters that really run in every order."""

import re
from itertools import permutations

from spokewise.llm import filter_audit
from spokewise.llm.filter_audit import audit_filters


def plainly(docs, labels):
    """Run the filters one after another on each part, in all orders."""
    docs = [(i, t or "", s or "") for i, t, s in docs]

    def fails(doc, letter):
        i, text, _ = doc
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and other == text for j, other, _ in docs),
        }[letter]

    good, toxic = ({i for i, *x in labels if i is not None and x[k] == 1} for k in (0, 1))
    failing = [(d, {x for x in "ABCDE" if fails(d, x)}) for d in docs]
    rows, sums = [], {}
    for part in {s for *_, s in docs}:
        own = [x for x in failing if x[0][2] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                failed = sum(letter in f for _, f in own)
                alone = sum(f == {letter} for _, f in own)
                lost = [sum(d[0] in kind for d, _ in gone) for kind in (good, toxic)]
                rows.append((part, "".join(order), step, len(left), len(gone), failed - len(gone), alone, *lost))
                sums[part, letter] = sums.get((part, letter), 0) + len(gone)
    return sorted((*r, sums[r[0], r[1][r[2] - 1]]) for r in rows)


#: Made-up texts: each fails another set of filters.
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG + " tail", "short", "", None, "SHOUT $ " * 40, "same " * 80, LONG + " #", LONG.upper(), "\x0b\x1f   Ünïcode É", "a\tb\nc" * 30, "x" * 200_000 + " " + LONG]


def test_equals_running_the_filters(spark):
    docs = [(i, TEXTS[i * 7 % len(TEXTS)], ["web", "", None, "books"][i % 4]) for i in range(40)]
    docs += [docs[3], (3, "another text", "web"), (None, LONG, "web"), (None, LONG, "web"), (-5, LONG, "books")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 40, 3)] + [(0, 1, None), (9, None, None), (99, 1, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, mask int, hash string")
    found = audit_filters(frame.repartition(6), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == plainly(docs, labels)


def test_joins_the_counters_that_are_too_many_to_send(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "BROADCAST_WORDS", 0)
    docs = [(i, f"text {i % 5}", "s") for i in range(12)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string"), labels)
    assert sorted(map(tuple, found.collect())) == plainly(docs, [])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
