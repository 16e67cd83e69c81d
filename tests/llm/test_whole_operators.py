"""Shared passages, lexical search and fill-in-middle against plain single-machine versions on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from transitnet.llm import lexical_search
from transitnet.llm.fill_in_middle import fill_in_middle, restore_text
from transitnet.llm.lexical_search import search_documents
from transitnet.llm.shared_passages import remove_shared_passages

# The extra columns carry names that the operators use themselves.
ROWS = "doc_id long, text string, kept string, start int, doc long, n int, score double"


def table(spark, rows):
    return spark.createDataFrame([(d, t, "old", 1, 2, 3, 4.0) for d, t in rows], ROWS)


def made_texts():
    """Texts that share passages of many lengths, with copies, edits, null and repeated ids, and odd texts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdé.") for _ in range(draw.randrange(1, 6)))
    passages = [[word() for _ in range(draw.randrange(30, 150))] for _ in range(12)]
    rows = []
    for _ in range(150):
        text = []
        for _ in range(draw.randrange(1, 4)):
            text += [word() for _ in range(draw.randrange(30))]
            own = list(draw.choice(passages))
            if draw.random() < 0.4:
                own[draw.randrange(len(own))] = word()
            text += own[draw.randrange(10) :]
        rows.append((draw.choice([None, *range(120)]), draw.choice([" ", "\n", " \t "]).join(text)))
    long = " ".join(word() for _ in range(30_000))
    rows += [(200, long), (201, "x " + long), (202, "a " * 120), (203, "a " * 90), (204, None), (205, ""), (206, " \n"), (207, "b\xa0c")]
    return rows + rows[:5]


def test_shared_passages_match_brute_force(spark):
    rows = made_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    order = lambda d: math.inf if d is None else d
    first = {}
    for (d, _), own in zip(rows, words, strict=True):
        for i in range(len(own) - 49):
            window = tuple(own[i : i + 50])
            first[window] = min(first.get(window, math.inf), order(d))
    expected = Counter()
    for (d, _), own in zip(rows, words, strict=True):
        cut = set()
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < order(d):
                cut.update(range(i, i + 50))
        expected[d, " ".join(w for i, w in enumerate(own) if i not in cut), len(own), len(cut)] += 1
    found = remove_shared_passages(table(spark, rows).repartition(7)).select("doc_id", "kept", "n_words", "n_removed").collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(r.n_removed > 0 for r in found) > 50


def test_shared_passages_of_an_empty_table(spark):
    assert remove_shared_passages(table(spark, [])).count() == 0


def ranked(rows, items, k):
    """Every item's best documents by the definition of the score."""
    terms = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(d, Counter(terms(t))) for d, t in rows]
    filled = [c for _, c in docs if c]
    total = sum(sum(c.values()) for c in filled)
    wanted = {}
    for i, t in items:
        wanted[i] = wanted.get(i, set()) | set(terms(t))
    out = []
    for i, own in wanted.items():
        scores = []
        for d, c in docs:
            norm = 50 + 50 * sum(c.values()) * len(filled) // total
            score = 0
            for t in own & c.keys():
                weight = math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * sum(t in f for f in filled) + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm))
            if score:
                scores.append((-score, d is None, d or 0))
        out += [(i, rank, None if null else d, -s) for rank, (s, null, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block", [2_000_000, 400])
def test_search_matches_the_definition_of_its_score(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "CELLS", 200)
    draw = random.Random(5)
    word = lambda: draw.choice(["the", "The", "É", "é", "a1", "x-y", "ße", "lo", "İ"]) + draw.choice("abc ")
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(word() for _ in range(draw.randrange(n)))
    rows = [(i, text(60)) for i in range(200)] + [(300, None), (301, ""), (None, "the a1 éa"), (None, "the a1 éa"), (7, text(9)), (302, "the " * 5000)]
    items = [(i, text(8)) for i in range(12)] + [(3, "lo loa"), (3, "lo loa"), (None, "éa"), (20, None), (21, "--"), (22, "never seen")]
    found = search_documents(table(spark, rows).repartition(5), spark.createDataFrame(items, "item_id int, text string"), k=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(rows, items, 20), key=str)


def test_search_without_documents_or_items(spark):
    some, none = table(spark, [(1, "a b")]), table(spark, [])
    assert search_documents(none, some, item_id="doc_id").count() == search_documents(some, none, item_id="doc_id").count() == 0


def test_middles_match_a_unit_by_unit_version(spark):
    rows = [(i, t) for i, (_, t) in enumerate(made_texts())] + [(None, "one two"), (900, "a <S> b"), (901, "<\U0001f600P>" * 9), (902, "x" * 100_000)]
    made = fill_in_middle(table(spark, rows))
    found = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restore_text(made.output, made.form).alias("restored"))
    expected = []
    for d, t in rows:
        t = t or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", t)
        digest = hashlib.sha256(f"1:{'' if d is None else d}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not t or re.search("<[PSM]>", t) or h[2] % 100 >= 90:
            expected.append((d, len(units), "plain", None, None, t, t))
        elif h[3] % 100 < 20:
            expected.append((d, len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}", t))
        else:
            expected.append((d, len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}", t))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert {r[2] for r in expected} == {"plain", "spm", "psm"}
