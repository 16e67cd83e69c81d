"""Near duplicates and repeated passages against brute force on small made-up texts."""

import random

import corpus_pipeline
from transitnet.llm.near_duplicates import near_duplicates, prefix_length
from transitnet.llm.repeats import remove_repeats

ROWS = "doc_id long, text string"


def made_texts():
    """Texts with exact copies, edited copies, shared passages, runs of one word, and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randrange(2, 7)))
    base = [[word() for _ in range(draw.randrange(20, 90))] for _ in range(25)]
    passage = [word() for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base * 3:
        edited = list(b)
        for _ in range(draw.randrange(4)):
            edited[draw.randrange(len(edited))] = word()
        texts.append(" ".join(edited))
    texts += [" ".join([word(), *passage, word()]) for _ in range(20)]
    texts += ["ab " * 120, "ab " * 90, "z" * 350, None, "", None, "one", "one", "two words", "\n"]
    order = draw.sample(range(1000), len(texts))
    return list(zip(order, texts, strict=True))


def test_near_duplicates_match_brute_force(spark):
    rows = made_texts()
    words = {d: (t or "").split() for d, t in rows}
    sets = {d: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for d, w in words.items()}
    links = {d: {e for e in sets if e != d and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])} for d in sets}
    classes = {}
    for d in sorted(sets):
        todo = [d]
        while todo:
            e = todo.pop()
            if e not in classes:
                classes[e] = d
                todo += links[e]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == {d: (classes[d], len(links[d])) for d in sets}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], ROWS)).count() == 0


def test_prefixes_shorten_until_the_target_recall():
    assert prefix_length(0.99) == 8 > prefix_length(0.8) > prefix_length(0.5) >= 1


def test_repeats_match_brute_force(spark):
    rows = made_texts()
    seen, kept = set(), {}
    for d, t in sorted(rows):
        data = (t or "").encode()
        cut = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                cut[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(c and (i == 0 or not cut[i - 1]) for i, c in enumerate(cut))
        kept[d] = (bytes(b for b, c in zip(data, cut, strict=True) if not c), sum(cut), spans)
    found = remove_repeats(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == kept
    assert any(n for _, n, _ in kept.values())


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], ROWS)).count() == 0


def test_repeats_beside_null_and_shared_keys(spark):
    draw = random.Random(9)
    passage, *own = ("".join(draw.choice("abcdefgh ") for _ in range(150)) for _ in range(6))
    # Keys that a float can't hold, a null key, and one key for two different texts.
    rows = [(2**60 + 1, passage), (2**60 + 3, own[0] + passage), (None, own[1] + passage), (None, own[2]), (7, own[3] + passage), (7, own[4])]
    found = remove_repeats(spark.createDataFrame(rows, ROWS).coalesce(1)).collect()
    assert {r.text: bytes(r.kept).decode() for r in found} == {passage: passage} | {t: t.removesuffix(passage) for _, t in rows[1:]}


def test_near_duplicate_stage_keeps_rows_with_null_and_shared_ids(spark):
    words = lambda start: " ".join(f"w{i}" for i in range(start, start + 60))
    rows = [(1, words(0)), (2, words(0) + " end"), (None, words(100)), (None, words(100)), (None, words(200)), (None, words(0) + " more"),
            (5, words(300)), (5, words(400)), (5, words(400)), (None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, ROWS), "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, {rows[i] for i in (0, 2, 4, 6, 7, 9)}))
