"""Scoring, packing, masking and extraction on small made-up rows, against brute force where it exists."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transitnet.llm.benchmarks import benchmark_matches, closest_match
from transitnet.llm.fingerprints import add_fingerprints, add_next, build_lexicon, likeness
from transitnet.llm.language import fit_language_model, identify_language
from transitnet.llm.packing import pack_documents
from transitnet.llm.pages import extract_pages, main_text
from transitnet.llm.personal_data import find_personal_data, mask_personal_data
from transitnet.llm.sharding import assign_shards, lookup_table
from transitnet.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from transitnet.llm.words import hashed_words

ROWS = "doc_id long, text string"
# Made-up texts: null, empty, blank, one letter, repeated rows, a long word, characters outside the BMP.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "a"), (5, "one two three"), (5, "one two three"), (6, "x" * 70_000), (7, "\U0001f600 é ß " * 40)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "old", 1) for r in ODD], ROWS + ", score string, spans int").cache()


def test_words_hash_alike_wherever_they_stand():
    (_, _, hashes, offsets), = hashed_words(pa.array(["The cat, the CAT", None, "cat", "É é"]))
    assert offsets.tolist() == [0, 4, 4, 5, 7]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] == hashes[4] and hashes[5] == hashes[6]
    assert len(set(hashes.tolist())) == 3


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = lookup_table(names, 5003), lookup_table(names[:-1], 5003)
    assert np.ptp(np.bincount(before)) <= 1
    kept = before != 19
    assert (before[kept] != after[kept]).mean() < 0.15
    with pytest.raises(ValueError):
        lookup_table(names, 5000)


def test_shards_of_odd_rows(odd):
    placed = assign_shards(odd.withColumn("shard", F.lit("old")), "doc_id", ["a", "b"]).collect()
    assert len(placed) == len(ODD) and {r.shard for r in placed} <= {"a", "b"}
    assert len({r.shard for r in placed if r.doc_id == 5}) == 1
    assert assign_shards(odd.limit(0), "doc_id", ["a"]).count() == 0


def test_packing_covers_every_token_once(odd):
    pieces = pack_documents(odd.unionByName(odd.withColumn("doc_id", F.col("doc_id") + 10))).collect()
    sequences, docs = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences.setdefault(p.sequence_id, []).append(p)
        docs.setdefault(p.doc_id, []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert sum(p["length"] for p in own) <= own[0].window
    for doc_id, own in docs.items():
        copies = 2 if doc_id in (5, 15) else 1
        assert sum(p["length"] for p in own) == copies * own[0].doc_tokens
    assert docs[1][0]["ids"] == b"\1\0\0\0"


def test_personal_data_positions_and_masks(spark, odd):
    # Made-up contact data; the card number is a well-known test number.
    text = "é mail a.b@c.org, x@y.z_w@v.u ip 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 no 4111111111111112 tel +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing")], ROWS)
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert found[2] == found[3] == []
    assert all(text[s.start : s.end] == s.value for s in found[1])
    assert [(s.kind, s.value) for s in found[1]] == [
        ("email", "a.b@c.org"), ("email", "x@y.z"), ("email", "_w@v.u"), ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[2] is None and masked[3] == "nothing"
    assert masked[1] == "é mail [EMAIL], [EMAIL][EMAIL] ip [IP] 999.1.1.1 card [CARD] no 4111111111111112 tel [PHONE]."
    assert [r.spans for r in find_personal_data(odd).collect()] == [[]] * len(ODD)


def test_personal_data_far_into_long_texts(spark):
    # Made-up contact data, in texts with many more matches than one run of positions holds.
    draw = random.Random(9)
    parts = ["a.b@c.org", "x@y.z_w@v.u", "10.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "call +1 (555) 010-9999", "514 555-1234", "\U0001f600 é", "\n"]
    rows = [(i, " ".join(draw.choice(parts) for _ in range(n))) for i, n in enumerate([1, 5, 300, 3000])]
    docs = spark.createDataFrame(rows, ROWS)
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) < 256 for n in v.split("."))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(c.isdigit() for c in v) <= 15),
    }
    for r in find_personal_data(docs).collect():
        text = rows[r.doc_id][1]
        assert all(text[s.start : s.end] == s.value for s in r.spans)
        for kind, (pattern, valid) in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            assert [(s.start, s.end) for s in r.spans if s.kind == kind] == expected
        out, at = [], 0
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in r.spans):
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        assert masked[r.doc_id] == "".join(out) + text[at:]


def test_maximal_segments_match_the_recursive_definition():
    def split(values, low, high):
        best = max(((sum(values[i:j]), i - j, -i, i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, _, i, j = best
        return [*split(values, low, i), (i, j - 1), *split(values, j, high)]

    draw = random.Random(4)
    for _ in range(300):
        n = draw.randrange(1, 14)
        values = [draw.choice([-1.0, -1.0, draw.uniform(0.1, 4)]) for _ in range(n)]
        places = [i for i, v in enumerate(values) if v > 0]
        got = [(a, b) for a, b, _ in maximal_segments(places, [values[i] for i in places], 1.0)]
        assert got == split(values, 0, n)


def test_toxicity_learns_from_labels(spark, odd):
    # Made-up documents: "grk" and "vlm" stand in for abusive words.
    draw = random.Random(1)
    made = [" ".join(draw.choice(["sun", "sea", "sky", "tree", "bird"]) for _ in range(60)) for _ in range(200)]
    labelled = [(t + " grk vlm grk" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(made)]
    model = fit_toxicity(spark.createDataFrame([*labelled, (None, 0), ("sun", None)], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "sea GRK, vlm! sky"), (2, "sea sky sun"), (3, None)], ROWS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[3] == scores[2]
    assert all(0 <= r.score < 0.5 for r in score_toxicity(odd, model).collect())
    nothing = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert all(0 <= r.score < 0.5 for r in score_toxicity(odd, nothing).collect())


def test_language_of_held_out_texts(spark, odd):
    draw = random.Random(2)
    words = {"aa": ["kal", "mok", "tak"], "bb": ["éli", "oru", "ise"]}
    made = [(" ".join(draw.choice(words[k]) for _ in range(20)), k) for k in words for _ in range(60)]
    model = fit_language_model(spark.createDataFrame([*made, (None, "aa"), ("kal", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, "TAK kal. mok"), (2, "oru éli"), (3, "12 !"), (4, None)], ROWS)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert found[1][0] == "aa" and found[2][0] == "bb" and found[3] == found[4] == ("und", 0.0)
    assert identify_language(odd, model).count() == len(ODD)


def test_closest_match_against_dynamic_programming():
    draw = random.Random(3)
    for _ in range(300):
        pattern = [draw.randrange(3) for _ in range(draw.randrange(1, 9))]
        text = [draw.randrange(3) for _ in range(draw.randrange(0, 14))]
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
            row = new
        assert closest_match(pattern, text) == (min(row), row.index(min(row)))


def test_benchmark_items_are_found_with_edits(spark, odd):
    item = " ".join(f"w{i}" for i in range(20))
    edited = item.replace("w3", "zz").replace("w12 ", "").upper()
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"a b {item}, c"), (2, f"a {edited} b"), (3, item[:30]), (4, None)], ROWS)
    found = {r.doc_id: r.m for r in docs.select("doc_id", benchmark_matches(F.col("text"), items).alias("m")).collect()}
    assert [tuple(m) for m in found[1]] == [(7, 0, 2, 20)]
    assert [(m.item_id, m.distance) for m in found[2]] == [(7, 2)]
    assert found[3] == found[4] == []
    assert all(r[0] == [] for r in odd.select(benchmark_matches(F.col("text"), items.limit(0))).collect())


def test_fingerprints_and_next_documents(spark, odd):
    draw = random.Random(5)
    made = [(i * 3000, " ".join(f"t{draw.randrange(400)}" for _ in range(40))) for i in range(60)]
    made.append((1, made[0][1]))
    docs = spark.createDataFrame(made, ROWS)
    own = add_fingerprints(docs, build_lexicon(docs), {"text": "print"})
    found = {r.doc_id: r for r in add_next(own, "doc_id", {"print": "next_print", "text": "next_text"})
             .withColumn("near", likeness(F.col("print"), F.col("next_print"))).collect()}
    order = sorted((d for d, _ in made), reverse=True)
    texts = dict(made)
    assert {d: r.next_text for d, r in found.items()} == {d: texts[n] for d, n in zip(order, order[1:] + order[:1], strict=True)}
    assert found[1].near == 1.0 and found[1].print == found[0].print
    assert all(0 <= r.near <= 1 for r in found.values())
    assert add_next(add_fingerprints(odd, build_lexicon(odd), {"text": "print"}), "doc_id", {"print": "n"}).count() == len(ODD)


def test_fingerprints_tell_texts_apart_by_every_lexicon_term(spark):
    # Made-up texts: pairs of lexicon terms, words that occur once, signs only, and many copies of one text.
    made = [f"w{i} w{(i + 1) % 40}" for i in range(40)] + ["once", "only here", "!!", "??", ""] + ["copied passage"] * 30
    docs = spark.createDataFrame(list(enumerate(made)), ROWS)
    found = add_fingerprints(docs, build_lexicon(docs), {"text": "print"}).collect()
    prints = {r.text: r.print for r in found}
    assert len(set(prints.values())) == len(prints) == 46
    assert [t for t, p in prints.items() if not p.strip("-")] == [""]


def test_copies_do_not_push_terms_out_of_the_lexicon(spark):
    made = [f"w{i} w{(i + 1) % 40}" for i in range(40)]
    once, often = (build_lexicon(spark.createDataFrame(list(enumerate(made + made[:1] * n)), ROWS)).first()[0] for n in (0, 50))
    assert once == often and any(once)


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p</style><script>var a='</p>';</script></head><body><nav><a href=/x>Menu</a></nav>"
        "<div class='ad'>Buy</div><article><h1>Head &amp; {0}</h1><p>First  <b>bold</b>\n{0}<p>Second&nbsp;{0}<div class=comments><p>Me too</div>"
        "<form>Name</form></article><footer>&copy;</footer></body></html>"
    )
    plain = "<body><div><p>Site name</p></div><div id=x><p>Story {0}</p></div></body>"
    made = [(i, "http://a.org/" + str(i), page.format(i)) for i in range(6)] + [(i, "http://b.org/" + str(i), plain.format(i)) for i in range(10, 17)]
    made += [(90, None, None), (91, "http://a.org", ""), (92, "x", "text < only")]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head & 3\nFirst bold 3\nSecond 3"
    assert found[12] == "Story 12"
    assert found[90] == found[91] == "" and found[92] == "text < only"
    assert not re.search("Menu|Buy|Name|Me too", " ".join(found.values()))


def test_names_around_and_on_an_article_do_not_drop_it():
    keep = lambda html: main_text(html, lambda token: False)
    assert keep("<main class='content has-sidebar'><p>Story</main>") == "Story"
    assert keep("<article class='post comments-open share'><p>Story</article>") == "Story"
    assert keep("<div class='layout-with-sidebar'><p>Story</div><div class=sidebar>Links</div>") == "Story"
    assert keep("<div class=sidebar><div id=widget><p>Lead<main><p>Story</main></div></div><div class=share>Send</div>") == "Story"
    assert keep("<main><div class=sidebar><article class=share><p>Story</article></div><div class=widget><article>More</article></div></main>") == "Story\nMore"
    assert keep("<main><article><p>Story</article><div id=comments><article><p>Me too</article></div></main>") == "Story"
    assert keep("<article><p>Story<div class=comments><article class=comment><p>Me too</article></div></article>") == "Story"


def test_untidy_attributes_and_compound_names():
    keep = lambda html: main_text(html, lambda token: False)
    assert keep("<p title=don't>Story one.</p><p>It's here.</p><p>End</p>") == "Story one.\nIt's here.\nEnd"
    assert keep('<p class="a"">Story</p>') == keep("<p title='a > b' class = \"c>d\">Story</p>") == "Story"
    assert keep("<p class='never closed>Story</p>") == "Story"
    for name in ("comment-list", "ad-slot", "cookie-banner", "post_comments"):
        assert keep(f"<article><p>Story<div class={name}><p>Other</p></div></article>") == "Story"
        assert keep(f"<div class={name}>Other</div><div><p>Story</div>") == "Story"
    assert keep("<div class='no-sidebar comments-open'><p>Story</div>") == "Story"
    assert keep("<header>Site</header><article><header><h1>Head</h1></header><p>Story</article>") == "Head\nStory"


def test_copies_of_a_page_are_not_its_template(spark):
    # Made-up pages without an article element: one page stored many times, and another one.
    story = "<body><div><h1>Head</h1><p>First</p><p>Second</p></div></body>"
    made = [(i, f"http://c.org/{i}", story) for i in range(9)] + [(9, "http://c.org/9", "<body><div><p>Other</p></div></body>")]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(9), "Head\nFirst\nSecond"), 9: "Other"}
