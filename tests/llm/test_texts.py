"""Text operators on small inputs made up for the tests, with nulls and empty texts."""

import os
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickfeatures.llm import bpe, decontamination, html_text, licenses, quality, token_files, toxicity

TEXTS = [
    "Hello, world! It's   fine.\n\n  Über-straße 1234 ", "", None, "aaaa aaaaaaaaab <|endoftext|> x", "日本語 🙂 é\x1c z",
    "the theory of thermal things " * 50, "İstanbul ΣΑΣ, don't.", " ", "\t\n", "TARİHİ, ok. İ.",
]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def _library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_bpe_equals_the_library_and_decodes(spark):
    library = _library("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_docs(spark), decoded=True)
    for row in bpe.decode_ids(encoded.withColumnRenamed("decoded_text", "first")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode(text, add_special_tokens=False).ids
        assert row.first == row.decoded_text == text


def test_token_files_round_trip_in_order(spark, tmp_path):
    library, start = _library("word_bpe_49k.json"), 0
    blocks, counts = token_files.write_tokens(_docs(spark), str(tmp_path / "tokens"))
    rows = token_files.read_tokens(blocks, counts).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(len(TEXTS)))
    for row in rows:
        expected = library.encode(TEXTS[row.id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected and row.start == start
        start += len(expected)


def test_token_files_of_empty_tables_and_null_ids(spark, tmp_path):
    named = spark.createDataFrame([("b", "x"), ("a", "y z")], "doc_id string, text string")
    read = token_files.read_tokens(*token_files.write_tokens(named, f"{tmp_path}/named"), "string")
    assert [r.id for r in read.orderBy("start").collect()] == ["a", "b"]
    kept = {}
    for name, rows in (("none", []), ("odd", [(3, None), (2, "Hello world"), (2, "Hello world"), (None, "")])):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        read = token_files.read_tokens(*token_files.write_tokens(docs, f"{tmp_path}/{name}"))
        kept[name] = [(r.id, r.start, len(r.tokens) // 4) for r in read.orderBy("start").collect()]
    assert kept == {"none": [], "odd": [(None, 0, 1), (2, 1, 3), (2, 4, 3), (3, 7, 1)]}


def test_token_stretches_decode_alone_and_show_damage():
    tokens = np.random.default_rng(2).geometric(0.01, 700_000).astype("<u2")
    table = token_files.Frequencies(np.bincount(tokens))
    data = token_files.encode_block(tokens, table)
    size = token_files.STATES * token_files.CHECKPOINT_STEPS
    assert (token_files.decode_stretch(data, len(tokens), 1, table) == tokens[size : 2 * size]).all()
    with pytest.raises(ValueError):
        token_files.decode_stretch(data[:-400] + bytes(400), len(tokens), 2, table)


def test_reordered_passages_leak(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    moved = "so Eta theta, iota kappa lambda mu then alpha beta gamma delta epsilon zeta end"
    partly = "alpha beta gamma delta epsilon and nothing else of it"
    docs = _docs(spark, [f"x {item} y", moved, partly, None, "", "alpha beta"])
    items = spark.createDataFrame([(7, item), (8, None), (9, "alpha beta")], "item_id long, text string")
    for block in (1, 1 << 20):
        found = decontamination.benchmark_leaks(docs, items, block_chars=block).orderBy("doc_id").collect()
        long_items = [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found if r.item_id == 7]
        assert long_items == [(0, 7, 1.0, 1), (1, 7, 1.0, 2)]
        assert [r.doc_id for r in found if r.item_id == 9] == [0, 1, 2, 5]  # two words in a row
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {3, 4}
    assert decontamination.drop_leaks(docs, items.where("item_id = 7")).count() == 4
    renamed = decontamination.benchmark_leaks(docs.withColumnRenamed("doc_id", "item_id"), items, id_col="item_id")
    assert renamed.columns[:2] == ["item_id", "benchmark_item_id"] and renamed.count() == 6


def test_coverage_matches_plain_greedy_tiling(spark):
    # Invented texts over a few words, so that runs repeat and overlap.
    draw = np.random.default_rng(9)
    items = [(i, " ".join(draw.choice(list("abcdef"), int(n)))) for i, n in enumerate(draw.integers(1, 30, 25))]
    texts = [" ".join(draw.choice(list("abcdefg"), 40)) for _ in range(30)]
    texts += [f"x {items[i][1]} y" for i in range(0, 25, 3)] + ["", "g"]

    def covered(item, text):
        """Marks the longest common run of unmarked words, the first one of equals, until none of five words is left."""
        item, text = [*item.split()], [*text.split()]
        total, least = len(item), min(5, len(item))
        tiles = 0
        while True:
            best = (0, 0, 0)
            for i in range(len(item)):
                for j in range(len(text)):
                    n = 0
                    while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < least:
                return tiles / total
            tiles += n
            item[i : i + n] = text[j : j + n] = [None] * n

    expected = {(d, i) for d, text in enumerate(texts) for i, item in items if covered(item, text) >= 0.8}
    docs = _docs(spark, texts)
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 8


def test_filters_judge_rows_with_null_and_repeated_ids(spark):
    # Made up: rows without an id, and one id with a good and a bad text.
    item, other = "alpha beta gamma delta epsilon zeta", "one two three four five six"
    rows = [(None, item), (None, "clean"), (1, other), (1, "also clean"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other)], "item_id long, text string")
    for block in (1, 1 << 20):
        kept = decontamination.drop_leaks(docs, items, block_chars=block).collect()
        assert sorted((r.text or "") for r in kept) == ["", "also clean", "clean"]

    good, bad = "A plain sentence with several different words number %d.", "$$$ ### $$$ ### %d"
    known = [(i, (good if i % 2 else bad) % i) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in known], "doc_id long, label int")
    odd = [(None, good % 901), (None, bad % 902), (900, good % 903), (900, bad % 904)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string")
    kept = quality.drop_low_quality(docs, labels).where("doc_id is null or doc_id = 900")
    assert sorted(r.text for r in kept.collect()) == [good % 901, good % 903]


def test_license_phrases_and_templates(spark):
    texts = ["Released under the MIT License.", "Licensed under the GNU General Public License, version 3", None,
             "CC BY-NC x cc by nc", "licensed under the gnu general private license version 3"]
    rows = licenses.license_mentions(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in rows] == [
        (1, 1, 1, "mit"), (0, None, None, "gpl-3"), (0, None, None, ""), (2, 0, 4, "cc-by-nc"), (0, None, None, ""),
    ]


def test_main_text_keeps_the_article_only(spark):
    page = (
        "<head><title>t</title><script>'</p>'</script></head><nav><a href=x>Menu</a></nav><div class='ad'>Buy it</div>"
        "<article><h1>Head &amp; shoulders</h1><p><b>Short\n one<br>two<p>Hm.</p><div class='comments'>I disagree</div>"
        "</article><footer>&copy; us</footer>"
    )
    assert html_text.main_text(page) == "Head & shoulders\n\nShort one two\n\nHm."
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert [len(r.text) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [36, 0, 0]


RUN = "The words of the text are such as an article has in it, and they go on for a while."


@pytest.mark.parametrize("tag", ["article", "div", "div class='layout with-sidebar'", "div class='post no-comments'"])
def test_main_text_does_not_hang_on_the_tag(tag):
    body = f"<h1>Title</h1><p>{RUN}</p><p><a href=x>{RUN} As a link.</a></p><p>{RUN}</p>"
    page = f"<nav><a href=x>Menu</a></nav><{tag}>{body}</{tag.split()[0]}><div class='cookie-notice'>{RUN}</div>"
    found = html_text.main_text(page).split("\n\n")
    assert found[:2] == ["Title", RUN] and found[-1] == RUN and len(found) == 4 - (tag != "article")


def test_stop_words_tell_text_from_lists():
    goods = "Hammer Screwdriver Pliers Wrench Saw Drill Chisel Mallet Level Clamp Vice File Rasp Plane Square"
    page = f"<p>Title</p><p>{RUN}</p><p>Short.</p><p>{RUN}</p><div>Tools</div><div>{goods}</div><div>More</div>"
    assert html_text.main_text(page) == f"Title\n\n{RUN}\n\nShort.\n\n{RUN}\n\nTools"
    # Without any running text in a known language, length decides.
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw oraz obdarzeni są rozumem."
    japanese = "すべての人間は、生まれながらにして自由である。"
    assert html_text.main_text(f"<div>{polish}</div><div>Tak.</div>") == f"{polish}\n\nTak."
    assert html_text.main_text(f"<nav><a>x</a></nav><div>{japanese}</div>") == japanese


@pytest.mark.parametrize("piece", ["<b ", '<i "> ', "<div>", "</section><div>", "<!-- ", "<a href='", "&amp"])
def test_long_broken_pages_take_linear_time(piece):
    begin = time.perf_counter()
    html_text.main_text(piece * 100_000)
    assert time.perf_counter() - begin < 10


def test_license_counts_match_plain_search_in_long_texts():
    text = "Under the MIT License. " * 30_000 + "cc by nc"
    words = licenses.words_of(text)
    begin = time.perf_counter()
    found = licenses.scan(text)
    assert time.perf_counter() - begin < 10
    assert found[:4] == (len(words), 30_001, 0, len(words) - 3)


def _labelled(spark, marks):
    """Invented texts; those with label 1 hold words of `marks`."""
    draw, plain = np.random.default_rng(3), [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        words = draw.choice(plain, 40).tolist()
        if i % 3 == 0:
            words[5:7] = draw.choice(marks, 2).tolist()
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.mark.parametrize(
    ("scores", "marks"), [(toxicity.toxicity_scores, ["badword", "worse"]), (quality.quality_scores, ["GOOD!!!!!!", "BEST!!!!!!!!"])]
)
def test_classifiers_tell_held_out_texts_apart(spark, scores, marks):
    table = _labelled(spark, marks)
    labels = table.where("doc_id % 4 != 0").select("doc_id", "label")
    rows = scores(table.select("doc_id", "text"), labels).join(table, "doc_id").collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 4 == 0 and r.label is not None]
    assert sum((r.score >= 0.5) == r.label for r in held) > 0.95 * len(held)
