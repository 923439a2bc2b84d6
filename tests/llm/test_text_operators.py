"""Document operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm.decontamination import find_benchmark_passages
from panelspark.llm.line_dedup import align, remove_repeated_lines, repeated_blocks
from panelspark.llm.main_text import _nearest, extract_main_text, main_text
from panelspark.llm.ngram_join import _part_candidates, join_similar_documents
from panelspark.llm.quality_rules import RULES, Text, abuse_rule, apply_quality_rules, order_rules
from panelspark.llm.resampling import resample_documents
from panelspark.llm.token_counts import count_tokens
from panelspark.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, item_id string"


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Nulls, blanks, copies, near copies, a very long text, odd and control characters."""
    long = words(1, 120)
    return {
        1: long, 2: long, 3: long + " tail", 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "ONE", 9: "one two",
        10: words(2, 30_000), 11: "é ß <|endoftext|> 日本 ½ x\x0b" + words(3, 60), 12: "a b a b a b a b " * 20,
        13: words(4, 70) + "\n" + words(5, 70), 14: words(4, 70) + "\nx " + words(6, 70), 15: "### " * 90,
        16: "nul\x00 bell\x07s \x1b[0m \x7f",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash") for i, t in texts.items()], SCHEMA).repartition(3)


def test_token_counts_match_the_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(documents, path).collect():
        text = texts[row.doc_id] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 2048)


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    write_token_files(documents, path, f"file://{tmp_path}/ids")
    found = {row.doc_id: row for row in read_token_files(spark, f"file://{tmp_path}/ids").collect()}
    start = 0
    for key in sorted(texts):
        expected = [*library.encode(texts[key] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[key].ids, "<u4").tolist() == expected
        assert found[key].start == start
        start += len(expected)


def test_quality_figures(documents, texts):
    for row in apply_quality_rules(documents).collect():
        text = texts[row.doc_id] or ""
        own = re.findall("[^\x20\x09-\x0d]+", text)
        places: dict[tuple, list[int]] = {}
        for at in range(len(own) - 2):
            places.setdefault(tuple(own[at : at + 3]), []).append(at)
        repeated = {at + step for found in places.values() if len(found) > 1 for at in found for step in range(3)}
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.base_failed == failed
        assert not (failed and row.kept)
    assert {row.doc_id for row in apply_quality_rules(documents).filter("kept").collect()} >= {1, 2, 3, 10, 13}


def test_a_dominant_word_is_found_at_any_rhythm(spark):
    own = words(8, 128).split()
    own[1::4] = ["sale"] * 32
    own[2] = "sale"
    row = apply_quality_rules(spark.createDataFrame([(1, " ".join(own))], "doc_id long, text string")).first()
    assert row.failed_rule == "one word makes up a quarter of the text"


def test_abusive_words_are_learned_from_labels(spark):
    # Made-up texts: "zörg" and "zilp" stand for abuse; clean texts write about "trash" too.
    def text(seed: int, *more: str) -> str:
        return " ".join([words(seed, 100), *more])

    rows = [(i, text(i, "Zörg", "zilp", "trash") if i % 4 == 0 else text(i, "trash", "trash")) for i in range(80)]
    rows += [(100, text(100, "zörg", "ZILP")), (101, text(101, "trash", "trash", "trash")), (102, text(102, "zilp")), (103, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    rule = abuse_rule(docs, labels)
    failed = {r.doc_id: r.failed_rule for r in apply_quality_rules(docs, [*RULES, rule]).collect()}
    assert {key for key, name in failed.items() if name == rule.name} == {*range(0, 80, 4), 100}
    assert not abuse_rule(docs, labels.limit(0)).rejects(Text(b"zilp zilp", 2, 8, 0, 1, 0))


def test_rule_order_does_not_change_verdicts(documents):
    backwards = {r.doc_id: r.kept for r in apply_quality_rules(documents, RULES[::-1]).collect()}
    assert backwards == {r.doc_id: r.kept for r in apply_quality_rules(documents).collect()}
    assert {rule.name for rule in order_rules(documents)} == {rule.name for rule in RULES}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(spark, texts, width, percent):
    base = words(7, 90).split()
    rows = dict(texts)
    for copy in range(60):  # near copies that differ in up to four words
        own = list(base)
        for change in range(copy % 5):
            own[(copy * 7 + change * 19) % 90] = f"new{copy}x{change}"
        rows[100 + copy] = " ".join(own)
    sets = {}
    for key, text in rows.items():
        own = (text or "").lower().split() if key != 11 else re.findall("[^\x20\x09-\x0d]+", text.lower())
        sets[key] = {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()
    group = {key: key for key in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame([(key, text) for key, text in rows.items()], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar_documents(df, width, percent).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}


def test_common_shingles_alone_make_no_candidates(spark):
    # Texts made up of 15 words: every run of three is in about 60 of them, but no two texts are alike.
    rows = [(seed, " ".join(random.Random(seed).choices("abcdefghijklmno", k=200))) for seed in range(1000)]
    assert _part_candidates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).count() < 20


def test_long_regular_words_are_told_apart(spark):
    # Made-up words of 1024 letters, each the other with "a" and "b" swapped.
    word = "".join("ab"[place.bit_count() % 2] for place in range(1024))
    swapped = word.translate(str.maketrans("ab", "ba"))
    rows = [(1, word), (2, swapped), (3, f"{word} x y {swapped} x y")]
    found = join_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {tuple(row) for row in found} == {(1, 1, 1), (2, 1, 2), (3, 4, 3)}


def test_benchmark_passages_are_found_and_cut(spark, documents):
    passage = " ".join(words(1, 120).split()[20:45])
    items = [("a", passage), ("b", "One"), ("c", None), ("d", words(99, 30)), ("a", passage)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.document.doc_id: r for r in find_benchmark_passages(documents, benchmark, cut=True).collect()}
    assert {key for key, row in found.items() if row.n_hit} == {1, 2, 3, 7, 8, 9}
    assert (found[1].n_words, found[1].n_hit, found[1].items) == (120, 25, ["a"])
    assert passage not in found[1].text and len(found[1].text) == len(words(1, 120)) - len(passage)
    assert (found[9].text, found[9].spans[0].end, found[4].text) == (" two", 3, None)
    assert found[1].document.item_id == "clash"
    assert not find_benchmark_passages(documents, benchmark.limit(0)).filter("n_hit > 0").count()


def test_alignment_finds_common_runs():
    assert align("xabcy", "zabcw") == [(1, 1), (2, 2), (3, 3)]
    assert align("abc", "abc") == [(0, 0), (1, 1), (2, 2)]
    assert align("", "abc") == []


def test_repeated_blocks_stay_in_the_first_document(documents, texts):
    found = {r.doc_id: r for r in remove_repeated_lines(documents).collect()}
    assert found[1].text == texts[1] and found[2].text == "" and found[4].text is None
    assert found[13].text == texts[13] and found[14].text == "x " + words(6, 70)
    assert sum(r.n_removed_lines for r in found.values()) == 2


def test_blocks_without_rare_lines_are_found(spark):
    a, b, c, x, y, z = (words(seed, 8) for seed in range(20, 26))
    rows = {
        1: [x, a, b, c, y, a, b, c, z], 2: ["other", a, b, c, "end"], 3: ["more", a, b, c, "mid", a, b, c, "last"],
        4: [words(30, 8), "p q", words(31, 8)], 5: ["r s", words(32, 8)],
        6: [words(30, 8), words(31, 8), words(32, 8)], 7: [words(30, 8), words(31, 8), words(32, 8)],
    }
    df = spark.createDataFrame([(key, "\n".join(own)) for key, own in rows.items()], "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(df).collect()}
    changed = {2: "other\nend", 3: "more\nmid\nlast", 7: ""}
    assert found == {key: changed.get(key, "\n".join(own)) for key, own in rows.items()}


def test_repeated_blocks_match_all_common_runs():
    pick = random.Random(5)
    for _ in range(300):
        earlier, later = (pick.choices(range(5), k=pick.randint(1, 14)) for _ in range(2))
        size = [0, 3, 5, 7, 12]
        held = {tuple(earlier[i:k]) for i in range(len(earlier)) for k in range(i + 1, len(earlier) + 1)}
        expected = {
            j for i in range(len(later)) for k in range(i + 1, len(later) + 1)
            if tuple(later[i:k]) in held and sum(size[line] for line in later[i:k]) >= 15 for j in range(i, k)
        }
        assert repeated_blocks(earlier, later, [size[line] for line in later], 15) == sorted(expected)


def test_reversed_long_texts_take_linear_time():
    lines = list(range(200_000))
    assert repeated_blocks(lines, lines[::-1], [25] * len(lines), 20) == lines
    assert repeated_blocks(lines, lines[::-1], [5] * len(lines), 20) == []


def test_resampling_prefers_texts_like_the_good_ones(spark):
    # Made-up texts: the bad ones use other words.
    rows = [(i, words(i, 80) if i % 4 else " ".join(f"zz{(i * j) % 50}" for j in range(80))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 3)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in resample_documents(docs, labels, share=0.6).collect()}
    assert len(kept) == 402 and sum(kept.values()) == 241 and not kept[1000] and not kept[1001]
    held_out = [i for i in range(400) if i % 3 and kept[i]]
    assert sum(i % 4 > 0 for i in held_out) > 0.95 * len(held_out)


def test_main_text_leaves_side_content_out(spark):
    page = (
        "<header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-note'>We use cookies.</div><article><h1>A &amp;amp; b</h1>"
        "<p>First<br>line &lt;x&gt;<div class=ad>Buy now</div><p>End.</article><section id=comments><p>Nice one</section><footer>c</footer>"
    )
    assert main_text(page) == "A &amp; b\n\nFirst line <x>\n\nEnd."
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (4, "u", "<script>if (a<b) x()</script>")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.n_chars) for r in found][:3] == [(1, len(main_text(page))), (2, 0), (3, 0)] and len(found) == 5


@pytest.mark.parametrize("name", ["site has-sidebar", "no-comments", "elementor-widget-text-editor", "sidebar-right"])
def test_names_of_wrappers_do_not_hide_the_article(name):
    side = "<div class='site-footer'>Imprint</div><div class=comments><article>Nice one</article></div>"
    assert main_text(f"<div class='{name}'><article><p>The text.</article>{side}</div>") == "The text."
    if name != "sidebar-right":
        text = " ".join(["This is the text of the page."] * 6)
        assert main_text(f"<div class='{name}'><p>{text}</div><div class='comment-list'>Nice one</div>") == text
    assert main_text(f"<aside class='{name}'><article>Other pages</article></aside>") == ""


@pytest.mark.parametrize("text", [
    "Полный текст статьи о погоде и о том, как менялся климат в разных частях страны за последние сто лет наблюдений. " * 3,
    "这是一篇关于天气的文章，讲述过去一百年里各地气候的变化，以及人们如何记录这些变化，并且说明了观测方法。" * 3,
])
def test_pages_in_other_languages_keep_their_text(text):
    page = f"<nav><a href=/>Home</a></nav><h1>{text[:12]}</h1><div>{text}</div><div class=ad>{text}</div>"
    assert main_text(page) == f"{text[:12].strip()}\n\n{text.strip()}"


def test_article_is_judged_by_its_blocks():
    text = " ".join(["This is the text of the page, and it has more to say."] * 4)
    page = (
        f"<main><p>{text}</p><section id='legal'><p>{text}</p></section><div class='search-results'><p>{text}</p></div>"
        f"<p class='ad'>{text}</p><p>We use cookies. Accept our privacy policy to go on.</p>"
        f"<p>Press <button>Save</button> to keep it, as the text of the page says.</p></main>"
    )
    assert main_text(page) == "\n\n".join([text] * 3 + ["Press to keep it, as the text of the page says."])


def test_undecided_blocks_follow_the_nearest_decided_one():
    assert _nearest([None, None]) == [True, True] and _nearest([]) == []
    assert _nearest([None, False, None, None, True, None]) == [False, False, False, True, True, True]
    assert _nearest([False, None, True]) == [False, True, True]


@pytest.mark.parametrize("tag", ["<b ", "<div class='", "<div><p>", "<!--", "<script ", "</div>", "<"])
def test_unclosed_tags_take_linear_time(tag):
    began = time.perf_counter()
    main_text(tag * (1_000_000 // len(tag)))
    assert time.perf_counter() - began < 20


def test_empty_tables(spark, documents):
    nothing = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not join_similar_documents(nothing).count()
    assert not apply_quality_rules(nothing).count()
    assert not remove_repeated_lines(nothing).count()
    assert not resample_documents(nothing, labels).count()


def test_a_damaged_block_is_noticed():
    from panelspark.llm.range_coder import decode, encode

    ids = np.random.default_rng(0).integers(0, 65_536, 5000)
    codes, checksums = encode(ids)
    assert decode(codes, checksums, 5000).tolist() == ids.tolist()
    assert checksums[0] == zlib.crc32(ids[:2048].astype("<u4").tobytes())
    codes[1] = bytes([codes[1][0] ^ 1]) + codes[1][1:]
    with pytest.raises(ValueError, match="damaged"):
        decode(codes, checksums, 5000)


def test_codes_take_what_the_frequencies_of_ids_allow():
    from panelspark.llm.range_coder import decode, encode

    ids = np.random.default_rng(0).geometric(0.01, 100_000) * 40 % 60_000
    codes, checksums = encode(ids)
    assert decode(codes, checksums, len(ids)).tolist() == ids.tolist()
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert sum(map(len, codes)) * 8 < 1.03 * len(ids) * -(shares * np.log2(shares)).sum()
