"""Text operators against brute force, libraries and round trips, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from vidstar.llm import (byte_bpe, chat_format, decontamination, licence_scan, line_dedup, near_duplicates, page_text,
                         quality_rules, repeated_spans, textbytes, token_counts)
from vidstar.llm.pretokens import PATTERN
from vidstar.llm.suffix_arrays import suffix_array

SCHEMA = "doc_id long, text string, lang string, ids string, n_words long, removed_lines long"
LOWER = {c: c + 32 for c in range(65, 91)}
random.seed(7)
VOCABULARY = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 8))) for _ in range(3000)]


def words(n):
    return random.choices(VOCABULARY, k=n)


def edited(text, edits):
    parts = text.split(" ")
    for _ in range(edits):
        parts[random.randrange(len(parts))] = random.choice(VOCABULARY)
    return " ".join(parts)


def made_up_texts():
    """Made-up documents: copies, near copies, shared lines and odd texts."""
    base = [" ".join(words(80)) + "\n" + " ".join(words(40)) for _ in range(12)]
    texts = base + base[:4] + [edited(t, k) for t in base[:6] for k in (1, 2, 4, 7, 12)]
    texts += ["\n".join([" ".join(words(30)), base[7].split("\n")[0], " ".join(words(10))]) for _ in range(4)]
    texts += [None, "", " \t\n", "one", "One", "a b c d e", "ab " * 5000, "é漢😀 'tis don't x " * 30, "<|endoftext|> it's", "x" * 3000, "All Rights\nreserved. CC-BY"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_token_counts_equal_the_library(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs, texts, empty):
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0


def test_long_words_that_are_built_to_collide_stay_apart(spark):
    # Made-up words: each letter tells whether its position has an odd number of ones; the other word swaps the letters.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    two = one.translate({97: 98, 98: 97})
    df = spark.createDataFrame([(1, f"x {one}"), (2, f"x {two}"), (3, one + two)], "doc_id long, text string").coalesce(1)
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in df.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, path).collect()} == {i: len(library.encode(t)) for i, t in texts.items()}
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()} == texts


def test_measures_and_duplicates_tell_colliding_words_and_lines_apart(spark):
    # Made-up words as above, as lines, as repeated windows and as whole texts.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    two = one.translate({97: 98, 98: 97})
    rows = [(1, f"{one}\n{two}\n{one}"), (2, f"{one} a b c d e f g {two} a b c d e f g"), (3, one), (4, two), (5, one)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    measured = {r.doc_id: (r.n_dup_lines, r.n_repeat_words) for r in quality_rules.judge_documents(
        df.selectExpr("*", "'en' AS lang"), spark.createDataFrame([], "doc_id long, quality int")).collect()}
    assert measured == {1: (1, 0), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0)}
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df).collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 3}
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(df.where("doc_id > 2")).where("text <> ''").collect()} == {3, 4}


def counted_by_hand(text):
    """The quality measures of one text, word by word and line by line."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures_equal_counting_by_hand(docs, texts, spark):
    short = {i: t for i, t in texts.items() if len(t or "") < 5000}
    extra = {1000: "a b c d e f g h i a b c d e f g h i\n \n \nx\nx\r\nx", 1001: "# <b> " * 12 + "\n" + " ".join(words(90)), 1002: " ".join(["é漢"] * 30)}
    df = docs.select("doc_id", "text", "lang").where(~docs.doc_id.isin([i for i in texts if i not in short])).union(
        spark.createDataFrame([(i, t, None) for i, t in extra.items()], "doc_id long, text string, lang string"))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
             for r in quality_rules.judge_documents(df, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    assert found == {i: counted_by_hand(t) for i, t in (short | extra).items()}


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("largest_shard", [10_000, 1])
def test_repeated_spans_equal_brute_force(docs, texts, empty, monkeypatch, largest_shard):
    monkeypatch.setattr(repeated_spans, "SHARD_CONTEXTS", largest_shard)
    seen, size = {}, repeated_spans.LENGTH
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    for body in bodies.values():
        for i in range(len(body) - size + 1):
            seen[body[i : i + size]] = seen.get(body[i : i + size], 0) + 1
    for row in repeated_spans.remove_repeated_spans(docs).collect():
        body = bodies[row.doc_id]
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - size + 1):
            if seen[body[i : i + size]] > 1:
                gone[i : i + size] = True
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(body), gone.sum(), bytes(np.frombuffer(body, np.uint8)[~gone]))
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_suffix_array_equals_sorting():
    for size in range(60):
        text = bytes(random.choices(b"aabc", k=size))
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_removed_lines_match_an_earlier_one_and_kept_lines_do_not(docs, texts, empty):
    gone = {r.doc_id: set(r[-1] or ()) for r in line_dedup.clean_documents(docs).collect()}
    lines = [(frozenset(line.translate(LOWER).split()), n in gone[i]) for i, t in texts.items() for n, line in enumerate((t or "").split("\n"))]
    for at, (one, removed) in enumerate(lines):
        matches = [r for two, r in lines[:at] if one and 100 * len(one & two) >= 90 * len(one | two)]
        assert bool(matches) if removed else all(matches)
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_that_repeat_are_removed(spark):
    rows = [(1, "All rights reserved.\n\none two"), (2, "three\n\nall rights reserved.\n" + "ab " * 50), (3, "ab " * 50 + "\nthree four"), (4, "one two")]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "three\n\n" + "ab " * 50, 3: "three four"}


def test_quality_measures_and_cutoffs(spark, empty):
    good = [" ".join(words(60)) for _ in range(400)]
    bad = [" ".join(w + "###" for w in words(60)) for _ in range(60)]
    rows = [(i, t, "en", "x", 1, 2) for i, t in enumerate([*good, *bad, None, "", "too short"])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 460)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert {i for i, r in judged.items() if r.kept} == set(range(400)) and judged[460].base_failed
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()} == set(range(400))
    assert all(r.kept for i, r in ((r.doc_id, r) for r in quality_rules.judge_documents(docs, labels.limit(0)).collect()) if i < 460)
    assert quality_rules.judge_documents(empty, labels).count() == 0
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)


def test_languages_without_enough_labels_lose_no_document_to_learned_cutoffs(spark):
    # Made-up languages: 400 good labels in one, 30 in another whose words are long, none in documents without a language.
    rows = [(i, " ".join(words(60)), "en") for i in range(400)] + [(400 + i, " ".join(w + "###" for w in words(60)), "en") for i in range(60)]
    rows += [(500 + i, " ".join(w + "###" for w in words(60)), "xx" if i < 30 else None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(not 400 <= i < 500)) for i, _, _ in rows if i < 530], "doc_id long, quality int")
    expected = {*range(400), *range(500, 540)}
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()} == expected
    assert {r.doc_id for r in quality_rules.judge_documents(docs, labels).where("kept").collect()} == expected


def test_edited_benchmark_passages_are_found(spark, docs, empty):
    items = [" ".join(words(40)) for _ in range(8)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    rows = []
    for i, item in enumerate(items):
        changed = list(item)
        for _ in range(len(item) // 20):
            changed[random.randrange(len(changed))] = "Z"
        rows.append((i, " ".join(words(50)) + "\n" + "".join(changed).upper() + " " + " ".join(words(5))))
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(8)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontamination.benchmark_passages(empty, benchmark).count() == 0


def least_edits(item, text):
    """Least edit distance of an item to any part of a text, row by row."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_passages_equal_a_search_for_every_item_everywhere(spark):
    # Made-up items of several lengths, copied with too many, just enough and no edits at spread places.
    items = [" ".join(words(40))[:size] for size in (12, 20, 45, 62, 100, 101)]
    rows = []
    for item in items:
        for edits in range(len(item) // 20 + 2):
            changed = list(item)
            for k in range(edits):
                changed[(2 * k + 1) * len(item) // (2 * edits)] = ["", "é", "zz"][k % 3]
            rows.append((len(rows), " ".join(words(8)) + " " + "".join(changed) + " x"))
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    expected = {(i, n, d) for i, text in rows for n, item in enumerate(items) if (d := least_edits(item, text)) <= len(item) // 20}
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == expected and len(expected) > 15


def test_conversations_are_read_back(spark):
    # Made-up turns that imitate control strings.
    turns = [(1, 0, "user", "<|end|> <\\|turn|>"), (1, 1, "assistant", " <|text|>\n\n é😀 "), (1, 2, None, None), (1, 3, "assistant", "<"), (2, None, "assistant", "")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns, tokenizer_path("byte_bpe_50k.json"))
    found = {r.conv_id: r for r in chat_format.digests(formatted).collect()}
    loss = " <|text|>\n\n é😀 <"
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (4, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)


def test_main_text(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav>{}<footer>f</footer></body></html>"
    article = "<div class='ad'>buy</div><article><h1>A &amp; B</h1><p>some <b>bo</b>ld<br>text {}<section class=comments>no</section></article>"
    rows = [(i, "http://a.example/x", page.format(article.format(i))) for i in range(4)]
    rows += [(10 + i, "http://b.example/", page.format(f"<div>same everywhere</div><p>own {i}</p>")) for i in range(4)]
    rows += [(20, None, None), (21, "x", "<p>un<closed 'quote")]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(4)] == [f"A & B some bold text {i}" for i in range(4)]
    assert [found[10 + i] for i in range(4)] == [f"own {i}" for i in range(4)] and found[20] == ""


def test_main_text_is_kept_whatever_classes_and_layouts_say(spark):
    # Made-up pages: class names that only tell what a page has, teasers marked as articles, and blocks that one page alone has.
    body = "a long text that is the point of the page"
    rows = [(1, "http://a.example/", f"<div class='site has-sidebar'><article>{body}</article><div class=sidebar>x</div></div>"),
            (2, "http://b.example/", f"<article class='post no-comments'>{body}</article>"),
            (3, "http://c.example/", f"<div><p>{body}</p></div><article>teaser</article><article>other</article>")]
    rows += [(10 + i, "http://d.example/", f"<div>menu</div><p>{body} {i}</p>" + "<blockquote>only here</blockquote>" * (i == 2)) for i in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: body, 2: body, 3: f"{body} teaser other", **{10 + i: f"{body} {i}" + " only here" * (i == 2) for i in range(5)}}
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_notice_of_few_pages_is_template_however_varied_the_host(spark):
    # Made-up pages: every other one has a notice, the rest have 1,100 elements each that no other page has.
    odd = lambda i: "".join(f"<x{i}-{j}>w</x{i}-{j}>" for j in range(1100))
    rows = [(i, "http://a.example/", f"<p>own {i}</p>" + (odd(i) if i % 2 else "<legal>all rights</legal>")) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert found == {i: f"own {i}" + " w" * 1100 * (i % 2) for i in range(8)}


def test_licences(docs, texts, empty, spark):
    notice = spark.createDataFrame([(1, "x y. Licensed under the Apache License, Version 2.0!", "cc by cc by"), (2, "the apache", "")], "doc_id long, text string, body string")
    found = {r.doc_id: r for r in licence_scan.scan_licences(notice).collect()}
    assert (found[1].labels, found[1].base_labels, found[2].labels) == ("apache-2.0", "", "")
    last = {r.doc_id: r for r in licence_scan.scan_licences(docs).collect()}[max(texts)]
    assert (last.n_words, last.n_base, last.first_word, last.last_word, last.base_labels) == (5, 2, 0, 3, "cc-by,reserved")
    assert licence_scan.scan_licences(empty).count() == 0


def test_every_quoted_licence_is_labelled(spark):
    # Made-up texts: all notices in one text, and the last one after many words of the others; the rest makes words common.
    notices = [notice for _, notice, _ in licence_scan.NOTICES]
    scattered = " ".join(random.sample(" ".join(notices).split(), 100))
    rows = [(1, " x ".join(notices)), (2, f"{scattered} x {notices[-1]}"), (2, f"{scattered} x {notices[-1]}")]
    rows += [(10 + i, " ".join(words(20)) + " the of to software") for i in range(40)]
    found = {r.doc_id: r for r in licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found[1].labels.split(",")) == {label for label, _, _ in licence_scan.NOTICES} and found[1].score == 1
    assert "mpl-2.0" in found[2].labels.split(",")


def test_text_parts_keep_rows():
    parts = list(textbytes.texts_of(pa.array(["ab", None, "c" * 50, "d"]), 10))
    assert [p.first for p in parts] == [0, 2, 3] and sum(len(p.offsets) - 1 for p in parts) == 4
