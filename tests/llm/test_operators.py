"""Each corpus operator on small rows, odd ones included. Texts, secrets and pages are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from trackerlake.llm import byte_bpe, jobs, language_id, license_notices, main_text, multiset_fingerprint, near_duplicates
from trackerlake.llm import quality_divergence, secret_spans, site_quality, source_mix, storage

WORDS = "river stone lamp garden winter cloud bridge copper valley engine paper signal harbor meadow".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, node string, row int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    long = prose(1, 200)
    near = long.split()
    near[100] = "changed"
    rows = [(i, prose(i + 10, 40 + i), "en", "a") for i in range(12)]
    rows += [(20, long, "en", "b"), (21, long, "en", "b"), (22, " ".join(near), None, None), (20, long, "en", "b")]
    rows += [(30, None, "en", "c"), (31, "", "en", "c"), (32, "  \n\t ", None, "c"), (None, prose(5, 30), "en", None)]
    rows += [(40, "two words", "en", "b"), (41, "Two  words", "en", "b"), (42, "é  ü 12", "de", "b")]
    return spark.createDataFrame([(*row, "extra", 1) for row in rows], SCHEMA)


def test_license_notices(spark):
    texts = ["Released under the MIT  License. mit license", "Apache Licence, Version 2.0", None, "", "permit licenses", "GNU General\nPublic-License"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in license_notices.notice_report(df).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 3, 5, "mit")
    assert rows[1].n_base == 0 and "apache" in rows[1].labels and 0 < rows[1].score < 1
    assert rows[5].base_labels == "gpl" and rows[5].first_word == 1
    assert [texts[0][m.start : m.end] for m in rows[0].matches if m.base] == ["MIT  License", "mit license"]
    for i in (2, 3):
        assert (rows[i].n_words, rows[i].n_base, rows[i].labels, rows[i].score, rows[i].first_word) == (0, 0, "", 0.0, None)


def test_words_that_only_resemble_a_notice(spark):
    texts = ["omit license", "a bit license plate", "submit licenses", "the MIT licence", "Apache-licence"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.labels for r in license_notices.notice_report(df).orderBy("doc_id").collect()] == ["", "", "", "mit", "apache"]


def test_rare_languages_keep_their_words(spark):
    rows = [(prose(i, 60), f"big{i % 3}") for i in range(300)] + [("qualtagh cronk skeddan jerrey", "rare")]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"), table_rows=200)
    df = spark.createDataFrame([(0, "cronk jerrey"), (1, "m²"), (2, "² 3")], "i int, text string")
    found = df.select("i", language_id.identify(spark, model, F.col("text")).alias("r")).orderBy("i").collect()
    assert found[0].r.lang == "rare" and found[1].r.lang != "und" and found[2].r.lang == "und"


def test_language_backs_off_to_shorter_ngrams(spark):
    rows = [("the thing and the other thing", "en"), ("der schöne und das schlechte", "de"), (None, "en"), ("x", None)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["the thing", "schönes schlecht", None, "123 !", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = df.select("i", language_id.identify(spark, model, F.col("text")).alias("r")).orderBy("i").collect()
    assert [r.r.lang for r in found] == ["en", "de", "und", "und", "und"]
    empty = language_id.learn(spark.createDataFrame([], "text string, lang string"))
    assert df.select(language_id.identify(spark, empty, F.col("text")).alias("r")).first().r.lang == "und"


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><li>Menu</li></nav><div class='ad box'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p>First <b>bold<br>line<p>Second.</p><div class=comments><p>Nice!</div><p>End</p>"
        "</article><script>var a='<p>';</script><footer>&copy; x</footer>"
    )
    bare = "<body><ul><li><a href=1>Home</a><li><a href=2>News</a></ul><p>" + "Long text. " * 20 + "</p><p>Short.</p></body>"
    df = spark.createDataFrame(list(enumerate([page, bare, None, "", "<p>open <"])), "i int, html string")
    found = [r.t for r in df.orderBy("i").select(main_text.main_text(F.col("html")).alias("t")).collect()]
    assert found[0] == "Head & line\nFirst bold line\nSecond.\nEnd"
    assert found[1] == ("Long text. " * 20).strip() + "\nShort."
    assert found[2:4] == ["", ""] and found[4].startswith("open")


def test_main_text_keeps_short_parts_around_adverts(spark):
    long = ("Long text. " * 30).strip()
    page = f"<body><div><h1>Headline</h1><div class=share>Share</div><p>{long}</p><div class=ad>Buy</div><p>Last.</p></div><div class=ad>x</div><div>Imprint</div>"
    found = spark.createDataFrame([(page,)], "html string").select(main_text.main_text(F.col("html")).alias("t")).first().t
    assert found == f"Headline\n{long}\nLast."


def test_main_text_takes_the_headline_and_nothing_between_articles(spark):
    page = "<div><h1>Headline</h1><article><p>One.</p></article><p>Between</p><article><p>Two.</p></article><p>After</p></div>"
    assert main_text._main_text(page) == "Headline\nOne.\nTwo."


def test_main_text_keeps_what_holds_the_article(spark):
    body = "<header class='entry-header'><h1>Headline</h1></header><p>Some text.</p><div class=comments><article>A much longer comment.</article></div>"
    pages = [f"<div class='{name}'><article>{body}</article></div>" for name in ("no-sidebar", "content has-sidebar", "widget")]
    pages += [f"<form>{pages[0]}</form>", f"<html><head><title>T</title><body>{pages[0]}", f"<head><title>T</title>{pages[0]}"]
    pages += ["<div class='sidebar-left'><h1>Headline</h1><p>Some text.</p></div><nav><a href=1>A long list of links to other pages</a></nav>"]
    df = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    found = [r.t for r in df.orderBy("i").select(main_text.main_text(F.col("html")).alias("t")).collect()]
    assert found == ["Headline\nSome text."] * len(pages)


@pytest.mark.parametrize("part, then", [
    ("<div>x", ""), ("<div ", ""), ("<!-- x>", ""), ("</div ", ""), ("<i>", "<p>x</p>"), ("<b>", "x</u>"), ("<li><b>x", ""),
])
def test_main_text_takes_time_in_proportion_to_a_broken_page(part, then):
    start = time.process_time()
    main_text._main_text(part * 30_000 + then * 30_000)
    assert time.process_time() - start < 8  # half a minute and more when every tag looks through those before it


def test_main_text_keeps_what_follows_the_last_tag():
    assert main_text._main_text("<article><p>one &amp; two</p>three &lt; four") == "one & two\nthree < four"
    assert main_text._main_text("no markup at all &amp; short") == "no markup at all & short"
    assert main_text._main_text("<p>some text</p><script>if (a < b) {") == "some text"


def test_site_quality_shrinks_sparse_sites(spark):
    good, bad = "Some plain words in a row here", "!!## $$ 99 %% && ||"
    rows = [(i, bad if i % 4 == 0 else good, "big", "en") for i in range(80)] + [(100, good, "new", "en"), (101, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string")
    labels = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    site = (F.col("source"), F.col("lang"))
    out = {r.doc_id: r for r in site_quality.judge(docs, site_quality.learn(docs, labels, *site), *site).select("row.*", "kept", "site_share").collect()}
    assert len(out) == 82 and all(out[i].kept == (i % 4 != 0) for i in range(80)) and out[100].kept
    nothing = site_quality.learn(docs, labels.limit(0), *site)
    assert site_quality.judge(docs, nothing, *site).where("not kept").count() == 0


def test_site_quality_drops_repeated_words_and_passages(spark):
    # Made-up junk of the same letters and words as the good texts.
    texts = [(prose(i, 120), 1) for i in range(60)]
    texts += [(" ".join([prose(i, 1)] * 120), 0) for i in range(20)] + [(" ".join([prose(i, 12)] * 10), 0) for i in range(20)]
    rows = [(i, text, quality, "one", "en") for i, (text, quality) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int, source string, lang string")
    site = (F.col("source"), F.col("lang"))
    model = site_quality.learn(docs, docs.where("doc_id % 2 = 0").select("doc_id", "quality"), *site)
    assert site_quality.judge(docs, model, *site).where("kept != (row.quality = 1)").count() == 0
    assert site_quality.repetition("") == site_quality.repetition("one") == (0.0, 0.0)
    assert site_quality.repetition("A a a") == (1.0, 0.0)
    assert site_quality.repetition("a b c d e f a b c d e g")[1] == 10 / 12


def test_quality_counts_match_plain_python(documents):
    refs = quality_divergence.language_references(documents)
    rows = [tuple(r) for r in quality_divergence.judge(documents, refs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()]
    want = []
    for doc in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        want.append((doc.doc_id, len(words), sum(map(len, words)), 0, len(again)))
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_every_language_has_its_own_common_words(spark):
    rows = [(i, "considering everything " * 40, "long") for i in range(3)] + [(9, "a b " * 40, "short"), (10, "considering " * 80, None)]
    refs = {r.lang: r for r in quality_divergence.language_references(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert sorted(refs["long"].common) == ["considering", "everything"] and sorted(refs["short"].common) == ["a", "b"]
    assert refs[None].common[0] == "considering"


def test_quality_counts_of_repeated_lines_and_symbols(spark):
    text = "One line # here\n\n \nOne line # here\nother $ <b>\nOne line # here"
    df = spark.createDataFrame([(1, text, "en"), (2, "a b c d e f g h i j", "xx"), (3, "one two three four five " * 3, None)], "doc_id bigint, text string, lang string")
    out = {r.doc_id: r for r in quality_divergence.judge(df, quality_divergence.language_references(df.where("doc_id <> 2"))).collect()}
    assert (out[1].n_dup_lines, out[1].n_symbols, out[2].base_failed, out[2].kept) == (2, 6, False, True)
    assert out[3].base_failed and not out[3].kept


def test_fingerprint_ignores_order_and_follows_edits(spark):
    total = multiset_fingerprint.paragraph_sum
    assert (total("One.\nTwo here.\nThree") == total("Three\nOne.\n\nTwo here.")).all()
    assert (total("One.\nTwo") - total("Two") == total("One.")).all()
    assert multiset_fingerprint.likeness(total("a\nb"), total("a\nb")) == 1.0
    assert (total("same\n" * 65_536) != total("")).any() and (total("One. Two.") != total("One.\nTwo.")).any()
    texts = {5: "five five\nfive", 3: None, 9: "nine é nine", 1: "one", 0: "One.\n  An indented line that is cut."}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in multiset_fingerprint.edit_report(df).collect()}
    order = [9, 5, 3, 1, 0]
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id] or "", texts[order[(i + 1) % 5]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id].edited_fingerprint == multiset_fingerprint.packed(total(edited))
    assert multiset_fingerprint.edit_report(df.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 40)] + [(7, 1), (2, 3)]
    ring = [(200, 201), (201, 202), (202, 200), (202, 200)]
    found = near_duplicates.components(spark.createDataFrame(chain + star + ring, "a bigint, b bigint")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.group, []).append(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(1, 40)), list(range(100, 161)), [200, 201, 202]]
    assert near_duplicates.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(3), []
    for family in range(12):
        words = prose(100 + family, rng.choice([5, 30, 80, 200])).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words = [*words]
            for _ in range(rng.choice([1, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            if rng.random() < 0.5:
                words = words[: max(5, int(len(words) * rng.uniform(0.75, 1)))]
            elif rng.random() < 0.5:
                words += prose(rng.random(), int(len(words) * rng.uniform(0, 0.33))).split()
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (text.lower().split() for text in texts)]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y):
                    parent[i] = parent[j] = min(parent[i], parent[j])
        if all(parent[parent[i]] == parent[i] for i in parent):
            break
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == dict(enumerate(parent))


def test_near_duplicates(spark, documents):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.near_duplicates(documents).collect()}
    groups = {doc_id: group for (doc_id, _), group in found.items()}
    assert groups[20] == groups[21] == groups[22] == 20 and groups[40] == groups[41] == 40
    assert all(groups[i] == i for i in (*range(12), 30, 31, 32, 42)) and found[31, 0] == 31
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(20) == 1 and not {21, 22, 41} & set(ids) and len(ids) == documents.count() - 4
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_mix_meets_targets(spark, documents):
    assert source_mix.targets([100, 100, 100]) == [50.0, 100.0, 150.0]
    assert source_mix.targets([100, 1, 99]) == [(200 - 3) / 4, 3.0, 3 * (200 - 3) / 4]
    rows = source_mix.mix(documents).collect()
    assert len(rows) == documents.count() and all(r.taken <= 3 * r.size for r in rows)
    taken = {}
    for r in rows:
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
    assert all(abs(n - target) <= 3 for (target, _), n in taken.items())  # blocks of one word
    assert source_mix.mixed_documents(documents).columns == documents.columns
    assert source_mix.mix(documents.limit(0)).count() == source_mix.mixed_documents(documents.limit(0)).count() == 0


def test_every_stretch_of_the_mix_is_close_to_the_weights(spark, monkeypatch):
    rows = [(i, prose(i, 20), "abc"[i % 3]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    order = [r.source for r in source_mix.mixed_documents(docs).collect()]
    assert abs(len(order) - 1500) <= 3
    for at in range(0, 1400, 100):
        stretch = order[at : at + 100]
        assert all(abs(stretch.count(name) - share) <= 5 for name, share in (("a", 100 / 6), ("b", 100 / 3), ("c", 50)))
    # What a source gives comes from its slots: another sequence gives another mix.
    before = {r.doc_id: r.taken for r in source_mix.mix(docs).collect()}
    monkeypatch.setattr(source_mix, "GOLDEN", source_mix.np.uint64(0))
    after = {r.doc_id: r.taken for r in source_mix.mix(docs).collect()}
    assert before != after and all(after[i] == (3 * 20 if i % 3 == 0 else 0) for i in after)


def test_slots_take_the_blocks_of_their_source_in_turn(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "MOST_SLOTS", 60)
    rows = [(i, prose(i, 5 + i % 9), "abc"[i % 2 + (i == 7)]) for i in range(60)] + [(3, prose(3, 8), "b"), (70, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    filled = source_mix._filled(docs).collect()
    block = sum(len((text or "").split()) for _, text, _ in rows) // 60
    taken = Counter()
    for source in range(3):
        own = [r for r in filled if r.source_no == source]
        places = sorted({(r.before, r.size, r.doc_id) for r in own if r.size})
        words = [doc_id for _, size, doc_id in places for _ in range(size)]
        for k, slot in enumerate(sorted({r.slot for r in own} - {None})):
            here = Counter((words * 3)[k * block : (k + 1) * block])
            held = Counter()
            for r in own:
                if r.slot == slot:
                    held[r.doc_id] += r.words
            assert +held == here
            taken += here
    given = Counter()
    for r in source_mix.mix(docs).collect():
        given[r.doc_id] += r.taken
    assert block > 1 and +given == taken


def test_secrets(spark):
    key = "Zq8Lr3Xw9Tn2Vb7Kp4Md6"
    texts = [f"Api_Key = 'abcd1234' then {key}", "token=short", None, "see https://example.org/" + key, "AKIA" + "Q1" * 8, "0f" * 20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in secret_spans.secret_report(df).collect()}
    assert rows[0].spans == f"assign:0:19,entropy:26:{26 + len(key)}" and rows[0].n_assign == 1
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:0:19").hexdigest()
    assert [rows[i].spans for i in (1, 2, 3)] == ["", "", ""]
    assert rows[4].n_access == 1 and rows[5].n_hex == 1
    clean = [r.t for r in df.orderBy("doc_id").select(secret_spans.redact_secrets(F.col("text")).alias("t")).collect()]
    assert clean[0] == "[secret]' then [secret]" and clean[1:4] == texts[1:4]


def plain_forms(text):
    """Secrets of known form by scanning every place; overlapping ones of a kind are left out."""
    forms = (("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8), ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32))
    found = []
    for kind, pattern, least in forms:
        at = 0
        while at < len(text):
            m = re.compile(pattern).match(text, at)
            if m and len(m[1]) >= least:
                found.append((m.start(), kind, m.end()))
            at = m.end() if m else at + 1
    return [(kind, start, end) for start, kind, end in sorted(found, key=lambda x: (x[0], ["assign", "access", "hex"].index(x[1])))]


def test_secrets_of_known_form_equal_a_plain_scan():
    # Made-up pieces of credentials and of ordinary text.
    rng = random.Random(6)
    pieces = ["token=", "API_KEY: '", "passwd", '" = ', "AKIA", "ABC123", "deadbeef", "0123456789abcdef", " ", "\n", "é", "x", "/", "word", "Secret"]
    for _ in range(2000):
        text = "".join(rng.choice(pieces) for _ in range(30))
        assert [s for s in secret_spans._spans(text) if s[0] != "entropy"] == plain_forms(text)


def test_secret_scan_takes_time_in_proportion_to_the_text():
    # Made-up paths and keys.
    texts = ["docs/" + "administration/configuration/" * 5000 + "!x=1", "a" * 200_000 + "/!", "AbCd/" * 30_000 + "!"]
    texts += [" ".join("AKIA" + "Q1" * 8 + " Zq8Lr3Xw9Tn2Vb7Kp4Md6" for _ in range(8000))]
    start = time.process_time()
    assert len([secret_spans._spans(text) for text in texts][-1]) == 16_000
    assert time.process_time() - start < 10


def test_random_keys_of_one_case_are_secrets():
    # Made-up keys, drawn at random.
    rng = random.Random(4)
    for letters in ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        keys = ["".join(rng.choice(letters) for _ in range(32)) for _ in range(300)]
        assert sum(secret_spans._spans(f"use key-{key} here") != [] for key in keys) >= 297
    assert secret_spans._spans("internationalization18n and " + "xy12" * 8) == []


def test_random_base64_with_slashes_is_secret_and_paths_are_not():
    # Made-up keys, drawn at random.
    rng = random.Random(5)
    for size in (30, 48, 150):
        keys = [base64.b64encode(rng.randbytes(size)).decode() for _ in range(500)]
        keys = [key for key in keys if "/" in key] + ["/" + key for key in keys]
        assert all(secret_spans._spans(f"use {key} here") for key in keys)
    paths = ["/usr/lib/python3/dist-packages/Foo.py", "src/main/java/org/apache/MyClassName2.java", "https://host.org/a/Zq8Lr3Xw9Tn2Vb7Kp4Md6"]
    assert [secret_spans._spans(f"see {path} there") for path in paths] == [[], [], []]


def test_runs_of_mixed_white_space_are_cut_as_in_the_whole_text():
    split = regex.compile(byte_bpe.SPLIT_PATTERN)
    for text in ("a\n \n b", "a \u00a0 \u00a0b", "a\t b", "a \n", " a b\nc", "one two"):
        assert [piece for part in byte_bpe._parts(text, split) for piece in split.findall(part)] == split.findall(text)


def test_byte_pairs_match_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Hello, wörld!  three   spaces\n\n x", "", "a" * 3000, "don't 12 ٣\x1c \x85z", " lead", "tail ", "<|endoftext|>", "日本語 😀"]
    df = spark.createDataFrame(list(enumerate([*texts, None])), "i int, text string")
    vocabulary = byte_bpe.Vocabulary.read(path)
    ids = df.select("i", byte_bpe.encode(spark, vocabulary, F.col("text")).alias("ids"))
    rows = ids.select("i", "ids", byte_bpe.decode(spark, vocabulary, F.col("ids")).alias("back")).orderBy("i").collect()
    for row, text in zip(rows, [*texts, ""], strict=True):
        want = library.encode_ordinary(text)
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in want) and bytes(row.back).decode() == text


@pytest.fixture(scope="module")
def words():
    """Made-up words that the vocabulary does not hold as one token."""
    letters = np.random.default_rng(3).choice(list(b"etaoinshr"), (100_000, 12)).astype(np.uint8)
    return [b" " + word.tobytes() for word in letters]


def test_new_words_are_merged_in_little_memory(words):
    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tracemalloc.start()
    try:
        vocabulary.encode_pieces(words)
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_new_words_are_merged_about_as_fast_as_by_the_reference_library(words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.Vocabulary.read(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = [word.decode() for word in words]

    def seconds(run):
        start = time.process_time()
        return run(), time.process_time() - start

    ours, own = min((seconds(lambda: vocabulary.encode_pieces(words)) for _ in range(3)), key=lambda x: x[1])
    theirs, other = min((seconds(lambda: [library.encode_ordinary(text) for text in texts]) for _ in range(3)), key=lambda x: x[1])
    assert ours == [np.array(ids, dtype="<u4").tobytes() for ids in theirs]
    assert own < 2 * other


def test_stored_steps_leave_no_shuffle_files(spark, tmp_path):
    def shuffle_files():
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = shuffle_files()
    counts = storage.store(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    until = time.time() + 20
    while (left := shuffle_files() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left and counts.count() == 7


def test_tokens_of_whole_texts_are_made_in_small_batches(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, 10_000)
    assert jobs.token_digests(spark, str(tmp_path)).count() == documents.count()
    assert int(spark.conf.get(setting)) <= 1000
