"""Corpus operators against brute force, on small made-up texts with nulls, empty texts and repeated rows."""

import itertools
import os
import re

import pytest

import corpus_pipeline
from ledgerloom.llm import (decontaminate, html_text, language, license_scan, near_duplicates, personal_data, piece_codec,
                            quality_model, quality_rules, secret_scan)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
LONG = " ".join(f"{a}{b}" for a, b in itertools.product(WORDS[:8], WORDS[:8]))
ODD = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, "one"), (6, LONG), (7, LONG), (8, LONG.replace("betabeta", "other"))]


@pytest.fixture
def docs(frame):
    return frame(ODD, "doc_id long, text string")


@pytest.fixture
def empty(frame):
    return frame([], "doc_id long, text string")


def test_near_duplicates_group_exact_and_near_copies(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (60, 6), 7: (60, 6), 8: (60, 6)}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_cut_regions_lose_no_link(frame):
    words = LONG.split()
    rows = [(i, " ".join(words[:i] + [f"new{i}"] + words[i + 1 :])) for i in range(20)]
    found = near_duplicates.near_duplicates(frame(rows, "doc_id long, text string"), max_region=4)
    assert {r.component_id for r in found.collect()} == {0}


def test_one_row_of_each_group_stays(spark, frame):
    other = " ".join(reversed(LONG.split()))
    rows = [(7, LONG), (7, LONG), (3, LONG), (7, other), (None, other), (8, None), (8, None)]
    kept = corpus_pipeline.drop_repeated(spark, frame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, LONG), (7, other), (8, None), (8, None)]))


def test_passages_of_items_are_found_and_cut(frame, docs):
    item = " ".join(LONG.split()[10:25])
    benchmark = frame([(1, item), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, sum(h["last"] - h["first"] + 1 for h in r["hits"]), r["items"])
             for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {1: (0, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (1, 1, [2]), 5: (1, 1, [2]), 6: (64, 15, [1]), 7: (64, 15, [1]), 8: (64, 15, [1])}
    small = {r.doc_id: len(r["items"]) for r in decontaminate.find_passages(docs, benchmark, block_bytes=60).collect()}
    assert small == {k: len(v[2]) for k, v in found.items()}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [1, 2, 3]
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(docs, benchmark).collect()}
    assert cut[1] is None and cut[4] == "" and item not in cut[6] and cut[6].startswith(LONG[:30])


def test_secrets_by_format_and_by_randomness(frame):
    # Credentials made up for this test.
    rows = [(1, None), (2, ""), (3, 'é token = "abcdefgh1" x'), (4, "key Zk3vQ9xT7mB2nL5wR8yH1cJ4dF6gS0aP end"), (5, "some_long_variable_name_number_22")]
    docs = frame(rows, "doc_id long, text string")
    found = {r.row.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs, ["doc_id"]).collect()}
    assert found == {1: [], 2: [], 3: [("assign", 2, 20)], 4: [("random", 4, 36)], 5: []}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] is None and masked[3] == 'é [secret]" x' and masked[4] == "key [secret] end" and masked[5] == rows[4][1]


def test_secrets_assigned_to_names(frame):
    # Credentials made up for this test.
    key, padded = "Zk3vQ9xT7mB2nL5wR8yH1cJ4dF6gS0aP", "q8Zt/3LmXv+W7cRk2NdYp5HsJb9GfUe4Ta6="
    rows = [(1, f"export CLOUD_ACCESS_KEY={key}\nMODE=fast"), (2, f"https://example.com/?page_size_of_results_2={key}&sig={padded}"),
            (3, "some_long_variable_name_number_22=another_long_variable_name_23")]
    found = {r.row.doc_id: [rows[r.row.doc_id - 1][1][s.start : s.end] for s in r.spans]
             for r in secret_scan.find_secrets(frame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert found == {1: [key], 2: [key, padded], 3: []}


def test_secrets_of_a_long_text(frame):
    # Hashes and passwords made up for this test.
    parts = [f"é{k} " + (f"secret={k:040x}" if k % 3 else f"{k:032x}") + " 😀" for k in range(2000)]
    docs = frame([(1, "\n".join(parts)), (2, "x" * 8190 + " token=abcdefgh12 end")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert found[1].split("\n") == [f"é{k} [secret] 😀" for k in range(2000)]
    assert found[2] == "x" * 8190 + " [secret] end"


def test_ordinary_strings_count_as_tested(frame):
    # A random string made up for this test. Among many ordinary ones, weak evidence for a string isn't enough.
    rare, names = "k3vq9xt7mb2nl5wr8yh1", [f"the_value_of_setting_{k}_in_the_{k}th_table_of_names" for k in range(3000)]
    alone, among = (secret_scan._candidates(frame([(1, text)], "doc_id long, text string"), ["doc_id"]) for text in (rare, " ".join([rare, *names])))
    assert alone.first().tested == 1 and among.first().tested == 3001
    assert secret_scan._least_bin(alone) <= secret_scan._least_bin(among)


def test_personal_data_keeps_certain_spans(frame):
    # Addresses and numbers made up for this test.
    rows = [(1, None), (2, ""), (3, "é a@b@c.d +1 (017) 555-7713, 1.2.3.4, 300.1.1.1, 4111 1111 1111 1111")]
    found = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.spans] for r in personal_data.find_personal_data(frame(rows, "doc_id long, text string")).collect()}
    text = rows[2][1]
    assert [(k, text[a:b]) for k, a, b in found[3]] == [("email", "b@c.d"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")] and not found[1] + found[2]


def test_text_statistics_match_a_direct_count(frame):
    text = "a b c d e f g h i\na b c d e f g h i\nx # $5\n\n"
    rows = quality_rules.judge(frame([(1, text), (2, None)], "doc_id long, text string"), []).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (21, 22, 2, 1, 18) and tuple(rows[1])[1:6] == (0, 0, 0, 0, 0)
    assert rows[0].base_failed and not rows[1].kept


def test_rules_learn_a_threshold(frame):
    rows = [(i, f"{LONG} {i}" + (" ###" * 40 if i % 3 == 0 else "")) for i in range(120)]
    docs = frame(rows, "doc_id long, text string")
    rules = quality_rules.learn_rules(docs, frame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int"))
    assert {r.doc_id for r in quality_rules.filter_documents(docs, rules).collect()} == {i for i in range(120) if i % 3}


def test_rules_learn_rare_kinds(frame):
    kinds = {0: LONG.replace(" ", " #"), 1: LONG + "\nsame line" * 3}
    rows = [(i, f"{kinds.get(i % 60, LONG)} {i}") for i in range(2400)]
    docs = frame(rows, "doc_id long, text string")
    rules = quality_rules.learn_rules(docs, frame([(i, int(i % 60 > 1)) for i in range(2400)], "doc_id long, quality int"))
    assert {r.doc_id for r in quality_rules.filter_documents(docs, rules).collect()} == {i for i in range(2400) if i % 60 > 1}


def test_language_of_short_and_odd_texts(frame):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog were there", "en"), ("der hund und die katze waren dort", "de")] * 30)]
    filters = language.learn_filters(frame(rows, "doc_id long, text string, lang string"))
    found = language.identify(frame([(1, "the dog"), (2, "und die katze"), (3, None), (4, "12 !")], "doc_id long, text string"), filters)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_more_languages_than_bits_of_a_word(frame):
    texts = {f"l{a}{b}": " ".join(f"{a}{b}{c}{b}{a}" for c in "klmnop") for a in "abcdefghi" for b in "qrstuvwxy"}
    docs = frame([(i, text, lang) for i, (lang, text) in enumerate(list(texts.items()) * 3)], "doc_id long, text string, lang string")
    filters = language.learn_filters(docs)
    found = language.identify(docs.select("doc_id", "text"), filters).join(docs, "doc_id").collect()
    assert len(found) == 243 and all(r.lang_pred == r.lang for r in found)


def test_page_text_leaves_out_boilerplate():
    page = ("<nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>T&eacute;st</h1><p>A paragraph\n of some "
            "length, with words.</p><p>Short.</p></article><div id='comments'><p>Nice article, I liked reading it.</p></div><footer>c</footer>")
    assert html_text.main_text(page) == "Tést\n\nA paragraph of some length, with words.\n\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_page_text_keeps_the_whole_article():
    parts = [f"Paragraph {k} " + "of some length, with words. " * 9 for k in range(12)]
    inner, whole = "".join(f"<p>{x}</p>" for x in parts), "\n\n".join(x.strip() for x in ["Headline", "Lead.", *parts, "The end."])
    for article in (f"<h1>Headline</h1><p>Lead.</p><div>{inner}</div><p>The end.</p>", f"<h1>Headline</h1><p>Lead.</p><article>{inner}</article><p>The end.</p>"):
        for layout in ("post", "content has-sidebar", "right-sidebar"):
            page = f"<body><nav>Home</nav><div class='{layout}'>{article}<div class='right-sidebar'><p>{parts[0]}</p></div></div><footer>c</footer></body>"
            assert html_text.main_text(page) == whole


def test_page_text_finds_the_article_among_misleading_marks():
    parts = [f"Paragraph {k} " + "of some length, with words. " * 9 for k in range(8)]
    body, whole = "".join(f"<p>{x}</p>" for x in parts), "\n\n".join(x.strip() for x in ["Headline", *parts])
    outside = f"<div><p>{'A long text about this site. ' * 20}</p></div><ul>{'<li><a href=/>Link</a></li>' * 20}</ul>"
    for page in (f"<main><header><h1>Headline</h1></header>{body}</main>",
                 f"<div class='entry-header'><h1>Headline</h1></div><div class='entry-content'>{body}</div>",
                 f"<div class='post search-tips'><h1>Headline</h1>{body}</div>",
                 f"<div class='post comments-open'><h1>Headline</h1>{body}<div class='comment-list'>{body * 3}</div></div>",
                 f"<article><h1>Headline</h1>{body}</article>{outside}",
                 f"<div><h1>Headline</h1>{body}</div>{outside}",
                 f"<div><p>Headline</p><div>{body}</div></div>{outside}",
                 f"<div><section><h1>Headline</h1>{body[:len(body) // 2]}</section><section>{body[len(body) // 2:]}</section></div>{outside}"):
        found = html_text.main_text(f"<body><nav>Home</nav>{page}<footer>c</footer></body>")
        assert found.replace("\n\n", " ").split() == whole.split()


def test_page_text_of_deeply_nested_elements():
    assert html_text.main_text("<div>line of text" * 50_000).count("line of text") == 50_000


def test_licenses_differ_by_telling_words():
    match = license_scan.Templates().match
    assert match("Licensed under the Apache License, Version 2.0.")[0] == "Apache-2.0"
    assert match("Licensed under the Apache License, Version 1.1.") is None and match("A driving licence is needed.") is None


def test_every_license_of_a_text_is_found(frame):
    talk = "The software comes with documents that tell how copyright works for students. Ask the office for permission to print more copies of them. "
    texts = ["Code is released under the MIT License. Docs are licensed under CC BY 4.0.", talk * 3 + "Licensed under the MIT License. " + talk * 3,
             *(text for name, text in license_scan.TEMPLATES if name.startswith(("BSD", "CC0", "Unl", "EPL")))]
    found = license_scan.find_licenses(frame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[n["license"] for n in r.notices] for r in found] == [["MIT", "CC-BY-4.0"], ["MIT"], *(
        [name] for name, _ in license_scan.TEMPLATES if name.startswith(("BSD", "CC0", "Unl", "EPL")))]


def test_licenses_of_a_text_with_many_notices():
    known = license_scan.TEMPLATES
    names, texts = zip(*(known[7 * k % len(known)] for k in range(300)))
    templates, text = license_scan.Templates(), " ".join(x if x.endswith(".") else f"{x}." for x in texts)
    assert [n["license"] for a, b in license_scan.blocks(text) for n in templates.notices(text, a, b)] == list(names)


def test_quality_scores_follow_labels(frame):
    rows = [(i, LONG + (" ### $$$" * 30 if i % 2 else ""), None, "s", i) for i in range(80)]
    docs = frame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    scores = quality_model.score_quality(docs, frame([(i, 1 - i % 2) for i in range(60)], "doc_id long, quality int"), rounds=1)
    assert all(r.kept == (r.doc_id % 2 == 0) for r in scores.collect())


def test_pieces_equal_the_library(frame):
    spm = pytest.importorskip("sentencepiece")
    path = piece_codec.model_path(os.environ.get("TOKENIZER_DIR"))
    codec, library = piece_codec.PieceCodec.load(path), spm.SentencePieceProcessor(model_file=path)
    for text in ("", " ", "Hello  world\n a\tb é 😀   ", "the mentioned abcabc 123" * 5, LONG):
        assert codec.encode(text) == library.encode(text) and codec.decode(codec.encode(text)) == text
    rows = frame([(1, None), (2, ""), (3, LONG)], "doc_id long, text string")
    encoded = piece_codec.encode_documents(rows, codec)
    assert {r.doc_id: r.text for r in piece_codec.decode_documents(encoded, codec).collect()} == {1: None, 2: "", 3: LONG}


def test_best_path_of_a_unigram_model():
    pieces = [("<unk>", 0.0), ("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -3.0), ("▁a", -2.5), ("ba", -1.0)]
    codec = piece_codec.PieceCodec(pieces, bpe=False)
    score = {p: s for p, s in pieces[1:]}

    def best(text):
        return max((sum(score[p] for p in cut) for cut in _cuts(text) if all(p in score for p in cut)), default=None)

    for text in ("ab", "aba", "abba", "babab"):
        assert sum(pieces[i][1] for i in codec.encode(text)) == pytest.approx(best("▁" + text))


def _cuts(text):
    return [re.findall(".", text)[:0]] if not text else [[text[:k], *rest] for k in range(1, len(text) + 1) for rest in _cuts(text[k:])]


def test_decontamination_carries_each_text_once(frame, monkeypatch):
    seen, find = [], decontaminate.find_passages
    monkeypatch.setattr(decontaminate, "find_passages", lambda docs, benchmark: seen.append(docs.schema) or find(docs, benchmark))
    passage = "one two three four five six seven eight nine ten"
    docs = frame([("en", f"so {passage} then", 1), ("de", "kept", None), (None, None, 3)], "lang string, text string, doc_id long")
    kept = decontaminate.drop_contaminated(docs, frame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == [("de", "kept", None), (None, None, 3)]
    assert seen[0].simpleString().count("text") == 1
    texts = decontaminate.drop_contaminated(docs.select("text"), frame([(1, passage)], "item_id long, text string"))
    assert sorted(map(tuple, texts.collect()), key=str) == [("kept",), (None,)]
