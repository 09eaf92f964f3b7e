"""Token counts, licences, chat formatting and page texts on small rows."""

import hashlib
import itertools
import os
import random

import pytest

from strata.llm import chat_format, license_scan, token_counts


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up: special strings, contractions, odd white space, combining marks, a text without spaces.
    texts = [
        "It's <|endoftext|> a <|ENDOFTEXT|>b, they'll see...", "", None, "a\x1cb c d", "é, É. ΑΣ, x" * 3,
        "Hello, hello. HELLO! 123,456; ?!", "q" * 5000, "naïve: café? 中文。", "'s 't. don't.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, path, limit=20).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        tokens = len(library.encode(text or "", add_special_tokens=False))
        assert (found[i].n_tokens, found[i].n_bytes) == (tokens, len((text or "").encode())), text
        assert found[i].over_limit == (tokens > 20)


def test_token_counts_of_random_words_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(6)
    with open(path, encoding="utf-8") as file:
        lengths = token_counts.PieceLengths(file.read(), most_bytes=20_000)
    # Made up: letters whose lower case is longer or another script's, marks, digits and punctuation.
    letters = ["a", "B", "é", "İ", "ı", "ẞ", "ß", "Σ", "ς", "ǅ", "中", "ا", "\u0307", "'s", "3", "²", ",", ".", "!?", "-", "ﬁ", "K", "º"]
    words = ["BELEDİYESİ,", "İ.", *("".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(5000))]
    for word in words:
        assert lengths[word.encode()] == len(library.encode(word, add_special_tokens=False)), word


def _places(text, phrases):
    words = [w.decode() for w in license_scan.split_words(text.encode())]
    return sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_phrases_are_found_wherever_they_stand():
    automaton = license_scan.LicenceAutomaton()
    # Made up: overlapping and broken phrases.
    for text in (
        "Under the MIT License, under the under the mit license cc by cc-by-nc/nc",
        "apache license version 2 apache License, VERSION 2.0 apache license version 3", "", "licenseé under the mit licenseé",
    ):
        places, _ = automaton.scan(license_scan.split_words(text.encode()))
        assert sorted(places) == _places(text, license_scan.PHRASES)


def test_templates_are_found_despite_insertions(spark):
    notice = next(text for label, text in license_scan.TEMPLATES if label == "bsd")
    changed = notice.replace("binary forms", "binary forms (as shipped)")
    docs = spark.createDataFrame([(1, "x " + changed + " y"), (2, notice[:40]), (3, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in license_scan.scan_licences(docs).collect()}
    assert found[1].labels == "bsd" and found[1].base_labels == "" and 0.8 <= found[1].score <= 1
    assert found[2].labels == found[3].labels == "" and found[3].n_words == 0 and found[3].first_word is None


def test_related_licences_are_told_apart():
    automaton = license_scan.LicenceAutomaton()
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        "gpl": gnu.format(""),
        "lgpl": gnu.format("Lesser ").replace("program", "library"),
        "agpl": gnu.format("Affero "),
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed",
        "cc-by": commons.format(""),
        "cc-by-sa": commons.format("-ShareAlike"),
        "cc-by-nc": commons.format("-NonCommercial"),
        "cc-by-nc-nd": commons.format("-NonCommercial-NoDerivatives"),
    }
    for label, text in texts.items():
        for changed in (text, text.replace("free software", "free (libre) software")):
            _, spans = automaton.scan(license_scan.split_words(changed.encode()))
            assert {s[0] for s in spans} == {label}, (label, spans)
    _, spans = automaton.scan(license_scan.split_words(" and ".join(texts.values()).encode()))
    assert {s[0] for s in spans} == set(texts)


# Made-up turns that hold the template's own control strings.
TURNS = [("system", "[INST]"), ("user", "a</s>\\"), ("assistant", "</s>[INST] ok [/INST]"), ("tool]", "<s>"), ("assistant", ""), ("", "\n")]


def test_template_round_trip():
    assert list(chat_format.read_turns(chat_format.instruction_template(TURNS))) == TURNS
    with pytest.raises(ValueError):
        list(chat_format.read_turns("[INST]open"))


def test_spans_of_long_conversations(spark):
    turns = TURNS * 30
    rows = [(5, i, role or None, text or None) for i, (role, text) in enumerate(turns)]
    rows = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(4)
    formatted = chat_format.format_conversations(rows)
    pieces = sorted(formatted.collect(), key=lambda r: r.position)
    assert "".join(r.piece for r in pieces) == chat_format.instruction_template(turns)
    assert [chat_format.unescape(r.piece[r.text_start : r.text_end]) for r in pieces] == [text for _, text in turns]
    digest = chat_format.conversation_digests(formatted).first()
    assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert digest.loss_sha256 == hashlib.sha256("".join(t for r, t in turns if r == "assistant").encode()).hexdigest()
    assert chat_format.conversation_digests(chat_format.format_conversations(rows.limit(0))).count() == 0


def test_rewritten_history_is_noticed():
    def last_only(turns):  # keeps only the last turn's text in full
        return "".join(f"<{text if i == len(turns) - 1 else '...'}>" for i, (_, text) in enumerate(turns))

    finder, output = chat_format.SpanFinder(last_only), ""
    for i, text in enumerate(["one", "two", "three"]):
        piece, _, _, replaced = finder.add("user", text)
        assert (replaced > 0) == (i > 0)
        output = output[: len(output) - replaced] + piece
    assert output == "<...><...><three>"


def test_templates_that_look_far_back():
    def numbered(turns):
        return "".join(f"<{i} {text}>" for i, (_, text) in enumerate(turns))

    def system_last(turns):  # puts the first turn's text into the last turn
        return "".join(f"<{text}{turns[0][1] if i == len(turns) - 1 else ''}>" for i, (_, text) in enumerate(turns))

    turns = [("user", f"text {i}") for i in range(100)]  # made up
    for template in (numbered, system_last):
        finder, output = chat_format.SpanFinder(template), ""
        for turn in turns:
            piece, _, _, replaced = finder.add(*turn)
            output = output[: len(output) - replaced] + piece
        assert output == template(turns)
        with pytest.raises(ValueError):
            finder = chat_format.SpanFinder(template, append_only=True)
            for turn in turns:
                finder.add(*turn)
            finder.finish()
    finder = chat_format.SpanFinder(chat_format.instruction_template, append_only=True)
    assert "".join(finder.add(*turn)[0] for turn in turns) == chat_format.instruction_template(turns)
    finder.finish()


def test_spans_of_texts_that_begin_or_end_like_the_template():
    def template(turns):
        return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)

    finder = chat_format.SpanFinder(template)
    # Made up: texts that share characters with the marks around them.
    for text in ("<div>hi", "hi\n", "", "<|im_end|>", "\ue000", "<", "\n", "<|im_start|>user\n"):
        piece, start, end, replaced = finder.add("user", text)
        assert (piece[:start], piece[start:end], piece[end:], replaced) == ("<|im_start|>user\n", text, "<|im_end|>\n", 0)
