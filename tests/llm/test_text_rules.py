"""Quality rules, licence scan and token counts against plain Python versions."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from cpikit.llm import license_scan, quality_rules, token_counts
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, n_words string"

#: Made up for the tests: odd texts that an operator must survive.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "a b c a b c a b c", "x " * 30_000, "\x0b\x0c tab\tand\rreturn ",
    "Licensed under the MIT License. Under the MIT license!\nunder\nthe mit license", "CC BY-NC 4.0 and cc by nc",
    "Apache License, Version 2.0", "GNU Lesser General Public License version 3", "é ü 漢字 | # $ < >",
    "same line here\nsame line here\nsame line here", "▁a  b ▁ c\n\n d", "\U0001f600 \U0001f600​",
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, None if i % 3 else "s", "clash") for i, t in enumerate(ODD_TEXTS)] + [(4, "word", "s", None)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def test_quality_counts(spark, odd_documents):
    stored = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    for docs in (odd_documents.drop("n_words"), stored):
        for r in quality_rules.judge(docs).collect():
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert got == plain_counts(r.text), r.doc_id
            assert not (r.kept and r.base_failed)


def test_quality_verdict_agrees_with_labels(spark):
    folder = data_dir("sf0.01")
    judged = quality_rules.judge(spark.read.parquet(folder + "/documents.parquet"))
    rows = judged.join(spark.read.parquet(folder + "/labels.parquet"), "doc_id").where("n_words >= 50").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_cleaning_drops_failed_lines_only(spark):
    prose = "\n".join(" ".join(f"w{i * j}x{j}" for j in range(9)) + "." for i in range(9))
    text = prose + "\nhome | about | contact | help | login\nBUY THIS NOW OR NEVER"
    docs = spark.createDataFrame([(1, text, "s", "x"), (2, "too short", "s", "x")], SCHEMA)
    rows = quality_rules.clean(docs).collect()
    assert [(r.doc_id, r.text, r.n_words) for r in rows] == [(1, prose, "x")]
    assert quality_rules.clean(docs.limit(0)).count() == 0


def test_line_ends_in_any_script(spark):
    words = lambda n: " ".join(f"w{n}x{j}" for j in range(15))
    # Invented prose: lines that end in many blanks, closing marks, or full stops of other scripts.
    ends = ["." + " " * 30, '."' + ")" * 12, "।", "۔", "؟", "։", "።", "。", " \u3000 ."]
    texts = ["\n".join(words(10 * i + n) + end for n in range(6)) for i, end in enumerate(ends)]
    texts.append("\n".join(words(900 + n) for n in range(6)))
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs.drop("n_words")).collect()} == {i: i < len(ends) for i in range(len(texts))}


def test_license_base_phrases(spark, odd_documents):
    stored = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for docs in (odd_documents, stored):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in license_scan.scan(docs).collect():
            lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
            places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
            starts = [i for i, _ in places]
            want = (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
            assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_nested_detections_leave_the_stronger():
    scan = license_scan.Scanner().scan
    assert [d[0] for d in scan(b"Licensed under the GNU Lesser General Public License, version 3.")[3]] == ["lgpl-3.0"]
    assert [d[0] for d in scan(b"CC BY-NC 4.0 or the 2-clause BSD")[3]] == ["cc-by-nc", "bsd-2-clause"]
    assert scan(b"an mit graduate")[3] == []
    assert sum(len(patterns) for _, _, patterns in license_scan.SIGNATURES) > 200


def spellings(pattern):
    """Every text that a licence pattern matches, with one word for a free stretch."""
    pattern = pattern.replace(".{1,80}?", "x").replace("[0-9]", "1")
    choice = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\](\??)|([^()\]])(\?)", pattern)
    if not choice:
        return [pattern]
    group, _, letters, _, letter, _ = choice.groups()
    options = group.split("|") if group is not None else list(letters or letter)
    options += [""] * choice[0].endswith("?")
    return [text for option in options for text in spellings(pattern[: choice.start()] + option + pattern[choice.end() :])]


def test_every_license_pattern_passes_its_keywords():
    scanner = license_scan.Scanner()
    for (label, gate, compiled), (_, _, patterns) in zip(scanner.rules, license_scan.SIGNATURES):
        for rule, pattern in zip(compiled, patterns):
            for text in spellings(pattern):
                joined = f" {text} ".encode()
                assert rule.search(joined), (label, text)
                assert any(word in joined for word in gate) and scanner.any_keyword.search(joined), (label, text)
    for text, label in [(b"Released under the GPLv3.", "gpl-3.0"), (b"GPLv2", "gpl-2.0"), (b"the FreeBSD license", "bsd-2-clause")]:
        assert [d[0] for d in scanner.scan(text)[3]] == [label]


def test_short_names_need_a_word_about_licences():
    scan = license_scan.Scanner().scan
    for text in (b"It was sent to cc by Anna.", b"They won the EPL 2-0 on Sunday.", b"We saw Apache 2 helicopters land."):
        assert scan(text)[3] == []
    for text, label in [(b"shared under CC BY", "cc-by"), (b"CC BY 4.0", "cc-by"), (b"licensed EPL 2.0", "epl-2.0"), (b"the Apache 2.0 licence", "apache-2.0")]:
        assert [d[0] for d in scan(text)[3]] == [label]


def test_keywords_change_no_label(spark):
    gated, plain = license_scan.Scanner(), license_scan.Scanner()
    plain.any_keyword = re.compile(b"")
    plain.rules = [(label, [b" "], patterns) for label, _, patterns in plain.rules]
    for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("text").collect():
        assert gated.scan((r.text or "").encode()) == plain.scan((r.text or "").encode())


def test_token_counts_equal_the_tokenizer(spark, odd_documents):
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("ahocorasick")
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    byte_pieces = [(f"<0x{i:02X}>", -1e6) for i in range(256)]
    model = tokenizers.models.Unigram([("<unk>", -1e6), *byte_pieces, *vocabulary], 0, byte_fallback=True)
    exact = tokenizers.Tokenizer(model)
    exact.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace(prepend_scheme="always")
    stored = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    for docs in (odd_documents, stored):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in token_counts.count_tokens(docs, vocabulary).collect():
            assert r.n_tokens == len(exact.encode(texts[r.doc_id] or "").ids), r.doc_id
