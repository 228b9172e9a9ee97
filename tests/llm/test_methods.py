"""The per-text methods of the corpus operators against plain versions and public libraries."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from dryline.llm import benchmark_overlap, near_duplicates, personal_data
from dryline.llm.bpe import WordEncoder, default_vocabulary
from dryline.llm.html_text import main_text
from dryline.llm.licences import TEMPLATES, LicenceScanner
from dryline.llm.text import word_hashes
from dryline.llm.token_counts import PrefixCounter, default_model, prefix_counts

ODD = ["", " ", "a", " a", "a ", "a  b", "\n", "a\nb", "   x   ", "é È", "日本語 です", "😀 ok", "a" * 300, " " * 40,
       "1234 5,678.90", "it's WE'LL 'S", "ΣΑΣ İstanbul", "x y　z", "a\x00b\x1cc\x85d", "▁a▁▁b",
       "<s> </s> <unk>", "Hello <|startoftext|> you<|endoftext|>", "<| no |>"]


def made_up(seed: int, n: int, letters: str, longest: int = 60) -> list[str]:
    """Texts of random characters, made up for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(1, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def counter():
    with open(default_model(), "rb") as file:
        return PrefixCounter(file.read())


def test_every_prefix_has_its_exact_token_count(counter):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=default_model())
    for text in ODD + made_up(1, 300, "aethinos  \n.é1▁"):
        counts = prefix_counts(counter.steps(text))
        assert counts.tolist() == [len(library.encode(text[:k + 1])) for k in range(len(text))]


def test_encoding_and_decoding_equal_the_library():
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(default_vocabulary()), WordEncoder(default_vocabulary())
    for text in ODD + made_up(2, 500, "aethinosTHE  \n.,'é1ß"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_exact_spans_equal_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    for text in made_up(3, 5000, "a.@-+(1234 50"):
        plain = [(*m.span(), "email") for m in email.finditer(text)]
        plain += [(*m.span(), "ip") for m in ip.finditer(text) if max(map(int, m[0].split("."))) < 256]
        plain += [(*m.span(), "phone") for m in phone.finditer(text)
                  if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
        found = [s for s in personal_data.exact_spans(text) if s[2] != "card"]
        assert sorted(found) == sorted(plain)
    # A card number made up to pass the check digit, and one that fails it.
    assert personal_data.exact_spans("no 4111 1111 1111 1111 ok") == [(3, 22, "card")]
    assert personal_data.exact_spans("no 4111 1111 1111 1112 ok") == []


def test_secrets_are_told_from_long_words():
    # Votes of four labelers on strings made up for the test: 50 long words, 8 named keys, 5 bare keys.
    patterns = np.array([(-1, 0, -1, -1), (1, 0, 1, 1), (1, 1, -1, -1)])
    counts = np.array([50.0, 8.0, 5.0])
    p = personal_data.fit_reliability(patterns, counts)
    weights = personal_data.fit_classifier(patterns, counts, p)
    assert [score > 0 for score in np.column_stack((patterns, np.ones(3))) @ weights] == [False, True, True]


def test_values_of_secret_names_are_candidates():
    # Passwords made up for the test.
    for text, values in (
            ('password = "Summer2024!" end', ["Summer2024!"]), ("pwd: x9$k, then", ["x9$k"]),
            ("{'db_password': 'a b\\'c', 'user': 'me'}", ["a b\\'c"]), ("config: passwd=p@ss:w0rd!", ["p@ss:w0rd!"]),
            ("api_key => `k-1`", ["k-1"]), ('token="open', ["open"]), ("author: Jo Doe, secretary: Al", []),
            ("password:", []), ("password = .", [])):
        assert [text[s:e] for s, e in personal_data.named_values(text)] == values


def test_main_text_leaves_page_furniture_out():
    furniture = ("<header>Site</header><nav><a href=/a>Menu</a></nav><div class='ad'>Buy now</div>"
                 "<script>var t='</p>'</script><!-- note -->")
    article = "<h1>A &amp; B</h1><p>One <b>two\n three.<br><p>Four.</p><div id=comments><p>First!</p></div>"
    expected = "A & B\n\nOne two three.\n\nFour."
    for tag in ("article", "main", "div class='post has-sidebar'"):
        page = f"<html><head><title>T</title></head><body>{furniture}<{tag}>{article}</{tag.split()[0]}>"
        assert main_text(page + "<aside>Other</aside><footer>&copy;</footer>") == expected
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("plain  text < 5") == "plain text < 5"
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_keeps_chapters_named_like_furniture():
    for part, expected in (
            ('<h2 id="related-work">Related work</h2>', "Related work"),
            ('<h2 id="how-to-subscribe">How to subscribe</h2>', "How to subscribe"),
            ('<section id="comments-in-python"><p>Start them with a hash.</p></section>', "Start them with a hash."),
            ('<p>Read <a title="the hidden costs">this report</a>.</p>', "Read this report."),
            ("<p data-x=it's>One</p><p>It doesn't end.</p>", "One\n\nIt doesn't end."),
            ("<p title='a > b' class=x>Two</p>", "Two"),
            ('<div id="comments-section"><p>First!</p></div><p hidden>x</p><p style="display: none">y</p>', "")):
        assert main_text(f"<body><article><p>Before.</p>{part}</article></body>") == f"Before.\n\n{expected}".strip()


def test_licences_are_found_inside_other_text():
    scanner = LicenceScanner()
    for name, text in TEMPLATES:
        (found, start, size, dice), = scanner.scan(f"some words before {text.upper()} and after")
        assert (found, start, dice) == (name, 3, 1.0) and size >= 4
    assert scanner.scan("the licence of the software is the licence") == scanner.scan(None) == []


def test_each_licence_notice_gets_its_own_name():
    scanner = LicenceScanner()
    notice = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}
        Public License as published by the Free Software Foundation; either version {2} of the License, or (at
        your option) any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
        See the GNU {1} Public License for more details."""
    for name, kind, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                                ("AGPL-3.0", "Affero General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                ("LGPL-3.0", "Lesser General", "3")):
        for work in ("program", "library", "file"):
            assert [m[0] for m in scanner.scan(notice.format(work, kind, version))] == [f"{name}-or-later"]
        line = f"This work is licensed under the GNU {kind} Public License, version {version}."
        assert [m[0] for m in scanner.scan(line)] == [f"{name}-only"]
    for name, text in (
            ("CC0-1.0", "To the extent possible under law, Jo Doe has waived all copyright and related or "
                        "neighboring rights to Example."),
            ("EPL-2.0", "Licensed under the Eclipse Public License, Version 2.0"),
            ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"),
            ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0")):
        assert [m[0] for m in scanner.scan(text)] == [name]
    assert {"Unlicense", "Zlib", "0BSD", "MIT-0", "BSD-4-Clause"} <= {name for name, _ in TEMPLATES}


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def multiset_similarity(a: str, b: str) -> float:
    sets = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split())]
    return sum((sets[0] & sets[1]).values()) / sum((sets[0] | sets[1]).values())


def test_text_similarity_counts_repeated_shingles():
    draw = random.Random(4)
    for _ in range(100):
        a = words(draw, 30) * draw.randint(1, 3)
        b = a[:draw.randint(5, len(a))] + words(draw, draw.randint(0, 9))
        a, b = " ".join(a), " ".join(b)
        assert near_duplicates.text_similarity(a, b) == pytest.approx(multiset_similarity(a, b))


def test_signatures_agree_as_often_as_multisets_overlap():
    draw = np.random.default_rng(5)
    shingles = draw.integers(0, 1 << 63, 40).astype(np.uint64)
    left, right = draw.integers(1, 9, 40), draw.integers(1, 9, 40)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    agreed = []
    for k in range(60):  # other shingles each time, with the same weights
        own = shingles + np.uint64(k)
        table = near_duplicates.bag_minhash(np.repeat([0, 1], 40), np.tile(own, 2),
                                            np.concatenate((left, right)), 2)
        agreed.append((table[0] == table[1]).mean())
    assert np.mean(agreed) == pytest.approx(expected, abs=0.02)


def test_band_hashes_do_not_depend_on_the_batch():
    draw = random.Random(9)
    texts = [" ".join(words(draw, n)) for n in (1, 5, 9, 12, 24, 50, 50, 104)]
    alone = [near_duplicates.band_hashes([t])[0].tolist() for t in texts]
    for others in (0, 3, 40, 900):
        more = [" ".join(words(draw, 60)) for _ in range(others)]
        found = near_duplicates.band_hashes(texts + more)
        assert [f.tolist() for f in found[:len(texts)]] == alone


def test_block_index_finds_all_fingerprints_within_the_radius():
    draw = np.random.default_rng(6)
    known = draw.integers(0, 1 << 63, 50).astype(np.uint64)
    asked = known.copy()
    for k in range(len(asked)):
        for bit in draw.choice(64, k % 26, replace=False):
            asked[k] ^= np.uint64(1) << np.uint64(bit)
    near = {tuple(p) for p in benchmark_overlap.BlockIndex(known).near(asked).tolist()}
    apart = np.bitwise_count(asked[:, None] ^ known)
    assert near == {tuple(p) for p in np.argwhere(apart <= benchmark_overlap.RADIUS).tolist()}


def test_documents_shorter_than_a_benchmark_item_are_compared():
    draw = random.Random(10)
    items = [words(draw, n) for n in (40, 40, 60, 15)]
    finder = benchmark_overlap.PassageFinder([(k, " ".join(item)) for k, item in enumerate(items)])
    for k, item in enumerate(items):
        for part in (item[1:], item[:-1], item[1:-1]):
            (found, start, score), = finder.find(" ".join(part))
            assert (found, start) == (k, 0)
            assert score == pytest.approx(multiset_similarity(" ".join(part), " ".join(item)))
        assert finder.find(" ".join(item[:len(item) * 7 // 10])) == []


def test_word_hashes_follow_the_words():
    text = " One two\tone\x0bTWO é x "
    hashes = word_hashes(text)
    assert len(hashes) == 5 and len(set(hashes.tolist())) == 5
    assert word_hashes("one, ONE").size == 2 and len(set(word_hashes("one, ONE", True).tolist())) == 1
    assert os.environ.get("TOKENIZER_DIR") and word_hashes(None).size == word_hashes("  ").size == 0
