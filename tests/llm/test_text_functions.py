"""Parts of the corpus operators that need no Spark session, against plain versions of the same rules."""

import json
import os
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pregao.llm import main_text, neighbours, packing, private_data, quality, simhash, subwords, tool_chats, toxicity

# All texts, addresses, numbers and secrets in this file are made up for the tests.


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@given(st.text(alphabet="aB é\t \n ", max_size=40))
@settings(max_examples=100, deadline=None)
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_without_words_is_zero():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n ") == 0


@given(st.integers(0, 2**64 - 1), st.lists(st.integers(0, 63), max_size=2))
@settings(max_examples=300, deadline=None)
def test_fingerprints_two_bits_apart_share_a_key(value, flips):
    other = value
    for bit in flips:
        other ^= 1 << bit
    found = [set(simhash.keys(np.array([v], np.uint64))[1].tolist()) for v in (value, other)]
    assert found[0] & found[1]


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(digits[::-1])]
        if 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], private_data.KINDS.index(s[0])))


@given(st.text(alphabet="0123456789..@@+- ()aB_é", max_size=60))
@settings(max_examples=500, deadline=None)
def test_base_spans_equal_plain_patterns(text):
    assert [s for s in private_data.spans(text) if s[0] in private_data.BASE_KINDS] == plain_spans(text)


def test_anchored_kinds_and_masking():
    text = "é a.b@mail.example.com, password=abc12345xyz; https://u:p1@example.com/x 4111 1111 1111 1111"
    assert [k for k, _, _ in private_data.spans(text)] == ["email", "secret", "url", "email", "card"]
    assert private_data.masked(text) == "é [EMAIL], password=[SECRET]; [URL] [CARD]"
    assert private_data.masked(None) is None and private_data.masked("") == "" and private_data.spans(None) == []


def test_private_data_in_texts_that_repeat_an_anchor():
    # Made-up texts: reading each scheme or name to the end of the run anew would take hours.
    for anchor in ("http://", "token=", "account:", "a@", "1.", "+1"):
        assert [s for s in private_data.spans(anchor * 200_000) if s[0] in ("url", "secret")] == []
    text = "http://a.example/http://b.example/?id=7 token=short,secret=token=abc1defg"
    assert [text[a:b] for k, a, b in private_data.spans(text) if k in ("url", "secret")] == ["http://a.example/http://b.example/?id=7", "token=abc1defg"]


PAGE = (
    "<html><head><title>No</title><style>p{}</style><script>var t='</p>'</script></head><body><nav><a href=/>menu</a></nav>"
    "<div class='ad'>buy</div>{}<section id=comments><p>reader says a lot of words here, really a lot of them</p></section><footer>&copy; me</footer>"
)


@pytest.mark.parametrize("body", [
    "<article><h1>A &amp; B</h1><p>one\n two<br>three<p><b>four</b>five</article>",
    "<div><h1>A &amp; B</h1><p>one\n two<br>three</p><p><b>four</b>five</p></div><form>name <input></form>",
    "<main><aside>see also</aside><h1>A &amp; B</h1><p>one two three<p>fourfive",
])
def test_main_text_without_the_rest_of_the_page(body):
    text = "A & B one two three fourfive"
    assert main_text.main_text(PAGE.replace("{}", body if "<main>" not in body else body + "</main>")) == text


@pytest.mark.parametrize("start", ["<body>", "<p>", "<b>", "", "<body><article>"])
def test_main_text_after_a_head_without_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>No</title>\n<noscript><img src=x></noscript><style>p{{}}</style>\n{start}one two three"
    assert main_text.main_text(page) == "one two three"


@pytest.mark.parametrize("body", [
    "<div><h1>title</h1><p>{long}</p><p>{short}</p></div>",
    "<div><div><h1>title</h1><p>{long}</p></div>" + "<div><h2>part</h2><p>{short}</p><p>{short}</p></div>" * 6 + "</div>",
    "<article><h1>title</h1><p>{long}</p></article><article><p>{short}</p></article><article><p>end</p></article>",
    "<article>teaser</article><div><p>{long}</p><p>{short}</p></div>",
])
def test_main_text_keeps_all_parts_beside_a_dominant_paragraph(body):
    body = body.format(long="long text " * 500, short="short text " * 27)
    whole = " ".join(re.sub("<[^>]*>", " ", body).split())
    assert main_text.main_text(PAGE.replace("{}", body)) == whole


def test_main_text_without_articles_of_comments():
    page = "<article class='post comment'>one two</article><article class='post comments-open'>three</article><article class='comment odd'>me too</article>"
    assert main_text.main_text(page) == "one two three"


SENTENCES = " ".join(f"This is sentence number {i} of a made-up page." for i in range(20))


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar">{}<div class="sidebar"><p>Other news</p></div></div>',
    '<div class="elementor-widget">{}</div>',
    '<form id="aspnetForm"><div class="menu"><a href="/">Home</a></div>{}</form>',
    '<div class="no-sidebar"><article>{}</article><div class="comments"><p>' + "A reader's opinion. " * 80 + "</p></div></div>",
])
def test_main_text_inside_elements_named_like_other_parts(page):
    assert main_text.main_text(f"<html><body>{page.format(f'<h1>Title</h1><p>{SENTENCES}</p>')}</body></html>") == f"Title {SENTENCES}"


def test_main_text_of_odd_pages():
    assert [main_text.main_text(p) for p in (None, "", "<p>", "plain  words", "<nav>menu</nav>")] == ["", "", "", "plain words", ""]
    assert main_text.main_text("<p>x " * 5000) == " ".join(["x"] * 5000)


@given(st.lists(st.tuples(st.integers(0, 10), st.sampled_from([None, "a", "b"]), st.integers(0, 3)), max_size=40))
@settings(max_examples=200, deadline=None)
def test_packed_bins_hold_no_conflict_and_are_the_tightest(rows):
    lengths, sources, copies = ([r[k] for r in rows] for k in range(3))
    chosen = packing.best_fit(lengths, sources, copies, 10)
    room, inside = {}, {}
    for i in sorted(range(len(rows)), key=lambda i: -lengths[i]):
        fits = [b for b in room if room[b] >= lengths[i] and not any(sources[i] == sources[j] != None or copies[i] == copies[j] for j in inside[b])]
        assert (room[chosen[i]] == min(room[b] for b in fits)) if fits else chosen[i] not in room
        room[chosen[i]] = room.get(chosen[i], 10) - lengths[i]
        inside.setdefault(chosen[i], []).append(i)


def test_tag_probabilities_equal_those_over_all_taggings():
    rng = np.random.default_rng(0)
    lengths, moves = np.array([4, 2, 1]), rng.uniform(0.2, 3, (2, 2))
    odds = rng.uniform(0.1, 4, 7)
    tagged = toxicity.forward_backward(odds, lengths, moves)[0]
    for start, n in zip((0, 4, 6), lengths):
        weights = np.zeros((n, 2))
        for tags in np.ndindex(*[2] * n):
            w = np.prod([odds[start + i] for i in range(n) if tags[i]]) * np.prod([moves[a, b] for a, b in zip(tags, tags[1:])])
            weights[range(n), tags] += w
        assert np.allclose(tagged[start:start + n], weights[:, 1] / weights.sum(1))


def test_toxic_words_are_found_at_their_places():
    # made-up word; lower-casing the whole text would split its first word in two
    for text in ("İstanbul is zorgblat today", "Istanbul is ZORGBLAT today"):
        assert toxicity._words(text)[2] == "zorgblat" and len(toxicity._words(text)) == len(toxicity.WORD.findall(text)) == 4


def test_levels_are_looked_up_at_the_values_they_were_fitted_to():
    model = quality.QualityModel(np.zeros(1), np.ones(1), np.zeros((1, 1)), np.zeros(1), np.array([0.5004, 0.0]), np.array([0.5, 0.9]), np.array([0.1, 0.8]))
    assert list(model.probability(np.zeros((1, 1)))) == [0.1]


def test_isotonic_levels_rise():
    steps, levels = quality.isotonic(np.arange(5.0), np.array([0, 1, 0, 1, 1.0]), np.ones(5))
    assert steps.tolist() == [0, 2, 4] and levels.tolist() == [0, 0.5, 1]


def test_statistics_are_finite():
    assert all(np.isfinite(quality.statistics(t)).all() for t in ("", " ", "a", "\n\n", "é" * 100_000, "\ud800"))


def test_chi_square_law():
    draws = (np.random.default_rng(1).normal(size=(20_000, neighbours.PROJECTED)) ** 2).sum(1)
    assert all(abs((draws < x).mean() - neighbours.chi_square_below(x)) < 0.02 for x in (1, 5, 8, 15))


def test_values_that_json_or_utf8_cannot_hold():
    schema = '{"properties":{"n":{"type":"integer"}}, "additionalProperties":false}'
    for arguments, schema, wrong in [
        ('{"n":1e999}', schema, "arguments are not a JSON object"), ('{"n":1e300}', schema, None), ('{"\\ud800":1}', schema, "arguments.\\ud800 is unknown"),
        ('{"n":1}', "{", "broken schema"), ('{"n":1}', "[]", "broken schema"), ('{"n":1}', '{"properties":3}', "broken schema"),
    ]:
        message, found = tool_chats.call_message("a", "tool", arguments, schema)
        assert found == wrong
        assert json.loads(message.encode())["tool_call"]["id"] == "a" and "Infinity" not in message


def test_arguments_against_schema():
    schema = {"type": "object", "required": ["q"], "additionalProperties": False, "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}}
    cases = {'{"q":"x","n":5}': None, '{"n":1}': "arguments.q is missing", '{"q":1}': "arguments.q is not of type string", '{"q":"","n":6}': "arguments.n is out of range", '{"q":"","n":true}': "arguments.n is not of type integer", '{"q":"","z":1}': "arguments.z is unknown"}
    for text, wrong in cases.items():
        assert tool_chats.call_message("c", "t", text, tool_chats.canonical(schema))[1] == wrong
    assert tool_chats.call_message("c", "t", "{", "{}") == ('{"role":"assistant","tool_call":{"arguments":"{","id":"c","name":"t"}}', "arguments are not a JSON object")


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return subwords.Vocabulary.load()


def test_encoding_equals_the_best_path_of_the_library(vocabulary):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    # The last such field is the trainer's model type, here changed from merges to best scores.
    at = model.rindex(b"\x18\x02")
    library = sentencepiece.SentencePieceProcessor(model_proto=model[:at] + b"\x18\x01" + model[at + 2:])
    for text in ("the quick tokenization of words", "straße niño été", "x1 2024, ok?", "unbelievable"):
        mine = vocabulary.encode(subwords.SPACE + text.replace(" ", subwords.SPACE))
        assert library.decode(mine) == text
        assert sum(map(library.get_score, mine)) == sum(map(library.get_score, library.nbest_encode_as_ids(text, 5)[0]))


@given(st.text(alphabet="ab the\n▁é中😀", min_size=1, max_size=120), st.integers(17, 40))
@settings(max_examples=100, deadline=None)
def test_chunks_reach_the_score_of_the_whole(vocabulary, text, size):
    text, scores = text.replace(" ", subwords.SPACE), dict(vocabulary.pieces.values())
    chunks = [(text[k:k + size + vocabulary.longest], min(size, len(text) - k)) for k in range(0, len(text), size)]
    offsets = subwords.crossings([vocabulary.matrix(t, n) for t, n in chunks])
    parts = [i for (t, n), a, b in zip(chunks, offsets, offsets[1:]) for i in vocabulary.encode(t[a:n + b])]
    assert sum(scores.get(i, 0) for i in parts) == sum(scores.get(i, 0) for i in vocabulary.encode(text))
    assert sum(i not in scores for i in parts) == sum(i not in scores for i in vocabulary.encode(text))
