"""Token shards, archives, packing and main text: exact round trips and small pages."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from rows import SCHEMA, documents, prose
from tokenizers import Tokenizer

from edulake.llm import main_text, packing, token_shards, tokens, warc
from edulake.llm.common import output_folder
from edulake.llm.tokens import WordEncoder, tokenizer_file
from edulake.llm.wavelet import WaveletMatrix
from edulake.session import settings

TEXTS = [None, "", " ", "   a", "a   b", "a \n\n b", "\n \n x \n", "a  b ", "x\t y  z <|endoftext|> it's É ΣΑΣ", prose(1, 3000)]


@pytest.mark.parametrize("size, top", [(0, 1), (5, 1), (2000, 7), (1500, 50_000), (513, 70_000)])
def test_wavelet_matrix(size, top):
    values = np.random.default_rng(size).integers(0, top, size)
    index = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert (index.values() == values).all() and index.find(1 << 30, 0) == -1
    for k in range(0, size, 97):
        places = np.flatnonzero(values == values[k])
        assert index.access(k) == values[k] and index.count(int(values[k])) == len(places)
        assert index.find(int(values[k]), len(places) - 1) == places[-1]


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_encode_as_whole_texts_do(name, keeps_spaces):
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    want = [e.ids for e in whole.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    assert [np.frombuffer(raw, "<u4").tolist() for raw in WordEncoder(tokenizer_file(name), keeps_spaces).encode(TEXTS)] == want


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_plain_words_skip_the_rules_before_merging(name, keeps_spaces, monkeypatch):
    text = "First Über façade, Ångström. İstanbul Straße THE the, ŉ ǅ ª µ ſo it's a.b don't,"
    whole = Tokenizer.from_file(tokenizer_file(name)).encode(text, add_special_tokens=False).ids
    encoder, ruled = WordEncoder(tokenizer_file(name), keeps_spaces), []
    by_rules = encoder._raw
    monkeypatch.setattr(encoder, "_raw", lambda texts: ruled.extend(t.strip() for t in texts) or by_rules(texts))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole
    assert not {"Über", "façade,", "Ångström.", "Straße", "THE", "the,"} & set(ruled) and {"First", "it's", "a.b"} <= set(ruled)


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_beside_a_line_break_are_remembered_apart(name, keeps_spaces):
    texts = ["One two.\nThree four\n\nfive", "\n\n six\t\n\nseven  eight", "nine \nten\n", "two.\n\n\n", "\u3000\nTwo \u00a0three"]
    encoder, whole = WordEncoder(tokenizer_file(name), keeps_spaces), Tokenizer.from_file(tokenizer_file(name))
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(raw, "<u4").tolist() for raw in encoder.encode(texts)] == want
    assert {"two.", "four"} <= set(encoder.ids) and "two.\nThree" not in encoder.ids


def test_a_worker_forgets_words_of_earlier_texts(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"), False)
    encoder.encode([" ".join(["x", *(f"a{'b' * k}" for k in range(40))])])
    encoder.encode([" ".join(["x", *(f"c{'d' * k}" for k in range(40))])])
    assert "cd" in encoder.ids and "ab" not in encoder.ids


def test_token_shards_round_trip(spark):
    path, folder = tokenizer_file("byte_bpe_50k.json"), output_folder(spark, "test-tokens")
    shards = token_shards.write_shards(documents(spark, TEXTS), folder, path, shard_tokens=50)
    got = token_shards.read_documents(spark, folder, shards).orderBy("doc_id").collect()
    raw = [r + b"\0\0\0\0" for r in WordEncoder(path, True).encode(TEXTS)]
    starts = np.cumsum([0, *(len(r) // 4 for r in raw)])
    assert [tuple(r) for r in got] == [(k, starts[k], len(r) // 4, zlib.crc32(r)) for k, r in enumerate(raw)]
    empty = output_folder(spark, "test-tokens")
    none = token_shards.write_shards(spark.createDataFrame([], SCHEMA), empty, path)
    assert token_shards.read_documents(spark, empty, none).count() == 0


@pytest.mark.parametrize("lengths", [[], [1] * 7, [700] * 100, [2048, 2047, 1], np.random.default_rng(1).integers(1, 2049, 5000)])
def test_patterns_hold_every_piece(lengths):
    plan = packing.pack_histogram(Counter(map(int, lengths)), 2048)
    placed = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 2048
        placed.update({x: n * times for x, n in Counter(pattern).items()})
    assert placed == Counter(map(int, lengths))
    if len(lengths) == 5000:
        assert sum(n for _, n in plan) <= 1.01 * sum(lengths) / 2048 + 1


def test_packed_documents_lie_without_gaps(spark):
    got = packing.pack_documents(documents(spark, TEXTS + TEXTS), 64).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in got:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and {r.doc_id for r in got} == set(range(2 * len(TEXTS)))
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a/é 1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b", None), (4, "http://c", ""),
             *((k, f"http://d/{k}", f"<p>{prose(k, 40)}</p>") for k in range(5, 30))]
    folder = output_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, file_bytes=2000)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(raw), warc.payload_digest(raw))
        assert got[page_id].record_type == "revisit" or bytes(got[page_id].payload) == raw


def test_damaged_archives_are_refused():
    # Records cut short or altered on purpose.
    record = warc.page_record(1, "http://a", "<p>text</p>", None, "2000-01-01T00:00:00Z")
    archive = warc.archive_bytes([record, record], warc.train_dictionary([prose(k, 200).encode() for k in range(50)]))
    assert len(list(warc.read_archive(archive))) == 2
    for raw in (archive[:-5], warc.archive_bytes([record[:-3]], b""), warc.archive_bytes([b"HTTP/1.1 200 OK\r\n\r\n"], b"")):
        with pytest.raises(ValueError):
            list(warc.read_archive(raw))


PAGE = """<html><head><title>t</title></head><body class="with-sidebar"><header>Site</header><div id="cookie-notice">Agree?</div>
<article class=post><header><h1>T&eacute;st &amp; co</h1></header><p>One<b>two</b> three<p>Four<br>five<ul><li>a<li>b</ul>
<div class="comments"><p>Nice!</p></div><script>var a="</p><article>";</script></article><aside>side</aside>
<article class="comment">reply</article><form>f</form><footer>foot</footer></body>"""


def test_main_text_of_one_page():
    assert main_text.main_text(PAGE, set()) == "Tést & co Onetwo three Four five a b"
    assert main_text.main_text(None, set()) == main_text.main_text("<p", set()) == ""


def test_site_templates_are_removed(spark):
    body = "<div class=x1>Call us now</div><div><p>{}</p></div><div class=x2><p>All rights</p></div>"
    rows = [(k, f"http://host.example/{k}", f"<body>{body.format(prose(k, 12))}</body>") for k in range(8)]
    rows += [(100, "http://other.example/", f"<body>{body.format('alone')}</body>"), (101, None, None)]
    got = {r.page_id: r for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k].text for k in range(8)] == [prose(k, 12) for k in range(8)]
    assert got[100].text == "Call us now alone All rights" and (got[101].text, got[101].n_chars) == ("", 0)


def test_pages_are_moved_compressed(spark):
    rows = [(k, f"http://host.example/{k}", f"<body><div>Call us now</div><div>{prose(k, 12)}</div></body>") for k in range(8)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"Exchange hashpartitioning\(page_key.*\n.*MapInArrow packed", plan)
        assert {r.page_id: r.text for r in got.collect()} == {k: prose(k, 12) for k in range(8)}


def test_templates_within_marked_elements_are_removed(spark):
    pages = [f"<body><main><div class=x1>Call us now</div><p>Read on.</p><div><p>{prose(k, 12)}</p></div></main></body>" for k in range(8)]
    pages += [f"<body><div>{prose(k, 12)}</div><article>Teaser {k}</article></body>" for k in range(8, 10)]
    pages += [f"<body><article><h1>Title</h1><div>{prose(10, 12)}</div></article><div>{k}</div></body>" for k in range(10, 18)]
    rows = [(k, f"http://host.example/{k}", page) for k, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(8)] == [f"Read on. {prose(k, 12)}" for k in range(8)]
    assert [got[k] for k in range(8, 10)] == [f"{prose(k, 12)} Teaser {k}" for k in range(8, 10)]
    assert [got[k] for k in range(10, 18)] == [f"Title {prose(10, 12)} {k}" for k in range(10, 18)]


def test_templates_do_not_depend_on_the_size_of_the_host(spark):
    rows = [(k, f"http://host.example/{k}", f"<body>{'<div>Closed today</div>' * (k < 6)}<div>{prose(k, 12)}</div></body>")
            for k in range(400)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: prose(k, 12) for k in range(400)}


@pytest.mark.parametrize("opening", ['<div class="content no-sidebar">', '<div id="page" class="has-sidebar">',
                                     '<article class="post comments-open">', '<div class="main">'])
def test_names_that_only_mention_furniture_keep_their_text(opening):
    page = f'{opening}Read on.<div class="site-footer">Imprint</div><p class="cookie-banner">Agree?</p>'
    assert main_text.main_text(page, set()) == "Read on."


def test_a_page_with_several_addresses_keeps_its_text(spark):
    # Made-up pages that differ in a session number only.
    page = "<body><div>{}</div><div><a href='/?session={}'>Next</a></div></body>"
    rows = [(k, f"http://host.example/{k}", page.format(prose(1, 30), k)) for k in range(6)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"{prose(1, 30)} Next"}


def test_unclosed_tags_take_time_in_proportion():
    assert main_text.main_text("<b>y" * 100_000, {1}) == "y" * 100_000
    assert main_text.main_text("<p><div>" + "<h1>y" * 100_000, {1}).split() == ["y"] * 100_000


def test_counted_furniture_is_a_template():
    page = main_text.parse("<body><nav>Home</nav><div>Text</div></body>")
    assert [page.elements[k].tag for k in sorted(main_text.subtree_hashes(page))] == ["nav", "div"]
