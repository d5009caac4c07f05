"""Texts to tokens, pieces, labels and scores. All texts are made up."""

import itertools
import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripcast.llm.html_text import declared_language, page_links, page_text, page_title
from tripcast.llm.languages import fit_languages, identify_languages
from tripcast.llm.licences import PHRASES, TEXTS, compile_template, licence_texts, scan_licences
from tripcast.llm.packing import WordIds, pack, pack_documents, read_vocabulary
from tripcast.llm.piece_encoding import PieceLattice, decode_texts, encode_texts, read_model
from tripcast.llm.text_hashing import hash_word
from tripcast.llm.toxicity import fit_toxicity, score_toxicity
from tripcast.llm.url_filter import judge_addresses, judge_texts
from tripcast.llm.warc_derivatives import build_record, derive, derive_records, split_headers

ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "plain words, here.", "Don't I'LL they've 's", "ÉCOLE Straße Ωmega ΣΑΣ İstanbul é", "a\tb\r\nc d e",
    "<|endoftext|> x<|startoftext|>y", "x" * 5000, "12,345.67 ½ ² Ⅷ", "日本語 текст 한국어 🙂🙂 ▁under", "\x1c\x1f\x00", "word " * 9000,
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")


def test_packing_keeps_every_token_once(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd, read_vocabulary()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(ids[at : at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [0, *itertools.accumulate(r.length for r in rows)][:-1]
        length = sum(r.length for r in rows)
        assert length <= 4096 and not length & (length - 1)


def test_packing_balances_cost():
    lengths = np.random.default_rng(0).integers(1, 3000, 2000)
    load = defaultdict(int)
    for _, _, length, sequence, _ in pack(lengths):
        load[sequence] += length**2
    full = list(load.values())[: int(lengths.sum()) // 4096]
    assert np.std(full) < 0.35 * np.mean(full)


def test_word_ids_survive_a_full_memory(monkeypatch):
    monkeypatch.setattr("tripcast.llm.packing.REMEMBERED_WORDS", 3)
    tokenizer = Tokenizer.from_str(read_vocabulary())
    text = "some quite long text, with more words than fit"
    assert WordIds(tokenizer).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip(spark, odd):
    model = read_model()
    encoded = encode_texts(odd, model)
    assert encoded.where("restored").count() == encoded.count()
    for r in decode_texts(encoded, model).collect():
        assert r.text == (ODD_TEXTS[r.doc_id] or "")
    ranks = encoded.groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("ids").alias("different")).collect()
    assert len(ranks) == len(ODD_TEXTS) and all(r.n == r.different for r in ranks)


def test_best_segmentations_equal_all_segmentations():
    lattice = PieceLattice(read_model())

    def every(word):
        if not word:
            yield 0.0
        for n in range(1, len(word) + 1):
            if hit := lattice.prefixes.get(word[:n]):
                yield from (hit[1] + rest for rest in every(word[n:]))

    for text in ("hello world.", "a cat  sat", "queue, mm"):
        assert [s for s, _ in lattice.segmentations(text, 4)] == sorted(every(" " + text), reverse=True)[:4]


def test_licences(spark):
    texts = ["Released under the MIT License. Under the MIT-license!", "Apache License, Version 2.0", None, "the mit license", "GNU General Public License, v 3", "cc-by-nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licences(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min((i for i, _ in places), default=None), max((i for i, _ in places), default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.labels == "") == (r.score == 0) == (r.doc_id in (2, 3))


def test_whole_licence_texts(spark):
    plain = {name: re.sub(r"\{\d+\}", "the holders", text).replace("[", "").replace("]", "") for (name, _), (text, _) in zip(TEXTS, licence_texts(), strict=True)}
    mit = plain["mit"]
    changed = mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS PROVIDED")
    texts = [*plain.values(), changed, mit[:300], plain["bsd"].replace("must retain", "may drop")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in scan_licences(docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == [[label] for _, label in TEXTS]
    assert [found[i] for i in range(len(TEXTS), len(texts))] == [[""]] * 3


def test_licence_notices_give_their_own_label_only(spark):
    notices = {
        "Creative Commons Attribution 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Creative Commons Attribution-Non Commercial-No Derivs 3.0": "cc-by-nc-nd",
        "CC BY-SA 4.0, CC BY-SA 4.0": "cc-by-sa",
        "GNU Lesser General Public License or Mozilla Public License 2.0": "lgpl,mpl-2",
    }
    rows = [*enumerate(notices), (0, next(iter(notices)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.labels) for r in scan_licences(docs).collect())
    assert got == sorted([*enumerate(notices.values()), (0, "cc-by")])
    assert scan_licences(docs.where("false")).collect() == []


def test_template_regions():
    automaton = compile_template("by [the good] {2} holder", "x")
    length = lambda text: automaton.match(np.array([hash_word(w) for w in text.split()], np.uint64))
    assert [length(t) for t in ("by holder", "by the good holder", "by a b holder", "by the good a b holder")] == [2, 4, 4, 6]
    assert length("by a b c holder") == 0 and length("by the") == 0


def test_languages_and_toxicity_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("confidence", F.lit("old"))
    rows = docs.where("doc_id % 3 = 0").withColumns({"declared": F.lit(None).cast("string"), "host": F.col("source")})
    found = identify_languages(rows, fit_languages(docs.where("doc_id % 3 <> 0")))
    assert found.where("language = lang").count() >= 0.97 * rows.count()

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where("doc_id % 4 <> 0"))).join(labels.where("doc_id % 4 = 0"), "doc_id")
    toxic, clean = (np.array([r.toxicity for r in scored.where(f"toxic = {t}").collect()]) for t in (1, 0))
    assert np.mean(toxic[:, None] > clean[None]) > 0.85
    assert np.mean(clean >= 0.3) < 0.05


def test_rare_languages_are_learned(spark):
    common = [(i, f"the weather of day {i} was good and we went to the beach with all of them", "en") for i in range(1500)]
    rare = [(2000 + i, "сегодня хорошая погода и мы пошли на пляж вместе со всеми друзьями", "ru") for i in range(3)]
    model = fit_languages(spark.createDataFrame(common + rare, "doc_id long, text string, lang string"))
    texts = [("хорошая погода на пляж", None, None), ("good weather and the beach", None, None)]
    found = identify_languages(spark.createDataFrame(texts, "text string, declared string, host string"), model)
    assert {r.text: r.language for r in found.collect()} == {texts[0][0]: "ru", texts[1][0]: "en"}


def test_models_without_rows(spark, odd):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert {r.toxicity for r in score_toxicity(odd, fit_toxicity(nothing, nothing)).collect()} == {0.5}
    hosts = odd.withColumns({"declared": F.lit("en"), "host": F.lit(None).cast("string")})
    assert {r.language for r in identify_languages(hosts, fit_languages(nothing)).collect()} == {"und"}


def test_addresses(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/en/12?x", "https://example.org/es/", "http://b.com/de/1#a/b", "http://com/fr/", "http://c.net", "http://borg/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_addresses(pages).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
        2: ("a.example.org", "/en/12", "example.org/en/1", "block"), 3: ("example.org", "/es/", "example.org/es/", "block"),
        4: ("b.com", "/de/1", "com/de/", "block"), 5: ("com", "/fr/", "com/fr/", "allow"),
        6: ("c.net", "", None, "allow"), 7: ("borg", "/x", None, "allow"),
    }


def test_templates_spread_a_verdict(spark):
    rules = [("block", f"bad.com/ads/{n}") for n in range(1, 5)] + [("allow", "bad.com/news/")]
    urls = [f"http://bad.com/{part}/{n}" for part in ("ads", "news") for n in range(1, 100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = judge_addresses(pages, rules).groupBy("template").agg(F.collect_set("verdict").alias("v")).collect()
    assert {r.template: r.v for r in verdicts} == {"/ads/*": ["block"], "/news/*": ["allow"]}


def test_templates_judge_addresses_that_no_rule_fits(spark):
    harmful = {"win": True, "bets": True, "news": False, "help": False}
    rows = [(i, f"http://a.example/{part}/{i}", bad) for i, (part, bad) in enumerate(list(harmful.items()) * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, harmful boolean")
    found = judge_addresses(pages, [("allow", "b.example/")]).select("template", "verdict").distinct().collect()
    assert sorted(map(tuple, found)) == [("/bets|win/*", "block"), ("/help|news/*", "allow")]


def test_page_texts_are_labels(spark):
    # Made-up documents: "vile" stands for toxic wording.
    docs = spark.createDataFrame([(i, "you vile thing" if i % 2 else "what a nice day") for i in range(400)], "doc_id long, text string")
    pages = spark.createDataFrame([(1, "u", "<p>you vile thing"), (2, "u", "<p>what a nice day"), (3, "u", None)], "page_id long, url string, html string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    assert {r.page_id: r.harmful for r in judge_texts(pages, docs, labels).collect()} == {1: True, 2: False, 3: None}
    assert {r.harmful for r in judge_texts(pages, docs, labels.limit(0)).collect()} == {None}


def test_warc_derivatives(spark):
    page = "<html lang=de><title>A &amp; B</title><p>Grüße<script>no</script><p>two <a href='/x'>link</a></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + page.encode("latin-1")
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:made-up>", "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [(1, build_record(source, http)), (2, build_record(source | {"WARC-Type": "request"}, b"")), (3, None), (4, b"junk")]
    found = derive_records(spark.createDataFrame(rows, "page_id long, record binary")).collect()
    assert sorted((r.page_id, r.record_type) for r in found) == [(1, "conversion"), (1, "metadata"), (3, "unreadable"), (4, "unreadable")]
    made = {r.record_type: r for r in found if r.page_id == 1}
    _, headers, block = split_headers(bytes(made["conversion"].record))
    assert block.decode().strip() == "Grüße\ntwo link"
    assert headers["warc-refers-to"] == "<urn:uuid:made-up>" and int(headers["content-length"]) == len(block) - 4
    assert b"source-payload-digest: sha1:ABC\r\n" in bytes(made["metadata"].record) and b"outlink: /x" in bytes(made["metadata"].record)


def test_repeated_headers_are_preserved():
    # Made-up cookies.
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nVia: x\r\nSet-Cookie: b=2\r\n\r\n<p>text"
    metadata, _ = derive(build_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:made-up>"}, http))
    assert b"source-set-cookie: a=1\r\nsource-via: x\r\nsource-set-cookie: b=2\r\n" in metadata["record"]


def test_long_runs_of_marks_round_trip():
    lattice = PieceLattice(read_model())
    for text in ("end" + "\n" * 100_000, "&%" * 50_000, "a.b,,c"):
        found = lattice.segmentations(text, 3)
        assert lattice.decode([ids for _, ids in found]) == [text] * len(found)


def test_broken_markup_takes_time_in_proportion():
    started = time.perf_counter()
    for part in ("<a ", "<title>", "<html ", "<p", "<script", "<!--", "<a href=", "</title "):
        page = part * (1_000_000 // len(part))
        page_text(page), page_title(page), page_links(page), declared_language(page)
    assert time.perf_counter() - started < 8
    page = "<HTML class=x lang='de-AT'><title>a &lt; b</title><a class=y href=\"/1>2\">one</a><a>no</a><a href=/3>two <b"
    assert (page_title(page), declared_language(page), page_text(page)) == ("a < b", "de-AT", '2">onenotwo <b')
    assert page_links(page) == ["/1>2", "/3"]


def test_any_payload_ends():
    # Made-up responses.
    def kinds(headers: bytes, body: bytes) -> list[str]:
        http = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body
        return [r["record_type"] for r in derive(build_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:made-up>"}, http))]

    for size in (b"-6", b"0x5", b"+5", b"", b"5 ;x", b"ffffffffff"):
        assert kinds(b"Transfer-Encoding: chunked", size + b"\r\n<p>ab\r\n0\r\n\r\n") == ["metadata", "conversion"]
    assert kinds(b"Content-Type: image/png", b"\x89PNG") == kinds(b"Content-Encoding: br", b"\x0b") == ["metadata"]
