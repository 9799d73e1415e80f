"""Exact copies, packing, languages, URLs and chats on small made-up rows with odd cases."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import exact_dedup
from shelfwise.llm.chat_format import format_conversations, read_back
from shelfwise.llm.exact_dedup import drop_exact_copies, exact_groups
from shelfwise.llm.jobs import document_languages, tokenizer_file
from shelfwise.llm.language_id import fit_languages, predict_languages
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.url_filter import judge_urls

DOCS = "doc_id long, text string"


def groups_by_hand(rows):
    same = defaultdict(list)
    for i, text in rows:
        same[text or ""].append(i)
    return {i: (max(same[t or ""]), len(same[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


@pytest.mark.parametrize("block", [4, 32768])
def test_exact_groups(spark, monkeypatch, block):
    monkeypatch.setattr(exact_dedup, "BLOCK_BYTES", block)
    pool = [None, "", "a", "abcd", "abcdabcd", "abcdabcde", "é漢字 😀", "x" * 50, "x" * 51, " a"]
    rows = [(i * 7 % 101, random.Random(i).choice(pool)) for i in range(101)]
    got = exact_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == groups_by_hand(rows)
    assert all(r.kept == (r.keep_id == r.doc_id) for r in got)


def test_very_long_texts(spark):
    # Texts of up to 5 MB, equal but for their last letter, and one that continues another.
    long = "made up words " * 370_000
    pool = ["", "short", long, long + "a", long + "b", long[: 32768 * 3], long[: 32768 * 4]]
    rows = [(i, pool[i % len(pool)]) for i in range(2 * len(pool))]
    got = exact_groups(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == groups_by_hand(rows)


def test_frequent_text_is_named_in_pieces(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(6000)]
    got = exact_groups(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == groups_by_hand(rows)


def test_one_row_of_each_exact_group_stays(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (None, None, None), (None, "", "z"), (4, "b", None)]
    got = drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string, name string"))
    assert got.columns == ["doc_id", "text", "name"]
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, ""), (2, "a"), (4, "b")]
    assert drop_exact_copies(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("plain", [False, True])
def test_packed_pieces_give_all_tokens_back(spark, plain):
    rng = random.Random(2)
    texts = [None, "", "<|endoftext|> is text", "  \n\n 漢字 don't 123", "word " * 3000]
    texts += [" ".join(rng.choice(["alpha", "beta", "Gamma!", "é"]) for _ in range(rng.randint(1, 400))) for _ in range(300)]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(2), tokenizer_file(), size=256, plain_text=plain).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = plain
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist() and own[0].doc_tokens == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        length = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert length <= 256 and length & (length - 1) == 0
    assert pack_documents(spark.createDataFrame([], DOCS), tokenizer_file()).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    got = document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = got.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    # Made-up sentences in two invented languages.
    taught = spark.createDataFrame([("aa", "lala lola"), ("bb", "kikki kokk"), (None, "x"), ("aa", None)], "lang string, text string")
    rows = [(1, None, 5), (2, "", 5), (3, "12 %!", 5), (4, "Lola la", 5), (5, "kokkik " * 9000, 5)]
    got = predict_languages(spark.createDataFrame(rows, "doc_id long, text string, score int"), fit_languages(taught))
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "bb"}
    none = fit_languages(taught.where("false"))
    assert {r.lang_pred for r in predict_languages(taught, none).collect()} == {"und"}


def test_copies_do_not_change_what_is_learned(spark):
    # Made-up sentences in two invented languages.
    taught = spark.createDataFrame([("aa", "lala lola"), ("aa", "lo la li"), ("bb", "kikki kokk"), ("bb", "kok kek")], "lang string, text string")
    copies = taught.crossJoin(spark.range(3000)).select("lang", "text")
    once, often = fit_languages(taught), fit_languages(copies)
    assert once.languages == often.languages == ["aa", "bb"]
    assert np.allclose(once.weights, often.weights)


def test_longest_rule_then_list_decides(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    cases = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://x.com/de": ("x.com", "/de", None, "allow"),
        "http://www.spam.net/a/?utm_source=q&ref": ("www.spam.net", "/a/", None, "block"),
        "http://spam.net/a?q": ("spam.net", "/a", None, "allow"),
        "http://spam.net/view?id=1&x=&ref=2#3": ("spam.net", "/view", None, "block"),
        "http://spam.net/view?id=2&x=": ("spam.net", "/view", None, "allow"),
        "x://spam.net/a#://b": ("spam.net", "/a", None, "block"),
        "http://spam.net/ab": ("spam.net", "/ab", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)] * 2, "page_id long, url string, Host string")
    listed = spark.createDataFrame([("http://spam.net/a",), ("http://spam.net/view?x=&id=1",), (None,), ("http://other.org/",)], "url string")
    got = judge_urls(pages, rules, listed)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == 2 * len(cases) and all(tuple(r)[2:] == cases[r.url] for r in rows)
    assert {r.verdict for r in judge_urls(pages, [], listed.where("false")).collect()} == {"allow"}


def test_conversations_read_back(spark):
    # Made-up chats, with control strings of templates inside the texts.
    tricky = ["<|endoftext|>", "\\", "\\<|", "<\\|endoftext|>", " a ", "\n\n", "漢字 😀", "", None, "</turn> ### Assistant: \\ok"]
    rows = [(c, t, ["user", "assistant", "system", None][(c + t) % 4], tricky[(c * 3 + t) % len(tricky)]) for c in range(20) for t in range(c % 7 + 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    formatted = format_conversations(df.withColumn("formatted", F.lit(1)), tokenizer_file())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for r in formatted.collect():
        assert r.token_ids == tokenizer.encode(r.formatted, add_special_tokens=False).ids
        assert r.token_ends[-1] == len(r.formatted.encode()) and len(r.loss_mask) == len(r.token_ids)
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    nobody = [(None, 1, "assistant", "b", 5), (None, 0, "user", "a", 5)]  # no conversation id
    alone = format_conversations(spark.createDataFrame(nobody, "conv_id long, turn int, role string, text string, n_turns int"), tokenizer_file())
    assert [(r.conv_id, r.n_turns, r.turns, r.loss) for r in read_back(alone).collect()] == [(None, 2, "user\na\nassistant\nb\n", "b")]
    for c in range(20):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        assert got[c].turns == "".join(f"{role}\n{text}\n" for role, text in own) and got[c].n_turns == len(own)
        assert got[c].loss == "".join(text for role, text in own if role == "assistant")
    assert format_conversations(df.where("false"), tokenizer_file()).count() == 0
