"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each_group
from vitrine.llm import hmm
from vitrine.llm.chat import maximal_conversations
from vitrine.llm.decontaminate import benchmark_passages, least_distance
from vitrine.llm.language import identify_languages, language_profiles
from vitrine.llm.neardup import near_duplicates
from vitrine.llm.packing import best_fit, pack_documents
from vitrine.llm.pii import find_personal_data, train_span_classifier
from vitrine.llm.quality import clean_by_lines
from vitrine.llm.tokenfiles import read_token_files, write_token_files
from vitrine.llm.tokens import tokenizer_file
from vitrine.llm.urls import judge_urls

TEXT = "The quick brown fox, number {}, jumps over the lazy dog while seven grey cats watch from the old stone wall. "
LONG = "".join(TEXT.format(i) for i in range(400))
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Wort für Wort!"), (5, LONG), (6, LONG), (6, LONG), (7, LONG + "the end"), (8, "<|endoftext|> é² 'S")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Extra columns carry names that operators use themselves.
    rows = [(i, t, "x", 1.5) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double")


@pytest.fixture(scope="module")
def none(odd_docs):
    return odd_docs.limit(0)


def test_near_duplicates_of_odd_rows(odd_docs, none):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd_docs).collect()}
    assert got[1] == (0, 1, True) and got[2] == (0, 2, True) and got[4] == (1, 4, True)
    assert [got[i][1] for i in (5, 6, 7)] == [5, 5, 5] and not got[7][2]
    assert near_duplicates(none).count() == 0


def test_large_group_of_near_copies_stays_whole(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[: i % 190], f"x{i}", *words[i % 190 :]])) for i in range(300)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), node_limit=16)
    assert {r.component_id for r in got.collect()} == {0}


def test_copies_linked_only_to_their_original_stay_with_it(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in range(200)]
        # Four words far apart differ in each copy: similarity 0.85 to the original, about 0.73 to other copies.
        for at in range(0 if i == 200 else 4):
            words[50 * at + int(rng.integers(5, 45))] = f"x{i}_{at}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_pipeline_keeps_texts_that_differ_by_runs_of_five_words(spark):
    words = [f"w{k}" for k in range(200)]
    # Five changed words: similarity 0.82 by runs of four words, 0.77 by runs of five.
    changed = [f"x{k}" if k % 40 == 20 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join([*words, "end"]))], "doc_id long, text string")
    assert {r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()} == {1, 2}


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_best_fit_places_every_piece_without_gaps(lengths):
    at, offset, used = best_fit(np.array(lengths, np.int64), 64)
    for window in range(used):
        inside = sorted((offset[i], lengths[i]) for i in np.flatnonzero(at == window))
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert 0 < sum(n for _, n in inside) <= 64


def _ids(text, end):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_packed_pieces_hold_each_id_once(odd_docs, none):
    rows = pack_documents(odd_docs, tokenizer_file("word_bpe_49k.json")).collect()
    for i, text in ODD:
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        copies = 2 if i == 6 else 1
        assert b"".join(p for _, p in pieces[::copies]) == _ids(text, 1)
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_token_files_give_back_every_id(spark, odd_docs, none, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "a"), tokenizer_file("word_bpe_49k.json"))
    rows = sorted(read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(i for i, _ in ODD)
    assert all(bytes(r.ids) == _ids(dict(ODD)[r.doc_id], 2) for r in rows)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    write_token_files(none, str(tmp_path / "b"), tokenizer_file("word_bpe_49k.json"))
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start, moves, emits = (x / x.sum(-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)), rng.random((3, hmm.CLASSES))))
    codes = np.array([5, 9, 0], np.uint16)
    total = sum(
        start[a] * emits[a, 5] * moves[a, b] * emits[b, 9] * moves[b, c] * emits[c, 0] for a in range(3) for b in range(3) for c in range(3)
    )
    assert np.isclose(hmm.Recursion(start, moves, emits).log10([codes])[0], np.log10(total))


def test_language_model_scores_odd_rows(odd_docs, none):
    model = hmm.train(odd_docs, rounds=1)
    rows = hmm.score(odd_docs, model, ["doc_id"]).collect()
    assert len(rows) == len(ODD) and all(np.isfinite(r.score) and r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert hmm.score(odd_docs, hmm.train(none), ["doc_id"]).where("n_known = 0").count() == len(ODD)


def test_word_classes_do_not_depend_on_the_table_of_known_words(spark, odd_docs, monkeypatch):
    counts = spark.createDataFrame([(b"a", 100_000), (b"b", 40_000), (b"c", 20_000), (b"d", 3)], "word binary, n long")
    scores = []
    for known in (200_000, 2, 0):
        monkeypatch.setattr(hmm, "KNOWN_WORDS", known)
        assert list(hmm._most_frequent(counts)) == [b"a", b"b", b"c", b"d"][:known]
        scores.append([r.score for r in hmm.score(odd_docs, hmm.train(odd_docs, rounds=1), ["doc_id"]).orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[1]) and np.allclose(scores[0], scores[2])


def test_snapshots_collapse_into_the_longest(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes?"), (2, 1, "assistant", "yes?"), (3, 0, None, None), (None, 0, "user", "a")]
    got = maximal_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.text for r in got} == {2: "<|user|>\nhi\n<|assistant|>\nyes?\n", 3: "<|unknown|>\n\n"}


def test_bad_templates_are_blocked_and_rules_come_first(spark):
    pages = [(i, f"https://a.org/{'spam' if i % 2 else 'news'}/{i}?q") for i in range(200)] + [(900, None), (901, "HTTP://X.Net/es/1"), (902, "nohost")]
    labels = [(i, bool(i % 2)) for i in range(200)] + [(900, None)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad boolean"), [("net/es/", "block")])
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == 203 and all(rows[i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert (rows[901].host, rows[901].path, rows[901].rule) == ("x.net", "/es/1", "net/es/")
    assert (rows[900].host, rows[900].path, rows[902].verdict) == ("", "", "allow")


def test_line_cleaning_of_odd_rows(odd_docs, none):
    rows = {r.doc_id: r for r in clean_by_lines(odd_docs, ["doc_id", "score"]).collect()}
    assert rows[1].n_words == 0 and rows[1].clean_text is None and rows[1].base_failed
    assert rows[4].n_words == 3 and rows[4].word_chars == 12
    assert clean_by_lines(none, ["doc_id"]).count() == 0


def test_personal_data_spans_and_masks(spark, none):
    text = "Mail a.b@mail.example.com or call +1 (017) 555-0173, host 203.0.113.9, card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 100_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs, train_span_classifier(docs), ["doc_id"]).collect()}
    assert rows[1].masked_text == "Mail <email> or call <phone>, host <ip>, card <card>."
    assert rows[2].spans == [] and rows[2].masked_text is None and rows[3].spans == []
    assert train_span_classifier(none) == {}


@settings(deadline=None, max_examples=60)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=20))
def test_bit_parallel_distance_equals_the_table(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != t)))
    assert least_distance(pattern, text) == min(row)


def test_edited_passages_are_found(spark, odd_docs):
    item = "Seven wise sailors crossed the silent northern harbour before the early morning bells were ringing."
    docs = [(1, LONG + item.upper() + LONG), (2, "a b " + item.replace("wise", "wide").replace("bells", "bell") + " c"), (3, item[:50])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert got == {(1, 7, 0), (2, 7, 2)}
    assert benchmark_passages(odd_docs, benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = [(1, "Q: Who wrote Faust? A: Goethe"), (2, "who wrote fausts"), (3, "who wrote fast"), (4, "Who wrote\nFaust"), (5, "awho wrote faust")]
    benchmark = spark.createDataFrame([(7, "Who wrote Faust?"), (8, "?!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert got == {(1, 7, 0), (4, 7, 0)}


def test_held_out_languages(spark, sf001, odd_docs):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    train, test = docs.where("doc_id % 3 > 0"), docs.where("doc_id % 3 = 0")
    rows = identify_languages(test, language_profiles(train), ["lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert {r.lang_pred for r in identify_languages(odd_docs, {}, ["doc_id"]).collect()} == {"und"}


