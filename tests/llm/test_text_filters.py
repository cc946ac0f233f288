"""Toxicity, quality rules, resampling and benchmark search on small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerprep.llm import decision_list, decontamination, resampling, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def plain_words():
    pick = random.Random(4)
    return ["".join(pick.choice("aeiorstln") for _ in range(pick.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="module")
def judged_texts(plain_words):
    """Texts made up for the test; the insult is an invented word with varying endings."""
    pick = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        words = [pick.choice(plain_words) for _ in range(pick.randint(5, 300))]
        if i % 3 == 0:
            words.insert(pick.randrange(len(words)), "zugwubb" + pick.choice(["", "er", "ish", "s", "ing", "o"]))
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, np.array(toxic)


def test_toxicity_held_out_and_unseen_spellings(judged_texts, plain_words):
    texts, toxic = judged_texts
    model = toxicity.train(pa.array(texts[:400]), toxic[:400])
    predicted = model.probabilities(pa.array(texts[400:])) >= 0.5
    assert (predicted == toxic[400:]).mean() > 0.97
    clean = " ".join(plain_words[:50])
    odd = model.probabilities(pa.array([f"{clean} Zugwubbest {clean}", clean, "", None, " \n", "ZUGWUBBY", clean * 400]))
    assert (odd >= 0.5).tolist() == [True, False, False, False, False, True, False]
    assert ((odd >= 0) & (odd <= 1)).all()


def test_toxicity_on_tables(spark, judged_texts):
    texts, toxic = judged_texts
    rows = [(i, t, "x", i) for i, t in enumerate(texts[:300])] + [(1000, None, None, None), (None, "", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, row long")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])] + [(5000, 1), (1000, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    kept = toxicity.keep_clean(docs, model)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 202) < 12
    nothing = toxicity.fit(docs.limit(0), labels)
    assert toxicity.keep_clean(docs, nothing).count() == len(rows)
    assert toxicity.score(docs.limit(0), model, ["doc_id"]).count() == 0


def test_toxicity_sample_skips_labels_without_usable_text(spark, judged_texts):
    texts, toxic = judged_texts
    docs = spark.createDataFrame(list(enumerate(texts[:300])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300])], "doc_id long, toxic int")
    absent = spark.range(1000, 200_000).selectExpr("id doc_id", "cast(id % 2 as int) toxic")
    model = toxicity.fit(docs, labels.unionByName(absent))
    assert abs(toxicity.keep_clean(docs, model).count() - 200) < 12


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_python():
    pick = random.Random(6)
    texts = [None, "", "\n\n", "a", "a b c a b c", "é中 é中\né中 é中\n", "x\n \nx\nx"]
    texts += ["".join(pick.choice(["a ", "b ", "c ", "a", "\n", "é", "#", "| "]) for _ in range(pick.randint(0, 60))) for _ in range(500)]
    got = decision_list.text_statistics(pa.array(texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*(got[n].tolist() for n in names), strict=True)) == [counted(t) for t in texts]


def test_rules_are_learned_and_applied(spark, plain_words):
    pick = random.Random(7)
    rows, labels = [], []
    for i in range(400):
        words = [pick.choice(plain_words) for _ in range(80)]
        poor = i % 4 == 0
        if poor:
            words = [w.upper() for w in words] if i % 8 == 0 else [w + "###" for w in words]
        rows.append((i, " ".join(words), "x"))
        if i < 300:
            labels.append((i, int(not poor)))
    rows += [(900, None, None), (901, "short text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in decision_list.judge_quality(docs, labels).collect()}
    assert [got[i].kept for i in range(300, 400)] == [i % 4 != 0 for i in range(300, 400)]
    assert got[900].base_failed and got[901].base_failed and not got[901].kept
    unlabelled = decision_list.judge_quality(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
    assert decision_list.judge_quality(docs.limit(0), labels).count() == 0


def test_labels_without_documents_change_nothing(spark, plain_words):
    pick = random.Random(9)
    loud = [w.upper() for w in plain_words]
    rows = [(i, " ".join(pick.choice(loud if i % 4 == 0 else plain_words) for _ in range(80)), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    absent = labels.unionByName(spark.range(1000, 200_000).selectExpr("id doc_id", "cast(id % 2 as int) quality"))
    for given in (labels, absent):
        judged = decision_list.judge_quality(docs, given).where("kept").select("doc_id").collect()
        assert {r.doc_id for r in judged} == {i for i in range(400) if i % 4}
        drawn = resampling.resample(docs, given, 0.75).select("doc_id").collect()
        assert sum(r.doc_id % 4 == 0 for r in drawn) <= 5


def test_top_keys_equal_a_full_sort(spark):
    rows = spark.range(30_000).selectExpr("id doc_id", "cast(pmod(hash(id), 5000) as double) key")
    values = sorted((-r.key, r.doc_id) for r in rows.collect())
    for size in (0, 1, 12_345, 30_000, 40_000):
        got = sorted((-r.key, r.doc_id) for r in resampling.top_keys(rows, "key", size).collect())
        assert got == values[:size]


def test_resampling_prefers_target_text(spark, plain_words):
    pick = random.Random(8)
    junk = [w.upper() for w in plain_words]
    rows = [(i, " ".join(pick.choice(junk if i % 5 == 0 else plain_words) for _ in range(60))) for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    got = [r.doc_id for r in resampling.resample(docs, labels, 0.8).collect()]
    assert len(got) == len(set(got)) == round(0.8 * 501)
    assert sum(i % 5 == 0 for i in got if i < 500) <= 5
    assert resampling.resample(docs.limit(0), labels, 0.8).count() == 0


# Questions made up for the test.
QUESTION = "A train leaves Boston at 9 and travels 120 km before it meets a second train from Denver. How far did the train from Boston go after 45 minutes?"


def test_benchmark_copies_and_changed_questions(spark, plain_words):
    filler = " ".join(plain_words[:60])
    changed = QUESTION.replace("Boston", "Oslo").replace("Denver", "Rome").replace("120", "75").replace("45", "20").replace("9", "7")
    mixed_up = QUESTION.replace("from Boston", "from Lima").replace("leaves Boston", "leaves Quito")
    texts = {
        1: f"{filler}. {QUESTION} {filler}",
        2: f"{filler}. {changed}\n{filler}",
        3: filler,
        4: f"{filler}. {mixed_up} {filler}",
        5: QUESTION.lower().replace(",", "").replace(".", " "),
        6: " ".join(str(i) for i in range(500)),
        7: QUESTION[:60],
        8: None,
        9: (filler + ". ") * 300 + QUESTION,
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, QUESTION, "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(70, QUESTION), (71, "Too short"), (72, None), (None, "a b c d e f g"), (73, "1 2 3 4 5 6 7 8")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert got == {(1, 70): False, (2, 70): True, (5, 70): False, (6, 73): False, (9, 70): False}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 7, 8, None}
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_items(docs.limit(0), benchmark).count() == 0


def found_items(spark, texts: list[str], items: list[str]) -> dict[tuple[int, int], tuple[float, bool]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_benchmark_items(docs, benchmark).collect()
    return {(r.doc_id, r.item_id): (r.similarity, r.changed) for r in rows}


def test_copies_are_found_in_any_case_and_however_many_numbers(spark):
    items = [QUESTION, "Compute 12 + 7 * 3 - 4 / 2 + 15.", "Name the élan of Été Łódź", "Which river flows through Vienna?"]
    texts = [text for item in items for text in (f"so {item} yes", f"SO {item.upper()} YES", f"so {item.lower()} yes")]
    assert found_items(spark, texts, items) == {(i, i // 3): (1.0, False) for i in range(12)}


APPLES = "Tom has 5 apples in his basket. Tom gives 2 apples to his sister. Tom then buys 7 apples at the market. How many apples does Tom have now?"


def test_names_that_open_sentences_may_change(spark):
    heat = "Water boils at 100 degrees here."
    texts = [APPLES.replace("Tom", "Ben"), APPLES.replace("Tom gives", "Ben gives").replace("Tom then", "Sam then"), heat.replace("100", "90")]
    assert found_items(spark, texts, [APPLES, heat]) == {(0, 0): (1.0, True), (2, 1): (1.0, True)}


def test_values_of_several_words_take_one_place(spark):
    item = "A shop sold 500 pens to Oslo and kept the others in a box."
    texts = [item.replace("500", "1,200"), item.replace("500", "2.50"), item.replace("Oslo", "New York City"), "Paid Oslo", "1,2,3,4,5,6"]
    assert found_items(spark, texts, [item]) == {(i, 0): (1.0, True) for i in range(3)}


def test_different_numbers_may_become_equal_but_names_may_not(spark):
    item = APPLES.replace("his sister", "his sister Ann")
    equal = item.replace("5", "4").replace("2", "4")
    texts = [equal, equal.replace("Ann", "Tom"), item.replace("5", "4").replace("Tom", "Ben").replace("Ann", "Eve")]
    assert found_items(spark, texts, [item]) == {(0, 0): (1.0, True), (2, 0): (1.0, True)}
