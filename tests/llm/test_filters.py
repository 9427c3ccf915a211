from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trackwise.llm import language, quality_model, quality_rules
from trackwise.llm.samples import labelled_excerpts


def measured(text: str | None) -> tuple[int, ...]:
    """The base measures by plain counting."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered, lines = Counter(windows), set(), Counter()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= set(range(i, i + 5))
    lines.update(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines.values()) - len(lines), len(covered))


def test_rules_measure_like_plain_counting(odd_docs, odd_rows):
    found = quality_rules.judge_documents(odd_docs).collect()
    assert Counter((r[0], *r[1:6]) for r in found) == Counter(
        (r[0], *measured(r[1])) for r in odd_rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in found if r.kept}
    assert {5, 7, 9, 10, 11, 50} <= kept and not kept & {0, 1, 2, 3, 8, 12}


def test_rule_filter_keeps_columns_and_rows(odd_docs, no_docs):
    kept = quality_rules.keep_good_documents(odd_docs)
    assert kept.schema == odd_docs.schema
    assert kept.where("doc_id = 5").count() == 3
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def test_order_of_rules_changes_no_verdict(odd_docs):
    m = quality_rules.measures(odd_docs, "m")
    both = [quality_rules.cascade(F.col("m"), rules).isNull()
            for rules in (quality_rules.RULES, quality_rules.RULES[::-1])]
    assert m.where(both[0] != both[1]).count() == 0


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    right, number = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")),
                              F.count("*")).first()
    assert number > 100 and right > 0.95


def test_language_gradients_match_finite_differences():
    tagger = language.ByteTagger(["a", "b"], size=3)
    windows, target = np.frombuffer(b"hello world!", np.uint8).reshape(3, 4), np.array([0, 1, 0])

    def loss() -> float:
        p = tagger.positions(windows)[np.arange(3), :, target]
        return float(-np.log(p.astype(float)).mean())

    grads = tagger.gradients(windows, target)
    for name, at in (("f_in", (ord("l"), 4)), ("b_state", (1, 2)), ("f_out", (0, 1)),
                     ("f_state", (2, 7))):
        value = tagger.params[name][at]
        ends = []
        for step in (1e-2, -1e-2):
            tagger.params[name][at] = value + step
            ends.append(loss())
        tagger.params[name][at] = value
        assert abs((ends[0] - ends[1]) / 2e-2 - grads[name][at]) < 2e-3


def test_language_of_odd_rows(odd_docs, odd_rows, no_docs):
    tagger = language.train_tagger([("en", [b"the cat and the dog"]), ("fr", [b"le chat et le"])],
                                   steps=20)
    found = language.predict_language(odd_docs, tagger).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2, 12}
    assert all(0 <= r.score <= 1 for r in found)
    assert language.predict_language(no_docs, tagger).count() == 0
    assert language.train_tagger([]) is None
    assert {r.lang_pred for r in language.predict_language(odd_docs, None).collect()} == {"und"}


def test_quality_of_unseen_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = (quality_model.document_quality_scores(spark, sf001).where("held_out")
             .join(labels, "doc_id"))
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_scores_of_odd_rows(odd_docs, odd_rows, no_docs):
    untrained = quality_model.train_quality([])
    trained = quality_model.train_quality([(1, [b"plain words"]), (0, [b"### $$$"])], steps=30)
    for model in (untrained, trained):
        found = quality_model.score_quality(odd_docs, model, "score_")
        assert found.columns == [*odd_docs.columns, "score_"]
        rows = found.collect()
        assert len(rows) == len(odd_rows) and all(0 <= r.score_ <= 1 for r in rows)
        assert quality_model.score_quality(no_docs, model, "score_").count() == 0


def test_samples_are_bounded_and_repeatable(spark):
    df = spark.range(5000).selectExpr("id doc_id", "cast(id % 2 as int) y",
                                      "concat('start ', repeat('middle ', 50), 'end') text")
    one, two = (labelled_excerpts(df.repartition(n), df.repartition(n), "y", 50, 3, 4)
                for n in (2, 7))
    assert one == two and 50 < len(one) <= 200
    assert all(len(xs) == 3 and all(len(x) == 4 for x in xs) for _, xs in one)
    starts = {x for _, xs in one for x in xs}
    assert len(starts) > 5


def test_every_label_is_in_the_sample(spark):
    df = spark.range(3000).selectExpr("id doc_id", "cast(id % 300 as string) y", "'text' text")
    found = {y for y, _ in labelled_excerpts(df, df, "y", 10, 3, 4)}
    assert found == {str(i) for i in range(300)}
