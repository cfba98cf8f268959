"""Languages of invented prose, measured on documents that were not learned from."""

from __future__ import annotations

from tests.llm.samples import docs_frame
from tests.llm.test_quality import language
from thermograph.llm.languages import fit_languages, predict_languages
from thermograph.llm.quality import REFERENCES


def test_held_out_documents_get_their_language(spark):
    texts = [language(REFERENCES[i % 4], 30 + i, i) for i in range(400)]
    names = [REFERENCES[i % 4].language for i in range(400)]
    model = fit_languages(docs_frame(spark, texts[:200], langs=names[:200]), sample=30)
    rows = predict_languages(docs_frame(spark, texts[200:], range(200, 400)), model).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_missing_labels(spark):
    odd = docs_frame(spark, [None, "", "12 34 !", "é", "hello"], [0, 1, 2, 3, None])
    one = fit_languages(docs_frame(spark, ["some words", None, "123"], langs=["tlh"] * 3))
    assert sorted((r.doc_id or 9, r.lang_pred) for r in predict_languages(odd, one).collect()) == [
        (1, "und"), (2, "und"), (3, "tlh"), (9, "tlh"), (9, "und")]
    none = fit_languages(docs_frame(spark, ["some words"], langs=[None]))
    assert none is None and {(r.lang_pred, r.score) for r in predict_languages(odd, none).collect()} == {("und", 0.0)}
    assert predict_languages(docs_frame(spark, []), one).count() == 0
