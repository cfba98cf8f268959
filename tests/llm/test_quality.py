"""Quality counts against plain Python, and verdicts on clean and broken prose."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.samples import docs_frame, prose
from thermograph.llm.quality import REFERENCES, judge_documents


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def language(reference, words, seed):
    """Invented prose with the common words of a language."""
    rng = random.Random(seed)
    common = rng.choices(list(reference.words), list(reference.words.values()), k=words)
    return ". ".join(" ".join(c if rng.random() < 0.4 else f"ab{chr(97 + rng.randrange(26))}cde" for c in common[i:i + 9]).capitalize()
                     for i in range(0, words, 9))


TEXTS = [None, "", " \n\t", "one two", "a b c", "a b c a b c", "a a a a", "a a", "x\x0by\x0cz\rw", "é è\n\né è\n \n&&|<>é è",
         "same line\nsame line\n same line\n" * 20, " ".join("ab" * 60), prose(1, 400, 6), prose(2, 3000, 40), prose(3, 80),
         "\x1cone\x85two three four", "\\ud # % " * 30, prose(5, 20_000, 300)]


def test_counts_equal_those_of_plain_python(spark):
    rows = judge_documents(docs_frame(spark, TEXTS)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [slow_counts(t) for t in TEXTS]
    assert all(not r.kept for r in rows if r.base_failed)


def test_prose_is_kept_and_symbols_or_lists_are_not(spark):
    clean = [language(r, n, s) for r in REFERENCES for n in (60, 150, 3000) for s in range(3)]
    broken = [c.replace(" ", "%%% ") for c in clean if len(c) > 700] + [c.upper() for c in clean if len(c) > 700]
    rows = judge_documents(docs_frame(spark, clean + broken)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * len(clean) + [False] * len(broken)


def test_no_rows_and_repeated_rows(spark):
    assert judge_documents(docs_frame(spark, [])).count() == 0
    assert judge_documents(docs_frame(spark, ["a b"] * 3, [None, 1, 1])).count() == 3


def test_no_python_in_the_plan(spark):
    plan = judge_documents(docs_frame(spark, TEXTS))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


RUSSIAN = ("\u0421\u0435\u0433\u043e\u0434\u043d\u044f \u0443\u0442\u0440\u043e\u043c \u043c\u044b \u0432\u044b\u0448\u043b\u0438 \u0438\u0437 "
           "\u0434\u043e\u043c\u0430 \u0438 \u0434\u043e\u043b\u0433\u043e \u0448\u043b\u0438 \u0432\u0434\u043e\u043b\u044c \u0440\u0435\u043a\u0438")
POLISH = ("Rano wyszli\u015bmy z domu i d\u0142ugo szli\u015bmy wzd\u0142u\u017c rzeki, a potem przez pola do miasta, "
          "gdzie czekali nasi znajomi z ma\u0142ym synem i stary pies, kt\u00f3ry zawsze szczeka na obcych ludzi")


def test_languages_without_a_reference_are_judged_by_their_characters(spark):
    rng = random.Random(1)
    varied = [". ".join(" ".join(rng.choices(text.split(" "), k=9)) for _ in range(20)) for text in (RUSSIAN, POLISH)]
    rows = judge_documents(docs_frame(spark, varied + [t.replace(" ", " ## ") for t in varied])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, False] and rows[0].word_distance is None
