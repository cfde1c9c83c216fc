"""Text statistics against a plain count, and outliers planted in invented groups."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from starlathe.llm.quality import judge_quality, with_text_statistics

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n", "a", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 3000, "a b c\na b c\n \n \na b c ",
             "é ü #*$%&|<> \x0b\x0c\r\t x", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 0 4 5 6 7 8 9 0 4 5"]
    texts += ["".join(rng.choice("ab  \n#") for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in with_text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i] == counted(text), repr(text)


@pytest.fixture(scope="module")
def judged(spark):
    """Invented prose in two languages of three sources, with shouting and symbols mixed into a tenth."""
    rng = random.Random(4)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows = []
    for i in range(3000):
        lang, letters, long = ("en", "etaoinshr", 5) if i % 3 else ("de", "enisratdhu", 8)
        words = [word(letters, max(1, round(rng.gauss(long, 2)))) + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randrange(30, 400))]
        text, bad = " ".join(words), i % 10 == 7
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 20 == 7 else text.replace(" ", " ### ")
        rows.append((i, text, lang, None if i % 5 == 0 else f"s{i % 2}", bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance boolean")
    return {r.doc_id: r for r in judge_quality(docs).collect()}, rows


def test_outliers_go_and_the_rest_stays(judged):
    got, rows = judged
    assert len(got) == len(rows)
    kept = [got[i].kept for i, *_, bad in rows if not bad]
    assert sum(kept) >= 0.995 * len(kept)
    assert not any(got[i].kept for i, *_, bad in rows if bad)


def test_junk_goes_from_small_tables_and_rare_languages(spark):
    """Invented prose, a tenth of it with symbols mixed in; each language but one has too few rows for an estimate."""
    rng = random.Random(8)
    rows = []
    for i in range(150):
        words = ["".join(rng.choice("etaoinshr") for _ in range(max(1, round(rng.gauss(5, 2))))) + rng.choice(["", "", "", ",", "."])
                 for _ in range(rng.randrange(60, 400))]
        lang = [None, "fi", "is"][i // 10 % 3] if i < 60 else "en"
        rows.append((i, (" ### " if i % 10 == 7 else " ").join(words), lang, f"s{i % 4}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in judge_quality(docs).collect() if not r.kept) == list(range(7, 150, 10))


def test_few_rows_are_kept_unless_they_break_a_limit(spark):
    rows = [(1, None, None, None), (2, "a b " * 30, None, "s"), (3, " ".join(map(str, range(40))), None, None), (3, " ".join(map(str, range(40))), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in judge_quality(docs).collect()) == [
        (1, True, False), (2, True, False), (3, False, True), (3, False, True)]
    assert judge_quality(docs.limit(0)).count() == 0
