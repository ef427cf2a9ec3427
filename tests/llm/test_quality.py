import re
from collections import Counter

from feedloom.llm.quality import good_documents, judged
from tests.llm.samples import documents, texts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {g for g, n in Counter(grams).items() if n > 1}
    covered = {j for i, g in enumerate(grams) if g in twice for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    line = "a line that comes again, with some words\n"
    rows = [*texts(), line * 4 + "end", "a b c d e f a b c d e " * 3, "🙂 ☃ | a\x1cb", "\n\n x\n x\n", "one two three four five"]
    got = judged(documents(spark, rows)).collect()
    assert {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        7 * i: plain_counts(t) for i, t in enumerate(rows)
    }
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_rules_keep_prose_and_drop_junk(spark):
    prose = "This is what the people of the town said when they went to the market for bread."
    junk = ["".join(f"{w}### " for w in prose.split()), " ".join(f"{w.upper()}!!" for w in prose.split()), "zq wv " * 3 + "kk jj pp qq xx yy zz"]
    docs = documents(spark, [prose, *junk, None, ""])
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.collect()] == [prose]
    assert good_documents(docs.limit(0)).count() == 0


def test_prose_of_other_languages_stays(spark):
    prose = [
        "La gente del villaggio andava al mercato per comprare il pane e non sapeva che cosa dire.",
        "Ludzie z miasta poszli na targ po chleb i nie wiedzieli, że sklep jest od dawna zamknięty.",
        "Жители города пошли на рынок за хлебом и не знали, что магазин уже давно закрыт.",
        "De mensen van het dorp gingen naar de markt om brood te kopen en het was al laat.",
        "As pessoas da aldeia foram ao mercado para comprar pão e não sabiam o que dizer.",
    ]
    assert good_documents(documents(spark, prose)).count() == len(prose)
