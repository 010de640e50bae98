import re
from collections import Counter

from velocast.llm.line_quality import judge_documents, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MENU = "Home | About  us | 12 Contacts"


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered, seen, again = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(i, i + 8))
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def test_measures_equal_plain_counts(documents, odd_rows):
    loop = " ".join(f"w{i % 9}" for i in range(40))
    rows = [r for r in odd_rows if r[0]] + [(20, loop), (21, f"{loop}\n{loop}\n \n{loop}"), (22, "x y\nx y\nx y \n\n\n"), (23, "a b c d e f g h a b c d e f g h")]
    docs = documents(rows).fillna("", ["text"])
    got = {r[0]: tuple(r[1:]) for r in text_measures(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: measures(text) for i, text in rows}


def test_common_lines_go_and_emptied_documents_are_rejected(documents):
    own = lambda i: " ".join(f"own{i}word{j}" for j in range(30))
    rows = [(i, f"{MENU}\n{own(i)}\n\n{MENU.upper()}") for i in range(6)]
    rows += [(10, "\n".join([MENU] * 2 + ["one two three four five six seven eight nine ten"])), (11, None), (None, MENU), (12, own(12))]
    docs = documents(rows)
    got = {r.doc_id: r for r in judge_documents(docs, "lang", most_documents=6).collect()}
    assert set(got) == {*range(6), 10, 11, 12}
    assert got[0].text == f"{own(0)}\n" and got[0].n_removed_lines == 2 and got[0].kept
    assert got[10].n_removed_lines == 2 and got[10].left < 0.75 and not got[10].kept
    assert got[11].text == "" and got[11].base_failed and got[11].left == 0
    assert got[12].kept and got[12].left == 1
    spared = judge_documents(docs, "lang", most_documents=7).filter("n_removed_lines > 0")
    assert spared.isEmpty()
    strict = {r.doc_id for r in judge_documents(docs, "lang", most_documents=6, least_left=0.95).filter("kept").collect()}
    assert strict == {12}


def test_lines_are_counted_per_host(spark):
    rows = [(i, f"shared line\nonly {i}", "a" if i < 4 else "b" if i < 6 else None) for i in range(8)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, host string"), "host", most_documents=3)
    assert {r.doc_id for r in got.filter("n_removed_lines = 1").collect()} == {0, 1, 2, 3}
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, host string"), "host").count() == 0
