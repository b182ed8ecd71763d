import re
from collections import Counter

from repopulse.llm import quality_rules

PROSE = "the quick brown fox jumps over a lazy dog while seven grey cats watch from their warm wall and ".split()


def prose(n, salt=""):
    return " ".join(f"{PROSE[i % len(PROSE)]}{salt}{'abcdefghij'[i // len(PROSE) % 10]}" for i in range(n))


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


TEXTS = [
    None, "", " \n\t", "one", "a b c a b c", "x y x y x y x", "a a a a", "\n".join(["same line"] * 3 + ["", "", "other"]),
    "é 😀 # | <tag>\x0bnext\x85still", prose(200), " ".join(["word"] * 5000), prose(60) + " " + prose(60),
]


def test_counts_match_brute_force(documents):
    rows = quality_rules.quality_verdicts(documents(list(enumerate(TEXTS)))).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: counted(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_prose_stays_and_junk_goes(documents):
    junk = [" ".join(f"{w}###" for w in prose(80).split()), prose(80).upper(), " | ".join(prose(80).split()), " ".join(map(str, range(10**6, 10**6 + 90)))]
    docs = documents([(0, prose(150)), (0, prose(150)), *enumerate(junk, 1), (None, prose(90, "x"))])
    assert sorted((r.doc_id for r in quality_rules.keep_good(docs).collect()), key=str) == [0, 0, None]


def test_order_of_rules_never_changes_the_result(documents):
    docs = documents(list(enumerate(TEXTS)))
    kept = [{r.doc_id for r in quality_rules.keep_good(docs, sample_rows=n).collect()} for n in (1, 5, 100)]
    assert kept[0] == kept[1] == kept[2]


def test_columns_pass_through(documents, clashing):
    docs = clashing(documents([(1, prose(100)), (2, None)]))
    assert quality_rules.keep_good(docs).collect() == docs.where("doc_id = 1").collect()
    assert quality_rules.keep_good(docs.where("false")).count() == 0
