import hashlib
import math
import os
import re
import zlib
from collections import Counter

from tokenizers import Tokenizer

from sluice.llm.bpe import encode_documents
from sluice.llm.ctw import log_kt, score_texts
from sluice.llm.decontaminate import drop_contaminated, find_items
from sluice.llm.jaccard import keep_one_of_each_group
from sluice.llm.linededup import keep_first_passages, remove_repeated_lines
from sluice.llm.quality import judge_documents, keep_good_documents
from sluice.llm.secrets import find_spans, scan_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_measures(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    n = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(5)}
    lines = [s for s in text.split("\n") if WORD.search(s)]
    failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures(table, corpus):
    corpus = corpus + ["a b c d e f g a b c d e f # a b", "x\n" * 30, "r s t u v w " * 9 + "\nq\nq"]
    rows = {r.doc_id: r for r in judge_documents(table(corpus)).collect()}
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for _, r in sorted(rows.items())]
    assert got == [base_measures(t) for t in corpus]
    assert all(not (r.kept and r.base_failed) for r in rows.values())


def test_lines_of_many_documents_go_but_copies_keep_theirs(table):
    letters = lambda n: "".join(chr(97 + int(d)) for d in str(n))  # lines that differ in digits only are equal
    body = lambda k: " ".join(f"u{letters(k)}x{letters(i)}" for i in range(30))
    banner = "all rights reserved by the owner of this site"
    copied = "\n".join(" ".join(f"c{letters(i)}x{letters(j)}" for j in range(12)) for i in range(4))
    docs = table([body(k) + "\n" + banner for k in range(30)] + [copied] * 30 + [banner + "\ntiny rest"])
    kept = {r.doc_id: r.text for r in keep_good_documents(docs).collect()}
    assert sorted(kept) == list(range(60))
    assert all(banner not in t for t in kept.values()) and kept[45] == copied


def test_repeated_passages_keep_their_first_place(table):
    passage = "one a\ntwo b\n\nthree c\nfour d"
    docs = table(["start\n" + passage, passage + "\nown end", "one a\ntwo b", None, passage])
    rows = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(5)] == ["start\n" + passage, "\nown end", "one a\ntwo b", None, ""]
    assert [rows[i].n_removed_lines for i in range(5)] == [0, 4, 0, 0, 4]
    assert sorted(r.doc_id for r in keep_first_passages(docs).collect()) == [0, 1, 2, 3]


def test_benchmark_items_are_found_in_long_documents(spark, table):
    item = " ".join(f"q{i}" for i in range(30))
    noise = " ".join(f"n{i}" for i in range(5000))
    half = " ".join(item.split()[:15])
    docs = table([noise + " " + item.upper() + "! " + noise, noise + half, item.replace("q29", "other"), None, ""])
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()} == {(0, 7), (2, 7)}
    # An item of fewer than five words is found where they follow each other.
    short = spark.createDataFrame([(10, "n7 N8, n9"), (11, "n7 n9"), (12, "?"), (13, "other")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, short).collect()} == {(0, 10), (1, 10), (2, 13)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [1, 3, 4]
    assert find_items(docs, benchmark.where("item_id = 8")).count() == 0


def test_tokens_equal_the_public_library(table, corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    corpus = corpus + ["<|endoftext|>a  b\n\n c<|endoftext|>", "don't we'll \x1c\x85 x1y22", "   "]
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in encode_documents(table(corpus), path).collect()}
    for i, text in enumerate(corpus):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].token_ids == ids and rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_secrets_by_pattern_and_by_name(table):
    # Credentials below are made up for the test.
    assert [s.kind for s in find_spans('PASSWORD = "abcdef1"; token: x1; AKIA' + "B" * 16)] == ["assign", "access"]
    code = 'k = "Zx9-kkQ12+p"\nsigning_salt = k + "tail99X"\nurl = "https://x.y"'
    assert [code[s.start : s.end] for s in find_spans(code)] == ["Zx9-kkQ12+p", "tail99X"]
    text = "ü token=abcdef " + "0123456789abcdef" * 2
    row = scan_documents(table([text, None])).orderBy("doc_id").collect()
    assert row[0].spans == "assign:2:14,hex:15:47" and (row[0].n_assign, row[0].n_access, row[0].n_hex) == (1, 0, 1)
    assert row[0].base_sha256 == hashlib.sha256(row[0].spans.encode()).hexdigest()
    assert row[1].spans == "" and row[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_secrets_in_long_scripts_and_aligned_settings():
    # Credentials below are made up for the test.
    found = lambda text: [text[s.start : s.end] for s in find_spans(text)]
    assert found('s = ""\n' + 's = s + "piece"\n' * 150 + 's = s + "Zx9-kkQ12+p"\nsigning_salt = s') == ["Zx9-kkQ12+p"]
    assert found("signing_salt" + " " * 25 + "=" + "\t" * 30 + '"Zx9-kkQ12+p"') == ["Zx9-kkQ12+p"]
    assert found("a." * 12 + "q" * 120 + '_signing_salt = "Zx9-kkQ12+p"') == ["Zx9-kkQ12+p"]
    assert found('s = "Zx9-kkQ12+p"\n' + "s = s + s\n" * 200 + "signing_salt = s") == ["Zx9-kkQ12+p"]


def test_scores(table, corpus):
    rows = {r.doc_id: r for r in score_texts(table(corpus)).collect()}
    words = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in corpus]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(corpus))]
    count = Counter(w for t, h in zip(words, held) if not h for w in t)
    n = sum(count.values())
    for i, t in enumerate(words):
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (len(count) + 1))) for w in t)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(t), sum(count[w] > 0 for w in t), n)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    # Held-out prose costs far fewer than the 8 bits a byte that no model needs.
    unseen = [i for i, h in enumerate(held) if h and len(corpus[i] or "") > 300 and corpus[i][0] == "w"]
    assert sum(-rows[i].score for i in unseen) * math.log2(10) < 5 * sum(len(corpus[i]) for i in unseen)
    assert abs(log_kt(2.0, 1.0) - math.log(1 / 2 * 3 / 4 * 1 / 6)) < 1e-9


def test_empty_tables(spark, table):
    none = table([])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (judge_documents(none), remove_repeated_lines(none), scan_documents(none), score_texts(none), encode_documents(none, path)):
        assert result.count() == 0


def test_rows_are_removed_by_their_own_text(spark, table):
    """A removed row takes no other with its doc_id along, and rows without a
    doc_id can be removed."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    docs = table([(1, text("a")), (2, text("a") + " more"), (2, text("b")), (None, text("a") + " end"), (None, text("c")), (None, text("c") + " end")])
    left = [r.text for r in keep_one_of_each_group(docs).collect()]
    assert text("a") in left and text("b") in left and len(left) == 3
    benchmark = spark.createDataFrame([(1, text("a"))], "item_id long, text string")
    assert sorted(r.text for r in drop_contaminated(docs, benchmark).collect()) == [text("b"), text("c"), text("c") + " end"]


def test_stages_keep_odd_rows_and_columns(spark, table):
    """Rows without a doc_id or with a repeated one are judged by their own
    text, and columns named like a stage's own come out unchanged."""
    good = lambda k: "\n".join(" ".join(f"g{k}x{i}y{j}" for j in range(8)) for i in range(4))
    texts = [(None, good("a")), (None, good("b")), (5, good("c")), (5, "too short"), (6, good("d")), (6, good("d")), (7, None)]
    names = ["row", "document", "removed", "removed_lines", "n_lines", "component_id", "node", "at", "hash", "item_id", "size", "keys"]
    docs = table(texts).selectExpr("*", *(f"'own' AS {n}" for n in names))
    benchmark = spark.createDataFrame([(1, " ".join(f"z{i}" for i in range(9)))], "item_id long, text string")
    drop = lambda d: drop_contaminated(d, benchmark)
    expected = sorted(good(k) for k in "abcdd")
    for stage, odd in ((keep_good_documents, []), (keep_first_passages, ["", "too short"]), (keep_one_of_each_group, ["", "too short"]), (drop, ["", "too short"])):
        left = stage(docs)
        rows = left.collect()
        assert left.columns == docs.columns
        assert sorted(r.text or "" for r in rows) == sorted(expected + odd)
        assert all(r[n] == "own" for r in rows for n in names)
