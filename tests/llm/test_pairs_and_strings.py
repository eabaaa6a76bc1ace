import hashlib
import random
import re

import numpy as np
import pytest

from sluice.llm import jaccard
from sluice.llm.jaccard import SPARE, keep_one_of_each_group, link_documents, link_forest, part_keys, rare_keys
from sluice.llm import substrings
from sluice.llm.substrings import common_prefix, front_code, merge_runs, remove_repeated_strings
from sluice.llm.words import text_bytes, word_hashes
import pyarrow as pa

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n=4):
    w = WORD.findall(lower(text))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_word_hashes_do_not_depend_on_neighbours(corpus):
    together, at = word_hashes(*text_bytes(pa.array(corpus)))
    for i, text in enumerate(corpus):
        alone, _ = word_hashes(*text_bytes(pa.array([text])))
        assert len(alone) == len(WORD.findall(text or ""))
        assert (together[at[i] : at[i + 1]] == alone).all()


def test_groups_equal_those_of_all_pairs(table, corpus):
    sets = [shingles(t) for t in corpus]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    rows = {r.doc_id: r for r in link_documents(table(corpus)).collect()}
    assert len(rows) == len(corpus)
    assert [rows[i].n_shingles for i in range(len(corpus))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(corpus))] == group


def test_short_texts_with_a_common_line_stay_apart(table, monkeypatch):
    """Near copies are grouped, also where the sets of a key are compared in blocks."""
    seen = []
    components = jaccard.components
    monkeypatch.setattr(jaccard, "components", lambda edges, *a: seen.append(edges.count()) or components(edges, *a))
    line = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    mixed = [line(f"common{k % 7}", 12) + "\n" + line(f"own{k}", 9) for k in range(200)]
    assert {r.component_id for r in link_documents(table(mixed)).collect()} == set(range(200))
    assert seen == [0, 0]
    copies = [line("page", 60) + f" end{k}" for k in range(90)]
    for rows in (4096, 8):
        monkeypatch.setattr(jaccard, "KEY_ROWS", rows)
        found = {r.doc_id: r.component_id for r in link_documents(table(mixed + copies)).collect()}
        assert found == {k: min(k, 200) for k in range(290)}


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(3)
    found = 0
    for n in [*range(4, 60), 76, 77, 120, 333, 2000]:
        for _ in range(30):
            base = rng.integers(0, 2**64, n, dtype=np.uint64)
            changed = int(rng.integers(0, max(1, int(0.12 * n)) + 1))
            other = np.unique(np.concatenate((base[changed:], rng.integers(0, 2**64, int(rng.integers(0, changed + 1)), dtype=np.uint64))))
            base = np.unique(base)
            shared = len(np.intersect1d(base, other))
            if 100 * shared >= percent * (len(base) + len(other) - shared) and shared < max(len(base), len(other)):
                found += 1
                larger = max(len(base), len(other))
                promised = 1 + (100 - percent) * larger // 100 // SPARE
                assert len(np.intersect1d(part_keys(base, percent), part_keys(other, percent))) >= promised
    assert found > 300


def test_common_text_does_not_make_candidates(spark):
    """Sets that have a tenth of their shingles in common with all others, and two near copies."""
    rng = np.random.default_rng(6)
    new = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    common = new(20)
    sets = [np.unique(np.concatenate((common, new(180)))) for _ in range(300)]
    sets.append(np.unique(np.concatenate((sets[0][5:], new(5)))))
    rows = [(i, len(s), i, part_keys(s, 80).tolist()) for i, s in enumerate(sets)]
    described = spark.createDataFrame(rows, "doc_id long, n_shingles long, node long, keys array<long>")
    assert {r.node for r in rare_keys(described, 80).collect()} == {0, 300}


def test_forest_connects_every_link():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**64, 200, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(200) < rng.random() * 0.15, rng.integers(0, 2**64, 200, dtype=np.uint64), base)) for _ in range(60)]
    near = lambda a, b: (s := len(np.intersect1d(a, b))) * 100 >= 85 * (len(a) + len(b) - s)

    def groups(pairs):
        g = list(range(len(sets)))
        for i, j in pairs:
            g = [min(g[i], g[j]) if x in (g[i], g[j]) else x for x in g]
        return g

    found = link_forest(sets, 85)
    assert all(near(sets[i], sets[j]) for i, j in found) and len(found) < len(sets)
    assert groups(found) == groups((i, j) for i in range(60) for j in range(i) if near(sets[i], sets[j]))


def test_one_of_each_group_stays(table):
    text = " ".join(f"w{i}" for i in range(60))
    kept = keep_one_of_each_group(table([text, text + " more", "other words entirely here now", None, ""]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def expected_cut(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = [True] * length
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


def test_repeated_strings_equal_brute_force(table, corpus):
    rows = {r.doc_id: r for r in remove_repeated_strings(table(corpus)).collect()}
    got = [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for _, r in sorted(rows.items())]
    assert got == expected_cut(corpus)


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(rng.randrange(40))) for _ in range(7)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    strings = [s for _, _, s, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert all(runs[r][i] == s for r, i, s, _ in merged)
    assert all(n == common_prefix(a, b) for a, (_, _, b, n) in zip(strings, merged[1:]))


def test_empty_tables(table):
    assert link_documents(table([])).count() == 0
    assert remove_repeated_strings(table([])).count() == 0


def test_repeated_windows_across_steps(monkeypatch):
    """The same ranges come out whether strings are looked at in one step or many."""
    monkeypatch.setattr(substrings, "LENGTH", 3)
    rng = random.Random(8)
    seeds = np.array(sorted(rng.randrange(6) for _ in range(60)))
    # Strings of different seeds share no window.
    strings = [bytes(3 * seed + rng.choice([1, 2, 3]) for _ in range(rng.randrange(3, 12))) for seed in seeds]
    expected, seen = set(), set()
    for i, (seed, s) in enumerate(zip(seeds, strings)):
        for j in range(len(s) - 2):
            window = (seed, s[j : j + 3])
            if window in seen:
                expected |= {(i, j), (i, j + 1), (i, j + 2)}
            seen.add(window)
    for step in (1, 20, 75, 10_000):
        monkeypatch.setattr(substrings, "_STEP", step)
        found = {(i, j) for own, low, high in substrings.repeated_windows(strings, seeds)
                 for i, a, b in zip(own, low, high) for j in range(a, b)}
        assert found == expected
