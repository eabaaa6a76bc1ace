import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for Python workers
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""

    def build(texts, source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, source, None if t is None else len(t)) for i, t in rows], SCHEMA)

    return build


def prose(seed, n, words=4000):
    """Invented words, made up for the tests."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="session")
def corpus():
    """Invented texts: originals, exact and near copies, shared passages, and
    odd rows (null, empty, blank, repeated, one very long word)."""
    rng = random.Random(5)
    lines = lambda s: "\n".join(" ".join(s[i : i + 12]) for i in range(0, len(s), 12))
    out = []
    for k in range(25):
        own = prose(k, rng.choice([3, 12, 60, 150, 400]))
        out.append(lines(own))
        for _ in range(k % 4):
            near = list(own)
            for _ in range(rng.randrange(4)):
                near[rng.randrange(len(near))] = f"Edit{rng.randrange(99)}"
            out.append(lines(near))
    shared = lines(prose(99, 40))
    out += [lines(prose(100 + k, 50)) + "\n" + shared + "\nend" for k in range(4)]
    return out + [None, "", " \n\t ", out[0], out[0], "a" * 900, "ab" * 300, "Straße ÉÉ\u00a0x \U0001f600 y", "one two three"]
