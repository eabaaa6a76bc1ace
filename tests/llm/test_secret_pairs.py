"""Name-literal pairs in many syntaxes.  All credentials are made up for the tests."""

import pytest

from sluice.llm import secrets

LITERAL = "q7Zp-Xw2Lk9vT4"


@pytest.mark.parametrize("text", [
    'signing_salt = """{}"""',
    "signing_salt = '''\n  {}\n'''",
    "<config><SigningSalt env='x'> {} </SigningSalt></config>",
    'os.environ.setdefault("SIGNING_SALT", "{}")',
    'signing_salt =\n    "{}"',
    "signing_salt = \\\n    '{}'",
    'signing_salt = (\n    "{}"\n)',
    "signing_salts:\n  - name: x\nsigning_salt:\n  - abc\n  - '{}'\n",
    'signing_salt = ["abc", "{}"]',
    "signing_salt: |\n  '{}'",
    'def f():\n    signing_salt = LATER\nLATER = "{}"',
    'a = b\nb = a\nb = "{}"\nsigning_salt = b',
    'config["SIGNING_SALT"] = "{}"',
])
def test_pairs_are_found(text):
    text = text.replace("{}", LITERAL)
    at = text.index(LITERAL)
    assert secrets.Span(at, at + len(LITERAL), "named") in secrets.find_spans(text)


@pytest.mark.parametrize("text", [
    f'colour = "{LITERAL}"', f'f("colour", "{LITERAL}")', f"<colour>{LITERAL}</colour>", "signing_salt =", "signing_salt = [", '= """', "(\"a\", ",
    f'signing_salt:\n  - colour: "{LITERAL}"', "", 'signing_salt = """',
])
def test_other_names_and_open_ends_give_nothing(text):
    assert secrets.find_spans(text) == []


def test_long_texts_take_time_in_proportion():
    for piece in ('signing_salt = """', "a = a + 'x'\n", "<a ", "<a b>", '("a", ', "a:\n - b\n", "a = [\n", "\n" * 9, "a=\\\n", "a: |\n   "):
        secrets.find_spans(piece * (200_000 // len(piece)))
