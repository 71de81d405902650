"""Tests that cleaner names change with the cleaner's logic or data and are deterministic across processes."""

import os
import subprocess
import sys
import threading
from functools import partial
from pathlib import Path
from types import ModuleType

import pytest

import starsift
from starsift.functions.text import cleaner_name

SOURCE = '''
import functools, re
from dataclasses import dataclass

STOP_WORDS = {"zebra", "quokka", "axolotl"}
WORD = re.compile("[a-z]{1,30}")

@dataclass
class Stemmer:
    suffix: str
    def __call__(self, word):
        return word.removesuffix(self.suffix)

STEM = Stemmer("ology")

@functools.cache
def shortened(word, *, length=40):
    return word if len(word) <= length else shortened(word[:-1])

def make(joiner):
    def clean(text, missing="nothing"):
        """Keeps the words that matter."""
        return joiner.join(shortened(STEM(word)) for word in WORD.findall(text or missing) if word not in STOP_WORDS)
    return clean

clean = make(" ")
'''


def _cleaner(source: str, **extra_globals):
    namespace = {"__name__": __name__, **extra_globals}
    exec(source, namespace)
    return namespace["clean"]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ('"quokka"', '"okapi"'),
        ("{1,30}", "{1,31}"),
        ('"ology"', '"ism"'),
        ("removesuffix", "removeprefix"),
        ("length=40", "length=41"),
        ("<= length", "< length"),
        ('"nothing"', '"none"'),
        ('make(" ")', 'make("  ")'),
        ("not in", "in"),
    ],
)
def test_name_changes_when_behavior_changes(old, new):
    assert cleaner_name(_cleaner(SOURCE.replace(old, new))) != cleaner_name(
        _cleaner(SOURCE)
    )


def test_name_ignores_formatting_docstrings_and_prior_calls():
    cleaner = _cleaner(
        "# A comment.\n\n" + SOURCE.replace('"""Keeps the words that matter."""', "")
    )
    assert cleaner("the zebra biology") == "the bi" and cleaner_name(
        cleaner
    ) == cleaner_name(_cleaner(SOURCE))


@pytest.mark.parametrize("hash_seed", ["1", "2"])
def test_name_is_deterministic_across_processes(tmp_path, hash_seed):
    (tmp_path / "cleaners.py").write_text(SOURCE)
    program = "import cleaners; from starsift.functions.text import cleaner_name; print(cleaner_name(cleaners.clean))"
    env = {
        **os.environ,
        "PYTHONHASHSEED": hash_seed,
        "PYTHONPATH": str(Path(starsift.__file__).parents[1]),
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", program], cwd=tmp_path, env=env, text=True
    )
    assert stdout.strip() == cleaner_name(_cleaner(SOURCE))


def test_name_depends_on_bound_arguments_methods_and_module_attributes():
    def make_word_list_cleaner(words: list[str]):
        lists_module = ModuleType("lists")
        lists_module.WORDS = words
        return _cleaner(
            "def clean(text): return '' if text in lists.WORDS else text",
            lists=lists_module,
        )

    clean = _cleaner(SOURCE)
    cleaners = [
        make_word_list_cleaner(["a"]),
        make_word_list_cleaner(["b"]),
        partial(clean, missing="a"),
        partial(clean, missing="b"),
        str.lower,
        str.upper,
        "a".join,
        "b".join,
    ]
    assert len(set(map(cleaner_name, cleaners))) == len(cleaners)


def test_non_introspectable_cleaner_requires_explicit_version():
    clean = _cleaner(
        "def clean(text):\n    with lock:\n        return text", lock=threading.Lock()
    )
    with pytest.raises(ValueError, match="cleaner_version"):
        cleaner_name(clean)
    clean.cleaner_version = 3
    assert cleaner_name(clean) == "clean version 3"
