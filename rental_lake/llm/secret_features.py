"""Numeric features that distinguish credentials from checksums, placeholders and identifiers."""

import json
import math
import re
from collections import Counter
from collections.abc import Set
from itertools import pairwise
from pathlib import Path

from rental_lake.llm.tokens import get_default_vocabulary_path

# Context keywords that indicate a credential, a public value, or a placeholder.
SECRET_WORDS = frozenset(
    "access apikey auth authorization bearer credential credentials key pass passphrase passwd "
    "password private pwd secret session signing token".split()
)
PUBLIC_WORDS = frozenset(
    "build checksum class commit date digest etag file fingerprint guid hash href id integrity md "
    "name path public ref revision sha src title type url uuid version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "changeme demo dummy example fake insert mock placeholder redacted replace sample todo xxxx "
    "your".split()
)
# Path keywords that indicate config files, examples or tests, and generated files.
_PATH_WORDS = (
    frozenset(
        "conf config credentials deploy env ini prod production secrets settings".split()
    ),
    frozenset(
        "demo doc docs example examples fixtures readme sample spec test tests".split()
    ),
    frozenset("build checksums dist lock manifest min sum vendor".split()),
)
# Documented prefixes of common access token and key file formats.
TOKEN_PREFIXES = tuple("AIza AKIA gho_ ghp_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split())
_KNOWN_SECRET_PREFIXES = (*TOKEN_PREFIXES, "eyJ", "-----BEGIN")

# Password options of common command-line clients.
_LOGIN_OPTION_PATTERN = re.compile(
    r"""(?:(?:mysql|mariadb|mongo|sshpass|login).* -p ?["']?| (?:-u|--user) ["']?[\w.@-]+:)\Z"""
)

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHAR_CLASSES = "aA0."
_WORD_LENGTHS = range(12, 3, -1)


def load_vocabulary_words(path: str | None = None) -> frozenset[str]:
    """Load the whole words of at least four letters from a byte-level BPE vocabulary."""
    tokens = json.loads(Path(path or get_default_vocabulary_path()).read_text("utf-8"))[
        "model"
    ]["vocab"]
    return frozenset(
        token[1:].lower() for token in tokens if re.fullmatch("Ġ[A-Za-z]{4,}", token)
    )


def features(
    value: str, before: str, after: str, path: str, dictionary: Set[str]
) -> list[float]:
    """Build a candidate's feature vector from its length, characters, words, path and context."""
    length = max(len(value), 1)
    char_classes = [_get_char_class(character) for character in value]
    class_counts = Counter(char_classes)
    transitions = Counter(pairwise(char_classes))
    words_before = _split_identifier(before)
    words_after = _split_identifier(after)
    path_words = set(_split_identifier(path))
    context_windows = words_before[-1:], words_before[-3:], words_after[:3]
    return [
        len(value),
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *(class_counts[char_class] / length for char_class in _CHAR_CLASSES),
        *(
            transitions[a, b] / length
            for a in _CHAR_CLASSES
            for b in _CHAR_CLASSES
            if a != b
        ),
        sum(a != b for a, b in pairwise(char_classes)) / length,
        sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(value)) / length,
        sum(character in "0123456789abcdefABCDEF" for character in value) / length,
        *(
            sum(map(value.count, symbols)) / length
            for symbols in ("/", ".", "-_", "{}[]<>()")
        ),
        value.startswith(_KNOWN_SECRET_PREFIXES),
        dictionary_coverage(value, dictionary),
        any(word in value.lower() for word in PLACEHOLDER_WORDS),
        *(not keywords.isdisjoint(path_words) for keywords in _PATH_WORDS),
        *(
            len(keywords.intersection(window))
            for keywords in (SECRET_WORDS, PUBLIC_WORDS, PLACEHOLDER_WORDS)
            for window in context_windows
        ),
        before.rstrip("\"' \t>").endswith(("=", ":")),
        "://" in before and before.endswith(":") and after.startswith("@"),
        "://" in value,
        "=" in value.rstrip("="),
        value.count(" "),
        value.startswith(("$", "{", "<", "%")),
        bool(_LOGIN_OPTION_PATTERN.search(before)),
    ]


def dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of characters in dictionary words, using leftmost-longest matching."""
    covered = 0
    for letters in re.findall("[a-z]{4,}", value.lower()):
        pos = 0
        while pos < len(letters):
            candidates = (letters[pos : pos + length] for length in _WORD_LENGTHS)
            word = next((word for word in candidates if word in dictionary), "")
            covered += len(word)
            pos += len(word) or 1
    return covered / max(len(value), 1)


def _get_char_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "."


def _split_identifier(text: str) -> list[str]:
    return [word.lower() for word in _NAME_PART_PATTERN.findall(text)]
