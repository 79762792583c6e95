"""Synthetic text data for the corpus operator tests."""

from __future__ import annotations

import random
import re

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
_SYLLABLES = "ka lo mi ne su ta ri vo pe du ga fi".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_doc_rows(texts, first_id: int = 0, source: str = "web") -> list[tuple]:
    return [(doc_id, text, "en", source) for doc_id, text in enumerate(texts, first_id)]


# Covers nulls in every column; empty, blank and long texts; a duplicate row; and duplicate or boundary ids.
EDGE_CASE_DOCS = [
    (-1, None, "en", "web"),
    (-2, "", None, "web"),
    (-3, " \t\n\x0b\x0c\r", "en", None),
    (None, random_text(901, 60), "en", "web"),
    (None, random_text(902, 60), None, None),
    (None, None, None, None),
    *[(-4, random_text(903, 60), "en", "books")] * 2,
    (-5, random_text(904, 60), "en", "books"),
    (-5, random_text(905, 60), "en", "books"),
    (-(2**63), "É\u00a0é \x00 中文\u2028字 \U0001f3ac A", "en", ""),
    (2**63 - 1, random_text(906, 30_000), "en", "books"),
]
