"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï\u0000code ✓ 𝄞\u00a0text\r\nwith\u2028breaks",
    "x" * 3000,
]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"w{rng.randrange(vocab_size)}{'é' * rng.randrange(2)}"
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")
