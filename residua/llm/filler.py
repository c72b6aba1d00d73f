"""Synthetic text for the library's generated training examples."""

from random import Random

_SYLLABLES = [
    consonant + vowel
    for consonant in ("", "th", "sch", *"bdfglmnprstv")
    for vowel in ("en", "er", *"aeiou")
]


def words(rng: Random, min_words: int, max_words: int) -> str:
    """Generate between ``min_words`` and ``max_words`` space-separated pseudo-words."""
    lengths = rng.choices((1, 2, 3, 4), k=rng.randint(min_words, max_words))
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def generate_sentences(rng: Random, min_sentences: int, max_sentences: int) -> str:
    """Generate between ``min_sentences`` and ``max_sentences`` sentences of pseudo-words."""
    endings = rng.choices("....,?", k=rng.randint(min_sentences, max_sentences))
    return " ".join(words(rng, 1, 16).capitalize() + ending for ending in endings)
