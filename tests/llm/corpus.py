"""Small test corpora and plain Python reference implementations for the text operators. All text is synthetic."""

import random
import re
import string

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "st", "ly"],
    "de": ["sch", "ung", "ü", "keit", "ge", "pf", "ach", "zu", "ä", "ber"],
    "es": ["ción", "ñ", "os", "ja", "ll", "mi", "bo", "ue", "í", "ra"],
}


def split_words(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


class TextGenerator:
    """Generate synthetic text in which short words are frequent and long ones rare."""

    def __init__(self, seed):
        self.chance = random.Random(seed)

    def words(self, count, lang="en"):
        lengths = self.chance.choices([1, 2, 3, 4], [5, 3, 2, 1], k=count)
        return [
            "".join(self.chance.choices(SYLLABLES[lang], k=length))
            for length in lengths
        ]

    def text(self, count, lang="en"):
        return " ".join(self.words(count, lang))

    def sentences(self, count, lang="en"):
        return " ".join(
            f"{self.text(self.chance.randint(4, 14), lang)}." for _ in range(count)
        )

    def edited(self, text, num_edits):
        """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.chance.sample(range(len(words)), num_edits):
            words[index] = f"x{self.chance.randrange(10**9)}"
        return " ".join(words)


def make_documents(spark, texts, partitions=3):
    """Build a repartitioned DataFrame from ``texts``. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
