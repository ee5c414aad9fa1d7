"""Lexicon-based sentiment scoring, which compares a post's counts of distinct positive and negative words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count_if,
    get,
    lit,
    signum,
)

from postlytics.functions.text import tokens

# Labels expected by consumers of the sentiment topic and table.
POSITIVE = "positivo"
NEGATIVE = "negativo"
NEUTRAL = "neutro"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Fixed confidence stored with every rule-based label.
RULE_CONFIDENCE = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative sentiment words, in lowercase."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @property
    def words(self) -> tuple[str, ...]:
        return (*self.positive, *self.negative)


# Default Spanish lexicon. Matching is accent-sensitive, so some words are listed with and without accents.
DEFAULT_LEXICON = Lexicon(
    positive=(
        "encanta",
        "genial",
        "hermoso",
        "increible",
        "increíble",
        "gran",
        "mejor",
        "excelente",
        "maravilloso",
        "feliz",
        "bueno",
        "bonito",
        "perfecto",
        "fantastico",
        "fantástico",
    ),
    negative=(
        "odio",
        "terrible",
        "horrible",
        "mal",
        "peor",
        "aburrido",
        "triste",
        "feo",
        "malo",
        "detesto",
        "pesimo",
        "pésimo",
        "molesto",
        "enojado",
        "furioso",
    ),
)


def lexicon_matches(words: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Return the distinct elements of ``words`` found in the lexicon, using one hash lookup per element."""
    return array_distinct(F.filter(words, lambda word: word.isin(*lexicon.words)))


def net_polarity(words: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Return the number of distinct positive words minus distinct negative words, or null for a null array."""

    def add_polarity(acc: Column, word: Column) -> Column:
        return (
            acc
            + word.isin(*lexicon.positive).cast("int")
            - word.isin(*lexicon.negative).cast("int")
        )

    return aggregate(lexicon_matches(words, lexicon), lit(0), add_polarity)


def sentiment_score(
    text: Column | str = "text", lexicon: Lexicon = DEFAULT_LEXICON
) -> Column:
    """Return 1.0 for positive text, -1.0 for negative text, 0.0 for a tie and null for null text."""
    return signum(net_polarity(tokens(text), lexicon))


def sentiment_label(score: Column | str) -> Column:
    """Map the sign of a score or net polarity to a sentiment label."""
    return get(lit([NEGATIVE, NEUTRAL, POSITIVE]), signum(score).cast("int") + 1)


def label_counts(label_col: str = "sentiment") -> list[Column]:
    """Return one count aggregate per label, aliased to that label, to pivot with a single shuffle."""
    return [count_if(col(label_col) == label).alias(label) for label in LABELS]
