"""Sensitive-content detection and alert notification formatting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    exists,
    format_string,
    isnotnull,
    lit,
    lower,
)

from postlytics.functions.clock import format_utc

# Default self-harm phrases, in lowercase.
SENSITIVE_PHRASES = (
    "suicidio",
    "quiero morir",
    "no quiero vivir",
    "hacerme daño",
    "depresion grave",
    "fin de todo",
    "me quiero morir",
    "no vale la pena vivir",
)

# Text shown to moderators in the alert table and in notifications.
ALERT_REASON = "Contenido sensible detectado"
NOTIFICATION_SUBJECT = "[ALERTA] Contenido sensible detectado"
NOTIFICATION_BODY = """\
Se detectó contenido potencialmente sensible en la plataforma.

Usuario: %s
Contenido: %s
Hora: %s

Este es un mensaje automático del sistema de monitoreo.
Si conoces a esta persona, considera contactar a las líneas de ayuda.
"""


def is_flagged() -> Column:
    """Check whether the source flagged a decoded post as sensitive. Only the exact string ``true`` matches."""
    return col("sensitive").eqNullSafe("true")


def contains_phrase(phrases: Sequence[str] = SENSITIVE_PHRASES) -> Column:
    """Check whether the lowercased ``text`` contains any of ``phrases``. Accents and whitespace must match exactly.

    Intended for short phrase lists; use :mod:`postlytics.operators.watchlists` for long ones.
    """
    # Bind the text to a lambda variable to lowercase it once. In a filter, Spark would otherwise do so per phrase.
    lowercased = array(lower("text"))
    return exists(
        lowercased, lambda text: reduce(or_, map(text.contains, phrases), lit(False))
    )


def is_alert(phrases: Sequence[str] = SENSITIVE_PHRASES) -> Column:
    """Check whether a decoded post has non-null text and is flagged or contains any of ``phrases``. Never null."""
    return isnotnull("text") & (is_flagged() | contains_phrase(phrases))


def notification_body() -> Column:
    """Format the notification body for a decoded post. A missing author or event time is rendered as ``null``."""
    return format_string(
        NOTIFICATION_BODY, "username", "text", format_utc("event_time")
    )
