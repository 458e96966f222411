"""Text expressions: article cleaning, tokenising and storage-safe names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English stop words removed from article tokens.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "in", "is", "it", "of",
              "on", "or", "that", "the", "to", "was", "were", "will", "with"]

# Characters replaced by a space before tokenising: ASCII 0x20-0x2D (space through hyphen),
# '.', ':', ';', '?', '@', '^', '_', the backtick and U+2212 (minus sign).
CLEAN_PATTERN = "[\\x{20}-\\x{2D}.:;?@^_`\\x{2212}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col) -> Column:
    """Replace punctuation and symbols of ``CLEAN_PATTERN`` with spaces."""
    return F.regexp_replace(_c(col), CLEAN_PATTERN, " ")


def tokens(col, stop_words: list[str] | None = None) -> Column:
    """Clean, lower-case (Unicode) and split on white space, dropping empty tokens and stop words.

    Repeated tokens are kept, in text order. A null or empty text gives an empty array.
    """
    stops = F.array(*[F.lit(w) for w in (STOP_WORDS if stop_words is None else stop_words)])
    parts = F.split(F.lower(clean_text(F.coalesce(_c(col), F.lit("")))), "\\s+")
    return F.filter(parts, lambda t: (F.length(t) > 0) & ~F.array_contains(stops, t))


def normalize_name(col) -> Column:
    """Upper-case storage-safe name: delete '(', ')' and '|'; map space, '/', '\\\\' and '-' to '_'."""
    deleted = F.regexp_replace(_c(col), "[()|]", "")
    mapped = F.regexp_replace(deleted, "[ /\\\\\\-]", "_")
    return F.upper(mapped)


def normalize_name_text(name: str) -> str:
    """The same rule for a single Python string (used for column names)."""
    out = name.replace("(", "").replace(")", "").replace("|", "")
    for ch in (" ", "/", "\\", "-"):
        out = out.replace(ch, "_")
    return out.upper()
