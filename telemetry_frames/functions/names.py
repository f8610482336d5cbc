"""Metric-name cleaning and regex renaming as Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a metric name; anything else becomes one underscore.
ILLEGAL_NAME_CHARS = r"[^a-zA-Z0-9_:]"
# A name may not start with a digit.
LEADING_DIGIT = r"^[0-9]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_name(c) -> Column:
    """Replace every code point outside ``[a-zA-Z0-9_:]`` by ``_``, then a leading digit.

    Runs are not collapsed, so distinct names can collide (``a.b`` and ``a-b``).
    Java regexes match supplementary characters as one code point, so the
    result has as many code points as the input.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), ILLEGAL_NAME_CHARS, "_"), LEADING_DIGIT, "_")


_BRACED_GROUP = re.compile(r"\$\{(\d+)\}")


def normalize_replacement(replacement: str) -> str:
    """Accept ``${n}`` group references, which Java's replacement syntax rejects, as ``$n``."""
    return _BRACED_GROUP.sub(r"$\1", replacement)


def normalize_replacement_col(c) -> Column:
    """Column form of :func:`normalize_replacement`, for per-row replacements."""
    return F.regexp_replace(_col(c), r"\$\{(\d+)\}", r"\$$1")


def rename(c, pattern, replacement) -> Column:
    """Replace every match of ``pattern`` in ``c`` by ``replacement`` (Java dialect).

    ``pattern`` and ``replacement`` are Python strings or Columns, so each row can
    carry its own rule. A null pattern leaves the name unchanged. The result is
    not sanitised again.
    """
    if isinstance(pattern, str):
        return F.regexp_replace(_col(c), pattern, normalize_replacement(replacement))
    repl = normalize_replacement_col(replacement if not isinstance(replacement, str) else F.lit(replacement))
    return F.when(pattern.isNull(), _col(c)).otherwise(
        F.regexp_replace(_col(c), pattern, F.coalesce(repl, F.lit(""))))


def java_regex_compiles(pattern) -> Column:
    """True when ``pattern`` compiles as a Java regex; evaluated on the executors."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), _col(pattern)).isNotNull()


def full_match(c, pattern) -> Column:
    """True when the whole of ``c`` matches ``pattern`` (Java ``Matcher.matches`` semantics)."""
    if isinstance(pattern, str):
        return _col(c).rlike(f"^(?:{pattern})\\z")
    return F.regexp(_col(c), F.concat(F.lit("^(?:"), pattern, F.lit(")\\z")))
