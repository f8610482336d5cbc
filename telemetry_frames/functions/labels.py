"""Label sets as ``array<struct<name, value>>`` Column expressions.

Labels stay arrays rather than maps: order is significant, names may repeat
until merged, and arrays of structs can be grouped, joined and compared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetry_frames.functions.names import sanitize_name
from telemetry_frames.schema import LABELS

# One piece of a labels text: name and value split at the last '=' (greedy name).
LABEL_PIECE = r"\A(.+)\s*=\s*(.*)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(name, value) -> Column:
    """One label struct from two string Columns or literals."""
    n = F.lit(name) if isinstance(name, str) else name
    v = F.lit(value) if isinstance(value, str) else value
    return F.struct(n.cast("string").alias("name"), v.cast("string").alias("value"))


def empty_labels() -> Column:
    return F.array().cast(LABELS)


def literal_labels(pairs: Iterable[tuple[str, str]]) -> Column:
    """A constant label array, in the given order."""
    items = [label(k, v) for k, v in pairs]
    return F.array(*items).cast(LABELS) if items else empty_labels()


def keep_last_by_name(labels) -> Column:
    """Drop every entry whose name occurs again later; survivors keep their positions.

    This is the merge rule of label texts and grouping keys: a repeated name keeps
    its last value, at its later position.
    """
    arr = _col(labels)
    return F.filter(
        arr,
        lambda x, i: ~F.exists(F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
                               lambda y: y["name"] == x["name"]),
    )


def merge_labels(base, extra) -> Column:
    """Merge ``extra`` into ``base``: an entry of the same name is removed, the new one appended."""
    return keep_last_by_name(F.concat(_col(base), _col(extra)))


def has_duplicate_names(labels) -> Column:
    arr = _col(labels)
    return F.size(F.array_distinct(F.transform(arr, lambda x: x["name"]))) < F.size(arr)


def parse_label_text(text) -> Column:
    """Parse ``k=v,k=v`` text into ``struct<ok boolean, labels LABELS>``.

    Null text or text made only of commas gives no labels. The empty string, or
    any piece that is not ``name=value`` (``a``, ``=1``, an empty piece between
    commas), is an error: ``ok`` false and ``labels`` null. Names are sanitised,
    blanks included, and split at the last ``=``; a repeated name keeps its last
    value. Trailing commas are dropped before splitting.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, ",+\\z", "")
    pieces = F.split(stripped, ",", -1)
    bad_piece = F.exists(pieces, lambda p: ~p.rlike(LABEL_PIECE))
    parsed = F.transform(
        pieces,
        lambda p: F.struct(
            sanitize_name(F.regexp_extract(p, LABEL_PIECE, 1)).alias("name"),
            F.regexp_extract(p, LABEL_PIECE, 2).alias("value"),
        ),
    )
    only_commas = t.rlike("\\A,+\\z")
    ok = (F.when(t.isNull(), True)
          .when(t == "", False)
          .when(only_commas, True)
          .otherwise(~bad_piece))
    labels = (F.when(t.isNull() | only_commas, empty_labels())
              .when(ok, keep_last_by_name(parsed).cast(LABELS)))
    return F.struct(ok.alias("ok"), labels.alias("labels"))


def parse_label_pairs(text: str | None) -> list[tuple[str, str]]:
    """Driver-side parse of one literal labels option, with the same rules.

    Used only to validate a keyword argument before any job starts.
    """
    import re

    if text is None:
        return []
    if text == "":
        raise ValueError("labels text is empty")
    if re.fullmatch(",+", text):
        return []
    stripped = re.sub(",+$", "", text)
    out: list[tuple[str, str]] = []
    for piece in stripped.split(","):
        m = re.fullmatch(r"(.+)\s*=\s*(.*)", piece)
        if not m:
            raise ValueError(f"malformed label {piece!r} in {text!r}")
        name = re.sub(r"[^a-zA-Z0-9_:]", "_", m.group(1))
        name = re.sub(r"^[0-9]", "_", name)
        out = [(k, v) for k, v in out if k != name]
        out.append((name, m.group(2)))
    return out


def escape_label_value(c) -> Column:
    """Escape backslash, double quote and newline as in the exposition format."""
    v = _col(c)
    v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def labels_text(labels) -> Column:
    """Write labels as ``{name="value",...}``; ``{}`` when empty."""
    arr = _col(labels)
    inner = F.array_join(
        F.transform(arr, lambda x: F.concat(x["name"], F.lit('="'), escape_label_value(x["value"]), F.lit('"'))),
        ",")
    return F.concat(F.lit("{"), inner, F.lit("}"))


def with_parsed_labels(df, column: str, on_error: str = "raise", output: str | None = None):
    """Parse a ``k=v,...`` text column into labels (see :func:`parse_label_text`).

    ``on_error='raise'`` fails the job on malformed text; ``'null'`` leaves null
    labels. The result goes to ``output`` (default: the same column).
    """
    parsed = parse_label_text(F.col(column))
    if on_error == "raise":
        value = F.when(parsed["ok"], parsed["labels"]).otherwise(
            F.raise_error(F.concat(F.lit("malformed labels text: "), F.coalesce(F.col(column), F.lit("")))))
    elif on_error == "null":
        value = parsed["labels"]
    else:
        raise ValueError("on_error must be 'raise' or 'null'")
    return df.withColumn(output or column, value.cast(LABELS))
